"""Batch and streaming access to Parquet tables using their declared schemas."""

import json
import re
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import SCHEMAS
from holdfast.sources.folders import child, exists

FILES_PER_BATCH = 1000
_ALL_PARTITIONS = 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, either a Parquet file or a folder."""
    return child(data_dir, f"{name}.parquet")


def read_with_schema(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``location`` with the declared schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer table from ``data_dir``."""
    return read_table(spark, data_dir, "customer_churn")


def read_input(
    spark: SparkSession, location: str, required_columns: Iterable[str]
) -> DataFrame:
    """Read a job's input with all its columns, failing fast if a required column is missing."""
    df = spark.read.parquet(location)
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"The table at {location} lacks the columns {', '.join(missing)}"
        )
    return df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    A scan that already uses most cores is returned unchanged, so large tables are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < 2 * df.rdd.getNumPartitions() <= cores else df


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or their partitions.

    Spark fuses consecutive operators into one method, and the JVM does not JIT-compile methods over
    8,000 bytes, making them several times slower. A no-op coalesce ends the codegen stage.
    """
    return rows.coalesce(_ALL_PARTITIONS)


def stream_with_schema(
    spark: SparkSession,
    location: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream ``location``, a folder or single file, with the declared schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects the path of a single file, but accepts a glob that matches it.
    return reader.parquet(re.sub(r"\.parquet/?$", ".{parquet}", location))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a stream."""
    return stream_with_schema(spark, table_path(data_dir, name), name)


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at ``location`` with ``rows`` and return the stored table."""
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def read_parts(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """Recursively read the Parquet files in ``folder``; the result is empty if it is missing."""
    if not exists(spark, folder):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows via Arrow, so scans need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_json_document(
    spark: SparkSession, document: dict[str, Any], location: str
) -> None:
    """Save settings or fitted values as one line of JSON."""
    json_df = create_literal_df(spark, [(json.dumps(document),)], "value string")
    json_df.write.mode("overwrite").text(location)


def read_json_document(spark: SparkSession, location: str) -> dict[str, Any]:
    """Load a document saved by ``write_json_document``."""
    return json.loads(spark.read.text(location).first().value)
