"""Helpers for running vectorized code on size-limited Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from holdfast.llm.arrays import chunks
from holdfast.sources.code import ship_package

BATCH_BYTES = 4 * 2**20

Columns = dict[str, np.ndarray | pa.Array | list]


def sanitize_text(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def _text_chunks(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    return chunks(pc.binary_length(texts).to_numpy() + 1, batch_bytes)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and convert its output to ``schema``."""
    ship_package(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [pa.array(columns[f.name], f.type) for f in arrow_schema], arrow_schema
            )
        # Spark keeps idle workers alive for reuse, so release the finished task's memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of ``df`` containing at most ``BATCH_BYTES`` of ``text``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in _text_chunks(batch["text"], BATCH_BYTES):
                yield func(batch[chunk])

    return map_partitions(
        df.withColumn("text", sanitize_text("text")), process_partition, schema
    )


def apply_text_udf(
    func: Callable[..., np.ndarray | pa.Array | list],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as a vectorized Arrow UDF that returns one value per text."""
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        slices = _text_chunks(columns[0], batch_bytes)
        results = (func(*[column[chunk] for column in columns]) for chunk in slices)
        arrays = [pa.array(result, arrow_type) for result in results]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    # Mark as nondeterministic so the optimizer does not re-evaluate it per filter and field access.
    return arrow_udf(run, spark_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )
