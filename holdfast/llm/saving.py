"""Save and load model weights as a Parquet table, so any Spark-supported storage can be used."""

import io
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from holdfast.sources.tables import create_literal_df, write_table


def write_arrays(
    spark: SparkSession, arrays: Mapping[str, np.ndarray], path: str
) -> None:
    """Save named arrays in NumPy's file format, overwriting any existing data at ``path``."""
    rows = []
    for name, array in arrays.items():
        buffer = io.BytesIO()
        np.save(buffer, array, allow_pickle=False)
        rows.append((name, buffer.getvalue()))
    write_table(create_literal_df(spark, rows, "name string, content binary"), path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the named arrays saved by ``write_arrays``."""
    rows = spark.read.parquet(path).collect()
    return {
        row.name: np.load(io.BytesIO(row.content), allow_pickle=False) for row in rows
    }
