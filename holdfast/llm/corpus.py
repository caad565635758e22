"""Document table helpers: row keys, joining results back to documents, and training samples."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    struct,
    when,
    xxhash64,
)

from holdfast.operators.joins import Lookup

ROW_KEY = ("id", "text_hash")
_NULL_ID = -(2**63)


def fill_null_id(column: str = "doc_id") -> Column:
    """Replace null ids with a sentinel, the minimum bigint, for use in joins and arrays."""
    return coalesce(col(column).cast("bigint"), lit(_NULL_ID))


def restore_null_id(column: str) -> Column:
    """Convert the sentinel from ``fill_null_id`` back to null."""
    return when(col(column) != _NULL_ID, col(column))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which also distinguish different texts with the same id."""
    return [fill_null_id().alias("id"), F.hash("text").alias("text_hash")]


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, on: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Left join ``docs`` to ``results_df``, nesting the document columns in the struct ``doc``.

    The struct prevents name collisions between the caller's columns and the result columns. Texts
    are shuffled only if the results are too large to broadcast.
    """
    keyed_df = docs.select(struct("*").alias("doc"), *row_key())
    return Lookup.of(results_df).join(keyed_df, on, "left")


def held_out(modulus: int, remainder: int) -> Column:
    """Return whether a document is in the holdout set, based on the CRC-32 of its id string."""
    return (crc32(col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return a class-balanced training sample of at most ``max_rows`` distinct rows.

    Classes smaller than their quota are included in full. Sampling uses a hash of each row, so
    neither the selected rows nor their order depends on partitioning.
    """
    counts = df.groupBy(label_col).count().take(max_rows + 1)
    if len(counts) > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows cannot cover all values of {label_col}"
        )
    if not counts:
        return df.limit(0)
    fractions = chain.from_iterable(
        (label, max_rows / len(counts) / n) for label, n in counts
    )
    row_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    sampled_df = df.filter(row_hash <= create_map(*map(lit, fractions))[col(label_col)])
    return sampled_df.distinct().orderBy(row_hash).limit(max_rows)
