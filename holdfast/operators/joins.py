"""Skew-resistant joins for large tables, using broadcasting or key salting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from holdfast.sources.workspace import checkpoint

BROADCAST_BYTES = 64 * 2**20
_WORD_BYTES = 8
_MAX_HOT_KEYS = 256
_HOT_KEY_SAMPLE = 0.01


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_in_bytes(table: DataFrame) -> int:
    row_bytes = lit(_WORD_BYTES * (len(table.columns) + 1))
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += zeroifnull(octet_length(to_json(field.name))) * _WORD_BYTES
    return table.agg(F.sum(row_bytes)).first()[0] or 0


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per join key, materialized once and sized for broadcasting."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Checkpoint ``table`` and check its actual size against ``BROADCAST_BYTES``."""
        checkpointed = checkpoint(table)
        return cls(
            checkpointed, _estimate_size_in_bytes(checkpointed) <= BROADCAST_BYTES
        )

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` (the left side) with the lookup: inner, left, left_semi or left_anti.

        The lookup is broadcast if it is small enough. Otherwise the hot keys of ``df`` are salted
        across all shuffle partitions, and only the lookup rows for those keys are replicated.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), list(on), how)
        key_hash = xxhash64(*on)
        key_counts = (
            df.select(key_hash.alias("key"))
            .sample(_HOT_KEY_SAMPLE, 0)
            .groupBy("key")
            .count()
        )
        hot_keys = (
            key_counts.filter(col("count") > 1)
            .orderBy(desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        is_hot = key_hash.isin([row.key for row in hot_keys])
        n_salts = when(is_hot, get_shuffle_partitions(df)).otherwise(1)
        left = df.withColumn("_salt", spark_partition_id() % n_salts)
        right = self.table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        return left.join(right, [*on, "_salt"], how).drop("_salt")

    def prefilter(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Drop unmatched rows ahead of a later join, unless doing so would require a shuffle."""
        return self.join(df, on, "left_semi") if self.fits_broadcast else df
