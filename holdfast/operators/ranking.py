"""Rank rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from holdfast.sources.workspace import checkpoint


def with_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    rank_column: str = "rank_no",
) -> DataFrame:
    """Add a 1-based bigint rank within each group. ``order_by`` must not produce ties.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned and
    numbered within each partition, then offset by their group's row count in the preceding
    partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    local_rank = row_number().over(
        Window.partitionBy(*partition_by, "_slice").orderBy(*order_by)
    )
    ranked = partitioned.withColumn(rank_column, local_rank.cast("bigint"))
    if partitioned.rdd.getNumPartitions() <= 1:
        return ranked.drop("_slice")

    # A struct makes the join null-safe, and the constant keeps it valid with no grouping columns.
    group_key = struct(lit(0).alias("_all"), *partition_by).alias("_group")
    preceding = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start earlier, so each partition has at most one offset.
    offsets = (
        partitioned.groupBy(group_key, "_slice")
        .count()
        .select("_group", "_slice", F.sum("count").over(preceding).alias("_before"))
        .filter(col("_before").isNotNull())
    )
    return (
        ranked.select("*", group_key)
        .join(broadcast(offsets), ["_group", "_slice"], "left")
        .select(
            *df.columns, (col(rank_column) + zeroifnull("_before")).alias(rank_column)
        )
    )


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, ranked from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), each task
    keeps only its local top ``k`` per group before the shuffle, so group size does not matter.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= k)
