"""High-value and at-risk customer segments, and churn rates by segment or group."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from holdfast.functions.numbers import finite_or_null, percent
from holdfast.operators.quantiles import exact_quantiles
from holdfast.schema import LABEL
from holdfast.sources.tables import create_literal_df, write_table

FLAGS = ("high_value", "at_risk")

# The quantile used for each threshold. Order must match the fields of SegmentThresholds.
THRESHOLD_QUANTILES = {
    "total_spend": [0.75],
    "payment_delay": [0.5],
    "support_calls": [0.5],
}


@dataclass(frozen=True)
class SegmentThresholds:
    """Thresholds for spend, payment delay and support calls; None if there was no data to fit."""

    high_value_threshold: float | None
    payment_delay_median: float | None
    support_calls_median: float | None

    @classmethod
    def fit(cls, customers: DataFrame) -> "SegmentThresholds":
        """Fit the thresholds from the exact quantiles of ``customers``."""
        return cls.from_quantiles(exact_quantiles(customers, THRESHOLD_QUANTILES))

    @classmethod
    def from_quantiles(
        cls, quantiles: Mapping[str, Sequence[float | None]]
    ) -> "SegmentThresholds":
        """Build the thresholds from precomputed quantiles."""
        return cls(*[quantiles[name][0] for name in THRESHOLD_QUANTILES])

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the thresholds as a single-row table and return it."""
        schema = ", ".join(f"{name} double" for name in asdict(self))
        return write_table(create_literal_df(spark, [astuple(self)], schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentThresholds":
        """Load saved thresholds."""
        return cls(**spark.read.parquet(path).first().asDict())

    def flags(self) -> dict[str, Column]:
        """Return the two 0/1 segment flags. Comparisons are strict, and nulls yield 0."""
        delay = col("payment_delay")
        median_delay = lit(self.payment_delay_median)
        is_high_spender = finite_or_null(col("total_spend")) > lit(
            self.high_value_threshold
        )
        is_frequent_caller = col("support_calls") > lit(self.support_calls_median)
        return {
            "high_value": when(is_high_spender & (delay < median_delay), 1).otherwise(
                0
            ),
            "at_risk": when(is_frequent_caller & (delay > median_delay), 1).otherwise(
                0
            ),
        }


def _churn_aggregates() -> list[Column]:
    total = count("*")
    churned = count_if(col(LABEL) == 1)
    rate = percent(churned, total)
    return [total.alias("total"), churned.alias("churned"), rate.alias("churn_rate")]


def segment_churn(customers: DataFrame, thresholds: SegmentThresholds) -> DataFrame:
    """Aggregate churn and lost spend by segment and subscription type."""
    segment_labels = [
        when(flag == 1, name) for name, flag in thresholds.flags().items()
    ]
    segment = coalesce(*segment_labels, lit("other")).alias("segment")
    lost_spend = F.sum(when(col(LABEL) == 1, finite_or_null(col("total_spend"))))
    return customers.groupBy(segment, "subscription_type").agg(
        *_churn_aggregates(), coalesce(lost_spend, lit(0.0)).alias("lost_spend")
    )


def top_groups_by_churn_rate(
    customers: DataFrame, by: Sequence[str], top_k: int = 20, min_size: int = 20
) -> DataFrame:
    """Return the ``top_k`` groups by churn rate, skipping those under ``min_size`` as too noisy."""
    sort_order = [
        (col("churned") / col("total")).desc(),
        desc("total"),
        *map(asc_nulls_last, by),
    ]
    groups = (
        customers.groupBy(*by)
        .agg(*_churn_aggregates())
        .filter(col("total") >= min_size)
    )
    top_groups = groups.orderBy(*sort_order).limit(top_k)
    return top_groups.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*"
    )
