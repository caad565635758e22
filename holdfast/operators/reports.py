"""The ten standard reports on the customer table. Each uses at most one two-phase aggregation."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, stddev_pop

from holdfast.functions.bins import age_band
from holdfast.functions.numbers import finite_or_null, percent
from holdfast.operators.ranking import with_rank
from holdfast.schema import LABEL, NUMERIC_ATTRIBUTES


def overview(customers: DataFrame) -> DataFrame:
    """Return all rows and columns."""
    return customers.select("*")


def tenure_values(customers: DataFrame) -> DataFrame:
    """Select the tenure column as input for the tenure histogram."""
    return customers.select("tenure")


def age_distribution(customers: DataFrame) -> DataFrame:
    """Count customers per reporting age band."""
    return customers.groupBy(age_band(col("age")).alias("age_group")).agg(
        count("*").alias("total")
    )


def means_by_churn(customers: DataFrame) -> DataFrame:
    """Compute the mean of each numeric attribute per class."""
    means = [
        avg(finite_or_null(col(name))).alias(f"avg_{name}")
        for name in NUMERIC_ATTRIBUTES
    ]
    return customers.groupBy(LABEL).agg(*means)


def churn_rates(customers: DataFrame, by: list[str]) -> DataFrame:
    """Compute customer count, churn count and churn percentage per group. Supports streaming input.

    Unlabelled rows are included in the denominator, so they lower the rate.
    """
    counts = customers.groupBy(*by).agg(
        count("*").alias("total"), F.sum(LABEL).alias("churned")
    )
    return counts.withColumn("churn_rate", percent(col("churned"), col("total")))


def plans_by_churn(customers: DataFrame) -> DataFrame:
    """Rank subscription plans by customer count within each class."""
    counts = customers.groupBy(LABEL, "subscription_type").agg(
        count("*").alias("count_type")
    )
    ranked = with_rank(
        counts, [LABEL], [desc("count_type"), asc_nulls_last("subscription_type")]
    )
    return ranked.withColumn("rank_no", col("rank_no").cast("int")).orderBy(
        LABEL, "rank_no"
    )


def support_calls_by_churn(customers: DataFrame) -> DataFrame:
    """Compute the mean and maximum number of support calls per class."""
    return _mean_and_max_by_churn(customers, "support_calls", "calls")


def payment_delay_by_churn(customers: DataFrame) -> DataFrame:
    """Compute the mean and maximum payment delay per class."""
    return _mean_and_max_by_churn(customers, "payment_delay", "delay")


def _mean_and_max_by_churn(customers: DataFrame, column: str, suffix: str) -> DataFrame:
    return customers.groupBy(LABEL).agg(
        avg(column).alias(f"avg_{suffix}"), F.max(column).alias(f"max_{suffix}")
    )


def usage_by_churn(customers: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of usage per class."""
    return customers.groupBy(LABEL).agg(
        avg("usage_frequency").alias("avg_usage"),
        stddev_pop("usage_frequency").alias("stddev_usage"),
    )


STANDARD_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "overview": overview,
    "tenure_values": tenure_values,
    "age_distribution": age_distribution,
    "avg_metrics_by_churn": means_by_churn,
    "churn_by_contract": partial(churn_rates, by=["contract_length"]),
    "churn_by_gender": partial(churn_rates, by=["gender"]),
    "subscription_by_churn": plans_by_churn,
    "support_calls_by_churn": support_calls_by_churn,
    "payment_delay_by_churn": payment_delay_by_churn,
    "usage_by_churn": usage_by_churn,
}
