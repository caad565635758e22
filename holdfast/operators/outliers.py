"""Box plot statistics and outlier detection using Tukey's fences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, stack, when

from holdfast.functions.numbers import finite_or_null
from holdfast.operators.quantiles import Quantiles
from holdfast.operators.summaries import summarize
from holdfast.schema import KEY

# Distance of the fences below Q1 and above Q3, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def _fences_and_quartiles(quartiles: Sequence[float | None]) -> list[Column]:
    """Return the lower fence, the three quartiles and the upper fence."""
    q1, q2, q3 = [lit(value).cast("double") for value in quartiles]
    fence_offset = (q3 - q1) * IQR_MULTIPLIER
    return [q1 - fence_offset, q1, q2, q3, q3 + fence_offset]


def compute_box_plot_stats(df: DataFrame, column_quartiles: Quantiles) -> DataFrame:
    """Return each column's quartiles, whiskers (extremes within the fences) and outlier count."""

    def build_stat_exprs(name: str) -> dict[str, Column]:
        low, q1, q2, q3, high = _fences_and_quartiles(column_quartiles[name])
        value = finite_or_null(col(name))
        return {
            "column_name": lit(name),
            "q1": q1,
            "q2": q2,
            "q3": q3,
            "whisker_low": least(F.min(when(value >= low, value)), q1),
            "whisker_high": greatest(F.max(when(value <= high, value)), q3),
            "n_outliers": count_if(~value.between(low, high)),
        }

    return summarize(df, map(build_stat_exprs, column_quartiles))


def find_outliers(
    df: DataFrame, column_quartiles: Quantiles, key: str = KEY
) -> DataFrame:
    """Return one row per value strictly outside its column's fences, with its ``direction``."""
    stack_args = []
    for name, quartiles in column_quartiles.items():
        low, *_, high = _fences_and_quartiles(quartiles)
        value = finite_or_null(col(name))
        stack_args += [
            lit(name),
            value,
            when(value < low, "low").when(value > high, "high"),
        ]
    stacked = stack(lit(len(column_quartiles)), *stack_args)
    unpivoted = df.select(
        key, stacked.alias("column_name", "outlier_value", "direction")
    )
    return unpivoted.filter(col("direction").isNotNull())
