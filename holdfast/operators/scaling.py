"""Z-score scaling by population standard deviation, which Spark ML's StandardScaler lacks."""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    shiftright,
    try_divide,
)

from holdfast.functions.numbers import finite_or_null
from holdfast.operators.summaries import summarize
from holdfast.sources.tables import read_json_document, write_json_document

_PIECES, _PIECE_BITS = 3, 18


class ScalerStats(NamedTuple):
    """Mean, standard deviation and range of a column's finite values; all None if it has none."""

    mean: float | None
    deviation: float | None
    least: float | None
    greatest: float | None

    def z_score(self, value: Column) -> Column:
        """Return the z-score of ``value``, or null if the result is not finite."""
        if self.mean is None or self.deviation is None:
            return lit(None).cast("double")
        return finite_or_null((value - self.mean) / self.deviation)


def _exact_sum(fraction: Column) -> Column:
    """Sum values in [0, 1] as 18-bit fixed-point limbs, so the result is order-independent."""
    fixed_point = (fraction * 2.0 ** (_PIECES * _PIECE_BITS - 1)).cast("bigint")
    limbs = [
        shiftright(fixed_point, n * _PIECE_BITS) % 2**_PIECE_BITS
        for n in range(_PIECES)
    ]
    return array(*map(F.sum, limbs))


def _as_fraction(limbs: list[int]) -> Fraction:
    fixed_point = sum(limb << n * _PIECE_BITS for n, limb in enumerate(limbs))
    return Fraction(fixed_point, 2 ** (_PIECES * _PIECE_BITS - 1))


def fit_scales(df: DataFrame, columns: tuple[str, ...]) -> dict[str, ScalerStats]:
    """Fit scaler statistics for ``columns``. Constant columns get deviation 1 and z-scores of 0.

    The first pass finds the ranges; the second sums the min-max normalized values as integers.
    This keeps the statistics and downstream results bit-identical regardless of partitioning.
    """
    exploded = posexplode(array(*[finite_or_null(col(name)) for name in columns]))
    values = df.select(exploded.alias("index", "value")).filter(
        col("value").isNotNull()
    )
    ranges = values.groupBy("index").agg(F.min("value"), F.max("value")).collect()
    scales = dict.fromkeys(columns, ScalerStats(None, None, None, None))
    for index, min_value, max_value in ranges:
        scales[columns[index]] = ScalerStats(min_value, 1.0, min_value, max_value)
    if not ranges:
        return scales
    # Halve the values so that max - min cannot overflow for extreme doubles.
    offsets = [(stats.least or 0.0) / 2 for stats in scales.values()]
    widths = [
        (stats.greatest or 0.0) / 2 - offset
        for stats, offset in zip(scales.values(), offsets)
    ]
    offset = lit(offsets)[col("index")]
    width = lit(widths)[col("index")]
    normalized = try_divide(col("value") / 2 - offset, width).alias("place")
    aggregates = (
        count("*"),
        _exact_sum(col("place")),
        _exact_sum(col("place") * col("place")),
    )
    non_constant = values.filter(width > 0).select("index", normalized)
    for index, n, *limb_sums in (
        non_constant.groupBy("index").agg(*aggregates).collect()
    ):
        mean, mean_square = [_as_fraction(total) / n for total in limb_sums]
        unscaled_mean = float(
            2 * (Fraction(offsets[index]) + Fraction(widths[index]) * mean)
        )
        stddev = 2 * math.sqrt(max(mean_square - mean**2, 0)) * widths[index] or 1.0
        scales[columns[index]] = scales[columns[index]]._replace(
            mean=unscaled_mean, deviation=stddev
        )
    return scales


def save_scales(
    spark: SparkSession, scales: Mapping[str, ScalerStats], path: str
) -> None:
    """Write fitted scaler statistics as JSON, overwriting any existing ones."""
    write_json_document(
        spark, {name: stats._asdict() for name, stats in scales.items()}, path
    )


def load_scales(spark: SparkSession, path: str) -> dict[str, ScalerStats]:
    """Load saved scaler statistics."""
    return {
        name: ScalerStats(**values)
        for name, values in read_json_document(spark, path).items()
    }


def standardize(df: DataFrame, scales: Mapping[str, ScalerStats]) -> DataFrame:
    """Replace each fitted column with its z-score."""
    return df.withColumns(
        {name: stats.z_score(col(name)) for name, stats in scales.items()}
    )


def compute_input_shift(
    df: DataFrame, scales: Mapping[str, ScalerStats], by: str
) -> DataFrame:
    """Compute the mean z-score and out-of-range count per group and fitted column."""

    def build_shift_metrics(name: str) -> dict[str, Column]:
        value = finite_or_null(col(name))
        stats = scales[name]
        return {
            "feature": lit(name),
            "n": count(value),
            "mean_z": stats.z_score(avg(value)),
            "n_outside": count_if(
                ~value.between(lit(stats.least), lit(stats.greatest))
            ),
        }

    return summarize(df, map(build_shift_metrics, scales), [by])
