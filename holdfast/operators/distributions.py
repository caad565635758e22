"""Histograms and Gaussian kernel density estimation (KDE)."""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegralType

from holdfast.functions.bins import bin_index
from holdfast.functions.numbers import finite_or_null
from holdfast.schema import CLASSES, LABEL
from holdfast.sources.tables import create_literal_df

HISTOGRAM_BINS = 30
CURVE_POINTS = 200
MIN_DENSITY = 1e-12

# Beyond this many bandwidths a kernel is below 1e-55 of its peak, so its contribution is negligible.
_KERNEL_CUTOFF = 16
_BIN_SCHEMA = "bin_no int, bin_low double, bin_high double"


def _ceil_to_type(edge: Fraction, data_type: DataType) -> int | float | Decimal:
    """Round ``edge`` up to the nearest value of ``data_type`` so that comparisons are exact."""
    if isinstance(data_type, IntegralType):
        return math.ceil(edge)
    if isinstance(data_type, DecimalType):
        return Decimal(f"{math.ceil(edge * 10**data_type.scale)}e-{data_type.scale}")
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)


def histogram(df: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count the finite values of a column in equal-width bins, including empty bins.

    Bins are left-closed, and the last also includes its upper edge. A constant column has one bin.
    """
    data_type = df.schema[column].dataType
    value = col(column)
    if isinstance(data_type, (FloatType, DoubleType)):
        value = finite_or_null(value)
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    edges = []
    if min_value is not None:
        bins = bins if min_value < max_value else 1
        width = (Fraction(max_value) - Fraction(min_value)) / bins
        edges = [Fraction(min_value) + i * width for i in range(bins + 1)]
    bin_rows = [(i, float(edges[i - 1]), float(edges[i])) for i in range(1, len(edges))]
    bin_no = bin_index(value, [_ceil_to_type(edge, data_type) for edge in edges[1:-1]])
    counts_df = (
        df.filter(value.isNotNull())
        .groupBy(bin_no.alias("bin_no"))
        .agg(count("*").alias("n"))
    )
    bins_df = create_literal_df(df.sparkSession, bin_rows, _BIN_SCHEMA)
    return bins_df.join(counts_df, "bin_no", "left").na.fill(0)


def _kernel_sums(values_df: DataFrame, margin: float, n_points: int) -> DataFrame:
    """Sum unit-area Gaussian kernels on an evenly spaced ``x`` grid for each ``curve``.

    The bandwidth follows Scott's rule, and the grid extends ``margin`` bandwidths beyond the data
    range. Duplicate values are pre-aggregated, and each distinct value contributes only to nearby
    grid points. Assumes a small number of curves; a curve with constant values produces no rows.
    """
    values_df = values_df.filter(col("value").isNotNull())
    bandwidth = stddev_samp("value") * F.pow(count("*"), -0.2)
    span = F.max("value") - F.min("value")
    params_df = values_df.groupBy("curve").agg(
        count("*").alias("n"),
        span.alias("span"),
        bandwidth.alias("bandwidth"),
        (F.min("value") - margin * bandwidth).alias("start"),
        ((span + 2 * margin * bandwidth) / (n_points - 1)).alias("step"),
    )
    valid_df = params_df.filter(
        (col("span") > 0) & (finite_or_null(col("bandwidth")) > 0)
    )
    curves_df = create_literal_df(
        values_df.sparkSession, valid_df.collect(), valid_df.schema
    )

    h, step = col("bandwidth"), col("step")
    x = col("start") + col("point_no") * step
    offset = col("value") - col("start")
    first_idx = greatest(floor((offset - _KERNEL_CUTOFF * h) / step), lit(0))
    last_idx = least(ceil((offset + _KERNEL_CUTOFF * h) / step), lit(n_points - 1))
    z = (x - col("value")) / h
    sums_df = (
        values_df.groupBy("curve", "value")
        .agg(count("*").alias("copies"))
        .join(broadcast(curves_df), "curve")
        .withColumn(
            "point_no", explode(sequence(first_idx.cast("int"), last_idx.cast("int")))
        )
        .groupBy("curve", "point_no")
        .agg(F.sum(col("copies") * exp(-z * z / 2)).alias("weight"))
    )
    grid_df = curves_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(n_points - 1)))
    )
    mass = zeroifnull("weight") / (h * math.sqrt(2 * math.pi))
    return grid_df.join(sums_df, ["curve", "point_no"], "left").withColumns(
        {"x": x, "mass": mass}
    )


def _zero_negligible_density(density: Column) -> Column:
    return when(density >= MIN_DENSITY, density).otherwise(0.0)


def density_by_class(
    df: DataFrame,
    column: str,
    label: str = LABEL,
    classes: Sequence = CLASSES,
    n_points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute a column's KDE for each of ``classes``, extending three bandwidths past its range."""
    filtered_df = df.filter(col(label).isin(*classes))
    values_df = filtered_df.select(
        col(label).alias("curve"), finite_or_null(col(column)).alias("value")
    )
    density = _zero_negligible_density(col("mass") / col("n")).alias("density")
    sums_df = _kernel_sums(values_df, 3, n_points)
    return sums_df.select(
        col("curve").alias(label), "point_no", "x", density, "bandwidth"
    )


def histogram_overlay(
    df: DataFrame, column: str, bins: int = HISTOGRAM_BINS, n_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute a column's KDE over its range, scaled to match its histogram counts."""
    values_df = df.select(
        lit(column).alias("curve"), finite_or_null(col(column)).alias("value")
    )
    height = _zero_negligible_density(col("mass") * col("span") / bins).alias("height")
    return _kernel_sums(values_df, 0, n_points).select("point_no", "x", height)
