"""Pearson correlations with pairwise deletion of nulls. Constant columns yield null.

Both operators aggregate the rows into a few groups in one pass, then pool the groups' moments.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    desc_nulls_last,
    expr,
    get,
    greatest,
    isnull,
    lit,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.functions.numbers import finite_or_null
from holdfast.schema import LABEL
from holdfast.sources.tables import create_literal_df


def _pool_correlations(moments_df: DataFrame) -> DataFrame:
    """Pool per-group moments into ``n`` and ``correlation`` for each ``pair``.

    Each input row holds a group's ``n`` and ``covariance``, plus ``x`` and ``y`` structs of
    ``mean``, population ``variance``, ``min`` and ``max``.
    """
    n = col("n")
    pair_window = Window.partitionBy("pair")
    mean_deviations = {
        name: mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
        for name, mean in {"dx": col("x.mean"), "dy": col("y.mean")}.items()
    }
    dx, dy = col("dx"), col("dy")
    norm_x = sqrt(F.sum(n * (col("x.variance") + dx * dx)))
    norm_y = sqrt(F.sum(n * (col("y.variance") + dy * dy)))
    coefficient = finite_or_null(
        try_divide(F.sum(n * (col("covariance") + dx * dy)), norm_x * norm_y)
    )
    clamped = coefficient / greatest(F.abs(coefficient), lit(1.0))
    # Rounding can give a constant column a tiny nonzero variance, so compare min and max instead.
    has_variance = (F.min("x.min") < F.max("x.max")) & (F.min("y.min") < F.max("y.max"))
    grouped = moments_df.withColumns(mean_deviations).groupBy("pair")
    return grouped.agg(
        F.sum(n).alias("n"), when(has_variance, clamped).alias("correlation")
    )


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full correlation matrix of the finite values of ``columns``, in long format.

    Rows are grouped by null pattern. Each pair pools the groups where both columns are non-null.
    """
    indices = range(len(columns))
    index_pairs = list(combinations_with_replacement(indices, 2))
    summary_exprs = [
        f"struct(avg(c{i}) AS mean, covar_pop(c{i}, c{i}) AS variance, "
        f"min(c{i}) AS min, max(c{i}) AS max)"
        for i in indices
    ]
    group_stats_df = (
        df.select(
            *[
                finite_or_null(col(name)).alias(f"c{i}")
                for i, name in enumerate(columns)
            ]
        )
        .groupBy(*[isnull(f"c{i}") for i in indices])
        .agg(
            count("*").alias("n"),
            array(*map(expr, summary_exprs)).alias("summaries"),
            array(*[expr(f"covar_pop(c{i}, c{j})") for i, j in index_pairs]).alias(
                "covariances"
            ),
        )
    )
    x_idx, y_idx = [
        lit(list(axis_indices))[col("pair")] for axis_indices in zip(*index_pairs)
    ]
    moments_df = (
        group_stats_df.select(
            "n", "summaries", posexplode("covariances").alias("pair", "covariance")
        )
        .filter(col("covariance").isNotNull())
        .withColumns({"x": get("summaries", x_idx), "y": get("summaries", y_idx)})
    )
    symmetric_pairs = {
        (pair_idx, columns[a], columns[b])
        for pair_idx, (i, j) in enumerate(index_pairs)
        for a, b in ((i, j), (j, i))
    }
    pairs_df = create_literal_df(
        df.sparkSession,
        sorted(symmetric_pairs),
        "pair int, column_a string, column_b string",
    )
    return (
        pairs_df.join(_pool_correlations(moments_df), "pair", "left")
        .drop("pair")
        .na.fill(0, ["n"])
    )


def correlate_with_label(
    df: DataFrame, names: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Rank features by correlation with the label; ``names`` follows the ``features`` vector order."""
    statistics = ("mean", "variance", "min", "max")
    summary = Summarizer.metrics(*statistics).summary(col("features"))
    stats_df = df.groupBy(label).agg(count("*").alias("n"), summary.alias("summary"))
    feature_stats = arrays_zip(
        *[vector_to_array(col("summary")[name]).alias(name) for name in statistics]
    )
    n = col("n")
    target = col(label).cast("double")
    moments_df = stats_df.select(
        label, "n", posexplode(feature_stats).alias("pair", "x")
    ).withColumns(
        {
            "x": col("x").withField("variance", col("x.variance") * (n - 1) / n),
            "y": struct(
                *[
                    (lit(0.0) if name == "variance" else target).alias(name)
                    for name in statistics
                ]
            ),
            "covariance": lit(0.0),
        }
    )
    features_df = create_literal_df(
        df.sparkSession, enumerate(names), "pair int, feature string"
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    rank_window = Window.orderBy(desc_nulls_last("correlation"), "feature")
    return features_df.join(_pool_correlations(moments_df), "pair", "left").select(
        "feature",
        zeroifnull("n").alias("n_rows"),
        "correlation",
        row_number().over(rank_window).alias("rank_no"),
    )
