"""Column profiles and value frequencies. All columns of a profile share one scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    stack,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.functions.bins import AGE_GROUPS
from holdfast.functions.numbers import finite_or_null
from holdfast.operators.binning import BIN_COLUMNS, TenureBins, with_bin_columns
from holdfast.operators.cleaning import infer_column_roles, with_nan_as_null
from holdfast.operators.quantiles import QUARTILES, Quantiles, exact_quantiles
from holdfast.operators.ranking import with_rank
from holdfast.operators.summaries import summarize
from holdfast.schema import ATTRIBUTES, KEY, LABEL, TEXT_ATTRIBUTES
from holdfast.sources.tables import create_literal_df

COUNTED_FEATURES = (*TEXT_ATTRIBUTES, LABEL, *BIN_COLUMNS)
DISCRETE_PREDICTORS = (
    *[name for name in ATTRIBUTES if name != "total_spend"],
    "tenure_group",
)

# A sketch of 2**14 hashes is exact up to that many values, and has 0.8% standard error beyond.
_SKETCH_BITS = 14


def preview(df: DataFrame, n: int = 5, key: str = KEY) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``."""
    return df.orderBy(key).limit(n)


def count_frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per ``feature``, non-null ``feature_value`` and group.

    Values are grouped in their original type and cast to string only after aggregation.
    """
    dtypes = dict(df.dtypes)
    value_columns = {
        dtype: f"_value{i}"
        for i, dtype in enumerate(sorted({dtypes[name] for name in columns}))
    }
    stack_args = []
    for index, name in enumerate(columns):
        stack_args.append(lit(index))
        stack_args += [
            col(name) if dtype == dtypes[name] else lit(None) for dtype in value_columns
        ]
    counts = (
        df.select(
            *by,
            stack(lit(len(columns)), *stack_args).alias(
                "_index", *value_columns.values()
            ),
        )
        .groupBy("_index", *value_columns.values(), *by)
        .agg(count("*").alias("n"))
    )
    feature = lit(list(columns))[col("_index")].alias("feature")
    feature_value = coalesce(
        *[col(column).cast("string") for column in value_columns.values()]
    )
    non_null_counts = counts.na.drop("all", subset=list(value_columns.values()))
    return non_null_counts.select(
        feature, feature_value.alias("feature_value"), *by, "n"
    )


def profile_columns(df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Return each column's type, role and exact counts of non-null, missing and distinct values."""
    dtypes = dict(df.dtypes)
    metadata = create_literal_df(
        df.sparkSession,
        [
            (name, dtypes[name], role)
            for name, role in infer_column_roles(df, key, label).items()
        ],
        "column_name string, data_type string, role string",
    )
    counts = (
        count_frequencies(with_nan_as_null(df), df.columns)
        .groupBy(col("feature").alias("column_name"))
        .agg(F.sum("n").alias("n_filled"), count("*").alias("n_distinct"))
    )
    n_rows = df.agg(count("*")).scalar()
    n_non_null = zeroifnull("n_filled")
    return metadata.join(counts, "column_name", "left").select(
        *metadata.columns,
        n_rows.alias("n_rows"),
        n_non_null.alias("n_filled"),
        (n_rows - n_non_null).alias("n_null"),
        zeroifnull("n_distinct").alias("n_distinct"),
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Count null and NaN values per column in a single scan, without grouping by value."""
    null_counts = [count_if(col(name).isNull()).alias(name) for name in df.columns]
    return (
        with_nan_as_null(df)
        .agg(*null_counts)
        .unpivot([], df.columns, "column_name", "n_null")
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and a sketch-based ``estimate`` of its distinct count.

    Theta sketches depend only on the set of values, so duplicates and row order have no effect.
    """

    def build_sketch_exprs(name: str, sql_type: str) -> dict[str, Column]:
        # Sketches ignore empty strings and support few types, so hash non-numeric values first.
        value = col(name)
        if sql_type not in ("int", "bigint", "double"):
            value = when(value.isNotNull(), xxhash64(value))
        estimate = theta_sketch_estimate(theta_sketch_agg(value, _SKETCH_BITS))
        return {"column_name": lit(name), "n_filled": count(name), "estimate": estimate}

    return summarize(
        with_nan_as_null(df), [build_sketch_exprs(*column) for column in df.dtypes]
    )


def compute_quartiles(df: DataFrame, columns: Sequence[str]) -> Quantiles:
    """Compute the exact quartiles of ``columns`` for use in summaries and box plots."""
    return exact_quantiles(df, dict.fromkeys(columns, QUARTILES))


def describe(df: DataFrame, column_quartiles: Quantiles) -> DataFrame:
    """Return count, mean, sample stddev, min, max and quartiles of each column's finite values."""

    def build_stat_exprs(name: str) -> dict[str, Column]:
        value = finite_or_null(col(name))
        return {
            "column_name": lit(name),
            "n": count(value),
            "mean_value": avg(value),
            "std_value": stddev_samp(value),
            "min_value": F.min(value),
            **{
                f"q{i}": lit(q).cast("double")
                for i, q in enumerate(column_quartiles[name], 1)
            },
            "max_value": F.max(value),
        }

    return summarize(df, map(build_stat_exprs, column_quartiles))


def rank_value_counts(customers: DataFrame, bins: TenureBins) -> DataFrame:
    """Count customers per category, class and bin, ranked by frequency. Includes empty bins."""
    spark = customers.sparkSession
    counts = count_frequencies(with_bin_columns(customers, bins), COUNTED_FEATURES)
    age_bins = create_literal_df(
        spark, [("age_group", name, 0) for name, _, _ in AGE_GROUPS], counts.schema
    )
    tenure_bins = bins.all_labels(spark).select(
        lit("tenure_group"), "tenure_group", lit(0)
    )
    totals = (
        counts.union(age_bins)
        .union(tenure_bins)
        .groupBy("feature", "feature_value")
        .agg(F.sum("n").alias("n"))
    )
    ranked = with_rank(totals, ["feature"], [desc("n"), asc("feature_value")])
    return ranked.withColumn("rank_no", col("rank_no").cast("int"))


def count_values_by_class(customers: DataFrame, bins: TenureBins) -> DataFrame:
    """Count customers per class and value of each discrete predictor, excluding unlabelled rows."""
    labelled = with_bin_columns(customers.filter(col(LABEL).isNotNull()), bins)
    return count_frequencies(labelled, DISCRETE_PREDICTORS, by=[LABEL])
