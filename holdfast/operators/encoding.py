"""One-hot encoding backed by a category table, to support features of any cardinality."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
)

from holdfast.operators.binning import BIN_COLUMNS
from holdfast.operators.joins import Lookup
from holdfast.operators.ranking import with_rank
from holdfast.schema import TEXT_ATTRIBUTES

CATEGORICAL_FEATURES = (*TEXT_ATTRIBUTES, *BIN_COLUMNS)
MISSING_CATEGORY = "nan"


def category(feature: str) -> Column:
    """Cast a feature to a string category, mapping null to ``MISSING_CATEGORY``."""
    return coalesce(col(feature).cast("string"), lit(MISSING_CATEGORY))


def _group_by_category(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
):
    filled_df = df.select(*keep, *[category(name).alias(name) for name in features])
    long_df = filled_df.unpivot(list(keep), list(features), "feature", "category")
    return long_df.groupBy("feature", "category")


def category_counts(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return the row count ``n`` for each observed ``feature`` and ``category``."""
    return _group_by_category(df, features).agg(count("*").alias("n"))


def build_category_table(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Assign each indicator a name and index, ordered by feature, then category (missing last)."""
    feature_position = array_position(lit(list(features)), col("feature"))
    sort_keys = [feature_position, col("category") == MISSING_CATEGORY, col("category")]
    return with_rank(category_counts(df, features), [], sort_keys).select(
        "feature",
        "category",
        concat_ws("_", "feature", "category").alias("indicator"),
        (col("rank_no") - 1).cast("int").alias("column_no"),
        "n",
    )


def with_active_indicators(
    df: DataFrame,
    categories_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Add a sparse one-hot encoding of ``features``.

    ``active`` lists the indicators set to 1, and ``n_indicators`` is the total indicator count.
    A value that is not in ``categories_df`` sets no indicator.
    """
    lookup = Lookup.of(categories_df.select("feature", "category"))
    encoded_df = df
    for name in features:
        indicators_df = lookup.table.filter(col("feature") == name).select(
            col("category").alias("_category"),
            concat_ws("_", "feature", "category").alias(f"_{name}"),
        )
        keyed_df = encoded_df.withColumn("_category", category(name))
        encoded_df = replace(lookup, table=indicators_df).join(
            keyed_df, ["_category"], "left"
        )
    active = array_compact(array(*[f"_{name}" for name in features])).alias("active")
    return encoded_df.select(
        *df.columns, active, lit(lookup.table.count()).alias("n_indicators")
    )


def find_unknown_categories(
    scoring_df: DataFrame,
    categories_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Return unseen categories in the scoring input, with row and batch counts and first row id."""
    observed_df = _group_by_category(
        scoring_df, features, keep=["row_id", "batch_id"]
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("batch_id").alias("n_batches"),
        F.min("row_id").alias("first_row_id"),
    )
    return observed_df.join(categories_df, ["feature", "category"], "left_anti")
