"""Queries for feature engineering steps, end-to-end preprocessing and scoring input validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.ml.datasets import Holdout, split_labelled
from holdfast.ml.features import NUMERIC_FEATURES, FeatureState
from holdfast.operators import encoding, scaling
from holdfast.operators.binning import BIN_COLUMNS, TenureBins, with_bin_columns
from holdfast.operators.correlation import correlate_with_label
from holdfast.operators.encoding import CATEGORICAL_FEATURES
from holdfast.operators.imputation import with_imputed_ratios
from holdfast.operators.segments import FLAGS, SegmentThresholds
from holdfast.plans.preparation import prepare_matrices, read_prepared
from holdfast.queries import shared_sql as sql
from holdfast.schema import KEY, NUMERIC_ATTRIBUTES
from holdfast.sources.tables import read_customers, read_table, table_path, write_table
from holdfast.sources.workspace import new_unique_folder, staging_scope


def _read_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_customers")


def _read_binned_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return existing and new customers, both binned with edges fitted on the existing customers."""
    existing_df = read_customers(spark, data_dir)
    bins = TenureBins.fit(existing_df)
    return with_bin_columns(existing_df, bins), with_bin_columns(
        _read_new_customers(spark, data_dir), bins
    )


BINNED_CUSTOMERS_SQL = (
    f"SELECT row_id, tenure_group, age_group FROM {sql.add_bins_sql('new_customers')}"
)


def tenure_age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new customers to fixed age bins and to tenure bins fitted on existing customers."""
    _, new_df = _read_binned_tables(spark, data_dir)
    return new_df.select("row_id", *BIN_COLUMNS)


RATIO_FEATURES_SQL = f"""
    SELECT customer_id, log_usage_rate, spend_per_usage,
        total_spend / nullif(usage_frequency, 0) IS NULL AS imputed, payment_delay_ratio
    FROM (SELECT *, {sql.training_ratios_sql(sql.CUSTOMERS)} FROM {sql.CUSTOMERS})"""


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage, spend and delay ratios, imputing undefined spend ratios with the median."""
    ratios_df = with_imputed_ratios(read_customers(spark, data_dir))
    return ratios_df.select(
        KEY, "log_usage_rate", "spend_per_usage", "imputed", "payment_delay_ratio"
    )


SEGMENT_THRESHOLDS_SQL = f"SELECT * FROM {sql.thresholds(sql.TRAIN_ROWS)}"


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the high-value and at-risk customer thresholds on the training set, and save them."""
    train_df, _ = split_labelled(read_customers(spark, data_dir))
    return SegmentThresholds.fit(train_df).save(
        spark, new_unique_folder(spark, "thresholds")
    )


SEGMENT_FLAGS_SQL = (
    f"SELECT row_id, high_value, at_risk FROM {sql.add_flags_sql(sql.NEW_CUSTOMERS)}"
)


def segment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new customers as high-value or at-risk using thresholds fitted on existing customers."""
    thresholds = SegmentThresholds.fit(read_customers(spark, data_dir))
    return (
        _read_new_customers(spark, data_dir)
        .withColumns(thresholds.flags())
        .select("row_id", *FLAGS)
    )


def _categories_sql(fit_source: str) -> str:
    unpivoted_sql = sql.unpivot_sql(
        sql.add_bins_sql(fit_source, fit_source), CATEGORICAL_FEATURES, "VARCHAR"
    )
    return f"""
        SELECT feature, category, feature || '_' || category AS indicator,
            row_number() OVER (ORDER BY list_position({list(CATEGORICAL_FEATURES)}, feature),
                               category = 'nan', category)::INT - 1 AS column_no, n
        FROM (SELECT name AS feature, coalesce(v, 'nan') AS category, count(*) AS n
              FROM {unpivoted_sql} GROUP BY ALL)"""


ENCODER_CATEGORIES_SQL = _categories_sql("customer_churn")


def encoder_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the categories of the five categorical features, in one-hot column order."""
    existing_df, _ = _read_binned_tables(spark, data_dir)
    return write_table(
        encoding.build_category_table(existing_df),
        new_unique_folder(spark, "categories"),
    )


_ACTIVE_INDICATORS_EXPR = f"""
    [name FOR name IN [{", ".join(f"'{f}_' || coalesce({f}, 'nan')" for f in CATEGORICAL_FEATURES)}]
     IF list_contains(indicators, name)] AS active"""

ACTIVE_INDICATORS_SQL = f"""
    SELECT row_id, {_ACTIVE_INDICATORS_EXPR}, n_indicators
    FROM {sql.add_bins_sql("new_customers")},
        (SELECT list(indicator) AS indicators, count(*)::INT AS n_indicators
         FROM ({ENCODER_CATEGORIES_SQL}))"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new customer's active one-hot indicators, using existing customers' categories."""
    existing_df, new_df = _read_binned_tables(spark, data_dir)
    encoded_df = encoding.with_active_indicators(
        new_df, encoding.category_counts(existing_df)
    )
    return encoded_df.select("row_id", "active", "n_indicators")


UNSEEN_CATEGORIES_SQL = f"""
    WITH grouped AS {sql.add_bins_sql("new_customers")}
    SELECT * FROM (
        SELECT name AS feature, coalesce(v, 'nan') AS category, count(*) AS n_rows,
            count(DISTINCT batch_id) AS n_batches, min(row_id) AS first_row_id
        FROM {sql.unpivot_sql("grouped", CATEGORICAL_FEATURES, "VARCHAR", "row_id, batch_id")}
        GROUP BY ALL)
    ANTI JOIN ({ENCODER_CATEGORIES_SQL}) USING (feature, category)"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unseen categories in the scoring input, which would be silently encoded as all zeros."""
    existing_df, new_df = _read_binned_tables(spark, data_dir)
    return encoding.find_unknown_categories(
        new_df, encoding.category_counts(existing_df)
    )


def _scales_sql(fit_source: str, columns: tuple[str, ...]) -> str:
    agg_exprs = [
        f"avg({c}) AS {c}_mean, if(min({c}) = max({c}), 1, stddev_pop({c})) AS {c}_deviation"
        for c in columns
    ]
    return f"(SELECT {', '.join(agg_exprs)} FROM {fit_source})"


def _z_scores_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(f"({c} - {c}_mean) / {c}_deviation AS {c}" for c in columns)


SCALED_CUSTOMERS_SQL = f"""
    SELECT row_id, {_z_scores_sql(NUMERIC_ATTRIBUTES)}
    FROM {sql.NEW_CUSTOMERS}, {_scales_sql(sql.CUSTOMERS, NUMERIC_ATTRIBUTES)}"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling parameters on existing customers, save them, and return new customers' z-scores."""
    scales = scaling.fit_scales(read_customers(spark, data_dir), NUMERIC_ATTRIBUTES)
    scaling.save_scales(spark, scales, new_unique_folder(spark, "scales"))
    return scaling.standardize(_read_new_customers(spark, data_dir), scales).select(
        "row_id", *scales
    )


INPUT_SHIFT_SQL = f"""
    SELECT batch_id, name AS feature, count(v) AS n, avg((v - centre) / deviation) AS mean_z,
        count(*) FILTER (v < lo OR v > hi) AS n_outside
    FROM {sql.unpivot_sql(sql.NEW_CUSTOMERS, NUMERIC_ATTRIBUTES, "DOUBLE", "batch_id")}
    LEFT JOIN (
        SELECT name, avg(v) AS centre, min(v) AS lo, max(v) AS hi,
            if(lo = hi, 1, stddev_pop(v)) AS deviation
        FROM {sql.unpivot_sql(sql.CUSTOMERS, NUMERIC_ATTRIBUTES, "DOUBLE")} GROUP BY name
    ) USING (name) GROUP BY ALL"""


def scoring_input_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scoring batch with existing customers to detect data drift or unit mismatches."""
    scales = scaling.fit_scales(read_customers(spark, data_dir), NUMERIC_ATTRIBUTES)
    return scaling.compute_input_shift(
        _read_new_customers(spark, data_dir), scales, "batch_id"
    )


def _fit_and_reload_state(spark: SparkSession, data_dir: str) -> FeatureState:
    """Fit the feature state on the training set, save it, and reload it as a scoring job would."""
    train_df, _ = split_labelled(read_customers(spark, data_dir))
    state_folder = new_unique_folder(spark, "feature-state")
    FeatureState.fit(train_df).save(spark, state_folder)
    return FeatureState.load(spark, state_folder)


_FITTED_STATE_CTE = f"""
    WITH train AS {sql.TRAIN_ROWS},
    engineered AS (SELECT *, {sql.training_ratios_sql("train")} FROM {sql.add_flags_sql("train", "train")}),
    scales AS {_scales_sql("engineered", NUMERIC_FEATURES)},
    categories AS ({_categories_sql("train")})"""

_SCALE_ENTRIES_SQL = " UNION ALL ".join(
    f"SELECT '{kind}', '{name}', {name}_{kind} FROM scales"
    for kind in ("mean", "deviation")
    for name in NUMERIC_FEATURES
)

FITTED_STATE_SQL = f"""{_FITTED_STATE_CTE}
    SELECT 'threshold' AS kind, name, fitted_value FROM {sql.thresholds("train")}
        UNPIVOT INCLUDE NULLS (fitted_value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'fill', 'spend_per_usage', median(total_spend / nullif(usage_frequency, 0))
        FROM train
    UNION ALL SELECT 'tenure', 'min', min(tenure) FROM train
    UNION ALL SELECT 'tenure', 'max', max(tenure) FROM train
    UNION ALL SELECT 'indicator', indicator, column_no FROM categories
    UNION ALL {_SCALE_ENTRIES_SQL}"""


def fitted_state_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fitted preprocessing parameters after a save/load round trip."""
    return _fit_and_reload_state(spark, data_dir).listing(spark)


SCORING_FEATURES_SQL = f"""{_FITTED_STATE_CTE}
    SELECT row_id, {_z_scores_sql(NUMERIC_FEATURES)}, {_ACTIVE_INDICATORS_EXPR}
    FROM (SELECT *, {sql.SCORING_RATIOS}
          FROM {sql.add_flags_sql(sql.add_bins_sql(sql.NEW_CUSTOMERS, "train"), "train")}),
        scales, (SELECT list(indicator) AS indicators FROM categories)"""


def prepare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for new customers using the saved bins, thresholds, categories and scales."""
    state = _fit_and_reload_state(spark, data_dir)
    features_df = state.for_scoring(_read_new_customers(spark, data_dir))
    return features_df.select("row_id", *state.roles.numeric, state.active())


TRAINING_FEATURES_SQL = f"""{_FITTED_STATE_CTE}
    SELECT customer_id, if({sql.IS_TEST}, 'test', 'train') AS side,
        {_z_scores_sql(NUMERIC_FEATURES)}, {_ACTIVE_INDICATORS_EXPR}, churn
    FROM (SELECT *, {sql.training_ratios_sql("train")}
          FROM {sql.add_flags_sql(sql.add_bins_sql(sql.CUSTOMERS, "train"), "train")}),
        scales, (SELECT list(indicator) AS indicators FROM categories)
    WHERE churn IN (0, 1)"""


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job and return the prepared features for every labelled row."""
    return prepare_matrices(
        spark,
        table_path(data_dir, "customer_churn"),
        new_unique_folder(spark, "prepared"),
    )


def processed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test matrices, read them back, and return their union.

    The result contains the split name (``side``), the key, one column per feature and the label.
    """
    prepared_folder = new_unique_folder(spark, "prepared")
    with staging_scope():
        prepare_matrices(spark, table_path(data_dir, "customer_churn"), prepared_folder)
    matrices = read_prepared(spark, prepared_folder)
    train_df = matrices.train.select(lit("train").alias("side"), "*")
    return train_df.unionByName(matrices.test.withColumn("side", lit("test")))


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all model features by their correlation with churn on the balanced training matrix."""
    matrices = Holdout.fit(read_customers(spark, data_dir)).vectors()
    return correlate_with_label(matrices.train, list(matrices.state.matrix_columns))
