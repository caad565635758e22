"""Profiles, distributions and correlations of the customer table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.bins import AGE_GROUPS
from holdfast.operators import distributions, outliers, profiling
from holdfast.operators.binning import TenureBins
from holdfast.operators.correlation import correlate_columns
from holdfast.operators.quantiles import approximate_quartiles
from holdfast.plans.exploration import run_exploration
from holdfast.queries.shared_sql import CUSTOMERS, add_bins_sql, unpivot_sql
from holdfast.schema import CUSTOMER_FIELDS, KEY, MEASURES, NUMERIC_ATTRIBUTES
from holdfast.sources.tables import read_customers, repartition_small_scan, table_path
from holdfast.sources.workspace import new_unique_folder

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{sql_type}' AS data_type,
            CASE WHEN column_name = 'customer_id' THEN 'id' WHEN column_name = 'churn' THEN 'label'
                 WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS role,
            count(*) AS n_rows, count({name}) AS n_filled, n_rows - n_filled AS n_null,
            count(DISTINCT {name}) AS n_distinct
        FROM (SELECT * REPLACE (if(isnan(total_spend), NULL, total_spend) AS total_spend)
              FROM customer_churn)""" for name, _, sql_type in CUSTOMER_FIELDS
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, role, null and distinct counts to guide cleaning and binning."""
    return profiling.profile_columns(read_customers(spark, data_dir))


NULL_COUNTS_SQL = f"SELECT column_name, n_null FROM ({TABLE_PROFILE_SQL})"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, without the cost of a full profile."""
    return profiling.count_missing(read_customers(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count in a single pass with constant memory."""
    return profiling.estimate_distinct(read_customers(spark, data_dir))


NUMERIC_SUMMARY_SQL = f"""
    SELECT name AS column_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
        quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM unnest({[KEY, *MEASURES]}) names(name)
    LEFT JOIN {unpivot_sql(CUSTOMERS, [KEY, *MEASURES], "DOUBLE")} USING (name) GROUP BY name"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    customers = read_customers(spark, data_dir)
    return profiling.describe(
        customers, profiling.compute_quartiles(customers, [KEY, *MEASURES])
    )


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric attribute in a single pass."""
    return approximate_quartiles(read_customers(spark, data_dir), NUMERIC_ATTRIBUTES)


_VALUES_WITH_FENCES_SQL = f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM ({NUMERIC_SUMMARY_SQL})
    LEFT JOIN {unpivot_sql(CUSTOMERS, MEASURES, "DOUBLE", KEY)} ON name = column_name
    WHERE column_name <> 'customer_id')"""

BOX_PLOTS_SQL = f"""
    SELECT column_name, q1, q2, q3, least(min(v) FILTER (v >= low), q1) AS whisker_low,
        greatest(max(v) FILTER (v <= high), q3) AS whisker_high,
        count(*) FILTER (v < low OR v > high) AS n_outliers
    FROM {_VALUES_WITH_FENCES_SQL} GROUP BY column_name, q1, q2, q3"""


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics per numeric column: quartiles, whiskers and outlier count."""
    customers = read_customers(spark, data_dir)
    return outliers.compute_box_plot_stats(
        customers, profiling.compute_quartiles(customers, MEASURES)
    )


OUTLIERS_SQL = f"""
    SELECT customer_id, column_name, v AS outlier_value, if(v < low, 'low', 'high') AS direction
    FROM {_VALUES_WITH_FENCES_SQL} WHERE v < low OR v > high"""


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer values outside the 1.5 * IQR fences for inspection."""
    customers = read_customers(spark, data_dir)
    return outliers.find_outliers(
        customers, profiling.compute_quartiles(customers, MEASURES)
    )


VALUE_COUNTS_SQL = f"""
    WITH grouped AS {add_bins_sql("customer_churn")},
    entries AS (
        SELECT name, v, 1 AS n FROM {unpivot_sql("grouped", profiling.COUNTED_FEATURES, "VARCHAR")}
        UNION ALL SELECT 'age_group', unnest({[name for name, _, _ in AGE_GROUPS]}), 0
        UNION ALL SELECT 'tenure_group', concat(t, ' - ', t + 11), 0 FROM (
            SELECT unnest(generate_series(min(tenure), max(tenure), 12)) AS t FROM customer_churn))
    SELECT *,
        row_number() OVER (PARTITION BY feature ORDER BY n DESC, feature_value)::INT AS rank_no
    FROM (SELECT name AS feature, v AS feature_value, sum(n)::BIGINT AS n
          FROM entries WHERE v IS NOT NULL GROUP BY ALL)"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per category, class, tenure bin and age bin, ranked by frequency."""
    customers = read_customers(spark, data_dir)
    return profiling.rank_value_counts(customers, TenureBins.fit(customers))


COUNTS_BY_CHURN_SQL = f"""
    WITH grouped AS {add_bins_sql("customer_churn")}
    SELECT name AS feature, v AS feature_value, churn, count(*) AS n
    FROM {unpivot_sql("grouped", profiling.DISCRETE_PREDICTORS, "VARCHAR", "churn")}
    WHERE v IS NOT NULL AND churn IS NOT NULL GROUP BY ALL"""


def counts_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned and retained customers for each value of the ten discrete predictors."""
    customers = read_customers(spark, data_dir)
    return profiling.count_values_by_class(customers, TenureBins.fit(customers))


TENURE_HISTOGRAM_SQL = """
    WITH bins AS (
        SELECT a, b, unnest(generate_series(1, if(a = b, 1, 30)))::INT AS bin_no
        FROM (SELECT min(tenure)::BIGINT AS a, max(tenure)::BIGINT AS b FROM customer_churn)
        WHERE a IS NOT NULL)
    SELECT bin_no, a + (bin_no - 1) * (b - a) / 30 AS bin_low,
        a + bin_no * (b - a) / 30 AS bin_high, count(tenure) AS n
    FROM bins LEFT JOIN customer_churn
        ON bin_no = least((tenure - a) * 30 // greatest(b - a, 1) + 1, 30)
    GROUP BY ALL"""


def tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of tenure with 30 equal-width bins."""
    return distributions.histogram(read_customers(spark, data_dir), "tenure")


_GAUSSIAN_KERNEL_EXPR = "exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))"
_CURVE_PARAMS_SQL = """min(v) AS a, max(v) AS b, stddev_samp(v) * pow(count(v), -0.2) AS h,
            unnest(range(200))::INT AS point_no"""

TENURE_OVERLAY_SQL = f"""
    WITH tenures AS (SELECT tenure::DOUBLE AS v FROM customer_churn),
    grid AS (SELECT *, a + point_no * (b - a) / 199 AS x
             FROM (SELECT {_CURVE_PARAMS_SQL} FROM tenures) WHERE a < b)
    SELECT point_no, x, if(y < 1e-12, 0, y) AS height
    FROM (SELECT point_no, x, sum({_GAUSSIAN_KERNEL_EXPR} * (b - a) / 30) AS y FROM grid, tenures GROUP BY ALL)"""


def tenure_density_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of tenure, scaled to the histogram counts."""
    return distributions.histogram_overlay(read_customers(spark, data_dir), "tenure")


SPEND_DENSITY_SQL = f"""
    WITH spends AS (SELECT churn, total_spend AS v FROM {CUSTOMERS} WHERE churn IN (0, 1)),
    grid AS (SELECT *, a - 3 * h + point_no * (b - a + 6 * h) / 199 AS x
             FROM (SELECT churn, {_CURVE_PARAMS_SQL} FROM spends GROUP BY churn) WHERE a < b)
    SELECT churn, point_no, x, if(y < 1e-12, 0, y) AS density, h AS bandwidth
    FROM (SELECT churn, point_no, x, h, avg({_GAUSSIAN_KERNEL_EXPR}) AS y
          FROM grid JOIN spends USING (churn) GROUP BY ALL)"""


def density_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of total spend for each churn label."""
    return distributions.density_by_class(
        read_customers(spark, data_dir), "total_spend"
    )


CORRELATION_MATRIX_SQL = f"WITH customers AS {CUSTOMERS} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
            if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM customers WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in MEASURES
    for b in MEASURES
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric attributes and the label pairwise, to identify redundant features."""
    return correlate_columns(
        repartition_small_scan(read_customers(spark, data_dir).select(*MEASURES)),
        MEASURES,
    )


_SECTION_SQL = {
    "preview": "SELECT * FROM customer_churn ORDER BY customer_id LIMIT 5",
    "table_profile": TABLE_PROFILE_SQL,
    "describe_numeric": NUMERIC_SUMMARY_SQL,
    "box_outliers": BOX_PLOTS_SQL,
    "density_by_churn": SPEND_DENSITY_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "counts_by_churn": COUNTS_BY_CHURN_SQL,
}
EXPLORATION_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS section, count(*) AS n_rows FROM ({statement})"
    for name, statement in _SECTION_SQL.items()
)


def explore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables for the exploratory charts and return their row counts."""
    return run_exploration(
        spark,
        table_path(data_dir, "customer_churn"),
        new_unique_folder(spark, "exploration"),
    )
