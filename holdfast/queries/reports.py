"""Standard reports, analyst-defined SQL reports, and churn by segment."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import reports, segments
from holdfast.operators.binning import BIN_COLUMNS, TenureBins, with_bin_columns
from holdfast.operators.charts import melt_averages
from holdfast.plans.reporting import Edition, run_sql_reports, run_standard_reports
from holdfast.queries.shared_sql import (
    CHURN_RATE,
    CUSTOMERS,
    add_bins_sql,
    add_flags_sql,
    unpivot_sql,
)
from holdfast.schema import NUMERIC_ATTRIBUTES
from holdfast.sources.tables import read_customers, read_table, table_path
from holdfast.sources.workspace import new_unique_folder

OVERVIEW_REPORT_SQL = "SELECT * FROM customer_churn"


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full customer table."""
    return reports.overview(read_customers(spark, data_dir))


TENURE_VALUES_SQL = "SELECT tenure FROM customer_churn"


def tenure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenure of every customer row."""
    return reports.tenure_values(read_customers(spark, data_dir))


AGE_DISTRIBUTION_SQL = """
    SELECT CASE WHEN age < 25 THEN '<25' WHEN age < 41 THEN '25-40' WHEN age < 61 THEN '41-60'
                ELSE '60+' END AS age_group, count(*) AS total
    FROM customer_churn GROUP BY ALL"""


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per reporting age band."""
    return reports.age_distribution(read_customers(spark, data_dir))


AVG_METRICS_BY_CHURN_SQL = f"""
    SELECT churn, {", ".join(f"avg({name}) AS avg_{name}" for name in NUMERIC_ATTRIBUTES)}
    FROM {CUSTOMERS} GROUP BY ALL"""


def avg_metrics_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each numeric attribute by churn label."""
    return reports.means_by_churn(read_customers(spark, data_dir))


MELTED_METRICS_SQL = f"""
    SELECT churn, 'avg_' || name AS metric, avg(v) AS value
    FROM {unpivot_sql(CUSTOMERS, NUMERIC_ATTRIBUTES, "DOUBLE", "churn")} GROUP BY ALL"""


def melt_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the per-class means to long format for a grouped bar chart."""
    return melt_averages(avg_metrics_by_churn(spark, data_dir))


CHURN_BY_CONTRACT_SQL = f"""
    SELECT *, {CHURN_RATE} AS churn_rate FROM (
        SELECT contract_length, count(*) AS total, sum(churn)::BIGINT AS churned
        FROM customer_churn GROUP BY ALL)"""


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, churned count and churn rate per contract length."""
    return reports.churn_rates(read_customers(spark, data_dir), ["contract_length"])


CHURN_BY_GENDER_SQL = CHURN_BY_CONTRACT_SQL.replace("contract_length", "gender")


def churn_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, churned count and churn rate per gender."""
    return reports.churn_rates(read_customers(spark, data_dir), ["gender"])


SUBSCRIPTION_BY_CHURN_SQL = """
    SELECT *, row_number() OVER (
        PARTITION BY churn ORDER BY count_type DESC, subscription_type NULLS LAST)::INT AS rank_no
    FROM (SELECT churn, subscription_type, count(*) AS count_type FROM customer_churn GROUP BY ALL)
    ORDER BY churn NULLS FIRST, rank_no"""


def subscription_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subscription types by customer count within each churn label."""
    return reports.plans_by_churn(read_customers(spark, data_dir))


SUPPORT_CALLS_BY_CHURN_SQL = """
    SELECT churn, avg(support_calls) AS avg_calls, max(support_calls) AS max_calls
    FROM customer_churn GROUP BY ALL"""


def support_calls_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum number of support calls by churn label."""
    return reports.support_calls_by_churn(read_customers(spark, data_dir))


PAYMENT_DELAY_BY_CHURN_SQL = """
    SELECT churn, avg(payment_delay) AS avg_delay, max(payment_delay) AS max_delay
    FROM customer_churn GROUP BY ALL"""


def payment_delay_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum payment delay by churn label."""
    return reports.payment_delay_by_churn(read_customers(spark, data_dir))


USAGE_BY_CHURN_SQL = """
    SELECT churn, avg(usage_frequency) AS avg_usage, stddev_pop(usage_frequency) AS stddev_usage
    FROM customer_churn GROUP BY ALL"""


def usage_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and population standard deviation of usage frequency by churn label."""
    return reports.usage_by_churn(read_customers(spark, data_dir))


_STANDARD_REPORT_SQL = {
    "overview": OVERVIEW_REPORT_SQL,
    "tenure_values": TENURE_VALUES_SQL,
    "age_distribution": AGE_DISTRIBUTION_SQL,
    "avg_metrics_by_churn": AVG_METRICS_BY_CHURN_SQL,
    "churn_by_contract": CHURN_BY_CONTRACT_SQL,
    "churn_by_gender": CHURN_BY_GENDER_SQL,
    "subscription_by_churn": SUBSCRIPTION_BY_CHURN_SQL,
    "support_calls_by_churn": SUPPORT_CALLS_BY_CHURN_SQL,
    "payment_delay_by_churn": PAYMENT_DELAY_BY_CHURN_SQL,
    "usage_by_churn": USAGE_BY_CHURN_SQL,
}
STANDARD_REPORT_SIZES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, if(count(*) > 0, 'ok', 'empty') AS status, count(*) AS n_rows
        FROM ({statement})"""
    for name, statement in _STANDARD_REPORT_SQL.items()
)


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten standard reports with their chart data and return each report's status."""
    customers_path = table_path(data_dir, "customer_churn")
    published_reports = run_standard_reports(
        spark, customers_path, new_unique_folder(spark, "reports")
    )
    return published_reports.status().drop("message")


def _publish_sql_reports(spark: SparkSession, data_dir: str, charts: bool) -> Edition:
    report_files = read_table(spark, data_dir, "report_files")
    customers = read_customers(spark, data_dir)
    return run_sql_reports(
        report_files, customers, new_unique_folder(spark, "sql-reports"), charts
    )


def report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every SQL report file, save the results and return each report's status."""
    status = _publish_sql_reports(spark, data_dir, charts=False).status()
    return status.withColumnRenamed("report", "file_name")


def auto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each SQL report, inferring the chart type from its columns."""
    charts = _publish_sql_reports(spark, data_dir, charts=True).charts()
    return charts.withColumnRenamed("report", "file_name")


CHURN_BY_SEGMENT_SQL = f"""
    SELECT * EXCLUDE (lost_spend), {CHURN_RATE} AS churn_rate, lost_spend FROM (
        SELECT if(high_value = 1, 'high_value', if(at_risk = 1, 'at_risk', 'other')) AS segment,
            subscription_type, count(*) AS total, count(*) FILTER (churn = 1) AS churned,
            coalesce(sum(total_spend) FILTER (churn = 1), 0) AS lost_spend
        FROM {add_flags_sql(CUSTOMERS)} GROUP BY ALL)"""


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn and lost spend by segment (high-value, at-risk, other) and subscription type."""
    customers = read_customers(spark, data_dir)
    return segments.segment_churn(customers, segments.SegmentThresholds.fit(customers))


RISKIEST_SEGMENTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY churned / total DESC, total DESC,
            contract_length NULLS LAST, tenure_group NULLS LAST, age_group NULLS LAST
        )::INT AS rank_no, *, {CHURN_RATE} AS churn_rate
    FROM (SELECT contract_length, tenure_group, age_group, count(*) AS total,
              count(*) FILTER (churn = 1) AS churned
          FROM {add_bins_sql("customer_churn")} GROUP BY ALL)
    WHERE total >= 20 QUALIFY rank_no <= 20"""


def riskiest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 combinations of contract length, tenure bin and age bin by churn rate."""
    customers = read_customers(spark, data_dir)
    binned = with_bin_columns(customers, TenureBins.fit(customers))
    return segments.top_groups_by_churn_rate(binned, ["contract_length", *BIN_COLUMNS])
