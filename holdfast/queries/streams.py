"""Streaming jobs that process all available data in a table and return their output."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.binning import TenureBins
from holdfast.operators.segments import SegmentThresholds
from holdfast.queries import shared_sql as sql
from holdfast.queries.evaluation import metrics_sql
from holdfast.queries.extracts import SCANNED_LINES_SQL
from holdfast.queries.requests import BODY_ITEMS_SQL, VALIDATED_RECORDS_SQL
from holdfast.queries.runs import LATEST_METRICS_SQL
from holdfast.schema import TEXT_ATTRIBUTES
from holdfast.sources.tables import read_customers, stream_table
from holdfast.sources.workspace import new_unique_folder
from holdfast.streaming import extracts, monitors, requests

CLEAN_LINES_SQL = (
    f"SELECT * EXCLUDE (status) FROM ({SCANNED_LINES_SQL}) WHERE status = 'ok'"
)


def extract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each extract as it arrives and return the cleaned table."""
    lines = stream_table(spark, data_dir, "extract_lines")
    return extracts.start_extract_stream(
        lines, new_unique_folder(spark, "extract-stream")
    ).finish()


REQUEST_FEATURES_SQL = f"""
    WITH valid AS (SELECT * FROM ({VALIDATED_RECORDS_SQL}) WHERE errors = '')
    SELECT request_id, item_no, tenure_group, age_group, {sql.SCORING_RATIOS}, high_value, at_risk
    FROM {sql.add_flags_sql(sql.add_bins_sql("valid"))}"""


def request_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engineered features for each valid incoming record, as a scoring audit trail."""
    customers = read_customers(spark, data_dir)
    fitted_params = TenureBins.fit(customers), SegmentThresholds.fit(customers)
    request_log = stream_table(spark, data_dir, "predict_requests")
    return requests.start_feature_stream(
        request_log, *fitted_params, new_unique_folder(spark, "feature-stream")
    ).finish()


REQUEST_TRAFFIC_SQL = f"""
    SELECT caller, make_timestamp(epoch_us(received_at))::DATE AS request_day,
        count(*) AS n_requests, count(*) - count(size) AS n_unreadable,
        coalesce(sum(size), 0)::BIGINT AS n_customers, coalesce(max(size), 0)::INT AS max_customers
    FROM (SELECT DISTINCT request_id, caller, received_at, len({BODY_ITEMS_SQL}) AS size
          FROM predict_requests)
    GROUP BY ALL"""


def request_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily counts of requests and their customer records per caller."""
    request_log = stream_table(spark, data_dir, "predict_requests")
    return requests.start_traffic_stream(
        request_log, new_unique_folder(spark, "traffic-stream")
    ).finish()


CHURN_RATES_SQL = f"""
    SELECT *, {sql.CHURN_RATE} AS churn_rate FROM (
        SELECT name AS dimension, v AS category, count(*) AS total, sum(churn)::BIGINT AS churned
        FROM {sql.unpivot_sql("customer_churn", TEXT_ATTRIBUTES, "VARCHAR", "churn")} GROUP BY ALL)"""


def churn_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update churn rates by contract, gender and subscription type as customer rows arrive."""
    customers = stream_table(spark, data_dir, "customer_churn")
    return monitors.start_churn_rate_stream(
        customers, new_unique_folder(spark, "rate-stream")
    ).finish()


CONFUSION_COUNTS_SQL = f"""
    SELECT run_id, tn, fp, fn, tp, (tn + tp) / n_rows AS accuracy,
        coalesce(tp / nullif(n_churned, 0), 0) AS recall
    FROM {metrics_sql()}"""


def confusion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's confusion counts, accuracy and recall as scores arrive."""
    scores = stream_table(spark, data_dir, "holdout_scores")
    return monitors.start_confusion_stream(
        scores, new_unique_folder(spark, "confusion-stream")
    ).finish()


LATEST_ENTRIES_SQL = f"""
    SELECT run_id, metric_name, metric_value, step, logged_time FROM ({LATEST_METRICS_SQL})"""


def latest_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run metric's latest value, handling late, out-of-order and duplicate entries."""
    metric_log = stream_table(spark, data_dir, "logged_metrics")
    return monitors.start_latest_metrics_stream(
        metric_log, new_unique_folder(spark, "metric-stream")
    ).finish()
