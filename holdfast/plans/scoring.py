"""Batch scoring jobs that apply a saved model to new customers and logged requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, desc, lit, struct

from holdfast.ml.model import ChurnModel
from holdfast.operators.cleaning import union_tables
from holdfast.operators.ranking import top_k_per_group
from holdfast.operators.requests import (
    deduplicate_requests,
    parse_requests,
    filter_rejected_records,
    build_responses,
    filter_valid_records,
)
from holdfast.schema import ATTRIBUTES
from holdfast.sources.csv_files import export_csv
from holdfast.sources.folders import child
from holdfast.sources.tables import read_input, repartition_small_scan, write_table
from holdfast.sources.workspace import cached


def export_predictions(
    spark: SparkSession,
    model_folder: str,
    customers_path: str,
    output_path: str,
    key: str = "row_id",
) -> DataFrame:
    """Score the customer table, write ``output_path/predictions`` as CSV and return the export."""
    df = read_input(spark, customers_path, [key, *ATTRIBUTES]).select(key, *ATTRIBUTES)
    scored = ChurnModel.load(spark, model_folder).score(
        repartition_small_scan(df), in_bulk=True
    )
    return export_csv(
        scored.select(key, "prediction", "probability"),
        child(output_path, "predictions"),
    )


def explain_predictions(
    spark: SparkSession,
    model_folder: str,
    customers_path: str,
    output_path: str,
    key: str = "row_id",
) -> DataFrame:
    """Write each customer's feature contributions, in log odds, to ``output_path/explanations``."""
    df = read_input(spark, customers_path, [key, *ATTRIBUTES]).select(key, *ATTRIBUTES)
    explanations = ChurnModel.load(spark, model_folder).explain(
        repartition_small_scan(df), key
    )
    return write_table(explanations, child(output_path, "explanations"))


def publish_alert_list(
    spark: SparkSession,
    model_folder: str,
    customers_path: str,
    output_path: str,
    group_col: str = "contract_length",
    top_k: int = 100,
    key: str = "row_id",
) -> DataFrame:
    """Write each group's ``top_k`` customers by churn probability to ``output_path/alerts``."""
    # Copy the group column because scoring scales numeric columns. The struct makes the join
    # null-safe.
    df = read_input(spark, customers_path, [key, group_col, *ATTRIBUTES]).select(
        key, struct(group_col).alias("group"), *ATTRIBUTES
    )
    scored = (
        ChurnModel.load(spark, model_folder)
        .score(repartition_small_scan(df), in_bulk=True)
        .select("group", key, "probability")
    )
    top_customers = top_k_per_group(
        scored, ["group"], [desc("probability"), asc(key)], top_k
    )
    group_sizes = df.groupBy("group").agg(count("*").alias("n_customers"))
    alerts = top_customers.join(group_sizes, "group").select(
        "group.*", "rank_no", key, "probability", "n_customers"
    )
    return write_table(alerts, child(output_path, "alerts"))


def _read_parsed_requests(spark: SparkSession, requests_path: str) -> DataFrame:
    return parse_requests(
        deduplicate_requests(read_input(spark, requests_path, ["request_id", "body"]))
    )


def validate_requests(
    spark: SparkSession, requests_path: str, output_path: str
) -> DataFrame:
    """Split a request log's records into ``output_path/valid`` and ``output_path/rejected``.

    Returns the union of both, with empty ``errors`` for valid records.
    """
    with cached(_read_parsed_requests(spark, requests_path)) as parsed:
        valid = write_table(filter_valid_records(parsed), child(output_path, "valid"))
        rejected = write_table(
            filter_rejected_records(parsed), child(output_path, "rejected")
        )
    return valid.withColumn("errors", lit("")).unionByName(rejected)


def publish_responses(
    spark: SparkSession, model_folder: str, requests_path: str, output_path: str
) -> DataFrame:
    """Write one response per logged request to ``output_path/responses`` and return them.

    Rejected records and their errors are written to ``output_path/rejected``.
    """
    model = ChurnModel.load(spark, model_folder)
    record_cols = ["request_id", "item_no", "errors"]
    is_valid = col("errors").eqNullSafe("")
    with cached(_read_parsed_requests(spark, requests_path)) as parsed:
        write_table(filter_rejected_records(parsed), child(output_path, "rejected"))
        scored = model.score(parsed.filter(is_valid), in_bulk=True)
        scored = scored.select(*record_cols, "prediction", "probability")
        records = union_tables([scored, parsed.filter(~is_valid).select(*record_cols)])
        return write_table(build_responses(records), child(output_path, "responses"))
