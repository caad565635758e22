"""Streaming jobs that validate, score and count prediction requests.

A duplicate request can arrive arbitrarily late and must still count only once, so no watermark
could safely evict deduplication state. Seen ids are stored in a Parquet index instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.ratios import RATIOS, scoring_ratios
from holdfast.ml.features import add_engineered_features
from holdfast.ml.model import ChurnModel
from holdfast.operators.binning import BIN_COLUMNS, TenureBins
from holdfast.operators.requests import (
    deduplicate_requests,
    parse_requests,
    filter_rejected_records,
    request_traffic,
    sum_traffic,
    filter_valid_records,
)
from holdfast.operators.segments import FLAGS, SegmentThresholds
from holdfast.sources.folders import child
from holdfast.sources.versions import VersionedTable
from holdfast.sources.workspace import cached
from holdfast.streaming.ledger import SeenIdIndex
from holdfast.streaming.sinks import (
    BatchLog,
    StreamConfig,
    StreamJob,
    make_overwrite_handler,
    start,
)

_RECORD_KEY = ("request_id", "item_no")


def _get_seen_request_index(spark: SparkSession, output: str) -> SeenIdIndex:
    return SeenIdIndex(spark, child(output, "seen_requests"), "request_id")


def _start_record_stream(
    log: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    name: str,
    output: str,
    pace: StreamConfig,
) -> StreamJob:
    """Append transformed valid records to ``output/<name>`` and rejects to ``output/rejected``."""
    spark = log.sparkSession
    parsed_stream = parse_requests(log)
    seen_index = _get_seen_request_index(spark, output)
    results = BatchLog(
        spark,
        child(output, name),
        transform(filter_valid_records(parsed_stream)).schema,
    )
    rejected = BatchLog(spark, child(output, "rejected"), parsed_stream.schema)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(deduplicate_requests(batch_df)) as requests,
            cached(parse_requests(seen_index.admit(requests, batch_id))) as parsed,
        ):
            results.append(transform(filter_valid_records(parsed)), batch_id)
            rejected.append(filter_rejected_records(parsed), batch_id)

    return StreamJob(start(log, handle_batch, output, pace), results.read)


def start_scoring_stream(
    log: DataFrame, model_folder: str, output: str, pace: StreamConfig = StreamConfig()
) -> StreamJob:
    """Score each valid record once with a saved model and append to ``output/scores``."""
    model = ChurnModel.load(log.sparkSession, model_folder)

    def score_records(records: DataFrame) -> DataFrame:
        return model.score(records).select(*_RECORD_KEY, "prediction", "probability")

    return _start_record_stream(log, score_records, "scores", output, pace)


def start_feature_stream(
    log: DataFrame,
    bins: TenureBins,
    thresholds: SegmentThresholds,
    output: str,
    pace: StreamConfig = StreamConfig(),
) -> StreamJob:
    """Append the unscaled engineered features of each valid record to ``output/features``."""

    def compute_features(records: DataFrame) -> DataFrame:
        features = add_engineered_features(records, bins, thresholds, scoring_ratios())
        return features.select(*_RECORD_KEY, *BIN_COLUMNS, *RATIOS, *FLAGS)

    return _start_record_stream(log, compute_features, "features", output, pace)


def start_traffic_stream(
    log: DataFrame, output: str, pace: StreamConfig = StreamConfig()
) -> StreamJob:
    """Maintain request and customer record counts per caller and UTC day."""
    spark = log.sparkSession
    seen_index = _get_seen_request_index(spark, output)
    schema = sum_traffic(request_traffic(log)).schema
    table = VersionedTable(
        spark, child(output, "table"), schema, keep=pace.keep_versions
    )

    def update_totals(
        existing: DataFrame, requests: DataFrame, batch_id: int
    ) -> DataFrame:
        new_requests = seen_index.admit(requests, batch_id)
        return sum_traffic(existing.unionByName(new_requests.select(*existing.columns)))

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(request_traffic(batch_df).distinct()) as requests:
            make_overwrite_handler(table, update_totals)(requests, batch_id)

    return StreamJob(start(log, handle_batch, output, pace), table.read)
