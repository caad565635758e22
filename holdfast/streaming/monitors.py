"""Streaming reports that update incrementally as rows arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.operators.evaluation import (
    CONFUSION_CELLS,
    confusion_counts,
    with_classification_metrics,
)
from holdfast.operators.reports import churn_rates
from holdfast.operators.runs import get_latest_metrics
from holdfast.schema import LABEL, TEXT_ATTRIBUTES
from holdfast.streaming.sinks import (
    StreamConfig,
    StreamJob,
    start_aggregate_upsert,
    make_upsert_handler,
    start,
)


def start_churn_rate_stream(
    customers: DataFrame,
    output: str,
    pace: StreamConfig = StreamConfig(),
    dimensions: Sequence[str] = TEXT_ATTRIBUTES,
) -> StreamJob:
    """Maintain churn rates by dimension and category. The state is two counts per category."""
    group_keys = ["dimension", "category"]
    rates = churn_rates(
        customers.unpivot([LABEL], list(dimensions), *group_keys), group_keys
    )
    return start_aggregate_upsert(rates, group_keys, output, pace)


def start_confusion_stream(
    scores: DataFrame, output: str, pace: StreamConfig = StreamConfig()
) -> StreamJob:
    """Maintain confusion counts, accuracy and recall by run. The state is four counts per run."""
    metrics = with_classification_metrics(confusion_counts(scores, ["run_id"]))
    return start_aggregate_upsert(
        metrics.select("run_id", *CONFUSION_CELLS, "accuracy", "recall"),
        ["run_id"],
        output,
        pace,
    )


def start_latest_metrics_stream(
    log: DataFrame, output: str, pace: StreamConfig = StreamConfig()
) -> StreamJob:
    """Upsert the latest record for each run and metric, tolerating late and duplicate records.

    The output table is the only state: each batch is merged with the existing records in the
    buckets that its run ids hash to.
    """
    table = pace.table(get_latest_metrics(log), ["run_id"], output)
    handle_batch = make_upsert_handler(
        table,
        lambda existing, updates: get_latest_metrics(existing.unionByName(updates)),
    )
    return StreamJob(start(log, handle_batch, output, pace), table.read)
