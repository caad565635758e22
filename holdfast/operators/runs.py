"""Queries over the experiment tracking tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_set,
    desc,
    desc_nulls_last,
    sort_array,
    struct,
    when,
)

from holdfast.functions.numbers import nan_to_null
from holdfast.functions.times import format_utc_iso
from holdfast.operators.evaluation import (
    AUC_METRIC,
    evaluate,
    with_classification_metrics,
)
from holdfast.operators.joins import Lookup
from holdfast.operators.ranking import top_k_per_group, with_rank

METRIC_KEY = ("run_id", "metric_name")
HEADLINE_PARAMS = ("learning_rate", "n_estimators", "num_leaves")


def _filter_active_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(col("lifecycle_stage") == "active")


def _newest_first() -> list[Column]:
    return [desc_nulls_last("start_time"), asc("run_id")]


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest entry per run and metric, by step, then time, then value (nulls lowest).

    NaN is treated as null. The operation is idempotent and unaffected by duplicate entries.
    """
    entry = struct(
        "step", "logged_time", nan_to_null(col("metric_value")).alias("metric_value")
    )
    latest = metrics.groupBy(*METRIC_KEY).agg(F.max(entry).alias("entry"))
    return latest.select(
        *METRIC_KEY, "entry.metric_value", "entry.step", "entry.logged_time"
    )


def _collect_sorted_entries(name_col: str, value_col: str) -> Column:
    return sort_array(
        collect_set(struct(col(name_col).alias("name"), col(value_col).alias("value")))
    )


def list_runs(
    experiments: DataFrame,
    runs: DataFrame,
    metrics: DataFrame,
    params: DataFrame,
    experiment: str,
) -> DataFrame:
    """List an experiment's active runs, newest first, with their latest metrics and parameters.

    Returns an empty DataFrame for an unknown experiment.
    """
    experiment_ids = experiments.filter(col("experiment_name") == experiment).select(
        "experiment_id"
    )
    experiment_runs = _filter_active_runs(runs).join(
        experiment_ids, "experiment_id", "left_semi"
    )
    ranked = with_rank(
        experiment_runs.select("run_id", "start_time", "status"), [], _newest_first()
    )
    run_ids = Lookup.of(ranked.select("run_id"))
    metric_lists = (
        get_latest_metrics(run_ids.prefilter(metrics, ["run_id"]))
        .groupBy("run_id")
        .agg(_collect_sorted_entries("metric_name", "metric_value").alias("metrics"))
    )
    param_lists = (
        run_ids.prefilter(params, ["run_id"])
        .groupBy("run_id")
        .agg(_collect_sorted_entries("param_name", "param_value").alias("params"))
    )
    return (
        ranked.join(metric_lists, "run_id", "left")
        .join(param_lists, "run_id", "left")
        .select(
            "run_id",
            "rank_no",
            format_utc_iso(col("start_time")).alias("started"),
            "status",
            *[coalesce(name, array()).alias(name) for name in ("metrics", "params")],
        )
    )


def top_runs(
    runs: DataFrame,
    metrics: DataFrame,
    params: DataFrame,
    top_k: int = 3,
    param_names: Sequence[str] = HEADLINE_PARAMS,
) -> DataFrame:
    """Return each experiment's top finished runs by logged AUC, with their hyperparameters.

    Hyperparameters come from the latest sibling run (same parent) that logged parameters.
    """
    aucs = get_latest_metrics(metrics.filter(col("metric_name") == AUC_METRIC))
    aucs = aucs.select("run_id", col("metric_value").alias("auc")).na.drop()
    candidates = (
        _filter_active_runs(runs)
        .filter(col("status") == "FINISHED")
        .join(aucs, "run_id")
    )
    best_runs = top_k_per_group(
        candidates, ["experiment_id"], [desc("auc"), asc("run_id")], top_k
    )

    param_aggs = [
        F.max(when(col("param_name") == name, col("param_value"))).alias(name)
        for name in param_names
    ]
    child_runs = runs.filter(col("parent_run_id").isNotNull())
    training_runs = child_runs.join(params.groupBy("run_id").agg(*param_aggs), "run_id")
    # A top run may itself be its parent's latest training run, so keep the second latest too.
    training_struct = struct(col("run_id").alias("training_run_id"), *param_names)
    latest_by_parent = (
        top_k_per_group(training_runs, ["parent_run_id"], _newest_first(), 2, "recency")
        .groupBy("parent_run_id")
        .agg(
            F.max(when(col("recency") == 1, training_struct)).alias("latest"),
            F.max(when(col("recency") == 2, training_struct)).alias("previous"),
        )
    )
    is_same_run = col("latest.training_run_id") == col("run_id")
    return (
        best_runs.join(latest_by_parent, "parent_run_id", "left")
        .withColumn(
            "sibling", when(is_same_run, col("previous")).otherwise(col("latest"))
        )
        .select("experiment_id", "rank_no", "run_id", "auc", "sibling.*")
    )


def rank_by_auc(
    scores: DataFrame, runs: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Rank the active, scored runs of each experiment by the exact AUC of their scores."""
    run_metrics = with_classification_metrics(evaluate(scores, ["run_id"])).join(
        _filter_active_runs(runs), "run_id"
    )
    name_lookup = Lookup.of(experiments.select("experiment_id", "experiment_name"))
    metric_cols = ["n_rows", "auc", "recall", "precision"]
    joined = name_lookup.join(
        run_metrics.select("run_id", "experiment_id", *metric_cols), ["experiment_id"]
    )
    ranked = with_rank(
        joined, ["experiment_id"], [desc_nulls_last("auc"), asc("run_id")]
    )
    return ranked.select(
        "run_id", "experiment_name", col("rank_no").cast("int"), *metric_cols
    )
