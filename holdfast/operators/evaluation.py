"""Evaluate binary classifiers from their scores, for any number of runs or groups at once.

The inputs have the label ``churn``, the probability ``score`` and the grouping columns ``by``.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    map_from_entries,
    rint,
    sequence,
    spark_partition_id,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from holdfast.functions.numbers import divide_or_zero
from holdfast.operators.joins import Lookup, get_shuffle_partitions
from holdfast.operators.sampling import filter_labelled
from holdfast.schema import KEY, LABEL
from holdfast.sources.workspace import checkpoint

DECISION_THRESHOLD = 0.5
AUC_METRIC = "test_auc_score"

# Confusion matrix cells as (actual class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Maps classification report columns to their metric names in the run tracker.
_TRACKED_METRIC_NAMES = {
    "precision": "precision",
    "recall": "recall",
    "f1": "f1-score",
    "support": "support",
}

_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 16_384
_BUCKET_SAMPLE_FRACTION = 0.05


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability is strictly above the decision threshold, else 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score between 0 and 1."""
    return filter_labelled(df).filter(col("score").between(0, 1))


def _confusion_count_exprs() -> list[Column]:
    prediction = predicted_class(col("score"))
    return [
        count_if((col(LABEL) == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. Supports streaming input."""
    return filter_valid_scores(scored).groupBy(*by).agg(*_confusion_count_exprs())


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add class sizes, accuracy and positive-class metrics derived from the confusion counts."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    precision, recall, f1, n_churned = _class_metric_exprs(tp, fp, fn)
    return counts.withColumns(
        {
            "n_rows": tn + fp + fn + tp,
            "n_churned": n_churned,
            "n_stayed": tn + fp,
            "accuracy": divide_or_zero(tn + tp, tn + fp + fn + tp),
            "precision": precision,
            "recall": recall,
            "f1": f1,
        }
    )


def _class_metric_exprs(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Return the precision, recall, F1 and support expressions for one class."""
    return [
        divide_or_zero(tp, tp + fp),
        divide_or_zero(tp, tp + fn),
        divide_or_zero(2 * tp, 2 * tp + fp + fn),
        tp + fn,
    ]


def unpivot_confusion_counts(counts: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the four counts into rows of ``actual``, ``predicted`` and ``n``, including zeros."""
    stack_args = [
        arg
        for name, classes in CONFUSION_CELLS.items()
        for arg in (*map(lit, classes), col(name))
    ]
    return counts.select(
        *id_columns,
        stack(lit(len(CONFUSION_CELLS)), *stack_args).alias("actual", "predicted", "n"),
    )


def build_classification_report(
    counts: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Report accuracy and per-class, macro and weighted precision, recall, F1 and support."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    *neg_metrics, n_stayed = _class_metric_exprs(tn, fn, fp)
    *pos_metrics, n_churned = _class_metric_exprs(tp, fp, fn)
    total = n_stayed + n_churned
    report_rows = {
        "0": [*neg_metrics, n_stayed],
        "1": [*pos_metrics, n_churned],
        "macro avg": [*[(a + b) / 2 for a, b in zip(neg_metrics, pos_metrics)], total],
        "weighted avg": [
            *[
                divide_or_zero(a * n_stayed + b * n_churned, total)
                for a, b in zip(neg_metrics, pos_metrics)
            ],
            total,
        ],
    }
    stack_args = [
        arg for label, metrics in report_rows.items() for arg in (lit(label), *metrics)
    ]
    report = stack(lit(len(report_rows)), *stack_args).alias(
        "label", *_TRACKED_METRIC_NAMES
    )
    return counts.select(
        *id_columns, report, divide_or_zero(tn + tp, total).alias("accuracy")
    )


def flatten_metrics(evaluated: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Flatten the result of ``evaluate`` into 17 rows of ``metric_name`` and ``metric_value``."""
    stack_args = []
    for column, name in _TRACKED_METRIC_NAMES.items():
        stack_args += [
            format_string(f"test_%s_{name}", "label"),
            col(column).cast("double"),
        ]
    # AUC is not a per-class metric, so emit it for only one report row.
    stack_args += [when(col("label") == "0", AUC_METRIC), col("auc")]
    metrics = stack(lit(len(stack_args) // 2), *stack_args).alias(
        "metric_name", "metric_value"
    )
    flattened = build_classification_report(evaluated, [*id_columns, "auc"]).select(
        *id_columns, metrics
    )
    return flattened.filter(col("metric_name").isNotNull())


def fit_score_bucketizer(scored: DataFrame) -> Bucketizer:
    """Fit a bucketizer that splits the score range into roughly equal-frequency buckets.

    ``reached`` counts the splits at or below a score, and ``passed`` those strictly below it. They
    differ when a score equals a split, and a very frequent score is always a split. The splits
    come from a sample: they only balance the load and do not affect the results.
    """
    n_buckets = min(_BUCKETS_PER_TASK * get_shuffle_partitions(scored), _MAX_BUCKETS)
    sample = (
        filter_valid_scores(scored).select("score").sample(_BUCKET_SAMPLE_FRACTION, 0)
    )
    quantiles = sample.approxQuantile(
        "score", [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({1.0, *map(abs, quantiles)})
    exclusive_splits = [math.nextafter(split, math.inf) for split in splits]
    return Bucketizer(
        splitsArray=[
            [-math.inf, *edges, math.inf] for edges in (splits, exclusive_splits)
        ],
        inputCols=["score", "score"],
        outputCols=["reached", "passed"],
    )


def _with_net_concordance(
    df: DataFrame, partition_by: Sequence[str], order_by: str, within_row: Column
) -> DataFrame:
    """Add ``lead``: concordant minus discordant pairs of a positive and a negative example.

    Each row adds its ``within_row`` net concordance to that of the pairs it forms with lower rows.
    Pairs tied on ``order_by`` are counted once with each sign, so they cancel out in a sum.
    """
    positives = col("leavers").cast("double")
    negatives = col("stayers").cast("double")
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    across_rows = positives * F.sum("stayers").over(window) - negatives * F.sum(
        "leavers"
    ).over(window)
    return df.withColumn("lead", within_row + across_rows)


def _pair_count() -> Column:
    return (col("fn") + col("tp")).cast("double") * (col("tn") + col("fp"))


def _merge_buckets(
    buckets: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate per-bucket confusion counts and ``lead`` into per-group counts and ``auc``."""
    class_counts = buckets.withColumns(
        {"leavers": col("fn") + col("tp"), "stayers": col("tn") + col("fp")}
    )
    sums = [F.sum(name).alias(name) for name in (*CONFUSION_CELLS, "lead")]
    merged = (
        _with_net_concordance(class_counts, by, "slice", col("lead"))
        .groupBy(*by)
        .agg(*sums, *extra_aggs)
    )
    auc = try_divide(_pair_count() + col("lead"), 2 * _pair_count())
    return merged.withColumn("auc", auc).drop("lead")


def evaluate(
    scored: DataFrame, by: Sequence[str], bucketizer: Bucketizer | None = None
) -> DataFrame:
    """Compute confusion counts and exact ``auc`` per group. AUC is null for single-class groups.

    The rows are shuffled once. Each group is sorted per score bucket, and buckets of tied scores
    are salted because they need no ordering. This prevents partition skew from large groups and
    from tied or tightly clustered scores.
    """
    # The absolute value puts -0.0 into the same bucket as 0.0.
    valid_scores = filter_valid_scores(scored).select(
        *by, LABEL, F.abs("score").alias("score")
    )
    bucketed = (
        (bucketizer or fit_score_bucketizer(scored))
        .transform(valid_scores)
        .withColumns(
            {
                "slice": col("reached") + col("passed"),
                "salt": when(col("reached") > col("passed"), spark_partition_id()),
                "leavers": col(LABEL),
                "stayers": 1 - col(LABEL),
            }
        )
    )
    buckets = (
        _with_net_concordance(bucketed, [*by, "slice", "salt"], "score", lit(0))
        .groupBy(*by, "slice")
        .agg(*_confusion_count_exprs(), F.sum("lead").alias("lead"))
    )
    return _merge_buckets(buckets, by)


def evaluate_approx(
    scored: DataFrame,
    by: Sequence[str],
    tolerance: float = 0.005,
    n_buckets: int = 1024,
) -> DataFrame:
    """Like ``evaluate``, but estimate ``auc`` within ``tolerance`` from one histogram per group.

    Pairs in the same bucket count as ties, so their number bounds the error. Groups whose error
    bound exceeds the tolerance fall back to exact evaluation.
    """
    histogram = (
        filter_valid_scores(scored)
        .groupBy(*by, floor(col("score") * n_buckets).alias("slice"))
        .agg(
            *_confusion_count_exprs(), (F.min("score") < F.max("score")).alias("mixed")
        )
        .withColumn("lead", lit(0.0))
    )
    error_bound = F.sum(when(col("mixed"), _pair_count() / 2).otherwise(0)).alias(
        "doubt"
    )
    estimates = checkpoint(_merge_buckets(histogram, by, error_bound))
    within_tolerance = col("doubt") <= tolerance * _pair_count()
    accepted = estimates.filter(within_tolerance).drop("doubt")
    group_key = struct(*by).alias("_group")
    fallback_groups = estimates.filter(~within_tolerance).select(group_key)
    if fallback_groups.isEmpty():
        return accepted
    fallback_rows = Lookup.of(fallback_groups).join(
        scored.select("*", group_key), ["_group"], "left_semi"
    )
    return accepted.unionByName(evaluate(fallback_rows, by))


def evaluate_by_attribute(
    scored: DataFrame, by: Sequence[str], customers: DataFrame, attribute: str
) -> DataFrame:
    """Run ``evaluate`` per group and value of a customer attribute.

    A row counts once under each distinct value that its customer has, and under null if the
    customer is unknown.
    """
    attribute_lookup = Lookup.of(customers.select(KEY, attribute).distinct())
    valid_scores = filter_valid_scores(scored).select(*by, KEY, LABEL, "score")
    return evaluate(
        attribute_lookup.join(valid_scores, [KEY], "left"),
        [*by, attribute],
        fit_score_bucketizer(scored),
    )


def sweep_thresholds(
    scored: DataFrame, by: Sequence[str], step_pct: int = 5
) -> DataFrame:
    """Compute confusion counts per group and ``threshold_pct`` below 100, in steps of ``step_pct``.

    Each row is counted once, under the highest threshold that it exceeds.
    """
    nearest = rint(col("score") * 100 / step_pct).cast("int") * step_pct
    highest_exceeded = when(col("score") > nearest / 100, nearest).otherwise(
        nearest - step_pct
    )
    histogram = (
        filter_valid_scores(scored)
        .groupBy(*by, LABEL, highest_exceeded.alias("exceeded"))
        .count()
    )
    prediction = (col("exceeded") >= col("threshold_pct")).cast("int")
    counts = [
        F.sum(
            when(
                (col(LABEL) == actual) & (prediction == predicted), col("count")
            ).otherwise(0)
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    thresholds = explode(lit(list(range(step_pct, 100, step_pct))))
    return (
        histogram.withColumn("threshold_pct", thresholds)
        .groupBy(*by, "threshold_pct")
        .agg(*counts)
    )


def compute_calibration(
    scored: DataFrame, by: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Compute the mean score and observed churn rate per group and equal-width score band.

    Bands include their upper bound, and the first also includes 0. Empty bands are returned with
    null means.
    """
    nearest = rint(col("score") * n_bands).cast("int")
    band = greatest(nearest + (col("score") > nearest / n_bands).cast("int"), lit(1))
    totals = struct(
        count("*").alias("n"), F.sum(LABEL).alias("churned"), avg("score").alias("mean")
    )
    non_empty_bands = (
        filter_valid_scores(scored)
        .groupBy(*by, band.alias("band_no"))
        .agg(totals.alias("totals"))
    )
    by_band = map_from_entries(collect_list(struct("band_no", "totals"))).alias(
        "by_band"
    )
    all_bands = explode(sequence(lit(1), lit(n_bands)))
    band_totals = try_element_at("by_band", col("band_no"))
    return (
        non_empty_bands.groupBy(*by)
        .agg(by_band)
        .withColumn("band_no", all_bands)
        .select(
            *by,
            "band_no",
            ((col("band_no") - 1) / n_bands).alias("band_low"),
            (col("band_no") / n_bands).alias("band_high"),
            zeroifnull(band_totals["n"]).alias("n_rows"),
            zeroifnull(band_totals["churned"]).alias("n_churned"),
            band_totals["mean"].alias("mean_score"),
            (band_totals["churned"] / band_totals["n"]).alias("observed_share"),
        )
    )
