"""Test classification metrics against known values, brute force and Spark ML's evaluator."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from holdfast.operators.evaluation import (
    build_classification_report,
    evaluate,
    evaluate_approx,
    filter_valid_scores,
)
from holdfast.queries import evaluation as queries
from holdfast.queries.runs import MERGED_RUN_METRICS_SQL
from holdfast.sources.tables import read_table, create_literal_df
from tests.support import assert_same_rows, pairwise_auc, fetch_sql_rows


def test_metrics_match_known_values_with_tie_and_score_at_threshold(spark):
    labels = [1, 1, 0, 0, 1, 0, 1, 0, 0, 0]
    scores = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
    metrics_df = evaluate(
        create_literal_df(spark, zip(labels, scores), "churn int, score double"), []
    )
    assert_same_rows(metrics_df, [(4, 2, 1, 3, 18.5 / 24)])
    assert [
        row[1:] for row in build_classification_report(metrics_df, []).collect()
    ] == [
        pytest.approx(expected, abs=1e-6)
        for expected in [
            (0.8, 0.666667, 0.727273, 6, 0.7),
            (0.6, 0.75, 0.666667, 4, 0.7),
            (0.7, 0.708333, 0.696970, 10, 0.7),
            (0.72, 0.7, 0.703030, 10, 0.7),
        ]
    ]


@pytest.mark.usefixtures("as_if_large")
def test_auc_matches_pairwise_reference(spark, odd_dir):
    scores_df = read_table(spark, odd_dir, "holdout_scores").repartition(5)
    scores_by_run = defaultdict(list)
    for row in filter_valid_scores(scores_df).collect():
        scores_by_run[row.run_id].append((row.churn, row.score))
    expected = [(run_id, pairwise_auc(rows)) for run_id, rows in scores_by_run.items()]
    assert_same_rows(evaluate(scores_df, ["run_id"]).select("run_id", "auc"), expected)


def test_auc_is_exact_with_many_ties_on_adjacent_doubles(spark):
    rng = random.Random(4)
    tied_scores = [0.25, math.nextafter(0.25, 1)]
    rows = [
        (rng.randint(0, 1), rng.choice([*tied_scores, rng.random()]))
        for _ in range(2000)
    ]
    scores_df = create_literal_df(spark, rows, "churn int, score double").repartition(5)
    assert evaluate(scores_df, []).first().auc == pytest.approx(
        pairwise_auc(rows), abs=1e-12
    )


def test_auc_matches_unbinned_spark_ml_evaluator(spark, small_dir):
    scores_df = filter_valid_scores(read_table(spark, small_dir, "holdout_scores"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="churn", numBins=0
    )
    assert evaluate(scores_df, []).first().auc == pytest.approx(
        evaluator.evaluate(scores_df), abs=1e-12
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approximate_auc_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = sorted(fetch_sql_rows(queries.ROC_AUC_SQL, data_dir))
    expected = [(*row[:3], pytest.approx(row[3], abs=0.005)) for row in exact_rows]
    assert (
        sorted(map(tuple, queries.roc_auc_approx(spark, data_dir).collect()))
        == expected
    )


def test_approximate_auc_distinguishes_tightly_clustered_scores(spark):
    rng = random.Random(2)
    rows = [(None, i % 2, 0.7 + (i % 2 + rng.random()) * 1e-9) for i in range(200)]
    scores_df = create_literal_df(spark, rows, "run_id string, churn int, score double")
    assert evaluate_approx(scores_df, ["run_id"]).first().auc == 1
