"""Test model training, comparison and tuning.

The production model is tested at full size. Tests of the surrounding workflow use only a few trees.
"""

import math
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from holdfast.ml.datasets import Holdout
from holdfast.ml.learners import Boosting, Forest, Tree
from holdfast.ml.model import ChurnModel
from holdfast.operators.sampling import with_folds
from holdfast.plans import training
from holdfast.plans.preparation import prepare_matrices, read_prepared
from holdfast.plans.workflows import (
    compare_run_alerts,
    read_run_predictions,
    retrain,
    run_all,
    read_run_records,
)
from holdfast.queries import extracts, features, models
from holdfast.queries.shared_sql import IS_TEST
from holdfast.sources.tables import read_customers, table_path
from tests.support import assert_same_rows, pairwise_auc, fetch_sql_rows

FAST_BOOSTING = Boosting(n_estimators=2)
FAST_CANDIDATES = {
    "forest": Forest(3, 4),
    "tree": Tree(4),
    "boosted": FAST_BOOSTING,
    "tuned": FAST_BOOSTING,
}
TEST_ROWS_SQL = (
    f"SELECT customer_id, churn FROM customer_churn WHERE churn IN (0, 1) AND {IS_TEST}"
)


def compute_scored_auc(scored_rows):
    return pairwise_auc((row.churn, row.probability) for row in scored_rows)


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (models.train_boosted, 0.78),
        (models.train_forest, 0.76),
        (models.train_tree, 0.59),
    ],
)
def test_default_models_meet_minimum_holdout_auc(spark, small_dir, query, least_auc):
    scored_rows = query(spark, small_dir).collect()
    assert_same_rows(
        [row[:2] for row in scored_rows], fetch_sql_rows(TEST_ROWS_SQL, small_dir)
    )
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in scored_rows
    )
    assert compute_scored_auc(scored_rows) >= least_auc


def test_class_weights_improve_churn_recall(spark, small_dir):
    def compute_recall(learner):
        scored_rows = models.train_weighted(spark, small_dir, learner).collect()
        return fmean(row.prediction for row in scored_rows if row.churn == 1)

    assert compute_recall(FAST_BOOSTING) > max(
        0.5, compute_recall(replace(FAST_BOOSTING, is_unbalance=False))
    )


def test_scores_holdout_rows_with_nulls_and_edge_case_values(spark, odd_dir):
    scored_rows = models.train_boosted(spark, odd_dir, FAST_BOOSTING).collect()
    assert_same_rows(
        [row[:2] for row in scored_rows], fetch_sql_rows(TEST_ROWS_SQL, odd_dir)
    )
    assert all(0 <= row.probability <= 1 for row in scored_rows)


def test_num_leaves_limits_tree_depth():
    assert [Boosting(num_leaves=n_leaves).depth for n_leaves in (20, 31, 50, 64)] == [
        5,
        5,
        6,
        6,
    ]
    assert Boosting(num_leaves=1000, max_depth=3).depth == 3


def test_forest_averages_all_trees_and_round_trips_through_save_load(
    spark, prepared, tmp_path
):
    matrices = read_prepared(spark, prepared)
    model = ChurnModel.fit(
        Forest(n_estimators=15, max_depth=3), matrices.state, matrices.train
    )
    trees = [
        tree for subforest in model.classifier.stages[:-1] for tree in subforest.trees
    ]
    vector = matrices.state.with_vector(matrices.test).first().features
    expected = fmean(tree.predictProbability(vector)[1] for tree in trees)
    assert len(trees) == 15
    assert model.score_matrix(matrices.test).first().probability == pytest.approx(
        expected
    )
    model.save(spark, str(tmp_path))
    loaded_model = ChurnModel.load(spark, str(tmp_path))
    assert_same_rows(
        loaded_model.score_matrix(matrices.test), model.score_matrix(matrices.test)
    )


def test_fit_rejects_single_class_training_data(spark, prepared):
    matrices = read_prepared(spark, prepared)
    with pytest.raises(ValueError, match="both classes"):
        ChurnModel.fit(
            FAST_BOOSTING, matrices.state, matrices.train.filter("churn = 1")
        )


def test_cross_validation_folds_cover_all_balanced_rows(spark, small_dir, prepared):
    folds = models.cross_validate(spark, small_dir, FAST_BOOSTING).collect()
    n_total = read_prepared(spark, prepared).train.count()
    assert [(row.fold, row.n_total) for row in folds] == [
        (fold, n_total) for fold in range(5)
    ]
    assert (
        sum(row.n_rows for row in folds)
        == 2 * sum(row.n_churned for row in folds)
        == n_total
    )
    assert folds[0].mean_auc == pytest.approx(fmean(row.auc for row in folds))


def test_boosting_curve_reports_log_loss_per_iteration(spark, small_dir, prepared):
    curve = models.boosting_curve(spark, small_dir, Boosting(n_estimators=3)).collect()
    matrices = read_prepared(spark, prepared)
    model = ChurnModel.fit(FAST_BOOSTING, matrices.state, matrices.train)
    for matrix_df, loss in [
        (matrices.train, curve[1].train_loss),
        (matrices.test, curve[1].test_loss),
    ]:
        true_class_probs = [
            abs(1 - row.churn - row.probability)
            for row in model.score_matrix(matrix_df).collect()
        ]
        assert loss == pytest.approx(-fmean(map(math.log, true_class_probs)))
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda row: row.test_loss)
    ]


def test_compared_models_use_same_holdout_set(spark, small_dir, prepared, tmp_path):
    metrics_by_model = {
        row.model: row
        for row in training.compare_learners(
            spark, prepared, str(tmp_path), FAST_CANDIDATES
        ).collect()
    }
    assert {
        name: row.n_rows for name, row in metrics_by_model.items()
    } == dict.fromkeys(FAST_CANDIDATES, len(fetch_sql_rows(TEST_ROWS_SQL, small_dir)))
    assert sorted(path.name for path in (tmp_path / "models").iterdir()) == [
        "boosted",
        "tuned",
    ]
    loaded_model = ChurnModel.load(spark, str(tmp_path / "models" / "tuned"))
    scored_rows = loaded_model.score_matrix(
        read_prepared(spark, prepared).test
    ).collect()
    assert metrics_by_model["tuned"].auc == pytest.approx(
        compute_scored_auc(scored_rows)
    )
    for table in ("classification_report", "confusion_matrix"):
        assert spark.read.parquet(str(tmp_path / table)).count() == 16


def test_evaluation_report_matches_model_scores(spark, small_dir, prepared):
    report = {
        row.label: row
        for row in models.evaluate_saved_model(
            spark, small_dir, FAST_BOOSTING
        ).collect()
    }
    matrices = read_prepared(spark, prepared)
    model = ChurnModel.fit(FAST_BOOSTING, matrices.state, matrices.train)
    scored_rows = model.score_matrix(matrices.test).collect()
    for label, classes in {
        "0": [0],
        "1": [1],
        "macro avg": [0, 1],
        "weighted avg": [0, 1],
    }.items():
        predictions = [row.prediction for row in scored_rows if row.churn in classes]
        assert report[label][1:4] == (
            len(predictions),
            predictions.count(0),
            predictions.count(1),
        )
        assert report[label].auc == pytest.approx(compute_scored_auc(scored_rows))


def test_run_all_is_tracked_and_rerun_overwrites_outputs(spark, odd_dir, tmp_path):
    customers_path = table_path(odd_dir, "customer_churn")
    new_customers_path = table_path(odd_dir, "new_customers")
    with pytest.raises(ValueError, match="row_id"):
        run_all(spark, customers_path, customers_path, str(tmp_path), FAST_BOOSTING)
    result = run_all(
        spark,
        customers_path,
        new_customers_path,
        str(tmp_path),
        Boosting(n_estimators=1),
    )
    store = result.run.store
    parent_runs_df = (
        store.runs().filter(col("parent_run_id").isNull()).orderBy("start_time")
    )
    assert [row.status for row in parent_runs_df.collect()] == ["FAILED", "FINISHED"]
    child_runs_df = store.runs().filter(col("parent_run_id") == result.run.run_id)
    params = dict(
        child_runs_df.join(store.params(), "run_id")
        .select("param_name", "param_value")
        .collect()
    )
    assert params["n_estimators"] == "1"
    assert ChurnModel.load(spark, params["model_path"]).classifier.getNumTrees == 1
    assert child_runs_df.join(store.metrics(), "run_id").count() == 18
    assert store.artifact(result.evaluation.run_id, "confusion_matrix").count() == 4
    predictions_df = result.traced_predictions()
    expected = fetch_sql_rows(
        f"SELECT row_id, '{result.run.run_id}', 'FINISHED' FROM new_customers", odd_dir
    )
    assert_same_rows(predictions_df.select("row_id", "run_id", "run_status"), expected)


def test_max_rows_limits_deep_tree_size(spark, medium_dir):
    matrices = Holdout.fit(read_customers(spark, medium_dir)).vectors()
    model = ChurnModel.fit(Tree(max_rows=500), matrices.state, matrices.train)
    combined_df = matrices.train.union(matrices.test)
    assert model.classifier.numNodes < 500 < matrices.train.count() / 10
    assert (
        ChurnModel.fit(
            Tree(max_rows=500), matrices.state, combined_df
        ).classifier.numNodes
        < 500
    )
    scored_rows = model.score_matrix(matrices.test).collect()
    assert (
        len(scored_rows) == matrices.test.count()
        and compute_scored_auc(scored_rows) >= 0.66
    )


def test_runs_retain_predictions_and_failed_fetch_preserves_outputs(
    spark, odd_dir, tmp_path
):
    table_paths = [
        table_path(odd_dir, name) for name in ("customer_churn", "new_customers")
    ]
    (tmp_path / "all.sql").write_text("SELECT age FROM customer_churn")
    (tmp_path / "bad.sql").write_text("SELECT")
    query = "SELECT * FROM customer_churn WHERE customer_id < 200"
    output_dir = str(tmp_path / "out")
    first_result = run_all(
        spark,
        *table_paths,
        output_dir,
        FAST_BOOSTING,
        query=query,
        sql_folder=str(tmp_path),
    )
    store = first_result.run.store
    exported_rows = first_result.predictions.collect()
    with pytest.raises(AnalysisException, match="absent"):
        run_all(
            spark, *table_paths, output_dir, FAST_BOOSTING, query="SELECT * FROM absent"
        )
    assert_same_rows(first_result.predictions, exported_rows)

    records = {
        (row.run_status, row.item): row[3:5]
        for row in read_run_records(store).collect()
    }
    row_counts = [
        len(fetch_sql_rows(sql, odd_dir)) for sql in (query, "FROM customer_churn")
    ]
    for item, n_rows in zip(("fetch", "all.sql"), row_counts):
        assert records["FINISHED", item] == ("ok", n_rows)
    assert (
        records["FAILED", "fetch"] == records["FINISHED", "bad.sql"] == ("error", None)
    )

    retrain_run = retrain(
        store, f"{output_dir}/prepared", table_paths[1], output_dir, Boosting(0.5, 3)
    )
    assert_same_rows(
        read_run_predictions(store, first_result.run.run_id), exported_rows
    )
    first_model = ChurnModel.load(spark, first_result.run.folder("model"))
    assert first_model.params["n_estimators"] == FAST_BOOSTING.n_estimators
    alert_changes = compare_run_alerts(
        store, first_result.run.run_id, retrain_run.run_id
    ).collect()
    assert len(alert_changes) == len(exported_rows)
    for row in alert_changes:
        alert_delta = (row.later_probability > 0.5) - (row.earlier_probability > 0.5)
        assert row.change == ["same", "raised", "cleared"][alert_delta]


def test_study_feature_ranking_matches_label_correlation_on_cleaned_extracts(
    spark, small_dir, tmp_path
):
    extracts.clean_extracts(spark, small_dir).write.parquet(
        table_path(tmp_path, "customer_churn")
    )
    expected_df = features.label_correlation(spark, str(tmp_path))
    assert_same_rows(models.study_feature_ranking(spark, small_dir), expected_df)
