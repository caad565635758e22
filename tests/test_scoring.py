"""Tests for scoring customers and requests with a saved model."""

from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector

from holdfast.ml.datasets import Holdout
from holdfast.ml.learners import Boosting
from holdfast.ml.model import ChurnModel, FeatureStage
from holdfast.plans import scoring
from holdfast.queries import models
from holdfast.queries.features import SCORING_FEATURES_SQL
from holdfast.queries.requests import BODY_ITEMS_SQL, VALIDATED_RECORDS_SQL
from holdfast.schema import ATTRIBUTES, SCHEMAS
from holdfast.sources.tables import (
    read_customers,
    read_table,
    create_literal_df,
    table_path,
)
from tests.support import assert_matches_sql, assert_same_rows, fetch_sql_rows

RESULT_COLUMNS = ["row_id", "prediction", "probability"]
FAST_BOOSTING = Boosting(n_estimators=2)


@pytest.fixture(scope="module")
def odd_model(spark, odd_dir):
    """The reference model that the scoring queries should reproduce on the edge-case tables."""
    matrices = Holdout.fit(read_customers(spark, odd_dir)).matrices()
    return ChurnModel.fit(FAST_BOOSTING, matrices.state, matrices.train)


@pytest.fixture(scope="module")
def customer_scores(spark, odd_dir, odd_model):
    return odd_model.score(read_table(spark, odd_dir, "new_customers")).collect()


@pytest.fixture(scope="module")
def record_scores(spark, odd_dir, odd_model):
    """Sorted scores for the request records that pass validation in DuckDB."""
    valid_sql = (
        f"SELECT * EXCLUDE (errors) FROM ({VALIDATED_RECORDS_SQL}) WHERE errors = ''"
    )
    records = create_literal_df(
        spark, fetch_sql_rows(valid_sql, odd_dir), SCHEMAS["new_customers"]
    )
    scored_df = odd_model.score(records.toDF("request_id", "item_no", *ATTRIBUTES))
    return sorted(
        scored_df.select("request_id", "item_no", "prediction", "probability").collect()
    )


def test_single_row_score_matches_batch_export(spark, odd_dir, model_folder, tmp_path):
    customers = read_table(spark, odd_dir, "new_customers")
    model = ChurnModel.load(spark, model_folder)
    for _ in range(2):
        export_df = scoring.export_predictions(
            spark, model_folder, table_path(odd_dir, "new_customers"), str(tmp_path)
        )
    rows = export_df.collect()
    assert len(rows) == customers.count()
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )
    for row in rows[::70]:
        assert (
            model.score(customers.filter(f"row_id = {row.row_id}"))
            .select(*RESULT_COLUMNS)
            .first()
            == row
        )
    assert (
        next((tmp_path / "predictions").glob("*.csv"))
        .read_text()
        .startswith(",".join(RESULT_COLUMNS))
    )


def test_saved_pipeline_works_with_plain_spark_ml(spark, odd_dir, model_folder):
    customers = read_table(spark, odd_dir, "new_customers")
    pipeline_rows = (
        PipelineModel.load(f"{model_folder}/pipeline").transform(customers).collect()
    )
    expected = (
        ChurnModel.load(spark, model_folder)
        .score(customers)
        .select("row_id", "probability")
    )
    assert_same_rows(
        [(row.row_id, float(row.probability[1])) for row in pipeline_rows], expected
    )


def test_scoring_uses_training_feature_order(spark, small_dir, model_folder):
    model = ChurnModel.load(spark, model_folder)
    customers = (
        read_customers(spark, small_dir)
        .na.drop()
        .filter("usage_frequency > 0 AND last_interaction > 0")
    )
    expected = model.score_matrix(model.state.matrix(customers))
    assert_same_rows(model.score(customers).select(*expected.columns), expected)


def test_export_matches_trained_model_scores(spark, odd_dir, customer_scores):
    expected = [[row[name] for name in RESULT_COLUMNS] for row in customer_scores]
    assert len({probability for *_, probability in expected}) > 1
    assert_same_rows(models.score_batch(spark, odd_dir, FAST_BOOSTING), expected)


def test_model_roundtrip_preserves_scores(spark, odd_dir, customer_scores):
    rows = models.model_roundtrip(spark, odd_dir, FAST_BOOSTING).collect()
    assert all(row.probability_before == row.probability_after for row in rows)
    expected = [
        (row.row_id, row.probability, row.probability) for row in customer_scores
    ]
    assert_same_rows(rows, expected)


def test_score_with_features_returns_scoring_features(spark, odd_dir):
    scored_df = models.score_with_features(spark, odd_dir, FAST_BOOSTING)
    assert_matches_sql(
        scored_df.drop("prediction", "probability"), SCORING_FEATURES_SQL, odd_dir
    )


def test_alert_list_returns_top_ranked_customers_per_contract(
    spark, odd_dir, customer_scores
):
    group_sizes = Counter(row.contract_length for row in customer_scores)
    ranks = Counter()
    expected = []
    for row in sorted(customer_scores, key=lambda row: (-row.probability, row.row_id)):
        group = row.contract_length
        ranks[group] += 1
        if ranks[group] <= 100:
            expected.append(
                (group, ranks[group], row.row_id, row.probability, group_sizes[group])
            )
    assert len(expected) < len(customer_scores)
    assert_same_rows(
        models.retention_alert_list(spark, odd_dir, FAST_BOOSTING), expected
    )


def test_requests_get_predictions_only_when_all_records_are_valid(
    spark, odd_dir, record_scores
):
    sizes_sql = (
        f"SELECT DISTINCT request_id, len({BODY_ITEMS_SQL}) FROM predict_requests"
    )
    expected = []
    for request_id, size in fetch_sql_rows(sizes_sql, odd_dir):
        probabilities = [
            row.probability for row in record_scores if row.request_id == request_id
        ]
        if size and size == len(probabilities):
            expected.append(
                (
                    request_id,
                    "ok",
                    size,
                    [int(p > 0.5) for p in probabilities],
                    probabilities,
                )
            )
        else:
            expected.append(
                (request_id, "empty" if size == 0 else "invalid", size, None, None)
            )
    assert_same_rows(models.answer_requests(spark, odd_dir, FAST_BOOSTING), expected)


def test_stream_scores_each_valid_record_exactly_once(spark, odd_dir, record_scores):
    assert_same_rows(models.score_stream(spark, odd_dir, FAST_BOOSTING), record_scores)


def test_rejected_records_are_saved_with_validation_errors(
    spark, odd_dir, model_folder, tmp_path
):
    scoring.publish_responses(
        spark, model_folder, table_path(odd_dir, "predict_requests"), str(tmp_path)
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert_matches_sql(
        rejected_df, f"FROM ({VALIDATED_RECORDS_SQL}) WHERE errors <> ''", odd_dir
    )


def test_trees_receive_dense_vectors_and_match_sparse_scores(
    spark, odd_dir, odd_model, monkeypatch
):
    customers = read_table(spark, odd_dir, "new_customers")
    vector_types = set()
    original_transform = odd_model.classifier.transform
    sparse_scores = original_transform(
        FeatureStage(odd_model.state).transform(customers)
    ).collect()

    def spy_transform(features_df):
        vector_types.update(type(row.features) for row in features_df.collect())
        return original_transform(features_df)

    monkeypatch.setattr(odd_model.classifier, "transform", spy_transform)
    scores = odd_model.score(customers).select("row_id", "probability").collect()
    assert vector_types == {DenseVector}
    assert sorted(scores) == sorted(
        (row.row_id, row.probability[1]) for row in sparse_scores
    )


def test_customers_are_scored_without_assembling_sparse_vectors(
    spark, odd_dir, odd_model, monkeypatch
):
    customers = read_table(spark, odd_dir, "new_customers")
    state = odd_model.state
    assembled_rows = odd_model.classifier.transform(
        FeatureStage(state).transform(customers)
    ).collect()
    monkeypatch.setattr(VectorAssembler, "transform", None)
    tree_feature_rows = state.with_tree_features(state.for_scoring(customers)).collect()
    assert sorted(
        (row.row_id, *row.features.toArray()) for row in tree_feature_rows
    ) == sorted((row.row_id, *row.features.toArray()) for row in assembled_rows)
    scores = odd_model.score(customers).select("row_id", "probability").collect()
    assert sorted(scores) == sorted(
        (row.row_id, row.probability[1]) for row in assembled_rows
    )


def test_matrix_is_scored_without_assembling_sparse_vectors(
    spark, odd_dir, odd_model, monkeypatch
):
    matrix = odd_model.state.matrix(read_customers(spark, odd_dir))
    expected = Counter(
        odd_model.score_matrix(odd_model.state.with_vector(matrix)).collect()
    )
    monkeypatch.setattr(VectorAssembler, "transform", None)
    assert Counter(odd_model.score_matrix(matrix).collect()) == expected


@pytest.mark.parametrize(
    "learner",
    [Boosting(0.3, 19, 40, min_data_in_leaf=1), Boosting(0.3, 1, 2, None, 10**6)],
)
def test_bulk_scores_match_spark_ml_exactly(spark, odd_dir, learner, monkeypatch):
    matrices = Holdout.fit(read_customers(spark, odd_dir)).matrices()
    model = ChurnModel.fit(learner, matrices.state, matrices.train)
    customers = read_table(spark, odd_dir, "new_customers")
    scores = Counter(model.score(customers).select(*RESULT_COLUMNS).collect())
    holdout_scores = Counter(
        model.score_matrix(model.state.with_vector(matrices.test)).collect()
    )
    expected_dtypes = model.score(customers).dtypes
    monkeypatch.setattr(model.classifier, "transform", None)
    assert Counter(model.score_matrix(matrices.test).collect()) == holdout_scores
    bulk_df = model.score(customers, in_bulk=True)
    assert (
        bulk_df.dtypes == expected_dtypes
        and Counter(bulk_df.select(*RESULT_COLUMNS).collect()) == scores
    )


def test_requests_are_scored_in_bulk(
    spark, odd_dir, odd_model, record_scores, tmp_path, monkeypatch
):
    odd_model.save(spark, model_path := str(tmp_path / "model"))
    monkeypatch.setattr(GBTClassificationModel, "transform", None)
    responses = scoring.publish_responses(
        spark, model_path, table_path(odd_dir, "predict_requests"), str(tmp_path)
    )
    accepted_rows = (
        responses.filter("status = 'ok'")
        .select("request_id", "probabilities")
        .collect()
    )
    assert accepted_rows
    for request_id, probabilities in accepted_rows:
        assert probabilities == [
            row.probability for row in record_scores if row.request_id == request_id
        ]
