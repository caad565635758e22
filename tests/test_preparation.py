"""Test the preprocessing job and the fitted feature state."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from holdfast.ml.datasets import Holdout, split_labelled
from holdfast.ml.features import NUMERIC_FEATURES, ColumnRoles, FeatureState
from holdfast.ml.learners import Boosting
from holdfast.ml.model import ChurnModel
from holdfast.operators.segments import SegmentThresholds
from holdfast.plans.preparation import prepare_matrices, read_prepared
from holdfast.queries import features
from holdfast.schema import SCHEMAS
from holdfast.sources.tables import read_customers, create_literal_df, table_path
from tests.odd_tables import make_customer_row, write_rows
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def odd_job(spark, odd_dir, tmp_path_factory):
    """Preprocess the edge-case tables and return the result rows and written matrices."""
    output_dir = str(tmp_path_factory.mktemp("odd-prepared"))
    rows = prepare_matrices(
        spark, table_path(odd_dir, "customer_churn"), output_dir
    ).collect()
    return rows, read_prepared(spark, output_dir)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_prepared_rows_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    prepared_df = features.prepare_training(spark, data_dir).drop("sampled")
    assert_matches_sql(prepared_df, features.TRAINING_FEATURES_SQL, data_dir)


def test_train_set_is_undersampled_to_minority_class_size(odd_job):
    rows, _ = odd_job
    complete_rows = [
        row for row in rows if row.side == "train" and None not in tuple(row)
    ]
    n_minority = min(Counter(row.churn for row in complete_rows).values())
    assert Counter(row.churn for row in complete_rows if row.sampled) == {
        0: n_minority,
        1: n_minority,
    }
    assert sum(row.sampled for row in rows) == 2 * n_minority


def test_written_matrices_match_prepared_rows(odd_job):
    rows, matrices = odd_job
    indicator_names = [indicator.name for indicator in matrices.state.indicators]

    def to_dense_row(row):
        numeric_values = [row[name] for name in NUMERIC_FEATURES]
        return (
            row.customer_id,
            *numeric_values,
            *[float(name in row.active) for name in indicator_names],
            row.churn,
        )

    assert matrices.train.columns == matrices.test.columns
    assert (
        "gender_Female" in matrices.train.columns
        and matrices.train.columns[-1] == "churn"
    )
    assert_same_rows(matrices.train, [to_dense_row(row) for row in rows if row.sampled])
    assert_same_rows(
        matrices.test, [to_dense_row(row) for row in rows if row.side == "test"]
    )


def test_rerun_exports_identical_matrices(spark, odd_dir, odd_job):
    _, matrices = odd_job
    exported_df = features.processed_export(spark, odd_dir)
    assert_same_rows(exported_df.where("side = 'train'").drop("side"), matrices.train)
    assert_same_rows(exported_df.where("side = 'test'").drop("side"), matrices.test)


def test_label_correlations_match_numpy_on_train_matrix(spark, odd_dir, odd_job):
    _, matrices = odd_job
    train_pdf = matrices.train.toPandas()
    actual = sorted(
        features.label_correlation(spark, odd_dir).collect(),
        key=lambda row: row.rank_no,
    )
    expected = []
    for name, column in matrices.state.matrix_columns.items():
        has_variance = train_pdf[column].nunique() > 1
        coefficient = (
            float(np.corrcoef(train_pdf[column], train_pdf.churn)[0, 1])
            if has_variance
            else None
        )
        expected.append((name, len(train_pdf), coefficient))
    assert_same_rows([row[:3] for row in actual], expected)
    assert actual == sorted(
        actual,
        key=lambda row: (row.correlation is None, -(row.correlation or 0), row.feature),
    )


def test_holdout_rows_do_not_leak_into_feature_state_or_train_matrix(
    spark, odd_dir, odd_job
):
    _, matrices = odd_job
    train_df, test_df = split_labelled(read_customers(spark, odd_dir))
    modified_test_df = test_df.withColumns(
        {"tenure": lit(999), "gender": lit("New"), "churn": lit(1)}
    )
    holdout = Holdout.fit(train_df.unionByName(modified_test_df).drop("side"))
    assert holdout.state == matrices.state
    assert replace(holdout.state, spend_fill=0.0) != matrices.state
    assert_same_rows(holdout.matrices().train, matrices.train)


def test_division_by_zero_imputes_median_in_training_and_zero_in_scoring(spark):
    spend_usage_pairs = [(10.0, 1), (20.0, 1), (30.0, 1), (40.0, 0)]
    rows = [
        make_customer_row(
            1, total_spend=spend, usage_frequency=usage, last_interaction=0
        )
        for spend, usage in spend_usage_pairs
    ]
    customers_df = create_literal_df(spark, rows, SCHEMAS["customer_churn"])
    unscaled_state = replace(FeatureState.fit(customers_df), scales={})
    ratio_columns = ["spend_per_usage", "payment_delay_ratio"]
    assert unscaled_state.for_training(customers_df).select(*ratio_columns).collect()[
        -1
    ] == (20, 0)
    assert unscaled_state.for_scoring(customers_df).select(*ratio_columns).collect()[
        -1
    ] == (0, 0)


def test_rerun_with_different_column_roles_overwrites_matrices_and_state(
    spark, odd_dir, tmp_path
):
    source_path = str(tmp_path / "renamed")
    output_dir = str(tmp_path / "out")
    customers_df = read_customers(spark, odd_dir)
    customers_df.withColumnsRenamed(
        {"customer_id": "id", "churn": "left"}
    ).write.parquet(source_path)
    prepare_matrices(
        spark,
        source_path,
        output_dir,
        ColumnRoles("id", "left", ("age", "at_risk"), ("age_group",)),
    )
    prepare_matrices(
        spark, source_path, output_dir, ColumnRoles("id", "left", ("tenure",), ())
    )
    assert read_prepared(spark, output_dir).train.columns == ["id", "tenure", "left"]


def test_key_and_label_columns_cannot_be_features():
    with pytest.raises(ValueError, match="churn"):
        ColumnRoles(numeric=("age", "churn"))


def test_high_cardinality_feature_is_prepared_and_scored_without_truncation(
    spark, tmp_path
):
    # Customer ID 1 hashes to the train split.
    rows = [make_customer_row(1, subscription_type=f"plan {n}") for n in range(10_001)]
    rows += [make_customer_row(n, 1, subscription_type="zz last") for n in range(100)]
    source_path = write_rows(tmp_path / "customers.parquet", "customer_churn", rows)
    prepared_df = prepare_matrices(spark, source_path, str(tmp_path)).where(
        "side = 'train'"
    )
    state = FeatureState.load(spark, str(tmp_path / "state"))
    train_df, _ = split_labelled(spark.read.parquet(source_path))
    subscription_types = sorted({row.subscription_type for row in train_df.collect()})
    assert (
        state.categories["subscription_type"] == subscription_types
        and len(subscription_types) > 10_000
    )
    assert prepared_df.where(size("active") != 5).isEmpty()
    assert (
        len(pq.ParquetDataset(tmp_path / "train").schema)
        == len(state.matrix_columns) + 2
    )

    model = ChurnModel.fit(Boosting(n_estimators=2), state, state.vectors(train_df))
    scored_df = (
        model.score(train_df).groupBy("prediction").agg(F.min("subscription_type"))
    )
    assert dict(scored_df.collect()) == {0: subscription_types[0], 1: "zz last"}


def test_sparse_vectors_match_vectors_assembled_from_written_matrix(
    spark, odd_dir, odd_job
):
    _, matrices = odd_job
    sparse_df = Holdout.fit(read_customers(spark, odd_dir)).vectors().test
    assembled_df = matrices.state.with_vector(matrices.test).select(sparse_df.columns)
    assert sparse_df.exceptAll(assembled_df).isEmpty()


def test_segment_thresholds_round_trip_through_save_load(spark, tmp_path):
    thresholds = SegmentThresholds(3.25, 2.5, None)
    thresholds.save(spark, str(tmp_path / "thresholds"))
    assert SegmentThresholds.load(spark, str(tmp_path / "thresholds")) == thresholds
