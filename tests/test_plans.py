"""Test the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from holdfast.ml.datasets import Holdout
from holdfast.ml.learners import Boosting
from holdfast.ml.model import ChurnModel
from holdfast.operators.joins import Lookup
from holdfast.operators.sampling import with_draw
from holdfast.plans.preparation import prepare_matrices
from holdfast.queries import (
    evaluation,
    extracts,
    features,
    models,
    profiles,
    reports,
    requests,
    runs,
    sampling,
)
from holdfast.sources.tables import (
    read_customers,
    read_table,
    repartition_small_scan,
    table_path,
)
from holdfast.sources.workspace import stage


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def longest_method(configure, plan_of):
    """Measure a plan's largest generated method in bytes. The JVM's JIT limit is 8,000."""
    configure("spark.sql.adaptive.enabled", "false")

    def get_max_method_size(df):
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
        )

    return get_max_method_size


@pytest.fixture(scope="module")
def holdout(spark, odd_dir):
    return Holdout.fit(read_customers(spark, odd_dir))


def test_report_prunes_columns_and_aggregates_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(reports.churn_by_contract(spark, small_dir))
    assert "ReadSchema: struct<contract_length:string,churn:int>" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_valid_score_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(evaluation.confusion_matrix(spark, small_dir), "formatted")
    assert re.search(r"PushedFilters: .*In\(churn.*LessThanOrEqual\(score,1.0\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.prepare_scoring,
        profiles.outlier_rows,
        sampling.holdout_split,
        sampling.undersample_approx,
    ],
)
def test_fitted_transforms_avoid_shuffle(spark, small_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, small_dir))


def test_scoring_avoids_shuffle_and_python_udfs(
    spark, small_dir, model_folder, plan_of
):
    scored_df = ChurnModel.load(spark, model_folder).score(
        read_table(spark, small_dir, "new_customers")
    )
    assert not re.search("Exchange|Python", plan_of(scored_df))


def test_best_runs_applies_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert (
        len(
            re.findall(
                "WindowGroupLimit.*Partial", plan_of(runs.best_runs(spark, small_dir))
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        extracts.profile_extracts,
        requests.request_error_report,
        profiles.density_by_churn,
        features.prepare_scoring,
        evaluation.metrics_by_contract,
    ],
)
def test_complex_query_codegen_stays_within_jit_limit(
    spark, small_dir, configure, plan_of, query
):
    configure("spark.sql.adaptive.enabled", "false")
    result_df = query(spark, small_dir)
    assert not re.search("Python|CartesianProduct|NestedLoop", plan_of(result_df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result_df, "codegen"))
    assert max(map(int, method_sizes)) <= 8000


@pytest.mark.usefixtures("as_if_large")
def test_skewed_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(0, 24_000, 1, 8).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("id")
    )
    lookup = Lookup.of(spark.range(24_000))
    partition_sizes = (
        lookup.join(skewed_df, ["id"]).groupBy(spark_partition_id()).count().collect()
    )
    assert not lookup.fits_broadcast
    assert sum(row["count"] for row in partition_sizes) == 24_000
    assert max(row["count"] for row in partition_sizes) < 8000


def test_scan_with_many_files_is_not_repartitioned(spark, tmp_path):
    n_files = 2 * spark.sparkContext.defaultParallelism
    spark.range(0, 1000, 1, n_files).write.parquet(str(tmp_path / "t"))
    scan_df = spark.read.parquet(str(tmp_path / "t"))
    assert repartition_small_scan(scan_df) is scan_df


def test_feature_matrix_codegen_stays_within_jit_limit(holdout, longest_method):
    matrices = holdout.matrices()
    assert max(longest_method(matrices.train), longest_method(matrices.test)) <= 8000


def test_model_roundtrip_codegen_stays_within_jit_limit(spark, odd_dir, longest_method):
    assert (
        longest_method(models.model_roundtrip(spark, odd_dir, Boosting(n_estimators=1)))
        <= 8000
    )


def test_unbalanced_vector_codegen_stays_within_jit_limit(holdout, longest_method):
    matrices = holdout.vectors(balanced=False)
    assert max(longest_method(matrices.train), longest_method(matrices.test)) <= 8000


@pytest.mark.parametrize("n_copies", [7, 8, 30])
def test_with_draw_counts_duplicates_in_one_aggregation(
    spark, plan_of, monkeypatch, n_copies
):
    plans = []

    def capture_plan_and_stage(df, purpose):
        plans.append(plan_of(df))
        return stage(df, purpose)

    monkeypatch.setattr("holdfast.operators.sampling.stage", capture_plan_and_stage)
    duplicates_df = spark.range(3 * n_copies).select((col("id") % 3).alias("kind"))
    single_chunk_rows = sorted(with_draw(duplicates_df, "split", 1).collect())
    plans.clear()
    monkeypatch.setattr("holdfast.operators.sampling.COPIES_PER_CHUNK", 7)
    assert sorted(with_draw(duplicates_df, "split", 1).collect()) == single_chunk_rows
    assert len(set(single_chunk_rows)) == 3 * n_copies
    assert "".join(plans).count("partial_count") == 1


def test_preparation_caches_and_unpersists_train_split(
    spark, small_dir, plan_of, monkeypatch, tmp_path
):
    plans = []

    def capture_train_plan(df, location):
        if location.endswith("/train"):
            plans.append(plan_of(df))

    monkeypatch.setattr("holdfast.plans.preparation.write_table", capture_train_plan)
    result_df = prepare_matrices(
        spark, table_path(small_dir, "customer_churn"), str(tmp_path)
    )
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
    assert "InMemoryTableScan" not in plan_of(result_df)
