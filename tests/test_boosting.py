"""Tests for boosting correctness, model quality, and reproducibility across cluster sizes."""

import math
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql.functions import col, lit, udf, when

from holdfast.ml.boosting import (
    FitSpec,
    _Pass,
    _FitStep,
    _summed_over_blocks,
    _Tile,
    _View,
    boost,
)
from holdfast.ml.datasets import Holdout
from holdfast.ml.histograms import (
    GRADIENT_SCALE,
    NO_SPLITS,
    Binning,
    find_best_splits,
    build_gradient_histogram,
)
from holdfast.ml.learners import Boosting, Forest, Tree
from holdfast.ml.model import ChurnModel
from holdfast.plans.preparation import read_prepared
from holdfast.queries import models
from holdfast.sources.tables import read_customers, read_table
from tests.support import pairwise_auc


@pytest.mark.parametrize("min_rows", [1, 25, 51])
def test_best_split_minimizes_squared_error(min_rows):
    rng = np.random.default_rng(min_rows)
    numeric = rng.integers(0, 6, (2, 100))
    categorical = rng.integers(0, 4, (1, 100))
    gradients = rng.integers(-GRADIENT_SCALE, GRADIENT_SCALE, 100)
    binning = Binning([np.arange(5) + 0.5] * 2, [3])
    bins = binning.apply(numeric, categorical)
    histogram = build_gradient_histogram(
        [NO_SPLITS], bins, gradients, binning.starts[-1]
    )

    def squared_error(mask):
        return np.var(gradients[mask] / GRADIENT_SCALE) * mask.sum()

    split_masks = [row > threshold for row in numeric for threshold in range(5)]
    split_masks += [categorical[0] == c for c in (1, 2, 3)]
    gains = [
        squared_error(s | ~s) - squared_error(s) - squared_error(~s)
        for s in split_masks
        if min(sum(s), sum(~s)) >= min_rows
    ]
    assert find_best_splits(*histogram, binning, min_rows)[1] == pytest.approx(
        [max(gains, default=0)]
    )


@pytest.mark.parametrize("n_rows", [0, 1, 200])
def test_histograms_match_row_by_row_sums(n_rows):
    rng = np.random.default_rng(n_rows)
    binning = Binning([np.arange(5) + 0.5], [3])
    bins = binning.apply(
        rng.integers(0, 6, (1, n_rows)), rng.integers(0, 4, (1, n_rows))
    )
    gradients = rng.integers(-GRADIENT_SCALE, GRADIENT_SCALE, n_rows)
    splits = np.array([[0, 0, 0, 2, 5], [1, 1, 1, 8, 8]])
    expected = np.zeros((2, 4, 10), np.int64)
    for (numeric_bin, category_bin), gradient in zip(bins.T, gradients):
        leaf = 0 if numeric_bin < 2 else 2 if category_bin == 8 else 1
        for row in (leaf, 3):
            expected[:, row, [numeric_bin, category_bin]] += [[gradient], [1]]
    assert np.array_equal(
        build_gradient_histogram([splits, NO_SPLITS], bins, gradients, 10), expected
    )


@pytest.mark.parametrize(("n_categories", "n_bytes"), [(5, 1), (255, 1), (300, 2)])
@pytest.mark.parametrize("n_rows", [0, 300, 40_000])
def test_feature_bundling_and_shared_cells_preserve_histograms(
    n_rows, n_categories, n_bytes
):
    rng = np.random.default_rng(n_rows)
    bin_counts = [200, 2, 100, 3, 7, 1, n_categories + 1]
    binning = Binning(
        [np.arange(n_bins - 1) + 0.5 for n_bins in bin_counts[:-1]], [n_categories]
    )
    local_bins = np.array([rng.integers(0, n_bins, n_rows) for n_bins in bin_counts])
    bins = binning.apply(local_bins[:-1], local_bins[-1:])
    global_bins = local_bins + binning.starts[:-1, None]
    gradients = rng.integers(-GRADIENT_SCALE, GRADIENT_SCALE, n_rows)
    trees, expected = [], []
    for n_splits in (0, 1, 3, 7, 15, 300):
        splits, leaves = [], np.zeros(n_rows, int)
        for split_index, feature in enumerate(rng.choice([0, 1, 2, 3, 4, 6], n_splits)):
            first_bin = binning.starts[feature] + rng.integers(1, bin_counts[feature])
            leaf = rng.integers(split_index + 1)
            last_bin = binning.lasts[first_bin]
            leaves[
                (leaves == leaf)
                & (global_bins[feature] >= first_bin)
                & (global_bins[feature] <= last_bin)
            ] += (split_index + 1 - leaf)
            splits.append((split_index, leaf, feature, first_bin, last_bin))
        sums = np.zeros((2, n_splits + 1, binning.starts[-1]), np.int64)
        for feature_bins in global_bins:
            np.add.at(sums[0], (leaves, feature_bins), gradients)
            np.add.at(sums[1], (leaves, feature_bins), 1)
        trees.append(np.array(splits, np.int32).reshape(-1, 5))
        expected.append(sums)
    assert bins.itemsize == n_bytes and len(binning.bundles) <= 4
    actual = build_gradient_histogram(
        trees, bins, gradients, binning.starts[-1], binning.bundles
    )
    assert np.array_equal(actual, np.hstack(expected))


def test_leaf_values_are_newton_steps_from_previous_trees(spark, prepared):
    matrices = read_prepared(spark, prepared)
    settings = Boosting(0.3, 14, 7, lambda_l2=2.0)
    model = ChurnModel.fit(settings, matrices.state, matrices.train).classifier
    rows = matrices.state.with_vector(matrices.train).select("features", "churn")
    rows = model.setLeafCol("leaves").transform(rows).collect()
    labels = np.array([row.churn for row in rows])
    margins = np.zeros(len(rows))
    for tree, leaves in zip(
        model.trees, np.array([row.leaves for row in rows]).T, strict=True
    ):
        probs = 1 / (1 + np.exp(-margins))
        assert len(set(leaves)) <= settings.num_leaves
        for leaf_mask in (leaves == leaf for leaf in set(leaves)):
            step = (
                0.3
                * (labels - probs)[leaf_mask].sum()
                / ((probs * (1 - probs))[leaf_mask].sum() + 2)
            )
            assert leaf_mask.sum() >= settings.min_data_in_leaf
            assert tree.predict(rows[leaf_mask.argmax()].features) == pytest.approx(
                step, abs=1e-6
            )
            margins[leaf_mask] += step
    assert [row.probability[1] for row in rows] == pytest.approx(
        1 / (1 + np.exp(-margins)), 1e-5
    )


def test_single_fit_uses_all_cores_and_produces_same_model(
    spark, prepared, monkeypatch
):
    matrices = read_prepared(spark, prepared)
    partition_counts = []
    train_df = matrices.train.crossJoin(
        spark.range(45_000 // matrices.train.count())
    ).drop("id")

    def spy_summed_over_blocks(sums, *sizes):
        partition_counts.append(sums.getNumPartitions())
        return _summed_over_blocks(sums, *sizes)

    def fit_and_score(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        model = ChurnModel.fit(Boosting(0.3, 2, 4), matrices.state, train_df)
        assert partition_counts[-1] == n_cores
        return sorted(model.score_matrix(matrices.test).collect())

    monkeypatch.setattr(
        "holdfast.ml.boosting._summed_over_blocks", spy_summed_over_blocks
    )
    assert fit_and_score(4) == fit_and_score(1)


def test_probabilities_are_independent_of_cores_and_partitions(
    spark, large_dir, monkeypatch
):
    def fit_and_score(n_cores, n_partitions, block_rows):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        monkeypatch.setattr("holdfast.ml.boosting.BLOCK_ROWS", block_rows)
        monkeypatch.setattr("holdfast.ml.boosting._BLOCKS_PER_SUM", 2)
        matrices = Holdout.fit(
            read_customers(spark, large_dir).repartition(n_partitions)
        ).vectors()
        learners = Boosting(n_estimators=5), Forest(n_estimators=2), Tree()
        fitted_models = [
            ChurnModel.fit(learner, matrices.state, matrices.train)
            for learner in learners
        ]
        return [
            sorted(model.score_matrix(matrices.test).collect())
            for model in fitted_models
        ]

    assert fit_and_score(4, 3, 100_000) == fit_and_score(8, 7, 30_000)


@pytest.fixture(scope="module")
def matrices(spark, medium_dir):
    return Holdout.fit(read_customers(spark, medium_dir)).vectors()


@pytest.fixture(scope="module")
def production(matrices):
    return ChurnModel.fit(Boosting(), matrices.state, matrices.train)


def test_contributions_sum_to_log_odds_and_identify_known_risk_factors(
    spark, medium_dir, production
):
    customers_df = read_table(spark, medium_dir, "new_customers")
    explanations = {
        row.row_id: row for row in production.explain(customers_df, "row_id").collect()
    }
    assert len({row.baseline for row in explanations.values()}) == 1
    for _, probability, *contributions in explanations.values():
        assert 1 / (1 + math.exp(-sum(contributions))) == pytest.approx(
            probability, abs=1e-9
        )

    def mean_difference(condition, column):
        matching_ids = {row.row_id for row in customers_df.filter(condition).collect()}
        means = [
            fmean(explanations[row_id][column] for row_id in ids)
            for ids in (matching_ids, explanations.keys() - matching_ids)
        ]
        return means[0] - means[1]

    assert mean_difference("support_calls >= 5", "probability") >= 0.3
    assert mean_difference("support_calls >= 5", "support_calls") >= 0.75
    assert mean_difference("payment_delay > 20", "payment_delay") >= 0.75
    assert mean_difference("contract_length = 'Monthly'", "contract_length") >= 0.75


def test_importance_covers_all_features_and_splits(spark, production):
    rows = production.importance(spark).orderBy("rank_no").collect()
    importances = {row.feature: row.importance for row in rows}
    assert importances.keys() == production.state.matrix_columns.keys()
    assert (
        sum(row.n_splits for row in rows)
        == (production.classifier.totalNumNodes - 200) / 2
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["support_calls"] > max(
        0.03, sum(value for name, value in importances.items() if "gender" in name)
    )
    assert (
        next(name for name in importances if "contract" in name)
        == "contract_length_Monthly"
    )


def test_per_tree_forest_scoring_matches_spark_exactly(spark, prepared, monkeypatch):
    matrices = read_prepared(spark, prepared)
    model = ChurnModel.fit(Forest(15, max_depth=6), matrices.state, matrices.train)
    spark_predictions = model.classifier.transform(
        matrices.state.with_vector(matrices.test)
    ).collect()
    monkeypatch.setattr(RandomForestClassificationModel, "transform", None)
    monkeypatch.setattr("holdfast.ml.forests._VALUES_AT_ONCE", 1000)
    predictions = (
        model.score_matrix(matrices.test).select("customer_id", "probability").collect()
    )
    assert sorted(predictions) == sorted(
        (row.customer_id, row.probability[1]) for row in spark_predictions
    )


def test_default_weighted_model_meets_min_auc_and_recall(spark, small_dir):
    predictions = models.train_weighted(spark, small_dir).collect()
    assert pairwise_auc((row.churn, row.probability) for row in predictions) >= 0.78
    assert fmean(row.prediction for row in predictions if row.churn) >= 0.5


def test_default_cross_validation_meets_min_auc(spark, small_dir):
    assert models.cross_validate(spark, small_dir).first().mean_auc >= 0.78


def test_default_compared_models_meet_min_auc(spark, small_dir):
    min_aucs = {"tree": 0.59, "forest": 0.76, "boosted": 0.78, "tuned": 0.78}
    aucs = dict(
        models.compare_models(spark, small_dir).select("model", "auc").collect()
    )
    assert all(aucs[name] >= min_auc for name, min_auc in min_aucs.items()), aucs


def test_full_random_search_ranks_all_trials_and_meets_min_auc(spark, small_dir):
    trials = models.random_search(spark, small_dir).orderBy("rank_no").collect()
    assert [(row.rank_no, len(row.fold_aucs)) for row in trials] == [
        (n + 1, 5) for n in range(60)
    ]
    assert min(trials[0].mean_auc, trials[0].test_auc) >= 0.78


def test_binning_named_columns_without_vectors_produces_same_model(
    spark, odd_dir, monkeypatch
):
    matrices = Holdout.fit(read_customers(spark, odd_dir)).matrices()
    has_features_per_call = []
    map_in_arrow = type(matrices.train).mapInArrow

    def spy_map_in_arrow(df, *args):
        has_features_per_call.append("features" in df.columns)
        return map_in_arrow(df, *args)

    def fit_and_score(train_df):
        model = ChurnModel.fit(
            Boosting(0.3, 3, min_data_in_leaf=2), matrices.state, train_df
        )
        return sorted(model.score_matrix(matrices.test).collect())

    monkeypatch.setattr(type(matrices.train), "mapInArrow", spy_map_in_arrow)
    assert fit_and_score(matrices.train) == fit_and_score(
        matrices.state.with_vector(matrices.train)
    )
    assert has_features_per_call == [False, True]


@pytest.mark.parametrize(("num_leaves", "min_rows"), [(31, 10**6), (31, 1), (200, 1)])
def test_contributions_sum_to_log_odds_for_any_tree_size_with_one_spark_traversal(
    spark, prepared, odd_dir, monkeypatch, num_leaves, min_rows
):
    matrices = read_prepared(spark, prepared)
    settings = Boosting(0.3, 3, num_leaves, min_data_in_leaf=min_rows)
    model = ChurnModel.fit(settings, matrices.state, matrices.train)
    monkeypatch.setattr(GBTClassificationModel, "setLeafCol", None)
    customers_df = read_table(spark, odd_dir, "new_customers")
    explanations = model.explain(customers_df, "row_id").collect()
    assert len(explanations) == customers_df.count()
    for _, probability, *contributions in explanations:
        assert 1 / (1 + math.exp(-sum(contributions))) == pytest.approx(
            probability, abs=1e-12
        )


def test_builds_vectors_only_for_rows_sampled_for_bin_edges(spark, prepared):
    matrices = read_prepared(spark, prepared)
    vector_count = spark.sparkContext.accumulator(0)
    state = matrices.state
    n_rows = matrices.train.count()
    with_nulls_df = matrices.train.withColumn(
        "age", when(col("customer_id") % 3 > 0, col("age"))
    )
    train_df = state.with_vector(state.with_compact_form(with_nulls_df)).withColumn(
        "fold", lit(0)
    )
    fit_spec = FitSpec(
        Boosting(n_estimators=0, bin_rows=n_rows // 10),
        dict.fromkeys((0, 1), n_rows // 2),
    )

    def compute_bin_edges(vectors_df):
        (binning,) = boost(vectors_df, state.layout, [fit_spec]).binnings
        return [feature_edges.tolist() for feature_edges in binning.edges]

    counting_udf = udf(
        lambda vector: vector_count.add(1) or vector,
        train_df.schema["features"].dataType,
    )
    assert compute_bin_edges(
        train_df.withColumn("features", counting_udf("features"))
    ) == compute_bin_edges(train_df.drop("compact"))
    assert 0 < vector_count.value < n_rows / 2


def test_fits_on_same_rows_evaluate_each_split_once():
    accessed_features = []

    class WatchedBins(np.ndarray):
        def __getitem__(self, feature):
            accessed_features.append(feature)
            return np.asarray(self)[feature]

    bins = np.array([[0, 1, 1], [3, 2, 3]], np.uint8).view(WatchedBins)
    tree = np.array([[0, 0, 0, 1, 1], [1, 1, 1, 3, 3]]), np.array([1.0, 2.0, 4.0])
    fit_specs = [
        FitSpec(Boosting(learning_rate), {0: 1, 1: 2})
        for learning_rate in (0.1, 0.2, 0.3)
    ]
    steps = dict.fromkeys(range(len(fit_specs)), _FitStep([tree, tree], [], [], []))
    views = {fit_specs[0].view: _View(bins, np.array([0, 1, 1]))}
    training_pass = _Pass(fit_specs, {}, 1, 1, 3).with_steps(steps)
    (tile,) = training_pass.advanced(
        0, [_Tile(views, dict.fromkeys(steps, np.zeros(3)))]
    )
    assert [margins.tolist() for margins in tile.margins.values()] == [[2, 4, 8]] * len(
        fit_specs
    )
    assert accessed_features == [0, 1]
