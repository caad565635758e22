"""Export gradient-boosted trees to Spark ML, and compute scores and feature attributions."""

import json
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    java_method,
    lit,
    row_number,
    try_divide,
    unwrap_udt,
    zeroifnull,
)

from holdfast.ml.features import VectorLayout
from holdfast.ml.histograms import FIRST, LEAF, Binning, GrownTree
from holdfast.ml.leaves import LeafFinder
from holdfast.schema import LABEL
from holdfast.session import run_concurrently
from holdfast.sources.code import ship_package
from holdfast.sources.folders import child
from holdfast.sources.tables import create_literal_df, write_json_document, write_table
from holdfast.sources.workspace import staging_scope, new_staging_folder

# Spark's GBT classifier doubles the weighted sum of its trees to get log odds.
_TREE_WEIGHT = 0.5
_CACHE_BLOCK_ROWS = 2**10
# Schema of a tree node in Spark ML's persistence format.
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def _quantize_leaves(trees: Sequence[GrownTree], prior: float) -> list[GrownTree]:
    """Add ``prior`` to the first tree and round leaf values so that any sum is representable.

    Summation is then exact, so a score does not depend on the order in which trees are added.
    """
    values = [
        tree.values + (0.0 if tree_id else prior) for tree_id, tree in enumerate(trees)
    ]
    ulp = math.ulp(1 + sum(np.abs(v).max() for v in values))
    return [
        tree._replace(values=np.rint(v / ulp) * ulp) for tree, v in zip(trees, values)
    ]


def _iter_nodes(tree: GrownTree, binning: Binning) -> Iterator[tuple]:
    """Yield a tree's nodes, with the children of split ``i`` numbered ``2i + 1`` and ``2i + 2``.

    An internal node predicts the mean of its leaf values, weighted by training row count.
    """
    node_by_leaf, split_by_node = {0: 0}, {}
    for split_idx, leaf in enumerate(tree.splits[:, LEAF].tolist()):
        split_by_node[node_by_leaf[leaf]] = split_idx
        node_by_leaf[leaf], node_by_leaf[split_idx + 1] = (
            2 * split_idx + 1,
            2 * split_idx + 2,
        )
    sizes = {node: int(tree.sizes[leaf]) for leaf, node in node_by_leaf.items()}
    values = {node: float(tree.values[leaf]) for leaf, node in node_by_leaf.items()}
    for node in reversed(range(2 * len(tree.splits) + 1)):
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if (split_idx := split_by_node.get(node)) is not None:
            left, right = 2 * split_idx + 1, 2 * split_idx + 2
            sizes[node] = sizes[left] + sizes[right]
            values[node] = (
                values[left] * sizes[left] + values[right] * sizes[right]
            ) / sizes[node]
            feature_idx, threshold = binning.as_threshold(tree.splits[split_idx, FIRST])
            split_fields = (
                tree.gains[split_idx] / sizes[node],
                left,
                right,
                (feature_idx, [threshold], -1),
            )
        moments = [sizes[node] * values[node] ** power for power in range(3)]
        yield node, values[node], 0.0, moments, sizes[node], *split_fields


def to_spark_model(
    spark: SparkSession, trees: Sequence[GrownTree], binning: Binning, prior: float
) -> GBTClassificationModel:
    """Convert the trees to a native Spark ML classifier with JVM scoring and standard persistence.

    The trees are written in Spark ML's format and loaded back. The ``prior`` log odds are added to
    the first tree.
    """

    def build_metadata(model_class: str, uid: str) -> dict:
        common = {"timestamp": 0, "sparkVersion": spark.version, "defaultParamMap": {}}
        params = {"paramMap": {"impurity": "variance", "labelCol": LABEL}}
        return {
            "class": f"org.apache.spark.ml.{model_class}",
            "uid": uid,
            **common,
            **params,
        }

    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(_quantize_leaves(trees, prior))
        for node in _iter_nodes(tree, binning)
    ]
    tree_metadata = json.dumps(
        build_metadata("regression.DecisionTreeRegressionModel", "tree")
    )
    tree_rows = [
        (tree_id, tree_metadata, _TREE_WEIGHT) for tree_id in range(len(trees))
    ]
    n_features = len(binning.edges) + sum(binning.category_counts)
    metadata = build_metadata("classification.GBTClassificationModel", "boosted")
    tables = {
        "data": create_literal_df(spark, nodes, _NODE_SCHEMA),
        "treesMetadata": create_literal_df(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
    }
    with staging_scope():
        folder = new_staging_folder(spark, "boosted-trees")
        sizes = {"numFeatures": n_features, "numTrees": len(trees)}
        writes = [
            partial(write_table, df.coalesce(1), child(folder, n))
            for n, df in tables.items()
        ]
        writes.append(
            partial(
                write_json_document, spark, metadata | sizes, child(folder, "metadata")
            )
        )
        run_concurrently(spark, writes)
        return GBTClassificationModel.load(folder)


def read_model_nodes(spark: SparkSession, model: Model) -> DataFrame:
    """Save a tree ensemble to a staging folder and read back its nodes with their ``treeID``."""
    folder = new_staging_folder(spark, "tree-nodes")
    model.save(folder)
    return spark.read.parquet(child(folder, "data")).select("treeID", "nodeData.*")


def _collect_trees(
    spark: SparkSession, model: GBTClassificationModel
) -> list[dict[int, dict]]:
    """Collect each tree's nodes to the driver, keyed by node ID."""
    trees = [{} for _ in range(model.getNumTrees)]
    with staging_scope():
        for node in read_model_nodes(spark, model).toArrow().to_pylist():
            trees[node["treeID"]][node["id"]] = node
    return trees


def feature_importance(
    spark: SparkSession, model: GBTClassificationModel, feature_names: Sequence[str]
) -> DataFrame:
    """Rank features by their share of the total split gain."""
    split_stats_df = (
        read_model_nodes(spark, model)
        .groupBy(col("split.featureIndex").alias("place"))
        .agg(
            count("*").alias("n_splits"),
            F.sum(col("gain") * col("rawCount")).alias("gain"),
        )
    )
    features_df = create_literal_df(
        spark, enumerate(feature_names), "place int, feature string"
    )
    all_features_window = Window.partitionBy()
    importance = zeroifnull(try_divide("gain", F.sum("gain").over(all_features_window)))
    importance_df = features_df.join(split_stats_df, "place", "left").select(
        "feature",
        zeroifnull("n_splits").alias("n_splits"),
        importance.alias("importance"),
    )
    rank_window = all_features_window.orderBy(desc("importance"), "feature")
    return importance_df.withColumn("rank_no", row_number().over(rank_window))


def _leaf_contributions(
    nodes: dict[int, dict], group_ids: Sequence[int], width: int
) -> np.ndarray:
    """Return one row per leaf, left to right: the root value, then each group's contribution."""
    leaves = []
    stack = [(nodes[0], np.eye(1, width)[0] * nodes[0]["prediction"])]
    while stack:
        node, contribs = stack.pop()
        if node["leftChild"] < 0:
            leaves.append(contribs)
            continue
        group_mask = np.eye(1, width, 1 + group_ids[node["split"]["featureIndex"]])[0]
        for branch in (nodes[node["rightChild"]], nodes[node["leftChild"]]):
            stack.append(
                (
                    branch,
                    contribs + group_mask * (branch["prediction"] - node["prediction"]),
                )
            )
    return np.array(leaves)


def with_contributions(
    vectors_df: DataFrame, model: GBTClassificationModel, group_widths: Sequence[int]
) -> DataFrame:
    """Add ``contributions``: the baseline log odds, then each feature group's contribution.

    ``group_widths`` gives the number of vector elements in each group. At each split on the
    decision path, the change in expected log odds is attributed to the split feature, so the
    contributions sum to the model's log odds. They are precomputed in a per-leaf lookup table.
    """
    ship_package(vectors_df.sparkSession)
    trees = _collect_trees(vectors_df.sparkSession, model)
    finder = LeafFinder.of(trees)
    group_ids = np.repeat(np.arange(len(group_widths)), group_widths)
    tables = [
        2 * weight * _leaf_contributions(nodes, group_ids, 1 + len(group_widths))
        for nodes, weight in zip(trees, model.treeWeights)
    ]

    def sum_contributions(features: pa.Array) -> pa.Array:
        leaves_by_tree = np.hstack([leaves.T for leaves in finder.leaves(features)])
        contribs = np.zeros((len(features), 1 + len(group_widths)))
        for block in (
            slice(n, n + _CACHE_BLOCK_ROWS)
            for n in range(0, len(contribs), _CACHE_BLOCK_ROWS)
        ):
            for table, leaves in zip(tables, leaves_by_tree):
                contribs[block] += table.take(leaves[block], axis=0)
        return pa.ListArray.from_arrays(
            np.arange(len(contribs) + 1) * contribs.shape[1], contribs.ravel()
        )

    contributions = arrow_udf(sum_contributions, "array<double>")(
        unwrap_udt("features")
    )
    return vectors_df.withColumn("contributions", contributions)


def _leaf_values(nodes: dict[int, dict], node_id: int) -> list[float]:
    """Return the leaf values of the subtree rooted at ``node_id``, from left to right."""
    node = nodes[node_id]
    if node["leftChild"] < 0:
        return [node["prediction"]]
    return _leaf_values(nodes, node["leftChild"]) + _leaf_values(
        nodes, node["rightChild"]
    )


def _flatten_leaf_log_odds(
    trees: Sequence[dict[int, dict]], weights: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf log odds of all trees as a flat array, and each tree's offset into it."""
    tables = [
        2 * weight * np.array(_leaf_values(tree, 0))
        for tree, weight in zip(trees, weights)
    ]
    return np.concatenate(tables), np.cumsum([0, *map(len, tables[:-1])])


def boosted_probability(
    spark: SparkSession, model: GBTClassificationModel, layout: VectorLayout
) -> Column:
    """Compute churn probability from ``compact``, vectorizing the leaf lookup across all trees."""
    ship_package(spark)
    trees = _collect_trees(spark, model)
    finder = LeafFinder.of(trees).compacted(layout)
    values, offsets = _flatten_leaf_log_odds(trees, model.treeWeights)
    width = layout.n_numbers + len(layout.category_counts)

    def sum_log_odds(compact: pa.Array) -> pa.Array:
        rows = compact.flatten().to_numpy().reshape(len(compact), width)
        sums = [
            values.take(leaves + offsets).sum(axis=1)
            for leaves in finder.dense_leaves(rows)
        ]
        return pa.array(np.concatenate([[], *sums]))

    # Mark the UDF nondeterministic so the optimizer does not repeat it for each dependent column.
    log_odds = arrow_udf(sum_log_odds, "double").asNondeterministic()("compact")
    # Match Spark ML's formula and exp(); the SQL and NumPy versions can differ in the last bit.
    odds = java_method(lit("java.lang.Math"), lit("exp"), log_odds).cast("double")
    return 1 - 1 / (1 + odds)


def mean_log_loss_by_iteration(
    vectors_df: DataFrame, model: GBTClassificationModel
) -> list[float]:
    """Return the mean log loss on labelled ``features`` vectors after each boosting iteration."""
    ship_package(vectors_df.sparkSession)
    trees = _collect_trees(vectors_df.sparkSession, model)
    finder = LeafFinder.of(trees)
    values, offsets = _flatten_leaf_log_odds(trees, model.treeWeights)

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses, n_rows = np.zeros(len(offsets)), 0
        for batch in batches:
            signs = 1.0 - 2 * batch[LABEL].to_numpy()[:, None]
            n_rows = n_rows + len(batch)
            for leaves in finder.leaves(batch["features"]):
                neg_margins = (
                    values.take(leaves + offsets).cumsum(axis=1) * signs[: len(leaves)]
                )
                losses += (
                    np.maximum(neg_margins, 0) + np.log1p(np.exp(-abs(neg_margins)))
                ).sum(axis=0)
                signs = signs[len(leaves) :]
        sums = {
            "tree": np.arange(len(losses)),
            "loss": losses,
            "n": np.full(len(losses), n_rows),
        }
        yield pa.record_batch(sums)

    unwrapped_df = vectors_df.select(unwrap_udt("features").alias("features"), LABEL)
    losses_df = unwrapped_df.mapInArrow(
        sum_partition_losses, "tree bigint, loss double, n bigint"
    )
    totals = {
        tree: sums
        for tree, *sums in losses_df.groupBy("tree").sum("loss", "n").collect()
    }
    ordered_totals = [totals.get(tree, (0, 0)) for tree in range(len(trees))]
    return [loss / n_rows if n_rows else math.nan for loss, n_rows in ordered_totals]
