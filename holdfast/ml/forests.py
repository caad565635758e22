"""Cache-efficient batch scoring for large random forests.

Spark ML evaluates all trees for each row. A forest of deep trees is far larger than the CPU cache,
so nearly every node visit is a cache miss. This module scores a batch of rows one tree at a time.
Votes are summed in Spark ML's order, so the probabilities are bit-for-bit identical.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, unwrap_udt

from holdfast.ml.ensembles import read_model_nodes
from holdfast.ml.features import extract_vector_entries
from holdfast.schema import CLASSES
from holdfast.session import run_concurrently
from holdfast.sources.code import ship_package
from holdfast.sources.workspace import staging_scope

_VALUES_AT_ONCE = 2**22


class _Tree(NamedTuple):
    """Per-node feature index (-1 for leaves), threshold, child IDs and class probabilities."""

    places: np.ndarray
    thresholds: np.ndarray
    right_and_left: np.ndarray
    shares: np.ndarray

    def votes(self, values: np.ndarray) -> np.ndarray:
        """Return each row's leaf class probabilities; ``values`` has shape (features, rows)."""
        n_rows = values.shape[1]
        rows, nodes, leaves = np.arange(n_rows), *np.zeros((2, n_rows), np.intp)
        while len(rows):
            leaves[rows], feature_idx = nodes, self.places[nodes]
            if len(internal := np.flatnonzero(feature_idx >= 0)) < len(rows):
                rows = rows[internal]
                nodes = nodes[internal]
                feature_idx = feature_idx[internal]
            goes_left = (
                values.ravel()[feature_idx * n_rows + rows] <= self.thresholds[nodes]
            )
            nodes = self.right_and_left.ravel()[2 * nodes + goes_left]
        return self.shares.take(leaves, axis=0)


def _extract_trees(
    spark: SparkSession, grove: RandomForestClassificationModel
) -> list[_Tree]:
    nodes_df = read_model_nodes(spark, grove).select(
        "treeID",
        "id",
        "split.featureIndex",
        get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        "rightChild",
        "leftChild",
        *[col("impurityStats")[c].alias(f"weight{c}") for c in CLASSES],
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, ids, feature_idx, thresholds, right, left, *weights = [
        c.to_numpy() for c in table.columns
    ]
    total = sum(weights)
    probabilities = np.column_stack(weights) / np.where(total, total, 1)[:, None]
    children = np.column_stack([right, left]).astype(np.intp)
    columns = feature_idx.astype(np.intp), thresholds, children, probabilities
    roots = np.flatnonzero(ids == 0)
    return [*map(_Tree, *[np.split(column, roots[1:]) for column in columns])]


def forest_probability(
    spark: SparkSession, sub_forests: Sequence[RandomForestClassificationModel]
) -> Column:
    """Compute churn probability from ``features`` as the vote share across all ``sub_forests``."""
    ship_package(spark)
    with staging_scope():
        forest = run_concurrently(
            spark, [partial(_extract_trees, spark, model) for model in sub_forests]
        )
    width = sub_forests[0].numFeatures
    block_size = max(_VALUES_AT_ONCE // width, 1)

    def score(vectors: pa.Array) -> pa.Array:
        probabilities = np.empty(len(vectors))
        for block in (
            slice(start, start + block_size)
            for start in range(0, len(vectors), block_size)
        ):
            row_idx, feature_idx, entries = extract_vector_entries(vectors[block])
            values = np.zeros((width, len(vectors[block])))
            values[feature_idx, row_idx] = entries
            votes = sum(sum(tree.votes(values) for tree in trees) for trees in forest)
            probabilities[block] = votes[:, 1] / votes.sum(axis=1)
        return pa.array(probabilities)

    # Mark the UDF nondeterministic so the optimizer does not repeat it for each dependent column.
    return arrow_udf(score, "double").asNondeterministic()(unwrap_udt("features"))
