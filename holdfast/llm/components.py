"""Distributed connected components, computed without collecting the graph to the driver."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from holdfast.operators.joins import Lookup
from holdfast.sources.workspace import stage


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge from each non-root node to its root, preserving connectivity."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into."""
    joined_df = mapping.join(df.withColumn("merged", col(column)), ["merged"], "left")
    return joined_df.withColumn(column, coalesce("into", column)).select(*df.columns)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its component ``root``, given edges (``a``, ``b``).

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This
    removes a constant fraction of nodes on average, so even a long chain takes a logarithmic number
    of iterations (Łącki, Mirrokni and Włodarczyk, 2018). To avoid skew, neighbours of high-degree
    nodes are reduced by partial aggregation, never collected, and joins are broadcast or salted.
    """
    mappings = []
    for iteration in count():
        edges_df = stage(edges_df.filter(col("a") != col("b")), "links")
        if edges_df.isEmpty():
            break
        ranks = {endpoint: xxhash64(endpoint, lit(iteration)) for endpoint in "ab"}
        candidates_df = edges_df.select(
            explode(array("a", "b")).alias("merged"),
            when(ranks["a"] < ranks["b"], col("a")).otherwise(col("b")).alias("into"),
            least(*ranks.values()).alias("rank"),
        )
        mappings.append(
            Lookup.of(
                candidates_df.groupBy("merged").agg(
                    min_by("into", "rank").alias("into")
                )
            )
        )
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", mappings[-1]), "b", mappings[-1]
        )
        edges_df = (
            edges_df.select(least("a", "b"), greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )
    if not mappings:
        return edges_df.select(col("a").alias("node"), col("b").alias("root"))
    roots_df = mappings[0].table.toDF("node", "root")
    for mapping in mappings[1:]:
        roots_df = _relabel_nodes(roots_df, "root", mapping)
    return roots_df
