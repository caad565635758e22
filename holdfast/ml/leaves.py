"""Vectorised leaf index lookup for a batch of rows across all trees of a boosted model.

Each leaf is one bit of a mask. A split eliminates the leaves of the branch not taken, so each
feature value maps to a precomputed mask of reachable leaves. ANDing the masks of all features
yields exactly one leaf per tree.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.ml.features import VectorLayout, extract_vector_entries

_WORD_BITS = 32
_WORDS_IN_CACHE = 2**16


def _collect_splits(
    nodes: Mapping[int, dict], node_id: int, first_leaf: int, splits: list
) -> int:
    """Append a subtree's splits with their left and right masks; return the next leaf index."""
    node = nodes[node_id]
    if node["leftChild"] < 0:
        return first_leaf + 1
    left_end = _collect_splits(nodes, node["leftChild"], first_leaf, splits)
    right_end = _collect_splits(nodes, node["rightChild"], left_end, splits)
    splits.append(
        (node["split"], 2**left_end - 2**first_leaf, 2**right_end - 2**left_end)
    )
    return right_end


class LeafFinder(NamedTuple):
    """Lookup tables that map feature values to leaf indices.

    For each feature index in ``places``, ``thresholds`` holds the sorted split thresholds and
    ``possible`` holds the mask of reachable leaves for each bin they define.
    """

    n_trees: int
    n_words: int
    places: np.ndarray
    thresholds: list[np.ndarray]
    possible: list[np.ndarray]

    @classmethod
    def of(cls, trees: Sequence[Mapping[int, dict]]) -> "LeafFinder":
        """Build a finder from trees, each given as a mapping of node id to saved node."""
        n_words = math.ceil((max(map(len, trees)) + 1) / 2 / _WORD_BITS)
        splits_by_feature = defaultdict(list)
        for tree_idx, nodes in enumerate(trees):
            _collect_splits(nodes, 0, 0, splits := [])
            for split, *masks in splits:
                words = [
                    np.frombuffer(m.to_bytes(4 * n_words, "little"), "<u4")
                    for m in masks
                ]
                (threshold,) = split["leftCategoriesOrThreshold"]
                splits_by_feature[split["featureIndex"]].append(
                    (threshold, tree_idx, *words)
                )
        feature_indices = sorted(splits_by_feature)
        thresholds = []
        leaf_masks = []
        for feature_idx in feature_indices:
            edges = np.unique(
                [threshold for threshold, *_ in splits_by_feature[feature_idx]]
            )
            bin_masks = ~np.zeros((len(edges) + 1, n_words, len(trees)), np.uint32)
            for threshold, tree_idx, left_mask, right_mask in splits_by_feature[
                feature_idx
            ]:
                first_right_bin = np.searchsorted(edges, threshold) + 1
                bin_masks[:first_right_bin, :, tree_idx] &= ~right_mask
                bin_masks[first_right_bin:, :, tree_idx] &= ~left_mask
            thresholds.append(edges)
            leaf_masks.append(bin_masks)
        return cls(
            len(trees),
            n_words,
            np.array(feature_indices, np.intp),
            thresholds,
            leaf_masks,
        )

    def compacted(self, layout: VectorLayout) -> "LeafFinder":
        """Return a finder for compact rows, where one lookup covers all of a feature's indicators."""
        n_numeric = np.searchsorted(self.places, layout.n_numbers)
        feature_indices = self.places[:n_numeric].tolist()
        thresholds = self.thresholds[:n_numeric]
        leaf_masks = self.possible[:n_numeric]
        spans = pairwise(accumulate([layout.n_numbers, *layout.category_counts]))
        for feature_idx, (start, end) in enumerate(spans, layout.n_numbers):
            if used_indicators := range(*np.searchsorted(self.places, [start, end])):
                categories = self.places[used_indicators] - start + 1
                edges = np.union1d(categories - 1, categories)
                bin_values = np.append(edges, edges[-1] + 1)
                indicator_masks = (
                    self.possible[i][
                        np.searchsorted(self.thresholds[i], bin_values == category)
                    ]
                    for i, category in zip(used_indicators, categories)
                )
                feature_indices.append(feature_idx)
                thresholds.append(edges)
                leaf_masks.append(reduce(np.bitwise_and, indicator_masks))
        feature_indices = np.array(feature_indices, np.intp)
        return self._replace(
            places=feature_indices, thresholds=thresholds, possible=leaf_masks
        )

    def leaves(self, vectors: pa.StructArray) -> Iterator[np.ndarray]:
        """Yield a (row, tree) array of leaf indices for each chunk of unwrapped ``vectors``.

        Leaves are numbered from left to right.
        """
        for chunk in (
            vectors[row_slice] for row_slice in self._row_chunks(len(vectors))
        ):
            rows, cols, entries = extract_vector_entries(chunk)
            values = np.zeros((len(self.places), len(chunk)))
            is_used = np.isin(cols, self.places)
            values[np.searchsorted(self.places, cols[is_used]), rows[is_used]] = (
                entries[is_used]
            )
            yield self._survivors(
                len(chunk), [*map(np.searchsorted, self.thresholds, values)]
            )

    def dense_leaves(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf indices like ``leaves``, for a dense (row, feature) array of ``values``."""
        bin_indices = [*map(np.searchsorted, self.thresholds, values.T[self.places])]
        for row_slice in self._row_chunks(len(values)):
            yield self._survivors(
                len(values[row_slice]), [bins[row_slice] for bins in bin_indices]
            )

    def _row_chunks(self, n_rows: int) -> Iterator[slice]:
        chunk_size = max(_WORDS_IN_CACHE // (self.n_trees * self.n_words), 1)
        return (
            slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)
        )

    def _survivors(self, n_rows: int, bin_indices: Sequence[np.ndarray]) -> np.ndarray:
        reachable = ~np.zeros((n_rows, self.n_words, self.n_trees), np.uint32)
        for bins, bin_masks in zip(bin_indices, self.possible):
            reachable &= bin_masks.take(bins, axis=0)
        # Count trailing zeros to locate the set bit; an all-zero word counts its full width.
        trailing_zeros = np.bitwise_count((reachable - 1) & ~reachable)
        leaf_indices = trailing_zeros[:, 0].astype(np.intp)
        for word_idx in range(1, self.n_words):
            leaf_indices += (leaf_indices == word_idx * _WORD_BITS) * trailing_zeros[
                :, word_idx
            ]
        return leaf_indices
