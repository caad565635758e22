"""NumPy kernels for gradient boosting: feature binning, gradient histograms and split finding.

Gradients are summed as integers. Sums are therefore exact, and trees do not depend on how the rows
are partitioned into blocks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from typing import NamedTuple

import numpy as np

# A row's gradient and its count of 1 are packed into one int64, so one addition accumulates both.
GRADIENT_SCALE = 2**22
_COUNT_BITS = 20
MAX_BLOCK_ROWS = 2**_COUNT_BITS - 1

# Column indices of a tree's splits array. Split ``i`` moves the rows of LEAF whose FEATURE bin is
# in [FIRST, LAST] into the new leaf ``i + 1``, the right child.
LEVEL, LEAF, FEATURE, FIRST, LAST = range(5)
NO_SPLITS = np.zeros((0, 5), np.int32)

# Performance tuning only; these do not affect results.
_MAX_BUNDLE_CODES = 2**8
_MAX_CELLS = 2**15
_CELL_BINS_PER_ROW = 4
_MASK_CACHE_SIZE = 2**10


class GrownTree(NamedTuple):
    """A fitted tree's splits and gains, and the log odds and training row count of each leaf."""

    splits: np.ndarray
    values: np.ndarray
    sizes: np.ndarray
    gains: np.ndarray


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the midpoints between distinct ``values`` as bin edges.

    With more than ``max_bins`` distinct values, only the edges nearest the quantiles are kept.
    """
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantile_idx = np.searchsorted(
            counts.cumsum(), np.arange(1, max_bins) * len(values) / max_bins
        )
        lower_idx = np.intersect1d(lower_idx, quantile_idx)
    return distinct[lower_idx] / 2 + distinct[lower_idx + 1] / 2


class FeatureBundle(NamedTuple):
    """Features aggregated in a single pass, with the bin offset and bin count of each."""

    features: Sequence[int]
    starts: Sequence[int]
    sizes: Sequence[int]

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Encode each row's combination of bins as a single mixed-radix integer."""
        starts = np.array(self.starts).astype(bins.dtype)
        codes = bins[self.features[0]] - starts[0]
        for feature, start, size in zip(self.features[1:], starts[1:], self.sizes[1:]):
            codes *= size
            codes += bins[feature] - start
        return codes

    def add_by_bin(self, code_sums: np.ndarray, bin_sums: np.ndarray) -> None:
        """Accumulate ``code_sums`` (cell, code) into ``bin_sums`` (bin, cell) in place."""
        remaining = np.ascontiguousarray(code_sums.T)
        for start, size in zip(self.starts[:-1], self.sizes):
            remaining = remaining.reshape(size, len(remaining) // size, len(code_sums))
            bin_sums[start : start + size] += remaining.sum(axis=1)
            remaining = remaining.sum(axis=0)
        bin_sums[self.starts[-1] : self.starts[-1] + len(remaining)] += remaining


@dataclass(frozen=True)
class Binning:
    """A global bin index over all features: numeric (binned by ``edges``), then categorical.

    A categorical feature has one bin for rows with no indicator set, then one per indicator.
    """

    edges: Sequence[np.ndarray]
    category_counts: Sequence[int]

    @cached_property
    def starts(self) -> np.ndarray:
        """The bin offset of each feature, followed by the total bin count."""
        return np.cumsum(
            [0, *[n + 1 for n in (*map(len, self.edges), *self.category_counts)]]
        )

    @cached_property
    def features(self) -> np.ndarray:
        """The feature index of each bin."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    @cached_property
    def lasts(self) -> np.ndarray:
        """The last bin of the split starting at each bin; a feature's first bin selects no rows."""
        bins = np.arange(self.starts[-1])
        is_numeric = self.features < len(self.edges)
        last_bins = np.where(is_numeric, self.starts[self.features + 1] - 1, bins)
        last_bins[self.starts[:-1]] = self.starts[:-1] - 1
        return last_bins

    @cached_property
    def bundles(self) -> list[FeatureBundle]:
        """All features as bundles, combining low-cardinality ones while their codes fit a byte."""
        sizes, groups = np.diff(self.starts), []
        for feature in np.argsort(-sizes, kind="stable").tolist():
            candidates = [
                group
                for group in groups
                if sizes[[*group, feature]].prod() <= _MAX_BUNDLE_CODES
            ]
            if candidates:
                candidates[0].append(feature)
            else:
                groups.append([feature])
        return [
            FeatureBundle(group, self.starts[group].tolist(), sizes[group].tolist())
            for group in groups
        ]

    def apply(
        self, numeric_values: np.ndarray, category_codes: np.ndarray
    ) -> np.ndarray:
        """Return bin indices by feature and row; ``category_codes`` are 1-based, with 0 for none.

        Indices wrap around in the smallest dtype that can distinguish the bins of any one feature.
        """
        local_bins = [
            *map(np.searchsorted, self.edges, numeric_values),
            *category_codes,
        ]
        dtype = np.min_scalar_type(np.diff(self.starts).max() - 1)
        return (local_bins + self.starts[:-1, None]).astype(dtype)

    def as_threshold(self, first: int) -> tuple[int, float]:
        """Return a split's feature vector index and the threshold above which a row goes right."""
        feature = int(self.features[first])
        local_idx = int(first - self.starts[feature] - 1)
        if feature < len(self.edges):
            return feature, float(self.edges[feature][local_idx])
        indicator_offset = sum(self.category_counts[: feature - len(self.edges)])
        return len(self.edges) + indicator_offset + local_idx, 0.5


def _bin_range_mask(
    bins: np.ndarray, feature: int, first: int, last: int
) -> np.ndarray:
    # Bins below ``first`` wrap around to large unsigned values.
    return np.packbits(bins[feature] - first % 256**bins.itemsize <= last - first)


class TreeRouter:
    """Routes a block of rows through any number of trees, storing row sets as bitmasks.

    Split predicates often repeat within and across models, so their masks are cached.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self._n_rows = bins.shape[1]
        self._answer = lru_cache(_MASK_CACHE_SIZE)(partial(_bin_range_mask, bins))

    def leaves(self, splits: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        leaf_masks = np.empty((len(splits) + 1, math.ceil(self._n_rows / 8)), np.uint8)
        leaf_masks[0], mask_views = 255, list(leaf_masks)
        for right_mask, (_, leaf, *predicate) in zip(mask_views[1:], splits.tolist()):
            mask_views[leaf] ^= np.bitwise_and(
                mask_views[leaf], self._answer(*predicate), right_mask
            )
        leaves = np.zeros(self._n_rows, np.min_scalar_type(len(splits)))
        # The upper half of the masks gives the next index bit and is merged into the lower half.
        for bit in reversed(range(len(splits).bit_length())):
            leaf_masks, upper = leaf_masks[: 2**bit], leaf_masks[2**bit :]
            leaf_masks[: len(upper)] |= upper
            leaves += leaves
            leaves += np.unpackbits(np.bitwise_or.reduce(upper), count=self._n_rows)
        return leaves


def _pack_gradients(gradients: np.ndarray) -> np.ndarray:
    packed = gradients << _COUNT_BITS
    packed += 1
    return packed


def _unpack_sums_and_counts(packed: np.ndarray) -> list[np.ndarray]:
    return [packed >> _COUNT_BITS, packed & MAX_BLOCK_ROWS]


def _group_rows_by_leaves(
    leaves: Sequence[np.ndarray], sizes: Sequence[int], max_cells: int
) -> Iterator[tuple[Sequence[int], np.ndarray, tuple[np.ndarray, ...]]]:
    """Group rows into cells that share a leaf in each tree; ``sizes`` is the leaf count per tree.

    Consecutive trees are batched while they produce at most ``max_cells`` cells. For each batch,
    yield its leaf counts, each row's cell index, and each cell's leaf in each tree.
    """
    if len(sizes) == 1 or math.prod(sizes) <= _MAX_CELLS:
        keys = leaves[0].astype(np.min_scalar_type(math.prod(sizes)))
        for tree_leaves, size in zip(leaves[1:], sizes[1:]):
            keys *= size
            keys += tree_leaves
        keys = keys.astype(np.intp)
        is_occupied = np.zeros(math.prod(sizes), bool)
        is_occupied[keys] = True
        if len(occupied := np.flatnonzero(is_occupied)) <= max_cells or len(sizes) == 1:
            yield sizes, (is_occupied.cumsum() - 1).take(keys), np.unravel_index(
                occupied, sizes
            )
            return
    yield from _group_rows_by_leaves(leaves[:-1], sizes[:-1], max_cells)
    yield from _group_rows_by_leaves(leaves[-1:], sizes[-1:], max_cells)


def build_gradient_histogram(
    trees: Sequence[np.ndarray],
    bins: np.ndarray,
    gradients: np.ndarray,
    n_bins: int,
    bundles: Sequence[FeatureBundle] = (),
    router: TreeRouter | None = None,
) -> list[np.ndarray]:
    """Return integer gradient sums and row counts by leaf and bin, across all ``trees``.

    Each row is accumulated once per bundle into a cell shared across trees; cells are then rolled
    up to leaves. Without ``bundles``, each feature is aggregated separately and bin indices must
    not have wrapped around.
    """
    bundles = bundles or [
        FeatureBundle([feature], [0], [n_bins]) for feature in range(len(bins))
    ]
    router, packed_grads = router or TreeRouter(bins), _pack_gradients(gradients)
    leaves = [router.leaves(splits) for splits in trees]
    sizes = [len(t) + 1 for t in trees]
    histogram = np.zeros((sum(sizes), n_bins), np.int64)
    leaf_offset = 0
    max_cells = max(_CELL_BINS_PER_ROW * len(gradients) // n_bins, len(histogram))
    for tree_sizes, cells, cell_leaves in (
        _group_rows_by_leaves(leaves, sizes, max_cells) if trees else ()
    ):
        n_cells = len(cell_leaves[0])
        flat_idx = (cells << 8).astype("<i8", copy=False)
        bin_sums = np.zeros((n_bins, n_cells), np.int64)
        for bundle in bundles:
            n_codes = math.prod(bundle.sizes)
            code_sums = np.zeros((n_cells, max(n_codes, 2**8)), np.int64)
            if n_codes <= 2**8:
                # Only the low byte of a row's flat index differs between single-byte bundles.
                flat_idx.view(np.uint8)[::8] = bundle.codes(bins)
                np.add.at(code_sums.ravel(), flat_idx, packed_grads)
            else:
                np.add.at(
                    code_sums.ravel(),
                    cells * n_codes + bundle.codes(bins),
                    packed_grads,
                )
            bundle.add_by_bin(code_sums[:, :n_codes], bin_sums)
        cell_sums = np.ascontiguousarray(bin_sums.T)
        for size, tree_leaves in zip(tree_sizes, cell_leaves):
            for leaf in range(size):
                cell_sums[tree_leaves == leaf].sum(
                    axis=0, out=histogram[leaf_offset + leaf]
                )
            leaf_offset += size
    return _unpack_sums_and_counts(histogram)


def compute_leaf_sums(
    splits: np.ndarray, router: TreeRouter, gradients: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the sums of integer ``gradients`` and ``hessians``, and the row count, per leaf."""
    leaves = router.leaves(splits).astype(np.intp)
    packed, hessian_sums = np.zeros((2, len(splits) + 1), np.int64)
    np.add.at(packed, leaves, _pack_gradients(gradients))
    np.add.at(hessian_sums, leaves, hessians)
    gradient_sums, counts = _unpack_sums_and_counts(packed)
    return np.array([gradient_sums, hessian_sums, counts])


def find_best_splits(
    sums: np.ndarray, counts: np.ndarray, binning: Binning, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first bin and gain of the best split for each leaf of a histogram.

    The gain is the reduction in the gradients' squared error. It is 0 if no split leaves at least
    ``min_rows`` rows on each side.
    """

    def sum_right_child(histogram: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros((len(histogram), histogram.shape[1] + 1), np.int64)
        np.cumsum(histogram, axis=1, out=prefix_sums[:, 1:])
        # A numeric split sends its feature's remaining bins right; a categorical split only one.
        ends = binning.starts[: len(binning.edges) + 1]
        right_sums = histogram.astype(float)
        end_sums = prefix_sums[:, ends[1:]].repeat(np.diff(ends), axis=1)
        right_sums[:, : ends[-1]] = np.subtract(
            end_sums, prefix_sums[:, : ends[-1]], out=end_sums
        )
        right_sums[:, binning.starts[:-1]] = 0
        return right_sums

    first_bins = np.zeros(len(sums), np.intp)
    gains = np.zeros(len(sums))
    total, n_rows = [arr[:, : binning.starts[1]].sum(axis=1) for arr in (sums, counts)]
    splittable = np.flatnonzero(n_rows >= max(2 * min_rows, 2))
    total, n_rows = [arr[splittable, None].astype(float) for arr in (total, n_rows)]
    scores = sum_right_child(sums[splittable])
    n_right = sum_right_child(counts[splittable])
    scores -= n_right * (total / n_rows)
    count_products = n_right * (n_rows - n_right)
    # Both children have enough rows if and only if the product of their counts meets this bound.
    scores *= count_products >= np.maximum(min_rows * (n_rows - min_rows), 1)
    scores *= scores
    scores /= np.maximum(count_products, 1, out=count_products)
    first_bins[splittable] = best = scores.argmax(axis=1)
    gains[splittable] = (
        scores[np.arange(len(best)), best] * n_rows[:, 0] / GRADIENT_SCALE**2
    )
    return first_bins, gains


def select_level_splits(
    level: int,
    first_bins: np.ndarray,
    gains: np.ndarray,
    binning: Binning,
    max_leaves: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one tree's highest-gain leaf splits and their gains, subject to ``max_leaves``."""
    leaves = np.argsort(-gains, kind="stable")[: max_leaves - len(gains)]
    leaves = leaves[gains[leaves] > 1e-9]
    first_bins = first_bins[leaves]
    columns = (
        np.full(len(leaves), level),
        leaves,
        binning.features[first_bins],
        first_bins,
    )
    return np.array([*columns, binning.lasts[first_bins]], np.int32).T, gains[leaves]
