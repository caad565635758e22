"""Anchor suffix selection and per-bucket suffix sorting."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    splitmix64,
    string_bytes,
)

_WORD_BYTES = 8
_WINDOW_BATCH_SIZE = 2**15
# Shorter runs of evenly spaced anchors are cheaper to sort than to check for periodicity.
_MIN_RUN_LENGTH = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Suffixes selected from a batch of texts to represent their surrounding windows.

    Anchor ``i`` is at byte offset ``position[i]`` of the batch, in text ``text[i]``. The windows
    that selected it span bytes ``start[i]:end[i]``. ``lead`` is the hash of its prefix.
    """

    text: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray


def _prefix_hashes(content: np.ndarray, prefix_bytes: int) -> np.ndarray:
    """Hash the ``prefix_bytes`` bytes starting at each offset, eight bytes at a time."""
    count = len(content) - prefix_bytes + 1
    padded = np.append(content, np.zeros(_WORD_BYTES, np.uint8))
    words = np.ndarray(len(content), "<u8", padded, strides=1).copy()
    hashes = np.zeros(count, np.uint64)
    for start in range(0, prefix_bytes, _WORD_BYTES):
        shift = 8 * max(start + _WORD_BYTES - prefix_bytes, 0)
        hashes ^= hashes >> 29
        hashes += (
            words[start : start + count] << shift
            if shift
            else words[start : start + count]
        )
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima.astype(np.uint32)


def find_anchors(texts: pa.Array, window: int, prefix_bytes: int) -> Anchors:
    """Select the minimizer of each window: the suffix with the lowest prefix hash.

    Selection depends only on a window's bytes, so identical windows select the same offset.
    Adjacent windows usually share a minimizer, giving about two anchors per window length.
    """
    content, offsets = string_bytes(texts)
    candidates = [np.zeros((3, 0), np.int64)]
    for base in range(0, len(content) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _prefix_hashes(
            content[base : base + _WINDOW_BATCH_SIZE + window - 1], prefix_bytes
        )
        minimizers = _sliding_argmin(hashes, window - prefix_bytes + 1)
        run_starts, _ = runs(minimizers)
        selected = minimizers[run_starts].astype(np.int64)
        candidates.append(
            np.stack(
                [base + run_starts, base + selected, hashes[selected].view(np.int64)]
            )
        )
    candidates = np.hstack(candidates)
    first_window, position, prefix_hash = candidates[:, runs(candidates[1])[0]]
    text_idx = np.searchsorted(offsets, position, "right") - 1
    start = np.maximum(first_window, offsets[text_idx])
    end = np.minimum(
        np.append(first_window, len(content))[1:] + window - 1, offsets[text_idx + 1]
    )
    return Anchors(
        *[
            column[end - start >= window]
            for column in (text_idx, position, start, end, prefix_hash)
        ]
    )


def find_redundant_anchors(texts: pa.Array, anchors: Anchors) -> np.ndarray:
    """Return a mask of the anchors in periodic regions that only duplicate earlier windows.

    A periodic region has one anchor per period, or one per byte for a single repeated character.
    """
    content, _ = string_bytes(texts)
    matches_prev = (anchors.lead[1:] == anchors.lead[:-1]) & (
        anchors.text[1:] == anchors.text[:-1]
    )
    periods = np.zeros_like(anchors.start)
    redundant = np.zeros(len(anchors.start), bool)
    periods[1:] = np.diff(anchors.start) * matches_prev
    run_starts, sizes = runs(periods)
    is_candidate = (sizes >= _MIN_RUN_LENGTH) & (periods[run_starts] > 0)
    for run_start, size in zip(run_starts[is_candidate], sizes[is_candidate]):
        run = slice(run_start, run_start + size)
        period = periods[run_start]
        starts = anchors.start[run]
        ends = anchors.end[run]
        region = content[starts[0] - period : ends[-1]]
        mismatches = starts[0] + np.flatnonzero(region[period:] != region[:-period])
        redundant[run] = np.searchsorted(mismatches, starts) == np.searchsorted(
            mismatches, ends
        )
    return redundant


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` (Bentley and Sedgewick, SODA 1997).

    Each segment is partitioned three ways around a pivot key. Only the equal partition advances to
    the next key, so a common prefix is never read twice. Each pass handles all unsorted segments.
    """
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        segment = parent_indices(sizes)
        rows = order[positions]
        values = keys[rows, depths[segment]]
        random_ints = splitmix64((starts * len(keys) + sizes).astype(np.uint64)).view(
            np.int64
        )
        pivots = values[sizes_to_offsets(sizes)[:-1] + random_ints % sizes][segment]
        partition = 3 * segment + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(partition, kind="stable")]
        sizes = np.bincount(partition, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class SortedStrings(NamedTuple):
    """Each string's sort ``rank``, and the longest common prefix (LCP) array in ``shared``."""

    lengths: np.ndarray
    rank: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "SortedStrings":
        """Sort byte strings in Spark's order: by unsigned bytes, with prefixes first."""
        content, offsets = string_bytes(strings)
        lengths = np.diff(offsets)
        width = (int(lengths.max()) // _WORD_BYTES + 2) * _WORD_BYTES
        padded = np.append(content, np.zeros(width, np.uint8))
        matrix = sliding_window_view(padded, width)[offsets[:-1]]
        matrix *= np.arange(width) < lengths[:, None]
        keys = matrix.view(">u8")
        keys[:, -1] = lengths
        order = multikey_quicksort(keys)
        matrix = matrix[order]
        max_lcp = np.minimum(lengths[order[1:]], lengths[order[:-1]])
        differs = matrix[1:] != matrix[:-1]
        differs[:, -1] = True
        lcp = np.append(-1, np.minimum(differs.argmax(axis=1), max_lcp))
        return cls(lengths, np.argsort(order), lcp.astype(np.int32))

    def classes(self, prefix_bytes: int, rows: np.ndarray) -> tuple[np.ndarray, int]:
        """Group by prefix and return the 1-based group ids of ``rows`` and the total group count."""
        group_ids = np.cumsum(self.shared < prefix_bytes, dtype=np.int32)
        return group_ids[self.rank[rows]].astype(np.int64), int(group_ids[-1])


class BucketMatches(NamedTuple):
    """Duplicate windows found within one bucket of suffixes.

    Duplicates span ``before[i]`` bytes before suffix ``i`` and ``after[i]`` bytes from its start;
    both are 0 if there are none. ``open_windows`` holds one (suffix index, preceding byte count)
    pair per distinct window that may also have matches in an adjacent bucket.
    """

    before: np.ndarray
    after: np.ndarray
    open_windows: list[tuple[int, int]]


def match_windows(
    suffixes: pa.Array, reversed_contexts: pa.Array, counts: np.ndarray, window: int
) -> BucketMatches:
    """Find duplicate windows around ``suffixes``, given their preceding bytes in reverse order.

    Two windows starting ``n`` bytes before their anchors are equal if the suffixes share
    ``window - n`` bytes and the reversed contexts share ``n``. Each condition splits one of the two
    sort orders into contiguous groups, so windows are equal when both their group ids match.
    """
    right = SortedStrings.of(suffixes)
    left = SortedStrings.of(reversed_contexts)
    before = np.zeros(len(counts), int)
    after = np.zeros(len(counts), int)
    open_windows = []
    for n in range(int(left.lengths.max()) + 1):
        rows = np.flatnonzero((left.lengths >= n) & (right.lengths >= window - n))
        right_ids, max_id = right.classes(window - n, rows)
        left_ids, _ = left.classes(n, rows)
        window_keys = right_ids << 32 | left_ids
        order = np.argsort(window_keys)
        rows, (starts, sizes) = rows[order], runs(window_keys[order])
        duplicates = rows[np.repeat(sizes > 1, sizes) | (counts[rows] > 1)]
        before[duplicates], after[duplicates] = n, np.maximum(
            after[duplicates], window - n
        )
        right_ids = right_ids[order[starts]]
        open_windows += [
            (row, n)
            for row in rows[starts[(right_ids == 1) | (right_ids == max_id)]].tolist()
        ]
    return BucketMatches(before, after, open_windows)
