"""Golay-code blocking keys for matching 64-bit fingerprints within Hamming distance 3.

The (23, 12) Golay code is perfect: every 23-bit word is within distance 3 of exactly one codeword,
its *nearest* codeword. A word at distance exactly 3 has five more codewords at distance 4. After a
single bit flip, a word therefore decodes to one of its at most six *nearby* codewords.

A fingerprint has three segments. By the pigeonhole principle, up to three differing bits either

- leave one segment equal and another with at most one error, or
- put one error in each, which leaves half of the third segment equal.

Each case has its own key layouts, combining the equal bits with the 12-bit codeword indices of the
segments with an error. Keys thus carry over 30 bits, so unrelated values rarely collide.
"""

from functools import cache
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101

# Bit fields of a fingerprint, as (bit offset, width).
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_THIRD_SEGMENT_HALVES = ((42, 11), (53, 11))
# Each layout pairs a field that must match exactly with segments that may each differ by one bit.
_LAYOUTS = (
    *[(exact, (fuzzy,)) for exact, fuzzy in permutations(_SEGMENTS, 2)],
    *[(half, _SEGMENTS[:2]) for half in _THIRD_SEGMENT_HALVES],
)


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _error_patterns() -> np.ndarray:
    """Return each syndrome's error patterns up to weight 4, sorted by weight and padded with -1."""
    bit_sets = (
        bits for weight in range(5) for bits in combinations(range(_LENGTH), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_sets])
    table = np.full((2**_CHECK_BITS, 6), -1)
    counts = np.zeros(2**_CHECK_BITS, int)
    for pattern, syndrome in zip(patterns, _syndromes(patterns)):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return indices of codewords within distance 4 of each word, nearest first, padded with -1."""
    patterns = _error_patterns()[_syndromes(words)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> _CHECK_BITS)


def _extract_bits(fingerprints: np.ndarray, offset: int, width: int) -> np.ndarray:
    return (fingerprints >> offset) & (2**width - 1)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate about 50 blocking keys per fingerprint, as (fingerprint, key, is_home) arrays.

    A home key is built from the nearest codewords only. For any two fingerprints within
    ``MAX_DISTANCE``, one has a key that is a home key of the other. The nearby relation is
    symmetric, so each fingerprint only needs to emit keys less than or equal to its own home key.
    """
    results = []
    for layout_id, (exact_field, fuzzy_segments) in enumerate(_LAYOUTS):
        keys = _extract_bits(fingerprints, *exact_field)[:, None]
        for segment in fuzzy_segments:
            indices = nearby_codeword_indices(_extract_bits(fingerprints, *segment))
            keys = (keys[:, :, None] << _INDEX_BITS | indices[:, None, :]).reshape(
                len(keys), -1
            )
        rows, cols = np.nonzero((keys >= 0) & (keys <= keys[:, :1]))
        results.append(
            (
                fingerprints[rows],
                keys[rows, cols] * len(_LAYOUTS) + layout_id,
                cols == 0,
            )
        )
    return tuple(np.concatenate(column) for column in zip(*results))
