"""Fuzzy lookup of words in a lexicon: Levenshtein automata intersected with a trie.

A word's automaton has one state per (characters consumed, edit count) pair, stored as one bit
vector per edit count (Wu and Manber, 1992). Traversing the trie feeds it the terms' characters, and
a branch is pruned as soon as no state is active. The traversal is vectorized over many words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    code_points,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

MAX_EDITS = 2
MAX_TERM_LENGTH = 28
_MAX_CELLS_PER_BATCH = 2**20


def allowed_edits(term: str) -> int:
    """Return the edit distance limit for ``term``, lower if short to avoid false positives."""
    return (len(term) >= 4) + (len(term) >= 9)


class Matches(NamedTuple):
    """Matching pairs of word and term indices, with their edit distances."""

    word: np.ndarray
    term: np.ndarray
    edits: np.ndarray


class TermTrie:
    """An array-backed trie of distinct terms, with nodes numbered in breadth-first order."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"Terms must have 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {
            "",
            *[term[:end] for term in terms for end in range(1, len(term) + 1)],
        }
        nodes = {
            prefix: i
            for i, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        non_root = list(nodes)[1:]
        self._alphabet = np.unique([0, *[ord(prefix[-1]) for prefix in non_root]])
        self._letter = np.searchsorted(
            self._alphabet, [0, *[ord(prefix[-1]) for prefix in non_root]]
        )
        parents = np.array([nodes[prefix[:-1]] for prefix in non_root], int)
        self._fanout = np.bincount(parents, minlength=len(nodes))
        self._first_child = 1 + sizes_to_offsets(self._fanout)
        self._term = np.full(len(nodes), -1)
        self._allowed = np.array([allowed_edits(term) for term in terms], int)
        # Per (node, word length): maximum edits allowed by any term in the subtree, or -1 if none.
        self._budget = np.full(
            (len(nodes), MAX_TERM_LENGTH + MAX_EDITS + 1), -1, np.int8
        )
        for term_idx, (term, max_edits) in enumerate(zip(terms, self._allowed)):
            self._term[nodes[term]] = term_idx
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            lengths = slice(len(term) - max_edits, len(term) + max_edits + 1)
            self._budget[path, lengths] = np.maximum(
                self._budget[path, lengths], max_edits
            )

    def match(self, words: pa.Array) -> Matches:
        """Return all (word, term) pairs within the term's ``allowed_edits``."""
        lengths = pc.utf8_length(words).to_numpy()
        candidates = np.flatnonzero(
            np.isin(lengths, np.flatnonzero(self._budget[0] >= 0))
        )
        batch_size = max(
            _MAX_CELLS_PER_BATCH // max(len(self._alphabet), len(self._allowed)), 1
        )
        matches = [np.zeros((3, 0), int)]
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            for word_idx, term_idx, edits in self._walk(
                words.take(batch), lengths[batch]
            ):
                matches.append(np.stack([batch[word_idx], term_idx, edits]))
        return Matches(*np.hstack(matches))

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask per (word, letter), with bit ``i`` set if it is the ``i``-th letter."""
        chars = code_points(words)
        letters = np.searchsorted(self._alphabet, chars, "right") - 1
        bits = (self._alphabet[letters] == chars) << concat_ranges(
            np.ones_like(lengths), lengths
        )
        masks = np.zeros(len(words) * len(self._alphabet), np.uint32)
        np.add.at(
            masks,
            parent_indices(lengths) * len(self._alphabet) + letters,
            bits.astype(np.uint32),
        )
        return masks.reshape(len(words), -1)

    def _walk(self, words: pa.Array, lengths: np.ndarray) -> list[Matches]:
        masks = self._letter_masks(words, lengths)
        matches = []
        word_idx, node = np.arange(len(words)), np.zeros(len(words), int)
        states = [
            np.full(len(words), 2 ** (e + 1) - 1, np.uint32)
            for e in range(MAX_EDITS + 1)
        ]
        while len(word_idx):
            fanout = self._fanout[node]
            word_idx, node = np.repeat(word_idx, fanout), concat_ranges(
                self._first_child[node], fanout
            )
            states = _advance_states(
                [np.repeat(state, fanout) for state in states],
                masks[word_idx, self._letter[node]],
            )
            min_edits = sum((state == 0).view(np.int8) for state in states)
            active = np.flatnonzero(min_edits <= self._budget[node, lengths[word_idx]])
            word_idx, node, states = (
                word_idx[active],
                node[active],
                [state[active] for state in states],
            )

            terminal = np.flatnonzero(self._term[node] >= 0)
            term_idx = self._term[node[terminal]]
            edits = sum(
                (state[terminal] >> lengths[word_idx[terminal]]) & 1 == 0
                for state in states
            )
            is_match = edits <= self._allowed[term_idx]
            matches.append(
                Matches(
                    word_idx[terminal[is_match]], term_idx[is_match], edits[is_match]
                )
            )
        return matches


def _advance_states(states: list[np.ndarray], mask: np.ndarray) -> list[np.ndarray]:
    """Advance the automata by one character via match, insertion, substitution or deletion."""
    next_states = [states[0] << 1 & mask]
    for fewer_edits, state in zip(states, states[1:]):
        next_states.append(
            state << 1 & mask | fewer_edits | (fewer_edits | next_states[-1]) << 1
        )
    return next_states
