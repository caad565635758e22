"""Tokenize batches of text into lowercase words: runs of Unicode letters, marks and digits."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    string_bytes,
)

# All bytes of multi-byte UTF-8 characters are initially treated as word bytes.
_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def _find_non_ascii_chars(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte position and code point of each non-ASCII character."""
    positions = np.flatnonzero(content >= 0x80)
    non_ascii_bytes = content[positions]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return positions[non_ascii_bytes >= 0xC0], code_points


def _word_byte_mask(content: np.ndarray) -> np.ndarray:
    word_mask = np.frombuffer(bytearray(content).translate(_WORD_BYTES), bool)
    positions, code_points = _find_non_ascii_chars(content)
    is_separator = np.zeros(sys.maxunicode + 1, bool)
    is_separator[code_points] = True
    for code_point in np.flatnonzero(is_separator):
        is_separator[code_point] = unicodedata.category(chr(code_point))[0] not in "LMN"
    positions = positions[is_separator[code_points]]
    widths = 2 + (content[positions] >= 0xE0) + (content[positions] >= 0xF0)
    word_mask[concat_ranges(positions, widths)] = False
    return word_mask


def lookup_indices(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each string in ``vocabulary``, or -1 if it is not found."""
    return pc.index_in(strings, vocabulary.cast(strings.type)).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as flat arrays.

    Word ``i`` is ``vocabulary[ids[i]]`` and spans ``starts[i]:ends[i]`` in ``content``, which holds
    the lowercased, newline-terminated texts. Text ``t`` spans words ``bounds[t]:bounds[t+1]``
    and bytes ``text_bounds[t]:text_bounds[t+1]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    content: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts``, which must not contain nulls."""
        lines = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", "\n"
        )
        content, text_bounds = string_bytes(lines)
        word_mask = _word_byte_mask(content)
        word_boundaries = np.flatnonzero(np.diff(word_mask, prepend=False)).astype(
            np.int32
        )
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        buffers = map(
            pa.py_buffer,
            [sizes_to_offsets(ends - starts).astype(np.int32), content[word_mask]],
        )
        encoded = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()
        ids = encoded.indices.to_numpy()
        bounds = np.searchsorted(starts, text_bounds)
        return cls(encoded.dictionary, ids, bounds, content, text_bounds, starts, ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    def find(self, characters: str) -> np.ndarray:
        """Return the sorted byte positions in ``content`` that match any of ``characters``."""
        targets = np.array([ord(character) for character in characters])
        positions, code_points = _find_non_ascii_chars(self.content)
        ascii_matches = [
            np.flatnonzero(self.content == int(target))
            for target in targets[targets < 0x80]
        ]
        return np.sort(
            np.concatenate([positions[np.isin(code_points, targets)], *ascii_matches])
        )

    def character_offsets(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``content`` to code point offsets within the given texts."""
        continuations = np.flatnonzero((self.content & 0xC0) == 0x80)
        text_starts = self.text_bounds[text_indices]
        n_skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - n_skipped
