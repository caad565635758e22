"""Array helpers for the code that runs inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of the given sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For lists laid end to end, the number of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integer ranges with the given starts and sizes, laid end to end."""
    bounds = sizes_to_offsets(sizes)
    positions = np.repeat(starts - bounds[:-1], sizes)
    positions += np.arange(bounds[-1])
    return positions


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each run of rows that are equal in all ``columns``."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def chunks(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``budget``; a larger item stands alone."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers: the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``strings`` end to end, and the offsets that separate them."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, ends, content = strings.buffers()
    bounds = np.frombuffer(ends, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(strings: pa.Array) -> np.ndarray:
    """The code points of all ``strings`` end to end."""
    content, _ = string_bytes(strings)
    return np.frombuffer(content.tobytes().decode().encode("utf-32-le"), np.uint32)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow array of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class RaggedIndices:
    """Lists of indices laid end to end, which are copied whole rather than one by one."""

    def __init__(self, bounds: np.ndarray, numbers: np.ndarray) -> None:
        numbers = numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
        content = numbers.tobytes()
        cuts = (bounds * numbers.itemsize).tolist()
        self._lists = np.array(
            [content[start:end] for start, end in pairwise(cuts)], object
        )
        self.sizes = np.diff(bounds)
        self._type = numbers.dtype

    def joined(self, chosen: np.ndarray) -> np.ndarray:
        """The ``chosen`` lists end to end."""
        return np.frombuffer(b"".join(self._lists[chosen].tolist()), self._type).astype(
            np.intp
        )


class Sparse(NamedTuple):
    """A sparse matrix by rows: row ``i`` has the entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> "Sparse":
        """How often each pair of a row and a column occurs, with ascending columns in a row."""
        cells = rows.astype(np.int64)
        cells <<= 32
        cells |= columns
        cells.sort()
        starts, counts = runs(cells)
        cells = cells[starts]
        bounds = sizes_to_offsets(np.bincount(cells >> 32, minlength=height))
        return cls(bounds, cells.astype(np.int32), counts.astype(np.int32), width)

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.bounds)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the entries of ``rows`` end to end, and how many each row has."""
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return concat_ranges(starts, sizes), sizes

    def sorted(self) -> "Sparse":
        """The same matrix with ascending columns in each row."""
        order = np.argsort(parent_indices(self.sizes) << 32 | self.columns)
        return self._replace(columns=self.columns[order], values=self.values[order])

    def transposed(self) -> "Sparse":
        """The same matrix by columns."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        bounds = sizes_to_offsets(np.bincount(self.columns, minlength=self.width))
        rows = parent_indices(self.sizes).astype(np.int32)
        return Sparse(bounds, rows[order], self.values[order], len(self.bounds) - 1)
