"""A cuckoo filter: approximate set membership with deletion (Fan et al., CoNEXT 2014)."""

import random
from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import splitmix64

_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD_FACTOR = 0.8
_MAX_EVICTIONS = 500


@dataclass(frozen=True)
class CuckooFilter:
    """A cuckoo filter over unsigned 64-bit hashes, with four 16-bit tags (fingerprints) per bucket.

    A key's tag is stored in one of two buckets, each derivable from the other and the tag; 0 marks
    an empty slot. There are no false negatives, and the false positive rate is about 1 in 8,000.
    """

    buckets: np.ndarray

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``keys``, with spare capacity."""
        n_buckets = (
            1 << int(len(keys) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (
            cuckoo := cls(np.zeros((n_buckets, _SLOTS_PER_BUCKET), "<u2"))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter from the output of ``to_bytes``."""
        return cls(np.frombuffer(bytearray(data), "<u2").reshape(-1, _SLOTS_PER_BUCKET))

    def to_bytes(self) -> bytes:
        """Serialize the filter's buckets."""
        return self.buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key may be in the set."""
        tags, primary, alternate = self._places(keys)
        slots = np.hstack([self.buckets[primary], self.buckets[alternate]])
        return (slots == tags[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert ``keys``. Return False on overflow, which loses a tag and requires a rebuild."""
        rng = random.Random(len(keys))
        for tag, primary, alternate in zip(
            *[array.tolist() for array in self._places(keys)]
        ):
            if not self._swap(primary, 0, tag) and not self._push(alternate, tag, rng):
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted ``keys``. Any other key may remove a colliding key's tag."""
        for tag, primary, alternate in zip(
            *[array.tolist() for array in self._places(keys)]
        ):
            if not self._swap(primary, tag, 0) and not self._swap(alternate, tag, 0):
                raise KeyError("A key to delete is not in the filter")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tags = (keys >> 40) % 0xFFFF + 1
        primary = keys % len(self.buckets)
        return tags, primary, primary ^ (splitmix64(tags) % len(self.buckets))

    def _swap(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        slots = self.buckets[bucket].tolist()
        if old_tag in slots:
            self.buckets[bucket, slots.index(old_tag)] = new_tag
        return old_tag in slots

    def _push(self, bucket: int, tag: int, rng: random.Random) -> bool:
        """Insert ``tag`` into ``bucket``, evicting tags to their alternate buckets as needed."""
        for _ in range(_MAX_EVICTIONS):
            if self._swap(bucket, 0, tag):
                return True
            slot = rng.randrange(_SLOTS_PER_BUCKET)
            tag, self.buckets[bucket, slot] = int(self.buckets[bucket, slot]), tag
            bucket ^= int(splitmix64(np.array([tag], np.uint64))[0]) % len(self.buckets)
        return False
