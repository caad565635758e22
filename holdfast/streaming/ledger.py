"""An index of seen ids for stream deduplication. Lookup cost scales with the micro-batch size."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from holdfast.sources.folders import FolderRegistry, child
from holdfast.sources.tables import write_table

_RANGE_BUCKETS = 4096
_MAX_RANGES = 32


def _get_segment_ends(n_batches: int) -> list[int]:
    """Return the exclusive end batch ids of the segments covering the first ``n_batches`` batches.

    Each set bit of ``n_batches`` corresponds to one segment of ``2**bit`` batches.
    """
    return [
        n_batches >> bit << bit
        for bit in range(n_batches.bit_length())
        if n_batches >> bit & 1
    ]


def compute_key_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return up to ``_MAX_RANGES`` ranges covering all ``key`` values, split at the widest gaps."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    bucket = shiftright(key, ((max_key - min_key) // _RANGE_BUCKETS).bit_length())
    bounds = sorted(
        row[1:] for row in df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = [0, *sorted(gap_indices[: _MAX_RANGES - 1]), len(bounds)]
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in zip(splits, splits[1:])
    ]


@dataclass(frozen=True)
class SeenIdIndex:
    """An index of integer ids in sorted Parquet segments, compacted into power-of-two batch spans.

    After n batches there are at most log n segments, and each id was rewritten at most log n times.
    A replayed batch reads the same segments as its first attempt.
    """

    spark: SparkSession
    folder: str
    key: str
    _own: FolderRegistry = field(default_factory=FolderRegistry, init=False)

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose ids were not seen in earlier batches, and index those ids.

        Only the batch's id ranges are read, so a late-arriving id costs one row group read.
        """
        old_segments = _get_segment_ends(batch_id)
        new_segments = _get_segment_ends(batch_id + 1)
        self._own.remove_all_but(map(self._path, old_segments))
        if old_segments:
            df = df.join(
                self._read(old_segments).filter(self._near(df)), self.key, "left_anti"
            )
        ids = df.select(self.key)
        if segments_to_compact := set(old_segments) - set(new_segments):
            ids = ids.union(self._read(segments_to_compact))
        sorted_ids = ids.repartitionByRange(self.key).sortWithinPartitions(self.key)
        write_table(sorted_ids, self._own.claim(self.spark, self._path(batch_id + 1)))
        return df

    def _near(self, df: DataFrame) -> Column:
        filters = [
            col(self.key).between(*bounds)
            for bounds in compute_key_ranges(df, self.key)
        ]
        return reduce(or_, filters, lit(False))

    def _path(self, segment: int) -> str:
        return child(self.folder, f"until-{segment:08d}")

    def _read(self, segments: Iterable[int]) -> DataFrame:
        return self.spark.read.schema(f"{self.key} bigint").parquet(
            *map(self._path, segments)
        )
