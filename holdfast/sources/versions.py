"""Versioned outputs, replaced atomically so an interrupted job leaves the last version readable.

Each write goes to a new numbered folder and is published by creating a marker file. A writer
deletes its own versions only once ``keep`` newer ones exist, giving readers time to finish.
Versions from earlier runs are left for the storage system's retention policy to expire.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from holdfast.sources.folders import (
    FolderRegistry,
    child,
    create_marker,
    exists,
    list_names,
)
from holdfast.sources.tables import (
    read_json_document,
    create_literal_df,
    write_json_document,
    write_table,
)

RETAINED_VERSIONS = 3
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions. Supports only one writer at a time."""

    spark: SparkSession
    root: str
    keep: int = field(default=RETAINED_VERSIONS, kw_only=True)
    _own: FolderRegistry = field(default_factory=FolderRegistry, init=False)
    # The data folders referenced by each retained version that this writer published.
    _kept: deque[set[str]] = field(default_factory=deque, init=False)

    def latest(self) -> int | None:
        """Return the latest published version number, if any."""
        for version in sorted(self._numbers(), reverse=True):
            if exists(self.spark, child(self.path(version), _PUBLISHED_MARKER)):
                return version
        return None

    def current(self) -> str | None:
        """Return the path of the latest published version, if any."""
        version = self.latest()
        return None if version is None else self.path(version)

    def next_number(self) -> int:
        """Return the next version number after all existing versions, published or not."""
        return max(self._numbers(), default=-1) + 1

    def path(self, version: int) -> str:
        """Return the path of ``version``."""
        return child(self.root, f"v{version:08d}")

    @contextmanager
    def publish(
        self, version: int | None = None, needs: Sequence[int] = ()
    ) -> Iterator[str]:
        """Yield the path of the next version and publish it if the block succeeds.

        ``needs`` lists the earlier versions it depends on, which are retained as long as it is.
        """
        location = self.path(self.next_number() if version is None else version)
        yield self._own.claim(self.spark, location)
        create_marker(self.spark, child(location, _PUBLISHED_MARKER))
        self._kept.append({location, *map(self.path, needs)})
        if len(self._kept) > max(self.keep, 1):
            self._kept.popleft()
            self._own.remove_all_but(set().union(*self._kept))

    def _numbers(self) -> list[int]:
        names = list_names(self.spark, self.root)
        return [int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name)]


@dataclass(frozen=True)
class VersionedTable(VersionedFolder):
    """A Parquet table that can be safely overwritten by a query that reads from it."""

    schema: str | StructType

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none is published."""
        location = self.current()
        if location is None:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(location)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Publish ``df`` as a new version and return the stored table."""
        with self.publish(version) as location:
            return write_table(df, location)


@dataclass(frozen=True)
class BucketedTable(VersionedFolder):
    """A hash-bucketed Parquet table where a merge rewrites only the affected buckets.

    Each version has a manifest that maps every bucket to the version containing its rows.
    """

    schema: str | StructType
    bucket_by: Sequence[str]
    n_buckets: int

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none is published."""
        return self._read(dict(enumerate(self._manifest())))

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Rewrite the affected buckets with ``merge_fn(existing, changes)`` as a new version."""
        manifest = self._manifest()
        bucket = pmod(xxhash64(*self.bucket_by), lit(len(manifest))).alias("bucket")
        affected = {
            row.bucket: manifest[row.bucket]
            for row in changes.select(bucket).distinct().collect()
        }
        merged = (
            merge_fn(self._read(affected), changes)
            .select("*", bucket)
            .repartition("bucket")
        )
        manifest = [
            version if bucket_id in affected else v
            for bucket_id, v in enumerate(manifest)
        ]
        with self.publish(version, [v for v in manifest if v is not None]) as location:
            merged.write.mode("overwrite").partitionBy("bucket").parquet(
                child(location, "rows")
            )
            write_json_document(
                self.spark, {"held_in": manifest}, child(location, "manifest")
            )

    def _manifest(self) -> list[int | None]:
        """Return each bucket's version. An existing table keeps its original bucket count."""
        if location := self.current():
            return read_json_document(self.spark, child(location, "manifest"))[
                "held_in"
            ]
        return [None] * self.n_buckets

    def _read(self, bucket_versions: dict[int, int | None]) -> DataFrame:
        folders = [
            child(self.path(version), "rows", f"bucket={bucket}")
            for bucket, version in bucket_versions.items()
            if version is not None
        ]
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)
