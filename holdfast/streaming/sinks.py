"""Shared helpers for starting streaming jobs and writing to idempotent sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from holdfast.operators.merging import upsert
from holdfast.sources.folders import child, exists
from holdfast.sources.tables import FILES_PER_BATCH, create_literal_df, write_table
from holdfast.sources.versions import (
    RETAINED_VERSIONS,
    BucketedTable,
    VersionedFolder,
    VersionedTable,
)
from holdfast.sources.workspace import cached, staging_scope

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamConfig:
    """Micro-batch and output table settings for a stream.

    ``every`` is the trigger interval, such as '1 minute'. If unset, the stream processes the
    available data and stops. In both modes a batch reads at most ``files_per_batch`` files.
    A new table has ``buckets`` buckets, each of which should fit in one task, and retains its
    last ``keep_versions`` versions.
    """

    every: str | None = None
    files_per_batch: int = FILES_PER_BATCH
    buckets: int = 32
    keep_versions: int = RETAINED_VERSIONS

    def table(
        self, template_df: DataFrame, bucket_by: Sequence[str], output: str
    ) -> BucketedTable:
        """Return the bucketed table under ``output``, using the schema of ``template_df``."""
        location = template_df.sparkSession, child(output, "table")
        return BucketedTable(
            *location,
            template_df.schema,
            bucket_by,
            self.buckets,
            keep=self.keep_versions,
        )


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def start(
    stream: DataFrame,
    handle_batch: BatchHandler,
    output: str,
    pace: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handle_batch`` on each micro-batch, resuming from ``output/checkpoint``.

    Staged data is cleaned up after each batch.
    """

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            handle_batch(batch_df, batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(handle_with_cleanup).outputMode(
        output_mode
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=child(output, "checkpoint")
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by micro-batch. A replay overwrites its own partition."""

    spark: SparkSession
    folder: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        write_table(
            df.select(*self.schema.names), child(self.folder, f"micro_batch={batch_id}")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those with a batch ID less than ``before``."""
        if before == 0 or not exists(self.spark, self.folder):
            return create_literal_df(self.spark, [], self.schema)
        read_schema = StructType([*self.schema, StructField("micro_batch", LongType())])
        df = self.spark.read.schema(read_schema).parquet(self.folder)
        if before is not None:
            df = df.filter(col("micro_batch") < before)
        return df.drop("micro_batch")


def _make_idempotent_handler(
    table: VersionedFolder, write_batch: BatchHandler
) -> BatchHandler:
    """Wrap ``write_batch`` to skip a replayed batch, whose ID equals the latest table version."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = table.latest()
        if latest_version is None or latest_version < batch_id:
            write_batch(batch_df, batch_id)
        elif latest_version == batch_id:
            # A stateful stream commits its state only after the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{table.root} is ahead of the stream's checkpoint; use a new output"
            )

    return handle_batch


def make_overwrite_handler(
    table: VersionedTable, merge_fn: Callable[[DataFrame, DataFrame, int], DataFrame]
) -> BatchHandler:
    """Return a batch handler that overwrites a small table.

    The new contents are ``merge_fn(existing_df, batch_df, batch_id)``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(merge_fn(table.read(), batch_df, batch_id), batch_id)

    return _make_idempotent_handler(table, write_batch)


def make_upsert_handler(
    table: BucketedTable, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> BatchHandler:
    """Return a handler that writes ``merge_fn(existing_df, batch_df)`` to the affected buckets."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.merge(batch_df, merge_fn, batch_id)

    return _make_idempotent_handler(table, write_batch)


def start_aggregate_upsert(
    agg_df: DataFrame, key: Sequence[str], output: str, pace: StreamConfig
) -> StreamJob:
    """Start a stream that upserts the changed groups of an aggregate into ``output/table``."""
    table = pace.table(agg_df, key, output)
    handle_batch = make_upsert_handler(
        table, lambda existing_df, updates_df: upsert([existing_df, updates_df], key)
    )
    return StreamJob(start(agg_df, handle_batch, output, pace, "update"), table.read)
