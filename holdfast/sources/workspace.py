"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.folders import FolderRegistry, child
from holdfast.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staging_registry: ContextVar[FolderRegistry | None] = ContextVar(
    "staged", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="holdfast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_unique_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return child(get_shared_folder(spark), "holdfast", f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage, preserving partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def new_staging_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new staging path, cleaned up by the enclosing ``staging_scope`` if there is one."""
    folder = new_unique_folder(spark, prefix)
    if registry := _staging_registry.get():
        registry.claim(spark, folder)
    return folder


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the block's staged data on exit. Data needed afterwards must be written elsewhere."""
    registry = FolderRegistry()
    token = _staging_registry.set(registry)
    try:
        yield
    finally:
        _staging_registry.reset(token)
        registry.remove_all_but(())


def stage(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet so that later reads benefit from column pruning."""
    return write_table(rows, new_staging_folder(rows.sparkSession, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
