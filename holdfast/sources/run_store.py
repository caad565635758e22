"""An experiment tracker backed by append-only Parquet tables."""

import hashlib
import logging
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from holdfast.schema import SCHEMAS
from holdfast.sources.folders import child
from holdfast.sources.tables import read_parts, create_literal_df

logger = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "retention_main"
_TABLE_SCHEMAS = {
    **SCHEMAS,
    "run_items": "run_id string, item string, status string, n_rows bigint",
}


def _now_millis() -> int:
    return time.time_ns() // 1_000_000


@dataclass(frozen=True)
class RunStore:
    """Stores experiments, runs, parameters and metrics under ``root``.

    Each append writes to a unique folder, so concurrent jobs can share a store.
    """

    spark: SparkSession
    root: str

    def experiments(self) -> DataFrame:
        """Return one row per experiment."""
        return self._entries("experiments").dropDuplicates(["experiment_id"])

    def runs(self) -> DataFrame:
        """Return one row per run: its end record, or its start record if it is still running."""
        records = self._entries("tracked_runs")
        latest = max_by(struct(*records.columns), col("end_time").isNotNull())
        return records.groupBy("run_id").agg(latest.alias("entry")).select("entry.*")

    def params(self) -> DataFrame:
        """Return the logged parameters of all runs."""
        return self._entries("logged_params")

    def metrics(self) -> DataFrame:
        """Return the metric history of all runs."""
        return self._entries("logged_metrics")

    def items(self) -> DataFrame:
        """Return the logged inputs and outputs of all runs."""
        return self._entries("run_items")

    def artifact_folder(self, run_id: str, name: str) -> str:
        """Return the path of a run's table or model artifact. Later runs never overwrite it."""
        return child(self.root, "artifacts", run_id, name)

    def artifact(self, run_id: str, name: str) -> DataFrame:
        """Read a table artifact logged by a run."""
        return self.spark.read.parquet(self.artifact_folder(run_id, name))

    def experiment_id(self, name: str, known_df: DataFrame | None = None) -> int:
        """Return an experiment's id, importing it from ``known_df`` or creating it if missing.

        New ids are a hash of the name, so concurrent jobs generate the same id.
        """
        matches_name = col("experiment_name") == name
        existing = self._entries("experiments").filter(matches_name).first()
        if existing:
            return existing.experiment_id
        record = (
            None
            if known_df is None
            else known_df.filter(matches_name).orderBy("experiment_id").first()
        )
        if record is None:
            new_id = int(hashlib.sha256(name.encode()).hexdigest()[:15], 16)
            record = (new_id, name, "active", _now_millis())
        self.append("experiments", [record])
        return record[0]

    def start_run(
        self,
        name: str,
        experiment: str = DEFAULT_EXPERIMENT,
        known_df: DataFrame | None = None,
    ) -> AbstractContextManager["Run"]:
        """Track a ``with`` block as a run of ``experiment``, resolved by ``experiment_id``."""
        return self.track(name, self.experiment_id(experiment, known_df))

    @contextmanager
    def track(
        self, name: str, experiment_id: int, parent_id: str | None = None
    ) -> Iterator["Run"]:
        """Record a run as RUNNING, then as FINISHED, or as FAILED if the block raises."""
        run = Run(self, uuid.uuid4().hex, experiment_id)
        run_info = (run.run_id, experiment_id, parent_id, name, _now_millis())
        self.append("tracked_runs", [(*run_info, None, "RUNNING", "active")])
        status = "FAILED"
        try:
            yield run
            status = "FINISHED"
        finally:
            self.append("tracked_runs", [(*run_info, _now_millis(), status, "active")])
            logger.info("Run %s (%s) is %s", run.run_id, name, status)

    def append(self, table: str, rows: Iterable[Sequence]) -> None:
        """Append a small number of rows to one of the store's tables as a single file."""
        df = create_literal_df(self.spark, rows, _TABLE_SCHEMAS[table]).coalesce(1)
        df.write.parquet(child(self.root, table, uuid.uuid4().hex))

    def _entries(self, table: str) -> DataFrame:
        return read_parts(self.spark, child(self.root, table), _TABLE_SCHEMAS[table])


@dataclass(frozen=True)
class Run:
    """A run in progress."""

    store: RunStore
    run_id: str
    experiment_id: int

    def child(self, name: str) -> AbstractContextManager["Run"]:
        """Track a ``with`` block as a nested run."""
        return self.store.track(name, self.experiment_id, self.run_id)

    def log_params(self, params: Mapping[str, object]) -> None:
        """Log parameters as strings."""
        rows = [(self.run_id, name, str(value)) for name, value in params.items()]
        self.store.append("logged_params", rows)

    def log_metrics(self, metrics: Mapping[str, float | None], step: int = 0) -> None:
        """Log metric values at ``step``."""
        now = _now_millis()
        rows = [
            (self.run_id, name, value, step, now) for name, value in metrics.items()
        ]
        self.store.append("logged_metrics", rows)

    def log_table(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as an artifact of this run. Later runs never overwrite it."""
        df.write.parquet(self.folder(name))

    def log_items(self, items: Iterable[tuple[str, str, int | None]]) -> None:
        """Log the name, status and row count of each input or output."""
        self.store.append("run_items", [(self.run_id, *item) for item in items])

    def folder(self, name: str) -> str:
        """Return the path of this run's artifact ``name``."""
        return self.store.artifact_folder(self.run_id, name)
