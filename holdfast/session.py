"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_CANCEL_INTERVAL_SECONDS = 0.2

DEFAULT_SETTINGS = {
    # Recording the call site of each column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE coalesce the partitions of cached results to avoid writing small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``master`` falls back to spark-submit's."""
    builder = SparkSession.builder.appName("holdfast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run ``actions`` concurrently on up to ``at_once`` threads and return results in order.

    The threads inherit the caller's job group and context variables. The first failure or
    interrupt cancels the remaining actions and is then re-raised.
    """
    sc = spark.sparkContext
    job_tag = f"holdfast-{uuid.uuid4().hex}"

    def run_with_job_tag(action: Callable[[], T]) -> T:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_job_tag),
                action,
            )
            for action in actions
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            started = [future for future in futures if not future.cancel()]
            # An action may be between Spark jobs, so keep cancelling until all actions exit.
            while wait(started, _CANCEL_INTERVAL_SECONDS).not_done:
                sc.cancelJobsWithTag(job_tag)
            raise
    return [future.result() for future in futures]
