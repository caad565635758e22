"""Run a set of reports independently and publish their results as one edition.

An edition is a version of the output folder. It contains ``status``, one table per non-empty report
under ``results`` and, optionally, chart data under ``charts``. Each rerun publishes a new current
edition, so a report that is now empty or failing never exposes stale results.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.operators.charts import chart_data
from holdfast.operators.reports import STANDARD_REPORTS
from holdfast.plans.ingestion import CUSTOMER_TABLE
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.session import run_concurrently
from holdfast.sources.folders import child, sanitize_name
from holdfast.sources.sql import single_query, temporary_view
from holdfast.sources.tables import (
    read_input,
    read_parts,
    create_literal_df,
    write_table,
)
from holdfast.sources.versions import VersionedFolder
from holdfast.sources.workspace import cached

logger = logging.getLogger(__name__)

_STATUS_SCHEMA = "report string, status string, n_rows bigint, message string"
_CHART_SCHEMA = "report string, kind string, series string, x string, y double"
_REPORT_FAILURES = (PySparkException, Py4JJavaError, ValueError)


class _ReportResult(NamedTuple):
    report: str
    status: str
    n_rows: int | None
    message: str | None = None


@dataclass(frozen=True)
class Edition:
    """The published results of one run of a set of reports."""

    spark: SparkSession
    folder: str

    @classmethod
    def current(cls, spark: SparkSession, output_path: str) -> "Edition":
        """Return the latest complete edition in ``output_path``."""
        folder = VersionedFolder(spark, output_path).current()
        if folder is None:
            raise FileNotFoundError(f"No reports have been published in {output_path}")
        return cls(spark, folder)

    def location(self, section: str, report: str) -> str:
        """Return the path of a report's table in the 'results' or 'charts' section."""
        return child(self.folder, section, sanitize_name(report.removesuffix(".sql")))

    def status(self) -> DataFrame:
        """Read each report's status ('ok', 'empty' or 'error'), row count and error message."""
        return self.spark.read.schema(_STATUS_SCHEMA).parquet(
            child(self.folder, "status")
        )

    def result(self, report: str) -> DataFrame:
        """Read the result of a report whose status is 'ok'."""
        return self.spark.read.parquet(self.location("results", report))

    def charts(self) -> DataFrame:
        """Read the chart data for all reports. Raises if a report has rows but its chart failed."""
        failed = self.status().filter("status = 'ok' AND message IS NOT NULL").collect()
        if failed:
            raise RuntimeError("; ".join(sorted(report.message for report in failed)))
        return read_parts(self.spark, child(self.folder, "charts"), _CHART_SCHEMA)


def _make_parquet_compatible(result: DataFrame) -> DataFrame:
    """Make column names unique and cast types that Parquet does not support to string."""
    names: list[str] = []
    for name in result.columns:
        while name.lower() in map(str.lower, names):
            name += "_"
        names.append(name)
    columns = []
    for index, (_, sql_type) in enumerate(result.dtypes):
        column = col(f"c{index}")
        columns.append(
            column.cast("string")
            if "void" in sql_type or sql_type == "interval"
            else column
        )
    return (
        result.toDF(*[f"c{index}" for index in range(len(names))])
        .select(*columns)
        .toDF(*names)
    )


def _format_failure(operation: str, error: Exception) -> str:
    cause = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    first_line = cause.strip().partition("\n")[0]
    logger.warning("%s failed: %s", operation, first_line)
    return f"{operation} failed: {first_line}"


def _write_chart(edition: Edition, name: str, result: DataFrame) -> str | None:
    """Write a report's chart data. On failure, return the error without failing the report."""
    try:
        chart = chart_data(result).select(lit(name).alias("report"), "*")
        write_table(chart, edition.location("charts", name))
    except _REPORT_FAILURES as error:
        return _format_failure(f"The chart of {name}", error)
    return None


def _run_report(
    edition: Edition, name: str, build: Callable[[], DataFrame], charts: bool
) -> _ReportResult:
    try:
        result = build()
        # Cache the result so the empty check and the write don't compute the report twice.
        with cached(_make_parquet_compatible(result)) as df:
            if not (n_rows := df.count()):
                return _ReportResult(name, "empty", 0)
            stored = write_table(df, edition.location("results", name))
    except _REPORT_FAILURES as error:
        return _ReportResult(name, "error", None, _format_failure(name, error))
    chart_error = (
        _write_chart(edition, name, stored.toDF(*result.columns)) if charts else None
    )
    return _ReportResult(name, "ok", n_rows, chart_error)


def publish_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[[], DataFrame]],
    output_path: str,
    charts: bool = True,
) -> Edition:
    """Run the reports concurrently. A failure is recorded and does not affect other reports."""
    with VersionedFolder(spark, output_path).publish() as folder:
        edition = Edition(spark, folder)
        tasks = [
            partial(_run_report, edition, name, build, charts)
            for name, build in reports.items()
        ]
        status = create_literal_df(
            spark, run_concurrently(spark, tasks), _STATUS_SCHEMA
        )
        write_table(status.coalesce(1), child(folder, "status"))
    return edition


def run_standard_reports(
    spark: SparkSession, customers_path: str, output_path: str
) -> Edition:
    """Publish the ten standard reports, with chart data, for the table at ``customers_path``.

    Input files are listed once, so all reports see the same rows. If the table cannot be loaded,
    the job fails before anything is published.
    """
    df = read_input(spark, customers_path, CUSTOMER_COLUMNS)
    reports = {name: partial(report, df) for name, report in STANDARD_REPORTS.items()}
    return publish_reports(spark, reports, output_path)


def run_sql_reports(
    report_files: DataFrame, customers: DataFrame, output_path: str, charts: bool = True
) -> Edition:
    """Run each '.sql' file as one Spark SQL query on ``customer_churn`` and publish the results."""
    spark = customers.sparkSession
    files = report_files.filter(col("file_name").endswith(".sql")).collect()
    reports = {
        file.file_name: partial(single_query, spark, file.sql_text) for file in files
    }
    with temporary_view(customers, CUSTOMER_TABLE):
        return publish_reports(spark, reports, output_path, charts)
