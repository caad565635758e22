"""Streaming jobs that clean incoming extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from holdfast.functions.delimited import CsvFormat
from holdfast.operators.extracts import scan_extracts, select_quarantined_lines
from holdfast.schema import SCHEMAS
from holdfast.sources.csv_files import add_line_numbers, stream_extract_files
from holdfast.sources.folders import child
from holdfast.sources.tables import repartition_small_scan
from holdfast.sources.workspace import cached
from holdfast.streaming.sinks import BatchLog, StreamConfig, StreamJob, start

_CLEAN_SCHEMA = f"file_name string, line_no bigint, {SCHEMAS['customer_churn']}"
_MALFORMED_SCHEMA = "file_name string, line_no bigint, line_text string"


class _ExtractBatchCleaner:
    """Routes the lines of each micro-batch to the ``clean`` and ``malformed`` tables."""

    def __init__(self, spark: SparkSession, output: str, csv_format: CsvFormat) -> None:
        self.csv_format = csv_format
        self.clean = BatchLog(
            spark, child(output, "clean"), StructType.fromDDL(_CLEAN_SCHEMA)
        )
        self.malformed = BatchLog(
            spark, child(output, "malformed"), StructType.fromDDL(_MALFORMED_SCHEMA)
        )

    def append(self, lines: DataFrame, batch_id: int) -> None:
        with cached(scan_extracts(lines, self.csv_format)) as scanned:
            self.clean.append(scanned.filter(col("status") == "ok"), batch_id)
            self.malformed.append(
                select_quarantined_lines(scanned, "malformed"), batch_id
            )


def start_extract_stream(
    lines: DataFrame,
    output: str,
    pace: StreamConfig = StreamConfig(),
    csv_format: CsvFormat = CsvFormat(),
) -> StreamJob:
    """Append the complete rows of each incoming file to ``output/clean``, exactly once.

    Each file, including its header, must arrive in a single micro-batch. Malformed lines are
    quarantined in ``output/malformed`` and do not block the rest of the file.
    """
    cleaner = _ExtractBatchCleaner(lines.sparkSession, output, csv_format)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaner.append(repartition_small_scan(batch_df), batch_id)

    return StreamJob(start(lines, handle_batch, output, pace), cleaner.clean.read)


def start_landing_folder_stream(
    spark: SparkSession,
    folder: str,
    output: str,
    pace: StreamConfig = StreamConfig(),
    csv_format: CsvFormat = CsvFormat(),
) -> StreamJob:
    """Like ``start_extract_stream``, but for CSV files moved into ``folder`` once fully written."""
    cleaner = _ExtractBatchCleaner(spark, output, csv_format)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaner.append(add_line_numbers(batch_df), batch_id)

    lines = stream_extract_files(spark, folder, csv_format, pace.files_per_batch)
    return StreamJob(start(lines, handle_batch, output, pace), cleaner.clean.read)
