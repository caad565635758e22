"""Readers and writers for CSV exports, raw extract folders and SQL report folders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from holdfast.functions.delimited import CsvFormat
from holdfast.operators.joins import Lookup
from holdfast.schema import SCHEMAS
from holdfast.sources.folders import child, list_names, read_text, write_bytes
from holdfast.sources.tables import create_literal_df
from holdfast.sources.workspace import stage

# Standard CSV: escape quotes by doubling them and preserve surrounding whitespace.
_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as CSV files with a header and one record per line, then read it back."""
    df.write.mode("overwrite").options(**_EXPORT_OPTIONS).csv(location)
    return read_export(df.sparkSession, location, df.schema)


def read_export(
    spark: SparkSession, location: str, schema: str | StructType
) -> DataFrame:
    """Read CSV files written by ``export_csv``."""
    return spark.read.schema(schema).options(**_EXPORT_OPTIONS).csv(location)


def _decode_uri(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _to_unnumbered_lines(text_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    return text_df.select(
        _decode_uri(col("_metadata.file_name")).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("delivered_at"),
        csv_format.decode(col("value")).alias("line_text"),
    )


def add_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to a raw text scan, producing the ``extract_lines`` schema.

    Large files are read in splits. A line's number is its position within its split plus the line
    counts of the preceding splits, so no task has to process a whole file.
    """
    lines = stage(
        scan_df.withColumn("place", monotonically_increasing_id()), "extract-lines"
    )
    split_keys = ["file_name", "split_start"]
    cumulative_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n"), F.max("place").alias("last_place"))
        .select(*split_keys, (cumulative_count - col("last_place")).alias("shift"))
    )
    line_no = (col("place") + col("shift")).alias("line_no")
    lines_with_offsets = Lookup.of(offsets).join(lines, split_keys)
    return lines_with_offsets.select("file_name", line_no, "delivered_at", "line_text")


def read_extract_files(
    spark: SparkSession, folder: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read the files in ``folder`` into a DataFrame with the ``extract_lines`` schema."""
    return add_line_numbers(_to_unnumbered_lines(spark.read.text(folder), csv_format))


def stream_extract_files(
    spark: SparkSession, folder: str, csv_format: CsvFormat, files_per_batch: int
) -> DataFrame:
    """Stream a landing folder in micro-batches of whole files, ready for ``add_line_numbers``."""
    text_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder
    )
    return _to_unnumbered_lines(text_df, csv_format)


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the '.sql' files in ``folder`` into a DataFrame with the ``report_files`` schema.

    Files are opened directly because Spark's readers skip empty files and names like '_a.sql'.
    """
    names = [name for name in list_names(spark, folder) if name.endswith(".sql")]
    files = [(name, read_text(spark, child(folder, name))) for name in sorted(names)]
    return create_literal_df(spark, files, SCHEMAS["report_files"])


def write_report_folder(report_files: DataFrame, folder: str) -> None:
    """Write each report to a file in a new ``folder``; null SQL text produces an empty file."""
    for name, text in report_files.select("file_name", "sql_text").toLocalIterator():
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} cannot be the name of a file")
        write_bytes(
            report_files.sparkSession, child(folder, name), (text or "").encode()
        )
