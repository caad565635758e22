"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.tables import read_input, repartition_small_scan, table_path

# Required columns per table; extra columns are passed through.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, failing fast if a required column is missing."""
    return read_input(spark, table_path(data_dir, name), REQUIRED_COLUMNS[name])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))
