"""Pipeline that turns raw documents into a training batch plan.

The stages filter toxic documents, remove boilerplate lines, deduplicate near-duplicate documents,
drop documents that contain benchmark items, and pack the rest. Each stage's output is written to
Parquet and read back by the next, so losing an executor recomputes at most part of one stage.

All stages except the last preserve their input columns, including extra ones. Empty input produces
empty output. Null text is treated as empty and remains null.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.line_dedup import drop_repeated_lines
from holdfast.llm.packing import plan_batches
from holdfast.llm.queries import fit_toxicity, load_tokenizer, read_benchmark
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tables import read_documents
from holdfast.session import build_session
from holdfast.sources.folders import child
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import new_unique_folder, staging_scope


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return fit_toxicity(docs, sf_dir).drop_toxic(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and update ``n_chars``. Documents with no lines left get empty text."""
    updated_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    doc = when(col("n_dropped") > 0, updated_doc).otherwise(col("doc"))
    return drop_repeated_lines(docs).select(doc.alias("doc")).select("doc.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with items from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sequence of each document to a length bucket, batch and slot."""
    return plan_batches(docs, load_tokenizer().count("text"))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a table named after it under ``output``, by default in shared cluster storage.
    """
    output = output or new_unique_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        with staging_scope():
            docs = write_table(stage_fn(spark, docs, sf_dir), child(output, stage_name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and pack a text corpus.")
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets each stage's table"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output).show()
