"""Queries that run each corpus operator with production settings on a data folder's full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from holdfast.llm import toxicity
from holdfast.llm.corpus import held_out
from holdfast.llm.decontamination import to_completion_tasks, find_leaks
from holdfast.llm.language import LanguageModel
from holdfast.llm.line_dedup import drop_repeated_lines
from holdfast.llm.packing import plan_batches
from holdfast.llm.search import SearchIndex
from holdfast.llm.secret_scan import RULES, SecretScanner, rule_labelled_findings
from holdfast.llm.simhash import near_duplicate_groups
from holdfast.llm.suffix_dedup import remove_repeats
from holdfast.llm.tables import read_corpus_table, read_documents
from holdfast.llm.tokens import Tokenizer
from holdfast.llm.warc import page_records, read_archives, write_archives
from holdfast.sources.tables import repartition_small_scan
from holdfast.sources.workspace import new_unique_folder

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
# The (modulus, remainder) that selects each model's held-out test documents.
TOXICITY_HOLDOUT = (4, 2)
LANGUAGE_HOLDOUT = (3, 1)
QUERY_SAMPLE_INTERVAL = 20


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load the tokenizer at ``path``, or the default one from TOKENIZER_DIR if no path is given."""
    return Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def fit_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on ``docs`` and the labels in ``data_dir`` that are not held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.ToxicityModel.fit(docs, labels.filter(~held_out(*TOXICITY_HOLDOUT)))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items in ``data_dir`` as question-answer pairs."""
    return to_completion_tasks(read_corpus_table(spark, data_dir, "benchmark"))


KEPT_LINES_SQL = r"""
    WITH lines AS (
        SELECT doc_id, no, line, translate(trim(line, e' \t\n\r\f' || chr(11)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS no
              FROM (SELECT doc_id, split(coalesce(text, ''), chr(10)) AS parts FROM documents))),
    repeated AS (
        SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
        GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY no)
            FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
    FROM lines LEFT JOIN repeated USING (key) GROUP BY doc_id"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, dropped line count and deduplicated text digest."""
    cleaned = drop_repeated_lines(read_documents(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a quarter of the labels held out."""
    docs = read_documents(spark, data_dir)
    scored = docs.select(
        "doc_id", fit_toxicity(docs, data_dir).assess("text").alias("found")
    )
    return scored.select(
        "doc_id",
        held_out(*TOXICITY_HOLDOUT).alias("held_out"),
        "found.score",
        (col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "found.n_abusive",
        "found.n_quoted",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the item has leaked into the document."""
    return find_leaks(read_documents(spark, data_dir), read_benchmark(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


BEST_MATCHES_SQL = r"""
    WITH counts AS (
        SELECT doc_id, term, count(*) AS n, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
            count(*) OVER (PARTITION BY term) AS holders
        FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term
              FROM documents)
        GROUP BY doc_id, term),
    corpus AS (SELECT (SELECT count(*) FROM documents) AS n_docs, sum(n) AS n_words FROM counts),
    scores AS (
        SELECT q.doc_id AS query_id, d.doc_id, round(sum(
            ln(1 + (n_docs - d.holders + 0.5) / (d.holders + 0.5)) * d.n * 2.2
            / (d.n + 1.2 * (0.25 + 0.75 * d.length * n_docs / n_words))), 9) AS score
        FROM counts AS q JOIN counts AS d USING (term), corpus
        WHERE q.doc_id % 20 = 0 GROUP BY ALL)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT
        AS rank_no, doc_id, score
    FROM scores QUALIFY rank_no <= 10"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, using every 20th document as a query."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return SearchIndex.build(docs).search(
        queries.select(col("doc_id").alias("query_id"), "text")
    )


def packed_batches(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Assign every sequence of every document to a length bucket, batch and slot."""
    return plan_batches(
        read_documents(spark, data_dir), load_tokenizer(tokenizer).count("text")
    )


PAGE_RECORDS_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string([
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 +
                (('0x' || substr(sha1(payload), 1 + i // 4 * 5, 5))::INT >> 15 - i % 4 * 5) % 32]
            FOR i IN range(32)], '') AS payload_digest,
        if(page_id = latest, 'response', 'revisit') AS record_type,
        nullif(latest, page_id) AS refers_to
    FROM (SELECT *, max(page_id) OVER (PARTITION BY payload) AS latest
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""


def warc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back and return the validated records."""
    folder = new_unique_folder(spark, "warc")
    write_archives(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages")), folder
    )
    return page_records(read_archives(spark, folder)).drop("url", "payload")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-matched secrets, plus those detected by the neural network."""
    docs = read_documents(spark, data_dir)
    scanner = SecretScanner.fit(rule_labelled_findings(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return docs.select("doc_id", scanner.spans("text").alias("found")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ],
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, holding a third of the documents out of training."""
    docs = read_documents(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~held_out(*LANGUAGE_HOLDOUT)))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        held_out(*LANGUAGE_HOLDOUT).alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.segments").alias("n_segments"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts and its deduplicated text digest."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
