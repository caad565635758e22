"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from holdfast.llm import queries
from holdfast.llm.corpus import held_out
from holdfast.llm.tables import REQUIRED_COLUMNS
from holdfast.sources.tables import create_literal_df, table_path
from tests.llm import test_simhash, test_suffix_dedup
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_matches_sql, assert_same_rows, pairwise_auc


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(table_path(data_dir, name), columns=[*columns])
            .to_pydict()
            .values()
        )
    )


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    return table(small_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def no_rows(small_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("no-documents"))
    for name in REQUIRED_COLUMNS:
        pq.write_table(
            pq.read_table(table_path(small_dir, name))[:0], table_path(data_dir, name)
        )
    return data_dir


@pytest.fixture(scope="module")
def null_rows(small_dir, tmp_path_factory):
    """Write tables with two all-null rows each and return their directory."""
    data_dir = str(tmp_path_factory.mktemp("null-documents"))
    for name in REQUIRED_COLUMNS:
        schema = pq.read_table(table_path(small_dir, name)).schema
        null_table = pa.table(
            {column.name: pa.nulls(2, column.type) for column in schema}
        )
        pq.write_table(null_table, table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, queries.KEPT_LINES_SQL),
        (queries.similar_documents, queries.BEST_MATCHES_SQL),
        (queries.warc_roundtrip, queries.PAGE_RECORDS_SQL),
    ],
    ids=["lines", "search", "archives"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    assert_matches_sql(query(spark, small_dir), statement, small_dir)


def test_simhash_groups_match_brute_force(spark, small_dir, texts):
    expected = [
        (doc_id, f"{fp % 2**64:016x}", min_id)
        for doc_id, fp, min_id in test_simhash.brute_force_simhash_groups(texts)
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_repeated_substrings_match_brute_force(spark, small_dir, texts):
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in test_suffix_dedup.brute_force_suffix_dedup(
            texts, 200
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, small_dir), expected)


def test_benchmark_leaks_match_substring_search(spark, medium_dir):
    items = table(medium_dir, "benchmark", "item_id", "text")
    docs = table(medium_dir, "documents", "doc_id", "text")
    normalized = [
        [(n, " ".join(re.findall(r"\w+", t.lower()))) for n, t in rows]
        for rows in (docs, items)
    ]
    expected = [
        (n, item_id)
        for n, text in normalized[0]
        for item_id, item in normalized[1]
        if item in text
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "item_id"), expected
    )


def test_secret_spans_include_all_reference_regex_matches(spark, medium_dir):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    actual = {
        row.doc_id: row for row in queries.secret_spans(spark, medium_dir).collect()
    }
    for doc_id, text in table(medium_dir, "documents", "doc_id", "text"):
        spans_by_kind = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, text)
                if len(m[1]) >= min_length
            ]
            for kind, (pattern, min_length) in rules.items()
        ]
        spans = [
            "{}:{}:{}".format(*span)
            for span in sorted(sum(spans_by_kind, []), key=lambda s: s[1])
        ]
        assert actual[doc_id][1:5] == (
            *map(len, spans_by_kind),
            sha256(",".join(spans).encode()),
        )
        assert set(spans) <= set(actual[doc_id].spans.split(","))


def test_language_predictions_are_accurate_on_held_out_data(spark, medium_dir):
    expected_langs = dict(table(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, medium_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == expected_langs[row.doc_id] for row in rows)
        >= 0.98 * len(rows)
        > 250
    )


def test_detects_held_out_toxicity_without_label_leakage(spark, medium_dir, tmp_path):
    labels_df = spark.read.parquet(table_path(medium_dir, "labels"))
    corrupted_label = when(held_out(4, 2), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", corrupted_label).write.parquet(
        table_path(tmp_path, "labels")
    )
    (tmp_path / "documents.parquet").symlink_to(table_path(medium_dir, "documents"))
    scores_df = queries.toxicity_scores(spark, str(tmp_path))
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert pairwise_auc((row.toxic, row.score) for row in rows) >= 0.9
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)


PER_DOCUMENT_QUERIES = [
    queries.line_dedup,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.secret_spans,
    queries.language_predictions,
    queries.repeated_substrings,
    queries.packed_batches,
]
PER_MATCH_QUERIES = [queries.benchmark_leaks, queries.similar_documents]


@pytest.mark.parametrize(
    "query",
    [
        *PER_DOCUMENT_QUERIES,
        *PER_MATCH_QUERIES,
        queries.warc_roundtrip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        *[(query, 2) for query in (*PER_DOCUMENT_QUERIES, queries.warc_roundtrip)],
        *[(query, 0) for query in PER_MATCH_QUERIES],
        (corpus_pipeline.run, 1),
    ],
)
def test_all_null_rows_preserve_null_id(spark, null_rows, query, n_rows):
    assert [row[0] for row in query(spark, null_rows).collect()] == [None] * n_rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = generate_text("footer", 15)
    item = " ".join(f"riddle{n}" for n in range(30))
    # Made-up words stand in for toxic terms.
    toxic = {
        n: f"{generate_text(n)} blorgface {generate_text(-n, 5)} snivwit"
        for n in range(30)
    }
    clean = {n: generate_text(n) for n in range(100, 300)}
    with_footer = {n: f"{generate_text(n)}\n{footer}" for n in range(300, 305)}
    # Document 50 becomes a duplicate only after its footer is removed.
    duplicates = {50: f"{clean[200]}\n{footer}", 400: clean[100].upper()}
    contaminated = {500: f"{generate_text(5)} {item}"}
    rows = [
        *(toxic | clean | with_footer | duplicates | contaminated).items(),
        *make_edge_case_rows(),
    ]
    tables = {
        "documents": create_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": create_literal_df(
            spark, [(n, int(n < 30)) for n in range(300)], "doc_id long, toxic int"
        ),
        "benchmark": create_literal_df(
            spark, [(1, item), (2, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(tmp_path, name))
    plan_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    remaining_ids = [doc_id for doc_id, _ in rows]
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, [], [200, 400, 9002, 9003, 9004], contaminated]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert stage_df.dtypes == tables["documents"].dtypes
        assert_same_rows(stage_df.select("doc_id"), zip(remaining_ids))
    assert stage_df.filter(col("text").contains(footer)).select("doc_id").collect() == [
        (304,)
    ]
    assert stage_df.filter(~length("text").eqNullSafe(col("n_chars"))).isEmpty()
    assert_same_rows(
        plan_df.filter("sequence_no = 0").select("doc_id"), zip(remaining_ids)
    )
