"""Tests for block-max WAND and sharded search against exhaustive BM25 scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from holdfast.llm.arrays import Sparse, parent_indices
from holdfast.llm.search import SearchIndex, _term_counts
from holdfast.llm.wand import BlockMaxIndex, Bm25, Queries, _reaching
from holdfast.llm.words import Words
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

N_TERMS = 3000


def generate_term_counts(rng, lengths):
    """Generate a Zipf-distributed term-document count matrix for texts of the given lengths."""
    terms = (N_TERMS ** rng.random(lengths.sum())).astype(int)
    return Sparse.counting(terms, parent_indices(lengths), N_TERMS, len(lengths))


def to_dense(matrix):
    dense = np.zeros((N_TERMS, matrix.width))
    dense[parent_indices(matrix.sizes), matrix.columns] = matrix.values
    return dense


@pytest.fixture(params=[(0, 8), (1, 32), (2, 128)])
def shard(request):
    seed, block_docs = request.param
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, 60, 1500)
    postings = Bm25().impacts(
        generate_term_counts(rng, lengths), lengths, lengths.mean()
    )
    query_terms = generate_term_counts(rng, rng.integers(0, 8, 40))
    idf = Bm25.idf(postings.sizes, 1500)
    scores = ((to_dense(query_terms).T > 0) * idf @ to_dense(postings)).round(9)
    return BlockMaxIndex(postings, block_docs), Queries(query_terms, idf), scores


def test_finds_all_pairs_above_threshold_and_prunes_most_others(shard):
    index, queries, scores = shard
    threshold = np.sort(scores, axis=None)[-50]
    hits = index.above(queries, np.arange(N_TERMS), threshold)
    expected = [
        (*pair, scores[tuple(pair)])
        for pair in np.argwhere(scores >= threshold).tolist()
    ]
    assert_same_rows(zip(*[column.tolist() for column in hits]), expected)
    assert expected and index.n_pivots < scores.size / 5


def test_candidates_include_top_k_with_ties(shard):
    index, queries, scores = shard
    hits = index.contenders(queries, np.arange(N_TERMS), np.zeros((40, 3)))
    top_k_mask = (scores >= np.sort(scores)[:, [-3]]) & (scores > 0)
    assert set(zip(hits.query, hits.doc)) >= set(zip(*np.nonzero(top_k_mask)))
    assert hits.score == pytest.approx(scores[hits.query, hits.doc])
    assert index.n_pivots < scores.size


def test_long_queries_preserve_top_k_when_block_pruning_backs_off(monkeypatch):
    rng, block_checks = np.random.default_rng(3), []
    lengths = rng.integers(200, 400, 640)
    postings = Bm25().impacts(
        generate_term_counts(rng, lengths), lengths, lengths.mean()
    )
    query_terms = generate_term_counts(rng, lengths[:30])
    idf = Bm25.idf(postings.sizes, 640)
    scores = ((to_dense(query_terms).T > 0) * idf @ to_dense(postings)).round(9)
    monkeypatch.setattr(
        "holdfast.llm.wand._reaching",
        lambda *args: block_checks.append(1) or _reaching(*args),
    )
    index = BlockMaxIndex(postings, 32)
    hits = index.contenders(
        Queries(query_terms, idf), np.arange(N_TERMS), np.zeros((30, 3))
    )
    top_k_mask = scores >= np.sort(scores)[:, [-3]]
    assert set(zip(hits.query, hits.doc)) >= set(zip(*np.nonzero(top_k_mask)))
    assert hits.score == pytest.approx(scores[hits.query, hits.doc])
    assert 0 < len(block_checks) < index.n_blocks / 4


def test_chunked_tokenization_preserves_term_counts(monkeypatch):
    texts = pa.array([" " * 3000, *[generate_text(n, 1 + n) for n in range(60)], ""])
    terms, counts, lengths = _term_counts(texts)
    tokenize, chunk_sizes = Words.of, []
    monkeypatch.setattr(
        Words, "of", lambda chunk: chunk_sizes.append(len(chunk)) or tokenize(chunk)
    )
    monkeypatch.setattr("holdfast.llm.search._BYTES_SPLIT_AT_ONCE", 2000)
    chunked_result = _term_counts(texts)
    assert len(chunk_sizes) > 2 and sum(chunk_sizes) == len(texts)
    assert chunked_result[0] == terms and np.array_equal(chunked_result[2], lengths)
    assert all(map(np.array_equal, chunked_result[1], counts))


def brute_force_search(rows, queries, k):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    term_counts = [(doc_id, Counter(tokenize(text))) for doc_id, text in rows]
    doc_freq = Counter(word for _, tf in term_counts for word in tf)
    mean_length = sum(tf.total() for _, tf in term_counts) / len(rows)

    def score_bm25(query, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        idf = {
            w: math.log(1 + (len(rows) - doc_freq[w] + 0.5) / (doc_freq[w] + 0.5))
            for w in query
        }
        return round(
            sum(idf[w] * tf[w] * 2.2 / (tf[w] + length_norm) for w in query), 9
        )

    for query_id, text in queries:
        scored = [
            (doc_id, score_bm25(set(tokenize(text)), tf)) for doc_id, tf in term_counts
        ]
        scored.sort(key=lambda hit: (-hit[1], -math.inf if hit[0] is None else hit[0]))
        yield from [
            (query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1) if hit[1]
        ]


@pytest.mark.parametrize(("shard_bytes", "block_bytes"), [(2**24, 2**24), (9000, 4000)])
def test_search_matches_brute_force_across_shard_sizes(
    spark, tmp_path, shard_bytes, block_bytes
):
    rows = [
        (n, generate_text(n, 1 + n % 70)) for n in range(300)
    ] + make_edge_case_rows()
    rows += [(n, generate_text("copied")) for n in range(400, 550)]
    queries = [
        *rows[:300:20],
        *make_edge_case_rows()[:7],
        *rows[-2:],
        (777, "nowhere0"),
    ]
    SearchIndex.build(create_documents_df(spark, rows), str(tmp_path), shard_bytes)
    queries_df = create_documents_df(spark, queries).withColumnRenamed(
        "doc_id", "query_id"
    )
    hits_df = SearchIndex(spark, str(tmp_path)).search(
        queries_df, 4, block_bytes=block_bytes
    )
    assert_same_rows(hits_df, brute_force_search(rows, queries, 4))


def test_shards_and_queries_without_terms_return_no_hits(spark):
    blank_df = create_documents_df(spark, make_edge_case_rows()[:3], 1)
    nonblank_df = create_documents_df(spark, [(1, "word")], 1)
    for docs_df, queries_df in [(blank_df, nonblank_df), (nonblank_df, blank_df)]:
        assert (
            SearchIndex.build(docs_df)
            .search(queries_df.toDF("query_id", *docs_df.columns[1:]))
            .isEmpty()
        )
