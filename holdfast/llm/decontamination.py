"""Detect benchmark items in training documents with BM25 retrieval and n-gram overlap checks.

Items are stored in an inverted index, and every passage of every document is a query. Passages
overlap by half and items are indexed in half-passage chunks, so a copied chunk always fits within
one passage. Block-max WAND retrieves all chunks that reach a minimum fraction of their self-score.
N-gram overlap then determines whether the question, the answer or a chunk has leaked. A long
verbatim match may cover too little of its chunk to be retrieved, so these are looked up by hash.

Documents are scanned without a shuffle. The index is sent to the executors in shards of bounded
size, all of which weight terms using statistics from the whole benchmark.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    try_divide,
    xxhash64,
)

from holdfast.llm.arrays import (
    Sparse,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from holdfast.llm.corpus import ROW_KEY, join_doc_results, restore_null_id, row_key
from holdfast.llm.tasks import Columns, map_texts, apply_text_udf, sanitize_text
from holdfast.llm.wand import BlockMaxIndex, Bm25, Queries
from holdfast.llm.words import Words, lookup_indices
from holdfast.operators.cleaning import union_tables
from holdfast.sources.workspace import stage

# Maximum bytes of item text per index shard. Each shard requires a separate scan of the documents.
INDEX_BYTES = 16 * 2**20


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for candidate retrieval and leak detection.

    A passage has ``2 * piece_words`` words and retrieves the chunks that reach ``min_score_share``
    of their BM25 self-score. A question or answer has leaked if n-grams of ``run_words`` words
    shared with the document cover ``min_overlap`` of it. Short matches are common by chance, so
    ``min_words_alone`` words are required unless the whole item matches. Otherwise, an excerpt has
    leaked if a chunk's coverage reaches both ``min_overlap`` and ``min_words_alone`` words, or if
    the document contains any ``verbatim_words`` consecutive words of the item.
    """

    piece_words: int = 64
    min_score_share: float = 0.4
    run_words: int = 3
    min_overlap: float = 0.7
    min_words_alone: int = 8
    bm25: Bm25 = Bm25()
    verbatim_words: int = 13


def to_completion_tasks(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question and an answer (the last quarter of its words)."""
    words = regexp_extract_all(sanitize_text("text"), lit(r"\S+"), 0)
    question_length = size(words) - floor(size(words) / 4).cast("int")
    return benchmark.select(
        "item_id",
        array_join(F.slice(words, 1, question_length), " ").alias("question"),
        array_join(F.slice(words, question_length + 1, size(words)), " ").alias(
            "answer"
        ),
    )


def _ngram_hashes(word_ids: np.ndarray, n: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_ids) - n + 1, 0), np.uint64)
    for start in range(n):
        hashes = splitmix64(hashes + 1) + word_ids[start : start + len(hashes)].astype(
            np.uint64
        )
    return hashes


def _ngrams_within_texts(
    word_ids: np.ndarray, texts: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return the hash and text index of each n-gram that does not cross a text boundary."""
    hashes = _ngram_hashes(word_ids, n)
    end_text_idx = texts[n - 1 :]
    within_text = texts[: len(hashes)] == end_text_idx
    return hashes[within_text], end_text_idx[within_text]


class _Document:
    """A document encoded as word IDs from the benchmark vocabulary."""

    def __init__(self, word_ids: np.ndarray, ngram_size: int) -> None:
        self._words = word_ids
        self._run_words = ngram_size
        self._runs = {}

    def overlap(self, word_ids: np.ndarray) -> float | None:
        """Return the fraction of ``word_ids`` covered by shared n-grams, or None if it is empty."""
        return float(self.covered(word_ids).mean()) if len(word_ids) else None

    def covered(self, word_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by shared n-grams. ``word_ids`` must not be empty."""
        n = min(self._run_words, len(word_ids))
        if n not in self._runs:
            self._runs[n] = np.sort(_ngram_hashes(self._words, n))
        doc_hashes = self._runs[n]
        hashes = _ngram_hashes(word_ids, n)
        shared = np.searchsorted(doc_hashes, hashes, "right") > np.searchsorted(
            doc_hashes, hashes
        )
        return np.convolve(shared, np.ones(n, bool))


class _ItemIndex:
    """An index over one shard of benchmark items, used to scan document batches for leaks."""

    def __init__(
        self,
        items: pa.Table,
        holders: pa.Table,
        stats: Row,
        rules: DecontaminationConfig,
    ) -> None:
        self.rules = rules
        self.item_ids = items["item_id"].combine_chunks()
        # Interleave the texts so that each item's question is followed by its answer.
        parts = pa.chunked_array(
            [*items["question"].chunks, *items["answer"].chunks], pa.string()
        )
        words = Words.of(
            parts.take(np.arange(len(parts)).reshape(2, -1).T.ravel()).combine_chunks()
        )
        self.vocabulary = words.vocabulary
        self.words = words.ids
        self.part_bounds = words.bounds

        lengths = np.diff(words.bounds[::2])
        n_chunks = -(-lengths // rules.piece_words)
        self.item_of_piece = parent_indices(n_chunks)
        item = parent_indices(lengths)
        position = concat_ranges(np.zeros_like(lengths), lengths)
        chunk = (
            sizes_to_offsets(n_chunks)[item]
            + position * n_chunks[item] // lengths[item]
        )
        term_counts = Sparse.counting(
            words.ids, chunk, len(words.vocabulary), int(n_chunks.sum())
        )
        term_idx = lookup_indices(self.vocabulary, holders["term"].combine_chunks())
        self.idf = rules.bm25.idf(holders["n"].to_numpy()[term_idx], stats.n_items)
        impacts = rules.bm25.impacts(
            term_counts, np.bincount(chunk), stats.mean_piece or 1
        )
        self_scores = np.bincount(
            term_counts.columns, np.repeat(self.idf, term_counts.sizes) * impacts.values
        )
        self.index = BlockMaxIndex(
            impacts._replace(values=impacts.values / self_scores[term_counts.columns])
        )
        self.piece_bounds = sizes_to_offsets(n_chunks)
        self.piece_sizes = np.bincount(chunk)

        hashes, ngram_items = _ngrams_within_texts(
            words.ids, item, rules.verbatim_words
        )
        self.long_runs, ngram_idx = np.unique(hashes, return_inverse=True)
        self.items_of_run = Sparse.counting(
            ngram_idx, ngram_items, len(self.long_runs), len(lengths)
        )

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Find the items that have leaked into the documents in ``batch``."""
        words = Words.of(batch["text"])
        term_ids = lookup_indices(words.vocabulary, self.vocabulary)[words.ids]
        bm25_hits = self._retrieve(words, term_ids)
        verbatim_hits = self._copied(words, term_ids)
        records = []
        for text_idx in np.flatnonzero(bm25_hits.sizes + verbatim_hits.sizes):
            document = _Document(
                term_ids[slice(*words.bounds[text_idx : text_idx + 2])],
                self.rules.run_words,
            )
            bm25_items, verbatim_items = [
                set(hits.columns[slice(*hits.bounds[text_idx : text_idx + 2])])
                for hits in (bm25_hits, verbatim_hits)
            ]
            for item in sorted(bm25_items | verbatim_items):
                if result := self._verify(document, item, item in verbatim_items):
                    records.append((text_idx, item, *result))
        texts, items, question_overlaps, answer_overlaps, leak_types = (
            zip(*records) if records else [()] * 5
        )
        return {
            **{name: batch[name].take(np.array(texts, int)) for name in ROW_KEY},
            "item_id": self.item_ids.take(np.array(items, int)),
            "question_overlap": question_overlaps,
            "answer_overlap": answer_overlaps,
            "leak": leak_types,
        }

    def _retrieve(self, words: Words, term_ids: np.ndarray) -> Sparse:
        """Return the BM25 candidate items for each text, across all of its passages."""
        stride = self.rules.piece_words
        n_passages = np.maximum(-(-words.counts // stride) - 1, 1)
        in_vocab = np.flatnonzero(term_ids >= 0)
        text_idx = words.texts[in_vocab]
        stride_idx = (in_vocab - words.bounds[text_idx]) // stride
        offset = sizes_to_offsets(n_passages)[text_idx]
        passage_ids = [
            offset + np.maximum(stride_idx - 1, 0),
            offset + np.minimum(stride_idx, n_passages[text_idx] - 1),
        ]
        shape = len(self.vocabulary), int(n_passages.sum())
        query_terms = Sparse.counting(
            np.tile(term_ids[in_vocab], 2), np.concatenate(passage_ids), *shape
        )
        queries = Queries(query_terms, self.idf)
        hits = self.index.above(
            queries, np.arange(shape[0]), self.rules.min_score_share
        )
        pairs = parent_indices(n_passages)[hits.query], self.item_of_piece[hits.doc]
        return Sparse.counting(*pairs, len(n_passages), len(self.item_ids))

    def _copied(self, words: Words, term_ids: np.ndarray) -> Sparse:
        """Return the items that share an n-gram of ``verbatim_words`` words with each text."""
        hashes, text_idx = _ngrams_within_texts(
            term_ids, words.texts, self.rules.verbatim_words
        )
        ngram_idx = np.searchsorted(self.long_runs, hashes)
        n_texts = len(words.counts)
        matched = np.flatnonzero(ngram_idx < len(self.long_runs))
        matched = matched[self.long_runs[ngram_idx[matched]] == hashes[matched]]
        text_ngrams = Sparse.counting(
            text_idx[matched], ngram_idx[matched], n_texts, len(self.long_runs)
        )
        entries, sizes = self.items_of_run.entries(text_ngrams.columns)
        pairs = (
            np.repeat(parent_indices(text_ngrams.sizes), sizes),
            self.items_of_run.columns[entries],
        )
        return Sparse.counting(*pairs, n_texts, len(self.item_ids))

    def _has_piece(self, document: _Document, item: int) -> bool:
        """Return whether any chunk of the item meets the n-gram coverage thresholds."""
        covered = document.covered(
            self.words[slice(*self.part_bounds[[2 * item, 2 * item + 2]])]
        )
        chunk_sizes = self.piece_sizes[slice(*self.piece_bounds[item : item + 2])]
        n_covered = np.bincount(parent_indices(chunk_sizes), covered)
        meets_overlap = n_covered / chunk_sizes >= self.rules.min_overlap
        return bool((meets_overlap & (n_covered >= self.rules.min_words_alone)).any())

    def _verify(
        self, document: _Document, item: int, has_verbatim_match: bool
    ) -> tuple | None:
        """Return the question overlap, answer overlap and leak type, or None if nothing leaked."""
        start, answer_start, end = self.part_bounds[2 * item : 2 * item + 3]
        parts = {
            "question": self.words[start:answer_start],
            "answer": self.words[answer_start:end],
        }
        overlaps = {name: document.overlap(part) for name, part in parts.items()}
        leaked_parts = [
            name for name in parts if (overlaps[name] or 0) >= self.rules.min_overlap
        ]
        n_words = sum(len(parts[name]) for name in leaked_parts)
        if n_words >= min(self.rules.min_words_alone, end - start):
            return *overlaps.values(), "_and_".join(leaked_parts)
        if has_verbatim_match or self._has_piece(document, item):
            return *overlaps.values(), "excerpt"
        return None


def _tokenize_words(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    return pa.ListArray.from_arrays(words.bounds, words.vocabulary.take(words.ids))


def _iter_shard_indexes(
    items: DataFrame, rules: DecontaminationConfig
) -> Iterator[_ItemIndex]:
    """Deduplicate the items, hash-partition them into shards and yield an index for each."""
    columns = ["item_id", "question", "answer"]
    items = (
        items.select("item_id", *map(sanitize_text, columns[1:]))
        .toDF(*columns)
        .distinct()
    )
    text = concat_ws(" ", "question", "answer")
    items = stage(
        items.withColumn(
            "words", apply_text_udf(_tokenize_words, "array<string>", text)
        ),
        "items",
    )
    n_chunks = F.sum(ceil(size("words") / rules.piece_words))
    stats = items.agg(
        count("*").alias("n_items"),
        try_divide(F.sum(size("words")), n_chunks).alias("mean_piece"),
        F.sum(octet_length(text) + 64).alias("n_bytes"),
    ).first()
    term = explode(array_distinct("words")).alias("term")
    doc_freqs = items.select(term).groupBy("term").agg(count("*").alias("n"))
    n_shards = math.ceil((stats.n_bytes or 1) / INDEX_BYTES)
    for shard_id in range(n_shards):
        shard = items.filter(pmod(xxhash64(*columns), lit(n_shards)) == shard_id)
        shard_doc_freqs = doc_freqs.join(
            shard.select(term).distinct(), "term"
        ).toArrow()
        yield _ItemIndex(shard.select(columns).toArrow(), shard_doc_freqs, stats, rules)


def _scan_for_leaks(
    docs: DataFrame, items: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    schema = (
        f"id bigint, text_hash int, item_id {items.schema['item_id'].dataType.simpleString()}, "
        "question_overlap double, answer_overlap double, leak string"
    )
    keyed_docs = docs.select(*row_key(), "text")
    scans = (
        map_texts(keyed_docs, index.leaks, schema)
        for index in _iter_shard_indexes(items, rules)
    )
    return union_tables(stage(shard_leaks, "leaks") for shard_leaks in scans)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find the items (``item_id``, ``question``, ``answer``) leaked into each row of ``docs``.

    Returns one row per match with ``doc_id``, ``item_id``, ``question_overlap``, ``answer_overlap``
    and ``leak``, which is 'question', 'answer', 'question_and_answer' or, for a partial match,
    'excerpt'. Matching ignores case and punctuation. A null or empty question or answer has a null
    overlap, items without words never match, and duplicate items count once.
    """
    leaks = _scan_for_leaks(docs, items, rules)
    return leaks.select(
        restore_null_id("id").alias("doc_id"), *leaks.columns[len(ROW_KEY) :]
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that contain no leaked benchmark items."""
    leak_counts = _scan_for_leaks(docs, items, rules).groupBy(*ROW_KEY).count()
    return (
        join_doc_results(docs, leak_counts)
        .filter(col("count").isNull())
        .select("doc.*")
    )
