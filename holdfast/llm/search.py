"""Exact top-k BM25 search using block-max WAND per shard and global corpus statistics.

Documents are indexed within their input partitions, in size-bounded shards, so neither texts nor
postings are shuffled. Shards store raw term counts. The document count, mean document length and
document frequencies are aggregated over all shards, so scores are independent of sharding and
merging the per-shard top k yields the global top k.

Queries are grouped into size-bounded blocks. Each task runs one block against a sequence of shards
and carries its score thresholds across them. Cost is proportional to queries times documents, minus
what WAND prunes. Pruning is effective for short queries but saves little on whole-document queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    zeroifnull,
    zip_with,
)

from holdfast.llm.arrays import Sparse, chunks, sizes_to_offsets, concat_ranges, runs
from holdfast.llm.corpus import fill_null_id, restore_null_id
from holdfast.llm.tasks import Columns, map_partitions, sanitize_text
from holdfast.llm.wand import BlockMaxIndex, Bm25, Hits, Queries
from holdfast.llm.words import Words, lookup_indices
from holdfast.operators.ranking import top_k_per_group
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import stage, new_staging_folder

TOP_K = 10
SHARD_BYTES = 8 * 2**20
# Each query block rereads every shard, so larger blocks trade memory for speed.
QUERY_BLOCK_BYTES = 32 * 2**20
_BYTES_SPLIT_AT_ONCE = 8 * 2**20
_SHARDS_PER_TASK = 64
# Per-row overhead added to the text size, so empty texts also count toward the shard size.
_ROW_BYTES = 64
_HITS_SCHEMA = "query bigint, id bigint, score double"
# Rows in the search job are megabytes each, so it runs in a separate session. These settings use
# single-row batches and one partition per file, which gives every task a single query block.
_SEARCH_SPARK_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

# A shard indexes each distinct text once: ``copies`` is its document count and ``members`` lists
# the document ids. Per term, ``sizes`` is the posting count and ``holders`` is the document
# frequency, including duplicates.
_SHARD_SCHEMA = (
    "members array<bigint>, copies array<int>, lengths array<int>, "
    "terms array<string>, sizes array<int>, holders array<int>, docs binary, counts binary"
)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch]) if pending else batch
        *full_chunks, remainder = chunks(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, shard_bytes
        )
        yield from (batch[chunk] for chunk in full_chunks)
        pending = [batch[remainder]]
    yield from pending


def _counts_by_text(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened per-text terms and counts, distinct terms per text, and text lengths."""
    words = Words.of(texts)
    counts = Sparse.counting(words.texts, words.ids, len(texts), len(words.vocabulary))
    terms = pa.DictionaryArray.from_arrays(counts.columns, words.vocabulary)
    return terms, counts.values, counts.sizes, words.counts


def _term_counts(texts: pa.Array) -> tuple[pa.Array, Sparse, np.ndarray]:
    """Return the sorted vocabulary, the term-by-text count matrix, and each text's length.

    Tokenization needs many times the memory of its input, so texts are processed in chunks.
    """
    text_chunks = chunks(pc.binary_length(texts).to_numpy(), _BYTES_SPLIT_AT_ONCE)
    terms, *chunk_stats = zip(*[_counts_by_text(texts[chunk]) for chunk in text_chunks])
    counts, sizes, lengths = map(np.concatenate, chunk_stats)
    terms = pa.concat_arrays(pa.chunked_array(terms).unify_dictionaries().chunks)
    order = pc.sort_indices(terms.dictionary)
    term_ranks = np.argsort(order.to_numpy()).astype(np.int32)
    doc_term_matrix = Sparse(
        sizes_to_offsets(sizes),
        term_ranks[terms.indices.to_numpy()],
        counts,
        len(order),
    )
    return terms.dictionary.take(order), doc_term_matrix.transposed(), lengths


def _order_by_similarity(counts: Sparse, lengths: np.ndarray) -> np.ndarray:
    """Return an ordering that clusters similar texts to tighten the block-max bounds.

    Texts are grouped by their most frequent common term, a rough proxy for language. Longer texts
    come first because they tend to raise the score thresholds.
    """
    common_terms = np.argsort(-counts.sizes, kind="stable")[:64]
    indices, sizes = counts.entries(common_terms)
    top_term_keys = np.zeros(counts.width, np.int64)
    packed_keys = counts.values[indices].astype(np.int64) << 6 | np.repeat(
        63 - np.arange(len(common_terms)), sizes
    )
    np.maximum.at(top_term_keys, counts.columns[indices], packed_keys)
    return np.lexsort([-lengths, -(top_term_keys & 63)])


def _pack_integers(values: np.ndarray) -> bytes:
    """Encode ``values`` at the smallest integer width that fits, followed by a width byte."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return values.astype(f"<u{width}").tobytes() + bytes([width])


def _unpack_integers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed[:-1], f"<u{packed[-1]}")


def _build_partition_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _coalesce_batches(batches, shard_bytes):
        encoded_texts = batch["text"].dictionary_encode()
        terms, counts, lengths = _term_counts(encoded_texts.dictionary)
        order = _order_by_similarity(counts, lengths)
        text_ranks = np.argsort(order).astype(np.int32)
        counts = counts._replace(columns=text_ranks[counts.columns]).sorted()
        ids = batch["id"].to_numpy()
        text_indices = text_ranks[encoded_texts.indices.to_numpy()]
        copy_counts = np.bincount(text_indices)
        list_columns = {
            "members": ids[np.lexsort([ids, text_indices])],
            "copies": copy_counts,
            "lengths": lengths[order],
            "terms": terms,
            "sizes": counts.sizes,
            "holders": np.add.reduceat(copy_counts[counts.columns], counts.bounds[:-1]),
        }
        yield {
            **{
                name: pa.ListArray.from_arrays([0, len(v)], v)
                for name, v in list_columns.items()
            },
            "docs": [_pack_integers(counts.columns)],
            "counts": [_pack_integers(counts.values)],
        }
        pa.default_memory_pool().release_unused()


def _build_shards(df: DataFrame, shard_bytes: int) -> DataFrame:
    return map_partitions(
        df, partial(_build_partition_shards, shard_bytes), _SHARD_SCHEMA
    )


class _Shard:
    """A shard row deserialized into arrays."""

    def __init__(self, row: pa.StructScalar) -> None:
        members, copy_counts, self.lengths, sizes = [
            row[name].values.to_numpy().copy()
            for name in ("members", "copies", "lengths", "sizes")
        ]
        docs, counts = [
            _unpack_integers(row[name].as_py()) for name in ("docs", "counts")
        ]
        self.terms = row["terms"].values
        self.counts = Sparse(sizes_to_offsets(sizes), docs, counts, len(copy_counts))
        self.members = Sparse(sizes_to_offsets(copy_counts), members, members, 0)


class _TopK:
    """Accumulates the top-k documents for each query in a block."""

    def __init__(self, query_ids: Sparse, k: int) -> None:
        self.query_ids = query_ids
        self.k = k
        self.hits = Hits.joined([])

    def scores(self) -> np.ndarray:
        """Return the top-k scores for each query, padded with zeros."""
        top_scores = np.zeros((len(self.query_ids.sizes), self.k))
        top_scores[self.hits.query, self._ranks(self.hits)] = self.hits.score
        return top_scores

    def add(self, shard_hits: Hits, doc_ids: Sparse) -> None:
        """Merge a shard's hits. Only the first k duplicates of a text can reach the top k."""
        copy_counts = np.minimum(doc_ids.sizes[shard_hits.doc], self.k)
        ids = doc_ids.values[concat_ranges(doc_ids.bounds[shard_hits.doc], copy_counts)]
        shard_hits = Hits(
            np.repeat(shard_hits.query, copy_counts),
            ids,
            np.repeat(shard_hits.score, copy_counts),
        )
        hits = Hits.joined([self.hits, shard_hits])
        hits = hits.take(np.lexsort([hits.doc, -hits.score, hits.query]))
        self.hits = hits.take(self._ranks(hits) < self.k)

    def columns(self) -> Columns:
        """Return the hits as columns, expanding deduplicated queries back to all their ids."""
        indices, copy_counts = self.query_ids.entries(self.hits.query)
        return {
            "query": self.query_ids.values[indices],
            "id": np.repeat(self.hits.doc, copy_counts),
            "score": np.repeat(self.hits.score, copy_counts),
        }

    @staticmethod
    def _ranks(hits: Hits) -> np.ndarray:
        _, sizes = runs(hits.query)
        return concat_ranges(np.zeros_like(sizes), sizes)


@dataclass(frozen=True)
class _Searcher:
    """Searches the (query block, shard) pairs in one partition."""

    bm25: Bm25
    n_docs: int
    mean_length: float
    k: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_k_by_block: dict[int, _TopK] = {}
        current_block_id = None
        for batch in batches:
            for block_id, doc_freqs, block_row, shard_row in zip(*batch.columns):
                if block_id.as_py() != current_block_id:
                    block = _Shard(block_row)
                    current_block_id = block_id.as_py()
                    queries = self._weighted(block, doc_freqs)
                top_k = top_k_by_block.setdefault(
                    current_block_id, _TopK(block.members, self.k)
                )
                self._search(_Shard(shard_row), queries, block.terms, top_k)
        return (top_k.columns() for top_k in top_k_by_block.values())

    def _search(
        self, shard: _Shard, queries: Queries, terms: pa.Array, top_k: _TopK
    ) -> None:
        index = BlockMaxIndex(
            self.bm25.impacts(shard.counts, shard.lengths, self.mean_length)
        )
        hits = index.contenders(
            queries, lookup_indices(shard.terms, terms), top_k.scores()
        )
        top_k.add(hits, shard.members)

    def _weighted(self, block: _Shard, doc_freqs: pa.ListScalar) -> Queries:
        idf = self.bm25.idf(doc_freqs.values.to_numpy(), self.n_docs)
        return Queries(block.counts, idf)


@dataclass(frozen=True)
class SearchIndex:
    """A sharded inverted index of a corpus, stored in ``folder`` with one row per shard."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, shard_bytes: int = SHARD_BYTES
    ) -> "SearchIndex":
        """Index every row of ``docs``. Duplicates and texts without words count as documents."""
        texts_df = docs.select(
            fill_null_id().alias("id"), sanitize_text("text").alias("text")
        )
        folder = folder or new_staging_folder(docs.sparkSession, "search-index")
        write_table(_build_shards(texts_df, shard_bytes), folder)
        return cls(docs.sparkSession, folder)

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        bm25: Bm25 = Bm25(),
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``rank_no``, ``doc_id`` and ``score`` for the top-k documents of each query.

        ``queries`` must have ``query_id`` and ``text`` columns. Scores are rounded to nine
        decimals, and ties go to the smaller ``doc_id``. Only documents that share a term with the
        query are returned, so a null or empty query produces no rows. Hits for rows with the same
        ``query_id`` are ranked together.
        """
        if k < 1:
            raise ValueError("k must be positive")
        hits = self._search_blocks(
            self._write_query_blocks(queries, block_bytes), k, bm25
        )
        return top_k_per_group(hits, ["query"], [desc("score"), col("id")], k).select(
            restore_null_id("query").alias("query_id"),
            "rank_no",
            restore_null_id("id").alias("doc_id"),
            "score",
        )

    def _write_query_blocks(self, queries: DataFrame, block_bytes: int) -> str:
        """Write the queries as shards, with each term's document frequency in the corpus."""
        texts_df = queries.select(
            fill_null_id("query_id").alias("id"), sanitize_text("text").alias("text")
        )
        texts_df = stage(texts_df, "queries")
        n_bytes = texts_df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
        # 10% headroom keeps most partitions from overflowing into a second, tiny block.
        repartitioned = texts_df.repartition(math.ceil(1.1 * n_bytes / block_bytes))
        blocks = (
            _build_shards(repartitioned, block_bytes)
            .drop("holders")
            .select(struct("*").alias("block"))
        )
        blocks = stage(
            blocks.withColumn("number", monotonically_increasing_id()), "query-blocks"
        )
        shard_doc_freqs = inline(arrays_zip("terms", "holders"))
        doc_freqs = (
            self.spark.read.schema(_SHARD_SCHEMA)
            .parquet(self.folder)
            .select(shard_doc_freqs)
        )
        doc_freqs = doc_freqs.groupBy("terms").agg(F.sum("holders").alias("n"))
        query_terms = blocks.select(
            "number", posexplode("block.terms").alias("place", "terms")
        )
        ordered_freqs = sort_array(
            collect_list(struct("place", zeroifnull("n").alias("n")))
        )
        block_doc_freqs = query_terms.join(doc_freqs, "terms", "left").groupBy("number")
        block_doc_freqs = block_doc_freqs.agg(
            ordered_freqs["n"].alias("corpus_holders")
        )
        folder = new_staging_folder(self.spark, "weighted-query-blocks")
        blocks.join(block_doc_freqs, "number").write.option(
            "maxRecordsPerFile", 1
        ).parquet(folder)
        return folder

    def _search_blocks(self, query_blocks_path: str, k: int, bm25: Bm25) -> DataFrame:
        """Return the top-k hits for each query within each group of shards."""
        session = self.spark.newSession()
        for name, value in _SEARCH_SPARK_CONF.items():
            session.conf.set(name, value)
        shards = session.read.schema(_SHARD_SCHEMA).parquet(self.folder).drop("holders")
        blocks = session.read.parquet(query_blocks_path)

        lengths = zip_with(
            "lengths", "copies", lambda length, n: length.cast("bigint") * n
        )
        n_words = aggregate(lengths, lit(0).cast("bigint"), lambda acc, n: acc + n)
        totals = shards.agg(count("*"), F.sum(size("members")), F.sum(n_words)).first()
        n_shards, n_docs, n_words = [total or 1 for total in totals]
        parallelism = session.sparkContext.defaultParallelism
        n_shard_groups = max(
            n_shards / _SHARDS_PER_TASK,
            2 * parallelism / max(blocks.rdd.getNumPartitions(), 1),
        )
        shards = shards.select(struct("*").alias("shard")).coalesce(
            math.ceil(n_shard_groups)
        )
        pairs = shards.crossJoin(blocks.hint("shuffle_replicate_nl"))
        searcher = _Searcher(bm25, n_docs, n_words / n_docs, k)
        search_inputs = pairs.select("number", "corpus_holders", "block", "shard")
        folder = new_staging_folder(self.spark, "search-hits")
        map_partitions(search_inputs, searcher, _HITS_SCHEMA).write.parquet(folder)
        return self.spark.read.schema(_HITS_SCHEMA).parquet(folder)
