"""BM25 weighting and block-max WAND retrieval over one shard of an inverted index.

WAND (Broder et al., CIKM 2003) scores a document only if the upper bounds of its terms reach the
query's threshold; such a document is a *pivot*. Block-max WAND (Ding and Suel, SIGIR 2011) takes
the bounds from the block containing the document. Here blocks are document ranges, so many queries
can traverse the shard together using vectorized operations. For each block:

1. A query skips the block if its terms' block maxima sum to less than its threshold. When this
   pruning costs more than it saves, as with very long queries, it is disabled for several blocks.
2. Rare (*leading*) terms are scored from their postings. Terms common in this block (*lagging*) are
   deferred and contribute their maxima. Documents whose sum reaches the threshold are the pivots.
3. Lagging terms are scored only for queries with a pivot, and the top-k thresholds are raised.

These steps run in single precision with a margin for rounding error, and the remaining candidates
are rescored in double precision. The result is identical to exhaustive scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import (
    RaggedIndices,
    Sparse,
    chunks,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)

BLOCK_DOCS = 128
SCORE_DECIMALS = 9

# A term is lagging if it matches more than this fraction of a block's query-document pairs. Above
# that, a matrix product is cheaper than traversing its postings.
_COMMON_TERM_FRACTION = 0.004
_MAX_LAGGING_CELLS = 2**24
_PRODUCT_BATCH_SIZE = 2**16
# Costs of adding a block maximum to a bound and initializing a score, relative to adding a posting.
_POSTINGS_PER_MAXIMUM = 3
_SCORES_PER_POSTING = 4
_RESTING_BLOCKS = 32


@dataclass(frozen=True)
class Bm25:
    """Okapi BM25 with a non-negative IDF. Repeated query terms count once."""

    k1: float = 1.2
    b: float = 0.75

    @staticmethod
    def idf(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the IDF of terms that occur in ``doc_freqs`` of ``n_docs`` documents."""
        return np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def impacts(
        self, counts: Sparse, lengths: np.ndarray, mean_length: float
    ) -> Sparse:
        """Convert a term-document count matrix to saturated term frequencies."""
        length_norm = self.k1 * (1 - self.b + self.b * lengths / mean_length)
        saturated = (
            counts.values
            * (self.k1 + 1)
            / (counts.values + length_norm[counts.columns])
        )
        return counts._replace(values=saturated)


class Hits(NamedTuple):
    """Parallel arrays of query indices, document indices and scores."""

    query: np.ndarray
    doc: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, parts: list["Hits"]) -> "Hits":
        """Concatenate ``parts``."""
        empty = cls(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def take(self, indexer: np.ndarray) -> "Hits":
        """Select hits by boolean mask or index array."""
        return Hits(*[column[indexer] for column in self])


class Queries:
    """A batch of queries, stored as a term-query matrix with per-term weights."""

    def __init__(self, by_term: Sparse, weights: np.ndarray) -> None:
        self.by_term = by_term
        self.by_query = by_term.transposed()
        self.count = by_term.width
        # The trailing zero is the weight for id -1, used for terms that appear in no query.
        self.weights = np.append(weights, 0)
        # Maximum relative error of each query's score in single precision.
        self.margin = (self.by_query.sizes + 8) * 2.0**-23
        self.askers = RaggedIndices(by_term.bounds, by_term.columns)
        # ``asks`` is a term-query indicator matrix with one row per potential lagging term.
        common_terms = np.flatnonzero(
            self.askers.sizes > _COMMON_TERM_FRACTION * self.count
        )
        max_rows = _MAX_LAGGING_CELLS // max(self.count, 1)
        common_terms = common_terms[
            np.argsort(-self.askers.sizes[common_terms])[:max_rows]
        ]
        self.lag_rows = np.full(len(weights), -1)
        self.lag_rows[common_terms] = np.arange(len(common_terms))
        self.asks = np.zeros((len(common_terms), self.count), np.uint8)
        self.asks[
            parent_indices(self.askers.sizes[common_terms]),
            self.askers.joined(common_terms),
        ] = 1


class BlockMaxIndex:
    """Posting lists with per-block maxima, built from a term-document impact matrix.

    The ``term_map`` argument maps each index term to its term id in the queries, or -1 if absent.
    """

    def __init__(self, postings: Sparse, block_docs: int = BLOCK_DOCS) -> None:
        self.postings = postings
        self.block_docs = block_docs
        self.n_blocks = -(-postings.width // block_docs)
        self.n_pivots = 0
        self._by_doc = postings.transposed()
        terms = parent_indices(postings.sizes).astype(np.int32)
        blocks = (postings.columns // block_docs).astype(
            np.min_scalar_type(self.n_blocks)
        )
        starts, sizes = [column.astype(np.int32) for column in runs(terms, blocks)]
        maxima = np.maximum.reduceat(postings.values, starts)
        order = np.argsort(blocks[starts], kind="stable")
        # One entry for each term in each block, ordered by block.
        self._starts = starts[order]
        self._sizes = sizes[order]
        self._maxima = maxima[order]
        self._terms, self._blocks = terms[self._starts], blocks[self._starts]

    def above(self, queries: Queries, term_map: np.ndarray, threshold: float) -> Hits:
        """Return all query-document pairs that share a term and score at least ``threshold``."""
        candidates = Hits.joined(
            list(self._walk(queries, term_map, np.full(queries.count, threshold)))
        )
        rescored = self._rescored(queries, term_map, candidates)
        return rescored.take(rescored.score >= threshold)

    def contenders(
        self, queries: Queries, term_map: np.ndarray, top_scores: np.ndarray
    ) -> Hits:
        """Return all pairs that can enter or tie the top k, given each query's ``top_scores``."""
        top_scores, k = top_scores.copy(), top_scores.shape[1]
        thresholds = top_scores.min(axis=1)
        candidates = []
        for hits in self._walk(queries, term_map, thresholds):
            starts, sizes = runs(hits.query)
            query_ids = hits.query[starts]
            scores = np.hstack(
                [top_scores[query_ids], np.zeros((len(query_ids), sizes.max()))]
            )
            lower_bounds = hits.score * (1 - queries.margin[hits.query])
            scores[
                parent_indices(sizes), concat_ranges(np.full(len(sizes), k), sizes)
            ] = lower_bounds
            top_scores[query_ids] = np.partition(scores, -k, axis=1)[:, -k:]
            thresholds[query_ids] = top_scores[query_ids, 0]
            candidates.append(
                hits.take(
                    hits.score >= _min_candidate_scores(queries, thresholds)[hits.query]
                )
            )
        hits = Hits.joined(candidates)
        hits = hits.take(
            hits.score >= _min_candidate_scores(queries, thresholds)[hits.query]
        )
        return self._rescored(queries, term_map, hits)

    def _walk(
        self, queries: Queries, term_map: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[Hits]:
        """Yield each block's pairs that may reach ``thresholds``, which the caller may increase."""
        next_prune_block = 0
        for block, entries in enumerate(self._by_block(term_map[self._terms] >= 0)):
            terms = term_map[self._terms[entries]]
            weights = queries.weights[terms]
            query_freqs = queries.askers.sizes[terms]
            maxima = weights * self._maxima[entries]
            n_pairs = query_freqs * self._sizes[entries]
            n_docs = min(self.block_docs, self.postings.width - block * self.block_docs)
            lagging = (n_pairs > _COMMON_TERM_FRACTION * queries.count * n_docs) & (
                queries.lag_rows[terms] >= 0
            )
            lag_matrix = queries.asks[queries.lag_rows[terms[lagging]]]
            leading = ~lagging
            min_scores = _min_candidate_scores(queries, thresholds)
            min_lead_scores = min_scores - np.einsum(
                "t,tq->q", maxima[lagging].astype(np.float32), lag_matrix
            )

            active = np.arange(queries.count)
            query_lists = queries.askers
            list_ids = terms[leading]
            if block >= next_prune_block:
                active, query_lists = _reaching(
                    query_lists, list_ids, maxima[leading], min_lead_scores
                )
                list_ids = np.arange(len(list_ids))
                savings = (
                    n_pairs[leading].sum()
                    - query_lists.sizes @ self._sizes[entries[leading]]
                )
                savings += (queries.count - len(active)) * n_docs // _SCORES_PER_POSTING
                if (
                    savings < _POSTINGS_PER_MAXIMUM * query_freqs[leading].sum()
                    and thresholds.any()
                ):
                    next_prune_block = block + _RESTING_BLOCKS
            scores = np.zeros((n_docs, len(active)), np.float32)
            self._lead(
                entries[leading], weights[leading], query_lists, list_ids, scores
            )
            min_lead_scores = min_lead_scores[active].astype(np.float32)
            pivot_cols = np.flatnonzero(scores.max(axis=0) >= min_lead_scores)
            active = active[pivot_cols]
            scores = scores.take(pivot_cols, axis=1)
            pivots = scores >= min_lead_scores[pivot_cols]
            self.n_pivots += np.count_nonzero(pivots)

            docs = np.flatnonzero(pivots.any(axis=1))
            entry, doc, values = self._read(entries[lagging], weights[lagging])
            impacts = np.zeros((n_docs, len(lag_matrix)), np.float32)
            impacts[doc, entry] = values
            scores = scores[docs]
            scores += impacts[docs] @ lag_matrix.take(active, axis=1).astype(np.float32)
            cells = np.flatnonzero(scores >= min_scores[active].astype(np.float32))
            if len(cells):
                cells = cells[np.argsort(cells % len(active), kind="stable")]
                doc, query = np.divmod(cells, len(active))
                yield Hits(
                    active[query],
                    block * self.block_docs + docs[doc],
                    scores.ravel()[cells],
                )

    def _by_block(self, mask: np.ndarray) -> list[np.ndarray]:
        sizes = np.bincount(self._blocks[mask], minlength=self.n_blocks)
        return np.split(np.flatnonzero(mask), sizes_to_offsets(sizes)[1:])[:-1]

    def _read(self, entries: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the entry index, in-block document offset and score per posting of ``entries``."""
        sizes = self._sizes[entries]
        entry = parent_indices(sizes)
        positions = concat_ranges(self._starts[entries], sizes)
        docs = self.postings.columns[positions] % self.block_docs
        return (
            entry,
            docs,
            (weights[entry] * self.postings.values[positions]).astype(np.float32),
        )

    def _lead(
        self,
        entries: np.ndarray,
        weights: np.ndarray,
        query_lists: RaggedIndices,
        list_ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Accumulate each entry's postings into ``scores`` for the queries in its query list.

        Documents are scored one at a time to keep the current row in the CPU cache.
        """
        entry, docs, impacts = self._read(entries, weights)
        order = np.argsort(
            docs.astype(np.min_scalar_type(self.block_docs)), kind="stable"
        )
        list_ids = list_ids[entry[order]]
        docs = docs[order]
        impacts = impacts[order]
        sizes = query_lists.sizes[list_ids]
        doc_starts = np.searchsorted(docs, np.arange(len(scores) + 1))
        offsets = sizes_to_offsets(sizes)[doc_starts]
        for chunk in chunks(np.diff(offsets), _PRODUCT_BATCH_SIZE):
            span = slice(doc_starts[chunk.start], doc_starts[chunk.stop])
            columns = query_lists.joined(list_ids[span])
            products = np.repeat(impacts[span], sizes[span])
            row_offsets = (
                offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start]
            ).tolist()
            for row, start, end in zip(scores[chunk], row_offsets, row_offsets[1:]):
                np.add.at(row, columns[start:end], products[start:end])

    def _rescored(self, queries: Queries, term_map: np.ndarray, hits: Hits) -> Hits:
        """Compute exact scores, summing in query term order so identical documents tie exactly."""
        hits = hits.take(np.argsort(hits.doc, kind="stable"))
        impacts = np.zeros(len(queries.weights))
        scores = np.zeros(len(hits.doc))
        for start, size in zip(*runs(hits.doc)):
            doc_span = slice(
                *self._by_doc.bounds[hits.doc[start] : hits.doc[start] + 2]
            )
            terms = term_map[self._by_doc.columns[doc_span]]
            impacts[terms] = queries.weights[terms] * self._by_doc.values[doc_span]
            positions, sizes = queries.by_query.entries(
                hits.query[start : start + size]
            )
            products = impacts.take(queries.by_query.columns.take(positions))
            scores[start : start + size] = np.add.reduceat(
                products, sizes_to_offsets(sizes)[:-1]
            )
            impacts[terms] = 0
        return hits._replace(score=scores.round(SCORE_DECIMALS))


def _reaching(
    query_lists: RaggedIndices,
    terms: np.ndarray,
    maxima: np.ndarray,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, RaggedIndices]:
    """Return queries whose summed ``maxima`` reach ``min_scores``, and the pruned query lists."""
    query_ids = query_lists.joined(terms)
    sizes = query_lists.sizes[terms]
    is_active = (
        np.bincount(query_ids, np.repeat(maxima, sizes), len(min_scores)) >= min_scores
    )
    positions = np.flatnonzero(is_active.take(query_ids))
    remapped_ids = (np.cumsum(is_active) - 1).take(query_ids.take(positions))
    return np.flatnonzero(is_active), RaggedIndices(
        np.searchsorted(positions, sizes_to_offsets(sizes)), remapped_ids
    )


def _min_candidate_scores(queries: Queries, thresholds: np.ndarray) -> np.ndarray:
    """Return the lowest single-precision score whose exact value may reach each threshold."""
    return np.maximum(
        (thresholds - 10.0**-SCORE_DECIMALS) * (1 - queries.margin), 1e-30
    )
