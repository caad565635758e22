"""Build training batches under a token budget, using length buckets that minimize padding.

Documents are split into sequences of at most ``max_length`` tokens, so none is truncated. Sequence
lengths are aggregated into a histogram of bounded size, on which dynamic programming finds the
optimal bucket boundaries. Each bucket's sequences are then assigned to batches in hash order.
Only ids and lengths are shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from holdfast.llm.arrays import sizes_to_offsets
from holdfast.llm.corpus import ROW_KEY, fill_null_id, restore_null_id, row_key
from holdfast.operators.ranking import with_rank
from holdfast.sources.workspace import stage


@dataclass(frozen=True)
class Packing:
    """Limits of ``max_length`` tokens per sequence and ``token_budget`` per padded batch."""

    max_length: int = 2048
    n_buckets: int = 16
    token_budget: int = 65_536
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.max_length <= self.token_budget or self.n_buckets < 1:
            raise ValueError(
                "Packing needs a bucket, and a budget that fits the longest sequence"
            )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return up to ``n_buckets`` padded lengths that minimize padding for an ascending histogram.

    ``cost[j]`` is the minimum padded token count for the ``j`` shortest lengths. The optimal start
    of the last bucket is non-decreasing in ``j``, so each additional bucket takes O(n log n) time.
    """
    if len(lengths) <= n_buckets:
        return [int(length) for length in lengths]
    cum_counts = sizes_to_offsets(counts)
    cost = np.append(0, lengths * cum_counts[1:])
    backpointers = []
    for _ in range(n_buckets - 1):
        best_cost = np.zeros_like(cost)
        best_start = np.zeros(len(cost), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            lo, hi, min_start, max_start = stack.pop()
            if lo <= hi:
                end = (lo + hi) // 2
                starts = slice(min_start, min(max_start, end - 1) + 1)
                totals = cost[starts] + lengths[end - 1] * (
                    cum_counts[end] - cum_counts[starts]
                )
                best_cost[end], best_start[end] = (
                    totals.min(),
                    min_start + totals.argmin(),
                )
                stack += [
                    (lo, end - 1, min_start, best_start[end]),
                    (end + 1, hi, best_start[end], max_start),
                ]
        cost = best_cost
        backpointers.append(best_start)
    ends = [len(lengths)]
    for best_start in reversed(backpointers):
        ends.append(best_start[ends[-1]])
    return sorted({int(lengths[end - 1]) for end in ends if end})


def _split_into_sequences(token_counts: DataFrame, max_length: int) -> DataFrame:
    last_start = greatest(col("size") - 1, lit(0))
    starts = sequence(lit(0).cast("bigint"), last_start, lit(max_length).cast("bigint"))
    sequences = token_counts.select(
        "*", posexplode(starts).alias("sequence_no", "first_token")
    )
    length = least(col("size") - col("first_token"), lit(max_length))
    return sequences.withColumn("n_tokens", length.cast("int")).drop("size")


def plan_batches(
    docs: DataFrame, n_tokens: Column, packing: Packing = Packing()
) -> DataFrame:
    """Assign all tokens of ``docs`` to batches, given the per-row token count ``n_tokens``.

    Returns a row per sequence: ``doc_id``, ``text_hash``, ``sequence_no``, ``first_token``,
    ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and ``slot``. Indices are zero-based.
    Only the last batch of a bucket may be partial. A document without tokens yields one sequence
    of length 0, and duplicate rows are packed once per occurrence.
    """
    size = greatest(n_tokens.cast("bigint"), lit(0)).alias("size")
    sequences = _split_into_sequences(
        stage(docs.select(*row_key(), size), "token-counts"), packing.max_length
    )
    length = greatest("n_tokens", lit(1))
    histogram = np.array(
        sorted(sequences.groupBy(length).count().collect()) or [(1, 0)], np.int64
    )
    lengths, counts = histogram.T
    boundaries = np.array(optimal_boundaries(lengths, counts, packing.n_buckets))
    batch_sizes = packing.token_budget // boundaries
    bucket_sizes = np.diff(
        sizes_to_offsets(counts)[np.searchsorted(lengths, [0, *boundaries], "right")]
    )
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return lit(values.astype(np.int64))[col("bucket")]

    bucket = F.size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    key_cols = [col(name) for name in (*ROW_KEY, "sequence_no")]
    order_cols = [xxhash64(lit(packing.seed), *key_cols), *key_cols]
    ranked = with_rank(sequences.withColumn("bucket", bucket), ["bucket"], order_cols)
    position = col("rank_no") - 1
    batch_size = lookup_by_bucket(batch_sizes)
    return ranked.select(
        restore_null_id("id").alias("doc_id"),
        "text_hash",
        "sequence_no",
        "first_token",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets) + call_function("div", position, batch_size)
        ).alias("batch_id"),
        (position % batch_size).cast("int").alias("slot"),
    )


def fill_batches(
    docs: DataFrame, token_ids: Column, plan: DataFrame, pad_id: int
) -> DataFrame:
    """Build one row per ``batch_id`` in ``plan``, with ``doc_ids``, ``lengths`` and ``tokens``.

    ``tokens`` holds one array per slot, padded to equal length with ``pad_id``.
    """
    placement = struct("first_token", "n_tokens", "padded_length", "batch_id", "slot")
    keyed_plan = plan.withColumn("id", fill_null_id()).select(
        *ROW_KEY, placement.alias("placement")
    )
    tokenized = docs.select(*row_key(), token_ids.alias("ids")).dropDuplicates(
        list(ROW_KEY)
    )
    joined = keyed_plan.join(tokenized, list(ROW_KEY)).select(
        "id", "ids", "placement.*"
    )
    sequence_tokens = F.slice(
        "ids", (col("first_token") + 1).cast("int"), col("n_tokens")
    )
    padding = array_repeat(lit(pad_id), col("padded_length") - col("n_tokens"))
    entry = struct(
        "slot",
        restore_null_id("id").alias("doc_ids"),
        col("n_tokens").alias("lengths"),
        concat(sequence_tokens, padding).alias("tokens"),
    )
    batches = joined.groupBy("batch_id").agg(
        sort_array(collect_list(entry)).alias("slots")
    )
    return batches.select("batch_id", "slots.doc_ids", "slots.lengths", "slots.tokens")
