"""Exact substring deduplication using a distributed sparse suffix array.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs elsewhere. Shuffling
every suffix with its window would move hundreds of times the corpus size, so instead:

1. Each window selects a content-defined anchor suffix, so equal windows select the same anchor.
2. Anchors with a unique prefix cannot match, so their suffixes are not shuffled. A periodic run
   matches itself, so it is resolved locally and only its first period is shuffled.
3. The remaining suffixes are range-partitioned by prefix using sampled boundaries. Equal suffixes
   are salted by position to avoid skew: a passage in a third of all documents spans many buckets.
4. Each bucket is sorted by multikey quicksort, and adjacent suffixes' common prefixes give repeats.
5. Windows that reach a bucket's first or last suffix are compared across bucket boundaries in a
   second, much smaller sort that receives one copy of each distinct window per bucket.

Hashes are only used to select and filter anchors. Window equality is decided by comparing bytes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    xxhash64,
)

from holdfast.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    runs,
    string_bytes,
    struct_array,
)
from holdfast.llm.corpus import ROW_KEY, join_doc_results, row_key
from holdfast.llm.suffix_sort import (
    Anchors,
    find_anchors,
    find_redundant_anchors,
    match_windows,
)
from holdfast.llm.tasks import Columns, map_partitions, map_texts, apply_text_udf
from holdfast.sources.workspace import stage

MIN_BYTES = 200
BUCKET_SUFFIXES = 100_000

_PREFIX_BYTES = 32
# Equal suffixes are grouped into one row. Cap the group size so row counts reflect bucket load.
_OCCURRENCES_PER_ROW = 16
_OCCURRENCES_SCHEMA = "places array<struct<id bigint, text_hash int, position int>>"
_SUFFIXES_SCHEMA = (
    f"suffix binary, mirrored binary, {_OCCURRENCES_SCHEMA}, periodic_bytes int"
)
_MATCHES_SCHEMA = f"{_OCCURRENCES_SCHEMA}, before int, after int, open_window binary"


def _select_anchors(
    batch: pa.RecordBatch, min_bytes: int
) -> tuple[Anchors, np.ndarray, np.ndarray]:
    """Return a batch's non-redundant anchors and the index of each within its text.

    The third result is the end offset of each anchor's periodic run, or 0 if there is none.
    """
    anchors = find_anchors(
        batch["text"], min_bytes, min(_PREFIX_BYTES, math.ceil(min_bytes / 2))
    )
    selected = np.flatnonzero(~find_redundant_anchors(batch["text"], anchors))
    last_in_run = np.append(selected, len(anchors.end))[1:] - 1
    periodic_ends = anchors.end[last_in_run] * (last_in_run > selected)
    anchors = Anchors(*[column[selected] for column in anchors])
    _, sizes = runs(anchors.text)
    return anchors, concat_ranges(np.zeros_like(sizes), sizes), periodic_ends


def _extract_anchor_prefixes(min_bytes: int, batch: pa.RecordBatch) -> Columns:
    anchors, anchor_indices, _ = _select_anchors(batch, min_bytes)
    keys = {name: batch[name].take(anchors.text) for name in ROW_KEY}
    return {"lead": anchors.lead, **keys, "number": anchor_indices}


def _find_unique_anchors(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return a per-text bitmap of the anchors whose prefix is unique in the corpus.

    ``lone`` stores the bitmap as flattened (word index, 64-bit word) pairs.
    """
    schema = "lead bigint, id bigint, text_hash int, number int"
    prefixes = map_texts(
        docs.select(*row_key(), "text"),
        partial(_extract_anchor_prefixes, min_bytes),
        schema,
    )
    anchor_columns = [F.min(name).alias(name) for name in (*ROW_KEY, "number")]
    unique_anchors = (
        prefixes.groupBy("lead")
        .agg(count("*").alias("n"), *anchor_columns)
        .filter(col("n") == 1)
    )
    bitmap_words = unique_anchors.groupBy(
        *ROW_KEY, shiftright("number", 6).alias("word")
    ).agg(bit_or(expr("shiftleft(1L, number % 64)")).alias("bits"))
    pairs = flatten(collect_list(array("word", "bits")))
    return bitmap_words.groupBy(*ROW_KEY).agg(pairs.alias("lone"))


def _is_unique_anchor(
    unique_bitmaps: pa.Array, text_indices: np.ndarray, anchor_indices: np.ndarray
) -> np.ndarray:
    offsets = sizes_to_offsets(
        np.bincount(text_indices, minlength=len(unique_bitmaps)) // 64 + 1
    )
    word_indices, bits = unique_bitmaps.flatten().to_numpy().reshape(-1, 2).T
    bitmap = np.zeros(offsets[-1], np.int64)
    bitmap[
        offsets[pc.list_parent_indices(unique_bitmaps).to_numpy()[::2]] + word_indices
    ] = bits
    return (
        bitmap[offsets[text_indices] + anchor_indices // 64] >> anchor_indices % 64
    ) & 1 == 1


def _extract_candidate_suffixes(min_bytes: int, batch: pa.RecordBatch) -> Columns:
    """Return the anchors that may have a match, with the bytes of their windows.

    ``periodic_bytes`` is the distance from the anchor to the end of its periodic run, or 0.
    """
    anchors, anchor_indices, periodic_ends = _select_anchors(batch, min_bytes)
    is_candidate = ~_is_unique_anchor(batch["lone"], anchors.text, anchor_indices) | (
        periodic_ends > 0
    )
    text_indices, positions, starts, ends, _ = [
        column[is_candidate] for column in anchors
    ]
    periodic_bytes = np.maximum(periodic_ends[is_candidate] - positions, 0).tolist()
    content, offsets = string_bytes(batch["text"])
    content = content.tobytes()
    rows_by_content = defaultdict(list)
    for row, (start, pos, end) in enumerate(
        zip(starts.tolist(), positions.tolist(), ends.tolist())
    ):
        rows_by_content[
            content[start:pos], content[pos:end], periodic_bytes[row]
        ].append(row)
    keys = {name: batch[name].take(text_indices) for name in ROW_KEY}
    occurrences = struct_array(
        **keys, position=(positions - offsets[text_indices]).astype(np.int32)
    )
    groups = [
        (*key, chunk)
        for key, rows in rows_by_content.items()
        for chunk in batched(rows, _OCCURRENCES_PER_ROW)
    ]
    order = np.array([row for *_, rows in groups for row in rows], int)
    sizes = [len(rows) for *_, rows in groups]
    return {
        "suffix": [suffix for _, suffix, _, _ in groups],
        "mirrored": [context[::-1] for context, _, _, _ in groups],
        "places": pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), occurrences.take(order)
        ),
        "periodic_bytes": [n_bytes for _, _, n_bytes, _ in groups],
    }


def _match_bucket(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the matches within a bucket, then the boundary windows to compare across buckets."""
    if not (bucket := list(batches)):
        return
    suffixes, reversed_contexts, occurrences, periodic_bytes = pa.concat_batches(
        bucket
    ).columns
    bucket.clear()
    occurrence_counts = pc.list_value_length(occurrences).to_numpy()
    periodic_bytes = periodic_bytes.to_numpy()
    # The redundant anchors dropped from a periodic run count as additional occurrences.
    occurrence_counts = occurrence_counts + (periodic_bytes > 0)
    before, after, boundary_windows = match_windows(
        suffixes, reversed_contexts, occurrence_counts, min_bytes
    )
    after = np.maximum(after, periodic_bytes)
    rows = np.flatnonzero(after)
    yield {
        "places": occurrences.take(rows),
        "before": before[rows],
        "after": after[rows],
        "open_window": [None] * len(rows),
    }
    first_occurrences = pc.list_slice(occurrences, 0, 1)
    for offset in range(0, len(boundary_windows), BUCKET_SUFFIXES):
        chunk = boundary_windows[offset : offset + BUCKET_SUFFIXES]
        rows, before = np.array(chunk).T
        yield {
            "places": first_occurrences.take(rows),
            "before": before,
            "after": min_bytes - before,
            "open_window": [
                reversed_contexts[row].as_py()[:n][::-1]
                + suffixes[row].as_py()[: min_bytes - n]
                for row, n in chunk
            ],
        }


def _find_matches(buckets: DataFrame, min_bytes: int) -> DataFrame:
    return map_partitions(buckets, partial(_match_bucket, min_bytes), _MATCHES_SCHEMA)


def _matches_within_buckets(
    docs: DataFrame, min_bytes: int, bucket_suffixes: int
) -> DataFrame:
    texts = join_doc_results(docs, _find_unique_anchors(docs, min_bytes)).select(
        *ROW_KEY, "doc.text", "lone"
    )
    suffixes = stage(
        map_texts(
            texts, partial(_extract_candidate_suffixes, min_bytes), _SUFFIXES_SCHEMA
        ),
        "suffixes",
    )
    salt = xxhash64(col("places")[0])
    buckets = suffixes.repartitionByRange(
        _bucket_count(suffixes, bucket_suffixes), "suffix", salt
    )
    return stage(_find_matches(buckets, min_bytes), "suffix-matches")


def _matches_across_buckets(
    bucket_matches: DataFrame, min_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Match boundary windows as standalone suffixes, unsalted so equal ones share a partition."""
    occurrence = col("places")[0]
    windows = bucket_matches.filter(col("open_window").isNotNull()).select(
        col("open_window").alias("suffix"),
        lit(b"").alias("mirrored"),
        array(
            occurrence.withField("position", occurrence.position - col("before"))
        ).alias("places"),
        lit(0).alias("periodic_bytes"),
    )
    buckets = windows.repartitionByRange(
        _bucket_count(windows, bucket_suffixes), "suffix"
    )
    return _find_matches(buckets, min_bytes)


def _bucket_count(suffixes: DataFrame, bucket_suffixes: int) -> int:
    parallelism = suffixes.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(suffixes.count() / bucket_suffixes), parallelism)


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge each text's sorted, overlapping intervals and pack the span bounds into ``edges``."""
    for batch in batches:
        edges = []
        for intervals in batch["covers"]:
            starts, ends = np.divmod(intervals.values.to_numpy(), 2**32)
            ends = np.maximum.accumulate(ends)
            gaps = starts[1:] > ends[:-1]
            spans = np.stack(
                [starts[np.append(True, gaps)], ends[np.append(gaps, True)]], axis=1
            )
            edges.append(spans.astype("<u4").tobytes())
        yield {**{name: batch[name] for name in ROW_KEY}, "edges": edges}


def _remove_spans(texts: pa.Array, packed_edges: pa.Array) -> list[tuple]:
    """Return each text's byte length, removed spans and remaining bytes."""
    results = []
    for text, packed in zip(
        texts.cast(pa.binary()).to_pylist(), packed_edges.to_pylist()
    ):
        edges = np.frombuffer(packed or b"", "<u4").tolist()
        remaining = b"".join(
            text[start:end]
            for start, end in zip([0, *edges[1::2]], [*edges[::2], len(text)])
        )
        results.append((len(text), list(zip(edges[::2], edges[1::2])), remaining))
    return results


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove all occurrences of repeated substrings of at least ``min_bytes`` UTF-8 bytes.

    For each row of ``docs``, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (end-exclusive byte offsets) and the ``kept`` bytes, which may be split mid-character.
    Occurrences may overlap or be in the same text, but never cross text boundaries. Duplicate rows
    count as repeats of each other; nothing is removed from null or short texts. ``bucket_suffixes``
    controls task size, at about 1.5 KB of memory per suffix, and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    bucket_matches = _matches_within_buckets(docs, min_bytes, bucket_suffixes)
    matches = bucket_matches.union(
        _matches_across_buckets(bucket_matches, min_bytes, bucket_suffixes)
    )
    occurrences = matches.filter(col("open_window").isNull()).select(
        inline("places"), "before", "after"
    )
    position = col("position").cast("bigint")
    packed_interval = shiftleft(position - col("before"), 32) + position + col("after")
    intervals = occurrences.groupBy(*ROW_KEY).agg(
        sort_array(collect_set(packed_interval)).alias("covers")
    )
    spans = map_partitions(
        intervals, _merge_spans, "id bigint, text_hash int, edges binary"
    )
    result_schema = (
        "n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
    )
    result = apply_text_udf(_remove_spans, result_schema, "doc.text", "edges").alias(
        "cut"
    )
    return (
        join_doc_results(docs, spans)
        .select("doc.doc_id", result)
        .select("doc_id", "cut.*")
    )
