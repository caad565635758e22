"""SimHash near-duplicate detection, using Golay-code fuzzy keys to generate candidate pairs.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so exact
duplicates add no cost. Fingerprints that share a key are verified by Hamming distance, and each
task emits only the edges needed to preserve its connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from holdfast.llm.arrays import chunks, concat_ranges, runs
from holdfast.llm.components import connected_components, to_star_edges
from holdfast.llm.corpus import ROW_KEY, join_doc_results, restore_null_id, row_key
from holdfast.llm.golay import MAX_DISTANCE, fuzzy_keys
from holdfast.llm.tasks import Columns, map_partitions, apply_text_udf
from holdfast.operators.joins import Lookup
from holdfast.sources.workspace import stage

SHINGLE_WORDS = 3
HASH_SEED = 42

# Hot keys with more than TILE_SIDE fingerprints are split into tiles. Key sizes are estimated by
# sampling one in CROWD_SAMPLE fingerprints.
TILE_SIDE = 2048
CROWD_SAMPLE = 32
_PAIR_BATCH_SIZE = 2**20
_ENTRIES_SCHEMA = "fingerprint bigint, key bigint, home boolean"


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Repeated shingles count each
    time. A text with too few words forms one shingle, and a text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _fingerprint(text_bytes, shingle_words)
            for text_bytes in texts.cast(pa.binary()).to_pylist()
        ]

    return apply_text_udf(compute_fingerprints, "bigint", text)


def _entries(fingerprints: DataFrame) -> DataFrame:
    def expand_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            values, keys, is_home = fuzzy_keys(batch["fingerprint"].to_numpy())
            yield {"fingerprint": values, "key": keys, "home": is_home}

    return map_partitions(fingerprints, expand_keys, _ENTRIES_SCHEMA)


def _build_tiled_entries(fingerprints: DataFrame) -> DataFrame:
    """Generate keys for all fingerprints, salting hot keys across ``tile`` values to reduce skew.

    Each fingerprint of a hot key gets a salt, and every pair of salts has its own tile. The size
    estimate only affects load balancing: any number of salts finds the same edges.
    """
    sample = fingerprints.filter(pmod(xxhash64("fingerprint"), lit(CROWD_SAMPLE)) == 0)
    n_salts = ceil(count("*") * CROWD_SAMPLE / TILE_SIDE).alias("parts")
    hot_keys = _entries(sample).groupBy("key").agg(n_salts).filter(col("parts") > 1)
    entries = (
        Lookup.of(hot_keys)
        .join(_entries(fingerprints), ["key"], "left")
        .fillna({"parts": 1})
    )
    entries = entries.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    salt = pmod(F.hash("fingerprint"), col("parts"))
    tile = least(salt, "other") * col("parts") + greatest(salt, "other")
    return entries.select("key", tile.alias("tile"), "home", "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that no tile is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts, _ = runs(batch["key"].to_numpy(), batch["tile"].to_numpy())
        if len(starts) > 1:
            yield batch[: starts[-1]]
        pending = [batch[starts[-1] :]]
    yield from pending


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compare each entry with its tile's ``home`` entries and link pairs within ``max_distance``.

    ``home`` entries must be sorted first within each tile.
    """
    for batch in _rebatch_by_tile(batches):
        values = batch["fingerprint"].to_numpy()
        is_home = batch["home"].to_numpy(False)
        starts, sizes = runs(batch["key"].to_numpy(), batch["tile"].to_numpy())
        tile_starts = np.repeat(starts, sizes)
        home_counts = np.repeat(np.add.reduceat(is_home, starts, dtype=np.int64), sizes)
        pair_counts = np.minimum(home_counts, np.arange(len(values)) - tile_starts)
        a = b = values[:0]
        for chunk in chunks(pair_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(values[chunk], pair_counts[chunk])
            right = values[concat_ranges(tile_starts[chunk], pair_counts[chunk])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            a, b = to_star_edges(
                np.append(a, left[is_match]), np.append(b, right[is_match])
            )
        yield {"a": a, "b": b}


def fingerprint_groups(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has a neighbour, with its component's ``root``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys find distances of 0 to {MAX_DISTANCE} bits")
    distinct = stage(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    tiles = _build_tiled_entries(distinct).repartition("key", "tile")
    sorted_tiles = tiles.sortWithinPartitions("key", "tile", desc("home"))
    edges = map_partitions(
        sorted_tiles,
        partial(_verify_candidate_pairs, max_distance),
        "a bigint, b bigint",
    )
    return connected_components(edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and ``fingerprint``, with its component's minimum key as ``leader``."""
    fingerprints = docs.select(
        *row_key(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = stage(fingerprints, "fingerprints")
    components = Lookup.of(fingerprint_groups(fingerprints, max_distance))
    fingerprints = components.join(fingerprints, ["fingerprint"], "left")
    fingerprints = fingerprints.withColumn("root", coalesce("root", "fingerprint"))
    min_key = F.min(struct(*ROW_KEY))
    leader_columns = [min_key[name].alias(f"leader_{name}") for name in ROW_KEY]
    component_stats = fingerprints.groupBy("root").agg(
        *leader_columns, count("*").alias("size")
    )
    joined = Lookup.of(component_stats.filter(col("size") > 1).drop("size")).join(
        fingerprints, ["root"], "left"
    )
    leader = struct(*[coalesce(f"leader_{name}", name).alias(name) for name in ROW_KEY])
    return joined.select(*ROW_KEY, "fingerprint", leader.alias("leader"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the minimum id in
    the connected component. Texts without words form one group. Duplicate rows are preserved.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        restore_null_id("id").alias("doc_id"),
        "fingerprint",
        restore_null_id("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping a single row with the minimum id per near-duplicate group."""
    assignments = _assign_components(docs, shingle_words, max_distance)
    is_leader = (struct(*ROW_KEY) == col("leader")).alias("leads")
    key_counts = assignments.groupBy(*ROW_KEY, is_leader).count()
    duplicates = stage(
        key_counts.filter(~col("leads") | (col("count") > 1)), "near-duplicates"
    )
    flagged = join_doc_results(docs, duplicates.drop("count"))
    deduplicated = flagged.filter(col("leads").isNull()).select("doc")
    if not duplicates.filter("leads").isEmpty():
        canonical_doc = min_by("doc", to_json("doc")).alias("doc")
        deduplicated = deduplicated.union(
            flagged.filter("leads").groupBy(*ROW_KEY).agg(canonical_doc).select("doc")
        )
    return deduplicated.select("doc.*")
