"""Tests for Golay keys, connected components and SimHash groups against all-pairs comparison."""

import math
from itertools import combinations

import numpy as np
import xxhash

from holdfast.llm.components import connected_components
from holdfast.llm.golay import fuzzy_keys, nearby_codeword_indices
from holdfast.llm.simhash import (
    drop_near_duplicates,
    fingerprint_groups,
    near_duplicate_groups,
)
from holdfast.sources.tables import create_literal_df
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    unsigned = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def reference_groups(fingerprints):
    groups = []
    for fp in set(fingerprints):
        matching_groups = [
            g for g in groups if any(((fp ^ x) % 2**64).bit_count() <= 3 for x in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            frozenset({fp}).union(*matching_groups)
        ]
    return set(groups)


def brute_force_simhash_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for group in reference_groups(fp for _, fp in fingerprints):
        members = [row for row in fingerprints if row[1] in group]
        min_id = min(
            (row[0] for row in members), key=lambda n: -math.inf if n is None else n
        )
        yield from [(*row, min_id) for row in members]


def as_groups(rows):
    return {
        frozenset(node for node, node_root in rows if node_root == root)
        for _, root in rows
    }


def test_golay_code_is_perfect():
    assert set((nearby_codeword_indices(np.arange(2**11)) >= 0).sum(axis=1)) == {1, 6}


def test_fingerprints_within_hamming_distance_three_share_key():
    bit_sets = [
        bits for weight in (1, 2, 3) for bits in combinations(range(64), weight)
    ]
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    )
    error_masks = error_masks.view(np.int64)
    fingerprints = np.sort(
        np.random.default_rng(0).integers(-(2**63), 2**63, len(error_masks))
    )
    originals = dict(zip((fingerprints ^ error_masks).tolist(), fingerprints.tolist()))
    original_keys, flipped_keys = [
        list(zip(*[c.tolist() for c in fuzzy_keys(v)]))
        for v in (fingerprints, fingerprints ^ error_masks)
    ]
    flipped_lookup = {
        (originals[fp], key): is_primary for fp, key, is_primary in flipped_keys
    }
    matched = {
        fp
        for fp, key, is_primary in original_keys
        if (fp, key) in flipped_lookup and (is_primary or flipped_lookup[fp, key])
    }
    assert len(matched) == len(error_masks)


def test_hot_keys_do_not_lose_edges(spark, monkeypatch, configure):
    monkeypatch.setattr("holdfast.llm.simhash.TILE_SIDE", 40)
    monkeypatch.setattr("holdfast.llm.simhash.CROWD_SAMPLE", 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    fingerprints = (np.random.default_rng(1).integers(0, 2**21, 500) - 2**62).tolist()
    actual = fingerprint_groups(
        create_literal_df(spark, zip(fingerprints), "fingerprint bigint")
    ).collect()
    assert as_groups(actual) == {
        group for group in reference_groups(fingerprints) if len(group) > 1
    }


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(-1, -n) for n in range(1, 100)]
        + [(500, 500)]
    )
    actual = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert as_groups(actual) == {frozenset(range(101)), frozenset(range(-99, 0))}


ROWS = [
    (n, f"{generate_text(n % 4, 500)} {generate_text(n, n % 7)}") for n in range(60)
] + make_edge_case_rows()
ROWS += [(70, "Two WORDS"), (71, "two\x0bwords"), (72, "É"), (73, "é")]


def test_groups_match_brute_force(spark):
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, ROWS)),
        brute_force_simhash_groups(ROWS),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    representatives = {
        (doc_id, fp)
        for doc_id, fp, min_id in brute_force_simhash_groups(ROWS)
        if doc_id == min_id
    }
    expected = {
        row
        for row in ROWS
        if (row[0], reference_fingerprint(row[1])) in representatives
    }
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, ROWS)),
        create_documents_df(spark, expected),
    )
