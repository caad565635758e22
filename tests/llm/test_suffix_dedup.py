"""Tests for duplicate substring removal against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.suffix_dedup import remove_repeats
from holdfast.llm.suffix_sort import (
    find_anchors,
    find_redundant_anchors,
    multikey_quicksort,
)
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def brute_force_suffix_dedup(rows, min_bytes):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def iter_windows(text):
        return (
            text[offset : offset + min_bytes]
            for offset in range(len(text) - min_bytes + 1)
        )

    counts = Counter(window for _, text in texts for window in iter_windows(text))
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for offset, window in enumerate(iter_windows(text)):
            if counts[window] > 1:
                duplicate_mask[offset : offset + min_bytes] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), spans.tolist(), np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**63, 2**64 - 1])] * 3)))
def test_multikey_quicksort_sorts(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert [rows[index] for index in order] == sorted(rows)
    assert sorted(order) == list(range(len(rows)))


@pytest.mark.parametrize("bucket_suffixes", [100_000, 25])
def test_passages_near_min_length_match_brute_force(spark, bucket_suffixes):
    passage = generate_text("shared", 200)
    rows = [
        (n, f"{generate_text(n)} {passage[n % 7 : 150 + 3 * n]} {generate_text(-n)}")
        for n in range(60)
    ]
    rows += [
        (100 + n, f"{n}{generate_text(n // 2, 99)[: 199 + n // 2]}{n}")
        for n in range(6)
    ]
    rows += [
        (200, "a" * 200),
        (201, "b" * 201),
        (202, "xyz" * 30_000),
        (203, "é" * 101 + "è"),
    ]
    # These two would be flagged as duplicates if matches crossed document boundaries.
    rows += [(300, "c" * 150), (301, "c" * 150), *make_edge_case_rows()]
    result_df = remove_repeats(
        create_documents_df(spark, rows), bucket_suffixes=bucket_suffixes
    )
    assert_same_rows(result_df, brute_force_suffix_dedup(rows, 200))


@pytest.mark.parametrize(
    "period", [" ", "ab", "漢", generate_text("period", 10)], ids=range(4)
)
def test_long_periodic_text_retains_few_anchors(period):
    texts = pa.array([f"<{period * (1_000_000 // len(period))}>"])
    assert (
        np.count_nonzero(~find_redundant_anchors(texts, find_anchors(texts, 200, 32)))
        < 10
    )


@pytest.mark.parametrize("min_bytes", [12, 200])
def test_periodic_runs_match_brute_force(spark, min_bytes):
    rng = random.Random(0)

    def make_periodic_run(period, length):
        return (period * length)[rng.randrange(len(period)) :][:length]

    rows = []
    for n in range(60):
        period = "".join(
            rng.choices("abcdefghij", k=rng.randint(1, rng.choice([3, min_bytes])))
        )
        long_runs = [
            make_periodic_run(period, min_bytes + rng.randrange(20 * len(period)))
            for _ in range(2)
        ]
        # Any duplicate of the short run occurs only within the long runs.
        short_run = make_periodic_run(period, min_bytes + rng.randint(-1, 1))
        rows += [
            (2 * n, f"{n}<{rng.choice(['', '!']).join(long_runs)}>{n}"),
            (2 * n + 1, short_run),
        ]
    rows += [
        (200, "z" * 5000),
        (201, "y" * 900),
        (201, "y" * 900),
        (202, "x" * 700 + "w" * 700),
    ]
    result_df = remove_repeats(create_documents_df(spark, rows), min_bytes, 100)
    assert_same_rows(result_df, brute_force_suffix_dedup(rows, min_bytes))


@pytest.mark.parametrize("min_bytes", [1, 19])
def test_binary_alphabet_texts_match_brute_force(spark, min_bytes):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("\0a", [3, 1], k=rng.randrange(150))))
        for n in range(40)
    ]
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows), min_bytes, 30),
        brute_force_suffix_dedup(rows, min_bytes),
    )
