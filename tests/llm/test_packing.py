"""Tests that length buckets are optimal and that packed batches preserve the input tokens."""

import base64
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.packing import Packing, fill_batches, optimal_boundaries, plan_batches
from holdfast.llm.queries import load_tokenizer
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=12),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    actual = optimal_boundaries(lengths, counts, n_buckets)
    candidates = (
        splits for n in range(n_buckets) for splits in combinations(histogram, n)
    )
    assert len(actual) <= n_buckets
    assert count_padded_tokens(actual) == min(
        count_padded_tokens([*splits, max(histogram)]) for splits in candidates
    )


def test_batches_contain_each_token_once_within_budget(spark):
    rows = [(n, generate_text(n, n % 50)) for n in range(150)] + make_edge_case_rows()
    docs_df = create_documents_df(spark, rows)
    tokenizer = load_tokenizer()
    plan_df = plan_batches(docs_df, tokenizer.count("text"), Packing(500, 4, 2000))
    batches = sorted(
        fill_batches(docs_df, tokenizer.ids("text"), plan_df, pad_id=-1).collect()
    )

    encoded = tokenizer.encode(pa.array([text or "" for _, text in rows]))
    expected = [
        (doc_id, *ids[start : start + 500].tolist())
        for (doc_id, _), ids in zip(rows, encoded)
        for start in range(0, max(len(ids), 1), 500)
    ]
    sequences = [
        seq
        for batch in batches
        for seq in zip(batch.doc_ids, batch.lengths, batch.tokens)
    ]
    assert Counter((doc_id, *ids[:n]) for doc_id, n, ids in sequences) == Counter(
        expected
    )
    assert all(set(ids[n:]) <= {-1} for _, n, ids in sequences)
    assert [batch.batch_id for batch in batches] == list(range(len(batches)))
    shapes = [np.array(batch.tokens).shape for batch in batches]
    partial_batch_lengths = [
        seq_len for batch_size, seq_len in shapes if batch_size != 2000 // seq_len
    ]
    assert all(batch_size * seq_len <= 2000 for batch_size, seq_len in shapes)
    assert len({seq_len for _, seq_len in shapes}) == 4 and len(
        partial_batch_lengths
    ) == len(set(partial_batch_lengths))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_loads_other_tokenizer_formats(name):
    texts = pa.array(["Hello, wörld <|endoftext|>", ""])
    ids, empty_ids = load_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    ).encode(texts)
    same_vocabulary = name.endswith(".json")
    assert np.array_equal(ids, load_tokenizer().encode(texts)[0]) == same_vocabulary
    assert len(ids) > 8 and len(empty_ids) == 0


@pytest.mark.parametrize(
    "blank", [" ", "\r\n", "\u3000"], ids=["spaces", "line ends", "wide"]
)
def test_encodes_long_whitespace_runs_losslessly(blank):
    tokenizer = load_tokenizer()
    text = f"before{blank * 1_100_000}between{blank * 70_000}"
    pairs = map(bytes.split, tokenizer.content.splitlines())
    token_bytes_by_id = {int(rank): base64.b64decode(token) for token, rank in pairs}
    (ids,) = tokenizer.encode(pa.array([text]))
    assert b"".join(map(token_bytes_by_id.get, ids.tolist())) == text.encode()


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="budget"):
        Packing(max_length=10, token_budget=9)
