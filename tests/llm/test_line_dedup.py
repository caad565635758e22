"""Tests for cuckoo filters, and for line deduplication against a brute-force recount."""

from collections import defaultdict

import numpy as np
import pytest

from holdfast.llm.cuckoo import CuckooFilter
from holdfast.llm.line_dedup import LineDedupIndex, LineDedupConfig, drop_repeated_lines
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

FOOTER = "This footer is made up, and long enough to be counted."


def brute_force_line_dedup(rows, corpus, config=LineDedupConfig()):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in corpus:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        if len(normalize(line)) < config.min_length or len(doc_ids) < config.min_docs:
            return True
        return doc_id == max(doc_ids - {None})

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def select_result_columns(deduped_df):
    return deduped_df.select("doc.doc_id", "text", "n_lines", "n_dropped")


def test_cuckoo_filter_supports_deletes_without_false_negatives():
    retained, deleted, absent = np.random.default_rng(0).integers(
        0, 2**64, (3, 6000), np.uint64
    )
    cuckoo = CuckooFilter.from_bytes(
        CuckooFilter.holding(np.append(retained, deleted)).to_bytes()
    )
    assert cuckoo.contains(deleted).all()
    cuckoo.delete(deleted)
    assert cuckoo.contains(retained).all()
    assert cuckoo.contains(np.append(deleted, absent)).sum() < 6
    assert not cuckoo.insert(np.concatenate([deleted, absent]))


def test_edge_case_rows_match_brute_force(spark):
    variants = [
        FOOTER,
        f"\x0b {FOOTER.upper()}\r",
        f"{FOOTER}\n{FOOTER}",
        f"\xa0{FOOTER}",
    ]
    rows = [
        (n, f"{variants[n % 4]}\n{'é' * 39}\n{'Éé'[n % 2] * 40}\n") for n in range(9)
    ]
    rows += [
        (None, FOOTER),
        (-1, FOOTER),
        *[(20, generate_text("in one document"))] * 6,
        *make_edge_case_rows(),
    ]
    assert_same_rows(
        select_result_columns(drop_repeated_lines(create_documents_df(spark, rows))),
        brute_force_line_dedup(rows, rows),
    )


def test_filter_false_positives_do_not_drop_lines(spark, tmp_path, monkeypatch):
    rows = [
        (n, f"{generate_text(n, 12)}\n{generate_text(n % 3, 12)}\n{FOOTER}")
        for n in range(9)
    ]
    monkeypatch.setattr(LineDedupIndex, "_suspects", lambda self, keys: keys)
    assert_same_rows(
        select_result_columns(drop_repeated_lines(create_documents_df(spark, rows))),
        brute_force_line_dedup(rows, rows),
    )


def test_incremental_index_matches_full_recount(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("holdfast.llm.line_dedup.FILTER_BYTES_PER_PASS", 1)
    config = LineDedupConfig(min_length=10, min_docs=3, shards=2)
    first_batch = {n: f"{FOOTER}\n{generate_text(n, 5)}" for n in range(4)}
    # Add enough new repeated lines to overflow the filters and force a rebuild.
    second_batch = {
        n: "\n".join([FOOTER, *[generate_text(k, 5) for k in range(n, 90)]])
        for n in range(3, 9)
    }

    def assert_matches_recount(corpus):
        rows = list((first_batch | second_batch).items())
        deduped_df = LineDedupIndex(spark, str(tmp_path), config).clean(
            create_documents_df(spark, rows, 1)
        )
        assert_same_rows(
            select_result_columns(deduped_df),
            brute_force_line_dedup(rows, corpus.items(), config),
        )

    index = LineDedupIndex(spark, str(tmp_path), config)
    for batch in (first_batch, second_batch, second_batch):
        index.insert(create_documents_df(spark, batch.items(), 1))
    assert_matches_recount(first_batch | second_batch)
    index.delete(create_documents_df(spark, [(n, None) for n in (5, 7, 8, 99)], 1))
    index.compact()
    assert_matches_recount(
        {
            n: text
            for n, text in (first_batch | second_batch).items()
            if n not in (5, 7, 8)
        }
    )
    index.delete(create_documents_df(spark, (first_batch | second_batch).items(), 1))
    assert index.counts().isEmpty()
    with pytest.raises(ValueError, match="built with"):
        LineDedupIndex(spark, str(tmp_path))
