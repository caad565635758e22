"""Tests for fuzzy lexicon lookup and toxicity scoring. All abusive words here are made up."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.lexicon import TermTrie, allowed_edits
from holdfast.llm.toxicity import THRESHOLD, ToxicityModel
from holdfast.sources.tables import create_literal_df
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

INSULTS = ["blorgface", "snivwit", "grubnik", "zonkhead"]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), max_size=8, unique=True),
    st.randoms(use_true_random=True),
)
def test_trie_matches_exactly_the_terms_within_allowed_edit_distance(terms, rng):
    words = ["x" * 100]
    for word in terms * 4:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "a", "é", "漢"])
                + word[pos + rng.randrange(2) :]
            )
        words.append(word)
    distances = [
        (i, j, edit_distance(w, t))
        for i, w in enumerate(words)
        for j, t in enumerate(terms)
    ]
    expected = [
        (i, j, edits) for i, j, edits in distances if edits <= allowed_edits(terms[j])
    ]
    assert sorted(zip(*TermTrie(terms).match(pa.array(words)))) == expected


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic_rows = [
        (
            n,
            f"{generate_text(n, 30)} {' '.join(rng.sample(INSULTS, 2))} {generate_text(-n, 9)}",
        )
        for n in range(60)
    ]
    duplicate_rows = [
        (n, f"{toxic_rows[0][1]} marmalade kettle") for n in range(60, 90)
    ]
    clean_rows = [
        (n, f"{generate_text(n, 40)} {'grubnix snivwig' * (n % 20 == 0)}")
        for n in range(100, 500)
    ]
    label_rows = [(n, int(n < 100)) for n in range(500)] + [
        (9001, 0),
        (9002, None),
        (None, 1),
        (0, 0),
    ]
    labels_df = create_literal_df(spark, label_rows, "doc_id bigint, toxic int")
    return ToxicityModel.fit(
        create_documents_df(
            spark, toxic_rows + duplicate_rows + clean_rows + make_edge_case_rows()
        ),
        labels_df,
    )


def test_flags_misspelled_insults_but_not_quoted_insults(spark, model, tmp_path):
    expected = {
        "You blorgface, you SNIVWIT!": (True, 2, 0),
        "You bl0rgfase, you sniivwit!": (True, 2, 0),
        'They said "blorgface snivwit" and left.': (False, 0, 2),
        "The word «zonkhead» and the word „grubnik“ are rude.": (False, 0, 2),
        "> blorgface snivwit\nPlease stop.": (False, 0, 2),
        'A 5" nail.\nYou blorgface snivwit, take the 6" one.': (True, 2, 0),
        "A grubnix and a snivwig, which clean texts speak of.": (False, 0, 0),
        "The marmalade kettle, which only copies of one toxic text speak of.": (
            False,
            0,
            0,
        ),
    }
    model.save(spark, str(tmp_path))
    assessment_col = ToxicityModel.load(spark, str(tmp_path)).assess("text")
    rows = (
        create_documents_df(spark, enumerate(expected), 1)
        .select("text", assessment_col)
        .collect()
    )
    assert {
        text: (a.score >= THRESHOLD, a.n_abusive, a.n_quoted) for text, a in rows
    } == expected


def test_drop_toxic_keeps_edge_case_rows_and_scans_long_texts_fully(spark, model):
    long_text = f"{generate_text(1, 50_000)} {' '.join(INSULTS)}"
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (1, "zonkhead grubnik"), (2, long_text)]
    )
    assert_same_rows(
        model.drop_toxic(docs_df), create_documents_df(spark, make_edge_case_rows())
    )


@pytest.mark.parametrize("gap", [0, 250], ids=["in a row", "spread out"])
def test_score_increases_with_insult_count_in_long_text(spark, model, gap):
    def make_text(n_insults):
        abuse = " ".join(f"grubnik {generate_text(n, gap)}" for n in range(n_insults))
        return f"{abuse} {generate_text(1, 51_000 - n_insults * (gap + 1))}"

    docs_df = create_documents_df(
        spark, [(n_insults, make_text(n_insults)) for n_insults in (0, 3, 20, 200)], 1
    )
    assessed_rows = sorted(docs_df.select("doc_id", model.assess("text")).collect())
    clean_score, low_score, medium_score, high_score = [
        assessment.score for _, assessment in assessed_rows
    ]
    assert clean_score < low_score < medium_score < high_score
    assert clean_score < THRESHOLD <= high_score


def test_model_fit_without_labels_drops_no_rows(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows()[:4], 1)
    model = ToxicityModel.fit(
        docs_df, create_literal_df(spark, [], "doc_id bigint, toxic int")
    )
    assert model.drop_toxic(docs_df).count() == 4
