"""Tests for CRF inference against brute force, and language ID on held-out synthetic text."""

from itertools import pairwise, product

import numpy as np
import pytest

from holdfast.llm.crf import forward_backward
from holdfast.llm.language import LanguageModel
from holdfast.sources.tables import create_literal_df
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    vocabulary,
)

ALPHABETS = {"aa": "aeioklmnt", "bb": "aeurstvzg", "cc": "éèouprslc"}


def generate_language_text(lang, seed, n_words=40):
    """Generate text from a per-seed vocabulary, so only spelling identifies the language."""
    return generate_text(seed, n_words, tuple(vocabulary(seed, 60, ALPHABETS[lang])))


@pytest.mark.parametrize(
    "begins", [[1], [1, 0, 0, 0, 0, 0, 0, 0], [1, 0, 0, 1, 1, 0, 1]]
)
@pytest.mark.parametrize("stickiness", [0, 20])
def test_forward_backward_matches_brute_force(begins, stickiness):
    rng = np.random.default_rng(0)
    length = len(begins)
    emissions = rng.random((length, 3))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    marginals = np.zeros((length, 3))
    pair_marginals = np.zeros((3, 3))
    for labels in product(range(3), repeat=length):
        label_pairs = [
            pair for pair, is_start in zip(pairwise(labels), begins[1:]) if not is_start
        ]
        weight = emissions[range(length), labels].prod() * np.exp(
            sum(transitions[p] for p in label_pairs)
        )
        marginals[range(length), labels] += weight
        for pair in label_pairs:
            pair_marginals[pair] += weight
    actual = forward_backward(emissions, np.array(begins, bool), transitions)
    assert actual[0] == pytest.approx(marginals / marginals[0].sum())
    assert actual[1] == pytest.approx(pair_marginals / marginals[0].sum())


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    langs = ["aa"] * 200 + ["bb"] * 60 + ["cc"] * 30
    rows = [(n, generate_language_text(lang, n), lang) for n, lang in enumerate(langs)]
    rows += [(None, None, "dd"), (900, "123", "dd"), (901, "unlabelled", None), rows[0]]
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string, lang string")
    model_dir = str(tmp_path_factory.mktemp("languages"))
    LanguageModel.fit(docs_df).save(spark, model_dir)
    return LanguageModel.load(spark, model_dir)


def identify(spark, model, rows):
    return dict(
        create_documents_df(spark, rows)
        .select("text", model.identify("text"))
        .collect()
    )


def test_identifies_language_of_unseen_words(spark, model):
    lang_by_text = {
        generate_language_text(lang, f"new{n}", 12): lang
        for lang in ALPHABETS
        for n in range(30)
    }
    predictions = identify(spark, model, enumerate(lang_by_text))
    assert {text: result.lang for text, result in predictions.items()} == lang_by_text


def test_language_switch_starts_new_segment(spark, model):
    first = "\U0001f600 " + generate_language_text("cc", "x", 30)
    second = generate_language_text("bb", "y", 90)
    (prediction,) = identify(spark, model, [(1, f"{first}: 42 {second}")]).values()
    switch_offset = len(first) + 5
    assert prediction.segments == [
        (2, len(first), "cc"),
        (switch_offset, switch_offset + len(second), "bb"),
    ]
    assert (prediction.lang, prediction.score) == ("bb", pytest.approx(0.75, abs=0.01))


def test_handles_edge_case_rows(spark, model):
    non_alphabetic = [None, "", " \t\r\n\n", "12 ½ ́ \U0001f600"]
    long_text = f"{generate_language_text('aa', 1, 20_000)} {generate_language_text('cc', 2, 30_000)}"
    predictions = identify(
        spark, model, [*make_edge_case_rows(), (1, non_alphabetic[-1]), (2, long_text)]
    )
    assert model.languages == list(ALPHABETS) and predictions[long_text].lang == "cc"
    assert [predictions.pop(text) for text in non_alphabetic] == [("und", 0.0, [])] * 4
    assert all(
        result.lang in ALPHABETS and 0 < result.score <= 1
        for result in predictions.values()
    )


def test_oversized_word_is_skipped_in_training_but_labelled(spark):
    long_word = ALPHABETS["aa"] * 50_000
    rows = [(1, generate_language_text("aa", 1), "aa"), (2, long_word, "bb")]
    model = LanguageModel.fit(
        create_literal_df(spark, rows, "doc_id bigint, text string, lang string")
    )
    assert model.languages == ["aa"]
    assert identify(spark, model, [(1, long_word)])[long_word].segments == [
        (0, len(long_word), "aa")
    ]
