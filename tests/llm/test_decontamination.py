"""Tests for benchmark decontamination, using synthetic benchmark items."""

import pytest

from holdfast.llm.decontamination import (
    to_completion_tasks,
    drop_contaminated,
    find_leaks,
)
from holdfast.sources.tables import create_literal_df
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    vocabulary,
)
from tests.support import assert_same_rows

WORDS = (*vocabulary(0)[:20], *vocabulary(1, 3000))
ITEMS = {
    n: (generate_text(f"q{n}", 25, WORDS), generate_text(f"a{n}", 10, WORDS))
    for n in range(150)
}
ITEMS |= {
    200: (generate_text("a long question", 700, WORDS), "B"),
    201: ("Which moon hums?", "Zibra"),
    202: (generate_text("unanswered", 20, WORDS), None),
    203: (None, ""),
}
QUESTION_AND_ANSWER = "question_and_answer"


@pytest.fixture(scope="module")
def items(spark):
    rows = [(item_id, *parts) for item_id, parts in ITEMS.items()]
    return create_literal_df(
        spark, rows * 2, "item_id bigint, question string, answer string"
    )


def embed_passage(passage, offset=100):
    return f"{generate_text(offset, offset, WORDS)} {passage} {generate_text(-offset, 90, WORDS)}"


@pytest.mark.parametrize("index_bytes", [2**24, 30_000])
def test_finds_leaks_at_any_offset(spark, items, monkeypatch, index_bytes):
    monkeypatch.setattr("holdfast.llm.decontamination.INDEX_BYTES", index_bytes)
    edited_words = " ".join(ITEMS[4]).upper().split()
    edited_words[8] = edited_words[17] = "changed,"
    cases = [
        (embed_passage(" ".join(ITEMS[n]), n), n, QUESTION_AND_ANSWER)
        for n in range(140)
    ]
    cases += [
        (embed_passage(ITEMS[1][0]), 1, "question"),
        (
            embed_passage(ITEMS[2][1]) + embed_passage(ITEMS[2][0]),
            2,
            QUESTION_AND_ANSWER,
        ),
        (embed_passage("\n".join(edited_words)), 4, QUESTION_AND_ANSWER),
        (f"{generate_text(5, 40_000)} {' '.join(ITEMS[5])}", 5, QUESTION_AND_ANSWER),
        (embed_passage(ITEMS[200][0]), 200, "question"),
        ("Which moon hums? Zibra.", 201, QUESTION_AND_ANSWER),
        (ITEMS[202][0], 202, "question"),
    ]
    clean_texts = [
        *[generate_text(n, 300, WORDS) for n in range(100)],
        "Which moon hums?",
        "B",
        "Zibra",
    ]
    rows = [
        *enumerate([text for text, _, _ in cases] + clean_texts),
        *make_edge_case_rows(),
    ]
    leaks_df = find_leaks(create_documents_df(spark, rows), items).select(
        "doc_id", "item_id", "leak"
    )
    assert_same_rows(
        leaks_df, [(n, item_id, leak) for n, (_, item_id, leak) in enumerate(cases)]
    )


def test_flags_item_excerpts_as_leaks(spark, items):
    short_item = " ".join(ITEMS[7]).split()
    long_item = ITEMS[200][0].split()
    edited_words = [
        "changed" if n % 10 == 0 else word for n, word in enumerate(long_item[100:300])
    ]
    cases = [
        (short_item[:17], 7),
        (short_item[17:30], 7),
        (long_item[:350], 200),
        (long_item[58:71], 200),
    ]
    cases += [(edited_words, 200)]
    contaminated_rows = [
        (n, embed_passage(" ".join(words))) for n, (words, _) in enumerate(cases)
    ]
    # Twelve words are too few to match, even if the excerpt continues in the next document.
    clean_rows = [(10, " ".join(long_item[58:70])), (11, " ".join(long_item[70:82]))]
    docs_df = create_documents_df(spark, contaminated_rows + clean_rows, 1)
    leaks_df = find_leaks(docs_df, items).select("doc_id", "item_id", "leak")
    assert_same_rows(
        leaks_df, [(n, item_id, "excerpt") for n, (_, item_id) in enumerate(cases)]
    )
    assert_same_rows(
        drop_contaminated(docs_df, items), create_documents_df(spark, clean_rows)
    )


def test_drops_only_contaminated_rows(spark, items):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (9005, ITEMS[0][0]), (None, ITEMS[0][0])]
    )
    assert_same_rows(
        drop_contaminated(docs_df, items),
        create_documents_df(spark, make_edge_case_rows()),
    )
    for empty_items_df in (items.limit(0), items.filter("item_id = 203")):
        assert find_leaks(docs_df, empty_items_df).isEmpty()


def test_completion_tasks_use_last_quarter_as_answer(spark):
    texts_df = create_literal_df(
        spark, enumerate(["a b\nc d e f g h", "a", None]), "item_id int, text string"
    )
    assert_same_rows(
        to_completion_tasks(texts_df),
        [(0, "a b c d e f", "g h"), (1, "a", ""), (2, "", "")],
    )
