"""Tests for word tokenization."""

import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.words import Words

TEXTS = st.lists(
    st.text(" \n\x00aB7_'éİẞ“—漢́\U0001f600\U00010400"), min_size=1, max_size=4
)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_and_offsets_match_regex(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    starts, ends = [
        words.character_offsets(offsets, words.texts)
        for offsets in (words.starts, words.ends)
    ]
    actual = zip(
        words.texts, words.vocabulary.take(words.ids).to_pylist(), starts, ends
    )
    assert list(actual) == [
        (text_index, match[0], *match.span())
        for text_index, text in enumerate(pc.utf8_lower(texts).to_pylist())
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
    ]
