"""Helpers for building small test documents. All text is synthetic."""

import random
import string

from holdfast.sources.tables import create_literal_df

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "doc",
    "text_hash",
    "lost",
    "count",
    "leads",
    "found",
    "size",
    "fingerprint",
)


def vocabulary(seed, size=400, letters=string.ascii_lowercase):
    rng = random.Random(f"{seed}{letters}")
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(size)]


def generate_text(seed, n_words=60, words=tuple(vocabulary(0))):
    """Generate deterministic text from ``seed``, sampling earlier ``words`` more often."""
    weights = [1 / (rank + 3) for rank in range(len(words))]
    return " ".join(random.Random(seed).choices(words, weights, k=n_words))


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicates, and ID conflicts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n"),
        (None, generate_text("no id")),
        (-5, "İstanbul ǅ ß \U0001f600 \x00 “x” 漢字 é"),
        (2**62, generate_text("long", 60_000)),
        *[(9004, generate_text("twice"))] * 2,
        (9005, generate_text("one")),
        (9005, generate_text("other")),
    ]


def create_documents_df(spark, rows, n_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, adding ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *[f"{name} string" for name in CONFLICTING_COLUMNS],
        ]
    )
    padded_rows = [(*row, *[None, "x", "y"] * 3) for row in rows]
    return create_literal_df(spark, padded_rows, schema).repartition(n_partitions)
