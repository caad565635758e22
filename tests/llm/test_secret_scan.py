"""Tests for secret detection rules and the character-level network. All credentials are fake."""

import random
import string

import numpy as np
import pytest

from holdfast.llm.char_network import CharNetwork, encode
from holdfast.llm.logistic import sigmoid
from holdfast.llm.secret_scan import (
    SecretScanner,
    redact_secrets,
    rule_labelled_findings,
)
from holdfast.sources.tables import create_literal_df
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text

FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def scan_secret_spans(spark, scanner, texts):
    rows = (
        create_documents_df(spark, enumerate(texts), 1)
        .select("text", scanner.spans("text"))
        .collect()
    )
    return {text: [span[:3] for span in spans] for text, spans in rows}


def test_rule_spans_use_code_point_offsets(spark):
    expected = {
        f'\U0001f600 API_Key\' : "{FAKE_HEX_SECRET}"': [
            ("assign", 2, 46),
            ("hex", 14, 46),
        ],
        f"x{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]}": [("access", 1, 21)],
        "secret=short passwd=longer": [("assign", 13, 26)],
        "token=token=abc": [("assign", 0, 15)],
        "token:token :abcdefg": [],
        "toKen=abcdefg": [],
        f"{'a' * 23} {'f' * 24}": [("hex", 24, 48)],
        f"{'z ' * 500_000}{FAKE_HEX_SECRET}": [("hex", 1_000_000, 1_000_032)],
        "": [],
        None: [],
    }
    assert scan_secret_spans(spark, SecretScanner(), expected) == expected


def test_overlapping_spans_are_redacted_once(spark):
    docs_df = create_documents_df(
        spark, [(1, f"é token={FAKE_HEX_SECRET}, {FAKE_ACCESS_KEY}."), (2, None)], 1
    )
    redacted_df = docs_df.orderBy("doc_id").select(
        redact_secrets("text", SecretScanner().spans("text"), "#")
    )
    assert [row[0] for row in redacted_df.collect()] == ["é token=#, #.", ""]


@pytest.mark.parametrize(("threshold", "key"), [(0.0, "#"), (1.0, "Zq#Xy7")])
def test_redaction_can_extend_beyond_rule_match(spark, threshold, key):
    expected = {
        "password=Summer24!xK9#pq ok": "password=# ok",
        "database_password=Summer24!xK9#pq ok": "database_password=# ok",
        f"use Zq{FAKE_HEX_SECRET}Xy7 now": f"use {key} now",
    }
    scanner = SecretScanner(
        CharNetwork.untrained(np.random.default_rng(0)), threshold=threshold
    )
    redacted_col = redact_secrets("text", scanner.spans("text"), "#")
    docs_df = create_documents_df(spark, enumerate(expected), 1)
    assert dict(docs_df.select("text", redacted_col).collect()) == expected
    assert scan_secret_spans(spark, scanner, [FAKE_HEX_SECRET]) == {
        FAKE_HEX_SECRET: [("hex", 0, 32)]
    }


def test_partially_matched_candidate_is_not_labelled_negative(spark):
    docs_df = create_documents_df(
        spark, [(1, f"password=Summer24!xK9#pq colour=purple Zq{FAKE_HEX_SECRET}")], 1
    )
    labels = dict(
        rule_labelled_findings(docs_df).select("value", "is_secret").collect()
    )
    secrets = dict.fromkeys(["Summer24", "Summer24!xK9#pq", FAKE_HEX_SECRET], True)
    assert labels == {**secrets, f"Zq{FAKE_HEX_SECRET}": None, "purple": False}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork.untrained(rng, np.float64)
    char_ids, _ = encode(
        [
            (generate_text(n), generate_text(-n - 1)[:40], generate_text(n + 9))
            for n in range(4)
        ]
    )
    targets = np.array([0, 1, 1, 0])

    def compute_loss():
        logits = network.forward(char_ids)[-1]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for weights, gradient in zip(
        vars(network).values(), network.gradients(char_ids, targets)
    ):
        base_loss = compute_loss()
        delta = rng.normal(0, 1e-8, weights.shape)
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-15
        )


def test_network_trained_on_rule_labels_detects_unseen_formats(spark, tmp_path):
    rng = random.Random(0)

    def generate_key(alphabet, length=32):
        return "".join(rng.choices(alphabet, k=length))

    def generate_non_secret():
        return rng.choice(
            [
                generate_key(string.digits, 14),
                f"mail{generate_key(string.digits, 1)}.example.org",
            ]
        )

    def add_context(value):
        return (
            f"{generate_text(rng.random(), 8)} {value} {generate_text(rng.random(), 8)}"
        )

    train_values = [
        f"token = '{generate_key(FAKE_HEX_SECRET)}'" for _ in range(150)
    ] + [generate_non_secret() for _ in range(300)]
    docs_df = create_documents_df(
        spark, [*enumerate(map(add_context, train_values)), *make_edge_case_rows()]
    )
    SecretScanner.fit(rule_labelled_findings(docs_df)).save(spark, str(tmp_path))
    secret_texts = [
        add_context(generate_key(string.ascii_letters + string.digits, 20 + n))
        for n in range(100)
    ]
    clean_texts = [add_context(generate_non_secret()) for _ in range(100)]
    spans_by_text = scan_secret_spans(
        spark, SecretScanner.load(spark, str(tmp_path)), secret_texts + clean_texts
    )
    assert (
        sum(
            span[0] == "learned"
            for text in secret_texts
            for span in spans_by_text[text]
        )
        >= 95
    )
    assert not any(spans_by_text[text] for text in clean_texts)


def test_scores_are_calibrated_and_threshold_preserves_recall(spark):
    rng = random.Random(0)

    def generate_finding():
        # Only 20% of digit strings are secrets, so a threshold of 0.5 would miss them.
        alphabet, secret_prob = rng.choice(
            [(string.digits, 0.2), (FAKE_HEX_SECRET, 0.95), ("xyz.", 0.0)]
        )
        return (
            "see ",
            "".join(rng.choices(alphabet, k=20)),
            " here",
            rng.random() < secret_prob,
        )

    train_rows = [generate_finding() for _ in range(6000)] + [
        (None, None, None, False),
        ("a", "b", "c", None),
    ]
    schema = "before string, value string, after string, is_secret boolean"
    scanner = SecretScanner.fit(create_literal_df(spark, train_rows, schema))
    test_rows = [generate_finding() for _ in range(2000)]
    logits = scanner.network.logits([row[:3] for row in test_rows])
    probs = sigmoid(scanner.slope * logits + scanner.intercept)
    is_secret = np.array([row[3] for row in test_rows])
    assert (
        scanner.threshold < 0.5
        and (probs[is_secret] >= scanner.threshold).mean() >= 0.98
    )
    assert (probs[~is_secret] < scanner.threshold).mean() > 0.4
    assert probs.mean() == pytest.approx(is_secret.mean(), abs=0.03)
