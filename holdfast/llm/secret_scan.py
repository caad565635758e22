"""Detect credentials in text using regex rules for known formats and a neural network for the rest.

Every key-like string is a candidate, scored with its context by a character-level network. Scores
are calibrated on held-out findings, and the threshold is chosen to meet a target recall. The
network only adds spans: rule matches are always reported.
"""

import math
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    left,
    length,
    lit,
    pmod,
    right,
    substring,
    xxhash64,
)

from holdfast.llm.char_network import AFTER, BEFORE, WINDOW, CharNetwork
from holdfast.llm.corpus import balanced_sample
from holdfast.llm.logistic import fit_logistic, sigmoid
from holdfast.llm.saving import read_arrays, write_arrays
from holdfast.llm.tasks import Columns, map_texts, apply_text_udf, sanitize_text
from holdfast.sources.workspace import stage

# Maps each kind to (pattern, capture group of the secret, minimum length of that group).
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
LEARNED = "learned"
KINDS = (*RULES, LEARNED)

# Candidates are values assigned to any name, and long strings that are not plain words.
_CANDIDATE_PATTERN = re.compile(
    r"""(?<=[:=]) *["']?([A-Za-z0-9+_][A-Za-z0-9+/_.!@#$%^&*-]{5,}=*)"""
    r"|(?<![A-Za-z0-9+/_.-])([A-Za-z0-9+/_.-]{12,}=*)"
)
_NON_WORD_PATTERN = re.compile("[0-9]|[a-z][A-Z]")
# Texts that do not match this pattern cannot contain a rule match or a candidate.
_PREFILTER_PATTERN = "[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{24}"

_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)
_STEPS_PER_LOGIT = 32
_FINDING_COLUMNS = ("before", "value", "after")
_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, secret_start bigint, probability double>>"


@dataclass(frozen=True)
class SecretTrainingConfig:
    """Training and calibration settings.

    The network is trained on at most ``max_findings`` findings. A third of the values are held out,
    and all of those are used for calibration. The threshold is 0.5, lowered as needed to reach
    ``min_recall`` on the held-out secrets with the given ``confidence``.
    """

    max_findings: int = 10_000
    min_recall: float = 0.98
    confidence: float = 0.95
    steps: int = 400
    seed: int = 42


class _Span(NamedTuple):
    """A matched span. ``kind`` indexes ``KINDS``, and the secret begins at ``secret_start``.

    ``is_secret`` is True for rule matches and for candidates that start with an assigned secret. It
    is None for any other candidate that partially overlaps a rule match.
    """

    start: int
    kind: int
    end: int
    secret_start: int
    is_secret: bool | None


def _find_spans(text: str) -> list[_Span]:
    """Return all rule matches and any candidates they do not fully cover, sorted by position."""
    rule_spans, covered = [], bytearray(len(text))
    for kind, (pattern, group, min_length) in enumerate(RULES.values()):
        for match in pattern.finditer(text):
            start, end = match.span(group)
            if end - start >= min_length:
                rule_spans.append(_Span(match.start(), kind, end, start, True))
                covered[start:end] = b"\1" * (end - start)
    candidates = [
        match.span(match.lastindex)
        for match in _CANDIDATE_PATTERN.finditer(text)
        if match[1] or _NON_WORD_PATTERN.search(match[2])
    ]
    assigned_starts = {
        span.secret_start for span in rule_spans if KINDS[span.kind] == "assign"
    }
    candidate_spans = []
    for start, end in candidates:
        if 0 in covered[start:end]:
            is_secret = start in assigned_starts or (
                None if 1 in covered[start:end] else False
            )
            candidate_spans.append(_Span(start, len(RULES), end, start, is_secret))
    return sorted(rule_spans + candidate_spans)


def _iter_findings(
    texts: pa.Array,
) -> Iterator[tuple[int, _Span, tuple[str, str, str]]]:
    """Yield ``(row index, span, (before, value, after))`` for every span in ``texts``."""
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(False)
    ):
        text = texts[row].as_py()
        for span in _find_spans(text):
            start, end = span.secret_start, span.end
            before = text[max(start - BEFORE, 0) : start]
            after = text[end : end + AFTER]
            yield row, span, (before, text[start:end], after)


def rule_labelled_findings(docs: DataFrame) -> DataFrame:
    """Return every candidate in ``docs`` as ``before``, ``value``, ``after`` and ``is_secret``.

    Labels come from the rules and bootstrap a training set; correct any that are wrong. A candidate
    that partially overlaps a rule match is never labelled negative: ambiguous cases get null.
    """

    def extract_findings(batch: pa.RecordBatch) -> Columns:
        rows = [
            (*fields, span.is_secret)
            for _, span, fields in _iter_findings(batch["text"])
        ]
        return dict(
            zip([*_FINDING_COLUMNS, "is_secret"], zip(*rows) if rows else [()] * 4)
        )

    schema = "before string, value string, after string, is_secret boolean"
    return map_texts(docs.select("text"), extract_findings, schema)


def _augment_findings(
    findings: list[Row], seed: int
) -> tuple[list[tuple[str, str, str]], np.ndarray]:
    """Augment the findings with synthetic examples to avoid overfitting to known formats.

    Each secret adds two positives: a random key in the original context and in a randomly sampled
    one. It also adds a negative that replaces the secret with a plain context word, if one exists.
    """
    rng = random.Random(seed)
    examples = [
        (tuple(row[name] for name in _FINDING_COLUMNS), row["is_secret"])
        for row in findings
    ]
    for (before, _, after), is_secret in list(examples):
        if is_secret:
            key = "".join(
                rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(18, 48))
            )
            sampled_row = rng.choice(findings)
            examples += [((before, key, after), True)]
            examples += [((sampled_row["before"], key, sampled_row["after"]), True)]
            if words := re.findall(
                r"\b[A-Za-z]{6,}\b", f"{sampled_row['before']} {after}"
            ):
                examples += [((before, rng.choice(words), after), False)]
    return [example for example, _ in examples], np.array(
        [label for _, label in examples]
    )


def max_false_negatives(n_secrets: int, min_recall: float, confidence: float) -> int:
    """Return how many of ``n_secrets`` a threshold may miss and still demonstrate ``min_recall``.

    By the Chernoff bound, a threshold with lower recall would miss this few with probability at
    most ``1 - confidence``.
    """
    expected = n_secrets * (1 - min_recall)
    return max(
        math.floor(expected - math.sqrt(-2 * expected * math.log(1 - confidence))), 0
    )


def _logit_counts(network: CharNetwork, findings: DataFrame) -> np.ndarray:
    """Return a logit histogram as arrays of lower bin edges (ascending), labels and counts."""

    def compute_logits(*columns: pa.Array) -> np.ndarray:
        value, before, after = [column.to_pylist() for column in columns]
        return network.logits(list(zip(before, value, after)))

    logit = apply_text_udf(compute_logits, "double", "value", "before", "after")
    logit_bin = floor(logit * _STEPS_PER_LOGIT) / _STEPS_PER_LOGIT
    counts = (
        findings.select(logit_bin.alias("logit"), "is_secret")
        .groupBy("logit", "is_secret")
        .count()
    )
    return np.array(sorted(counts.collect()), float).reshape(-1, 3).T


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using rules and a calibrated network with a probability threshold.

    Without a network, only the rules are applied.
    """

    network: CharNetwork | None = None
    slope: float = 1.0
    intercept: float = 0.0
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, findings: DataFrame, config: SecretTrainingConfig = SecretTrainingConfig()
    ) -> "SecretScanner":
        """Train on ``before``, ``value``, ``after`` and ``is_secret``, ignoring null labels.

        If the training split lacks either class, the scanner has no network. If the held-out split
        lacks either class, the network is left uncalibrated.
        """
        labelled = findings.filter(col("is_secret").isNotNull())
        text_columns = [sanitize_text(name).alias(name) for name in _FINDING_COLUMNS]
        findings = stage(labelled.select(*text_columns, "is_secret"), "findings")
        is_held_out = pmod(xxhash64("value"), lit(3)) == 0
        # Take a single window of each value so the sample is also bounded in bytes.
        start = (
            pmod(F.hash("value"), greatest(length("value") - WINDOW + 1, lit(1))) + 1
        )
        windows = findings.filter(~is_held_out).select(
            right("before", lit(BEFORE)).alias("before"),
            substring("value", start, WINDOW).alias("value"),
            left("after", lit(AFTER)).alias("after"),
            "is_secret",
        )
        sample = balanced_sample(windows, "is_secret", config.max_findings).collect()
        if len({row["is_secret"] for row in sample}) < 2:
            return cls()
        network = CharNetwork.fit(
            *_augment_findings(sample, config.seed), config.steps, config.seed
        )
        return cls._calibrated(
            network, *_logit_counts(network, findings.filter(is_held_out)), config
        )

    @classmethod
    def _calibrated(
        cls,
        network: CharNetwork,
        logits: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        config: SecretTrainingConfig,
    ) -> "SecretScanner":
        """Apply Platt scaling. Label smoothing keeps the coefficients finite on separable data."""
        n_positives = counts @ labels
        n_negatives = counts @ (1 - labels)
        if not n_positives or not n_negatives:
            return cls(network)
        targets = np.where(
            labels, (n_positives + 1) / (n_positives + 2), 1 / (n_negatives + 2)
        )
        (slope,), intercept = fit_logistic(
            logits[:, None], targets, counts, penalty=1e-3
        )
        probs = sigmoid(slope * logits + intercept)
        order = np.argsort(probs)
        max_misses = max_false_negatives(
            int(n_positives), config.min_recall, config.confidence
        )
        threshold_index = order[
            np.argmax(np.cumsum((counts * labels)[order]) > max_misses)
        ]
        return cls(
            network, float(slope), intercept, min(float(probs[threshold_index]), 0.5)
        )

    def spans(self, text: Column | str) -> Column:
        """Return the secret spans in a text, sorted by ``start`` and then by ``KINDS`` order.

        Offsets are in code points and end-exclusive. A span covers the whole match, including any
        name that the secret is assigned to; the secret itself begins at ``secret_start``.
        ``probability`` comes from the network and is null without one. A null or empty text has no
        spans. An assigned secret that continues past its rule's character set always gets an
        additional 'learned' span.
        """
        return apply_text_udf(self._scan, _SPANS_SCHEMA, text)

    def _scan(self, texts: pa.Array) -> list[list[tuple]]:
        findings = list(_iter_findings(texts))
        spans = [[] for _ in range(len(texts))]
        probs = [None] * len(findings)
        if self.network:
            logits = self.network.logits([fields for _, _, fields in findings])
            probs = sigmoid(self.slope * logits + self.intercept).tolist()
        for (row, (start, kind, end, secret_start, is_secret), _), prob in zip(
            findings, probs
        ):
            if is_secret or prob is not None and prob >= self.threshold:
                spans[row].append((KINDS[kind], start, end, secret_start, prob))
        return spans

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scanner to ``path``, overwriting any existing one."""
        calibration = np.array([self.slope, self.intercept, self.threshold])
        weights = vars(self.network) if self.network else {}
        write_arrays(spark, {"calibration": calibration, **weights}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretScanner":
        """Load a saved scanner from ``path``."""
        arrays = read_arrays(spark, path)
        calibration = arrays.pop("calibration").tolist()
        return cls(CharNetwork(**arrays) if arrays else None, *calibration)


def redact_secrets(
    text: Column | str, spans: Column | str, mask: str = "[SECRET]"
) -> Column:
    """Replace the secrets in ``spans`` with ``mask``, merging overlaps. Null text becomes empty."""

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> list[str]:
        results = []
        for row_text, row_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            segments, cursor = [], 0
            for start, end in sorted(
                (s["secret_start"], s["end"]) for s in row_spans or ()
            ):
                if start >= cursor:
                    segments += [row_text[cursor:start], mask]
                cursor = max(cursor, end)
            results.append("".join([*segments, row_text[cursor:]]))
        return results

    return apply_text_udf(redact_batch, "string", text, spans)
