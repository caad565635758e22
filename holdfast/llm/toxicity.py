"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

Words and stems (word prefixes) get a severity from 0 to 1, learned from labelled documents.
Levenshtein automata match misspellings of the words. A context window then weights each hit by
whether it is abusive or quoted, and a small logistic model maps a text's features to a score.

Word counts use all labelled documents. Only the logistic model is fitted on a bounded sample.
Scoring is a column expression and requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    expr,
    least,
    left,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from holdfast.llm.arrays import Sparse, runs, struct_array
from holdfast.llm.corpus import balanced_sample
from holdfast.llm.lexicon import MAX_EDITS, MAX_TERM_LENGTH, TermTrie
from holdfast.llm.logistic import fit_logistic, sigmoid
from holdfast.llm.quotation import ContextWindow
from holdfast.llm.tasks import Columns, map_texts, apply_text_udf
from holdfast.llm.words import Words, lookup_indices
from holdfast.operators.joins import Lookup
from holdfast.sources.tables import read_json_document, write_json_document
from holdfast.sources.workspace import stage

THRESHOLD = 0.3

_STEM_LENGTHS = range(3, 9)
# Prior for misspellings: the severity multiplier per edit, and its weight in pseudo-documents.
_SEVERITY_PER_EDIT = 0.85
_PRIOR_DOCS = 2
# Maximum number of word occurrences credited to a stem per toxic text during training.
_USES_PER_TEXT = 3
_N_FEATURES = 4


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters.

    ``expected_terms`` is a prior on the number of abusive words, which keeps spurious correlations
    out of the lexicon. Each lexicon list keeps the ``max_terms`` entries with the highest support,
    and the logistic model is fitted on at most ``max_rows`` labelled documents.
    """

    expected_terms: int = 100
    min_severity: float = 0.3
    max_terms: int = 20_000
    max_rows: int = 50_000
    context: ContextWindow = ContextWindow()


@dataclass(frozen=True)
class Lexicon:
    """Severities of ``terms`` (by edit distance) and ``stems``, plus the ``innocent`` allowlist."""

    terms: Mapping[str, list[float]]
    stems: Mapping[str, float] = field(default_factory=dict)
    innocent: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, severities: Mapping[str, float]) -> "Lexicon":
        """Build a lexicon from lowercase words, with severity decaying by edit distance."""
        decay = _SEVERITY_PER_EDIT ** np.arange(MAX_EDITS + 1)
        return cls(
            {term: (severity * decay).tolist() for term, severity in severities.items()}
        )

    @cached_property
    def trie(self) -> TermTrie:
        """A trie of the terms, indexed in the same order as ``terms``."""
        return TermTrie(list(self.terms))

    def severities(self, words: pa.Array) -> np.ndarray:
        """Return each word's highest matching term or stem severity, or 0 if it is allowlisted."""
        scores = np.zeros(len(words))
        matches = self.trie.match(words)
        term_severities = np.array(list(self.terms.values())).reshape(-1, MAX_EDITS + 1)
        np.maximum.at(
            scores, matches.word, term_severities[matches.term, matches.edits]
        )
        stems = pa.array(self.stems, pa.string())
        lengths = pc.utf8_length(words).to_numpy()
        stem_severities = np.array([*self.stems.values(), 0.0])
        for length in set(map(len, self.stems)):
            stem_idx = lookup_indices(pc.utf8_slice_codeunits(words, 0, length), stems)
            scores = np.maximum(scores, stem_severities[stem_idx] * (lengths > length))
        return scores * (
            lookup_indices(words, pa.array(self.innocent, pa.string())) < 0
        )


def _extract_features(
    lexicon: Lexicon, context: ContextWindow, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's features and its abusive and quoted hit counts.

    All hits are counted, including repeats. The features are the total squared hit score and its
    density, both log-scaled, and the two highest hit scores.
    """
    words = Words.of(texts)
    severities = lexicon.severities(words.vocabulary)
    hits = np.flatnonzero((severities > 0)[words.ids])
    text_idx, word_ids = (
        np.searchsorted(words.bounds, hits, "right") - 1,
        words.ids[hits],
    )
    weights = context.scores(words, hits)
    n_hits, n_abusive = [
        np.bincount(t, minlength=len(texts))
        for t in (text_idx, text_idx[weights >= 0.5])
    ]

    hit_scores = severities[word_ids] * weights
    order = np.lexsort([-hit_scores, text_idx])
    text_idx, hit_scores = text_idx[order], hit_scores[order]
    starts, sizes = runs(text_idx)
    features = np.zeros((len(texts), _N_FEATURES))
    total = np.bincount(text_idx, hit_scores**2, len(texts))
    features[:, 0] = np.log1p(total)
    features[:, 1] = np.log1p(200 * total / (words.counts + 100))
    features[text_idx[starts], 2] = hit_scores[starts]
    features[text_idx[starts[sizes > 1]], 3] = hit_scores[starts[sizes > 1] + 1]
    return features, n_abusive, n_hits - n_abusive


def _extract_word_occurrences(batch: pa.RecordBatch) -> Columns:
    """Return each word's first occurrence per toxic text and its clean document frequency."""
    words = Words.of(batch["text"])
    toxic = batch["toxic"].to_numpy(False)
    text_idx = words.texts
    vocab_size = len(words.vocabulary)
    in_toxic = toxic[text_idx]
    n_clean = Sparse.counting(
        words.ids[~in_toxic], text_idx[~in_toxic], vocab_size, len(toxic)
    ).sizes
    pos = np.flatnonzero(in_toxic)
    pos = pos[
        np.unique(text_idx[pos] * vocab_size + words.ids[pos], return_index=True)[1]
    ]
    prev_pos = np.maximum(pos - 1, words.bounds[text_idx[pos]])
    next_pos = np.minimum(pos + 1, words.bounds[text_idx[pos] + 1] - 1)
    clean_ids = np.flatnonzero(n_clean)
    null_context = pa.nulls(len(clean_ids), pa.string())
    return {
        "word": words.vocabulary.take(np.append(words.ids[pos], clean_ids)),
        "before": pa.concat_arrays(
            [words.vocabulary.take(words.ids[prev_pos]), null_context]
        ),
        "after": pa.concat_arrays(
            [words.vocabulary.take(words.ids[next_pos]), null_context]
        ),
        "clean": np.append(np.zeros(len(pos), int), n_clean[clean_ids]),
        "witness": np.append(
            batch["witness"].to_numpy()[text_idx[pos]], np.zeros(len(clean_ids), int)
        ),
    }


def _word_counts(labelled_docs: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents containing each ``word``.

    Toxic occurrences are deduplicated by their adjacent words. Otherwise duplicates of one toxic
    text would add all its rare words to the lexicon. Each toxic document also sets one bit in
    ``witnesses``, a 64-bit sketch that approximates the distinct document count.
    """
    schema = "word string, before string, after string, clean bigint, witness bigint"
    docs = labelled_docs.withColumn(
        "witness", expr("shiftleft(1L, pmod(hash(text), 64))")
    )
    occurrences = map_texts(docs, _extract_word_occurrences, schema).filter(
        F.length("word") <= MAX_TERM_LENGTH
    )
    context_hash = when(col("clean") == 0, F.hash("before", "after"))
    counts = [
        count_distinct(context_hash).alias("toxic"),
        F.sum("clean").alias("clean"),
    ]
    doc_sketch = bit_or("witness").alias("witnesses")
    return stage(occurrences.groupBy("word").agg(*counts, doc_sketch), "word-counts")


def _stem_counts(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by stem, where a stem is a proper prefix of a word.

    Each stem's largest toxic count is excluded, since a single word does not generalize to others.
    The remaining counts are scaled down if they come from only a few toxic documents.
    """
    stems = [when(F.length("word") > n, left("word", lit(n))) for n in _STEM_LENGTHS]
    stemmed = word_counts.withColumn("word", explode(array(*stems))).dropna(
        subset="word"
    )
    toxic = F.sum("toxic") - F.max("toxic")
    n_bits = bit_count(bit_or("witnesses"))
    support_ratio = when(n_bits < 32, try_divide(_USES_PER_TEXT * (n_bits - 1), toxic))
    scale = least(support_ratio, lit(1.0))
    counts = [(scale * toxic).alias("toxic"), (scale * F.sum("clean")).alias("clean")]
    return stemmed.groupBy("word").agg(*counts)


def _estimate_severities(
    counts: DataFrame, totals: Mapping, config: ToxicityTrainingConfig
) -> dict[str, float]:
    """Return severities for the entries of ``counts`` significantly associated with toxicity.

    Severity is the posterior probability that an entry's toxic rate differs from the base rate of
    all words, times that rate rescaled so that the base rate is 0 and always toxic is 1.
    """
    toxic, clean = col("toxic"), col("clean")
    base_rate = (totals["toxic"] + 1) / (totals["toxic"] + totals["clean"] + 2)
    toxic_rate = (toxic + 1.6) / (toxic + clean + 2)
    log_ratio = toxic * log(toxic_rate / base_rate) + clean * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    log_odds = log_ratio + float(
        np.log(min(config.expected_terms / totals["words"], 0.01))
    )
    severity = (toxic_rate - base_rate) / (1 - base_rate) / (1 + exp(-log_odds))
    selected = counts.filter(severity >= config.min_severity).orderBy(
        desc("toxic"), "word"
    )
    return dict(selected.select("word", severity).take(config.max_terms))


def _learn_lexicon(
    labelled_docs: DataFrame,
    known_terms: Mapping[str, float],
    config: ToxicityTrainingConfig,
) -> Lexicon:
    counts = _word_counts(labelled_docs)
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("toxic", "clean")]
    totals = counts.agg(*sums, (count("*") + 1).alias("words")).first()
    terms, stems = [
        _estimate_severities(df, totals, config)
        for df in (counts, _stem_counts(counts))
    ]
    draft = Lexicon(Lexicon.of(terms | dict(known_terms)).terms, stems)
    return _refine_lexicon(draft, counts, config)


def _find_matched_words(draft: Lexicon, batch: pa.RecordBatch) -> Columns:
    """Return a row per fuzzy term match and per stem-matched word, excluding exact terms."""
    matches = draft.trie.match(batch["text"])
    is_term = np.zeros(batch.num_rows, bool)
    is_term[matches.word[matches.edits == 0]] = True
    stem_matches = np.flatnonzero(Lexicon({}, draft.stems).severities(batch["text"]))
    rows = np.append(matches.word, stem_matches)
    term, edits = [
        np.append(column, np.full(len(stem_matches), -1)) for column in matches[1:]
    ]
    is_inexact = ~is_term[rows]
    counts = {
        name: batch[name].take(rows[is_inexact]) for name in ("text", "toxic", "clean")
    }
    return {**counts, "term": term[is_inexact], "edits": edits[is_inexact]}


def _refine_lexicon(
    draft: Lexicon, counts: DataFrame, config: ToxicityTrainingConfig
) -> Lexicon:
    """Allowlist the false positives of ``draft`` and re-estimate fuzzy severities from the rest.

    This disables fuzzy matching only for terms with many similarly spelled words in the vocabulary.
    """
    schema = "text string, toxic bigint, clean bigint, term int, edits int"
    words = counts.withColumnRenamed("word", "text")
    matched = stage(
        map_texts(words, partial(_find_matched_words, draft), schema), "caught-words"
    )
    toxic, clean = col("toxic"), col("clean")
    is_benign = (toxic + 1) / (toxic + clean + 1) < config.min_severity
    allowlist = matched.filter(is_benign).select("text", "clean").distinct()
    allowlist = allowlist.orderBy(desc("clean"), "text").take(config.max_terms)
    misspellings = matched.filter(~is_benign & (col("edits") > 0)).groupBy(
        "term", "edits"
    )
    term_severities = [list(severities) for severities in draft.terms.values()]
    for term, edits, n_toxic, n_clean in misspellings.agg(
        F.sum(toxic), F.sum(clean)
    ).collect():
        prior = term_severities[term][edits]
        estimate = min(
            (n_toxic + _PRIOR_DOCS * prior) / (n_toxic + n_clean + _PRIOR_DOCS), prior
        )
        term_severities[term][edits] = (
            estimate if estimate >= config.min_severity else 0.0
        )
    return Lexicon(
        dict(zip(draft.terms, term_severities)),
        draft.stems,
        [row.text for row in allowlist],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over features from a lexicon and a context window."""

    lexicon: Lexicon
    context: ContextWindow
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        known_terms: Mapping[str, float] | None = None,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        ``known_terms`` adds lowercase words and their severities. Null labels are ignored, and
        conflicting labels resolve to 1. With no toxic examples, every text scores near 0.
        """
        doc_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
        doc_labels = Lookup.of(doc_labels.agg((F.max("toxic") == 1).alias("toxic")))
        labelled_docs = doc_labels.join(docs.select("doc_id", "text"), ["doc_id"])
        lexicon = _learn_lexicon(labelled_docs, known_terms or {}, config)

        def featurize(texts: pa.Array) -> list:
            return _extract_features(lexicon, config.context, texts)[0].tolist()

        class_sizes = dict(doc_labels.table.groupBy("toxic").count().collect())
        sampled_labels = Lookup.of(
            balanced_sample(doc_labels.table, "toxic", config.max_rows)
        )
        examples = sampled_labels.join(docs.select("doc_id", "text"), ["doc_id"])
        examples = examples.select(
            "doc_id", "toxic", apply_text_udf(featurize, "array<double>", "text")
        )
        rows = examples.orderBy(1, 3).take(config.max_rows)
        return cls(lexicon, config.context, *_fit_weights(rows, class_sizes))

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1) and the ``n_abusive`` and ``n_quoted`` hit counts.

        Null or empty text gets the same score as any text with no hits.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features, n_abusive, n_quoted = _extract_features(
                self.lexicon, self.context, texts
            )
            score = sigmoid((features * self.weights).sum(axis=1) + self.intercept)
            return struct_array(score=score, n_abusive=n_abusive, n_quoted=n_quoted)

        return apply_text_udf(
            score_batch, "score double, n_abusive bigint, n_quoted bigint", text
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``."""
        return docs.filter(self.assess("text")["score"] < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON, overwriting any existing model."""
        write_json_document(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Read a saved model."""
        saved = read_json_document(spark, path)
        lexicon = Lexicon(**saved["lexicon"])
        context = ContextWindow(**saved["context"])
        return cls(lexicon, context, saved["weights"], saved["intercept"])


def _fit_weights(
    rows: list, class_sizes: Mapping[bool, int]
) -> tuple[list[float], float]:
    """Fit on a balanced sample, reweighted to the original class distribution.

    A synthetic clean example with all-zero features keeps the fit defined for any number of rows.
    """
    labels = np.array([row.toxic for row in rows], int)
    features = np.array([row[-1] for row in rows]).reshape(-1, _N_FEATURES)
    counts = np.array([class_sizes.get(label, 0) for label in (False, True)], float)
    sample_weights = (len(rows) * counts / max(counts.sum(), 1))[labels] / np.bincount(
        labels
    )[labels]
    padded = (
        np.vstack([features, np.zeros(_N_FEATURES)]),
        np.append(labels, 0),
        np.append(sample_weights, 1),
    )
    weights, intercept = fit_logistic(*padded, penalty=1.0)
    return weights.tolist(), intercept
