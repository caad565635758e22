"""Word-level language identification with support for code-switched text.

A linear-chain CRF labels each word using its affixes, character n-grams and lexicon membership.
Learned transitions propagate labels across short, ambiguous words. Documents have one label each,
so training splices word spans from different documents into code-switched sequences. Prediction
is a column expression and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from holdfast.llm.arrays import (
    Sparse,
    code_points,
    sizes_to_offsets,
    concat_ranges,
    runs,
    splitmix64,
    struct_array,
)
from holdfast.llm.corpus import balanced_sample
from holdfast.llm.crf import ChainCrf
from holdfast.llm.saving import read_arrays, write_arrays
from holdfast.llm.tasks import BATCH_BYTES, Columns, map_texts, apply_text_udf
from holdfast.llm.words import Words, lookup_indices
from holdfast.operators.joins import Lookup

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "lang string, score double, segments array<struct<start bigint, end bigint, lang string>>"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training parameters for language identification.

    Training samples at most ``max_docs`` labelled documents, balanced across languages, and takes
    a span of up to ``words_per_doc`` words from each at a hash-derived offset. Words longer than
    ``max_word_length`` characters are excluded to bound the sample's byte size, but are still used
    in prediction. A language's lexicon is its ``lexicon_words`` most frequent sampled words. Each
    of the ``epochs`` splits and reshuffles the spans into segments averaging ``mean_run`` words.
    """

    max_docs: int = 4000
    words_per_doc: int = 80
    max_word_length: int = 256
    lexicon_words: int = 500
    mean_run: int = 15
    epochs: int = 2
    seed: int = 42


def _has_letter(words: Words) -> np.ndarray:
    return pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(False)[words.ids]


def _word_features(
    vocabulary: pa.Array, lexicon: pa.Array, profiles: np.ndarray
) -> Sparse:
    """Build the sparse word-by-feature matrix, whose columns index the CRF weights.

    Words are padded with spaces, so boundary n-grams represent prefixes and suffixes. Each
    character starts one hashed n-gram of every length. Slots for n-grams that would overrun the
    word are reused for lexicon features: the word's entry and the set of languages that list it.
    """
    padded_words = pc.binary_join_element_wise(" ", vocabulary, " ", "")
    sizes = pc.utf8_length(padded_words).to_numpy()
    chars = code_points(padded_words)
    ends = np.cumsum(sizes)
    padded = np.append(chars, np.zeros(_MAX_NGRAM_LENGTH, np.uint32))
    bias_idx = 2**_NGRAM_HASH_BITS
    columns = np.empty((len(chars), _MAX_NGRAM_LENGTH), np.int32)
    hashes = np.zeros(len(chars), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + padded[offset : offset + len(chars)]
        ) * _HASH_MULTIPLIER
        columns[:, offset] = hashes >> 32 - _NGRAM_HASH_BITS
        for overrun in range(1, offset + 1):
            columns[ends - overrun, offset] = bias_idx
    lexicon_idx = lookup_indices(vocabulary, lexicon) + 1
    columns[ends - 1, 1] = bias_idx + 1 + lexicon_idx
    columns[ends - 1, 2] = (
        bias_idx + 2 + len(lexicon) + np.append(0, profiles + 1)[lexicon_idx]
    )
    n_features = bias_idx + 3 + 2 * len(lexicon)
    return Sparse(
        sizes_to_offsets(sizes) * _MAX_NGRAM_LENGTH,
        columns.ravel(),
        np.ones(0),
        n_features,
    )


def _learn_lexicon(
    words: Words, labels: np.ndarray, n_labels: int, top_k: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each language's most frequent words and an ID for each word's set of languages."""
    in_lexicon = np.zeros((len(words.vocabulary), n_labels), bool)
    for label in range(n_labels):
        counts = np.bincount(words.ids[labels == label], minlength=len(in_lexicon))
        top_ids = np.argsort(-counts, kind="stable")[:top_k]
        in_lexicon[top_ids[counts[top_ids] > 2], label] = True
    word_ids = np.flatnonzero(in_lexicon.any(axis=1))
    return (
        words.vocabulary.take(word_ids),
        np.unique(in_lexicon[word_ids], axis=0, return_inverse=True)[1],
    )


def _build_training_sequences(
    words: Words, config: LanguageTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions of shuffled spans for all epochs, and a sequence-start mask."""
    rng = np.random.default_rng(config.seed)
    # Run more epochs on small samples so that the weights get enough updates.
    epochs = max(config.epochs, min(100_000 // len(words.ids), 1000))
    positions = np.tile(np.arange(len(words.ids)), epochs)
    is_split = rng.random(len(positions)) < 1 / config.mean_run
    starts, sizes = runs(np.cumsum(is_split | np.isin(positions, words.bounds)))
    order = rng.permutation(len(starts))
    is_start = np.zeros(len(positions), bool)
    is_start[sizes_to_offsets(sizes[order])[:-1]] = rng.random(len(order)) < 0.25
    return positions[concat_ranges(starts[order], sizes[order])], is_start


def _sample_word_spans(docs: DataFrame, config: LanguageTrainingConfig) -> pa.Table:
    """Sample up to ``max_docs`` documents and return a word span and ``lang`` for each."""

    def extract_spans(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        within_limit = (
            pc.utf8_length(words.vocabulary).to_numpy() <= config.max_word_length
        )
        is_valid = _has_letter(words) & within_limit[words.ids]
        counts = np.bincount(words.texts[is_valid], minlength=batch.num_rows)
        sizes = np.minimum(counts, config.words_per_doc)
        hashes = splitmix64(batch["draw"].to_numpy().view(np.uint64)).view(np.int64)
        positions = concat_ranges(
            sizes_to_offsets(counts)[:-1] + hashes % (counts - sizes + 1), sizes
        )
        spans = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes),
            words.vocabulary.take(words.ids[is_valid][positions]),
        )
        return {
            "draw": batch["draw"],
            "lang": batch["lang"],
            "text": pc.binary_join(spans, " "),
        }

    labelled_docs = docs.filter(col("lang").isNotNull())
    keyed_docs = labelled_docs.select(xxhash64("doc_id").alias("draw"), "lang", "text")
    sampled_keys = Lookup.of(
        balanced_sample(keyed_docs.drop("text"), "lang", config.max_docs)
    )
    sampled_docs = sampled_keys.join(keyed_docs, ["draw", "lang"], "left_semi")
    schema = "draw bigint, lang string, text string"
    non_empty_spans = map_texts(sampled_docs, extract_spans, schema).filter(
        col("text") != ""
    )
    return (
        non_empty_spans.orderBy("draw", "lang", "text").limit(config.max_docs).toArrow()
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier: its languages, a lexicon with per-word language sets, and a CRF."""

    languages: list[str]
    lexicon: pa.Array
    profiles: np.ndarray
    crf: ChainCrf

    @classmethod
    def fit(
        cls, docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters."""
        sample = _sample_word_spans(docs, config)
        languages = sorted(set(sample["lang"].to_pylist()))
        if not languages:
            return cls(
                [],
                pa.array([], pa.string()),
                np.zeros(0, int),
                ChainCrf(*np.zeros((2, 0, 0))),
            )
        words = Words.of(sample["text"].combine_chunks())
        labels = lookup_indices(sample["lang"].combine_chunks(), pa.array(languages))[
            words.texts
        ]
        lexicon, profiles = _learn_lexicon(
            words, labels, len(languages), config.lexicon_words
        )
        features = _word_features(words.vocabulary, lexicon, profiles)
        positions, is_start = _build_training_sequences(words, config)
        crf = ChainCrf.fit(
            features, words.ids[positions], labels[positions], is_start, len(languages)
        )
        return cls(languages, lexicon, profiles, crf)

    def identify(self, text: Column | str) -> Column:
        """Predict the dominant ``lang``, its ``score`` (expected word fraction) and ``segments``.

        Segments are spans of words with the same predicted language, given as end-exclusive code
        point offsets. Ties go to the first language in sort order. Null text or text without
        letters yields 'und' with score 0 and no segments, as does all text if the model is empty.
        """
        batch_bytes = 4 * BATCH_BYTES // max(len(self.languages), 8)
        return apply_text_udf(
            self._identify, _PREDICTION_SCHEMA, text, batch_bytes=batch_bytes
        )

    def _identify(self, texts: pa.Array) -> pa.Array | list:
        words = Words.of(texts)
        valid_idx = np.flatnonzero(_has_letter(words))
        if not len(valid_idx) or not self.languages:
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        text_idx = words.texts[valid_idx]
        starts, sizes = runs(text_idx)
        features = _word_features(words.vocabulary, self.lexicon, self.profiles)
        marginals = self.crf.marginals(
            features, words.ids[valid_idx], np.diff(text_idx, prepend=-1) > 0
        )

        scores = np.zeros((len(texts), 1 + len(self.languages)))
        scores[text_idx[starts], 1:] = (
            np.add.reduceat(marginals, starts) / sizes[:, None]
        ).round(9)
        label_names = pa.array([UNDETERMINED, *self.languages])
        labels = 1 + marginals.argmax(axis=1)
        seg_starts, sizes = runs(text_idx, labels)
        segments = struct_array(
            start=words.character_offsets(
                words.starts[valid_idx[seg_starts]], text_idx[seg_starts]
            ),
            end=words.character_offsets(
                words.ends[valid_idx[seg_starts + sizes - 1]], text_idx[seg_starts]
            ),
            lang=label_names.take(labels[seg_starts]),
        )
        seg_offsets = sizes_to_offsets(
            np.bincount(text_idx[seg_starts], minlength=len(texts))
        )
        return struct_array(
            lang=label_names.take(scores.argmax(axis=1)),
            score=scores.max(axis=1),
            segments=pa.ListArray.from_arrays(seg_offsets, segments),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        string_fields = {
            "languages": self.languages,
            "lexicon": self.lexicon.to_pylist(),
        }
        arrays = {name: np.array(values, str) for name, values in string_fields.items()}
        write_arrays(
            spark, {**arrays, "profiles": self.profiles, **vars(self.crf)}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model from ``path``."""
        arrays = read_arrays(spark, path)
        lexicon = pa.array(arrays["lexicon"].tolist(), pa.string())
        crf = ChainCrf(arrays["weights"], arrays["transitions"])
        return cls(arrays["languages"].tolist(), lexicon, arrays["profiles"], crf)
