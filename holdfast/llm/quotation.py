"""Distinguish direct use of a word from a quotation or mention, based on its context window."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import runs
from holdfast.llm.logistic import sigmoid
from holdfast.llm.words import Words, lookup_indices

QUOTATION_MARKS = '"“”„«»「」'

# Words that report or discuss speech, in English, German, Spanish and French.
REPORTING_WORDS = (
    *"called calling describes insult insults quote quoted reported said says slur slurs".split(),
    *"term tweeted word words wrote".split(),
    *"beleidigung nannte sagte schimpfwort schrieb wort zitat zitierte".split(),
    *"cita dijo escribió insulto llamó palabra término".split(),
    *"citation déclaré dit écrit injure insulte mot terme traité".split(),
)
# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = (
    *"you your yours yourself yourselves".split(),
    *"bist dein deine dich dir euch".split(),
    *"eres tú usted ustedes vosotros".split(),
    *"toi tu vous".split(),
)


@dataclass(frozen=True)
class ContextWindow:
    """Models the log odds of a word's direct use as ``base`` plus the weight of each nearby cue.

    Cue words count within ``words`` words on either side. Quotation marks are paired within a line
    and enclose at most ``quote_bytes``; a line that starts with '>' is also treated as quoted.
    """

    words: int = 8
    quote_bytes: int = 400
    base: float = 3.0
    quoted: float = -5.5
    reported: float = -2.5
    addressed: float = 1.5

    def scores(self, words: Words, hits: np.ndarray) -> np.ndarray:
        """Score the words at indices ``hits``, from 0 (plain quotation) to 1 (direct abuse)."""
        return sigmoid(
            self.base
            + self.quoted * self._is_quoted(words, words.starts[hits])
            + self.reported * self._is_near(words, hits, REPORTING_WORDS)
            + self.addressed * self._is_near(words, hits, SECOND_PERSON_WORDS)
        )

    def _is_near(
        self, words: Words, hits: np.ndarray, cues: tuple[str, ...]
    ) -> np.ndarray:
        cue_indices = np.flatnonzero(
            (lookup_indices(words.vocabulary, pa.array(cues)) >= 0)[words.ids]
        )
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1
        window_starts = np.maximum(hits - self.words, words.bounds[text_indices])
        window_ends = np.minimum(hits + self.words + 1, words.bounds[text_indices + 1])
        return np.searchsorted(cue_indices, window_ends) > np.searchsorted(
            cue_indices, window_starts
        )

    def _is_quoted(self, words: Words, positions: np.ndarray) -> np.ndarray:
        line_starts = np.append(0, words.find("\n") + 1)
        hit_line_starts = line_starts[
            np.searchsorted(line_starts, positions, "right") - 1
        ]
        marks = words.find(QUOTATION_MARKS)
        starts, sizes = runs(np.searchsorted(line_starts, marks, "right"))
        closing = np.flatnonzero((np.arange(len(marks)) - np.repeat(starts, sizes)) % 2)
        closing = closing[marks[closing] - marks[closing - 1] <= self.quote_bytes]
        quote_bounds = np.stack([marks[closing - 1], marks[closing]], axis=1).ravel()
        return (np.searchsorted(quote_bounds, positions) % 2 == 1) | (
            words.content[hit_line_starts] == ord(">")
        )
