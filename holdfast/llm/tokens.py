"""Tokenization and token counting with a pretrained tokenizer file."""

import base64
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from holdfast.llm.tasks import apply_text_udf

# Pre-tokenization pattern for byte-level BPE, since rank files do not include one.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern keeps a backtracking state per whitespace in a run; a million overflow its stack.
MAX_BLANK_RUN = 2**16
_LONG_BLANK_RUN = re.compile(rf"\s(?<!\s\s)\s{{{MAX_BLANK_RUN},}}")

Encoder = Callable[[str], Sequence[int]]


def _split_blank_runs(text: str) -> list[str]:
    """Split ``text`` losslessly into chunks with no whitespace run over ``MAX_BLANK_RUN``."""
    spans = (match.span() for match in _LONG_BLANK_RUN.finditer(text))
    splits = [
        pos
        for start, end in spans
        for pos in range(start + MAX_BLANK_RUN, end, MAX_BLANK_RUN)
    ]
    return [text[start:end] for start, end in pairwise([0, *splits, len(text)])]


def _rank_file_encoder(content: bytes) -> Encoder:
    import tiktoken

    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        if len(text) <= MAX_BLANK_RUN:
            return encoding.encode_ordinary(text)
        return list(
            chain.from_iterable(map(encoding.encode_ordinary, _split_blank_runs(text)))
        )

    return encode


def _json_encoder(content: bytes) -> Encoder:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _sentencepiece_encoder(content: bytes) -> Encoder:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


# Each format's library is imported lazily, so only the one in use has to be installed.
_ENCODER_FACTORIES = {
    ".tiktoken": _rank_file_encoder,
    ".json": _json_encoder,
    ".model": _sentencepiece_encoder,
}


@lru_cache(maxsize=2)
def _load_encoder(suffix: str, content: bytes) -> Encoder:
    return _ENCODER_FACTORIES[suffix](content)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose file content is serialized to the executors with the job.

    No special tokens are added, and special-token strings are encoded as ordinary text. With a rank
    file, whitespace runs longer than ``MAX_BLANK_RUN`` are encoded in chunks of that length.
    """

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Read a local tiktoken rank file, ``tokenizers`` JSON file or SentencePiece model."""
        file = Path(path)
        if file.suffix not in _ENCODER_FACTORIES:
            raise ValueError(
                f"A tokenizer file must end in one of {', '.join(_ENCODER_FACTORIES)}"
            )
        return cls(file.suffix, file.read_bytes())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        encoder = _load_encoder(self.suffix, self.content)
        return [np.array(encoder(text), np.int32) for text in texts.to_pylist()]

    def ids(self, text: Column | str) -> Column:
        """Return a column of token ids, with an empty array for null text."""
        return apply_text_udf(self.encode, "array<int>", text)

    def count(self, text: Column | str) -> Column:
        """Return a column of token counts, with 0 for null text."""

        def count_tokens(texts: pa.Array) -> list[int]:
            return list(
                map(
                    len,
                    map(_load_encoder(self.suffix, self.content), texts.to_pylist()),
                )
            )

        return apply_text_udf(count_tokens, "bigint", text)
