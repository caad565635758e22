"""Parsing of CSV lines whose field count is not known in advance."""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Field values that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

# For each supported encoding, a regex matching characters that a valid line cannot contain.
_INVALID_CHAR_PATTERNS = {
    "ascii": r"[^\x00-\x7F]",
    "iso8859-1": r"[^\x00-\xFF]",
    "utf-8": r"�",
}
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


@dataclass(frozen=True)
class CsvFormat:
    """The delimiter and encoding (ASCII, Latin-1 or UTF-8) of a set of extracts."""

    delimiter: str = ","
    encoding: str = "ascii"

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(f"{self.delimiter!r} cannot separate fields")
        if self.codec not in _INVALID_CHAR_PATTERNS:
            raise ValueError(
                f"encoding must be one of {sorted(_INVALID_CHAR_PATTERNS)}"
            )

    @property
    def codec(self) -> str:
        """The canonical name of the encoding."""
        return codecs.lookup(self.encoding).name

    def decode(self, raw: Column) -> Column:
        """Decode bytes to text. Invalid bytes do not raise; ``is_readable`` detects them later."""
        if self.codec == "utf-8":
            return make_valid_utf8(raw.cast("string"))
        return F.decode(raw.cast("binary"), "ISO-8859-1")

    def is_readable(self, line: Column) -> Column:
        """Return whether a line is valid in this encoding and has balanced quotes."""
        quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
        return (quote_count % 2 == 0) & ~line.rlike(_INVALID_CHAR_PATTERNS[self.codec])

    def split(self, line: Column) -> Column:
        """Split a line into an array of unquoted fields."""
        escaped_delimiter = f"\\x{{{ord(self.delimiter):x}}}"
        pattern = f'((?:"{_QUOTED_TEXT_PATTERN}")?+[^{escaped_delimiter}]*+){escaped_delimiter}'
        quoted = regexp_extract_all(concat(line, lit(self.delimiter)), lit(pattern), 1)
        plain = F.split(
            line, self.delimiter if self.delimiter.isalnum() else "\\" + self.delimiter
        )
        return when(line.contains('"'), transform(quoted, _unquote)).otherwise(plain)


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, f'\\A"({_QUOTED_TEXT_PATTERN})"', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def missing_to_null(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*MISSING_MARKERS), text)
