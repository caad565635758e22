"""Read and write Zstandard-compressed WARC 1.1 records, following the IIPC specifications.

An archive may start with a skippable frame containing an optionally compressed dictionary.
Each record is a separate frame, so it can be read independently given its offset and the dictionary.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

MAX_RECORD_BYTES = 2**30

_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**20
# Decode in small chunks so a decompression bomb cannot overshoot the size limit by much.
_DECODE_BYTES = 2**12


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


def sha1_digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest with the ``sha1:`` prefix used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_headers(lines: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding continuation lines."""
    unfolded = (
        lines.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = [line.partition(":") for line in unfolded.split("\r\n") if line]
    if not all(name and colon for name, colon, _ in pairs):
        raise WarcError("malformed header line")
    return {name.lower(): value.strip() for name, _, value in pairs}


def _check_digest(expected: str | None, content: bytes, name: str) -> None:
    algorithm, _, value = (expected or "").partition(":")
    if algorithm.lower() in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm.lower(), content).digest()
        encodings = digest.hex().upper(), base64.b32encode(digest).decode().rstrip("=")
        if value.upper().rstrip("=") not in encodings:
            raise WarcError(f"wrong {name} digest")


@dataclass(frozen=True)
class Record:
    """A parsed record, with its frame location and either its content or an ``error``.

    ``payload`` is the content block without the HTTP headers, which are stored in ``http_headers``.
    """

    offset: int
    length: int
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: str | None = None
    payload: bytes | None = None
    error: str | None = None

    @classmethod
    def parse(cls, offset: int, length: int, content: bytes) -> "Record":
        """Parse a decompressed frame, validating that it contains exactly one record."""
        raw_headers, blank_line, body = content.partition(_BLANK_LINE)
        version, _, lines = raw_headers.partition(b"\r\n")
        if version not in _VERSIONS or not blank_line:
            raise WarcError("no WARC header")
        headers = _parse_headers(lines)
        for name in (
            *_REQUIRED_HEADERS,
            *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
        ):
            if not headers.get(name):
                raise WarcError(f"no {name}")
        block = body.removesuffix(_BLANK_LINE)
        if block is body or headers["content-length"].lstrip("0") != str(
            len(block)
        ).lstrip("0"):
            raise WarcError("wrong content-length")
        _check_digest(headers.get("warc-block-digest"), block, "block")
        http_headers, payload = None, block
        if headers.get("content-type", "").startswith("application/http"):
            raw_http_headers, _, payload = block.partition(_BLANK_LINE)
            http_headers = raw_http_headers.decode("latin-1")
        is_partial = {"warc-truncated", "warc-segment-number"} & headers.keys()
        if headers["warc-type"] != "revisit" and not is_partial:
            _check_digest(headers.get("warc-payload-digest"), payload, "payload")
        return cls(offset, length, headers, http_headers, payload)


class ArchiveWriter:
    """Writes an optional dictionary frame followed by one frame per record."""

    def __init__(
        self, stream: BinaryIO, dictionary: bytes | None, level: int = 3
    ) -> None:
        self._stream = stream
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True
        )
        if dictionary:
            compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
                dictionary
            )
            stream.write(
                struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed
            )

    def write(self, headers: Mapping[str, str], block: bytes) -> None:
        """Append a record, adding Content-Length. Header values must not contain line breaks."""
        lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
        header_text = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
        self._stream.write(
            self._compressor.compress(header_text.encode() + block + _BLANK_LINE)
        )


class _PeekableStream:
    """A buffered stream that supports lookahead and tracks its ``offset``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._buffer = bytearray()
        self.offset = 0

    def peek(self, size: int, start: int = 0) -> bytearray:
        while len(self._buffer) < start + size and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            self._buffer += chunk
        return self._buffer[start : start + size]

    def skip(self, size: int) -> None:
        del self._buffer[:size]
        self.offset += size

    def skip_to_next_frame(self) -> None:
        self.skip(1)
        while (lookahead := self.peek(_READ_BYTES)) and _FRAME_MAGIC not in lookahead:
            self.skip(max(len(lookahead) - len(_FRAME_MAGIC) + 1, 1))
        self.skip(max(lookahead.find(_FRAME_MAGIC), 0))


def _read_frame(
    source: _PeekableStream, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress one frame, advancing the stream only if the frame is complete."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    bytes_read = 0
    while not decoder.eof:
        chunk = source.peek(_DECODE_BYTES, bytes_read)
        if not chunk:
            raise WarcError("truncated frame")
        content += decoder.decompress(chunk)
        bytes_read += len(chunk)
        if len(content) > max_bytes:
            raise WarcError("record too large")
    source.skip(bytes_read - len(decoder.unused_data))
    return bytes(content)


def _read_skippable_frame(source: _PeekableStream, max_bytes: int) -> bytes:
    size = int.from_bytes(source.peek(4, 4), "little")
    if size > max_bytes or len(frame := source.peek(8 + size)) < 8 + size:
        raise WarcError("truncated skippable frame")
    source.skip(len(frame))
    return bytes(frame[8:])


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().stream_reader(dictionary).read(2**25)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Stream the records of an archive, using constant memory apart from the current record.

    A corrupt byte range yields a record with ``error`` set, and reading resumes at the next frame.
    """
    source = _PeekableStream(stream)
    decompressor = zstandard.ZstdDecompressor()
    while magic_bytes := source.peek(4):
        offset = source.offset
        magic = int.from_bytes(magic_bytes, "little")
        try:
            if magic in _SKIPPABLE_MAGICS:
                content = _read_skippable_frame(source, max_record_bytes)
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content)
            else:
                content = _read_frame(source, decompressor, max_record_bytes)
                yield Record.parse(offset, source.offset - offset, content)
        except (WarcError, zstandard.ZstdError) as error:
            if source.offset == offset:
                source.skip_to_next_frame()
            yield Record(offset, source.offset - offset, error=str(error))
