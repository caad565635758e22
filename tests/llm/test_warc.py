"""Tests for WARC archive round trips and validation of deliberately corrupted records."""

import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from holdfast.llm.warc import ArchiveConfig, page_records, read_archives, write_archives
from holdfast.llm.warc_format import read_records, sha1_digest
from holdfast.sources.tables import create_literal_df
from tests.llm.texts import generate_text
from tests.support import assert_same_rows

VALID_RECORD = (
    "WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:example:1>\r\n"
    "WARC-Date: 2025-01-01T00:00:00Z\r\nWARC-Target-URI:\r\n http://example.org/\r\n"
    f"WARC-Payload-Digest: {sha1_digest(b'hello')}\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
).encode()
compress_frame = zstandard.ZstdCompressor(write_checksum=True).compress


def read_payloads_or_errors(archive, **limits):
    return [
        record.error or record.payload
        for record in read_records(io.BytesIO(archive), **limits)
    ]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            compress_frame(VALID_RECORD.replace(b"WARC/1.0", b"WARC/9")),
            "no WARC header",
        ),
        (compress_frame(VALID_RECORD.replace(b"WARC-Date", b"Date")), "no warc-date"),
        (
            compress_frame(VALID_RECORD.replace(b"resource", b"revisit")),
            "no warc-profile",
        ),
        (
            compress_frame(VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type")),
            "malformed header",
        ),
        (
            compress_frame(VALID_RECORD.replace(b"Length: 5", b"Length: 4")),
            "wrong content-length",
        ),
        (compress_frame(VALID_RECORD[:-4]), "wrong content-length"),
        (compress_frame(VALID_RECORD + VALID_RECORD), "wrong content-length"),
        (
            compress_frame(VALID_RECORD.replace(b"hello", b"jello")),
            "wrong payload digest",
        ),
        (compress_frame(VALID_RECORD)[:-1] + b"?", "checksum"),
        (b"no frame at all", "frame"),
    ],
    ids=range(10),
)
def test_reader_reports_corrupt_record_and_continues(damaged, error):
    before, actual_error, after = read_payloads_or_errors(
        compress_frame(VALID_RECORD) + damaged + compress_frame(VALID_RECORD)
    )
    assert before == after == b"hello" and error in actual_error


def test_reports_truncated_and_oversized_frames():
    assert read_payloads_or_errors(b"") == []
    assert read_payloads_or_errors(
        compress_frame(VALID_RECORD) + compress_frame(VALID_RECORD)[:-9]
    ) == [b"hello", "truncated frame"]
    assert read_payloads_or_errors(
        compress_frame(VALID_RECORD), max_record_bytes=10
    ) == ["record too large"]


@pytest.mark.parametrize("pack", [bytes, compress_frame], ids=["plain", "compressed"])
def test_reads_dictionary_from_leading_skippable_frame(pack):
    dictionary = zstandard.train_dictionary(
        2000, [VALID_RECORD + generate_text(n).encode() for n in range(50)]
    )
    record = zstandard.ZstdCompressor(dict_data=dictionary).compress(VALID_RECORD)
    dict_payload = pack(dictionary.as_bytes())
    dict_header = struct.pack("<II", 0x184D2A5D, len(dict_payload))
    skippable_frame = struct.pack("<III", 0x184D2A50, 4, 0)
    assert (
        read_payloads_or_errors(
            dict_header + dict_payload + record + skippable_frame + record
        )
        == [b"hello"] * 2
    )
    assert "ictionary" in read_payloads_or_errors(record)[0]


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_pages_round_trip(spark, tmp_path, min_bytes):
    pages = [
        (n, f"http://example.org/{n}", f"<p>{generate_text(n % 40)}</p>")
        for n in range(60)
    ]
    pages += [
        (70, None, None),
        (71, "a\r\nb é", ""),
        (None, "", ""),
        (72, "x", VALID_RECORD.decode()),
    ]
    pages += [(73, "x", "é" + generate_text(1, 300_000))] * 2
    pages_df = create_literal_df(
        spark, pages, "page_id bigint, url string, html string"
    ).repartition(2)
    output_dir = str(tmp_path / "with space")
    for df in (
        pages_df.limit(1),
        pages_df.selectExpr("*", "1 AS id", "2 AS digest", "3 AS payload"),
    ):
        manifest_df = write_archives(
            df, output_dir, archiving=ArchiveConfig(min_bytes, archive_bytes=9000)
        )

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        latest_id = max(
            n or 0 for n, _, other_html in pages if (other_html or "") == (html or "")
        )
        is_revisit = latest_id != page_id and len(payload) >= min_bytes
        record_fields = (
            ("revisit", latest_id, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), sha1_digest(payload)[5:], *record_fields

    result_df = page_records(read_archives(spark, output_dir)).drop("url")
    assert_same_rows(
        result_df, [make_expected_row(page_id, html) for page_id, _, html in pages]
    )
    assert manifest_df.count() > 2


def test_reads_external_archives_in_strict_and_lenient_modes(spark, tmp_path):
    (tmp_path / "a b.warc.zst").write_bytes(
        compress_frame(VALID_RECORD) + compress_frame(VALID_RECORD[:-1])
    )
    result_df = read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "payload", "error"
    )
    assert_same_rows(
        result_df,
        [
            (0, b"hello", None),
            (len(compress_frame(VALID_RECORD)), None, "wrong content-length"),
        ],
    )
    with pytest.raises(PythonException, match="wrong content-length"):
        read_archives(spark, str(tmp_path)).collect()
