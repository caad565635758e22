"""Write web pages to ``.warc.zst`` archives and read archives into a DataFrame.

Executors stream files directly through Arrow file systems: local or mounted directories, HDFS, S3
and GCS. Each task attempt writes to unique file names, and a Parquet manifest committed by Spark
lists the valid files, so partial archives left by a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    sha2,
    substring,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from holdfast.llm.corpus import fill_null_id, restore_null_id
from holdfast.llm.tasks import BATCH_BYTES, Columns, map_partitions
from holdfast.llm.warc_format import (
    ArchiveWriter,
    Record,
    WarcError,
    read_records,
    sha1_digest,
)
from holdfast.operators.joins import Lookup
from holdfast.sources.folders import child, exists, qualify_path
from holdfast.sources.tables import write_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_MANIFEST_SCHEMA = "archive string, n_records bigint, n_bytes bigint"
_RECORDS_SCHEMA = (
    "archive string, offset bigint, length bigint, headers map<string, string>, "
    "http_headers string, payload binary, error string"
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive writer configuration.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The compression dictionary is trained
    on the first ``sample_bytes`` of up to ``sample_pages`` pages; sampling only affects file size.
    """

    min_revisit_bytes: int = 0
    archive_bytes: int = 256 * 2**20
    level: int = 3
    dictionary_bytes: int = 112_640
    sample_pages: int = 1000
    sample_bytes: int = 8192


def _train_dictionary(pages: DataFrame, archiving: ArchiveConfig) -> bytes | None:
    """Train a Zstandard dictionary, or return None if the payloads are too few or too small."""
    id_hash = xxhash64("id")
    stride = max(pages.count() // archiving.sample_pages, 1)
    sample_df = pages.filter(pmod(id_hash, lit(stride)) == 0).select(
        id_hash.alias("draw"),
        substring("payload", 1, archiving.sample_bytes).alias("start"),
    )
    prefixes = [
        row.start
        for row in sample_df.orderBy("draw", "start").take(archiving.sample_pages)
    ]
    try:
        return zstandard.train_dictionary(
            archiving.dictionary_bytes, prefixes, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _with_original_ids(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column holding the largest id for payloads shared by multiple ids."""
    digest = when(length("payload") >= min_bytes, unhex(sha2("payload", 256)))
    hashed_df = pages.withColumn("digest", digest)
    by_digest = hashed_df.filter(length("payload") >= min_bytes).groupBy("digest")
    originals_df = by_digest.agg(
        F.max("id").alias("original"), F.min("id").alias("least")
    )
    duplicates_df = originals_df.filter(col("least") < col("original")).drop("least")
    return Lookup.of(duplicates_df).join(hashed_df, ["digest"], "left")


@dataclass(frozen=True)
class _PageWriter:
    """Writes one partition of pages, rolling over to a new archive at the size limit."""

    folder: str
    dictionary: bytes | None
    date: str
    archiving: ArchiveConfig

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pages = (page for batch in batches for page in zip(*batch.to_pydict().values()))
        for first_page in pages:
            archive_uri = child(self.folder, f"{uuid.uuid4().hex}.warc.zst")
            file_system, path = FileSystem.from_uri(archive_uri)
            file_system.create_dir(path.rpartition("/")[0])
            with file_system.open_output_stream(path, None, BATCH_BYTES) as stream:
                writer = ArchiveWriter(stream, self.dictionary, self.archiving.level)
                for n_records, page in enumerate(chain([first_page], pages), 1):
                    writer.write(*self._record(*page))
                    if (n_bytes := stream.tell()) >= self.archiving.archive_bytes:
                        break
            yield {
                "archive": [archive_uri],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }

    def _record_id(self, page_id: int | None, digest: str) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.date}/{page_id}/{digest}').urn}>"
        )

    def _record(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        original_id: int | None,
    ) -> tuple[dict[str, str], bytes]:
        digest = sha1_digest(payload)
        is_revisit = original_id not in (None, page_id)
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": self._record_id(page_id, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(url or "about:blank", _URI_CHARACTERS),
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if page_id is not None:
            headers["Page-ID"] = str(page_id)
        if is_revisit:
            headers["WARC-Profile"] = _REVISIT_PROFILE
            headers["WARC-Refers-To"] = self._record_id(original_id, digest)
            headers["Refers-To-Page-ID"] = str(original_id)
        http_headers = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n"
        )
        return headers, http_headers.encode() + (b"" if is_revisit else payload)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archiving: ArchiveConfig = ArchiveConfig(),
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    For duplicate payloads, the largest ``page_id`` is written as the response and the rest as
    revisits. A null ``html`` becomes an empty payload, a null ``url`` becomes about:blank, null ids
    sort first, and duplicate rows produce identical records. Only digests are shuffled, unless there
    are too many duplicate digests to broadcast. A rerun overwrites the manifest, so files from
    earlier runs are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    payloads_df = pages.select(
        fill_null_id("page_id").alias("id"),
        make_valid_utf8("url").alias("url"),
        payload,
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archive_dir = qualify_path(pages.sparkSession, child(output_dir, "archives"))
    writer = _PageWriter(
        archive_dir, _train_dictionary(payloads_df, archiving), warc_date, archiving
    )
    records = _with_original_ids(payloads_df, archiving.min_revisit_bytes)
    records = records.select(
        restore_null_id("id").alias("page_id"), "url", "payload", "original"
    )
    return write_table(
        map_partitions(records, writer, _MANIFEST_SCHEMA), child(output_dir, "manifest")
    )


def _read(strict: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def to_columns(records: list[Record]) -> Columns:
        columns = {
            name: [getattr(record, name) for record in records]
            for name in vars(Record(0, 0))
        }
        return {**columns, "archive": [archive_uri] * len(records)}

    for archive_uri in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        file_system, path = FileSystem.from_uri(archive_uri)
        buffer, n_bytes = [], 0
        with file_system.open_input_stream(path, None) as stream:
            for record in read_records(stream):
                if record.error and strict:
                    raise WarcError(
                        f"{archive_uri} at byte {record.offset}: {record.error}"
                    )
                buffer.append(record)
                n_bytes += len(record.payload or b"") + 1024
                if n_bytes >= BATCH_BYTES:
                    yield to_columns(buffer)
                    buffer, n_bytes = [], 0
        yield to_columns(buffer)


def read_archives(
    spark: SparkSession, input_dir: str, strict: bool = True
) -> DataFrame:
    """Read the archives in a directory's manifest, or all archives under it if there is no manifest.

    Returns one row per record with ``archive``, the frame's ``offset`` and ``length``, ``headers``
    keyed by lowercase name, ``http_headers``, ``payload`` and ``error``. A record with an invalid
    frame, header, length or digest fails the job if ``strict``; otherwise only its location and
    ``error`` are populated.
    """
    if exists(spark, child(input_dir, "manifest")):
        archives = (
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(child(input_dir, "manifest"))
            .select("archive")
        )
    else:
        options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": "true"}
        files = spark.read.load(input_dir, "binaryFile", **options)
        archives = files.select(col("_metadata.file_path").alias("archive"))
    partitioned_df = archives.repartitionByRange(max(archives.count(), 1), "archive")
    return map_partitions(partitioned_df, partial(_read, strict), _RECORDS_SCHEMA)


def page_records(records: DataFrame) -> DataFrame:
    """Convert the response and revisit records in ``records`` to page rows.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit,
    ``payload`` is null and ``refers_to`` holds the ``page_id`` of the original response.
    """
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    content_length = regexp_extract("http_headers", r"(?im)^content-length: *(\d+)", 1)
    n_bytes = when(is_revisit, content_length.try_cast("bigint")).otherwise(
        length("payload")
    )
    return records.filter(headers["warc-type"].isin("response", "revisit")).select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        n_bytes.alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
