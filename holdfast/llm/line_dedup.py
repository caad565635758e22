"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key that meets the
length and document count thresholds is *repeated*: it is retained only in the document with the
largest id, its ``keeper``.

A ``LineDedupIndex`` identifies keys by a 128-bit digest and stores three tables per version:

- ``references``: the documents that added (+1) or removed (-1) a key in this version.
- ``counts``: the exact document count and keeper of each key changed in this version.
- ``filters``: a cuckoo filter of all repeated keys per shard. A key is inserted when its count
  reaches the threshold and deleted when it drops below, so a filter is rebuilt only on overflow.

Cleaning probes the filters map-side first. Only the few candidate lines are joined with the exact
counts, which eliminate false positives. Source texts are never stored or modified, so deleting
documents restores the lines that were dropped from other documents because of them.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    lit,
    max_by,
    pmod,
    when,
    zeroifnull,
)

from holdfast.llm.arrays import chunks, parent_indices, runs, string_bytes
from holdfast.llm.corpus import join_doc_results, fill_null_id
from holdfast.llm.cuckoo import CuckooFilter
from holdfast.llm.tasks import Columns, map_partitions, map_texts, apply_text_udf
from holdfast.operators.cleaning import union_tables
from holdfast.operators.joins import Lookup
from holdfast.sources.code import ship_package
from holdfast.sources.folders import child
from holdfast.sources.tables import (
    read_json_document,
    create_literal_df,
    write_json_document,
    write_table,
)
from holdfast.sources.versions import VersionedFolder
from holdfast.sources.workspace import stage, new_staging_folder

# Maximum filter bytes to broadcast at once. Remaining shards need additional passes over the keys.
FILTER_BYTES_PER_PASS = 64 * 2**20

_DIGEST_BYTES = 16
_LINE_DOC_SCHEMA = "digest binary, id bigint"
_TABLE_SCHEMAS = {
    "references": f"{_LINE_DOC_SCHEMA}, change int",
    "counts": "digest binary, n_docs bigint, keeper bigint, n_before bigint, age_rank int",
    "filters": "shard int, n_bytes bigint, content binary",
}


@dataclass(frozen=True)
class LineDedupConfig:
    """Keys of at least ``min_length`` code points in ``min_docs`` or more documents are repeated."""

    min_length: int = 40
    min_docs: int = 5
    shards: int = 256

    def digest(self, line: bytes) -> bytes | None:
        """Return the digest of a line's key, or None if the key is shorter than ``min_length``."""
        key = line.strip().lower()
        if len(key) < 4 * self.min_length and len(key.decode()) < self.min_length:
            return None
        return hashlib.sha256(key).digest()[:_DIGEST_BYTES]

    def shard(self) -> Column:
        """Return the shard number for the ``digest`` column."""
        return pmod(F.hash("digest"), lit(self.shards))

    def holders(self, docs: DataFrame) -> DataFrame:
        """Return a (``digest``, ``id``) pair for each distinct key in each row of ``docs``."""
        return map_texts(
            docs.select(fill_null_id().alias("id"), "text"),
            self._holders,
            _LINE_DOC_SCHEMA,
        )

    def _holders(self, batch: pa.RecordBatch) -> Columns:
        keys = [
            set(map(self.digest, lines)) - {None}
            for lines in _split_lines(batch["text"])
        ]
        return {
            "digest": [digest for digests in keys for digest in digests],
            "id": batch["id"].take(parent_indices([len(digests) for digests in keys])),
        }

    def drop(
        self, texts: pa.Array, keys_to_drop: pa.Array
    ) -> list[tuple[str, int, int]]:
        """Drop lines by key, returning (cleaned text, original lines, dropped lines) per text."""
        results = []
        for lines, digests in zip(_split_lines(texts), keys_to_drop.to_pylist()):
            to_drop = set(digests or ())
            kept_lines = (
                [line for line in lines if self.digest(line) not in to_drop]
                if to_drop
                else lines
            )
            results.append(
                (
                    b"\n".join(kept_lines).decode(),
                    len(lines),
                    len(lines) - len(kept_lines),
                )
            )
        return results


def _split_lines(texts: pa.Array) -> Iterator[list[bytes]]:
    return (text.split(b"\n") for text in texts.cast(pa.binary()).to_pylist())


def _to_cuckoo_keys(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    content, _ = string_bytes(pa.chunked_array(digests).combine_chunks())
    return content.reshape(-1, _DIGEST_BYTES)[:, :8].copy().view("<u8").ravel()


def _serialize_filter(shard: int, cuckoo: CuckooFilter | None) -> pa.Table:
    content = cuckoo and cuckoo.to_bytes()
    schema = pa.schema(
        {"shard": pa.int32(), "n_bytes": pa.int64(), "content": pa.binary()}
    )
    return pa.table([[shard], [content and len(content)], [content]], schema=schema)


def _build_filter(repeated: pa.Table) -> pa.Table:
    keys = np.sort(_to_cuckoo_keys(repeated["digest"]))
    return _serialize_filter(repeated["shard"][0].as_py(), CuckooFilter.holding(keys))


def _update_filter(crossings: pa.Table, stored: pa.Table) -> pa.Table:
    """Update a shard's filter with keys that crossed the threshold; content is null on overflow."""
    if crossings.num_rows == 0:
        return stored
    if stored.num_rows == 0:
        return _build_filter(crossings)
    cuckoo = CuckooFilter.from_bytes(stored["content"][0].as_py())
    keys = _to_cuckoo_keys(crossings["digest"])
    is_insert = crossings["rose"].to_numpy()
    cuckoo.delete(keys[~is_insert])
    inserted = cuckoo.insert(np.sort(keys[is_insert]))
    return _serialize_filter(stored["shard"][0].as_py(), cuckoo if inserted else None)


def _probe_filters(
    filters: dict[int, CuckooFilter], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        batch = batch.sort_by("shard")
        shards = batch["shard"].to_numpy()
        keys = _to_cuckoo_keys([batch["digest"]])
        starts, _ = runs(shards)
        groups = zip(shards[starts], np.split(keys, starts[1:]))
        yield batch.filter(
            np.concatenate(
                [filters[shard].contains(shard_keys) for shard, shard_keys in groups]
            )
        )


class LineDedupIndex:
    """Incremental index of a corpus's repeated lines, stored in a folder with a single writer.

    Each change writes only the affected keys, as a new version that becomes visible once it is
    complete. Rows that share a ``doc_id`` are treated as one document. Changes are idempotent,
    so an interrupted job can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: LineDedupConfig = LineDedupConfig(),
    ) -> None:
        self.spark, self.rules = spark, rules
        self._versions = VersionedFolder(spark, folder)
        self._parts: list[int] = []
        if current := self._versions.current():
            manifest = read_json_document(spark, child(current, "manifest"))
            if LineDedupConfig(**manifest["rules"]) != rules:
                raise ValueError(
                    f"The ledger at {folder} was built with {manifest['rules']}"
                )
            self._parts = manifest["parts"]
        ship_package(spark)

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents by ``doc_id``."""
        changes = self.rules.holders(docs).distinct().withColumn("change", lit(1))
        self._commit(
            _net_reference_changes(changes.union(self._withdrawn(docs)))
            if self._parts
            else changes
        )

    def delete(self, docs: DataFrame) -> None:
        """Delete documents from the index. Only ``doc_id`` is required; unknown ids are ignored."""
        self._commit(self._withdrawn(docs))

    def counts(self) -> DataFrame:
        """Return ``digest``, ``n_docs`` and ``keeper`` for every key in at least one document."""
        return self._latest(self._read("counts")).filter(col("n_docs") > 0)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop repeated lines from ``docs``, indexed or not, except in each line's keeper.

        Returns each row as ``doc``, with its cleaned ``text``, original ``n_lines`` and ``n_dropped``.
        A null or empty text counts as one empty line. Dropping every line yields an empty string.
        """
        return self._clean(docs, stage(self.rules.holders(docs), "line-keys"))

    def insert_and_clean(self, docs: DataFrame) -> DataFrame:
        """Run ``insert`` and then ``clean``, reusing the stored keys if the index is new."""
        self.insert(docs)
        if len(self._parts) > 1:
            return self.clean(docs)
        return self._clean(docs, self._read("references").drop("change"))

    def compact(self) -> None:
        """Merge all versions into one, after which the earlier ones are no longer read."""
        counts = self.counts().withColumns(
            {"n_before": col("n_docs"), "age_rank": lit(0)}
        )
        with self._new_version(on_top_of=[]) as version:
            write_table(
                _net_reference_changes(self._read("references")),
                child(version, "references"),
            )
            write_table(counts, child(version, "counts"))
            write_table(self._read("filters"), child(version, "filters"))

    def _read(self, table: str) -> DataFrame:
        parts = self._parts[-1:] if table == "filters" else self._parts
        if not parts:
            return create_literal_df(self.spark, [], _TABLE_SCHEMAS[table])
        folders = [child(self._versions.path(part), table) for part in parts]
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*folders)

    @contextmanager
    def _new_version(self, on_top_of: list[int]) -> Iterator[str]:
        parts = [*on_top_of, self._versions.next_number()]
        with self._versions.publish(parts[-1], needs=on_top_of) as version:
            yield version
            manifest = {"rules": asdict(self.rules), "parts": parts}
            write_json_document(self.spark, manifest, child(version, "manifest"))
        self._parts = parts

    def _latest(self, counts: DataFrame) -> DataFrame:
        merged = _get_latest_counts(counts) if len(self._parts) > 1 else counts
        return merged.select("digest", "n_docs", "keeper")

    def _withdrawn(self, docs: DataFrame) -> DataFrame:
        ids = Lookup.of(docs.select(fill_null_id().alias("id")).distinct())
        active_refs = _net_reference_changes(
            ids.join(self._read("references"), ["id"], "left_semi")
        )
        return active_refs.withColumn("change", lit(-1))

    def _commit(self, changes: DataFrame) -> None:
        with self._new_version(on_top_of=self._parts) as version:
            changes = write_table(changes, child(version, "references"))
            counts = self._recounted(changes).withColumn(
                "age_rank", lit(len(self._parts))
            )
            counts = write_table(counts, child(version, "counts"))
            write_table(self._refiltered(counts), child(version, "filters"))

    def _recounted(self, changes: DataFrame) -> DataFrame:
        """Compute updated counts for the keys in ``changes``."""
        deltas = changes.groupBy("digest").agg(
            F.sum("change").alias("change"),
            F.max(when(col("change") > 0, col("id"))).alias("gainer"),
            F.max(when(col("change") < 0, col("id"))).alias("loser"),
        )
        prev_counts = self._read("counts")
        new_keepers = create_literal_df(self.spark, [], _LINE_DOC_SCHEMA)
        if self._parts:
            lookup = Lookup.of(deltas)
            deltas = lookup.table
            prev_counts = stage(
                self._latest(lookup.prefilter(prev_counts, ["digest"])), "line-counts"
            )
            new_keepers = self._heirs(
                deltas.join(prev_counts, "digest").filter("loser = keeper"), changes
            )
        n_before = zeroifnull("n_docs")
        keeper = when(col("loser") == col("keeper"), col("id"))
        return (
            deltas.join(prev_counts, "digest", "left")
            .join(new_keepers, "digest", "left")
            .select(
                "digest",
                (n_before + col("change")).alias("n_docs"),
                keeper.otherwise(greatest("keeper", "gainer")).alias("keeper"),
                n_before.alias("n_before"),
            )
        )

    def _heirs(self, orphaned_keys: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the largest ``id`` still referencing each key that was removed from its keeper."""
        history = self._read("references").unionByName(changes)
        active_refs = _net_reference_changes(
            Lookup.of(orphaned_keys.select("digest")).join(
                history, ["digest"], "left_semi"
            )
        )
        return active_refs.groupBy("digest").agg(F.max("id").alias("id"))

    def _refiltered(self, counts: DataFrame) -> DataFrame:
        """Return all filters updated for the new ``counts``, rebuilding any that overflow."""
        shard = self.rules.shard().alias("shard")
        is_repeated, was_repeated = [
            col(name) >= self.rules.min_docs for name in ("n_docs", "n_before")
        ]
        crossed_keys = counts.filter(is_repeated != was_repeated)
        crossings = crossed_keys.select(
            shard, "digest", is_repeated.alias("rose")
        ).groupBy("shard")
        cogrouped = crossings.cogroup(self._read("filters").groupBy("shard"))
        filters = cogrouped.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        if not self._parts:
            return filters
        filters = stage(filters, "line-filters")
        full_shards = [
            row.shard
            for row in filters.filter("n_bytes IS NULL").select("shard").collect()
        ]
        history = (
            self._read("counts")
            .unionByName(counts)
            .filter(self.rules.shard().isin(full_shards))
        )
        repeated = (
            _get_latest_counts(history).filter(is_repeated).select(shard, "digest")
        )
        rebuilt = repeated.groupBy("shard").applyInArrow(
            _build_filter, _TABLE_SCHEMAS["filters"]
        )
        return filters.filter("n_bytes IS NOT NULL").union(rebuilt)

    def _clean(self, docs: DataFrame, keys: DataFrame) -> DataFrame:
        candidates = self._suspects(keys)
        counts = self._read("counts")
        if len(self._parts) > 1:
            counts = Lookup.of(candidates.select("digest").distinct()).prefilter(
                counts, ["digest"]
            )
        repeated = self._latest(counts).filter(col("n_docs") >= self.rules.min_docs)
        duplicates = (
            Lookup.of(repeated)
            .join(candidates, ["digest"])
            .filter(col("id") != col("keeper"))
        )
        joined = join_doc_results(
            docs,
            duplicates.groupBy("id").agg(collect_set("digest").alias("lost")),
            ["id"],
        )
        result_schema = "text string, n_lines bigint, n_dropped bigint"
        cleaned = apply_text_udf(self.rules.drop, result_schema, "doc.text", "lost")
        return joined.select("doc", cleaned.alias("cleaned")).select("doc", "cleaned.*")

    def _suspects(self, keys: DataFrame) -> DataFrame:
        """Return the ``keys`` that match their shard's filter, including false positives."""
        stored = self._read("filters")
        sizes = sorted(stored.select("shard", "n_bytes").collect())
        passes = list(chunks([row.n_bytes for row in sizes], FILTER_BYTES_PER_PASS))
        keys = keys.withColumn("shard", self.rules.shard())
        if len(passes) > 1:
            keys = stage(keys.sortWithinPartitions("shard"), "line-keys-by-shard")
        candidate_dfs = [create_literal_df(self.spark, [], _LINE_DOC_SCHEMA)]
        for shard_slice in passes:
            in_pass = col("shard").isin([row.shard for row in sizes[shard_slice]])
            rows = stored.filter(in_pass).collect()
            probe = partial(
                _probe_filters,
                {r.shard: CuckooFilter.from_bytes(r.content) for r in rows},
            )
            candidate_dfs.append(
                stage(
                    map_partitions(keys.filter(in_pass), probe, _LINE_DOC_SCHEMA),
                    "line-hits",
                )
            )
        return union_tables(candidate_dfs)


def _net_reference_changes(references: DataFrame) -> DataFrame:
    """Sum reference changes per key and document, dropping those that net to zero."""
    net = references.groupBy("digest", "id").agg(
        F.sum("change").cast("int").alias("change")
    )
    return net.filter(col("change") != 0)


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    latest_cols = [
        max_by(name, "age_rank").alias(name) for name in ("n_docs", "keeper")
    ]
    return counts.groupBy("digest").agg(*latest_cols)


def drop_repeated_lines(
    docs: DataFrame, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines in ``docs`` using a new index of them; see ``LineDedupIndex.clean``."""
    index = LineDedupIndex(
        docs.sparkSession, new_staging_folder(docs.sparkSession, "line-ledger"), rules
    )
    return index.insert_and_clean(docs)
