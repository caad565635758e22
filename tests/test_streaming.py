"""Tests that streams match batch results regardless of micro-batch boundaries and restarts."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.ml.model import ChurnModel
from holdfast.operators.binning import TenureBins
from holdfast.operators.merging import upsert
from holdfast.operators.requests import (
    deduplicate_requests,
    parse_requests,
    filter_rejected_records,
    filter_valid_records,
)
from holdfast.operators.segments import SegmentThresholds
from holdfast.queries import streams
from holdfast.session import run_concurrently
from holdfast.sources.folders import exists
from holdfast.sources.tables import (
    read_customers,
    read_table,
    create_literal_df,
    stream_with_schema,
)
from holdfast.sources.versions import BucketedTable
from holdfast.sources.workspace import staging_scope, stage
from holdfast.streaming import extracts, monitors, requests, sinks
from holdfast.streaming.ledger import SeenIdIndex, compute_key_ranges
from tests.odd_tables import (
    HEADER,
    make_customer_row,
    make_csv_line,
    build_edge_case_tables,
    write_rows,
)
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Stream a table as three randomly split micro-batches, with a crash and a restart.

    The crash occurs after the second batch has written its output, so that batch is replayed.
    """
    original_start = sinks.start

    def start_with_crash(stream, handle_batch, *args):
        def handle_then_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

        return original_start(stream, handle_then_crash, *args)

    def run_with_restart(start_stream, table, group_key=lambda index, row: index):
        rng = random.Random(3)
        batch_by_key = {}
        batches = [[], [], []]
        for index, row in enumerate(build_edge_case_tables()[table]):
            batches[
                batch_by_key.setdefault(group_key(index, row), rng.randrange(3))
            ].append(row)

        def run_stream():
            stream = stream_with_schema(
                spark, str(tmp_path / "in"), table, files_per_batch=1
            )
            return start_stream(stream, output=str(tmp_path / "out")).finish()

        for batch_id in (0, 1):
            write_rows(
                tmp_path / "in" / f"{batch_id}.parquet", table, batches[batch_id]
            )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            for module in (sinks, extracts, monitors, requests):
                patch.setattr(module, "start", start_with_crash)
            run_stream()
        write_rows(tmp_path / "in" / "2.parquet", table, batches[2])
        return run_stream()

    return run_with_restart


@pytest.mark.parametrize(
    ("follow", "table", "statement"),
    [
        (monitors.start_churn_rate_stream, "customer_churn", streams.CHURN_RATES_SQL),
        (
            monitors.start_confusion_stream,
            "holdout_scores",
            streams.CONFUSION_COUNTS_SQL,
        ),
        (
            monitors.start_latest_metrics_stream,
            "logged_metrics",
            streams.LATEST_ENTRIES_SQL,
        ),
        (
            requests.start_traffic_stream,
            "predict_requests",
            streams.REQUEST_TRAFFIC_SQL,
        ),
    ],
    ids=["rates", "confusion", "metrics", "traffic"],
)
def test_streaming_aggregates_count_each_row_exactly_once(
    interrupted, odd_dir, follow, table, statement
):
    assert_matches_sql(interrupted(follow, table), statement, odd_dir)


def test_each_extract_is_appended_exactly_once(interrupted, odd_dir):
    clean_df = interrupted(
        extracts.start_extract_stream, "extract_lines", group_key=lambda _, row: row[0]
    )
    assert_matches_sql(clean_df, streams.CLEAN_LINES_SQL, odd_dir)


def test_feature_stream_emits_each_valid_record_exactly_once(
    spark, interrupted, odd_dir
):
    customers = read_customers(spark, odd_dir)
    fitted_params = {
        "bins": TenureBins.fit(customers),
        "thresholds": SegmentThresholds.fit(customers),
    }
    actual = interrupted(
        partial(requests.start_feature_stream, **fitted_params), "predict_requests"
    )
    assert_matches_sql(actual, streams.REQUEST_FEATURES_SQL, odd_dir)


def test_stream_scores_match_batch_scores(
    spark, interrupted, odd_dir, model_folder, tmp_path
):
    actual = interrupted(
        partial(requests.start_scoring_stream, model_folder=model_folder),
        "predict_requests",
    )
    parsed_df = parse_requests(
        deduplicate_requests(read_table(spark, odd_dir, "predict_requests"))
    )
    batch_scores = ChurnModel.load(spark, model_folder).score(
        filter_valid_records(parsed_df)
    )
    assert_same_rows(actual, batch_scores.select(*actual.columns))
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected")).select(
        *parsed_df.columns
    )
    assert_same_rows(rejected_df, filter_rejected_records(parsed_df))


def test_csv_files_are_ingested_from_landing_folder(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "64")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, lines in {
        "a 1.csv": [make_csv_line(1), make_csv_line(2, age="old")],
        "b.csv": ["", make_csv_line(3)],
    }.items():
        (landing_dir / name).write_text("\r\n".join([HEADER, *lines, ""]))
        clean_df = extracts.start_landing_folder_stream(
            spark, str(landing_dir), str(tmp_path / "out")
        ).finish()
    assert_same_rows(
        clean_df,
        [("a 1.csv", 2, *make_customer_row(1)), ("b.csv", 3, *make_customer_row(3))],
    )
    malformed_df = spark.read.parquet(str(tmp_path / "out" / "malformed"))
    assert_same_rows(malformed_df.select("file_name", "line_no"), [("a 1.csv", 3)])


def test_merge_rewrites_only_affected_buckets_and_expires_old_versions(spark, tmp_path):
    schema = "key int, value int"

    def upsert_rows(table, rows, version):
        table.merge(
            create_literal_df(spark, rows, schema),
            lambda *dfs: upsert(dfs, ["key"]),
            version,
        )

    previous_run_table, table = [
        BucketedTable(spark, str(tmp_path), schema, ["key"], 4, keep=2) for _ in "ab"
    ]
    upsert_rows(previous_run_table, [(0, 0)], 0)
    upsert_rows(table, [(key, 1) for key in range(20)], 1)
    for version in range(2, 8):
        upsert_rows(table, [(0, version)], version)
    bucket_counts = {
        int(v.name[1:]): len(list(v.glob("rows/bucket=*"))) for v in tmp_path.glob("v*")
    }
    assert bucket_counts == {0: 1, 1: 4, 6: 1, 7: 1}
    assert_same_rows(table.read(), [(0, 7), *[(key, 1) for key in range(1, 20)]])


def test_seen_id_index_stays_compacted_and_deduplicates_late_ids(spark, tmp_path):
    seen_ids = SeenIdIndex(spark, str(tmp_path), "id")
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8):
        new_rows = [(-batch_id - 1,), (1000 * batch_id,)]
        batch_df = create_literal_df(
            spark, new_rows + [(1000 * i,) for i in range(batch_id)], "id bigint"
        )
        assert_same_rows(seen_ids.admit(batch_df, batch_id), new_rows)
        assert len(list(tmp_path.iterdir())) <= 1 + batch_id.bit_count()


def test_late_id_does_not_widen_lookup_key_range(spark):
    ids = [-(2**40), *range(10**6, 10**6 + 50)]
    ranges = compute_key_ranges(create_literal_df(spark, zip(ids), "id bigint"), "id")
    assert ranges == [(ids[0], ids[0]), (ids[1], ids[-1])]


def test_staged_data_is_deleted_on_scope_exit(spark):
    unscoped_df = stage(spark.range(3), "lasting")
    with staging_scope():
        (scoped_df,) = run_concurrently(
            spark, [lambda: stage(spark.range(3), "passing")]
        )
        files = scoped_df.inputFiles()
    assert unscoped_df.count() == 3 and not any(exists(spark, file) for file in files)
