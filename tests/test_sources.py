"""Tests for file and database sources, versioned tables, the run store and the shared workspace."""

from itertools import product

import pytest
from pyspark.sql.functions import col
from holdfast.operators.cleaning import union_tables
from holdfast.operators.runs import list_runs
from holdfast.schema import SCHEMAS
from holdfast.sources.csv_files import export_csv, read_extract_files
from holdfast.sources.folders import sanitize_name
from holdfast.sources.run_store import RunStore
from holdfast.sources.tables import read_table, create_literal_df
from holdfast.sources.versions import VersionedTable
from holdfast.sources.workspace import new_unique_folder
from tests.odd_tables import HEADER, make_csv_line
from tests.support import assert_same_rows


def create_extract_lines_df(spark, *files):
    return create_literal_df(
        spark, [row for file in files for row in file], SCHEMAS["extract_lines"]
    )


def test_line_numbers_are_correct_across_file_splits(spark, configure, tmp_path):
    files = {
        "big one+%.csv": [HEADER, *map(make_csv_line, range(300)), "", "last"],
        "small.csv": [HEADER],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    configure("spark.sql.files.maxPartitionBytes", "2000")
    actual = read_extract_files(spark, str(tmp_path)).select(
        "file_name", "line_no", "line_text"
    )
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert_same_rows(actual, expected)


def test_csv_export_roundtrip_preserves_strings(spark, tmp_path):
    characters = ['"', ",", " ", "\\", "#", "\t", "\r", "a"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    df = create_literal_df(
        spark, [(text, 0.1, text) for text in texts], "a string, b double, c string"
    )
    assert_same_rows(export_csv(df, str(tmp_path / "export")), df)


def test_union_tables_aligns_columns_by_name(spark):
    tables = [
        create_literal_df(spark, [(1, 2)], "a int, b int"),
        create_literal_df(spark, [(3, 4)], "c int, a int"),
    ]
    assert_same_rows(union_tables(tables), [(1, 2, None), (4, None, 3)])


def test_failed_write_leaves_last_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.replace(spark.range(3))
    with pytest.raises(KeyboardInterrupt), table.publish() as location:
        spark.range(100).write.parquet(location)
        raise KeyboardInterrupt
    assert table.read().count() == 3
    table.replace(table.read().filter("id > 0"))
    assert table.read().count() == 2


def test_sanitized_names_are_path_safe_and_unique():
    raw_names = [
        "report",
        "Report",
        "../up",
        "a b",
        "a_b",
        "_hidden",
        ".",
        "",
        "x*[y]",
        "k=v",
        "\u00e9" * 300,
    ]
    names = [sanitize_name(raw_name) for raw_name in raw_names]
    assert (
        len({name.lower() for name in names}) == len(raw_names) and names[0] == "report"
    )
    assert all(
        name[0] not in "._" and not set(name) & set("/*[= ") and len(name) < 200
        for name in names
    )


def test_run_store_records_parent_and_child_runs_with_status(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), store.start_run(
        "whole", "trial"
    ) as parent_run:
        with parent_run.child("step") as child_run:
            child_run.log_params({"depth": None})
            child_run.log_metrics({"loss": 0.5}, step=1)
            child_run.log_metrics({"loss": 0.9}, step=0)
        assert {row.status for row in store.runs().collect()} == {"RUNNING", "FINISHED"}
        raise ZeroDivisionError
    history = list_runs(
        store.experiments(), store.runs(), store.metrics(), store.params(), "trial"
    )
    assert_same_rows(
        history.drop("started"),
        [
            (child_run.run_id, 1, "FINISHED", [("loss", 0.5)], [("depth", "None")]),
            (parent_run.run_id, 2, "FAILED", [], []),
        ],
    )
    assert (
        store.runs().filter(col("run_id") == child_run.run_id).first().parent_run_id
        == parent_run.run_id
    )


def test_experiment_is_reused_or_created_once(spark, odd_dir, tmp_path):
    store = RunStore(spark, str(tmp_path))
    existing_df = read_table(spark, odd_dir, "experiments")
    assert store.experiment_id("retention_main", existing_df) == 1
    assert store.experiment_id("retention_main") == 1
    assert store.experiment_id("new", existing_df) == store.experiment_id("new") != 1
    assert store.experiments().count() == 2


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert new_unique_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
