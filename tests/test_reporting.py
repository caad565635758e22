"""Test SQL report batches, their chart data and overwrite behaviour on reruns."""

import os
from collections import defaultdict
from statistics import fmean

import duckdb
import pytest
from pyspark.errors import AnalysisException

from holdfast.operators.charts import chart_data
from holdfast.plans.exploration import run_exploration
from holdfast.plans.reporting import Edition, run_sql_reports, run_standard_reports
from holdfast.queries import profiles, reports
from holdfast.schema import SCHEMAS
from holdfast.sources.tables import create_literal_df, table_path
from tests.odd_tables import make_customer_row
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    fetch_sql_rows,
)


def publish(spark, sql_files, output_dir):
    customers_df = create_literal_df(
        spark,
        [make_customer_row(1), make_customer_row(2, 1, age=None)],
        SCHEMAS["customer_churn"],
    )
    return run_sql_reports(
        create_literal_df(spark, sql_files.items(), SCHEMAS["report_files"]),
        customers_df,
        str(output_dir),
    )


def test_records_status_per_sql_file(spark, tmp_path):
    cases = {
        "../a b.sql": (
            "-- one; two\nSELECT age FROM customer_churn WHERE gender <> ';'; -- end",
            "ok",
            2,
        ),
        "names.sql": (
            "SELECT age, Age, NULL, age + 1, 1 AS `a.b` FROM customer_churn",
            "ok",
            2,
        ),
        "none.sql": ("SELECT * FROM customer_churn WHERE age < 0", "empty", 0),
        "null.sql": (None, "error", None),
        "comment.sql": ("-- nothing", "error", None),
        "two.sql": ("SELECT 1; SELECT 2", "error", None),
        "drop.sql": ("DROP VIEW customer_churn", "error", None),
        "write.sql": (
            f"INSERT OVERWRITE DIRECTORY '{tmp_path}/x' USING csv SELECT 1",
            "error",
            None,
        ),
        "unknown.sql": ("SELECT branch FROM customer_churn", "error", None),
        "late.sql": ("SELECT raise_error('no') FROM customer_churn", "error", None),
    }
    sql_files = {name: sql for name, (sql, _, _) in cases.items()}
    edition = publish(
        spark,
        sql_files | {"OLD.SQL": "SELECT 1", "a.sql.bak": "SELECT 1"},
        tmp_path / "out",
    )
    status_rows = edition.status().collect()
    assert {row.report: row[1:3] for row in status_rows} == {
        name: case[1:] for name, case in cases.items()
    }
    assert all(bool(row.message) == (row.status == "error") for row in status_rows)
    assert_same_rows(edition.result("../a b.sql"), [(40,), (None,)])
    assert not os.path.exists(edition.location("results", "none.sql"))
    assert os.listdir(tmp_path) == ["out"]


def test_rerun_does_not_expose_stale_results(spark, tmp_path):
    publish(spark, {"a.sql": "SELECT 1", "b.sql": "SELECT 1"}, tmp_path)
    publish(spark, {"a.sql": "SELECT 2", "b.sql": "SELECT 1 WHERE false"}, tmp_path)
    edition = Edition.current(spark, str(tmp_path))
    assert_same_rows(edition.result("a.sql"), [(2,)])
    assert not os.path.exists(edition.location("results", "b.sql"))


def test_preserves_existing_temp_view(spark, tmp_path):
    spark.range(9).createOrReplaceTempView("customer_churn")
    try:
        edition = publish(spark, {"a.sql": "TABLE customer_churn"}, tmp_path)
        assert edition.status().first().n_rows == 2
        assert spark.table("customer_churn").count() == 9
    finally:
        spark.catalog.dropTempView("customer_churn")


@pytest.mark.parametrize(
    ("schema", "rows", "expected"),
    [
        (
            "CHURN int, AvgA double, `avg(b.c)` int, other string",
            [
                (0, 1.0, 2, ""),
                (0, 3.0, 4, ""),
                (1, float("nan"), 1, ""),
                (1, 1.0, 1, None),
            ],
            [("metrics", "0", "AvgA", 2), ("metrics", "0", "avg(b.c)", 3)],
        ),
        (
            "n int, Churn int",
            [(5, 0), (6, 0), (7, 1)],
            [("classes", "", "0", 2), ("classes", "", "1", 1)],
        ),
        (
            "age_group string, total int",
            [("<25", 1), ("<25", 2)],
            [("ages", "", "<25", 1.5)],
        ),
        (
            "gender string, contract_length string, churn_rate double",
            [("F", "Annual", 10.0), ("M", "Annual", 20.0)],
            [("rates", "", "Annual", 15)],
        ),
        ("gender string, churn_rate double", [("F", 10.0)], [("rates", "", "F", 10)]),
        ("tenure int, plan string", [(3, "a"), (3, "b")], [("histogram", "", "1", 2)]),
        (
            "plan string, n int",
            [("a", 1), ("a", 1), ("A", 1)],
            [("counts", "", "a", 2), ("counts", "", "A", 1)],
        ),
        ("tenure int", [(None,)], []),
    ],
)
def test_chart_type_is_inferred_from_result_schema(spark, schema, rows, expected):
    assert_same_rows(chart_data(create_literal_df(spark, rows, schema)), expected)


def brute_force_chart(column_names, result_rows):
    """Compute the expected chart bars for a query result, row by row."""
    rows = [
        dict(zip(map(str.lower, column_names), row))
        for row in result_rows
        if None not in row
    ]
    first_column = column_names[0].lower()
    bars = defaultdict(list)
    for row in rows:
        avg_columns = [name for name in column_names if name.lower().startswith("avg")]
        category = row.get("contract_length", row.get("gender"))
        if "churn" in row and avg_columns:
            for name in avg_columns:
                bars["metrics", row["churn"], name].append(row[name.lower()])
        elif "churn" in row:
            bars["classes", "", row["churn"]].append(row)
        elif "age_group" in row and "total" in row:
            bars["ages", "", row["age_group"]].append(row["total"])
        elif "churn_rate" in row and category is not None:
            bars["rates", "", category].append(row["churn_rate"])
        elif isinstance(row[first_column], int):
            low = min(r[first_column] for r in rows)
            high = max(r[first_column] for r in rows)
            bins = [bars["histogram", "", bin_number] for bin_number in range(1, 31)]
            bins[min(30 * (row[first_column] - low) // (high - low), 29)].append(row)
        else:
            bars["counts", "", row[first_column]].append(row)
    averaged_kinds = ("metrics", "ages", "rates")
    return [
        (
            kind,
            str(series),
            str(x),
            fmean(values) if kind in averaged_kinds else len(values),
        )
        for (kind, series, x), values in bars.items()
    ]


def test_sample_reports_match_duckdb(spark, small_dir):
    connection, expected_statuses, expected_bars = connect_duckdb(small_dir), [], []
    for name, sql in fetch_sql_rows(
        "FROM report_files WHERE file_name LIKE '%.sql'", small_dir
    ):
        try:
            column_names = [
                column[0]
                for column in connection.execute(f"DESCRIBE {sql};").fetchall()
            ]
            result = connection.execute(sql).fetchall() if sql.strip() else None
        except duckdb.Error:
            result = None
        if result is None:
            expected_statuses.append((name, "error", None))
        else:
            expected_statuses.append((name, "ok" if result else "empty", len(result)))
            expected_bars += [
                (name, *bar) for bar in brute_force_chart(column_names, result)
            ]
    assert len({bar[1] for bar in expected_bars}) == 6
    assert_same_rows(
        reports.report_batch(spark, small_dir).drop("message"), expected_statuses
    )
    assert_same_rows(reports.auto_summary(spark, small_dir), expected_bars)


def test_standard_reports_are_written_with_charts(spark, odd_dir, tmp_path):
    edition = run_standard_reports(
        spark, table_path(odd_dir, "customer_churn"), str(tmp_path)
    )
    assert_matches_sql(
        edition.result("churn_by_gender"), reports.CHURN_BY_GENDER_SQL, odd_dir
    )
    chart_kinds = dict(edition.charts().select("report", "kind").collect())
    assert len(chart_kinds) == 10
    assert (
        chart_kinds["overview"],
        chart_kinds["tenure_values"],
        chart_kinds["usage_by_churn"],
    ) == (
        "classes",
        "histogram",
        "metrics",
    )


def test_publishes_nothing_when_source_table_fails_to_load(spark, odd_dir, tmp_path):
    with pytest.raises(AnalysisException):
        run_standard_reports(spark, str(tmp_path / "absent"), str(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns"):
        run_standard_reports(spark, table_path(odd_dir, "experiments"), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Edition.current(spark, str(tmp_path))


def test_subscription_report_is_sorted_by_churn_and_rank(spark, odd_dir):
    actual = reports.subscription_by_churn(spark, odd_dir).collect()
    assert list(map(tuple, actual)) == fetch_sql_rows(
        reports.SUBSCRIPTION_BY_CHURN_SQL, odd_dir
    )


def test_exploration_writes_each_section_as_a_table(spark, odd_dir, tmp_path):
    run_exploration(spark, table_path(odd_dir, "customer_churn"), str(tmp_path))
    box_plots_df, preview_df = [
        spark.read.parquet(str(tmp_path / name)) for name in ("box_outliers", "preview")
    ]
    assert_matches_sql(box_plots_df, profiles.BOX_PLOTS_SQL, odd_dir)
    assert sorted(row.customer_id for row in preview_df.collect()) == [-5, 1, 2, 3, 4]


def test_report_executes_once_and_empty_result_is_not_published(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    spark.udf.register("counted", lambda value: call_count.add(1) or value, "bigint")
    sql_files = {
        "a.sql": "SELECT sum(counted(id)) FROM range(5)",
        "b.sql": "SELECT id FROM range(0)",
    }
    edition = publish(spark, sql_files, tmp_path)
    assert call_count.value == 5
    for section in ("results", "charts"):
        assert os.listdir(f"{edition.folder}/{section}") == ["a"]


def test_non_groupable_values_are_counted_as_strings(spark, tmp_path):
    sql_files = {
        "v.sql": "SELECT parse_json(concat('[', id % 2, ']')) FROM range(20000)"
    }
    chart_df = publish(spark, sql_files, tmp_path).charts().select("kind", "x", "y")
    assert_same_rows(chart_df, [("counts", "[0]", 10_000), ("counts", "[1]", 10_000)])


def test_chart_failure_is_raised_when_reading_charts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "holdfast.plans.reporting.chart_data", lambda df: df.select("absent")
    )
    edition = publish(spark, {"a.sql": "SELECT 1"}, tmp_path)
    assert edition.result("a.sql").count() == 1
    with pytest.raises(RuntimeError, match="chart of a.sql"):
        edition.charts()
