"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "array<string>": "VARCHAR[]"}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def fetch_sql_rows(query, data_dir):
    """Run a DuckDB query and return its rows as tuples."""
    return connect_duckdb(data_dir).execute(query).fetchall()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return repr([_sort_key(item) for item in value])
    if isinstance(value, (int, float)) and abs(value) < 2**53:
        return repr(round(float(value), 6) + 0.0)
    return repr(value)


def _values_match(actual, expected):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    actual, expected = [
        sorted(
            map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, query, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query."""
    expected_schema = fetch_sql_rows(f"DESCRIBE {query}", data_dir)
    assert result_df.columns == [column[0] for column in expected_schema]
    for (name, sql_type), column in zip(result_df.dtypes, expected_schema):
        if "struct" not in sql_type:
            assert _DUCKDB_TYPES.get(sql_type, sql_type.upper()) == column[1], name
    assert_same_rows(result_df, fetch_sql_rows(query, data_dir))


def pairwise_auc(labels_and_scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    rows = list(labels_and_scores)
    positive_scores = [score for label, score in rows if label == 1]
    negative_scores = [score for label, score in rows if label == 0]
    if not positive_scores or not negative_scores:
        return None
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))
