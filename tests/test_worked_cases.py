"""Tests for queries against hand-calculated results on small inputs. All data is synthetic."""

import json
from math import nan

import pytest

from holdfast.queries import evaluation, extracts, features, reports, requests, runs
from tests.odd_tables import (
    HEADER,
    START_TIME,
    DEFAULT_ATTRIBUTES,
    make_customer_row,
    make_extract_rows,
    make_csv_line,
    record,
    write_tables,
)
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_new_customer_row(row_id, batch_id, **overrides):
    return (row_id, batch_id, *(DEFAULT_ATTRIBUTES | overrides).values())


def make_tracked_run_row(
    run_id, parent=None, start=0, status="FINISHED", stage="active", experiment=1
):
    return run_id, experiment, parent, None, start, None, status, stage


def test_best_runs(run):
    auc_entries = [
        ("a", 0.9, 0),
        ("a", 0.6, 1),
        ("b", 0.7, 0),
        ("c", 0.7, 0),
        ("d", 0.5, 0),
        ("x", 1.0, 0),
    ]
    actual = run(
        runs.best_runs,
        tracked_runs=[
            *map(make_tracked_run_row, "bcd"),
            make_tracked_run_row("x", status="FAILED"),
            *[
                make_tracked_run_row(run_id, "p", start)
                for start, run_id in enumerate(["old", "new", "a"])
            ],
        ],
        logged_metrics=[
            (run_id, "test_auc_score", auc, step, 0)
            for run_id, auc, step in auc_entries
        ],
        logged_params=[("old", "num_leaves", "20"), ("new", "learning_rate", "0.1")],
    )
    runs_without_training = [
        (1, 1, "b", 0.7, *[None] * 4),
        (1, 2, "c", 0.7, *[None] * 4),
    ]
    assert_same_rows(
        actual, [*runs_without_training, (1, 3, "a", 0.6, "new", "0.1", None, None)]
    )


# Of the four positive/negative pairs, three are concordant and one is tied: AUC = 3.5 / 4.
SCORES = [
    ("a", 1, 1, 0.9),
    ("a", 2, 1, 0.3),
    ("a", 3, 0, 0.3),
    ("a", 4, 0, 0.0),
    ("a", 5, 1, nan),
]


def test_rank_scored_runs(run):
    actual = run(
        runs.rank_scored_runs,
        holdout_scores=SCORES
        + [(run_id, 1, 0, 0.8) for run_id in ("0", "gone", "unknown")],
        tracked_runs=[
            make_tracked_run_row("a"),
            make_tracked_run_row("0"),
            make_tracked_run_row("gone", stage="deleted"),
        ],
        experiments=[(1, "main", "deleted", None)],
    )
    assert_same_rows(
        actual, [("a", "main", 1, 4, 0.875, 0.5, 1), ("0", "main", 2, 1, None, 0, 0)]
    )


def test_threshold_sweep(run):
    expected = [("a", pct, 2, 1, 0, 1, 2 / 3, 1, 0.8) for pct in range(5, 30, 5)]
    expected += [("a", pct, 1, 0, 1, 2, 1, 0.5, 2 / 3) for pct in range(30, 90, 5)]
    expected += [("a", pct, 0, 0, 2, 2, 0, 0, 0) for pct in (90, 95)]
    assert_same_rows(run(evaluation.threshold_sweep, holdout_scores=SCORES), expected)


def test_score_calibration(run):
    non_empty_bins = {1: (1, 0, 0.0, 0.0), 3: (2, 1, 0.3, 0.5), 9: (1, 1, 0.9, 1.0)}
    expected = [
        ("a", n, (n - 1) / 10, n / 10, *non_empty_bins.get(n, (0, 0, None, None)))
        for n in range(1, 11)
    ]
    assert_same_rows(run(evaluation.score_calibration, holdout_scores=SCORES), expected)


def test_metrics_by_contract(run):
    customers = [
        make_customer_row(1),
        make_customer_row(1),
        *[make_customer_row(n, contract_length="Monthly") for n in (1, 2, 3)],
    ]
    actual = run(
        evaluation.metrics_by_contract, holdout_scores=SCORES, customer_churn=customers
    )
    expected = [
        ("Annual", 1, 1, 1, None),
        ("Monthly", 3, 2, 1, 0.75),
        (None, 1, 0, 0, None),
    ]
    assert_same_rows(actual.drop("run_id"), expected)


EXTRACTS = [
    *make_extract_rows(
        "a",
        [
            HEADER,
            make_csv_line(1, age=20),
            "",
            make_csv_line(2, age="NA"),
            make_csv_line(3, age="old"),
        ],
    ),
    *make_extract_rows(
        "b",
        [
            HEADER.replace("Churn", "churn"),
            make_csv_line(2, age=30),
            make_csv_line(3, age=""),
        ],
    ),
    *make_extract_rows("c", ["CustomerID,Age"]),
]


def test_extract_audit(run):
    missing_columns = HEADER.removeprefix("CustomerID,Age,")
    expected = [
        ("a", 3, 1, 1, 1, "", 1),
        ("b", 2, 0, 2, 0, "Churn", 1),
        ("c", 0, 0, 0, 0, missing_columns, 0),
    ]
    assert_same_rows(run(extracts.extract_audit, extract_lines=EXTRACTS), expected)


def test_profile_extracts(run):
    actual = run(extracts.profile_extracts, extract_lines=EXTRACTS)
    expected = [("age", 4, 2, 1, 20, 30, 25), ("churn", 4, 2, 1, 0, 0, 0)]
    expected += [("gender", 4, 0, 0, None, None, None)]
    assert_same_rows(
        actual.filter("column_name IN ('age', 'churn', 'gender')"), expected
    )


def test_infer_extract_types(run):
    header = 'a,"b,c",d,e'
    lines = make_extract_rows(
        "f", [header, "1,2,3", " -4 ,5.0,x,NA", header, "1,2,3,4,5", '"1,2']
    )
    assert_same_rows(
        run(extracts.infer_extract_types, extract_lines=lines).drop("file_name"),
        [
            (1, "a", "integer", 2, 0, 0, 0),
            (2, "b,c", "decimal", 1, 1, 0, 0),
            (3, "d", "text", 1, 0, 1, 0),
            (4, "e", "unknown", 0, 0, 0, 2),
        ],
    )


def test_riskiest_segments(run):
    customers = [make_customer_row(n, int(n < 1)) for n in range(32)] + [
        make_customer_row(0, 1, age=70)
    ] * 19
    customers += [
        make_customer_row(n, 1 if n < 5 else None, tenure=22, age=17) for n in range(20)
    ]
    expected = [(1, "22 - 33", None, 20, 5, 25.0), (2, "10 - 21", "35-44", 32, 1, 3.13)]
    actual = run(reports.riskiest_segments, customer_churn=customers)
    assert_same_rows(actual.drop("contract_length"), expected)


def test_churn_by_segment(run):
    # Segment thresholds: total_spend = 325, payment_delay = 3, support_calls = 2.
    customer_values = [
        (1, 400.0, 1, 0),
        (1, 300.0, 2, 1),
        (0, 200.0, 3, 2),
        (1, nan, 4, 3),
        (0, 100.0, 5, 4),
    ]
    customers = [
        make_customer_row(
            1, churn, total_spend=spend, payment_delay=delay, support_calls=calls
        )
        for churn, spend, delay, calls in customer_values
    ]
    expected = [
        ("high_value", 1, 1, 100, 400),
        ("other", 2, 1, 50, 300),
        ("at_risk", 2, 1, 50, 0),
    ]
    actual = run(reports.churn_by_segment, customer_churn=customers)
    assert_same_rows(actual.drop("subscription_type"), expected)


def test_scoring_input_shift(run):
    actual = run(
        features.scoring_input_shift,
        customer_churn=[make_customer_row(1, age=30), make_customer_row(2, age=50)],
        new_customers=[
            make_new_customer_row(n, n // 2, age=age)
            for n, age in enumerate([50, 70, None])
        ],
    )
    assert_same_rows(
        actual.filter("feature = 'age'"),
        [(0, "age", 2, 2.0, 1), (1, "age", 0, None, 0)],
    )


def test_unseen_categories(run):
    new_customers = [make_new_customer_row(n, n // 2, gender="male") for n in (4, 5, 6)]
    new_customers += [
        make_new_customer_row(7, 0, tenure=22),
        make_new_customer_row(8, 0, gender="nan", tenure=21),
    ]
    customers = [make_customer_row(1), make_customer_row(2, gender=None)]
    actual = run(
        features.unseen_categories,
        customer_churn=customers,
        new_customers=new_customers,
    )
    assert_same_rows(
        actual, [("gender", "male", 3, 2, 4), ("tenure_group", "nan", 1, 1, 7)]
    )


def test_request_error_report(run):
    invalid_body = json.dumps([record(Age=4.5), record(Age=None, Gender=1), record()])
    calls = [
        (3, "app", invalid_body),
        (3, "app", invalid_body),
        (2, "app", json.dumps([record(Age="x")])),
    ]
    calls += [(4, None, "{}"), (5, None, "[]")]
    request_log = [
        (request_id, caller, START_TIME, body) for request_id, caller, body in calls
    ]
    expected = [
        ("app", "Age", 3, 2, 2),
        ("app", "Gender", 1, 1, 3),
        (None, "body", 1, 1, 4),
    ]
    assert_same_rows(
        run(requests.request_error_report, predict_requests=request_log), expected
    )
