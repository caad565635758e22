"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.schema import ATTRIBUTE_FIELDS, ATTRIBUTES, CUSTOMER_FIELDS, SCHEMAS

START_TIME = datetime(2025, 3, 8, 23, 30, tzinfo=UTC)
HEADER = ",".join(field.external for field in CUSTOMER_FIELDS)
DEFAULT_ATTRIBUTES = dict(
    zip(ATTRIBUTES, (40, "Male", 10, 5, 1, 3, "Basic", "Annual", 500.0, 7))
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_tables(data_dir, tables):
    """Write every table to ``data_dir``; those missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            Path(data_dir, f"{table_name}.parquet"),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def make_customer_row(customer_id, churn=0, **changes):
    """Build a ``customer_churn`` row, overriding the default attributes with ``changes``."""
    return (customer_id, *(DEFAULT_ATTRIBUTES | changes).values(), churn)


def record(**changes):
    """Build a request record keyed by JSON field name, overriding defaults with ``changes``."""
    return {
        field.external: DEFAULT_ATTRIBUTES[field.column] for field in ATTRIBUTE_FIELDS
    } | changes


def make_csv_line(customer_id=1, churn=0, **changes):
    """Build a CSV extract line with columns in ``HEADER`` order."""
    return ",".join(map(str, make_customer_row(customer_id, churn, **changes)))


def make_extract_rows(file_name, lines, day=0, first_line_no=1):
    """Build the ``extract_lines`` rows for one file."""
    delivered_at = START_TIME + timedelta(days=day)
    return [
        (file_name, line_no, delivered_at, text)
        for line_no, text in enumerate(lines, first_line_no)
    ]


def _random_attributes(rng):
    return {
        "age": rng.randint(15, 102),
        "gender": rng.choice(["Male", "Female"]),
        "tenure": rng.randint(1, 49),
        "usage_frequency": rng.randint(0, 30),
        "support_calls": rng.randint(0, 9),
        "payment_delay": rng.randint(0, 30),
        "subscription_type": rng.choice(["Basic", "Standard", "Premium"]),
        "contract_length": rng.choice(["Annual", "Monthly"]),
        "total_spend": round(rng.uniform(100, 1000), 2),
        "last_interaction": rng.randint(0, 30),
    }


_EDGE_CASE_ATTRIBUTES = [
    dict.fromkeys(ATTRIBUTES),
    *[{name: None} for name in ATTRIBUTES],
    *[{"total_spend": spend} for spend in (nan, inf, -inf, 0.0, -0.0, -120.5, 4e6)],
    *[{"age": age} for age in (-1, 17, 18, 24, 25, 41, 60, 61, 65, 99, 100, 2**31 - 1)],
    *[
        {"gender": text}
        for text in (
            "",
            "male",
            "MALE",
            "Male ",
            "nan",
            "NA",
            "a.b`c",
            "\U0001f600",
            "\uff21",
        )
    ],
    *[
        {"subscription_type": text}
        for text in ("Pr\u00e9mium", "Pre\u0301mium", 'A, "b"', "x" * 40_000)
    ],
    {"tenure": -3},
    {"tenure": 129},
    {"usage_frequency": 0},
    {"usage_frequency": -9},
    {"last_interaction": 0, "payment_delay": None},
    {"last_interaction": -1},
    {"payment_delay": -(2**31)},
]


def _generate_customers(rng):
    rows = []
    for customer_id in range(1, 241):
        attributes = _random_attributes(rng)
        churned = attributes["support_calls"] + rng.randint(0, 4) > 8
        rows.append(make_customer_row(customer_id, int(churned), **attributes))
    rows += [
        make_customer_row(1000 + i, i % 2, **changes)
        for i, changes in enumerate(_EDGE_CASE_ATTRIBUTES * 2)
    ]
    rows += [make_customer_row(7)] * 160
    rows += [
        make_customer_row(8, 1),
        make_customer_row(8, None),
        make_customer_row(9, 2),
        make_customer_row(-5, -1, contract_length="Odd"),
    ]
    rows += [make_customer_row(2**63 - 1, None, contract_length="Unlabelled")]
    return rows + [
        make_customer_row(500, total_spend=spend) for spend in (nan, inf, None)
    ]


def _generate_new_customers(rng):
    unseen_values = [
        {"gender": "Other"},
        {"contract_length": "Biennial"},
        {"tenure": -4},
        {"tenure": 400},
    ]
    changes_per_row = [
        *[_random_attributes(rng) for _ in range(150)],
        *_EDGE_CASE_ATTRIBUTES,
        *unseen_values,
        {},
        {},
    ]
    rows = [
        (row_id, row_id % 3, *(DEFAULT_ATTRIBUTES | changes).values())
        for row_id, changes in enumerate(changes_per_row)
    ]
    return [*rows, (999, 9, *[None] * len(ATTRIBUTES))]


def _generate_extracts():
    ages = [
        "30.0",
        " 30 ",
        "+30",
        "-0",
        "030",
        "30.",
        "3e1",
        '"30"',
        "4.5",
        "x",
        " ",
        " NA",
        "2147483648",
    ]
    spends = ["1e3", ".5", "1e999", "Infinity", "1d", "0x10", "$45", "1 2", "-"]
    genders = [
        "",
        "NA",
        "N/A",
        "NULL",
        "NaN",
        '""',
        '"NA"',
        "na",
        " x ",
        " ",
        '"a,""b"""',
        "\\",
        "caf\u00e9",
        '"open',
    ]
    edge_case_lines = [
        *[make_csv_line(100 + i, age=text) for i, text in enumerate(ages)],
        *[make_csv_line(200 + i, total_spend=text) for i, text in enumerate(spends)],
        *[make_csv_line(300 + i, gender=text) for i, text in enumerate(genders)],
        make_csv_line(2**63 - 1),
        make_csv_line(2**63),
        make_csv_line(400) + ",",
        make_csv_line(401)[:12],
        "",
        HEADER,
    ]
    reversed_column_lines = [
        ",".join(reversed(text.split(",")))
        for text in (HEADER, make_csv_line(1, age=51), make_csv_line(5000))
    ]
    long_note = '"' + 'a ""long"", long note ' * 3000 + '"'
    return [
        *make_extract_rows(
            "a.csv",
            [
                HEADER,
                make_csv_line(1),
                make_csv_line(1, age=41),
                make_csv_line(2),
                make_csv_line(7, age=70),
                *edge_case_lines,
            ],
        ),
        *make_extract_rows(
            "b.csv", [HEADER, make_csv_line(2, age=22), *[make_csv_line(3)] * 40]
        ),
        *make_extract_rows("backwards.csv", reversed_column_lines, day=-1),
        *make_extract_rows(
            "notes.csv",
            [
                f'"Age",{HEADER},Notes',
                f"33,{make_csv_line(4)},{long_note}",
                f"34,{make_csv_line(6)}",
            ],
            day=2,
        ),
        *make_extract_rows(
            "misnamed.csv",
            [
                HEADER.replace("Age", "age").removesuffix(",Churn"),
                make_csv_line(10)[:-2],
            ],
        ),
        *make_extract_rows("header only.csv", [HEADER]),
        *make_extract_rows("headless.csv", [make_csv_line(11)], first_line_no=2),
    ]


def _generate_requests(rng):
    ages = [
        "45",
        45.0,
        "45.0",
        -1,
        4.5,
        "x",
        "",
        " 45",
        None,
        True,
        [45],
        {"v": 1},
        2**31,
        1e2,
    ]
    edge_case_records = [
        *[record(Age=age) for age in ages],
        *[
            record(TotalSpend=spend)
            for spend in ("12.5", 12, "1.234,56", "NaN", 1e22, False)
        ],
        *[
            record(Gender=gender)
            for gender in ("", 5, None, ["Male"], 'Pr\u00e9 "q"\n', "null")
        ],
        record(
            Source={"Age": "x", "tags": ["a}", "[b"]},
            UsageFrequency=0,
            LastInteraction=-1,
        ),
        {name.lower(): value for name, value in record().items()},
        json.dumps(record()),
        {},
        [record()],
        None,
        7,
    ]
    valid_body = json.dumps([record()])
    bodies = [
        json.dumps(edge_case_records),
        None,
        "",
        "[]",
        " [ ] ",
        "null",
        "Age=4",
        '"[]"',
        json.dumps(record()),
    ]
    bodies += [
        valid_body[:-9],
        valid_body + " x",
        valid_body + valid_body,
        valid_body + "}",
        valid_body.replace('"', "'"),
        f"\n{valid_body}\n",
    ]
    for _ in range(20):
        customers = [_random_attributes(rng) for _ in range(rng.randint(1, 4))]
        bodies.append(
            json.dumps(
                [dict(zip(record(), attributes.values())) for attributes in customers]
            )
        )
    callers = ["app", "App", None]
    rows = [
        (i, callers[i % 3], START_TIME + timedelta(hours=i), body)
        for i, body in enumerate(bodies)
    ]
    return rows + rows[:3] + rows[-1:] * 20


def _generate_scores(rng):
    def make_run_rows(run_id, n_rows, score_fn, label_fn=lambda: rng.randint(0, 1)):
        return [
            (run_id, rng.choice([7, rng.randint(1, 1100)]), label_fn(), score_fn())
            for _ in range(n_rows)
        ]

    return [
        *make_run_rows("r1", 400, rng.random),
        *make_run_rows("r2", 200, lambda: rng.randint(0, 20) * 5 / 100),
        *make_run_rows("r3", 200, lambda: 0.5 + rng.randint(-50, 50) * 2**-53),
        *make_run_rows("r4", 300, lambda: 0.25),
        *make_run_rows("r5", 10, rng.random, lambda: 1),
        *make_run_rows("r6", 10, rng.random, lambda: rng.choice([None, 2, -1])),
        *make_run_rows(
            "r7", 60, lambda: rng.choice([nan, None, -0.1, 1.1, inf, 0.0, -0.0, 1.0])
        ),
        *make_run_rows("r8", 10, lambda: 0.5),
        *make_run_rows("untracked", 10, rng.random),
    ]


def _generate_tracking_tables():
    start_times = [
        1741064767089,
        1741064767000,
        None,
        1741064767089,
        0,
        -1,
        1741487400000,
        5,
    ]
    runs = [
        (f"r{i}", 1, "p1", None, start_time, None, "FINISHED", "active")
        for i, start_time in enumerate(start_times, 1)
    ]
    runs += [
        ("p1", 1, None, "full", 9, 10, "FINISHED", "active"),
        ("gone", 1, "p1", "x", 3, 4, "FINISHED", "deleted"),
        ("failed", 1, "p2", "x", 3, 4, "FAILED", "active"),
        ("alone", 2, "p3", "x", 3, 4, "FINISHED", "active"),
        ("orphan", 99, None, "x", 3, 4, "FINISHED", "active"),
    ]
    aucs = {
        "r1": 0.9,
        "r2": 0.9,
        "r7": 0.95,
        "r8": 0.1,
        "gone": 1.0,
        "failed": 1.0,
        "alone": 0.5,
        "orphan": inf,
    }
    metrics = [(run_id, "test_auc_score", auc, 0, 5) for run_id, auc in aucs.items()]
    metrics += [
        ("r3", "test_auc_score", 0.99, 0, 5),
        ("r3", "test_auc_score", nan, 1, 4),
    ]
    metrics += [
        ("r1", "loss", value, 2, timestamp)
        for value, timestamp in [(0.1, 7), (0.3, 8), (0.2, 8), (nan, 8), (None, 8)]
    ]
    metrics += [
        ("r1", "loss", 0.9, 1, 99),
        ("r1", "Loss", 1.0, 0, 0),
        ("r1", "\u00e9", None, 0, 0),
    ] * 2
    params = [
        (run_id, "learning_rate", run_id)
        for run_id in ("r7", "r4", "r1", "r3", "alone")
    ]
    params += [("r7", "num_leaves", "None"), ("r7", "Notes", "")]
    experiments = [
        (1, "retention_main", "active", None),
        (2, "Retention_Main", "deleted", 5),
    ]
    return {
        "tracked_runs": runs,
        "logged_metrics": metrics,
        "logged_params": params,
        "experiments": experiments,
    }


def build_edge_case_tables():
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(0)
    return {
        "customer_churn": _generate_customers(rng),
        "new_customers": _generate_new_customers(rng),
        "extract_lines": _generate_extracts(),
        "predict_requests": _generate_requests(rng),
        "holdout_scores": _generate_scores(rng),
        **_generate_tracking_tables(),
    }
