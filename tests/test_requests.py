"""Test synthetic request bodies that JSON parsers tend to handle inconsistently."""

import json

import pytest

from holdfast.operators.requests import parse_requests
from holdfast.plans.scoring import publish_responses
from holdfast.sources.tables import create_literal_df, stream_with_schema
from holdfast.streaming.requests import start_scoring_stream
from tests.odd_tables import START_TIME, record, write_rows
from tests.support import assert_same_rows

VALID_RECORD_JSON = json.dumps(record())
ALL_FIELDS = ",".join(record())
MIXED_BODY = f'[7,{VALID_RECORD_JSON},{{"n":1,"n":2}}]'
# Malformed JSON bodies that could become valid after wrapping them or quoting their numbers.
INJECTION_BODIES = [
    f'[{VALID_RECORD_JSON}],"x":1',
    f'[{VALID_RECORD_JSON}],"closed":true}} junk',
    f'[],"items":[{VALID_RECORD_JSON}]',
    f'[{VALID_RECORD_JSON}],["end"]] junk',
    f"[{VALID_RECORD_JSON}],[{VALID_RECORD_JSON}]",
    f"[{VALID_RECORD_JSON}]]",
    f"[{VALID_RECORD_JSON}",
    f"[{VALID_RECORD_JSON},{{1:2}}]",
    f"[{VALID_RECORD_JSON},01]",
]


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (f'[{VALID_RECORD_JSON[:-1]}, "Age": 77}}]', [(1, 77, "")]),
        (f"[{VALID_RECORD_JSON}]".replace("Age", r"\u0041ge"), [(1, 40, "")]),
        (f"[{VALID_RECORD_JSON.replace('500.0', '1e999')}]", [(1, 40, "TotalSpend")]),
        (f"[{VALID_RECORD_JSON.replace('500.0', 'NaN')}]", [(0, None, "body")]),
        (f"[{VALID_RECORD_JSON},]", [(0, None, "body")]),
        (f"[7, {VALID_RECORD_JSON}] 8", [(0, None, "body")]),
        (f"[null, {VALID_RECORD_JSON}]", [(1, None, ALL_FIELDS), (2, 40, "")]),
        (f'["", {VALID_RECORD_JSON}]', [(1, None, ALL_FIELDS), (2, 40, "")]),
        (
            '[7, {"items": [], "closed": true}]',
            [(1, None, ALL_FIELDS), (2, None, ALL_FIELDS)],
        ),
        ("[]", [(0, None, None)]),
        *[(body, [(0, None, "body")]) for body in INJECTION_BODIES],
        (MIXED_BODY, [(1, None, ALL_FIELDS), (2, 40, ""), (3, None, ALL_FIELDS)]),
        (
            f'[{VALID_RECORD_JSON}, {VALID_RECORD_JSON[:-1]}, "Gender": {{"a":1,"a":2}}}}]',
            [(1, 40, ""), (2, 40, "Gender")],
        ),
        (
            json.dumps([VALID_RECORD_JSON, [record()]]),
            [(1, None, ALL_FIELDS), (2, None, ALL_FIELDS)],
        ),
        (f"[{VALID_RECORD_JSON.replace('40', '1e-400')}]", [(1, None, "Age")]),
        (
            f"[{VALID_RECORD_JSON.replace('40', '30.00000000000000000001')}]",
            [(1, None, "Age")],
        ),
        (json.dumps([record(Age="\t4", Gender=7)]), [(1, None, "Age,Gender")]),
        (json.dumps([record(Gender='\\" 1,' * 50_000)]), [(1, 40, "")]),
    ],
    ids=lambda value: value[-24:] if isinstance(value, str) else "",
)
def test_parse_requests_returns_item_number_age_and_errors(spark, body, expected):
    parsed_df = parse_requests(
        create_literal_df(spark, [(1, body)], "request_id bigint, body string")
    )
    assert parsed_df.select("item_no", "age", "errors").collect() == expected


def test_batch_responses_and_streaming_scores_match_parser_validation(
    spark, model_folder, tmp_path
):
    rows = [
        (request_id, "app", START_TIME, body)
        for request_id, body in enumerate([MIXED_BODY, *INJECTION_BODIES[:3]])
    ]
    log_path = write_rows(tmp_path / "log.parquet", "predict_requests", rows)
    responses_df = publish_responses(
        spark, model_folder, log_path, str(tmp_path)
    ).select("status", "n_customers")
    assert_same_rows(responses_df, [("invalid", 3), *[("invalid", None)] * 3])
    stream = start_scoring_stream(
        stream_with_schema(spark, log_path, "predict_requests"),
        model_folder,
        str(tmp_path / "s"),
    )
    assert_same_rows(stream.finish().select("request_id", "item_no"), [(0, 2)])
