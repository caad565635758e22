"""Test column expressions on hand-picked values."""

import csv
import hashlib
import io
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from holdfast.functions.bins import age_band, age_group, bin_index
from holdfast.functions.delimited import CsvFormat
from holdfast.functions.hashing import is_held_out, uniform_hash
from holdfast.functions.numbers import (
    finite_or_null,
    parse_decimal,
    parse_integer,
    percent,
)
from holdfast.functions.times import format_utc_iso
from holdfast.operators.binning import TenureBins
from holdfast.sources.tables import create_literal_df


def apply(spark, column_fn, sql_type, values):
    df = create_literal_df(spark, [(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_function_results(spark, column_fn, sql_type, expected):
    assert dict(zip(expected, apply(spark, column_fn, sql_type, expected))) == expected


def test_finite_or_null_replaces_nan_and_infinities_with_null(spark):
    assert apply(spark, finite_or_null, "double", [1.5, nan, inf, -inf, None]) == [
        1.5,
        *[None] * 4,
    ]


def test_percent_rounds_exact_halves_away_from_zero(spark):
    expected = {23: 14.38, -23: -14.38, 0: 0.0, 160: 100.0, 1: 0.63, None: None}
    assert_function_results(
        spark, lambda numerator: percent(numerator, lit(160)), "bigint", expected
    )


def test_parse_integer_accepts_only_exact_integers(spark):
    valid_cases = {
        "30": 30,
        "-30.00": -30,
        "+7.": 7,
        "4.5e1": 45,
        ".0": 0,
        "-0e-400": 0,
        "-1200E-2": -12,
        "0.00307e+6": 3070,
        f"1{'0' * 400}e-399": 10,
        "9.223372036854775807e18": 2**63 - 1,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    invalid_inputs = [
        "4.5",
        "",
        "x",
        " 1",
        "1\n",
        "1e-30",
        "1e999",
        str(2**63),
        "1.00000000000000001",
    ]
    invalid_inputs += [
        "1e-400",
        "30.00000000000000000001",
        "1201e-2",
        "1e19",
        f"1e{'9' * 400}",
    ]
    assert_function_results(
        spark, parse_integer, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_decimal_rejects_non_finite_and_malformed_values(spark):
    invalid_inputs = ["NaN", "Infinity", "1e999", "1d", "0x10", "1,5", ".", ""]
    assert_function_results(
        spark,
        parse_decimal,
        "string",
        {"1.5": 1.5, "-.5e1": -5.0} | dict.fromkeys(invalid_inputs),
    )


def test_report_age_bands_and_model_age_groups_use_different_boundaries(spark):
    expected_bands = {
        24: "<25",
        25: "25-40",
        40: "25-40",
        41: "41-60",
        60: "41-60",
        61: "60+",
        None: "60+",
    }
    assert_function_results(spark, age_band, "int", expected_bands)
    expected_groups = {
        17: None,
        18: "18-24",
        25: "25-34",
        65: "65+",
        99: "65+",
        100: None,
        None: None,
    }
    assert_function_results(spark, age_group, "int", expected_groups)


def test_tenure_bins_cover_max_tenure(spark):
    expected = {
        0: None,
        12: "1 - 12",
        13: "13 - 24",
        25: "25 - 36",
        36: "25 - 36",
        37: None,
    }
    assert_function_results(spark, TenureBins(1, 25).label, "int", expected)


def test_tenure_bins_do_not_overflow(spark):
    bins = TenureBins(-(2**31), 2**31 - 1)
    assert_function_results(
        spark, bins.label, "int", {2**31 - 1: "2147483644 - 2147483655"}
    )


def test_bin_index_counts_edges_at_or_below_value(spark):
    assert_function_results(
        spark,
        lambda value: bin_index(value, [2, 4, 4, 9]),
        "int",
        {1: 1, 2: 2, 4: 4, 8: 4, 9: 5},
    )


@pytest.mark.parametrize(("share", "seed"), [(0.2, 42), (0.5, 1)])
def test_holdout_split_is_reproducible_outside_spark(spark, share, seed):
    digests = {
        key: hashlib.md5(f"split:{seed}:{key}".encode()).hexdigest()
        for key in range(-5, 200)
    }
    expected = {
        key: int(digest[:15], 16) < share * 2**60 for key, digest in digests.items()
    }
    assert_function_results(
        spark, lambda key: is_held_out(key, share, seed), "bigint", expected
    )


def test_uniform_hash_distinguishes_null_positions(spark):
    df = create_literal_df(spark, [(None, 5), (5, None)], "a int, b int")
    assert (
        df.select(uniform_hash([col("a"), col("b")], "test", 1)).distinct().count() == 2
    )


def test_format_utc_iso_omits_zero_fractional_seconds(spark):
    expected = {
        1741064767089: "2025-03-04T05:06:07.089000",
        1741064767000: "2025-03-04T05:06:07",
        -1: "1969-12-31T23:59:59.999000",
        None: None,
    }
    assert_function_results(spark, format_utc_iso, "bigint", expected)


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('ab ,;|"\\\t$', max_size=6), min_size=2), min_size=1
    ),
    delimiter=st.sampled_from(",;|\t"),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_split_round_trips_csv_writer_output(spark, records, delimiter, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerows(records)
    assert (
        apply(
            spark, CsvFormat(delimiter).split, "string", buffer.getvalue().splitlines()
        )
        == records
    )


def test_is_readable_depends_on_encoding(spark):
    lines = ["plain", "caf\u00e9", "\u20ac", "bad \ufffd", 'open "quote']
    for encoding, n_readable in {"ascii": 1, "latin-1": 2, "utf8": 3}.items():
        actual = apply(spark, CsvFormat(encoding=encoding).is_readable, "string", lines)
        assert actual == [index < n_readable for index in range(len(lines))]


@pytest.mark.parametrize(
    "arguments", [{"delimiter": '"'}, {"delimiter": "::"}, {"encoding": "utf-16"}]
)
def test_csv_format_rejects_unsupported_options(arguments):
    with pytest.raises(ValueError):
        CsvFormat(**arguments)
