"""Tests for quantiles, ranks, distributions and sketches against NumPy and brute-force results."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from holdfast.operators.correlation import correlate_columns
from holdfast.operators.distributions import density_by_class, histogram
from holdfast.operators.outliers import compute_box_plot_stats
from holdfast.operators.profiling import describe, estimate_distinct, compute_quartiles
from holdfast.operators.quantiles import OrderStatistics, exact_quantiles
from holdfast.operators.ranking import with_rank
from holdfast.operators.scaling import fit_scales, load_scales, save_scales, standardize
from holdfast.queries import profiles
from holdfast.sources.tables import read_customers, create_literal_df
from tests.support import assert_same_rows, fetch_sql_rows

RNG = random.Random(1)
SAMPLES = {
    "single": [3.0],
    "crowded": [1 + RNG.randrange(10_000) * 2**-52 for _ in range(900)],
    "tied": [RNG.choice([0.1, 0.1, RNG.gauss(0.1, 1e-5)]) for _ in range(900)],
    "all magnitudes": [
        RNG.choice([-1, 1]) * 2.0 ** RNG.uniform(-1074, 1023) for _ in range(900)
    ],
    "around zero": [-5e-324, -0.0, 0.0, 5e-324, 1e-320, 1.7e308, -1.7e308],
}
SIX_VALUES = [(1, v) for v in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0)]


@pytest.mark.parametrize("name", SAMPLES)
@pytest.mark.parametrize("cells", [16, 4096])
def test_exact_quantiles_match_numpy(spark, monkeypatch, name, cells):
    monkeypatch.setattr("holdfast.operators.quantiles.CELLS_PER_ZOOM", cells)
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    df = create_literal_df(
        spark, [(v,) for v in [*SAMPLES[name], None, np.nan, np.inf]], "v double"
    )
    actual = exact_quantiles(df, {"v": probabilities})["v"]
    assert actual == pytest.approx(
        np.quantile(SAMPLES[name], probabilities), rel=4e-16, abs=1e-323
    )


def test_order_statistics_preserve_large_integer_precision(spark):
    values = sorted(2**62 + RNG.randrange(5000) for _ in range(300))
    df = create_literal_df(spark, [(v,) for v in values], "v bigint")
    requested_ranks = [("v", rank) for rank in (0, 1, 150, 298, 299)]
    actual = OrderStatistics(df, {"v": col("v")}).values_at(requested_ranks)
    assert actual == {key: values[key[1]] for key in requested_ranks}


def test_summary_statistics_match_known_values(spark):
    df = create_literal_df(spark, SIX_VALUES, "churn int, v double")
    quartiles = compute_quartiles(df, ["v"])
    summary = describe(df, quartiles).first()
    assert summary[1:] == pytest.approx(
        (6, 19.166667, 39.625329, 1, 2.25, 3.5, 4.75, 100)
    )
    assert compute_box_plot_stats(df, quartiles).first()[1:] == (
        2.25,
        3.5,
        4.75,
        1,
        5,
        1,
    )
    assert density_by_class(df, "v").first().bandwidth == pytest.approx(27.691254)
    non_empty_bins = {
        row.bin_no: row.n for row in histogram(df, "v").collect() if row.n
    }
    assert non_empty_bins == {1: 4, 2: 1, 30: 1}


def test_scaling_uses_population_stddev_after_save_and_load(spark, tmp_path):
    df = create_literal_df(spark, SIX_VALUES, "constant int, v double")
    save_scales(spark, fit_scales(df, ("constant", "v")), str(tmp_path / "scales"))
    scaled_df = standardize(df, load_scales(spark, str(tmp_path / "scales")))
    assert scaled_df.collect()[-1] == (0, pytest.approx(2.234643))


@pytest.mark.parametrize(
    ("sql_type", "values"),
    [
        ("double", [i / 10 for i in range(31)]),
        ("decimal(10,2)", [Decimal(i) / 100 for i in range(-7, 93)]),
        ("bigint", [-(2**63), -1, 0, 2**63 - 1]),
    ],
)
def test_histogram_bin_edges_use_exact_arithmetic(spark, sql_type, values):
    low = Fraction(min(values))
    high = Fraction(max(values))
    expected = Counter(
        min(30 * (Fraction(v) - low) // (high - low) + 1, 30) for v in values
    )
    bins = histogram(
        create_literal_df(spark, [(v,) for v in values], f"v {sql_type}"), "v"
    ).collect()
    assert {row.bin_no: row.n for row in bins} == {
        bin_no: expected[bin_no] for bin_no in range(1, 31)
    }


def test_constant_column_has_one_bin_no_density_and_null_correlation(spark):
    df = create_literal_df(
        spark, [(1, 0.1, i) for i in range(50)], "churn int, v double, w int"
    )
    assert_same_rows(histogram(df, "v"), [(1, 0.1, 0.1, 50)])
    assert density_by_class(df, "v").isEmpty()
    expected = [
        ("v", "v", 50, None),
        ("v", "w", 50, None),
        ("w", "v", 50, None),
        ("w", "w", 50, 1.0),
    ]
    assert_same_rows(correlate_columns(df, ["v", "w"]), expected)


@pytest.mark.usefixtures("as_if_large")
def test_ranks_are_consecutive_across_partitions(spark):
    rows = [(RNG.choice([None, None, None, "a", "b", str(i)]), i) for i in range(500)]
    ranks, expected = Counter(), []
    for group, value in reversed(rows):
        ranks[group] += 1
        expected.append((group, value, ranks[group]))
    ranked_df = with_rank(
        create_literal_df(spark, rows, "g string, v int"), ["g"], [desc("v")]
    )
    assert_same_rows(ranked_df, expected)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = profiles.quartiles_approx(spark, data_dir).collect()
    assert len(estimates) == 21
    for name, pct, n, estimate in estimates:
        finite_rows = fetch_sql_rows(
            f"SELECT {name} FROM customer_churn WHERE isfinite({name})", data_dir
        )
        values = np.array(finite_rows)
        tolerance = 0.001 * n + 1
        assert n == len(values) and (estimate is None) == (n == 0)
        if n:
            assert (values < estimate).sum() <= n * pct / 100 + tolerance
            assert (values <= estimate).sum() >= n * pct / 100 - tolerance


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_distinct_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = {
        row[0]: (row[4], row[6])
        for row in fetch_sql_rows(profiles.TABLE_PROFILE_SQL, data_dir)
    }
    estimates = profiles.distinct_counts_approx(spark, data_dir).collect()
    assert {name: (n, estimate) for name, n, estimate in estimates} == {
        name: (n, pytest.approx(distinct, rel=0.05))
        for name, (n, distinct) in exact_counts.items()
    }


def test_duplicate_rows_do_not_change_distinct_estimates(spark, medium_dir):
    customers = read_customers(spark, medium_dir)
    expected = [
        (name, 2 * n, estimate)
        for name, n, estimate in estimate_distinct(customers).collect()
    ]
    assert_same_rows(
        estimate_distinct(customers.union(customers).repartition(5)), expected
    )
