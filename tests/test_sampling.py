"""Tests that splits, samples and folds are correctly sized, unbiased and order-independent."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, rand

from holdfast.operators import sampling
from holdfast.operators.cleaning import with_finite_numbers
from holdfast.queries import sampling as queries
from holdfast.sources.tables import read_customers, create_literal_df
from tests.support import assert_same_rows

COPIES = 1000


@pytest.fixture
def rows(spark):
    """Distinct rows of both classes, invalid labels, and one duplicated row (a third of the data)."""
    distinct_rows = [(i, int(i % 3 == 0)) for i in range(2003)]
    edge_case_rows = [(1, None), (2, 7), *[(-1, 0)] * COPIES]
    return create_literal_df(
        spark, distinct_rows + edge_case_rows, "customer_id bigint, churn int"
    )


@pytest.mark.parametrize(
    "operator", [sampling.split_exactly, sampling.undersample, sampling.with_folds]
)
def test_results_depend_on_seed_but_not_row_order_or_partitioning(
    request, rows, operator
):
    expected = operator(rows).collect()
    assert Counter(operator(rows, seed=1).collect()) != Counter(expected)
    request.getfixturevalue("as_if_large")
    assert_same_rows(operator(rows.orderBy(rand(5)).repartition(3)), expected)


def test_exact_split_preserves_rows_and_is_unbiased_across_subsets(rows):
    split_rows = sampling.split_exactly(rows).collect()
    assert_same_rows([row[:2] for row in split_rows], rows)
    assert sum(row.side == "test" for row in split_rows) == math.ceil(
        len(split_rows) / 5
    )
    for predicate in (
        lambda r: r.churn == 1,
        lambda r: r.customer_id == -1,
        lambda r: r.customer_id > 1500,
    ):
        sides = [row.side for row in split_rows if predicate(row)]
        assert abs(sides.count("test") - len(sides) / 5) <= 1 + 2.5 * math.sqrt(
            len(sides)
        )


def test_undersampling_samples_duplicate_rows_individually(rows):
    sample_counts = Counter(sampling.undersample(rows).collect())
    class_sizes = sampling.class_sizes(rows)
    assert sample_counts[-1, 0] == pytest.approx(
        COPIES * class_sizes[1] / class_sizes[0], abs=50
    )


def test_folds_differ_by_at_most_one_row_per_class(rows):
    fold_rows = sampling.with_folds(rows).collect()
    assert_same_rows([row[:2] for row in fold_rows], sampling.filter_labelled(rows))
    for label in (0, 1):
        fold_sizes = Counter(row.fold for row in fold_rows if row.churn == label)
        assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_class_smaller_than_fold_count_gets_one_fold_per_row(spark):
    small_df = create_literal_df(
        spark, [(i, 1) for i in range(3)], "customer_id bigint, churn int"
    )
    assert len({row.fold for row in sampling.with_folds(small_df).collect()}) == 3


@pytest.mark.parametrize(
    ("query", "spread"), [(queries.undersample, 0), (queries.undersample_approx, 5)]
)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_undersampling_keeps_minority_class_and_returns_subset_of_input(
    spark, request, tables, query, spread
):
    data_dir = request.getfixturevalue(tables)
    customers = with_finite_numbers(read_customers(spark, data_dir))
    sample = query(spark, data_dir).collect()
    minority_size = min(sampling.class_sizes(customers).values())
    sizes = Counter(row.churn for row in sample)
    assert Counter(sample) <= Counter(customers.collect()) and set(sizes) <= {0, 1}
    assert sizes[1] == minority_size and abs(
        sizes[0] - minority_size
    ) <= spread * math.sqrt(minority_size)
    assert_same_rows(query(spark, data_dir), sample)


@pytest.mark.parametrize(
    "balance",
    [
        sampling.undersample,
        lambda df: sampling.undersample_roughly(df, [col("customer_id")]),
    ],
)
def test_undersampling_preserves_balanced_input_and_is_empty_for_single_class(
    spark, balance
):
    balanced_df = create_literal_df(
        spark, [(i, i % 2) for i in range(40)], "customer_id bigint, churn int"
    )
    assert_same_rows(balance(balanced_df), balanced_df)
    assert balance(balanced_df.filter("churn = 1")).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.holdout_split_exact, queries.stratified_folds]
)
def test_empty_table_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("split", [sampling.split_by_key, sampling.split_exactly])
def test_split_rejects_test_share_outside_unit_interval(rows, split):
    with pytest.raises(ValueError, match="test_share"):
        split(rows, test_share=20)


@pytest.mark.parametrize("max_rows", [2, 100, 1400])
def test_capped_undersampling_limits_shuffle_and_matches_marked_sample(
    rows, monkeypatch, max_rows
):
    marked_df = sampling.mark_balanced_sample(rows, max_rows=max_rows)
    shuffled_counts = []
    original_with_draw = sampling.with_draw

    def spy_with_draw(df, *args):
        shuffled_counts.append(df.distinct().count())
        return original_with_draw(df, *args)

    monkeypatch.setattr(sampling, "with_draw", spy_with_draw)
    sampled_df = sampling.undersample(rows, max_rows=max_rows)
    assert_same_rows(sampled_df, marked_df.filter("sampled").drop("sampled"))
    num_downsampled_classes = (
        marked_df.filter("NOT sampled").select("churn").distinct().count()
    )
    assert max(shuffled_counts) <= num_downsampled_classes * (max_rows // 2 + 2)
