"""Tests for running Spark jobs concurrently."""

from functools import partial

import pytest

from holdfast.session import run_concurrently


def test_results_preserve_action_order(spark):
    count_actions = [spark.range(n).count for n in (100_000, 1, 20)]
    assert run_concurrently(spark, count_actions) == [100_000, 1, 20]


def test_failure_cancels_other_actions(spark):
    finished = []

    def run_many_jobs():
        for _ in range(2000):
            spark.range(10**7).selectExpr("max(hash(id))").collect()
        finished.append(True)

    with pytest.raises(ValueError, match="invalid literal"):
        run_concurrently(
            spark,
            [run_many_jobs, partial(int, "x"), run_many_jobs, run_many_jobs],
            at_once=2,
        )
    assert not finished
    assert spark.range(3).count() == 3
