"""Exact quantiles and order statistics without sorting or shuffling the values.

Spark's exact ``percentile`` gathers all distinct values of a column in one task. Here each pass
instead builds a bounded-size histogram to locate the bucket containing a target rank, and the next
pass refines only that bucket. Small integers take one pass, a million distinct values two, and a
trillion four.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, floor, posexplode, when

from holdfast.functions.numbers import finite_or_null
from holdfast.sources.tables import create_literal_df

QUARTILES = (0.25, 0.5, 0.75)
COARSE_BITS = 8
CELLS_PER_ZOOM = 4096

Quantiles = dict[str, list[float | None]]
Rank = tuple[Hashable, int]


class _Bucket(NamedTuple):
    """A histogram bucket of ``n`` values with observed minimum ``low`` and maximum ``high``."""

    low: float
    high: float
    n: int


def _locate_rank(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing ``rank`` and the relative rank within that bucket."""
    offsets = [0, *accumulate(bucket.n for bucket in buckets)]
    index = bisect_right(offsets, rank) - 1
    return buckets[index], rank - offsets[index]


def _collect_histograms(
    df: DataFrame, series: Sequence[Column], bucket_id: Column
) -> list[list[_Bucket]]:
    """Collect the non-empty buckets of each series in ascending order.

    ``bucket_id`` may reference the ``series`` and ``value`` columns.
    """
    bucket_stats = (
        df.select(posexplode(array(*series)).alias("series", "value"))
        .filter(col("value").isNotNull())
        .groupBy("series", bucket_id.alias("cell"))
        .agg(F.min("value"), F.max("value"), count("*"))
    )
    histograms = defaultdict(list)
    for index, _, *summary in bucket_stats.collect():
        histograms[index].append(_Bucket(*summary))
    return [sorted(histograms[index]) for index in range(len(series))]


def _coarse_bucket(value: Column) -> Column:
    """Round to ``COARSE_BITS`` significant bits by Veltkamp splitting, scaled to avoid overflow.

    Buckets of constant relative width do not require the value range in advance and are not
    widened by outliers.
    """
    scaled = value.cast("double") * 2.0**-64
    product = scaled * (2.0 ** (53 - COARSE_BITS) + 1)
    return product - (product - scaled)


class OrderStatistics:
    """Finds the values at given ranks for multiple series of ``df`` in shared passes.

    The series must be all finite doubles or all integers; nulls are ignored. ``df`` is scanned
    once per pass and must return the same rows each time.
    """

    def __init__(self, df: DataFrame, series: Mapping[Hashable, Column]) -> None:
        self._rows = df
        self._series = series
        histograms = _collect_histograms(
            df, list(series.values()), _coarse_bucket(col("value"))
        )
        self._coarse = dict(zip(series, histograms))
        self.sizes = {
            name: sum(bucket.n for bucket in buckets)
            for name, buckets in self._coarse.items()
        }

    def values_at(
        self, ranks: Iterable[Rank], rank_error: float = 0
    ) -> dict[Rank, float]:
        """Return the value at each ``(series, rank)``, where ranks are zero-based and ascending.

        ``rank_error`` is the allowed rank deviation as a fraction of the series size.
        """
        resolved = {}
        pending = {
            (name, rank): _locate_rank(self._coarse[name], rank) for name, rank in ranks
        }
        while True:
            for key, (bucket, rank) in pending.items():
                if bucket.low == bucket.high or rank <= rank_error * self.sizes[key[0]]:
                    resolved[key] = bucket.low
                elif rank == bucket.n - 1:
                    resolved[key] = bucket.high
            pending = {
                key: location
                for key, location in pending.items()
                if key not in resolved
            }
            if not pending:
                return resolved
            refined = self._zoom(
                list({(name, bucket) for (name, _), (bucket, _) in pending.items()})
            )
            pending = {
                key: _locate_rank(refined[key[0], bucket], rank)
                for key, (bucket, rank) in pending.items()
            }

    def _zoom(
        self, targets: list[tuple[Hashable, _Bucket]]
    ) -> dict[tuple, list[_Bucket]]:
        """Split each bucket into at most ``CELLS_PER_ZOOM + 1`` non-empty buckets in one pass."""
        range_filters, series, positions = [], [], []
        for index, (name, bucket) in enumerate(targets):
            range_filters.append(self._series[name].between(bucket.low, bucket.high))
            series.append(when(range_filters[-1], self._series[name]))
            # A bucket with few values yields few sub-buckets, so split it at full precision.
            n_buckets = CELLS_PER_ZOOM if bucket.n > CELLS_PER_ZOOM else 2**52
            position = (
                (col("value") - bucket.low) / (bucket.high - bucket.low) * n_buckets
            )
            positions.append(when(col("series") == index, position))
        filtered = self._rows.filter(reduce(or_, range_filters))
        return dict(
            zip(
                targets,
                _collect_histograms(filtered, series, floor(coalesce(*positions))),
            )
        )


def exact_quantiles(
    df: DataFrame, probabilities: Mapping[str, Sequence[float]]
) -> Quantiles:
    """Compute exact quantiles of each named column's finite values at the given probabilities.

    Quantiles are linearly interpolated at position ``p * (n - 1)``, and are None if the column has
    no finite values.
    """
    statistics = OrderStatistics(
        df, {name: finite_or_null(col(name)) for name in probabilities}
    )
    positions = {
        (name, p): p * (size - 1)
        for name, size in statistics.sizes.items()
        if size
        for p in probabilities[name]
    }
    values = statistics.values_at(
        (name, round_fn(position))
        for (name, _), position in positions.items()
        for round_fn in (math.floor, math.ceil)
    )
    quantiles = {}
    for (name, p), position in positions.items():
        low = values[name, math.floor(position)]
        high = values[name, math.ceil(position)]
        quantiles[name, p] = (
            low if low == high else low * (1 - position % 1) + high * (position % 1)
        )
    return {
        name: [quantiles.get((name, p)) for p in probabilities[name]]
        for name in probabilities
    }


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles to within ``rank_error * n`` ranks.

    The search stops once the error bound is met, so more rows do not require more passes.
    """
    statistics = OrderStatistics(
        df, {name: finite_or_null(col(name)) for name in columns}
    )
    sizes = statistics.sizes
    ranks = {
        (name, p): (name, math.floor(p * sizes[name]))
        for name in columns
        for p in QUARTILES
    }
    values = statistics.values_at(
        [rank for rank in ranks.values() if sizes[rank[0]]], rank_error
    )
    records = [
        (name, round(100 * p), sizes[name], values.get(rank))
        for (name, p), rank in ranks.items()
    ]
    return create_literal_df(
        df.sparkSession,
        records,
        "column_name string, pct int, n bigint, estimate double",
    )
