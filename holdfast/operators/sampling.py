"""Reproducible train/test splits, class balancing and fold assignment without a global sort.

The exact operators assign each row a hash-based random draw, find the draw thresholds that yield
the target counts, and compare against them. Results are independent of row order and partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from holdfast.functions.bins import bin_index
from holdfast.functions.hashing import UNIFORM_HASH_RANGE, is_held_out, uniform_hash
from holdfast.operators.joins import Lookup, get_shuffle_partitions
from holdfast.operators.quantiles import OrderStatistics
from holdfast.schema import CLASSES, KEY, LABEL
from holdfast.sources.workspace import stage

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
COPIES_PER_CHUNK = 100_000


def filter_labelled(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return rows.filter(col(label).isin(*CLASSES))


def class_sizes(rows: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Count the rows in each of the two classes."""
    return dict(
        zip(CLASSES, rows.agg(*[count_if(col(label) == c) for c in CLASSES]).first())
    )


def _value_by_class(label: str, values: Mapping[int, object]) -> Column:
    return coalesce(*[when(col(label) == c, value) for c, value in values.items()])


def _split_name(held_out: Column) -> Column:
    return when(held_out, "test").otherwise("train")


def with_draw(rows: DataFrame, purpose: str, seed: int) -> DataFrame:
    """Add ``_draw``, a uniform hash that differs even between duplicates, and stage the result.

    Duplicate rows are counted before the shuffle, then exploded again with a copy number. Heavily
    duplicated rows are exploded in chunks across multiple tasks to avoid skew.
    """
    columns = rows.columns

    def explode_and_stage(chunks: DataFrame) -> DataFrame:
        chunk_end = least("_copies", col("_start") + (COPIES_PER_CHUNK - 1))
        copies = chunks.withColumn("_copy", explode(sequence("_start", chunk_end)))
        draw = uniform_hash([col(name) for name in (*columns, "_copy")], purpose, seed)
        # Store the count on the first copy to derive the remaining chunks without recounting.
        count = when(col("_copy") == 1, col("_copies"))
        return stage(
            copies.select(*columns, draw.alias("_draw"), count.alias("_copies")),
            purpose,
        )

    row_counts = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    hashed = explode_and_stage(row_counts.withColumn("_start", lit(1).cast("bigint")))
    skewed_rows = hashed.filter(col("_copies") > COPIES_PER_CHUNK)
    if not skewed_rows.isEmpty():
        chunk_starts = sequence(
            lit(COPIES_PER_CHUNK + 1), "_copies", lit(COPIES_PER_CHUNK)
        )
        remaining_chunks = skewed_rows.withColumn("_start", explode(chunk_starts))
        n_partitions = get_shuffle_partitions(rows)
        hashed = hashed.union(
            explode_and_stage(
                remaining_chunks.repartition(n_partitions, *columns, "_start")
            )
        )
    return hashed.drop("_copies")


def _draw_statistics_by_class(hashed: DataFrame, label: str) -> OrderStatistics:
    return OrderStatistics(
        hashed, {c: when(col(label) == c, col("_draw")) for c in CLASSES}
    )


def split_by_key(
    rows: DataFrame, key: str = KEY, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side`` ('train' or 'test') by hashing ``key``, so a customer's split is stable."""
    return rows.withColumn("side", _split_name(is_held_out(col(key), test_share, seed)))


def split_exactly(
    rows: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side``, assigning exactly ``test_share`` of the rows (rounded up) to the test split."""
    if not 0 < test_share < 1:
        raise ValueError(
            f"test_share must lie strictly between 0 and 1, not {test_share}"
        )
    hashed = with_draw(rows, "split", seed)
    draw_stats = OrderStatistics(hashed, {"all": col("_draw")})
    n_test = math.ceil(draw_stats.sizes["all"] * Fraction(str(test_share)))
    threshold = (
        draw_stats.values_at([("all", n_test - 1)])["all", n_test - 1] if n_test else -1
    )
    return hashed.withColumn("side", _split_name(col("_draw") <= threshold)).drop(
        "_draw"
    )


def mark_balanced_sample(
    rows: DataFrame, label: str = LABEL, seed: int = SEED, max_rows: int | None = None
) -> DataFrame:
    """Return the labelled rows with a ``sampled`` flag marking a class-balanced sample.

    Each class contributes as many rows as the minority class has, capped at half of ``max_rows``
    if given. Only downsampled classes are shuffled.
    """
    sizes = class_sizes(rows, label)
    k = min(*sizes.values(), math.inf if max_rows is None else max_rows // 2)
    oversized_classes = [c for c in CLASSES if 0 < k < sizes[c]]
    passthrough = (
        filter_labelled(rows, label)
        .filter(~col(label).isin(oversized_classes))
        .withColumn("sampled", lit(k > 0))
    )
    if not oversized_classes:
        return passthrough
    hashed = with_draw(rows.filter(col(label).isin(oversized_classes)), "balance", seed)
    thresholds = _draw_statistics_by_class(hashed, label).values_at(
        (c, k - 1) for c in oversized_classes
    )
    is_sampled = col("_draw") <= _value_by_class(
        label, {c: thresholds[c, k - 1] for c in oversized_classes}
    )
    return passthrough.union(hashed.select(*rows.columns, is_sampled))


def _prefilter_sample_candidates(
    rows: DataFrame, label: str, seed: int, k: int
) -> DataFrame:
    """Filter out rows that cannot have one of the ``k`` lowest draws in their class.

    Only hashes are shuffled. They give the draw of each row's first copy and identify duplicated
    rows. All duplicates are retained, since any copy may have a low draw.
    """
    first_copy = [*map(col, rows.columns), lit(1).cast("bigint")]
    hashed = filter_labelled(rows, label).withColumn(
        "_draw", uniform_hash(first_copy, "balance", seed)
    )
    draw_counts = stage(
        hashed.groupBy(label, "_draw").agg(F.count("*").alias("_copies")), "first-draws"
    )
    draw_stats = _draw_statistics_by_class(draw_counts, label)
    thresholds = draw_stats.values_at(
        (c, k) for c in CLASSES if draw_stats.sizes[c] > k
    )
    duplicates = Lookup.of(draw_counts.filter(col("_copies") > 1))
    if not thresholds or not duplicates.fits_broadcast:
        return rows
    upper_bound = _value_by_class(
        label, {c: thresholds.get((c, k), UNIFORM_HASH_RANGE - 1) for c in CLASSES}
    )
    is_candidate = (col("_draw") <= upper_bound) | col("_copies").isNotNull()
    candidates = duplicates.join(hashed, [label, "_draw"], "left").filter(is_candidate)
    return stage(candidates.select(*rows.columns), "shortlist")


def undersample(
    rows: DataFrame, label: str = LABEL, seed: int = SEED, max_rows: int | None = None
) -> DataFrame:
    """Undersample to exactly equal class sizes without replacement; see ``mark_balanced_sample``."""
    if max_rows is not None:
        rows = _prefilter_sample_candidates(rows, label, seed, max_rows // 2)
    return (
        mark_balanced_sample(rows, label, seed, max_rows)
        .filter("sampled")
        .drop("sampled")
    )


def undersample_roughly(
    rows: DataFrame,
    hash_columns: Sequence[Column],
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Undersample the majority class to roughly the minority class size, without a shuffle.

    Rows with equal ``hash_columns`` are kept or dropped together, so these columns should
    distinguish duplicates.
    """
    sizes = class_sizes(rows, label)
    k = min(sizes.values())
    if k == 0:
        return rows.filter(lit(False))
    sample_fraction = _value_by_class(label, {c: k / size for c, size in sizes.items()})
    return filter_labelled(rows, label).filter(
        uniform_hash(hash_columns, "thin", seed) / float(UNIFORM_HASH_RANGE)
        <= sample_fraction
    )


def with_folds(
    rows: DataFrame, folds: int = FOLDS, label: str = LABEL, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a random, stratified, 0-based ``fold``.

    Within each class, fold sizes differ by at most 1.
    """
    if folds < 2:
        raise ValueError(f"At least two folds are needed, not {folds}")
    hashed = with_draw(filter_labelled(rows, label), "fold", seed)
    draw_stats = _draw_statistics_by_class(hashed, label)
    start_ranks = {
        c: [fold * size // folds for fold in range(1, folds) if size]
        for c, size in draw_stats.sizes.items()
    }
    edges = draw_stats.values_at((c, rank) for c in CLASSES for rank in start_ranks[c])
    fold_by_class = {
        c: bin_index(col("_draw"), [edges[c, rank] for rank in start_ranks[c]], 0)
        for c in CLASSES
    }
    return hashed.withColumn("fold", _value_by_class(label, fold_by_class)).drop(
        "_draw"
    )


def class_weight(sizes: Mapping[int, int], label: str = LABEL) -> Column:
    """Return the majority class size divided by the size of the row's class."""
    return try_divide(lit(max(sizes.values())), _value_by_class(label, sizes))


def with_class_weights(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the labelled rows with a ``weight`` that gives both classes equal total weight."""
    return filter_labelled(rows, label).withColumn(
        "weight", class_weight(class_sizes(rows, label), label)
    )
