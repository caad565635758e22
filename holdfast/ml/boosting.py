"""Gradient boosting that trains multiple models in shared passes over the data.

Spark ML runs one job per level, tree and model, or over 100,000 jobs for the default search. Here a
single job covers all folds and hyperparameter settings, and each model's trees are pipelined: a pass
starts one tree, adds a level to each unfinished tree, and computes leaf values for the oldest. The
job count therefore follows the tree count of the largest model. Splits use gradients that are stale
by a few trees, which is harmless at a small learning rate; leaf values are Newton steps on current
gradients.

Rows are binned map-side, and only the bins are shuffled and checkpointed, once. Each task processes
one shard of the models on one data partition, block by block, and emits one histogram per model.
Margins (log odds) are only cached, since they can be recomputed from the bins and finished trees.
"""

import math
import pickle
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from holdfast.ml.features import VectorLayout, extract_vector_entries
from holdfast.ml.histograms import (
    GRADIENT_SCALE,
    NO_SPLITS,
    Binning,
    GrownTree,
    TreeRouter,
    find_best_splits,
    compute_bin_edges,
    build_gradient_histogram,
    compute_leaf_sums,
    select_level_splits,
)
from holdfast.ml.learners import Boosting
from holdfast.schema import CLASSES, LABEL
from holdfast.session import run_concurrently
from holdfast.sources.code import ship_package
from holdfast.sources.workspace import checkpoint

# Performance settings; none of them affects the trained models.
BLOCK_ROWS = 100_000
_CACHE_BLOCK_ROWS = 2**14
_MIN_ROWS_PER_TASK = 10_000
_BLOCKS_PER_TASK = 50
_MARGINS_PER_FIT_GROUP = 2**24
_CHUNKS_PER_BATCH = 16
_BLOCKS_PER_SUM = 32
_MAX_COLLECTED_HISTOGRAMS = 64
_PASSES_PER_CACHE = 5
# Recompute margins from the checkpoint at this interval to truncate their lineage.
_PASSES_PER_CHECKPOINT = 70


@dataclass(frozen=True)
class FitSpec:
    """A model to train on all folds except ``held_out``; ``sizes`` are its training class counts."""

    settings: Boosting
    sizes: Mapping[int, int]
    held_out: int | None = None

    @property
    def class_weights(self) -> np.ndarray:
        """The sample weight for each class."""
        if not self.settings.is_unbalance:
            return np.ones(len(CLASSES))
        return max(self.sizes.values()) / np.array([self.sizes[c] for c in CLASSES])

    @property
    def view(self) -> tuple:
        """The view key. Fits with equal keys share the same training rows and binning."""
        return (
            self.held_out,
            self.settings.max_bins,
            self.settings.bin_rows,
            self.settings.seed,
        )


def _decode_features(
    rows: pa.Table, layout: VectorLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Decode compact rows or unwrapped vectors into numeric and categorical (feature, row) arrays."""
    if "compact" in rows.column_names:
        values = pc.list_flatten(rows["compact"]).to_numpy().reshape(len(rows), -1).T
        return values[: layout.n_numbers], values[layout.n_numbers :].astype(np.int32)
    vectors = rows["features"].combine_chunks()
    row_idx, col_idx, values = extract_vector_entries(vectors)
    numeric = np.zeros((layout.n_numbers, len(vectors)))
    is_numeric = col_idx < layout.n_numbers
    numeric[col_idx[is_numeric], row_idx[is_numeric]] = values[is_numeric]
    offsets = np.cumsum([layout.n_numbers, *layout.category_counts])
    col_idx, row_idx = col_idx[is_set := ~is_numeric & (values != 0)], row_idx[is_set]
    feature_idx = np.searchsorted(offsets, col_idx, "right") - 1
    categorical = np.zeros((len(layout.category_counts), len(vectors)), np.int32)
    categorical[feature_idx, row_idx] = col_idx - offsets[feature_idx] + 1
    return numeric, categorical


def _as_sparse(compact: Column, layout: VectorLayout) -> list[Column]:
    """Return columns that hash like the sparse vector of a ``compact`` row, without building it.

    The columns are the vector's type, size, indices and values. Unset entries are null, which the
    hash skips.
    """
    *offsets, vector_size = accumulate([layout.n_numbers, *layout.category_counts])
    inputs = [
        compact[feature_idx] for feature_idx in range(layout.n_numbers + len(offsets))
    ]
    numeric = inputs[: layout.n_numbers]
    categorical = inputs[layout.n_numbers :]
    one_hot_indices = [
        code.cast("int") + (offset - 1) for offset, code in zip(offsets, categorical)
    ]
    entries = [
        *range(len(numeric)),
        *one_hot_indices,
        *numeric,
        *[1.0] * len(one_hot_indices),
    ]
    masked_entries = [
        when(value != 0, entry) for value, entry in zip(inputs * 2, entries)
    ]
    return [lit(0).cast("byte"), lit(vector_size), *masked_entries]


def _fit_binning(rows: DataFrame, layout: VectorLayout, fit: FitSpec) -> Binning:
    """Compute bin edges from a bounded, hash-based sample of the fit's distinct training rows."""

    def uniform_hash(*cols: Column | str) -> Column:
        return xxhash64(lit(fit.settings.seed), *cols) / 2.0**64 + 0.5

    fraction = fit.settings.bin_rows / sum(fit.sizes.values())
    is_sampled = uniform_hash("features") <= fraction
    if "compact" in rows.columns and layout.is_always_sparse:
        # The lambda excludes the filter from whole-stage codegen, where the hash would make the
        # scan's method too large for the JVM to compile. Lambdas are interpreted, so hash outside it.
        threshold = transform(lit([fraction]), lambda value: value)[0]
        is_sampled = uniform_hash(*_as_sparse(col("compact"), layout)) <= threshold
    candidates_df = rows.filter(
        ~col("fold").eqNullSafe(fit.held_out) & is_sampled
    ).select("features")
    sample_df = (
        candidates_df.distinct()
        .orderBy(uniform_hash("features"))
        .limit(fit.settings.bin_rows)
    )
    numeric, _ = _decode_features(sample_df.toArrow(), layout)
    return Binning(
        [compute_bin_edges(x, fit.settings.max_bins) for x in numeric],
        layout.category_counts,
    )


class _RowChunk(NamedTuple):
    """A checkpointed chunk of rows, with compressed bins for each view."""

    labels: np.ndarray
    folds: np.ndarray
    bins: dict[tuple, bytes]


def _build_binned_chunks(
    layout: VectorLayout,
    binnings: Mapping[tuple, Binning],
    n_parts: int,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin each batch and split it into equal chunks, so round-robin partitions are balanced."""
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch])
        features = _decode_features(rows, layout)
        views = {view: binning.apply(*features) for view, binning in binnings.items()}
        labels = rows[LABEL].to_numpy().astype(np.uint8)
        folds = rows["fold"].to_numpy()
        folds = folds.astype(
            np.result_type(*map(np.min_scalar_type, (folds.min(), folds.max())))
        )
        chunk_size, chunks = (
            min(math.ceil(len(rows) / min(n_parts, _CHUNKS_PER_BATCH)), block_rows),
            [],
        )
        for row_slice in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            bins = {
                view: zlib.compress(pickle.dumps(views[view][:, row_slice]), 1)
                for view in views
            }
            chunks.append(
                pickle.dumps(_RowChunk(labels[row_slice], folds[row_slice], bins))
            )
        yield pa.record_batch({"piece": chunks})


def _blocks(rows: Iterable[tuple[bytes]], block_rows: int) -> Iterator[list[_RowChunk]]:
    block, n_rows = [], 0
    for chunk in (pickle.loads(serialized) for (serialized,) in rows):
        if n_rows + len(chunk.labels) > block_rows:
            yield block
            block, n_rows = [], 0
        block.append(chunk)
        n_rows += len(chunk.labels)
    if block:
        yield block


class _View(NamedTuple):
    """Binned rows and their labels."""

    bins: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, block: Sequence[_RowChunk], fit: FitSpec, held_out: bool) -> "_View":
        """Select the fit's validation rows from ``block`` if ``held_out``, else its training rows."""
        bins = np.hstack(
            [pickle.loads(zlib.decompress(chunk.bins[fit.view])) for chunk in block]
        )
        mask = (
            np.concatenate([chunk.folds == fit.held_out for chunk in block]) == held_out
        )
        labels = np.concatenate([chunk.labels for chunk in block])
        return cls(bins.compress(mask, axis=1), labels[mask])


class _Tile(NamedTuple):
    """A task's working set: one block of rows and its margins for one shard of the fits."""

    views: dict[tuple, _View]
    margins: dict[int, np.ndarray]


class _FitStep(NamedTuple):
    """The work for one fit in one pass.

    ``finished`` holds the splits and leaf values not yet applied to the cached margins. Each tree in
    ``growing`` is split at its level in ``levels``. Leaf values are computed for the tree in
    ``closing``, if any.
    """

    finished: list[tuple[np.ndarray, np.ndarray]]
    growing: list[np.ndarray]
    levels: list[int]
    closing: list[np.ndarray]

    def caught_up(self, margins: np.ndarray, router: TreeRouter) -> np.ndarray:
        """Return ``margins`` plus the finished trees' predictions for the rows in ``router``."""
        margins = margins.copy()
        for splits, values in self.finished:
            leaves = router.leaves(splits)
            for rows in _row_chunks(len(margins)):
                margins[rows] += values[leaves[rows].astype(np.intp)]
        return margins


@dataclass(frozen=True)
class _Pass:
    """The plan for one pass. Steps are pickled per shard, so a task deserializes only its own."""

    fits: Sequence[FitSpec]
    binnings: Mapping[tuple, Binning]
    n_parts: int
    n_shares: int
    block_rows: int
    steps: Sequence[bytes] = ()

    def with_steps(self, steps: Mapping[int, _FitStep]) -> "_Pass":
        shards = [{} for _ in range(self.n_shares)]
        for index, step in steps.items():
            shards[index % self.n_shares][index] = step
        return replace(self, steps=[pickle.dumps(shard) for shard in shards])

    def fresh_tiles(
        self, task_idx: int, chunks: Iterator, held_out: bool = False
    ) -> Iterator[_Tile]:
        """Build tiles from the checkpointed rows. The steps must include all finished trees."""
        steps = self._steps(task_idx)
        for block in _blocks(chunks, self.block_rows):
            views, margins = {}, {}
            for index in steps:
                fit = self.fits[index]
                if fit.view not in views:
                    views[fit.view] = _View.of(block, fit, held_out)
                margins[index] = np.full(
                    len(views[fit.view].labels), prior_log_odds(fit)
                )
            yield self._caught_up(_Tile(views, margins), steps)

    def advanced(self, task_idx: int, tiles: Iterator[_Tile]) -> Iterator[_Tile]:
        steps = self._steps(task_idx)
        return (self._caught_up(tile, steps) for tile in tiles)

    def _routed(
        self, tile: _Tile, steps: Mapping[int, _FitStep]
    ) -> Iterator[tuple[int, TreeRouter]]:
        """Yield (fit index, router) pairs for ``steps``, sharing one router per view."""
        for view, (bins, _) in tile.views.items():
            router = TreeRouter(bins)
            yield from (
                (index, router) for index in steps if self.fits[index].view == view
            )

    def _caught_up(self, tile: _Tile, steps: Mapping[int, _FitStep]) -> _Tile:
        margins = {
            index: steps[index].caught_up(tile.margins[index], router)
            for index, router in self._routed(tile, steps)
        }
        return tile._replace(margins=margins)

    def sums(
        self, task_idx: int, tiles: Iterator[_Tile]
    ) -> Iterable[tuple[tuple, list[np.ndarray]]]:
        """Aggregate each fit's histogram and the leaf sums of its ``closing`` tree over ``tiles``."""
        partition_id = task_idx % self.n_parts
        steps = self._steps(task_idx)
        return _sum_histograms_by_key(
            self._tile_sums(partition_id, tile, index, steps[index], router)
            for tile in tiles
            for index, router in self._routed(tile, steps)
        )

    def _tile_sums(
        self,
        partition_id: int,
        tile: _Tile,
        index: int,
        step: _FitStep,
        router: TreeRouter,
    ) -> tuple[tuple, list[np.ndarray]]:
        fit = self.fits[index]
        (bins, labels), binning = tile.views[fit.view], self.binnings[fit.view]
        gradients, hessians = _gradients(
            fit, labels, step.caught_up(tile.margins[index], router)
        )
        n_bins = binning.starts[-1]
        stats = build_gradient_histogram(
            step.growing, bins, gradients, n_bins, binning.bundles, router
        )
        stats += [
            compute_leaf_sums(splits, router, gradients, hessians)
            for splits in step.closing
        ]
        shapes = tuple(zip(step.levels, [len(splits) + 1 for splits in step.growing]))
        return (partition_id, index, shapes), stats

    def decided(
        self, aggregated: tuple[tuple, list[np.ndarray]]
    ) -> tuple[int, list, list]:
        """Return the fit index, new splits for its growing trees, and its ``closing`` tree's leaves."""
        (_, index, shapes), (sums, counts, *leaf_sums) = aggregated
        fit = self.fits[index]
        settings = fit.settings
        binning = self.binnings[fit.view]
        split_bins, gains = find_best_splits(
            sums, counts, binning, settings.min_data_in_leaf
        )
        levels, start = [], 0
        for level, n_leaves in shapes:
            leaves = slice(start, start := start + n_leaves)
            levels.append(
                select_level_splits(
                    level,
                    split_bins[leaves],
                    gains[leaves],
                    binning,
                    settings.num_leaves,
                )
            )
        l2_penalty = (
            max(settings.lambda_l2, 1e-3) * GRADIENT_SCALE / fit.class_weights.max()
        )
        lr = settings.learning_rate
        return (
            index,
            levels,
            [(lr * grad / (hess + l2_penalty), n) for grad, hess, n in leaf_sums],
        )

    def held_out_scores(
        self, task_idx: int, chunks: Iterator
    ) -> Iterator[tuple[int, list, list]]:
        for tile in self.fresh_tiles(task_idx, chunks, held_out=True):
            for index, margins in tile.margins.items():
                labels = tile.views[self.fits[index].view].labels
                yield index, labels.tolist(), _sigmoid(margins).tolist()

    def _steps(self, task_idx: int) -> dict[int, _FitStep]:
        return pickle.loads(self.steps[task_idx // self.n_parts])


def _row_chunks(n_rows: int) -> Iterator[slice]:
    """Return row slices small enough for temporary arrays to fit in the CPU cache."""
    return (
        slice(start, start + _CACHE_BLOCK_ROWS)
        for start in range(0, n_rows, _CACHE_BLOCK_ROWS)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def _gradients(fit: FitSpec, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Compute the weighted negative gradient and Hessian of each row's loss, quantized to integers."""
    weights = fit.class_weights
    grad_hess = np.empty((2, len(labels)), np.int64)
    scaled_weights = GRADIENT_SCALE * weights / weights.max()
    for rows in _row_chunks(len(labels)):
        probs = _sigmoid(margins[rows])
        row_weights = scaled_weights[labels[rows].astype(np.intp)]
        grad_hess[0, rows] = np.rint(row_weights * (labels[rows] - probs))
        grad_hess[1, rows] = np.rint(row_weights * (probs * (1 - probs)))
    return grad_hess


def _add_histograms(sums: list[np.ndarray], more: list[np.ndarray]) -> list[np.ndarray]:
    return [*map(np.add, sums, more)]


def _sum_histograms_by_key(
    sums: Iterable[tuple[tuple, list]],
) -> Iterable[tuple[tuple, list]]:
    totals = {}
    for key, arrays in sums:
        totals[key] = _add_histograms(totals[key], arrays) if key in totals else arrays
    return totals.items()


def prior_log_odds(fit: FitSpec) -> float:
    """Return the prior log odds of churn, used as the fit's initial margin."""
    negative_weight, positive_weight = fit.class_weights * [
        fit.sizes[c] for c in CLASSES
    ]
    return math.log(positive_weight / negative_weight)


@dataclass
class _FitState:
    """The training state of one fit between passes."""

    settings: Boosting
    n_started: int = 0
    n_stored: int = 0
    # (depth, splits, gains) for each unfinished tree, oldest first.
    open_trees: deque = field(default_factory=deque)
    trees: list[GrownTree] = field(default_factory=list)

    @property
    def is_done(self) -> bool:
        return len(self.trees) == self.settings.n_estimators

    def next_step(self) -> _FitStep:
        if self.n_started < self.settings.n_estimators:
            self.open_trees.append((0, NO_SPLITS, np.zeros(0)))
            self.n_started += 1
        growing = [tree for tree in self.open_trees if tree[0] < self.settings.depth]
        closing = [
            splits
            for depth, splits, _ in self.open_trees
            if depth == self.settings.depth
        ]
        unapplied_trees = self._finished(self.n_stored)
        return _FitStep(
            unapplied_trees, [t[1] for t in growing], [t[0] for t in growing], closing
        )

    def storing_step(self, afresh: bool) -> _FitStep:
        """Return a step with the unapplied trees (all trees if ``afresh``) and mark them applied."""
        start, self.n_stored = 0 if afresh else self.n_stored, len(self.trees)
        return _FitStep(self._finished(start), [], [], [])

    def _finished(self, start: int) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(tree.splits, tree.values) for tree in self.trees[start:]]

    def record(self, new_levels: list, leaf_stats: list) -> None:
        for values, sizes in leaf_stats:
            _, splits, gains = self.open_trees.popleft()
            self.trees.append(GrownTree(splits, values, sizes, gains))
        self.open_trees = deque(
            (
                depth + 1,
                np.concatenate([splits, new_splits]),
                np.concatenate([gains, new_gains]),
            )
            for (depth, splits, gains), (new_splits, new_gains) in zip(
                self.open_trees, new_levels
            )
        )


def _summed_over_blocks(
    sums: RDD, n_parts: int, n_shards: int, max_partials: int
) -> RDD:
    """Tree-reduce the per-partition sums until each fit has at most ``max_partials`` left."""
    fan_in = _BLOCKS_PER_SUM

    def rekey(item: tuple) -> tuple:
        (partition_id, *fit_key), arrays = item
        return (partition_id // fan_in, *fit_key), arrays

    while n_parts > max_partials:
        n_parts = math.ceil(n_parts / fan_in)
        sums = sums.map(rekey).reduceByKey(_add_histograms, n_parts * n_shards)
    return sums


def _find_splits(plan: _Pass, tiles: RDD, n_fits: int) -> list[tuple[int, list, list]]:
    """Run one pass. Collect the histograms if few, saving a stage; otherwise collect only splits."""
    max_partials = max(
        min(_MAX_COLLECTED_HISTOGRAMS // n_fits, _BLOCKS_PER_SUM, plan.n_parts), 1
    )
    sums = tiles.mapPartitionsWithIndex(plan.sums)
    sums = _summed_over_blocks(sums, plan.n_parts, plan.n_shares, max_partials)
    if max_partials == 1:
        tree_updates = sums.map(plan.decided).collect()
    else:
        totals = _sum_histograms_by_key(
            ((0, *key), arrays) for (_, *key), arrays in sums.collect()
        )
        tree_updates = [*map(plan.decided, totals)]
    if plan.n_parts > max_partials:
        sums.cleanShuffleDependencies()
    return tree_updates


def _partition_count(n_rows: int, n_shards: int, n_cores: int) -> int:
    """Choose enough partitions to bound their size and use cores the fits would leave idle."""
    min_partitions = math.ceil(n_rows / (BLOCK_ROWS * _BLOCKS_PER_TASK))
    target_partitions = (
        math.ceil(min_partitions * n_shards / n_cores) * n_cores // n_shards
    )
    return max(min_partitions, min(target_partitions, n_rows // _MIN_ROWS_PER_TASK))


def _batch_fits(n_rows: int, n_fits: int, n_shards: int) -> list[range]:
    """Group fits into training batches, so a larger search does not cache more margins."""
    fits_per_shard = math.ceil(n_fits / n_shards)
    n_batches = math.ceil(fits_per_shard / max(_MARGINS_PER_FIT_GROUP // n_rows, 1))
    batch_size = math.ceil(fits_per_shard / n_batches) * n_shards
    return [
        range(start, min(start + batch_size, n_fits))
        for start in range(0, n_fits, batch_size)
    ]


def _grow_trees(plan: _Pass, chunks: RDD, states: Mapping[int, _FitState]) -> None:
    """Run training passes until every fit in ``states`` has all its trees."""
    cached, pass_idx = [], 0
    try:
        while states := {
            index: state for index, state in states.items() if not state.is_done
        }:
            recompute = pass_idx % _PASSES_PER_CHECKPOINT == 0
            if recompute or pass_idx % _PASSES_PER_CACHE == 0:
                steps = {
                    index: state.storing_step(recompute)
                    for index, state in states.items()
                }
                plan = plan.with_steps(steps)
                source, build_tiles = (
                    (chunks, plan.fresh_tiles)
                    if recompute
                    else (cached[0], plan.advanced)
                )
                tiles = source.mapPartitionsWithIndex(build_tiles)
                # Tiles reach the JVM already serialized, so avoid serializing them again.
                cached.append(tiles.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            plan = plan.with_steps(
                {index: state.next_step() for index, state in states.items()}
            )
            for index, new_levels, leaf_stats in _find_splits(
                plan, cached[-1], len(states)
            ):
                states[index].record(new_levels, leaf_stats)
            if len(cached) > 1:
                cached.pop(0).unpersist()
            pass_idx += 1
    finally:
        for tiles in cached:
            tiles.unpersist()


class BoostingResult(NamedTuple):
    """The trees, binning and out-of-fold scores for each fit.

    ``held_out`` contains ``fit`` (the fit index), the label and ``score`` for each held-out row.
    """

    trees: list[list[GrownTree]]
    binnings: list[Binning]
    held_out: DataFrame


def _held_out_scores(
    spark: SparkSession, plan: _Pass, chunks: RDD, states: Mapping[int, _FitState]
) -> DataFrame:
    plan = plan.with_steps(
        {index: state.storing_step(afresh=True) for index, state in states.items()}
    )
    block_scores = chunks.mapPartitionsWithIndex(plan.held_out_scores)
    schema = f"fit int, {LABEL} array<int>, score array<double>"
    scores_df = spark.createDataFrame(block_scores, schema, verifySchema=False)
    return scores_df.select("fit", inline(arrays_zip(LABEL, "score")))


def boost(
    vectors: DataFrame, layout: VectorLayout, fits: Sequence[FitSpec]
) -> BoostingResult:
    """Train all ``fits`` on a DataFrame with ``features``, label and ``fold`` columns.

    If a ``compact`` column is present, rows are binned from it instead of ``features``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    df = vectors.withColumn("features", unwrap_udt("features"))
    binning_jobs = {fit.view: partial(_fit_binning, df, layout, fit) for fit in fits}
    n_rows, *fitted_binnings = run_concurrently(
        spark, [df.count, *binning_jobs.values()]
    )
    binnings = dict(zip(binning_jobs, fitted_binnings))
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = min(len(fits), n_cores)
    n_parts = _partition_count(n_rows, n_shards, n_cores)
    to_chunks = partial(_build_binned_chunks, layout, binnings, n_parts, BLOCK_ROWS)
    df = df.select("compact" if "compact" in df.columns else "features", LABEL, "fold")
    binned_df = checkpoint(
        df.mapInArrow(to_chunks, "piece binary").repartition(n_parts)
    )
    chunks = spark.sparkContext.union([binned_df.rdd] * n_shards)
    plan = _Pass(fits, binnings, n_parts, n_shards, BLOCK_ROWS)

    states = {index: _FitState(fit.settings) for index, fit in enumerate(fits)}
    for fit_batch in _batch_fits(n_rows, len(fits), n_shards):
        _grow_trees(plan, chunks, {index: states[index] for index in fit_batch})
    return BoostingResult(
        [state.trees for state in states.values()],
        [binnings[fit.view] for fit in fits],
        _held_out_scores(spark, plan, chunks, states),
    )
