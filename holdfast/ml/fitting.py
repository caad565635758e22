"""Deterministic classifier training: the model depends on the data, not on the cluster size."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from holdfast.ml.boosting import FitSpec, boost, prior_log_odds
from holdfast.ml.ensembles import to_spark_model
from holdfast.ml.features import VectorLayout
from holdfast.ml.learners import Boosting, Forest, Learner, Tree
from holdfast.operators.sampling import class_sizes, class_weight, undersample
from holdfast.schema import CLASSES, LABEL
from holdfast.session import run_concurrently
from holdfast.sources.workspace import checkpoint, staging_scope

_ROWS_PER_TASK = 12_500


class ForestVoteAggregator(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces the sub-forest vote columns with the class ``probability`` of the whole forest."""

    def __init__(self, vote_cols: Sequence[str] = ()) -> None:
        super().__init__()
        self.set(self.inputCols, list(vote_cols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        votes = [vector_to_array(col(name)) for name in self.getInputCols()]
        totals = [sum(vote[c] for vote in votes) for c in CLASSES]
        probabilities = array_to_vector(
            array(*[total / sum(totals) for total in totals])
        )
        return dataset.withColumn("probability", probabilities).drop(
            *self.getInputCols()
        )


def _fit_estimator(
    learner: Forest | Tree, sizes: Mapping[int, int], rows: DataFrame
) -> Model:
    estimator = learner.estimator().setLabelCol(LABEL)
    if learner.is_unbalance:
        rows = rows.withColumn("weight", class_weight(sizes))
        estimator.setWeightCol("weight")
    return estimator.fit(rows)


def _fit_deep_trees(
    learner: Forest | Tree, sizes: Mapping[int, int], vectors_df: DataFrame
) -> Model:
    """Fit a random forest or decision tree on deterministically partitioned data.

    Spark samples by partition and row position, so both are derived from row count and row hash.
    """
    with staging_scope():
        if sum(sizes.values()) > learner.max_rows:
            vectors_df = undersample(vectors_df, LABEL, learner.seed, learner.max_rows)
            sizes = class_sizes(vectors_df)
        row_hash = xxhash64(*vectors_df.columns)
        n_partitions = math.ceil(sum(sizes.values()) / _ROWS_PER_TASK)
        train_df = checkpoint(
            vectors_df.repartition(n_partitions, row_hash).sortWithinPartitions(
                row_hash
            )
        )
    sub_learners = learner.groves() if isinstance(learner, Forest) else [learner]
    fits = [
        partial(_fit_estimator, sub_learner, sizes, train_df)
        for sub_learner in sub_learners
    ]
    models = run_concurrently(vectors_df.sparkSession, fits)
    if len(models) == 1:
        return models[0]
    vote_cols = [f"_votes{i}" for i in range(len(models))]
    for sub_forest, name in zip(models, vote_cols):
        sub_forest.setRawPredictionCol(name).setProbabilityCol("").setPredictionCol("")
    return PipelineModel([*models, ForestVoteAggregator(vote_cols)])


def fit_classifier(
    learner: Learner, vectors_df: DataFrame, layout: VectorLayout
) -> Model:
    """Fit ``learner`` on labelled ``features`` vectors; the model outputs ``probability``."""
    sizes = class_sizes(vectors_df)
    if min(sizes.values()) == 0:
        raise ValueError(
            f"Training needs complete rows of both classes, but has {sizes}"
        )
    if not isinstance(learner, Boosting):
        return _fit_deep_trees(learner, sizes, vectors_df)
    fit_spec = FitSpec(learner, sizes)
    (trees,), (binning,), _ = boost(
        vectors_df.withColumn("fold", lit(0)), layout, [fit_spec]
    )
    return to_spark_model(
        vectors_df.sparkSession, trees, binning, prior_log_odds(fit_spec)
    )
