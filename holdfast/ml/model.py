"""A trained churn model: fitted features and a classifier, saved as one Spark ML pipeline."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.ml.ensembles import (
    boosted_probability,
    feature_importance,
    with_contributions,
)
from holdfast.ml.features import FeatureState, densify_features
from holdfast.ml.fitting import ForestVoteAggregator, fit_classifier
from holdfast.ml.forests import forest_probability
from holdfast.ml.learners import Boosting, Learner
from holdfast.operators.evaluation import predicted_class
from holdfast.schema import LABEL
from holdfast.sources.folders import child
from holdfast.sources.tables import (
    break_codegen_stage,
    read_json_document,
    write_json_document,
)


def _select_predictions(
    df: DataFrame, keep_cols: Sequence[str], probability: Column
) -> DataFrame:
    scored_df = df.select(*keep_cols, probability.alias("probability"))
    return scored_df.select(
        *keep_cols,
        predicted_class(col("probability")).alias("prediction"),
        "probability"
    )


def classify(
    classifier: Model, vectors_df: DataFrame, densify: bool = True
) -> DataFrame:
    """Replace the ``features`` column with the churn ``prediction`` and ``probability``."""
    keep_cols = [name for name in vectors_df.columns if name != "features"]
    if isinstance(classifier, PipelineModel) and isinstance(
        classifier.stages[-1], ForestVoteAggregator
    ):
        subforests = classifier.stages[:-1]
        df = vectors_df
        probability = forest_probability(vectors_df.sparkSession, subforests)
    else:
        df = (
            densify_features(vectors_df, classifier.numFeatures)
            if densify
            else vectors_df
        )
        df = classifier.transform(df)
        probability = vector_to_array(col("probability"))[1]
    return _select_predictions(df, keep_cols, probability)


class FeatureStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that prepares customers for scoring and adds the ``features`` vector."""

    document = Param(
        Params._dummy(), "document", "the fitted feature state as JSON values"
    )

    def __init__(self, state: FeatureState | None = None) -> None:
        super().__init__()
        if state is not None:
            self.set(self.document, state.to_document())

    def state(self) -> FeatureState:
        """Return the fitted feature state that this stage applies."""
        return FeatureState.from_document(self.getOrDefault(self.document))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.state()
        return state.with_features(state.for_scoring(break_codegen_stage(dataset)))


@dataclass(frozen=True)
class ChurnModel:
    """A trained classifier with its fitted feature state and hyperparameters."""

    state: FeatureState
    classifier: Model
    params: Mapping[str, Any]

    @classmethod
    def fit(
        cls, learner: Learner, state: FeatureState, matrix: DataFrame
    ) -> "ChurnModel":
        """Train a model on a feature matrix produced by ``state``."""
        label = col(state.roles.label).alias(LABEL)
        feature_cols = ["features"]
        if isinstance(learner, Boosting) and "features" not in matrix.columns:
            matrix = state.with_compact_form(matrix)
            feature_cols = ["features", "compact"]
        vectors_df = state.with_vector(matrix).select(*feature_cols, label)
        classifier = fit_classifier(learner, vectors_df, state.layout)
        params = {"learner": type(learner).__name__.lower(), **asdict(learner)}
        return cls(state, classifier, params)

    def score(self, customers_df: DataFrame, in_bulk: bool = False) -> DataFrame:
        """Score a batch or streaming DataFrame of raw customers without a shuffle.

        The result replaces the raw numeric features with their scaled values, passes other input
        columns through unchanged, and adds ``prediction`` and ``probability``.

        With ``in_bulk``, a boosted model runs vectorised inference in Python workers. This takes
        a few Spark jobs to set up, but gives the same scores much faster on a large table.
        """
        prepared_df = self.state.for_scoring(break_codegen_stage(customers_df))
        if in_bulk and isinstance(self.classifier, GBTClassificationModel):
            return self._score_compact(
                self.state.with_compact_features(prepared_df), prepared_df.columns
            )
        return classify(
            self.classifier, self.state.with_tree_features(prepared_df), densify=False
        )

    def score_matrix(self, matrix: DataFrame) -> DataFrame:
        """Score a feature matrix, returning the key, label, ``prediction`` and ``probability``."""
        keep_cols = [self.state.roles.key, self.state.roles.label]
        if (
            isinstance(self.classifier, GBTClassificationModel)
            and "features" not in matrix.columns
        ):
            return self._score_compact(self.state.with_compact_form(matrix), keep_cols)
        vectors_df = self.state.with_tree_vector(matrix).select(*keep_cols, "features")
        return classify(self.classifier, vectors_df, densify=False)

    def _score_compact(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        probability = boosted_probability(
            df.sparkSession, self.classifier, self.state.layout
        )
        return _select_predictions(break_codegen_stage(df), keep_cols, probability)

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return the feature importances of a boosted model.

        The columns are ``feature``, ``n_splits``, ``importance`` and ``rank_no``.
        """
        return feature_importance(
            spark, self.classifier, list(self.state.matrix_columns)
        )

    def explain(self, customers_df: DataFrame, key: str) -> DataFrame:
        """Return each customer's ``probability`` and log-odds contributions for a boosted model.

        The contributions are the ``baseline`` plus one column per feature. A categorical feature's
        indicators are summed.
        """
        roles = self.state.roles
        layout = self.state.layout
        vectors_df = (
            FeatureStage(self.state).transform(customers_df).select(key, "features")
        )
        widths = [1] * layout.n_numbers + list(layout.category_counts)
        scored_df = classify(
            self.classifier, with_contributions(vectors_df, self.classifier, widths)
        )
        names = "baseline", *roles.numeric, *roles.categorical
        contributions = [
            col("contributions")[i].alias(name) for i, name in enumerate(names)
        ]
        return scored_df.select(key, "probability", *contributions)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model.

        ``path/pipeline`` is a standard ``PipelineModel`` that accepts raw customer rows.
        """
        pipeline = PipelineModel([FeatureStage(self.state), self.classifier])
        pipeline.write().overwrite().save(child(path, "pipeline"))
        write_json_document(spark, dict(self.params), child(path, "params"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load a saved model; the training data is not required."""
        feature_stage, classifier = PipelineModel.load(child(path, "pipeline")).stages
        return cls(
            feature_stage.state(),
            classifier,
            read_json_document(spark, child(path, "params")),
        )
