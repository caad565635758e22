"""Preprocessing job that writes feature matrices and fitted state from the customer table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.ml.datasets import Holdout, TrainTestMatrices
from holdfast.ml.features import ColumnRoles, FeatureState
from holdfast.operators.correlation import correlate_with_label
from holdfast.operators.sampling import SEED, TEST_FRACTION
from holdfast.schema import ATTRIBUTES
from holdfast.session import run_concurrently
from holdfast.sources.folders import child
from holdfast.sources.tables import read_input, write_table


def prepare_matrices(
    spark: SparkSession,
    customers_path: str,
    output_path: str,
    roles: ColumnRoles = ColumnRoles(),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write the balanced ``train`` matrix, full ``test`` matrix and ``state`` to ``output_path``.

    Returns a lazy DataFrame of all labelled rows with their split, balanced-sample flag, scaled
    numeric features and active indicators.
    """
    df = read_input(spark, customers_path, [roles.key, *ATTRIBUTES, roles.label])
    with Holdout.fitted(df, roles, test_share, seed) as holdout:
        state = holdout.state
        matrices = holdout.matrices()
        writes = [
            lambda: write_table(matrices.train, child(output_path, "train")),
            lambda: write_table(matrices.test, child(output_path, "test")),
            lambda: state.save(spark, child(output_path, "state")),
        ]
        run_concurrently(spark, writes)
    prepared = state.for_training(holdout.marked_rows())
    return prepared.select(
        roles.key, "side", "sampled", *roles.numeric, state.active(), roles.label
    )


def read_prepared(spark: SparkSession, prepared_path: str) -> TrainTestMatrices:
    """Load the output of ``prepare_matrices``, validating its columns against the fitted state."""
    state = FeatureState.load(spark, child(prepared_path, "state"))
    columns = [state.roles.key, *state.matrix_columns.values(), state.roles.label]
    train, test = [
        read_input(spark, child(prepared_path, split), columns)
        for split in ("train", "test")
    ]
    return TrainTestMatrices(state, train, test)


def rank_features(
    spark: SparkSession, prepared_path: str, output_path: str
) -> DataFrame:
    """Rank training features by churn correlation and write ``output_path/feature_ranking``."""
    matrices = read_prepared(spark, prepared_path)
    state = matrices.state
    vectors = state.with_vector(matrices.train)
    ranking = correlate_with_label(
        vectors, list(state.matrix_columns), state.roles.label
    )
    return write_table(ranking, child(output_path, "feature_ranking"))
