"""Train and test datasets for the churn model."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from holdfast.functions.numbers import finite_or_null
from holdfast.functions.ratios import training_ratios
from holdfast.ml.features import ColumnRoles, FeatureState
from holdfast.operators.sampling import (
    SEED,
    TEST_FRACTION,
    filter_labelled,
    mark_balanced_sample,
    split_by_key,
)
from holdfast.sources.workspace import cached


@dataclass(frozen=True)
class TrainTestMatrices:
    """Train and test feature matrices, with the fitted state used to build them."""

    state: FeatureState
    train: DataFrame
    test: DataFrame


def split_labelled(
    customers: DataFrame,
    roles: ColumnRoles = ColumnRoles(),
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into train and test sets, with the split name in the ``side`` column."""
    split_df = split_by_key(
        filter_labelled(customers, roles.label), roles.key, test_fraction, seed
    )

    def select_split(name: str) -> DataFrame:
        # Replace the column with a literal to avoid hashing each key twice.
        return split_df.filter(col("side") == name).withColumn("side", lit(name))

    return select_split("train"), select_split("test")


@dataclass(frozen=True)
class Holdout:
    """A train/test split of labelled customers, with feature state fitted on the train set only.

    The state is fitted on all training rows, before incomplete rows are dropped and classes are
    balanced. The test set keeps every row and its original class distribution.
    """

    state: FeatureState
    train: DataFrame
    test: DataFrame
    seed: int

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        roles: ColumnRoles = ColumnRoles(),
        test_fraction: float = TEST_FRACTION,
        seed: int = SEED,
    ) -> "Holdout":
        """Split ``customers`` by key and fit the feature state on the train set."""
        with cls.fitted(customers, roles, test_fraction, seed) as holdout:
            return holdout

    @classmethod
    @contextmanager
    def fitted(
        cls, customers: DataFrame, roles: ColumnRoles, test_fraction: float, seed: int
    ) -> Iterator["Holdout"]:
        """Context manager version of ``fit`` that caches the train set to avoid recomputing it."""
        train_df, test_df = split_labelled(customers, roles, test_fraction, seed)
        with cached(train_df):
            yield cls(FeatureState.fit(train_df, roles), train_df, test_df, seed)

    def _is_complete(self) -> Column:
        derived_cols = (
            training_ratios(self.state.spend_fill) | self.state.thresholds.flags()
        )
        is_complete = lit(True)
        for name in self.state.roles.numeric:
            is_complete &= finite_or_null(derived_cols.get(name, col(name))).isNotNull()
        return is_complete

    @cached_property
    def _drawn(self) -> DataFrame:
        complete_df = self.train.filter(self._is_complete())
        return mark_balanced_sample(complete_df, self.state.roles.label, self.seed)

    def balanced_rows(self) -> DataFrame:
        """Return complete training rows, undersampling the majority class to match the minority."""
        return self._drawn.filter("sampled").drop("sampled")

    def marked_rows(self) -> DataFrame:
        """Return all train and test rows, with ``sampled`` flagging the balanced train set."""
        remaining_df = self.train.filter(~self._is_complete()).union(self.test)
        return self._drawn.union(remaining_df.withColumn("sampled", lit(False)))

    def matrices(self) -> TrainTestMatrices:
        """Build the balanced train matrix and the test matrix, with one named column per feature."""
        return TrainTestMatrices(
            self.state, *map(self.state.matrix, (self.balanced_rows(), self.test))
        )

    def vectors(self, balanced: bool = True) -> TrainTestMatrices:
        """Build both matrices as sparse vectors. Keep all complete training rows unless ``balanced``."""
        train_df = (
            self.balanced_rows() if balanced else self.train.filter(self._is_complete())
        )
        return TrainTestMatrices(
            self.state, *map(self.state.vectors, (train_df, self.test))
        )
