"""Hyperparameters for the three supported classifier types."""

import random
from dataclasses import dataclass, replace

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier

from holdfast.operators.sampling import SEED

MAX_TREE_DEPTH = 30
TREES_PER_SUBFOREST = 13


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees. The defaults match the production model.

    Trees grow level-wise, and the last level takes the best splits up to the ``num_leaves`` limit.
    ``lambda_l2`` regularises the leaf values, and ``is_unbalance`` applies balanced class weights.
    Bin edges are computed from a sample of at most ``bin_rows`` rows; the trees train on all rows.
    """

    learning_rate: float = 0.05
    n_estimators: int = 200
    num_leaves: int = 31
    max_depth: int | None = 10
    min_data_in_leaf: int = 20
    lambda_l2: float = 0.1
    is_unbalance: bool = True
    max_bins: int = 255
    bin_rows: int = 50_000
    seed: int = SEED

    @property
    def depth(self) -> int:
        """The minimum depth needed for ``num_leaves`` leaves, capped at ``max_depth``."""
        return min((self.num_leaves - 1).bit_length(), self.max_depth or MAX_TREE_DEPTH)

    def on_balanced_rows(self) -> "Boosting":
        """Return a canonical config, so configs equivalent on balanced classes compare equal."""
        num_leaves = min(self.num_leaves, 2**self.depth)
        return replace(
            self, num_leaves=num_leaves, max_depth=self.depth, is_unbalance=False
        )


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest of deep Gini trees trained on bootstrap samples.

    Unpruned trees grow with the training set, and every scoring task must hold the whole model.
    Larger inputs are therefore reduced to a balanced, deterministic sample of ``max_rows``
    labelled rows.
    """

    n_estimators: int = 100
    max_depth: int = MAX_TREE_DEPTH
    min_data_in_leaf: int = 1
    is_unbalance: bool = False
    max_bins: int = 255
    max_rows: int = 20_000
    seed: int = SEED

    def groves(self) -> list["Forest"]:
        """Split the forest into small subforests, each with its own seed.

        Spark sends all trees under construction to every task, at every level. Since the trees are
        independent, training subforests gives an equivalent forest at a fraction of the cost.
        """
        return [
            replace(
                self,
                n_estimators=min(TREES_PER_SUBFOREST, self.n_estimators - tree_offset),
                seed=random.Random(f"{self.seed}:{tree_offset}").getrandbits(48),
            )
            for tree_offset in range(0, self.n_estimators, TREES_PER_SUBFOREST)
        ]

    def estimator(self) -> RandomForestClassifier:
        """Build the Spark ML estimator with these hyperparameters."""
        return RandomForestClassifier(
            numTrees=self.n_estimators,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_data_in_leaf,
            maxBins=self.max_bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Tree:
    """Hyperparameters for the baseline, one deep Gini tree. See ``Forest`` for ``max_rows``."""

    max_depth: int = MAX_TREE_DEPTH
    min_data_in_leaf: int = 1
    is_unbalance: bool = False
    max_bins: int = 255
    max_rows: int = 100_000
    seed: int = SEED

    def estimator(self) -> DecisionTreeClassifier:
        """Build the Spark ML estimator with these hyperparameters."""
        return DecisionTreeClassifier(
            cacheNodeIds=True,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_data_in_leaf,
            maxBins=self.max_bins,
            seed=self.seed,
        )


Learner = Boosting | Forest | Tree

# Untuned boosting hyperparameters.
BASELINE_BOOSTING = Boosting(
    learning_rate=0.1,
    n_estimators=100,
    max_depth=None,
    lambda_l2=0.0,
    is_unbalance=False,
)
