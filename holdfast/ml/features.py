"""Feature engineering for customer attributes: bins, ratios, flags, z-scores and one-hot encoding.

All fitted parameters are stored in one ``FeatureState``. Applying it is a projection with no join
or shuffle, so features are identical for single-row, batch and streaming input.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
    when,
)

from holdfast.functions.ratios import (
    RATIOS,
    scoring_ratios,
    spend_per_usage,
    training_ratios,
)
from holdfast.operators.binning import TenureBins, with_bin_columns
from holdfast.operators.encoding import (
    CATEGORICAL_FEATURES,
    MISSING_CATEGORY,
    category,
    category_counts,
)
from holdfast.operators.quantiles import exact_quantiles
from holdfast.operators.scaling import ScalerStats, fit_scales, standardize
from holdfast.operators.segments import FLAGS, THRESHOLD_QUANTILES, SegmentThresholds
from holdfast.schema import KEY, LABEL, NUMERIC_ATTRIBUTES
from holdfast.session import run_concurrently
from holdfast.sources.tables import (
    break_codegen_stage,
    read_json_document,
    create_literal_df,
    write_json_document,
)

NUMERIC_FEATURES = (*NUMERIC_ATTRIBUTES, *RATIOS, *FLAGS)

_MAX_COLUMN_NAME = 48
_MAX_DENSE_WIDTH = 500


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the key, label, numeric feature and categorical feature columns."""

    key: str = KEY
    label: str = LABEL
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES

    def __post_init__(self) -> None:
        role_counts = Counter([self.key, self.label, *self.numeric, *self.categorical])
        duplicates = [name for name, count in role_counts.items() if count > 1]
        if duplicates:
            raise ValueError(
                f"A column can have only one role: {', '.join(duplicates)}"
            )


class Indicator(NamedTuple):
    """A one-hot indicator: its feature, category and column name in the saved feature matrix."""

    feature: str
    category: str
    column: str

    @property
    def name(self) -> str:
        """The unsanitized name, e.g. 'gender_Female'."""
        return f"{self.feature}_{self.category}"


def add_engineered_features(
    customers_df: DataFrame,
    bins: TenureBins,
    thresholds: SegmentThresholds,
    ratios: Mapping[str, Column],
) -> DataFrame:
    """Add the unscaled engineered features: two bins, three ratios and two flags."""
    return with_bin_columns(customers_df, bins).withColumns(
        {**ratios, **thresholds.flags()}
    )


def _assemble_features(
    df: DataFrame, numeric_cols: Sequence[str], indicator_cols: Sequence[str]
) -> DataFrame:
    """Add ``features``, sparse if that is smaller. Nulls are imputed with 0, the training mean."""
    imputed = {
        f"_filled_{name}": coalesce(col(name), lit(0.0)) for name in numeric_cols
    }
    assembler = VectorAssembler(
        inputCols=[*imputed, *indicator_cols], outputCol="features"
    )
    # Clear the column metadata, which would otherwise list every indicator in every plan and file.
    return (
        assembler.transform(df.withColumns(imputed))
        .withMetadata("features", {})
        .drop(*imputed)
    )


def densify_features(vectors_df: DataFrame, width: int) -> DataFrame:
    """Convert ``features`` to dense vectors, unless ``width`` is too large for that to pay off.

    Each tree node reads one element, which requires a binary search in a sparse vector.
    """
    if width > _MAX_DENSE_WIDTH:
        return vectors_df
    dense = array_to_vector(vector_to_array(col("features")))
    return break_codegen_stage(vectors_df).withColumn("features", dense)


def _one_hot_array(index: Column, n: int) -> Column:
    """One-hot encode ``index`` as an array of length ``n``; index ``n`` gives all zeros."""
    return F.slice(lit([0.0] * n + [1.0] + [0.0] * n), n + 1 - index.cast("int"), n)


def _fit_categories(df: DataFrame, features: tuple[str, ...]) -> dict[str, list[str]]:
    """Collect each feature's distinct categories to the driver, as they are part of the model."""
    rows = category_counts(df, features).drop("n").collect() if features else []
    rows.sort(key=lambda row: (row.category == MISSING_CATEGORY, row.category))
    return {
        name: [row.category for row in rows if row.feature == name] for name in features
    }


def extract_vector_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert unwrapped dense or sparse vectors to COO row indices, column indices and values."""
    values = vectors.field("values").flatten().to_numpy()
    row_idx = pc.list_parent_indices(vectors.field("values")).to_numpy()
    col_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
    is_sparse = vectors.field("indices").is_valid().to_numpy(False)
    col_idx[is_sparse[row_idx]] = vectors.field("indices").flatten().to_numpy()
    return row_idx, col_idx, values


class VectorLayout(NamedTuple):
    """Feature vector layout: ``n_numbers`` numeric features, then each categorical's indicators."""

    n_numbers: int
    category_counts: tuple[int, ...]

    @property
    def is_always_sparse(self) -> bool:
        """Whether vectors are smaller, and so assembled, in sparse form even at maximum density."""
        max_nonzeros = self.n_numbers + len(self.category_counts)
        return 1.5 * (max_nonzeros + 1) < self.n_numbers + sum(self.category_counts)


@dataclass(frozen=True)
class FeatureState:
    """All preprocessing parameters fitted on the training data."""

    roles: ColumnRoles
    bins: TenureBins
    thresholds: SegmentThresholds
    spend_fill: float | None
    scales: dict[str, ScalerStats]
    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, roles: ColumnRoles = ColumnRoles()
    ) -> "FeatureState":
        """Fit the state. Every pass over ``train_df`` is an aggregation with a small result."""
        probs = {**THRESHOLD_QUANTILES, "spend_per_usage": [0.5], "tenure": [0, 1]}
        quantiles = exact_quantiles(
            train_df.withColumn("spend_per_usage", spend_per_usage()), probs
        )
        bins = TenureBins(
            *[None if bound is None else int(bound) for bound in quantiles["tenure"]]
        )
        thresholds = SegmentThresholds.from_quantiles(quantiles)
        (spend_fill,) = quantiles["spend_per_usage"]
        features_df = add_engineered_features(
            train_df, bins, thresholds, training_ratios(spend_fill)
        )
        remaining_fits = [
            lambda: fit_scales(features_df, roles.numeric),
            lambda: _fit_categories(features_df, roles.categorical),
        ]
        scales, categories = run_concurrently(train_df.sparkSession, remaining_fits)
        return cls(roles, bins, thresholds, spend_fill, scales, categories)

    @cached_property
    def indicators(self) -> list[Indicator]:
        """The one-hot indicators in feature matrix order.

        Table column names are case-insensitive and allow only certain characters, so an invalid,
        overlong or colliding name is sanitized and suffixed with its position to make it unique.
        """
        pairs = [
            (name, value)
            for name in self.roles.categorical
            for value in self.categories[name]
        ]
        names = [f"{feature}_{value}" for feature, value in pairs]
        name_counts = Counter(
            name.lower()
            for name in [*names, *self.roles.numeric, self.roles.key, self.roles.label]
        )
        indicators = []
        for position, (pair, name) in enumerate(zip(pairs, names)):
            sanitized = re.sub(r"[^A-Za-z0-9]+", "_", name)[:_MAX_COLUMN_NAME].rstrip(
                "_"
            )
            is_safe = sanitized == name and name_counts[name.lower()] == 1
            indicators.append(
                Indicator(*pair, sanitized if is_safe else f"{sanitized}__{position}")
            )
        return indicators

    @property
    def matrix_columns(self) -> dict[str, str]:
        """Mapping of unsanitized feature names to matrix column names, in model input order."""
        numeric_cols = {name: name for name in self.roles.numeric}
        return numeric_cols | {
            indicator.name: indicator.column for indicator in self.indicators
        }

    def for_training(self, customers_df: DataFrame) -> DataFrame:
        """Engineer and scale features for labelled customers in the training or test set."""
        ratios = training_ratios(self.spend_fill)
        return standardize(
            add_engineered_features(customers_df, self.bins, self.thresholds, ratios),
            self.scales,
        )

    def for_scoring(self, customers_df: DataFrame) -> DataFrame:
        """Engineer and scale customer features for scoring."""
        ratios = scoring_ratios()
        return standardize(
            add_engineered_features(customers_df, self.bins, self.thresholds, ratios),
            self.scales,
        )

    def active(self) -> Column:
        """Return an array column naming the indicators set to 1 in each preprocessed row."""
        names = [
            when(category(name).isin(values), concat(lit(f"{name}_"), category(name)))
            for name, values in self.categories.items()
        ]
        return array_compact(array(*names)).cast("array<string>").alias("active")

    @property
    def layout(self) -> VectorLayout:
        """The layout of the ``features`` vector."""
        counts = [len(self.categories[name]) for name in self.roles.categorical]
        return VectorLayout(len(self.roles.numeric), tuple(counts))

    def _with_places(self, prepared_df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Index the categorical features; return the DataFrame and each feature's index column.

        An unseen category gets the index after the last known one.
        """
        index_cols = {
            name: f"_place_{name}"
            for name in self.roles.categorical
            if self.categories[name]
        }
        if not index_cols:
            return prepared_df, index_cols
        # Prefix every label because Spark ML rejects empty ones.
        label_cols = {
            f"_label_{name}": concat(lit("="), category(name)) for name in index_cols
        }
        vocabularies = [
            [f"={value}" for value in self.categories[name]] for name in index_cols
        ]
        df = break_codegen_stage(prepared_df).withColumns(label_cols)
        for labels, label_col, index_col in zip(
            vocabularies, label_cols, index_cols.values()
        ):
            df = StringIndexerModel.from_labels(
                labels, label_col, index_col, "keep"
            ).transform(df)
        return break_codegen_stage(df.drop(*label_cols)), index_cols

    def with_features(self, prepared_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to preprocessed rows; zero-valued indicators add no cost."""
        df, index_cols = self._with_places(prepared_df)
        vector_cols = [f"_indicators_{name}" for name in index_cols]
        if index_cols:
            # The encoder gets category sizes from column metadata, so fitting scans no data.
            encoder = OneHotEncoder(
                inputCols=list(index_cols.values()), outputCols=vector_cols
            )
            df = encoder.fit(df).transform(df)
        return _assemble_features(df, self.roles.numeric, vector_cols).drop(
            *index_cols.values(), *vector_cols
        )

    def _numbers(self) -> list[Column]:
        return [coalesce(col(name), lit(0.0)) for name in self.roles.numeric]

    def with_tree_features(self, prepared_df: DataFrame) -> DataFrame:
        """Like ``with_features`` plus ``densify_features``, with no intermediate sparse vector."""
        if len(self.matrix_columns) > _MAX_DENSE_WIDTH:
            return self.with_features(prepared_df)
        df, index_cols = self._with_places(prepared_df)
        one_hot = [
            _one_hot_array(col(index_cols[n]), len(self.categories[n]))
            for n in index_cols
        ]
        values = concat(array(*self._numbers()).cast("array<double>"), *one_hot)
        array_df = break_codegen_stage(
            df.withColumn("features", values).drop(*index_cols.values())
        )
        return array_df.withColumn("features", array_to_vector(col("features")))

    def with_compact_features(self, prepared_df: DataFrame) -> DataFrame:
        """Add ``compact`` to preprocessed rows; see ``with_compact_form``."""
        df, index_cols = self._with_places(prepared_df)
        category_codes = [
            (col(index_cols[name]).cast("int") + 1) % (n + 1) if n else lit(0)
            for name, n in zip(self.roles.categorical, self.layout.category_counts)
        ]
        return df.withColumn("compact", array(*self._numbers(), *category_codes))

    def vectors(self, customers_df: DataFrame) -> DataFrame:
        """Build the sparse feature matrix: the key, the ``features`` vector and the label."""
        df = self.with_features(self.for_training(break_codegen_stage(customers_df)))
        return df.select(self.roles.key, "features", self.roles.label)

    def matrix(self, customers_df: DataFrame) -> DataFrame:
        """Build the wide feature matrix: the key, one column per feature, then the label."""
        df, index_cols = self._with_places(
            self.for_training(break_codegen_stage(customers_df))
        )
        conditions = [
            f"`{index_cols[n]}` = {i}"
            for n in index_cols
            for i in range(len(self.categories[n]))
        ]
        one_hot = [
            f"double({cond}) AS `{item.column}`"
            for cond, item in zip(conditions, self.indicators)
        ]
        leading_cols = [f"`{name}`" for name in (self.roles.key, *self.roles.numeric)]
        return df.selectExpr(*leading_cols, *one_hot, f"`{self.roles.label}`")

    def with_vector(self, matrix_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to a feature matrix; a sparse matrix already has it."""
        if "features" in matrix_df.columns:
            return matrix_df
        return _assemble_features(
            matrix_df, self.roles.numeric, [item.column for item in self.indicators]
        )

    def with_tree_vector(self, matrix_df: DataFrame) -> DataFrame:
        """Like ``with_vector`` plus ``densify_features``, with no intermediate sparse vector."""
        width = len(self.roles.numeric) + len(self.indicators)
        if "features" in matrix_df.columns or width > _MAX_DENSE_WIDTH:
            return densify_features(self.with_vector(matrix_df), width)
        values = array(*self._numbers(), *[item.column for item in self.indicators])
        array_df = break_codegen_stage(matrix_df.withColumn("features", values))
        return array_df.withColumn("features", array_to_vector(col("features")))

    def with_compact_form(self, matrix_df: DataFrame) -> DataFrame:
        """Add the ``compact`` array, which is far cheaper than a vector, to a wide feature matrix.

        It holds the numeric features, then a 1-based category index for each categorical feature,
        with 0 if no indicator is set.
        """
        indicator_cols = {name: [] for name in self.roles.categorical}
        for item in self.indicators:
            indicator_cols[item.feature].append(f"`{item.column}`")
        arrays = [
            expr(f"array({', '.join(cols)})").cast("array<double>")
            for cols in indicator_cols.values()
        ]
        category_codes = [array_position(one_hot, 1.0) for one_hot in arrays]
        return matrix_df.withColumn("compact", array(*self._numbers(), *category_codes))

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return every fitted parameter as a row of ``kind``, ``name`` and ``fitted_value``."""
        entries = [
            *[
                ("threshold", name, value)
                for name, value in asdict(self.thresholds).items()
            ],
            ("fill", "spend_per_usage", self.spend_fill),
            ("tenure", "min", self.bins.least),
            ("tenure", "max", self.bins.greatest),
            *[("mean", name, scale.mean) for name, scale in self.scales.items()],
            *[
                ("deviation", name, scale.deviation)
                for name, scale in self.scales.items()
            ],
            *[
                ("indicator", item.name, position)
                for position, item in enumerate(self.indicators)
            ],
        ]
        return create_literal_df(
            spark, entries, "kind string, name string, fitted_value double"
        )

    def to_document(self) -> dict[str, Any]:
        """Return the state as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "FeatureState":
        """Deserialize a state from the output of ``to_document``."""
        roles = document["roles"]
        return cls(
            ColumnRoles(
                roles["key"],
                roles["label"],
                tuple(roles["numeric"]),
                tuple(roles["categorical"]),
            ),
            TenureBins(**document["bins"]),
            SegmentThresholds(**document["thresholds"]),
            document["spend_fill"],
            {name: ScalerStats(*values) for name, values in document["scales"].items()},
            document["categories"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the state, overwriting any existing one."""
        write_json_document(spark, self.to_document(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        """Load a saved state; the training data is not needed."""
        return cls.from_document(read_json_document(spark, path))
