"""Tenure bins, fitted once so that bin assignment is independent of the scoring batch."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from holdfast.functions.bins import age_group, format_range_label

BIN_COLUMNS = ("tenure_group", "age_group")
TENURE_BIN_MONTHS = 12


@dataclass(frozen=True)
class TenureBins:
    """Equal-width bins that start at the minimum fitted tenure and cover the maximum."""

    least: int | None
    greatest: int | None
    width: int = TENURE_BIN_MONTHS

    @classmethod
    def fit(
        cls, customers_df: DataFrame, width: int = TENURE_BIN_MONTHS
    ) -> "TenureBins":
        """Fit the bins to the minimum and maximum tenure in ``customers_df``."""
        return cls(*customers_df.agg(F.min("tenure"), F.max("tenure")).first(), width)

    @property
    def count(self) -> int:
        """The number of bins."""
        return (
            0 if self.least is None else (self.greatest - self.least) // self.width + 1
        )

    def label(self, tenure: Column) -> Column:
        """Return the bin label for a tenure, e.g. '13 - 24', or null if it is out of range."""
        if self.least is None:
            return lit(None).cast("string")
        offset = tenure.cast("bigint") - self.least
        label = format_range_label(
            offset - offset % self.width + self.least, self.width
        )
        return when(offset.between(0, self.count * self.width - 1), label)

    def all_labels(self, spark: SparkSession) -> DataFrame:
        """Return the labels of all bins, including empty ones, as ``tenure_group``."""
        start = col("id") * self.width + (self.least or 0)
        return spark.range(self.count).select(
            format_range_label(start, self.width).alias("tenure_group")
        )


def with_bin_columns(customers_df: DataFrame, bins: TenureBins) -> DataFrame:
    """Add ``tenure_group`` using the fitted bins and ``age_group`` using fixed bins."""
    return customers_df.withColumns(
        {"tenure_group": bins.label(col("tenure")), "age_group": age_group(col("age"))}
    )
