"""Expressions that assign numeric values to labelled or indexed bins."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

# The model's age bins as (label, min age, max age), with inclusive bounds.
AGE_GROUPS = (
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, 99),
)


def age_group(age: Column) -> Column:
    """Return the model's age bin, or null if the age is null or outside 18 to 99."""
    return coalesce(
        *[when(age.between(low, high), label) for label, low, high in AGE_GROUPS]
    )


def age_band(age: Column) -> Column:
    """Return the coarser band used by the age report. Null ages map to '60+'."""
    up_to_60 = when(age < 25, "<25").when(age <= 40, "25-40").when(age <= 60, "41-60")
    return up_to_60.otherwise("60+")


def format_range_label(start: Column, width: int) -> Column:
    """Format a label for ``width`` consecutive integers from ``start``, e.g. '13 - 24'."""
    return concat(
        start.cast("string"), lit(" - "), (start + (width - 1)).cast("string")
    )


def bin_index(value: Column, edges: Sequence, start: int = 1) -> Column:
    """Return ``start`` plus the number of ascending ``edges`` <= ``value``, using binary search."""
    if not edges:
        return lit(start)
    mid = len(edges) // 2
    lower_bin = bin_index(value, edges[:mid], start)
    upper_bin = bin_index(value, edges[mid + 1 :], start + mid + 1)
    return when(value < lit(edges[mid]), lower_bin).otherwise(upper_bin)
