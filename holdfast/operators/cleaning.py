"""Union, selection and cleaning operators for customer data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import NumericType

from holdfast.functions.numbers import finite_or_null, nan_to_null, parse_number
from holdfast.schema import KEY, LABEL, Field


def _floating_columns(df: DataFrame) -> list[str]:
    return [name for name, sql_type in df.dtypes if sql_type in ("float", "double")]


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns(
        {name: finite_or_null(col(name)) for name in _floating_columns(df)}
    )


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, preserving infinities."""
    return df.withColumns(
        {name: nan_to_null(col(name)) for name in _floating_columns(df)}
    )


def with_parsed_numbers(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse string columns to the types declared in ``fields``; invalid numbers become null."""
    return raw_df.withColumns(
        {
            name: parse_number(col(name), dtype)
            for name, _, dtype in fields
            if dtype != "string"
        }
    )


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows that contain any null or NaN."""
    return df.na.drop("any")


def infer_column_roles(
    df: DataFrame, key: str = KEY, label: str = LABEL
) -> dict[str, str]:
    """Map each column to its role: 'id', 'label', or 'numeric'/'categorical' based on its type."""
    fixed_roles = {key: "id", label: "label"}
    return {
        field.name: fixed_roles.get(
            field.name,
            "numeric" if isinstance(field.dataType, NumericType) else "categorical",
        )
        for field in df.schema
    }


def select_by_role(
    df: DataFrame, *roles: str, key: str = KEY, label: str = LABEL
) -> DataFrame:
    """Select the columns with the given ``roles``, in the order the roles are listed."""
    col_roles = infer_column_roles(df, key, label)
    return df.select(
        *[name for role in roles for name in col_roles if col_roles[name] == role]
    )


def select_cohort(
    df: DataFrame, label_value: int, *columns: str, label: str = LABEL
) -> DataFrame:
    """Select ``columns`` from the rows whose label equals ``label_value``."""
    return df.filter(col(label) == label_value).select(*columns)


def find_duplicate_keys(df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Return duplicate keys with their row count, distinct row count and label conflict flag."""
    versions_df = (
        with_finite_numbers(df).groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    return (
        versions_df.groupBy(key)
        .agg(
            F.sum("_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            coalesce(F.min(label) != F.max(label), lit(False)).alias("labels_conflict"),
        )
        .filter(col("n_rows") > 1)
    )
