"""Chart data for any report result, with the chart type inferred from the result's schema."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stack
from pyspark.sql.types import NumericType

from holdfast.operators.cleaning import drop_incomplete
from holdfast.operators.distributions import histogram
from holdfast.schema import LABEL

# Single-measure bar charts in order of precedence, as (kind, category column, measure column).
_BAR_CHARTS = (
    ("ages", "age_group", "total"),
    ("rates", "contract_length", "churn_rate"),
    ("rates", "gender", "churn_rate"),
)
_UNGROUPABLE_TYPE_PATTERN = re.compile(r"\b(variant|map|geometry|geography)\b")


def _rename_columns_by_position(
    result_df: DataFrame,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the DataFrame with positional column names, and a map of original name to column.

    Analyst-supplied names may be duplicated or contain any character. A duplicate name resolves to
    its first column. Types that Spark cannot group by are cast to string.
    """
    columns = {}
    for index, name in enumerate(result_df.columns):
        columns.setdefault(name, col(f"c{index}"))
    df = result_df.toDF(*[f"c{index}" for index in range(len(result_df.columns))])
    ungroupable = [
        name
        for name, sql_type in df.dtypes
        if _UNGROUPABLE_TYPE_PATTERN.search(sql_type)
    ]
    return (
        df.withColumns({name: col(name).cast("string") for name in ungroupable}),
        columns,
    )


def _find_column(columns: dict[str, Column], target_name: str) -> Column | None:
    return next(
        (column for name, column in columns.items() if name.lower() == target_name),
        None,
    )


def _is_average_column(name: str) -> bool:
    return name.lower().startswith("avg")


def melt_averages(result_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Unpivot the ``avg*`` columns into rows of class label, ``metric`` and ``value``."""
    df, columns = _rename_columns_by_position(result_df)
    avg_cols = [name for name in columns if _is_average_column(name)]
    args = [
        arg
        for name in avg_cols
        for arg in (lit(name), columns[name].try_cast("double"))
    ]
    melted = stack(lit(len(avg_cols)), *args).alias("metric", "value")
    return df.select(_find_column(columns, label).alias(label), melted)


def _build_bar_chart(
    df: DataFrame, kind: str, x: Column, y: Column, series: Column | None = None
) -> DataFrame:
    series = lit("") if series is None else series
    bars_df = df.groupBy(series.alias("series"), x.alias("x")).agg(
        y.cast("double").alias("y")
    )
    labels = [col(name).cast("string") for name in ("series", "x")]
    return bars_df.select(lit(kind).alias("kind"), *labels, "y")


def chart_data(result_df: DataFrame) -> DataFrame:
    """Aggregate the rows with no missing values into ``kind``, ``series``, ``x`` and ``y``.

    Column names are matched case-insensitively, and the first applicable chart kind is used:
    'metrics' for ``avg*`` columns by class, 'classes' for the class label alone, 'ages', 'rates',
    'histogram' for a numeric first column, or 'counts' for the first column's value counts.
    """
    df, columns = _rename_columns_by_position(result_df)
    df = drop_incomplete(df)
    label = _find_column(columns, LABEL)
    if label is not None and any(map(_is_average_column, columns)):
        long_df = melt_averages(df.toDF(*result_df.columns))
        return _build_bar_chart(
            long_df, "metrics", col("metric"), avg("value"), series=col(LABEL)
        )
    if label is not None:
        return _build_bar_chart(df, "classes", label, count("*"))
    for kind, category_name, measure_name in _BAR_CHARTS:
        category = _find_column(columns, category_name)
        measure = _find_column(columns, measure_name)
        if category is not None and measure is not None:
            return _build_bar_chart(df, kind, category, avg(measure.try_cast("double")))
    first_field = df.schema[0]
    if isinstance(first_field.dataType, NumericType):
        return _build_bar_chart(
            histogram(df, first_field.name), "histogram", col("bin_no"), F.sum("n")
        )
    return _build_bar_chart(df, "counts", col(first_field.name), count("*"))
