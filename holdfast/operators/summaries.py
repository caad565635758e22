"""Single-pass summary statistics for multiple columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def summarize(
    df: DataFrame, agg_specs: Iterable[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and spec, where a spec maps output columns to aggregates.

    All specs are computed in a single wide aggregation, and only its result is unpivoted.
    Without ``by``, each spec yields a row even if ``df`` is empty.
    """
    structs = [
        struct(*[expr.alias(name) for name, expr in spec.items()]) for spec in agg_specs
    ]
    wide = df.groupBy(*by).agg(array(*structs).alias("_entries"))
    return wide.select(*by, inline("_entries"))
