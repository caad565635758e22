"""Median imputation for undefined ratio features."""

from pyspark.sql import DataFrame

from holdfast.functions.ratios import spend_per_usage, training_ratios
from holdfast.operators.quantiles import exact_quantiles


def with_imputed_ratios(customers: DataFrame) -> DataFrame:
    """Add the training ratios; ``imputed`` flags rows whose spend per usage is median-imputed."""
    ratios = customers.select(spend_per_usage().alias("ratio"))
    (median,) = exact_quantiles(ratios, {"ratio": [0.5]})["ratio"]
    return customers.withColumns(
        {**training_ratios(median), "imputed": spend_per_usage().isNull()}
    )
