"""Exploratory data analysis job that profiles the customer table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import profiling
from holdfast.operators.binning import TenureBins
from holdfast.operators.distributions import density_by_class
from holdfast.operators.outliers import compute_box_plot_stats
from holdfast.schema import CUSTOMER_COLUMNS, KEY, MEASURES
from holdfast.session import run_concurrently
from holdfast.sources.folders import child
from holdfast.sources.tables import read_input, create_literal_df, write_table


def run_exploration(
    spark: SparkSession, customers_path: str, output_path: str
) -> DataFrame:
    """Write seven profile tables for the customer table and return their row counts.

    All sections read the same input files and share the quartiles and tenure bins.
    """
    df = read_input(spark, customers_path, CUSTOMER_COLUMNS).select(*CUSTOMER_COLUMNS)
    bins = TenureBins.fit(df)
    quartiles = profiling.compute_quartiles(df, [KEY, *MEASURES])
    sections = {
        "preview": lambda: profiling.preview(df),
        "table_profile": lambda: profiling.profile_columns(df),
        "describe_numeric": lambda: profiling.describe(df, quartiles),
        "box_outliers": lambda: compute_box_plot_stats(
            df, {name: quartiles[name] for name in MEASURES}
        ),
        "density_by_churn": lambda: density_by_class(df, "total_spend"),
        "value_counts": lambda: profiling.rank_value_counts(df, bins),
        "counts_by_churn": lambda: profiling.count_values_by_class(df, bins),
    }

    def write_section(name: str) -> tuple[str, int]:
        return name, write_table(sections[name](), child(output_path, name)).count()

    row_counts = run_concurrently(
        spark, [partial(write_section, name) for name in sections]
    )
    return create_literal_df(spark, row_counts, "section string, n_rows bigint")
