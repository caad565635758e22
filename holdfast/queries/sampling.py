"""Train/test splits, class balancing and class weights for the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.operators import sampling
from holdfast.operators.cleaning import with_finite_numbers
from holdfast.operators.sampling import SEED, TEST_FRACTION
from holdfast.queries.shared_sql import IS_TEST
from holdfast.schema import KEY, LABEL
from holdfast.sources.tables import read_customers


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_customers(spark, data_dir).select(KEY, LABEL)


HOLDOUT_SPLIT_SQL = f"""
    SELECT customer_id, churn, if({IS_TEST}, 'test', 'train') AS side FROM customer_churn"""


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out about 20% of customers by key hash, deterministically across jobs and reruns."""
    return sampling.split_by_key(_read_labels(spark, data_dir), KEY, test_share, seed)


def holdout_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the rows into exactly 80% train and 20% test."""
    return sampling.split_exactly(_read_labels(spark, data_dir))


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes exactly by randomly undersampling the majority class."""
    return sampling.undersample(with_finite_numbers(read_customers(spark, data_dir)))


def undersample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes approximately, without a shuffle.

    Rows are identified by customer key, source file name and row index.
    """
    row_id_columns = [col(KEY), col("_metadata.file_name"), col("_metadata.row_index")]
    return with_finite_numbers(
        sampling.undersample_roughly(read_customers(spark, data_dir), row_id_columns)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the labelled customers to five stratified folds."""
    return sampling.with_folds(_read_labels(spark, data_dir))


CLASS_WEIGHTS_SQL = """
    SELECT customer_id, churn, max(n) OVER () / n AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY churn) AS n
          FROM customer_churn WHERE churn IN (0, 1))"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the labelled customers so that both classes have the same total weight."""
    return sampling.with_class_weights(_read_labels(spark, data_dir))
