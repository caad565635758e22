"""Queries that evaluate previously trained models from their holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.operators import evaluation
from holdfast.sources.tables import read_customers, read_table

_RUN_KEY = ["run_id"]

VALID_SCORES_SQL = """(
    SELECT * FROM holdout_scores
    WHERE churn IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score))"""


def metrics_sql(source: str = VALID_SCORES_SQL, keys: str = "run_id") -> str:
    """Build SQL for each group's confusion counts and its AUC, using the rank-sum formula."""
    return f"""(
        SELECT {keys}, count(*) AS n_rows,
            count(*) FILTER (churn = 0 AND score <= 0.5) AS tn,
            count(*) FILTER (churn = 0 AND score > 0.5) AS fp,
            count(*) FILTER (churn = 1 AND score <= 0.5) AS fn,
            count(*) FILTER (churn = 1 AND score > 0.5) AS tp,
            fn + tp AS n_churned, tn + fp AS n_stayed,
            (sum(mid_rank * churn) - n_churned * (n_churned + 1) / 2)
                / nullif(n_churned * n_stayed, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
              FROM {source})
        GROUP BY {keys})"""


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


CONFUSION_MATRIX_SQL = f"""
    SELECT run_id, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
        unnest([tn, fp, fn, tp]) AS n
    FROM {metrics_sql()}"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by actual and predicted class for each scored run."""
    counts_df = evaluation.confusion_counts(
        _read_holdout_scores(spark, data_dir), _RUN_KEY
    )
    return evaluation.unpivot_confusion_counts(counts_df, _RUN_KEY)


CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS (
        SELECT run_id, label, coalesce(hits / nullif(called, 0), 0) AS p,
            coalesce(hits / nullif(support, 0), 0) AS r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support, accuracy
        FROM (SELECT run_id, unnest(['0', '1']) AS label, unnest([tn, tp]) AS hits,
                  unnest([tn + fn, tp + fp]) AS called, unnest([n_stayed, n_churned]) AS support,
                  (tn + tp) / n_rows AS accuracy
              FROM {metrics_sql()}))
    SELECT run_id, label, p AS "precision", r AS recall, f AS f1, support, accuracy FROM classes
    UNION ALL
    SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, accuracy
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT run_id, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
        sum(f * support) / sum(support), sum(support)::BIGINT, accuracy
    FROM classes GROUP BY ALL"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus averages and accuracy, for each run."""
    counts_df = evaluation.confusion_counts(
        _read_holdout_scores(spark, data_dir), _RUN_KEY
    )
    return evaluation.build_classification_report(counts_df, _RUN_KEY)


ROC_AUC_SQL = f"SELECT run_id, n_churned, n_stayed, auc FROM {metrics_sql()}"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    metrics_df = evaluation.evaluate(_read_holdout_scores(spark, data_dir), _RUN_KEY)
    return evaluation.with_classification_metrics(metrics_df).select(
        *_RUN_KEY, "n_churned", "n_stayed", "auc"
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.005 using score histograms."""
    metrics_df = evaluation.evaluate_approx(
        _read_holdout_scores(spark, data_dir), _RUN_KEY
    )
    return evaluation.with_classification_metrics(metrics_df).select(
        *_RUN_KEY, "n_churned", "n_stayed", "auc"
    )


THRESHOLD_SWEEP_SQL = f"""
    SELECT run_id, pct::INT AS threshold_pct,
        count(*) FILTER (churn = 1 AND score > pct / 100) AS tp,
        count(*) FILTER (churn = 0 AND score > pct / 100) AS fp,
        count(*) FILTER (churn = 1) - tp AS fn, count(*) FILTER (churn = 0) - fp AS tn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM {VALID_SCORES_SQL}, range(5, 100, 5) thresholds(pct) GROUP BY run_id, pct"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision-recall trade-off across decision thresholds."""
    metrics_df = evaluation.with_classification_metrics(
        evaluation.sweep_thresholds(_read_holdout_scores(spark, data_dir), _RUN_KEY)
    )
    return metrics_df.select(
        *_RUN_KEY, "threshold_pct", "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


METRICS_BY_CONTRACT_SQL = f"""
    WITH joined AS (
        SELECT * FROM {VALID_SCORES_SQL}
        LEFT JOIN (SELECT DISTINCT customer_id, contract_length FROM customer_churn)
        USING (customer_id))
    SELECT run_id, contract_length, n_rows, n_churned, tp AS n_caught, auc
    FROM {metrics_sql("joined", "run_id, contract_length")}"""


def metrics_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics by contract length to find segments where a model underperforms."""
    scores_df = _read_holdout_scores(spark, data_dir)
    customers_df = read_customers(spark, data_dir)
    metrics_df = evaluation.evaluate_by_attribute(
        scores_df, _RUN_KEY, customers_df, "contract_length"
    )
    return evaluation.with_classification_metrics(metrics_df).select(
        *_RUN_KEY,
        "contract_length",
        "n_rows",
        "n_churned",
        col("tp").alias("n_caught"),
        "auc",
    )


SCORE_BANDS_SQL = f"""
    WITH bands AS (
        SELECT run_id, no::INT AS band_no, (no - 1) / 10 AS band_low, no / 10 AS band_high
        FROM (SELECT DISTINCT run_id FROM {VALID_SCORES_SQL}), range(1, 11) AS numbers(no))
    SELECT bands.*, count(score) AS n_rows, count(*) FILTER (churn = 1) AS n_churned,
        avg(score) AS mean_score, avg(churn) AS observed_share
    FROM bands LEFT JOIN {VALID_SCORES_SQL} AS scores ON scores.run_id = bands.run_id
        AND score <= band_high AND score > if(band_no = 1, -1, band_low)
    GROUP BY ALL"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates in ten score bins for each scored run."""
    return evaluation.compute_calibration(
        _read_holdout_scores(spark, data_dir), _RUN_KEY
    )
