"""Listing, ranking and updating experiment tracking runs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import runs
from holdfast.plans.evaluation import refresh_run_metrics
from holdfast.queries.evaluation import CLASSIFICATION_REPORT_SQL, metrics_sql
from holdfast.sources.run_store import DEFAULT_EXPERIMENT
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import new_unique_folder


def _read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


# Detect NaN by casting to a string: DuckDB can optimize isnan() away based on Parquet statistics.
LATEST_METRICS_SQL = """
    SELECT * FROM (
        SELECT * REPLACE (if(metric_value::VARCHAR LIKE '%nan', NULL, metric_value) AS metric_value)
        FROM logged_metrics)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name
        ORDER BY step DESC, logged_time DESC, metric_value DESC NULLS LAST) = 1"""

RUN_HISTORY_SQL = f"""
    SELECT run_id, row_number() OVER (ORDER BY start_time DESC NULLS LAST, run_id) AS rank_no,
        replace(strftime(epoch_ms(start_time), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS started,
        status, coalesce(metrics, []) AS metrics, coalesce(params, []) AS params
    FROM tracked_runs
    LEFT JOIN (SELECT run_id,
                   list({{name: metric_name, value: metric_value}} ORDER BY metric_name) AS metrics
               FROM ({LATEST_METRICS_SQL}) GROUP BY run_id) USING (run_id)
    LEFT JOIN (SELECT run_id,
                   list({{name: param_name, value: param_value}} ORDER BY param_name) AS params
               FROM logged_params GROUP BY run_id) USING (run_id)
    WHERE lifecycle_stage = 'active' AND experiment_id IN (
        SELECT experiment_id FROM experiments WHERE experiment_name = '{DEFAULT_EXPERIMENT}')"""


def run_history(
    spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """List an experiment's runs, newest first, with status, latest metrics and parameters."""
    tables = _read(
        spark,
        data_dir,
        "experiments",
        "tracked_runs",
        "logged_metrics",
        "logged_params",
    )
    return runs.list_runs(*tables, experiment)


_SIBLING_PARAMS_SQL = ", ".join(
    f"""(SELECT param_value FROM logged_params p
         WHERE p.run_id = training_run_id AND param_name = '{name}') AS {name}"""
    for name in runs.HEADLINE_PARAMS
)
BEST_RUNS_SQL = f"""
    WITH winners AS (
        SELECT experiment_id,
            row_number() OVER (PARTITION BY experiment_id ORDER BY metric_value DESC, run_id)::INT
                AS rank_no, run_id, metric_value AS auc, parent_run_id
        FROM tracked_runs JOIN ({LATEST_METRICS_SQL}) USING (run_id)
        WHERE metric_name = 'test_auc_score' AND metric_value IS NOT NULL
            AND status = 'FINISHED' AND lifecycle_stage = 'active'
        QUALIFY rank_no <= 3)
    SELECT * EXCLUDE (parent_run_id), {_SIBLING_PARAMS_SQL} FROM (
        SELECT *, (SELECT s.run_id FROM tracked_runs s
                   WHERE s.parent_run_id = w.parent_run_id AND s.run_id <> w.run_id
                       AND s.run_id IN (SELECT run_id FROM logged_params)
                   ORDER BY start_time DESC NULLS LAST, s.run_id LIMIT 1) AS training_run_id
        FROM winners w)"""


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top three runs by logged AUC, with their hyperparameters."""
    return runs.top_runs(
        *_read(spark, data_dir, "tracked_runs", "logged_metrics", "logged_params")
    )


RANKED_RUNS_SQL = f"""
    SELECT run_id, experiment_name,
        row_number() OVER (PARTITION BY experiment_id ORDER BY auc DESC NULLS LAST, run_id)::INT
            AS rank_no, n_rows, auc, coalesce(tp / nullif(n_churned, 0), 0) AS recall,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision"
    FROM {metrics_sql()} JOIN tracked_runs USING (run_id) JOIN experiments USING (experiment_id)
    WHERE tracked_runs.lifecycle_stage = 'active'"""


def rank_scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's scored runs by AUC and report their recall and precision."""
    return runs.rank_by_auc(
        *_read(spark, data_dir, "holdout_scores", "tracked_runs", "experiments")
    )


MERGED_RUN_METRICS_SQL = f"""
    WITH computed AS (
        SELECT run_id, 'test_auc_score' AS metric_name, auc AS metric_value FROM {metrics_sql()}
        UNION ALL
        SELECT run_id,
            'test_' || label || '_' || unnest(['precision', 'recall', 'f1-score', 'support']),
            unnest(["precision", recall, f1, support])
        FROM ({CLASSIFICATION_REPORT_SQL}))
    SELECT *, 'computed' AS origin FROM computed
    UNION ALL
    SELECT run_id, metric_name, metric_value, 'logged'
    FROM ({LATEST_METRICS_SQL}) ANTI JOIN computed USING (run_id, metric_name)"""


def record_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every scored run and upsert the results into a table of the latest run metrics."""
    scores, metric_log = _read(spark, data_dir, "holdout_scores", "logged_metrics")
    return refresh_run_metrics(
        scores, metric_log, new_unique_folder(spark, "run-metrics")
    )
