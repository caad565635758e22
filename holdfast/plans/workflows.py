"""Workflows that orchestrate multiple jobs as a single tracked run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, when

from holdfast.functions.delimited import CsvFormat
from holdfast.ml.features import ColumnRoles
from holdfast.ml.learners import Boosting, Learner
from holdfast.ml.model import ChurnModel
from holdfast.ml.tuning import Search
from holdfast.operators.evaluation import AUC_METRIC
from holdfast.plans.evaluation import evaluate_saved
from holdfast.plans.exploration import run_exploration
from holdfast.plans.ingestion import (
    ALL_CUSTOMERS,
    CUSTOMER_TABLE,
    clean_and_export,
    fetch_customers,
    load_customers,
)
from holdfast.plans.preparation import prepare_matrices, rank_features, read_prepared
from holdfast.plans.reporting import run_sql_reports, run_standard_reports
from holdfast.plans.scoring import export_predictions
from holdfast.plans.training import (
    CANDIDATE_LEARNERS,
    compare_learners,
    train,
    tune_hyperparameters,
)
from holdfast.session import run_concurrently
from holdfast.sources.csv_files import export_csv, read_export, read_report_folder
from holdfast.sources.database import Database
from holdfast.sources.folders import child
from holdfast.sources.run_store import DEFAULT_EXPERIMENT, Run, RunStore
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import staging_scope, new_staging_folder

_PREDICTIONS_SCHEMA = "row_id bigint, prediction int, probability double"


@dataclass(frozen=True)
class WorkflowResult:
    """A workflow's parent run, evaluation child run and predictions."""

    run: Run
    evaluation: Run
    predictions: DataFrame

    def traced_predictions(self) -> DataFrame:
        """Return the predictions with columns for the run ID, logged status and logged test AUC."""
        store = self.run.store
        run_row = store.runs().filter(col("run_id") == self.run.run_id).first()
        metrics_df = store.metrics().filter(col("run_id") == self.evaluation.run_id)
        auc = metrics_df.filter(col("metric_name") == AUC_METRIC).first().metric_value
        return self.predictions.withColumns(
            {
                "run_id": lit(run_row.run_id),
                "run_status": lit(run_row.status),
                "test_auc": lit(auc).cast("double"),
            }
        )


def read_run_records(store: RunStore) -> DataFrame:
    """Return each item that a run fetched or produced, with the run's status and test AUC."""
    runs_df = store.runs()
    auc_metrics_df = (
        store.metrics().filter(col("metric_name") == AUC_METRIC).join(runs_df, "run_id")
    )
    latest_auc_df = auc_metrics_df.groupBy(col("parent_run_id").alias("run_id")).agg(
        max_by("metric_value", "logged_time").alias("test_auc")
    )
    return (
        store.items()
        .join(runs_df.select("run_id", col("status").alias("run_status")), "run_id")
        .join(latest_auc_df, "run_id", "left")
        .select("item", "run_id", "run_status", "status", "n_rows", "test_auc")
    )


def read_run_predictions(store: RunStore, run_id: str) -> DataFrame:
    """Read a run's predictions artifact, which later runs do not overwrite."""
    return read_export(
        store.spark, store.artifact_folder(run_id, "predictions"), _PREDICTIONS_SCHEMA
    )


def _score_and_log_artifacts(
    run: Run, model_folder: str, new_customers: str, output: str
) -> DataFrame:
    """Export the predictions, then save them and the model as run artifacts."""
    spark = run.store.spark
    predictions_df = export_predictions(spark, model_folder, new_customers, output)
    ChurnModel.load(spark, model_folder).save(spark, run.folder("model"))
    artifact_df = export_csv(predictions_df, run.folder("predictions"))
    run.log_items([("predictions", "ok", artifact_df.count())])
    return predictions_df


def _evaluate_and_score(
    run: Run, model_folder: str, new_customers: str, output: str
) -> WorkflowResult:
    spark = run.store.spark
    with run.child("evaluation") as evaluation_run:
        evaluate_saved(
            spark,
            model_folder,
            child(output, "prepared"),
            child(output, "evaluation"),
            evaluation_run,
        )
    return WorkflowResult(
        run,
        evaluation_run,
        _score_and_log_artifacts(run, model_folder, new_customers, output),
    )


def _fetch_table(spark: SparkSession, source: Database | str, query: str) -> str:
    """Return the path to the query result. A full read of a Parquet source skips staging."""
    if isinstance(source, str) and query == ALL_CUSTOMERS:
        return source
    staging_folder = new_staging_folder(spark, "fetched")
    fetch_customers(spark, source, staging_folder, query)
    return child(staging_folder, CUSTOMER_TABLE)


def _tracked_fetch(run: Run, source: Database | str, query: str) -> str:
    spark, n_rows = run.store.spark, None
    try:
        customers_path = _fetch_table(spark, source, query)
        n_rows = spark.read.parquet(customers_path).count()
        return customers_path
    finally:
        run.log_items([("fetch", "error" if n_rows is None else "ok", n_rows)])


def _tracked_preparation(
    run: Run, customers_path: str, prepared_folder: str, roles: ColumnRoles
) -> None:
    with staging_scope():
        prepare_matrices(run.store.spark, customers_path, prepared_folder, roles)
    matrices = read_prepared(run.store.spark, prepared_folder)
    run.log_items(
        [("train", "ok", matrices.train.count()), ("test", "ok", matrices.test.count())]
    )


def run_all(
    spark: SparkSession,
    source: Database | str,
    new_customers: str,
    output: str,
    learner: Learner = Boosting(),
    roles: ColumnRoles = ColumnRoles(),
    experiment: str = DEFAULT_EXPERIMENT,
    known_experiments: DataFrame | None = None,
    query: str = ALL_CUSTOMERS,
    sql_folder: str | None = None,
) -> WorkflowResult:
    """Run the production pipeline: fetch, report, prepare, train, evaluate, and score new customers.

    ``query`` fetches the labelled customers from ``source``, a database or a Parquet table. Reports
    come from ``sql_folder``, defaulting to the standard reports, and always run on all customers.

    The run is tracked in ``output/runs`` with child runs for training and evaluation, and is marked
    FAILED if a step raises. A failed fetch leaves existing outputs intact. A rerun creates a new run
    and overwrites the other outputs, but each run retains its model and predictions as artifacts.
    """
    prepared_folder = child(output, "prepared")
    model_folder = child(output, "model")
    store = RunStore(spark, child(output, "runs"))
    reports_folder = child(output, "reports")
    with store.start_run(
        "full_run", experiment, known_experiments
    ) as run, staging_scope():
        fetched_path = _tracked_fetch(run, source, query)
        all_customers_path = (
            fetched_path
            if query == ALL_CUSTOMERS
            else _fetch_table(spark, source, ALL_CUSTOMERS)
        )
        if sql_folder is None:
            report_results = run_standard_reports(
                spark, all_customers_path, reports_folder
            )
        else:
            report_files_df = read_report_folder(spark, sql_folder)
            report_results = run_sql_reports(
                report_files_df, spark.read.parquet(all_customers_path), reports_folder
            )
        run.log_items(
            report_results.status().select("report", "status", "n_rows").collect()
        )
        _tracked_preparation(run, fetched_path, prepared_folder, roles)
        with run.child("training") as training_run:
            train(spark, prepared_folder, model_folder, training_run, learner)
        return _evaluate_and_score(run, model_folder, new_customers, output)


def retrain(
    store: RunStore,
    prepared_folder: str,
    new_customers: str,
    output: str,
    learner: Learner = Boosting(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> Run:
    """Train on prepared matrices and score new customers in a tracked run.

    Overwrites ``output/model`` and ``output/predictions``, and saves both as run artifacts.
    """
    with store.start_run("retraining", experiment) as run:
        train(store.spark, prepared_folder, child(output, "model"), run, learner)
        _score_and_log_artifacts(run, child(output, "model"), new_customers, output)
    return run


def compare_run_alerts(
    store: RunStore, earlier_run_id: str, later_run_id: str
) -> DataFrame:
    """Return both probabilities and the alert ``change`` for each customer scored by both runs."""

    def read_scores(run_id: str, prefix: str) -> DataFrame:
        return read_run_predictions(store, run_id).toDF(
            "row_id", prefix, f"{prefix}_probability"
        )

    earlier, later = col("earlier"), col("later")
    change = (
        when(later > earlier, "raised")
        .when(later < earlier, "cleared")
        .otherwise("same")
    )
    joined_df = read_scores(earlier_run_id, "earlier").join(
        read_scores(later_run_id, "later"), "row_id"
    )
    return joined_df.select(
        "row_id",
        lit(earlier_run_id).alias("earlier_run_id"),
        lit(later_run_id).alias("later_run_id"),
        "earlier_probability",
        "later_probability",
        change.alias("change"),
    )


def prepare_study(
    lines_df: DataFrame,
    output: str,
    database: Database | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Clean, load and prepare the study data, and return the published feature ranking.

    Cleaned rows are loaded into ``database`` and fetched back if one is given. Otherwise they are
    written directly to Parquet.
    """
    spark = lines_df.sparkSession
    with staging_scope():
        clean_df = clean_and_export(lines_df, child(output, "extracts"), csv_format)
        if database is None:
            write_table(clean_df, child(output, CUSTOMER_TABLE))
        else:
            load_customers(clean_df, database)
            fetch_customers(spark, database, output)
        prepare_matrices(
            spark, child(output, CUSTOMER_TABLE), child(output, "prepared")
        )
        return rank_features(spark, child(output, "prepared"), output)


def run_study(
    lines_df: DataFrame,
    report_files_df: DataFrame,
    new_customers: str,
    output: str,
    search: Search = Search(),
    learners: dict[str, Learner] = CANDIDATE_LEARNERS,
    database: Database | None = None,
    csv_format: CsvFormat = CsvFormat(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> WorkflowResult:
    """Run the full study: ``prepare_study``, then report, explore, compare learners, tune, and score."""
    spark = lines_df.sparkSession
    customers_path = child(output, CUSTOMER_TABLE)
    prepared_folder = child(output, "prepared")
    tuning_folder = child(output, "tuning")
    with RunStore(spark, child(output, "runs")).start_run("study", experiment) as run:
        prepare_study(lines_df, output, database, csv_format)
        customers_df = spark.read.parquet(customers_path)
        independent_steps = [
            lambda: run_sql_reports(
                report_files_df, customers_df, child(output, "reports")
            ),
            lambda: run_exploration(
                spark, customers_path, child(output, "exploration")
            ),
            lambda: compare_learners(
                spark, prepared_folder, child(output, "comparison"), learners
            ),
            lambda: _tracked_tuning(run, prepared_folder, tuning_folder, search),
        ]
        run_concurrently(spark, independent_steps)
        return _evaluate_and_score(
            run, child(tuning_folder, "model"), new_customers, output
        )


def _tracked_tuning(
    run: Run, prepared_folder: str, output: str, search: Search
) -> None:
    spark = run.store.spark
    model_folder = child(output, "model")
    with run.child("tuning") as tuning_run:
        best_trial = (
            tune_hyperparameters(spark, prepared_folder, output, search)
            .filter(col("rank_no") == 1)
            .first()
        )
        tuning_run.log_params(
            {**ChurnModel.load(spark, model_folder).params, "model_path": model_folder}
        )
        tuning_run.log_metrics({"cv_auc_score": best_trial.mean_auc})
