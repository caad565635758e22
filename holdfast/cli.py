"""Command-line interface: one subcommand per job, with input and output locations as options."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.ml.features import FeatureState
from holdfast.ml.model import ChurnModel
from holdfast.operators.runs import list_runs
from holdfast.plans import (
    evaluation,
    exploration,
    ingestion,
    preparation,
    reporting,
    scoring,
    training,
    workflows,
)
from holdfast.session import build_session
from holdfast.settings import Settings
from holdfast.sources.csv_files import read_extract_files, read_report_folder
from holdfast.sources.folders import child
from holdfast.sources.run_store import RunStore
from holdfast.sources.tables import read_with_schema, stream_with_schema, write_table
from holdfast.streaming import extracts, monitors, requests

LOCATION_HELP = {
    "customers": "Parquet table of labelled customers",
    "earlier_run": "id of the run to compare with",
    "extracts": "folder of raw CSV extracts",
    "later_run": "id of the run to compare",
    "metrics": "Parquet log of run metrics",
    "model": "folder of the saved model",
    "new_customers": "Parquet table of the customers to score, keyed by row_id",
    "output": "folder that the job writes into",
    "prepared": "output folder of the prepare job",
    "requests": "Parquet log of prediction requests",
    "runs": "folder of the run store",
    "scores": "Parquet table of the holdout scores of runs",
    "sql_folder": "folder of .sql reports over customer_churn",
    "state": "saved feature state, 'state' in the output of the prepare job",
}

_COMMANDS: dict[str, tuple[Callable[..., DataFrame | None], tuple[str, ...]]] = {}


def _register_command(name: str, *locations: str):
    """Register a subcommand whose job takes the session, the settings and then ``locations``."""

    def decorator(job):
        _COMMANDS[name] = job, locations
        return job

    return decorator


@_register_command("clean", "extracts", "output")
def _clean(spark: SparkSession, settings: Settings, folder: str, output: str):
    """Union CSV extracts, drop incomplete rows and export the result."""
    return ingestion.clean_and_export(
        read_extract_files(spark, folder, settings.csv), output, settings.csv
    )


@_register_command("merge", "extracts", "customers", "output")
def _merge(
    spark: SparkSession, settings: Settings, folder: str, customers: str, output: str
):
    """Merge CSV extracts into a stored copy of the customer table."""
    lines_df = read_extract_files(spark, folder, settings.csv)
    initial_df = read_with_schema(spark, customers, "customer_churn")
    return ingestion.merge_extracts(lines_df, output, initial_df, settings.csv)


@_register_command("load", "customers")
def _load(spark: SparkSession, settings: Settings, customers: str):
    """Overwrite the customer table in the configured database."""
    ingestion.load_customers(
        read_with_schema(spark, customers, "customer_churn"),
        settings.required_database(),
    )


@_register_command("fetch", "output")
def _fetch(spark: SparkSession, settings: Settings, output: str):
    """Fetch the results of the configured query from the configured database."""
    return ingestion.fetch_customers(
        spark, settings.required_database(), output, settings.query
    )


@_register_command("report", "customers", "output")
def _report(spark: SparkSession, _: Settings, customers: str, output: str):
    """Publish the ten standard reports and their chart data."""
    return reporting.run_standard_reports(spark, customers, output).status()


@_register_command("report-folder", "sql_folder", "customers", "output")
def _report_folder(
    spark: SparkSession, _: Settings, folder: str, customers: str, output: str
):
    """Publish the result and chart data of every SQL file in a folder."""
    customers_df = spark.read.parquet(customers)
    return reporting.run_sql_reports(
        read_report_folder(spark, folder), customers_df, output
    ).status()


@_register_command("explore", "customers", "output")
def _explore(spark: SparkSession, _: Settings, customers: str, output: str):
    """Profile the customer table and publish the results."""
    return exploration.run_exploration(spark, customers, output)


@_register_command("prepare", "customers", "output")
def _prepare(spark: SparkSession, settings: Settings, customers: str, output: str):
    """Write the train and test matrices and the fitted feature state."""
    preparation.prepare_matrices(spark, customers, output, settings.roles)


@_register_command("train", "prepared", "model", "runs")
def _train(
    spark: SparkSession, settings: Settings, prepared: str, model: str, runs: str
):
    """Fit and save the boosted model."""
    with RunStore(spark, runs).start_run("training", settings.experiment) as run:
        training.train(spark, prepared, model, run, settings.boosting)


@_register_command("evaluate", "model", "prepared", "runs", "output")
def _evaluate(
    spark: SparkSession,
    settings: Settings,
    model: str,
    prepared: str,
    runs: str,
    output: str,
):
    """Evaluate a saved model on the test matrix."""
    with RunStore(spark, runs).start_run("evaluation", settings.experiment) as run:
        return evaluation.evaluate_saved(spark, model, prepared, output, run)


@_register_command("compare", "prepared", "output")
def _compare(spark: SparkSession, settings: Settings, prepared: str, output: str):
    """Compare random forest, decision tree, baseline boosting and configured boosting models."""
    return training.compare_learners(spark, prepared, output, settings.contenders())


@_register_command("tune", "prepared", "output")
def _tune(spark: SparkSession, settings: Settings, prepared: str, output: str):
    """Tune the boosting hyperparameters and save the best model."""
    return training.tune_hyperparameters(spark, prepared, output, settings.search)


@_register_command("score", "model", "new_customers", "output")
def _score(spark: SparkSession, _: Settings, model: str, customers: str, output: str):
    """Export the churn probability of each new customer."""
    return scoring.export_predictions(spark, model, customers, output)


@_register_command("explain", "model", "new_customers", "output")
def _explain(spark: SparkSession, _: Settings, model: str, customers: str, output: str):
    """Compute feature contributions to each new customer's log odds of churn."""
    return scoring.explain_predictions(spark, model, customers, output)


@_register_command("importance", "model")
def _importance(spark: SparkSession, _: Settings, model: str):
    """Show the most important features of a boosted model."""
    return ChurnModel.load(spark, model).importance(spark).orderBy("rank_no")


@_register_command("alerts", "model", "new_customers", "output")
def _alerts(spark: SparkSession, _: Settings, model: str, customers: str, output: str):
    """List the customers with the highest churn risk per contract length."""
    return scoring.publish_alert_list(spark, model, customers, output)


@_register_command("validate", "requests", "output")
def _validate(spark: SparkSession, _: Settings, log: str, output: str):
    """Validate logged requests and separate valid records from rejected ones."""
    return scoring.validate_requests(spark, log, output)


@_register_command("answer", "model", "requests", "output")
def _answer(spark: SparkSession, _: Settings, model: str, log: str, output: str):
    """Batch-score logged prediction requests and publish the responses."""
    return scoring.publish_responses(spark, model, log, output)


@_register_command("history", "runs")
def _history(spark: SparkSession, settings: Settings, runs: str):
    """Show the latest runs of the configured experiment."""
    store = RunStore(spark, runs)
    tables = store.experiments(), store.runs(), store.metrics(), store.params()
    return list_runs(*tables, settings.experiment).orderBy("rank_no")


@_register_command("record-metrics", "scores", "metrics", "output")
def _record_metrics(
    spark: SparkSession, _: Settings, scores: str, metrics: str, output: str
):
    """Evaluate scored runs and update the latest metrics table."""
    inputs = read_with_schema(spark, scores, "holdout_scores"), read_with_schema(
        spark, metrics, "logged_metrics"
    )
    return evaluation.refresh_run_metrics(*inputs, output)


@_register_command("run-all", "customers", "new_customers", "output")
def _run_all(
    spark: SparkSession,
    settings: Settings,
    customers: str,
    new_customers: str,
    output: str,
):
    """Report, prepare, train, evaluate and score as one tracked run."""
    config_args = settings.boosting, settings.roles, settings.experiment
    locations = customers, new_customers, output
    return workflows.run_all(
        spark, *locations, *config_args, query=settings.query
    ).traced_predictions()


@_register_command("run-query", "sql_folder", "new_customers", "output")
def _run_query(
    spark: SparkSession, settings: Settings, folder: str, customers: str, output: str
):
    """Like run-all, but read from the configured database and run a folder of SQL reports."""
    config_args = settings.boosting, settings.roles, settings.experiment
    locations = settings.required_database(), customers, output
    result = workflows.run_all(
        spark, *locations, *config_args, None, settings.query, folder
    )
    return result.traced_predictions()


@_register_command("retrain", "prepared", "new_customers", "runs", "output")
def _retrain(
    spark: SparkSession,
    settings: Settings,
    prepared: str,
    customers: str,
    runs: str,
    output: str,
):
    """Train and score as a tracked run that saves its model and predictions."""
    store = RunStore(spark, runs)
    config_args = (settings.boosting, settings.experiment)
    run = workflows.retrain(store, prepared, customers, output, *config_args)
    return workflows.read_run_predictions(store, run.run_id)


@_register_command("changes", "runs", "earlier_run", "later_run", "output")
def _changes(
    spark: SparkSession, _: Settings, runs: str, earlier: str, later: str, output: str
):
    """Show the customers whose alert was raised or cleared between two runs."""
    changes_df = workflows.compare_run_alerts(RunStore(spark, runs), earlier, later)
    return write_table(changes_df, child(output, "changes"))


@_register_command("study", "extracts", "sql_folder", "new_customers", "output")
def _study(
    spark: SparkSession,
    settings: Settings,
    folder: str,
    reports: str,
    customers: str,
    output: str,
):
    """Run the end-to-end workflow from raw extracts to a tuned model and its predictions."""
    result = workflows.run_study(
        read_extract_files(spark, folder, settings.csv),
        read_report_folder(spark, reports),
        customers,
        output,
        settings.search,
        settings.contenders(),
        settings.database,
        settings.csv,
        settings.experiment,
    )
    return result.traced_predictions()


def _stream(
    spark: SparkSession, settings: Settings, path: str, table_name: str
) -> DataFrame:
    return stream_with_schema(spark, path, table_name, settings.streams.files_per_batch)


@_register_command("stream-extracts", "extracts", "output")
def _stream_extracts(spark: SparkSession, settings: Settings, folder: str, output: str):
    """Clean CSV extracts as they arrive in the landing folder."""
    job = extracts.start_landing_folder_stream(
        spark, folder, output, settings.streams, settings.csv
    )
    return job.finish()


@_register_command("stream-scores", "model", "requests", "output")
def _stream_scores(
    spark: SparkSession, settings: Settings, model: str, log: str, output: str
):
    """Score requests as they arrive."""
    stream_df = _stream(spark, settings, log, "predict_requests")
    return requests.start_scoring_stream(
        stream_df, model, output, settings.streams
    ).finish()


@_register_command("stream-features", "state", "requests", "output")
def _stream_features(
    spark: SparkSession, settings: Settings, state: str, log: str, output: str
):
    """Compute and store engineered features for requests as they arrive."""
    feature_state = FeatureState.load(spark, state)
    stream_df = _stream(spark, settings, log, "predict_requests")
    return requests.start_feature_stream(
        stream_df,
        feature_state.bins,
        feature_state.thresholds,
        output,
        settings.streams,
    ).finish()


@_register_command("stream-traffic", "requests", "output")
def _stream_traffic(spark: SparkSession, settings: Settings, log: str, output: str):
    """Maintain daily request counts per caller."""
    return requests.start_traffic_stream(
        _stream(spark, settings, log, "predict_requests"), output, settings.streams
    ).finish()


@_register_command("stream-rates", "customers", "output")
def _stream_rates(spark: SparkSession, settings: Settings, customers: str, output: str):
    """Update churn rates as customer rows arrive."""
    stream_df = _stream(spark, settings, customers, "customer_churn")
    return monitors.start_churn_rate_stream(
        stream_df, output, settings.streams
    ).finish()


@_register_command("stream-confusion", "scores", "output")
def _stream_confusion(
    spark: SparkSession, settings: Settings, scores: str, output: str
):
    """Update each run's confusion matrix as scores arrive."""
    stream_df = _stream(spark, settings, scores, "holdout_scores")
    return monitors.start_confusion_stream(stream_df, output, settings.streams).finish()


@_register_command("stream-metrics", "metrics", "output")
def _stream_metrics(spark: SparkSession, settings: Settings, metrics: str, output: str):
    """Maintain the latest value of every run metric."""
    stream_df = _stream(spark, settings, metrics, "logged_metrics")
    return monitors.start_latest_metrics_stream(
        stream_df, output, settings.streams
    ).finish()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Subscriber retention analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, (job, locations) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for location in locations:
            subparser.add_argument(
                f"--{location.replace('_', '-')}",
                required=True,
                help=LOCATION_HELP[location],
            )
        subparser.add_argument(
            "--settings", help="TOML file that overrides the default settings"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    settings = Settings.read(args.settings) if args.settings else Settings()
    job, locations = _COMMANDS[args.command]
    result = job(
        build_session(), settings, *[getattr(args, location) for location in locations]
    )
    if result is not None:
        result.show(truncate=60)
