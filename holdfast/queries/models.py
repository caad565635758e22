"""Training, tuning and applying churn models. Each query trains the models that it needs."""

from contextlib import suppress
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from holdfast.ml.datasets import Holdout, TrainTestMatrices
from holdfast.ml.learners import Boosting, Forest, Learner, Tree
from holdfast.ml.model import ChurnModel
from holdfast.ml.tuning import FoldedMatrix, Search, loss_curve
from holdfast.operators.evaluation import CONFUSION_CELLS, build_classification_report
from holdfast.plans import scoring, training, workflows
from holdfast.plans.evaluation import evaluate_saved
from holdfast.plans.preparation import prepare_matrices, read_prepared
from holdfast.sources.csv_files import write_report_folder
from holdfast.sources.folders import child
from holdfast.sources.run_store import RunStore
from holdfast.sources.tables import (
    read_customers,
    read_table,
    create_literal_df,
    repartition_small_scan,
    stream_table,
    table_path,
)
from holdfast.sources.workspace import new_unique_folder, staging_scope, stage
from holdfast.streaming.requests import start_scoring_stream


def _build_matrices(
    spark: SparkSession, data_dir: str, balanced: bool = True
) -> TrainTestMatrices:
    return Holdout.fit(read_customers(spark, data_dir)).vectors(balanced)


def _run_preparation(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_unique_folder(spark, "churn-model")
    with staging_scope():
        prepare_matrices(spark, table_path(data_dir, "customer_churn"), output_dir)
    return output_dir


def _run_training(
    spark: SparkSession, data_dir: str, learner: Learner
) -> tuple[ChurnModel, str]:
    """Run the preprocessing and training jobs; return the model and the output directory."""
    output_dir = _run_preparation(spark, data_dir)
    with RunStore(spark, child(output_dir, "runs")).start_run("training") as run:
        return (
            training.train(spark, output_dir, child(output_dir, "model"), run, learner),
            output_dir,
        )


def train_boosted(
    spark: SparkSession, data_dir: str, learner: Boosting = Boosting()
) -> DataFrame:
    """Train and save the production model in a tracked run, then score the holdout set."""
    model, output_dir = _run_training(spark, data_dir, learner)
    return model.score_matrix(
        repartition_small_scan(read_prepared(spark, output_dir).test)
    )


def train_weighted(
    spark: SparkSession, data_dir: str, learner: Boosting = Boosting()
) -> DataFrame:
    """Fit a class-weighted boosted model on all complete training rows, without undersampling."""
    matrices = _build_matrices(spark, data_dir, balanced=False)
    model = ChurnModel.fit(learner, matrices.state, matrices.train)
    model.save(spark, new_unique_folder(spark, "weighted-model"))
    return model.score_matrix(matrices.test)


def train_forest(
    spark: SparkSession, data_dir: str, learner: Forest = Forest()
) -> DataFrame:
    """Fit a random forest and score the holdout set.

    The scores are materialized so that the large model is sent to the executors only once.
    """
    matrices = _build_matrices(spark, data_dir)
    model = ChurnModel.fit(learner, matrices.state, matrices.train)
    return stage(model.score_matrix(matrices.test), "forest-scores")


def train_tree(spark: SparkSession, data_dir: str, learner: Tree = Tree()) -> DataFrame:
    """Fit a single decision tree as a baseline and score the holdout set."""
    matrices = _build_matrices(spark, data_dir)
    return ChurnModel.fit(learner, matrices.state, matrices.train).score_matrix(
        matrices.test
    )


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, learner: Learner = Boosting()
) -> DataFrame:
    """Return the saved model's classification report, confusion counts and AUC on the test set."""
    _, output_dir = _run_training(spark, data_dir, learner)
    with RunStore(spark, child(output_dir, "runs")).start_run("evaluation") as run:
        metrics = evaluate_saved(
            spark,
            child(output_dir, "model"),
            output_dir,
            child(output_dir, "evaluation"),
            run,
        )

    # The report's two average rows include both classes.
    includes_retained, includes_churned = [
        (col("label") != excluded).cast("int") for excluded in ("1", "0")
    ]
    predicted_counts = [
        (includes_retained * col("tn") + includes_churned * col("fn")).alias(
            "predicted_0"
        ),
        (includes_retained * col("fp") + includes_churned * col("tp")).alias(
            "predicted_1"
        ),
    ]
    report = build_classification_report(metrics, [*CONFUSION_CELLS, "auc"])
    return report.select(
        "label", "support", *predicted_counts, "precision", "recall", "f1", "auc"
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    candidates: dict[str, Learner] = training.CANDIDATE_LEARNERS,
) -> DataFrame:
    """Compare a random forest, a decision tree and two boosted models on one train/test split."""
    output_dir = _run_preparation(spark, data_dir)
    metrics = training.compare_learners(
        spark, output_dir, child(output_dir, "comparison"), candidates
    )
    count_columns = [col("n_rows").alias("n_test"), "n_churned", *CONFUSION_CELLS]
    return metrics.select(
        "model", *count_columns, "accuracy", "precision", "recall", "f1", "auc"
    )


def cross_validate(
    spark: SparkSession, data_dir: str, learner: Boosting = Boosting()
) -> DataFrame:
    """Return per-fold AUC from stratified 5-fold cross-validation on the balanced training set."""
    matrices = _build_matrices(spark, data_dir)
    folds = FoldedMatrix(matrices.state, matrices.train)
    (trial,) = folds.cross_validate([learner])
    rows = [
        (
            fold,
            folds.n_rows,
            sum(sizes.values()),
            sizes[1],
            trial.fold_aucs[fold],
            trial.mean_auc,
        )
        for fold, sizes in enumerate(folds.class_sizes)
    ]
    counts_schema = "fold int, n_total bigint, n_rows bigint, n_churned bigint"
    return create_literal_df(
        spark, rows, f"{counts_schema}, auc double, mean_auc double"
    )


def random_search(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Rank 60 random hyperparameter sets by 5-fold AUC, then refit, test and save the best."""
    output_dir = _run_preparation(spark, data_dir)
    return training.tune_hyperparameters(
        spark, output_dir, child(output_dir, "tuning"), search
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, learner: Boosting = Boosting()
) -> DataFrame:
    """Return training and holdout loss per boosting round, to help choose the number of trees."""
    matrices = _build_matrices(spark, data_dir)
    return loss_curve(ChurnModel.fit(learner, matrices.state, matrices.train), matrices)


def model_roundtrip(
    spark: SparkSession, data_dir: str, learner: Learner = Boosting()
) -> DataFrame:
    """Return each new customer's churn probability before and after reloading the saved model."""
    fitted_model, output_dir = _run_training(spark, data_dir, learner)
    loaded_model = ChurnModel.load(spark, child(output_dir, "model"))
    customers = repartition_small_scan(read_table(spark, data_dir, "new_customers"))
    before = fitted_model.score(customers.withColumn("raw", struct("*")))
    after = loaded_model.score(
        before.select("raw.*", col("probability").alias("probability_before"))
    )
    return after.select(
        "row_id", "probability_before", col("probability").alias("probability_after")
    )


def score_batch(
    spark: SparkSession, data_dir: str, learner: Learner = Boosting()
) -> DataFrame:
    """Score the new customers with the saved model, and read the CSV export back."""
    _, output_dir = _run_training(spark, data_dir, learner)
    customers_path = table_path(data_dir, "new_customers")
    return scoring.export_predictions(
        spark, child(output_dir, "model"), customers_path, output_dir
    )


def score_with_features(
    spark: SparkSession, data_dir: str, learner: Learner = Boosting()
) -> DataFrame:
    """Score the new customers and include the input features for inspection."""
    _, output_dir = _run_training(spark, data_dir, learner)
    model = ChurnModel.load(spark, child(output_dir, "model"))
    scored = model.score(
        repartition_small_scan(read_table(spark, data_dir, "new_customers"))
    )
    feature_columns = [*model.state.roles.numeric, model.state.active()]
    return scored.select("row_id", *feature_columns, "prediction", "probability")


def feature_importance(
    spark: SparkSession, data_dir: str, learner: Boosting = Boosting()
) -> DataFrame:
    """Rank all features by their share of the total gain in the saved boosted model."""
    _, output_dir = _run_training(spark, data_dir, learner)
    return ChurnModel.load(spark, child(output_dir, "model")).importance(spark)


def explain_predictions(
    spark: SparkSession, data_dir: str, learner: Boosting = Boosting()
) -> DataFrame:
    """Return per-feature contributions to each new customer's log odds of churn."""
    _, output_dir = _run_training(spark, data_dir, learner)
    customers_path = table_path(data_dir, "new_customers")
    return scoring.explain_predictions(
        spark, child(output_dir, "model"), customers_path, output_dir
    )


def retention_alert_list(
    spark: SparkSession, data_dir: str, learner: Learner = Boosting()
) -> DataFrame:
    """Return the top 100 new customers by churn probability for each contract length."""
    _, output_dir = _run_training(spark, data_dir, learner)
    customers_path = table_path(data_dir, "new_customers")
    return scoring.publish_alert_list(
        spark, child(output_dir, "model"), customers_path, output_dir
    )


def answer_requests(
    spark: SparkSession, data_dir: str, learner: Learner = Boosting()
) -> DataFrame:
    """Score each logged request's records in order, rejecting the request if any is invalid."""
    _, output_dir = _run_training(spark, data_dir, learner)
    requests_path = table_path(data_dir, "predict_requests")
    return scoring.publish_responses(
        spark, child(output_dir, "model"), requests_path, output_dir
    )


def score_stream(
    spark: SparkSession, data_dir: str, learner: Learner = Boosting()
) -> DataFrame:
    """Read the request log as a stream and score each valid record once with the saved model."""
    _, output_dir = _run_training(spark, data_dir, learner)
    request_log = stream_table(spark, data_dir, "predict_requests")
    return start_scoring_stream(
        request_log, child(output_dir, "model"), child(output_dir, "stream")
    ).finish()


def end_to_end(
    spark: SparkSession, data_dir: str, learner: Learner = Boosting()
) -> DataFrame:
    """Report, prepare, train, evaluate and score as one tracked run; return its predictions."""
    result = workflows.run_all(
        spark,
        table_path(data_dir, "customer_churn"),
        table_path(data_dir, "new_customers"),
        new_unique_folder(spark, "full-run"),
        learner,
        known_experiments=read_table(spark, data_dir, "experiments"),
    )
    return result.traced_predictions()


def tracked_query_run(
    spark: SparkSession, data_dir: str, learner: Learner = Boosting()
) -> DataFrame:
    """Run the full pipeline twice with the analysts' SQL reports and return the run records.

    The first run deliberately fails on its source query.
    """
    output_dir = new_unique_folder(spark, "tracked-runs")
    write_report_folder(
        read_table(spark, data_dir, "report_files"), child(output_dir, "sql")
    )
    run_pipeline = partial(
        workflows.run_all,
        spark,
        table_path(data_dir, "customer_churn"),
        table_path(data_dir, "new_customers"),
        output_dir,
        learner,
        known_experiments=read_table(spark, data_dir, "experiments"),
        sql_folder=child(output_dir, "sql"),
    )
    with suppress(AnalysisException):
        run_pipeline(query="SELECT * FROM no_such_table")
    successful_run = run_pipeline().run
    attempt_name = when(col("run_id") == successful_run.run_id, "default").otherwise(
        "broken"
    )
    return workflows.read_run_records(successful_run.store).select(
        attempt_name.alias("attempt"), "*"
    )


def compare_run_predictions(
    spark: SparkSession,
    data_dir: str,
    learners: tuple[Learner, Learner] = (
        Boosting(learning_rate=0.1, n_estimators=100),
        Boosting(),
    ),
) -> DataFrame:
    """Identify the new customers whose alert status changed after retraining."""
    output_dir = _run_preparation(spark, data_dir)
    customers_path = table_path(data_dir, "new_customers")
    store = RunStore(spark, child(output_dir, "runs"))
    runs = [
        workflows.retrain(store, output_dir, customers_path, output_dir, learner)
        for learner in learners
    ]
    return workflows.compare_run_alerts(store, *[run.run_id for run in runs])


def study_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix from raw extracts and rank features by correlation with churn."""
    lines = read_table(spark, data_dir, "extract_lines")
    return workflows.prepare_study(lines, new_unique_folder(spark, "study"))


def extracts_to_tuned_model(
    spark: SparkSession,
    data_dir: str,
    search: Search = Search(),
    candidates: dict[str, Learner] = training.CANDIDATE_LEARNERS,
) -> DataFrame:
    """Run the full study from raw extracts and score the new customers with the tuned model."""
    result = workflows.run_study(
        read_table(spark, data_dir, "extract_lines"),
        read_table(spark, data_dir, "report_files"),
        table_path(data_dir, "new_customers"),
        new_unique_folder(spark, "study"),
        search,
        candidates,
    )
    return result.traced_predictions()
