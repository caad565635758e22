"""Jobs for model training, comparison and hyperparameter tuning on prepared feature matrices."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.ml.learners import BASELINE_BOOSTING, Boosting, Forest, Learner, Tree
from holdfast.ml.model import ChurnModel
from holdfast.ml.tuning import FoldedMatrix, Search
from holdfast.plans.evaluation import measure_models
from holdfast.plans.preparation import read_prepared
from holdfast.session import run_concurrently
from holdfast.sources.folders import child
from holdfast.sources.run_store import Run
from holdfast.sources.tables import create_literal_df, write_table
from holdfast.sources.workspace import staging_scope

CANDIDATE_LEARNERS = {
    "forest": Forest(),
    "tree": Tree(),
    "boosted": BASELINE_BOOSTING,
    "tuned": Boosting(),
}

_SEARCH_PARAM_TYPES = {
    "learning_rate": "double",
    "n_estimators": "int",
    "num_leaves": "int",
    "max_depth": "int",
    "min_data_in_leaf": "int",
    "lambda_l2": "double",
    "is_unbalance": "boolean",
}


def train(
    spark: SparkSession,
    prepared_folder: str,
    model_folder: str,
    run: Run,
    learner: Learner = Boosting(),
) -> ChurnModel:
    """Fit a model on the prepared training matrix, save it, and log its parameters to ``run``."""
    matrices = read_prepared(spark, prepared_folder)
    model = ChurnModel.fit(learner, matrices.state, matrices.train)
    model.save(spark, model_folder)
    run.log_params({**model.params, "model_path": model_folder})
    return model


def compare_learners(
    spark: SparkSession,
    prepared_folder: str,
    output: str,
    learners: Mapping[str, Learner] = CANDIDATE_LEARNERS,
) -> DataFrame:
    """Fit each learner on the same training matrix and return their metrics on the same holdout set.

    Evaluation reports are written to ``output``, and boosted models are saved under ``output/models``.
    """
    matrices = read_prepared(spark, prepared_folder)

    def fit_model(name: str) -> ChurnModel:
        model = ChurnModel.fit(learners[name], matrices.state, matrices.train)
        if isinstance(learners[name], Boosting):
            model.save(spark, child(output, "models", name))
        return model

    models = run_concurrently(spark, [partial(fit_model, name) for name in learners])
    return measure_models(dict(zip(learners, models)), matrices.test, output)


def tune_hyperparameters(
    spark: SparkSession, prepared_folder: str, output: str, search: Search = Search()
) -> DataFrame:
    """Rank random search trials by cross-validated AUC, then refit, evaluate and save the best model.

    The test matrix is not used for model selection. Writes ``output/model`` and ``output/trials``,
    and returns the trials table.
    """
    matrices = read_prepared(spark, prepared_folder)
    with staging_scope():
        cv_matrix = FoldedMatrix(
            matrices.state, matrices.train, search.folds, search.seed
        )
        trials = cv_matrix.cross_validate(search.candidates())
    trials.sort(key=lambda trial: -trial.mean_auc)
    best_model = ChurnModel.fit(trials[0].settings, matrices.state, matrices.train)
    best_model.save(spark, child(output, "model"))
    test_auc = measure_models({"best": best_model}, matrices.test, output).first().auc

    rows = [
        (
            rank,
            *[getattr(trial.settings, name) for name in _SEARCH_PARAM_TYPES],
            trial.fold_aucs,
            trial.mean_auc,
            test_auc if rank == 1 else None,
        )
        for rank, trial in enumerate(trials, 1)
    ]
    params_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _SEARCH_PARAM_TYPES.items()
    )
    schema = f"rank_no int, {params_ddl}, fold_aucs array<double>, mean_auc double, test_auc double"
    return write_table(
        create_literal_df(spark, rows, schema).coalesce(1), child(output, "trials")
    )
