"""Jobs for model training, inference, end-to-end forecasts and experiments on the squared-error model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunweave.models.settings import get_boosting_config
from sunweave.operators.blending import FAMILIES, weight_column, add_blended_prediction
from sunweave.plans.experiments import (
    cross_validate,
    measure_leak,
    squared_candidates,
    training_report,
    tune,
    validation_curve,
)
from sunweave.plans.forecast import ForecastRun
from sunweave.plans.inference import InferenceResult
from sunweave.plans.log_target import run_log_target_ensemble
from sunweave.plans.scoring import score_deliveries
from sunweave.plans.training import predict
from sunweave.queries.packing import union_datasets
from sunweave.queries.tables import Tables
from sunweave.schema import LINE_ID, PREDICTION, ROW_ID, SITE, TARGET

_OUTPUT_COLUMNS = (ROW_ID, SITE, TARGET, PREDICTION)


def train_squared_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the primary model (boosted trees with squared-error loss) and return validation predictions."""
    return _train_family(Tables(spark, data_dir), "squared")


def train_leafwise_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the leaf-limited model with its feature importances and return validation predictions."""
    return _train_family(Tables(spark, data_dir), "leafwise")


def train_absolute_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the absolute-error model and return validation predictions."""
    return _train_family(Tables(spark, data_dir), "absolute")


def train_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all three model families and blend their validation predictions with grid-searched weights."""
    return (
        get_ensemble_run(Tables(spark, data_dir), test_path=None).prepare().train().rows
    )


def infer_fixed_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score validation and test rows with the saved ensemble and write submissions using fixed blend weights."""
    return _infer(Tables(spark, data_dir), "fixed").drop(*map(weight_column, FAMILIES))


def infer_searched_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ensemble inference with blend weights grid-searched on the validation rows in steps of 0.1."""
    return _infer(Tables(spark, data_dir), "searched")


def train_log_target_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three model families from raw data on the log-transformed target, blend them and write the submission."""
    result = run_log_target_ensemble(
        spark, Tables(spark, data_dir).forecast("log-target").config
    )
    return union_datasets({"val": result.validation.rows, "test": result.test})


def single_model_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a submission from raw data using newly fitted clusters and only the squared-error model."""
    settings = {
        "mode": "squared",
        "split_format": "csv.gz",
        "submission_column": "prediction_or_target",
    }
    result = Tables(spark, data_dir).forecast("single-model", **settings).run()
    return union_datasets(
        {
            "val": result.validation.rows.select(*_OUTPUT_COLUMNS),
            "test": _select_submission_predictions(result),
        }
    )


def end_to_end_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ensemble pipeline from split to inference; test predictions are read from the written submission."""
    result = Tables(spark, data_dir).forecast("forecast").run()
    return union_datasets(
        {
            "val": result.validation.rows.select(*_OUTPUT_COLUMNS),
            "test": _select_submission_predictions(result),
        }
    )


def train_on_all_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the final squared-error model on all labelled sites, with no holdout, and write its submission."""
    run = Tables(spark, data_dir).forecast("all-sites", mode="squared", val_ratio=0)
    result = run.run()
    train_predictions_df = predict(run.features_of("train"), result.models).toDF(
        *_OUTPUT_COLUMNS
    )
    return union_datasets(
        {"train": train_predictions_df, "test": _select_submission_predictions(result)}
    )


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances saved with the leaf-limited model, ranked by share of error reduction."""
    run = Tables(spark, data_dir).forecast_in_service(
        "importances", mode="leafwise", test_path=None
    )
    run.prepare().train()
    return run.models.importances("leafwise")


def boosting_validation_curve(
    spark: SparkSession, data_dir: str, n_trees: int = 20
) -> DataFrame:
    """Compute the validation error by tree count, to help choose the number of trees."""
    run = Tables(spark, data_dir).forecast_in_service("curve", test_path=None).prepare()
    return validation_curve(run, run.config.boosting("squared", n_trees=n_trees))


def tune_model_settings(
    spark: SparkSession, data_dir: str, tree_divisor: int = 200
) -> DataFrame:
    """Compare three squared-error hyperparameter presets, each scaled down by ``tree_divisor``, and save the best."""
    run = (
        Tables(spark, data_dir).forecast_in_service("tuning", test_path=None).prepare()
    )
    return tune(
        run, "squared", squared_candidates(run.config.boosting("squared"), tree_divisor)
    )


def site_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate by site over all sites with coordinates, for a more stable error estimate than one holdout."""
    tables = Tables(spark, data_dir)
    return cross_validate(
        tables.train, tables.centroids, get_boosting_config("squared")
    )


def leak_free_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by training the squared-error model with standard and leave-site-out cluster means."""
    return measure_leak(
        Tables(spark, data_dir)
        .forecast_in_service("leak-free", test_path=None)
        .prepare()
    )


def retrain_from_saved_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all sites with a previous run's clusters and report errors by tree count on its validation files."""
    tables = Tables(spark, data_dir)
    previous_run = get_fitted_run(tables)
    previous_run.split()
    previous_run.clusters.fit(previous_run.sources()["train"])
    reused_paths = {
        "centroids_path": previous_run.config.output_dir,
        "val_path": f"{previous_run.split_dir}/val",
    }
    return training_report(
        tables.forecast("retrained", test_path=None, **reused_paths).prepare()
    )


def score_new_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each accepted line of the CSV deliveries using a completed run's saved clusters, means and models."""
    tables = Tables(spark, data_dir)
    run = get_fitted_run(tables).prepare()
    if not run.is_trained():
        run.train()
    return score_deliveries(
        run.config.output_dir,
        tables.read("pv_csv_lines"),
        tables.output("scored"),
        [LINE_ID],
    )


def get_fitted_run(tables: Tables) -> ForecastRun:
    """Return the workspace run that fits its own clusters and stores its split as compressed CSV."""
    return tables.forecast(
        "fitted",
        output_dir=f"{tables.workspace}/fitted",
        split_format="csv.gz",
        test_path=None,
    )


def get_ensemble_run(tables: Tables, **settings) -> ForecastRun:
    """Return the run that stores the workspace's ensemble models."""
    return tables.forecast_in_service(
        "ensemble", output_dir=f"{tables.workspace}/ensemble", **settings
    )


def _train_family(tables: Tables, family: str) -> DataFrame:
    return (
        tables.forecast_in_service(family, mode=family)
        .prepare()
        .train()
        .rows.select(*_OUTPUT_COLUMNS)
    )


def _infer(tables: Tables, weights: str) -> DataFrame:
    run = get_ensemble_run(tables, weights=weights).prepare()
    if not run.is_trained():
        run.train()
    result = run.infer()
    submission_df = tables.form.rows.select(ROW_ID, SITE).join(
        result.test.drop(SITE), ROW_ID, "left"
    )
    return union_datasets(
        {
            "val": result.validation.rows,
            "test": add_blended_prediction(submission_df, result.validation.weights),
        }
    )


def _select_submission_predictions(result: InferenceResult) -> DataFrame:
    return result.submission.select(ROW_ID, SITE, col(TARGET).alias(PREDICTION))
