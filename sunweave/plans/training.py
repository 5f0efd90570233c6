"""Train and save model families, and evaluate them on the validation sites."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sunweave.functions.values import as_column
from sunweave.models.boosted import IrradianceModel, TrainingSet, score
from sunweave.models.settings import BoostingConfig, get_boosting_config
from sunweave.models.store import ModelStore
from sunweave.operators.alignment import FeatureLayout, filter_labelled
from sunweave.operators.blending import prediction_column, add_blended_prediction
from sunweave.operators.engineering import add_row_features
from sunweave.operators.evaluation import BLEND, compute_mae
from sunweave.operators.weight_search import (
    PRODUCT_GRID_ORDER,
    choose_weights,
    build_product_grid,
)
from sunweave.schema import MEASURED_TARGET, PREDICTION, ROW_ID, SITE, TARGET
from sunweave.session import map_concurrently, run_concurrently, use_all_cores
from sunweave.storage import Workspace, materialize

log = logging.getLogger(__name__)

_N_REPORTED_BLENDS = 4


@dataclass(frozen=True)
class ValidationResult:
    """Scored validation rows with the blended ``prediction``, the blend weights, and the per-model and blend MAE.

    After training, ``errors_by_trees`` also holds each model's MAE after every boosting iteration.
    """

    rows: DataFrame
    weights: Mapping[str, float]
    errors: Mapping[str, float | None]
    errors_by_trees: Mapping[str, Sequence[float]] = field(default_factory=dict)


def train_models(
    train_df: DataFrame,
    layout: FeatureLayout,
    configs: Mapping[str, BoostingConfig],
    store: ModelStore,
    tag: str | None = None,
) -> list[IrradianceModel]:
    """Fit and save one model per entry in ``configs``, sharing a single copy of the training data."""
    max_depth = max((config.max_depth for config in configs.values()), default=0)
    with TrainingSet(train_df, layout, max_depth) as training_set:

        def fit_and_save(name: str) -> IrradianceModel:
            model = training_set.fit(name, configs[name])
            store.save(model, tag)
            return model

        return list(
            map_concurrently(train_df.sparkSession, fit_and_save, configs).values()
        )


def train_streaming_model(
    train_df: DataFrame,
    store: ModelStore,
    name: str,
    config: BoostingConfig | None = None,
) -> None:
    """Fit and save a model that uses only row-level features, so it can score a stream one row at a time."""
    with Workspace(train_df.sparkSession, "reading-features") as workspace:
        features_df = workspace.store(
            add_row_features(use_all_cores(filter_labelled(train_df), ROW_ID))
        )
        train_models(
            features_df,
            FeatureLayout.fit(features_df),
            {name: config or get_boosting_config("squared")},
            store,
        )


def predict(df: DataFrame, models: Sequence[IrradianceModel]) -> DataFrame:
    """Return ``row_id``, the site, the measured target (null if unavailable) and each model's prediction."""
    measured_target = next(
        (col(name) for name in (MEASURED_TARGET, TARGET) if name in df.columns),
        lit(None),
    )
    prediction_columns = (as_column(prediction_column(model.name)) for model in models)
    return score(df, models).select(
        ROW_ID, SITE, measured_target.cast("double").alias(TARGET), *prediction_columns
    )


def assess(scored_df: DataFrame, weights: Mapping[str, float]) -> ValidationResult:
    """Blend the predictions, then compute and log the per-model and blend MAE against the unclipped target."""
    blended_df = add_blended_prediction(scored_df, weights)
    prediction_columns = {
        **{name: prediction_column(name) for name in weights},
        BLEND: PREDICTION,
    }
    errors = dict(
        zip(
            prediction_columns,
            compute_mae(blended_df, list(prediction_columns.values())).values(),
        )
    )
    for name, mae in errors.items():
        log.info("validation MAE of %s: %s", name, mae)
    return ValidationResult(blended_df, weights, errors)


def validate(val_df: DataFrame, models: Sequence[IrradianceModel]) -> ValidationResult:
    """Score the validation set, compute each model's MAE per iteration, and search the product grid for blend weights."""
    curve_tasks = (lambda model=model: model.staged_errors(val_df) for model in models)
    result, *curves = run_concurrently(
        val_df.sparkSession, lambda: _evaluate_best_blend(val_df, models), *curve_tasks
    )
    for model, curve in zip(models, curves):
        log.info(
            "validation MAE of %s by trees: %s",
            model.name,
            " ".join(f"{mae:.4g}" for mae in curve),
        )
    return replace(
        result,
        errors_by_trees={model.name: curve for model, curve in zip(models, curves)},
    )


def _evaluate_best_blend(
    val_df: DataFrame, models: Sequence[IrradianceModel]
) -> ValidationResult:
    scored_df = materialize(predict(val_df, models), "scored")
    model_names = [model.name for model in models]
    if len(model_names) == 1:
        return assess(scored_df, {model_names[0]: 1.0})
    best_weights = choose_weights(
        scored_df,
        build_product_grid(sorted(model_names, key=PRODUCT_GRID_ORDER.index)),
        _N_REPORTED_BLENDS,
    )
    return assess(scored_df, {name: best_weights[name] for name in model_names})
