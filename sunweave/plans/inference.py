"""Batch inference: score with saved models and write submissions, without any training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sunweave.models.boosted import IrradianceModel
from sunweave.operators.blending import (
    get_fixed_weights,
    prediction_column,
    add_blended_prediction,
)
from sunweave.operators.submission import target_or_last
from sunweave.operators.weight_search import choose_weights, build_simplex_grid
from sunweave.plans.submissions import (
    ColumnRule,
    write_model_submissions,
    write_submission,
)
from sunweave.plans.training import ValidationResult, assess, predict
from sunweave.session import run_concurrently
from sunweave.sources.observations import SubmissionTemplate
from sunweave.storage import materialize

_N_REPORTED_BLENDS = 10


@dataclass(frozen=True)
class InferenceResult:
    """Outputs of an inference run. ``test`` holds the per-model and blended predictions for each test row."""

    models: Sequence[IrradianceModel]
    validation: ValidationResult | None
    test: DataFrame
    submission: DataFrame


def infer(
    models: Sequence[IrradianceModel],
    val_df: DataFrame | None,
    test_df: DataFrame,
    template: SubmissionTemplate | None,
    output_dir: str,
    weights: str = "fixed",
    column_rule: ColumnRule = target_or_last,
) -> InferenceResult:
    """Write one submission per model to ``per_model`` and their blend to ``fixed_blend`` or ``searched_blend``.

    ``fixed`` weights are looked up by model name. ``searched`` weights come from a grid search, in steps of 0.1,
    for the lowest MAE on ``val_df``.
    """
    spark = test_df.sparkSession
    model_names = [model.name for model in models]
    if weights == "searched" and val_df is None:
        raise ValueError("weights can only be searched with validation rows")

    def score_dataset(df: DataFrame | None) -> DataFrame | None:
        return None if df is None else materialize(predict(df, models), "scored")

    scored_val_df, scored_test_df = run_concurrently(
        spark, lambda: score_dataset(val_df), lambda: score_dataset(test_df)
    )
    if weights == "searched":
        blend_weights = choose_weights(
            scored_val_df, build_simplex_grid(model_names), _N_REPORTED_BLENDS
        )
    else:
        blend_weights = get_fixed_weights(model_names)

    blended_df = add_blended_prediction(scored_test_df, blend_weights)
    prediction_columns = {name: prediction_column(name) for name in model_names}
    validation, submission_df, _ = run_concurrently(
        spark,
        lambda: None if val_df is None else assess(scored_val_df, blend_weights),
        lambda: write_submission(
            template, blended_df, f"{output_dir}/{weights}_blend", column_rule
        ),
        lambda: write_model_submissions(
            template,
            blended_df,
            prediction_columns,
            f"{output_dir}/per_model",
            column_rule,
        ),
    )
    return InferenceResult(models, validation, blended_df, submission_df)
