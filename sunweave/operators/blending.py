"""Blend the predictions of several models into a weighted ensemble."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sunweave.functions.values import clip_negative, weighted_sum
from sunweave.schema import MODEL_NAME, PREDICTION, ROW_ID

# Model families, in sort order.
FAMILIES = ("leafwise", "squared", "absolute")
# Production blend weights. A model gets the weight of the first family listed here that appears in its name.
FIXED_WEIGHTS = {"squared": 0.88, "leafwise": 0.10, "absolute": 0.02}

# Each model becomes a column and an output directory; more distinct names than this indicates invalid input.
MAX_MODELS = 10_000


def prediction_column(model: str) -> str:
    """Return the name of a model's prediction column."""
    return f"p_{model}"


FAMILY_OUTPUT_TYPES = {
    ROW_ID: "bigint",
    **{prediction_column(family): "double" for family in FAMILIES},
}


def weight_column(model: str) -> str:
    """Return the name of a model's weight column."""
    return f"w_{model}"


def sort_models(names: Iterable[str]) -> list[str]:
    """Sort model names by family, then alphabetically. Names that match no family come last."""
    return sorted(
        names,
        key=lambda name: (
            (*FAMILIES, None).index(_get_model_family(name, FAMILIES)),
            name,
        ),
    )


def get_fixed_weights(names: Iterable[str]) -> dict[str, float]:
    """Return each model's family weight, normalized to sum to 1 over the given models."""
    raw_weights = {
        name: FIXED_WEIGHTS.get(_get_model_family(name, FIXED_WEIGHTS), 0.0)
        for name in names
    }
    if not raw_weights:
        raise ValueError("there is no model to blend")
    total = sum(raw_weights.values())
    if not total:
        raise ValueError(
            f"none of the models {sorted(raw_weights)} is named after a family with weight: {list(FAMILIES)}"
        )
    return {name: weight / total for name, weight in raw_weights.items()}


def blend_predictions(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the prediction columns; null if a model with nonzero weight has no prediction."""
    return weighted_sum(
        {prediction_column(model): weight for model, weight in weights.items()}
    )


def add_blended_prediction(df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add a weight column per model and the blended ``prediction``."""
    weight_columns = {
        weight_column(model): lit(float(weight)) for model, weight in weights.items()
    }
    return df.withColumns({**weight_columns, PREDICTION: blend_predictions(weights)})


def get_model_names(outputs_df: DataFrame) -> list[str]:
    """List the models in a table of ``row_id``, ``model_name`` and ``prediction``, in :func:`sort_models` order."""
    names = [
        name
        for (name,) in outputs_df.select(MODEL_NAME).distinct().take(MAX_MODELS + 1)
    ]
    if len(names) > MAX_MODELS:
        raise ValueError(f"{MODEL_NAME} has more than {MAX_MODELS} distinct values")
    return sort_models(names)


def pivot_model_outputs(outputs_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot batch or streaming model outputs to one row per ``row_id`` and one column per model.

    ``columns`` maps model names to column names. Predictions are clipped at 0 and deduplicated by taking the maximum.
    """
    if not columns:
        return outputs_df.select(ROW_ID).limit(0)
    prediction_exprs = (
        F.max(when(col(MODEL_NAME) == model, clip_negative(PREDICTION))).alias(column)
        for model, column in columns.items()
    )
    return (
        outputs_df.filter(col(MODEL_NAME).isin(list(columns)))
        .groupBy(ROW_ID)
        .agg(*prediction_exprs)
    )


def blend_outputs(outputs_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Blend stored model outputs into one ``prediction`` per ``row_id``."""
    columns = positional_column_names(
        [model for model, weight in weights.items() if weight]
    )
    blended_prediction = weighted_sum(
        {column: weights[model] for model, column in columns.items()}
    )
    return pivot_model_outputs(outputs_df, columns).select(
        ROW_ID, blended_prediction.alias(PREDICTION)
    )


def positional_column_names(models: Sequence[str]) -> dict[str, str]:
    """Map models to positional column names, since model names come from data and may differ only in case."""
    return {model: f"_model_{i}" for i, model in enumerate(models)}


def _get_model_family(name: str, families: Iterable[str]) -> str | None:
    return next((family for family in families if family in name.lower()), None)
