"""Error metrics for predictions against the measured target. Predictions are clipped at 0; the target never is."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    hour,
    inline,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    raise_error,
    struct,
)

from sunweave.functions.values import as_column, clip_negative
from sunweave.operators.blending import (
    FAMILIES,
    FIXED_WEIGHTS,
    blend_predictions,
    prediction_column,
)
from sunweave.operators.lookup import Lookup
from sunweave.schema import (
    CLUSTER,
    MODEL_NAME,
    ROW_ID,
    SITE,
    TARGET,
    TIME,
    quote_identifier,
)

BLEND = "blend"

_SKETCH_ACCURACY = 10_000


def join_targets(
    predictions_df: DataFrame,
    observations_df: DataFrame,
    models: Sequence[str] = FAMILIES,
    how: str = "inner",
) -> DataFrame:
    """Clip the raw ``p_<model>`` predictions at 0 and join each row's site, time and target."""
    clipped_columns = {
        column: clip_negative(column) for column in map(prediction_column, models)
    }
    return predictions_df.withColumns(clipped_columns).join(
        observations_df.select(ROW_ID, SITE, TIME, TARGET), ROW_ID, how
    )


def filter_comparable_rows(
    df: DataFrame, models: Sequence[str] = FAMILIES
) -> DataFrame:
    """Keep rows with a target and a prediction from every model, so models and blends can be compared fairly."""
    required_columns = [TARGET, *map(prediction_column, models)]
    return df.filter(
        " AND ".join(
            f"{quote_identifier(name)} IS NOT NULL" for name in required_columns
        )
    )


def compute_mae(
    df: DataFrame, columns: Sequence[str], target: str = TARGET
) -> dict[str, float | None]:
    """Compute each column's mean absolute error over the rows where both it and the target are non-null."""
    return dict(
        zip(
            columns,
            df.agg(
                *(avg(F.abs(as_column(name) - col(target))) for name in columns)
            ).first(),
        )
    )


def compute_model_errors(
    df: DataFrame, models: Sequence[str] = FAMILIES, strict: bool = False
) -> DataFrame:
    """Compute ``mae`` and scored and skipped row counts per model. With ``strict``, a skipped row fails the query."""
    summaries = []
    for model in models:
        error = F.abs(as_column(prediction_column(model)) - col(TARGET))
        if strict:
            error_message = concat(
                lit(f"no target or no prediction of {model} for row "), col(ROW_ID)
            )
            error = coalesce(error, raise_error(error_message))
        summaries.append(
            struct(
                lit(model).alias(MODEL_NAME),
                count(error).alias("n_scored"),
                (count("*") - count(error)).alias("n_skipped"),
                avg(error).alias("mae"),
            )
        )
    return df.agg(array(*summaries).alias("models")).select(inline("models"))


def compute_absolute_errors(
    df: DataFrame, weights: Mapping[str, float] = FIXED_WEIGHTS
) -> DataFrame:
    """Explode each row into one per weighted model and one for the blend, adding ``model_name`` and ``abs_error``."""
    predictions = {
        **{model: as_column(prediction_column(model)) for model in weights},
        BLEND: blend_predictions(weights),
    }
    errors = (
        struct(
            lit(model).alias(MODEL_NAME),
            F.abs(prediction - col(TARGET)).alias("abs_error"),
        )
        for model, prediction in predictions.items()
    )
    return df.select("*", inline(array(*errors)))


def compute_error_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    weights: Mapping[str, float] = FIXED_WEIGHTS,
) -> DataFrame:
    """Compute approximate absolute error percentiles per model and for the blend, within 0.01 percent in rank."""
    quantiles = percentile_approx(
        "abs_error", [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
    )
    return (
        compute_absolute_errors(df, weights)
        .groupBy(MODEL_NAME)
        .agg(
            count("*").alias("n_rows"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("errors"),
        )
        .select(
            MODEL_NAME, explode("errors").alias("percentile", "abs_error"), "n_rows"
        )
        .select(MODEL_NAME, "percentile", "n_rows", "abs_error")
    )


def compute_error_breakdown(
    df: DataFrame, cluster_lookup: Lookup, weights: Mapping[str, float] = FIXED_WEIGHTS
) -> DataFrame:
    """Compute the blend's ``mae`` and ``bias`` overall and by site, cluster, hour of day and month.

    Rows are pre-aggregated once by site, hour and month, and all five breakdowns roll up from those totals.
    """
    error = blend_predictions(weights) - col(TARGET)
    totals_df = (
        cluster_lookup.attach(df)
        .groupBy(
            SITE, CLUSTER, hour(TIME).alias("hour_of_day"), month(TIME).alias("month")
        )
        .agg(
            count("*").alias("n_rows"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error).alias("signed"),
        )
    )
    dimensions = {
        "all": "'all'",
        "site": SITE,
        "cluster": CLUSTER,
        "hour_of_day": "hour_of_day",
        "month": "month",
    }
    stack_args = ", ".join(
        f"'{dimension}', string({value})" for dimension, value in dimensions.items()
    )
    return (
        totals_df.selectExpr(
            "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, group_value)"
        )
        .filter("group_value IS NOT NULL")
        .groupBy("dimension", "group_value")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("absolute") / F.sum("n_rows")).alias("mae"),
            (F.sum("signed") / F.sum("n_rows")).alias("bias"),
        )
    )
