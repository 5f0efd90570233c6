"""Joining predictions to the sample submission, by row id or by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sunweave.functions.values import clip_negative
from sunweave.operators.blocks import take_top_n, add_row_numbers
from sunweave.schema import MODEL_NAME, POSITION, PREDICTION, ROW_ID, TARGET
from sunweave.session import run_concurrently
from sunweave.storage import checkpoint

IN_SAMPLE = "_in_sample"


def target_or_last(columns: Sequence[str]) -> str:
    """Choose the output column: the target if it is present or there are no non-id columns, else the last non-id one."""
    candidates = [name for name in columns if name != ROW_ID]
    return TARGET if TARGET in candidates or not candidates else candidates[-1]


def choose_prediction_or_target(columns: Sequence[str]) -> str:
    """Choose the output column: ``prediction``, unless the sample lacks it and has the target instead."""
    return TARGET if TARGET in columns and PREDICTION not in columns else PREDICTION


COLUMN_RULES = {
    "target_or_last": target_or_last,
    "prediction_or_target": choose_prediction_or_target,
}


def join_by_id(sample: DataFrame | None, predictions: DataFrame) -> DataFrame:
    """Full outer join the sample and the predictions on ``row_id``, flagging the sample's rows with ``IN_SAMPLE``.

    If there is no sample, every prediction is flagged.
    """
    if sample is None:
        return predictions.withColumn(IN_SAMPLE, lit(True))
    joined = sample.withColumn(IN_SAMPLE, lit(True)).join(predictions, ROW_ID, "full")
    return joined.fillna(False, [IN_SAMPLE])


def truncate_to_predictions(sample: DataFrame, predictions: DataFrame) -> DataFrame:
    """Truncate the sample to the number of predictions, dropping only unmatched rows, starting from the end."""
    n_predictions = predictions.count()
    if sample.count() <= n_predictions:
        return sample
    flagged = checkpoint(
        sample.join(
            predictions.select(ROW_ID, lit(True).alias("_answered")), ROW_ID, "left"
        )
    )
    return take_top_n(flagged, ["_answered", ROW_ID], n_predictions).drop("_answered")


def join_by_position(
    sample: DataFrame, predictions: DataFrame, output_col: str
) -> DataFrame:
    """Join each model's n-th prediction to the sample's n-th row, with both sides ordered by ``row_id``.

    Returns one row per deduplicated prediction: extra sample rows are dropped, and extra predictions get a null
    ``row_id``. The prediction is written to ``output_col``; ``aligned`` indicates whether the two row ids match.
    """
    deduplicated = predictions.groupBy(MODEL_NAME, col(ROW_ID).alias("_made_for")).agg(
        F.max(PREDICTION).alias("_output")
    )
    numbered_predictions, numbered_sample = run_concurrently(
        sample.sparkSession,
        lambda: add_row_numbers(
            checkpoint(deduplicated), ["_made_for"], POSITION, within=[MODEL_NAME]
        ),
        lambda: add_row_numbers(sample, [ROW_ID], POSITION),
    )
    joined = numbered_predictions.join(numbered_sample, POSITION, "left")
    joined = joined.withColumns(
        {
            output_col: clip_negative("_output"),
            "aligned": col("_made_for") == col(ROW_ID),
        }
    )
    return joined.select(
        MODEL_NAME, POSITION, *dict.fromkeys([*sample.columns, output_col]), "aligned"
    )
