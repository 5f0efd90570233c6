"""Join predictions to the submission template and write them as CSV. Each writer returns the rows it wrote."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
)

from sunweave.functions.values import as_column
from sunweave.operators.submission import (
    IN_SAMPLE,
    join_by_id,
    join_by_position,
    target_or_last,
)
from sunweave.schema import MODEL_NAME, PREDICTION, ROW_ID
from sunweave.session import run_concurrently
from sunweave.sources.csv_files import publish_csv
from sunweave.sources.observations import SubmissionTemplate
from sunweave.storage import Workspace, checkpoint

log = logging.getLogger(__name__)

ColumnRule = Callable[[Sequence[str]], str]

_PREDICTION_ARRAY = "_answers"
_TEMPLATE_ORDER = "_form_order"


def write_submission(
    template: SubmissionTemplate | None,
    predictions_df: DataFrame,
    output_dir: str,
    column_rule: ColumnRule = target_or_last,
) -> DataFrame:
    """Write each template row with its ``prediction``, in template order. Without a template, write only predictions.

    Missing predictions are left empty and never fall back to the template's placeholder value.
    """
    columns = _build_submission_columns(
        template, col(_PREDICTION_ARRAY)[0], column_rule
    )
    with Workspace(predictions_df.sparkSession, "submission") as workspace:
        joined_df = _join_predictions(
            template, predictions_df, {"the submission": PREDICTION}, workspace
        )
        return publish_csv(joined_df.select(*columns), output_dir, [_TEMPLATE_ORDER])


def write_model_submissions(
    template: SubmissionTemplate | None,
    predictions_df: DataFrame,
    prediction_columns: Mapping[str, str],
    output_dir: str,
    column_rule: ColumnRule = target_or_last,
) -> DataFrame:
    """Write a full submission per model to a ``model_name=<name>`` partition, using a single join and sort.

    ``prediction_columns`` maps each model name to its column in ``predictions_df``.
    """
    model_names = array(*map(lit, prediction_columns)).cast("array<string>")
    with Workspace(predictions_df.sparkSession, "submissions") as workspace:
        joined_df = _join_predictions(
            template, predictions_df, prediction_columns, workspace
        )
        submissions_df = joined_df.select(
            "*", posexplode(_PREDICTION_ARRAY).alias("_model_no", "_answer")
        ).select(
            model_names[col("_model_no")].alias(MODEL_NAME),
            *_build_submission_columns(template, col("_answer"), column_rule),
        )
        return _publish_per_model(submissions_df, output_dir)


def write_positional_submissions(
    template: SubmissionTemplate, predictions_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write a submission per model by joining predictions to the template by row position, and log any misalignment.

    The files contain only the template's columns; the returned rows also include ``position`` and ``aligned``.
    """
    target_column = target_or_last(template.columns)
    joined_df = checkpoint(
        join_by_position(template.rows, predictions_df, target_column)
    )

    def log_misalignment() -> None:
        n_surplus, n_misaligned = joined_df.selectExpr(
            f"count_if({ROW_ID} IS NULL)", "count_if(NOT aligned)"
        ).first()
        if n_surplus or n_misaligned:
            log.warning(
                "%d predictions have no place in the form, %d land on another row",
                n_surplus,
                n_misaligned,
            )

    matched_df = joined_df.filter(col(ROW_ID).isNotNull())
    submissions_df = matched_df.select(
        MODEL_NAME,
        *_build_submission_columns(template, as_column(target_column), target_or_last),
    )
    run_concurrently(
        predictions_df.sparkSession,
        lambda: _publish_per_model(submissions_df, output_dir),
        log_misalignment,
    )
    return matched_df


def _join_predictions(
    template: SubmissionTemplate | None,
    predictions_df: DataFrame,
    prediction_columns: Mapping[str, str],
    workspace: Workspace,
) -> DataFrame:
    """Return the template rows with an array of their predictions, logging unmatched rows on either side of the join."""
    prediction_array = array(*map(as_column, prediction_columns.values())).cast(
        "array<double>"
    )
    null_predictions = array_repeat(lit(None).cast("double"), len(prediction_columns))
    joined_df = join_by_id(
        template.rows if template else None,
        predictions_df.select(ROW_ID, prediction_array.alias(_PREDICTION_ARRAY)),
    )
    joined_df = workspace.store(
        joined_df.withColumn(
            _PREDICTION_ARRAY, coalesce(_PREDICTION_ARRAY, null_predictions)
        ),
        compact=True,
    )
    mismatch_counts_df = (
        joined_df.select(
            IN_SAMPLE, posexplode(_PREDICTION_ARRAY).alias("model_no", "answer")
        )
        .filter(col(IN_SAMPLE) == col("answer").isNull())
        .groupBy("model_no")
        .agg(count_if(IN_SAMPLE), count_if(~col(IN_SAMPLE)))
    )
    for model_index, n_missing, n_surplus in sorted(mismatch_counts_df.collect()):
        model_name = list(prediction_columns)[model_index]
        log.warning(
            "%s: %d sample rows lack a prediction, %d predictions a sample row",
            model_name,
            n_missing,
            n_surplus,
        )
    return joined_df.filter(IN_SAMPLE)


def _build_submission_columns(
    template: SubmissionTemplate | None, prediction: Column, column_rule: ColumnRule
) -> list[Column]:
    column_names = template.columns if template else []
    columns = {
        **{name: as_column(name) for name in column_names},
        column_rule(column_names): prediction,
        _TEMPLATE_ORDER: col(ROW_ID),
    }
    return [column.alias(name) for name, column in columns.items()]


def _publish_per_model(df: DataFrame, output_dir: str) -> DataFrame:
    # Spark reads an empty-string partition value back as null.
    return publish_csv(df, output_dir, [_TEMPLATE_ORDER], folder_per=MODEL_NAME).fillna(
        "", [MODEL_NAME]
    )
