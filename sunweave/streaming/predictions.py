"""Blending and evaluation of streaming model outputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, lit, size
from pyspark.sql.streaming import StreamingQuery

from sunweave.functions.values import clip_negative
from sunweave.operators.blending import (
    FIXED_WEIGHTS,
    blend_predictions,
    pivot_model_outputs,
    prediction_column,
)
from sunweave.operators.evaluation import (
    compute_absolute_errors,
    filter_comparable_rows,
)
from sunweave.schema import MODEL_NAME, ROW_ID, TARGET, TIME
from sunweave.sources.stored import KeyedTable, day_partition_sql, range_partition_sql
from sunweave.storage import checkpoint
from sunweave.streaming.runner import start
from sunweave.streaming.totals import add_to_totals


class StreamingBlend:
    """Blends separately arriving predictions into one row per ``row_id``, complete once every model has reported."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: Mapping[str, float] = FIXED_WEIGHTS,
    ):
        self.folder = folder
        self.weights = weights
        self.table = KeyedTable(
            spark, f"{folder}/blends", [ROW_ID], range_partition_sql(ROW_ID)
        )
        self._columns = {model: prediction_column(model) for model in weights}

    def follow(
        self, outputs_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start blending. Retried outputs leave stored rows unchanged, so a completed row is written exactly once."""
        return [
            start(
                outputs_df,
                f"{self.folder}/progress",
                self._add,
                "append",
                trigger_interval,
            )
        ]

    def read(self) -> DataFrame:
        """Return each row's count of reporting models and its blend, which is null until all have reported."""
        return self.table.read().select(ROW_ID, "n_models", TARGET)

    def pending(self) -> DataFrame:
        """Return the rows still missing a model's prediction, with the predictions received so far."""
        return self.table.read().filter(col(TARGET).isNull()).drop(TARGET)

    def _add(self, outputs_df: DataFrame, tag: str) -> None:
        self.table.merge(
            pivot_model_outputs(outputs_df, self._columns), self._blended, tag
        )

    def _blended(self, predictions_df: DataFrame) -> DataFrame:
        prediction_cols = self._columns.values()
        merged_df = predictions_df.groupBy(ROW_ID).agg(
            *(F.max(name).alias(name) for name in prediction_cols)
        )
        n_models = size(array_compact(array(*prediction_cols)))
        return merged_df.withColumns(
            {"n_models": n_models, TARGET: blend_predictions(self.weights)}
        )


class StreamingValidation:
    """Tracks the daily mean absolute error of each model and of their blend.

    Unmatched predictions and observations are buffered in ``waiting``. Once matched, a pair is added to the totals and
    evicted from the buffer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: Mapping[str, float] = FIXED_WEIGHTS,
    ):
        self.folder = folder
        self.weights = weights
        self.totals = KeyedTable(
            spark,
            f"{folder}/daily_errors",
            ["obs_date", MODEL_NAME],
            day_partition_sql("obs_date"),
        )
        self.waiting = KeyedTable(
            spark,
            f"{folder}/waiting",
            [ROW_ID],
            range_partition_sql(ROW_ID),
            keep="n_sides = 1",
        )

    def follow(
        self,
        predictions_df: DataFrame,
        observations_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start joining the two streams on ``row_id``. Either side may arrive first, with no limit on the delay."""
        prediction_cols = (
            clip_negative(name).alias(name)
            for name in map(prediction_column, self.weights)
        )
        actuals_df = observations_df.select(ROW_ID, TIME, TARGET)
        union_df = predictions_df.select(ROW_ID, *prediction_cols).unionByName(
            actuals_df, allowMissingColumns=True
        )
        return [
            start(
                union_df,
                f"{self.folder}/progress",
                self._add,
                "append",
                trigger_interval,
            )
        ]

    def read(self) -> DataFrame:
        """Return the row count and MAE per local date and model."""
        return self.totals.read().selectExpr(
            "obs_date", MODEL_NAME, "n_rows", "total_error / n_rows AS mae"
        )

    def _add(self, batch_df: DataFrame, tag: str) -> None:
        if self.waiting.batch(tag):
            return
        candidates_df = batch_df.withColumn("has_waited", lit(False))
        if self.waiting.newest():
            buffered_df = self.waiting.matching(batch_df.select(ROW_ID).distinct())
            candidates_df = candidates_df.unionByName(
                buffered_df.drop("n_sides").withColumn("has_waited", lit(True))
            )
        agg_exprs = (
            F.max(name).alias(name) for name in candidates_df.columns if name != ROW_ID
        )
        pairs_df = checkpoint(
            candidates_df.groupBy(ROW_ID).agg(count("*").alias("n_sides"), *agg_exprs)
        )
        # Update the totals first: until the buffer is updated, a replayed batch still finds the same pairs.
        self._count(
            filter_comparable_rows(
                pairs_df.filter(col(TIME).isNotNull()), list(self.weights)
            ),
            tag,
        )
        self.waiting.upsert(
            pairs_df.filter("n_sides = 1 OR has_waited").drop("has_waited"), tag
        )

    def _count(self, matched_df: DataFrame, tag: str) -> None:
        daily_errors_df = (
            compute_absolute_errors(matched_df, self.weights)
            .groupBy(col(TIME).cast("date").alias("obs_date"), MODEL_NAME)
            .agg(count("*").alias("n_rows"), F.sum("abs_error").alias("total_error"))
        )
        add_to_totals(self.totals, daily_errors_df, tag)
