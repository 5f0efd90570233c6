"""Streaming enrichment with features or predictions. Each row is enriched independently of other streamed rows."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunweave.functions.centroids import Centroids
from sunweave.functions.values import as_column
from sunweave.models.boosted import IrradianceModel, score
from sunweave.operators.blending import prediction_column
from sunweave.operators.cluster_means import add_cluster_features
from sunweave.operators.engineering import add_row_features
from sunweave.operators.lookup import Lookup
from sunweave.schema import (
    COORDINATES,
    MESSAGE_ID,
    PREDICTION,
    ROW_ID,
    SITE,
    TARGET,
    TIME,
)
from sunweave.sources.stored import AppendTable
from sunweave.streaming.feed import without_redeliveries
from sunweave.streaming.runner import start


class EnrichedTable(ABC):
    """An append-only table of streamed rows transformed by :meth:`enrich`, using the same operators as batch jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = AppendTable(spark, f"{folder}/rows")

    @abstractmethod
    def enrich(self, df: DataFrame) -> DataFrame:
        """Return the enriched rows to append for one micro-batch."""

    def follow(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start appending enriched rows, deduplicating on ``msg_id`` if the stream has that column."""
        stream_df = (
            without_redeliveries(stream_df)
            if MESSAGE_ID in stream_df.columns
            else stream_df
        )
        return [
            start(
                stream_df,
                f"{self.folder}/progress",
                self._append,
                "append",
                trigger_interval,
            )
        ]

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self.table.read()

    def _append(self, batch_df: DataFrame, tag: str) -> None:
        self.table.append(self.enrich(batch_df), tag)


class StreamingRowFeatures(EnrichedTable):
    """Stores each message's ID, timestamp and site with its calendar, solar and weather features."""

    def enrich(self, df: DataFrame) -> DataFrame:
        features_df = add_row_features(df)
        return features_df.select(
            MESSAGE_ID, TIME, SITE, *features_df.columns[len(df.columns) :]
        )


class StreamingClusterFeatures(EnrichedTable):
    """Stores each observation's ID, site and hour with its proximity to each cluster and their stored hourly means."""

    def __init__(
        self, spark: SparkSession, folder: str, centroids: Centroids, means: Lookup
    ):
        super().__init__(spark, folder)
        self.centroids = centroids
        self.means = means

    def enrich(self, df: DataFrame) -> DataFrame:
        locations_df = df.select(ROW_ID, SITE, TIME, *COORDINATES)
        return add_cluster_features(locations_df, self.centroids, self.means).drop(
            TIME, *COORDINATES
        )


class StreamingScores(EnrichedTable):
    """Stores each message's ID, timestamp, site and target with a ``prediction`` based only on row-level features."""

    def __init__(self, spark: SparkSession, folder: str, model: IrradianceModel):
        super().__init__(spark, folder)
        self.model = model

    def enrich(self, df: DataFrame) -> DataFrame:
        prediction = as_column(prediction_column(self.model.name)).alias(PREDICTION)
        return score(add_row_features(df), [self.model]).select(
            MESSAGE_ID, TIME, SITE, TARGET, prediction
        )
