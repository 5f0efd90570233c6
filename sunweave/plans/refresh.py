"""Incremental table refresh for late-arriving and corrected readings, rewriting only the affected day partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from sunweave.operators.cluster_means import (
    CLUSTER_HOUR_KEYS,
    compute_hourly_means,
    filter_valid_cluster_hours,
)
from sunweave.operators.lookup import Lookup
from sunweave.operators.refill import SiteFill
from sunweave.operators.revisions import (
    ORIGIN,
    READING_KEY,
    as_versions,
    first_readings,
    has_reading_key,
    latest_versions,
    winning_changes,
)
from sunweave.schema import HOUR, MEASUREMENTS, MESSAGE_ID, TIME
from sunweave.session import run_concurrently
from sunweave.sources.filled import FilledTable
from sunweave.sources.stored import (
    AppendTable,
    KeyedTable,
    day_partition_sql,
    range_partition_sql,
)
from sunweave.storage import checkpoint


class ObservationHistory:
    """Maintains the latest version of each reading and the tables derived from the readings.

    Every write is atomic, so an interrupted merge or refresh leaves the tables readable and is safe to retry.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.readings = KeyedTable(
            spark, f"{base_dir}/readings", READING_KEY, day_partition_sql(TIME)
        )
        self.means = KeyedTable(
            spark,
            f"{base_dir}/cluster_means",
            CLUSTER_HOUR_KEYS,
            day_partition_sql(HOUR),
        )
        self.filled = FilledTable(
            spark, f"{base_dir}/filled", READING_KEY, SiteFill(MEASUREMENTS)
        )
        self.rejected_rows = AppendTable(spark, f"{base_dir}/quarantine/rows")
        self.rejected_messages = KeyedTable(
            spark,
            f"{base_dir}/quarantine/messages",
            [MESSAGE_ID],
            range_partition_sql(MESSAGE_ID),
        )

    def create(self, df: DataFrame) -> None:
        """Initialize the history from ``df`` if it does not exist. Rows missing a site or timestamp are quarantined."""
        run_concurrently(
            self.spark,
            lambda: self.readings.create(lambda: first_readings(df), rebalance=False),
            lambda: self.rejected_rows.append(df.filter(~has_reading_key()), "initial"),
        )

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert readings from ``feed_df``. Message order and duplicate messages do not affect the result."""

        def apply_changes() -> None:
            latest_df = checkpoint(latest_versions(as_versions(feed_df)))
            changes_df = checkpoint(
                winning_changes(self.readings.matching(latest_df), latest_df)
            )
            if not changes_df.isEmpty():
                self.readings.upsert(changes_df)

        rejected_df = feed_df.filter(~has_reading_key()).dropDuplicates([MESSAGE_ID])
        run_concurrently(
            self.spark,
            apply_changes,
            lambda: self.rejected_messages.upsert(rejected_df),
        )

    def refresh_means(self, clusters: Lookup) -> None:
        """Build the hourly cluster means or, if they exist, recompute only the hours changed since the last refresh.

        ``refreshed`` is true if any reading contributing to the mean came from the feed.
        """

        def join_clusters(readings_df: DataFrame) -> DataFrame:
            return filter_valid_cluster_hours(clusters.attach(readings_df, "inner"))

        def compute_means(readings_df: DataFrame) -> DataFrame:
            return compute_hourly_means(
                readings_df, bool_or(col(ORIGIN) != "kept").alias("refreshed")
            )

        def recompute_affected_means(changes_df: DataFrame) -> DataFrame:
            affected_keys = Lookup(
                join_clusters(changes_df).select(*CLUSTER_HOUR_KEYS).distinct(),
                CLUSTER_HOUR_KEYS,
            )
            return affected_keys.attach(
                compute_means(join_clusters(self.readings.read_near(changes_df))),
                "left_semi",
                keys_repeat=False,
            )

        self.means.follow(
            self.readings,
            lambda readings_df: compute_means(join_clusters(readings_df)),
            recompute_affected_means,
        )

    def refresh_fill(self) -> None:
        """Build the table of readings gap-filled per site or, if it exists, update only the rows affected by merges."""
        self.filled.follow(
            self.readings,
            self.filled.fill.initial,
            self.filled.repairs,
            rebalance=False,
        )
