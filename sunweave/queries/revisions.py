"""Queries that apply late-arriving and corrected readings from the feed to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from sunweave.operators.cluster_means import CLUSTER_MEASURES
from sunweave.operators.refill import FIRST_VALUES, MEASURED
from sunweave.operators.revisions import READING_KEY
from sunweave.plans.refresh import ObservationHistory
from sunweave.queries import sql
from sunweave.queries.tables import Tables
from sunweave.schema import MEASUREMENTS, MESSAGE_ID, ROW_ID, SENT_AT

_VALUE_COLUMNS = f"{', '.join(MEASUREMENTS)}, obs_type, energy, nins"
_READINGS_CTE = f"""
    WITH history AS (
        SELECT * FROM {sql.TRAIN} WHERE pv_id IS NOT NULL AND obs_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY pv_id, obs_time ORDER BY row_id) = 1),
    latest AS {sql.LATEST_MESSAGES},
    readings AS (
        SELECT pv_id, obs_time, 'kept' AS origin, row_id AS source_id, {_VALUE_COLUMNS}
        FROM history ANTI JOIN latest USING (pv_id, obs_time)
        UNION ALL SELECT pv_id, obs_time, 'updated', msg_id, {_VALUE_COLUMNS}
        FROM latest SEMI JOIN history USING (pv_id, obs_time)
        UNION ALL SELECT pv_id, obs_time, 'inserted', msg_id, {_VALUE_COLUMNS}
        FROM latest ANTI JOIN history USING (pv_id, obs_time))"""


def upsert_late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history table, upsert the feed into it and return the current row for each site and timestamp."""
    tables = Tables(spark, data_dir)
    history = ObservationHistory(spark, tables.output("history"))
    history.create(tables.train)
    history.merge(tables.feed)
    return history.readings.read().drop(SENT_AT)


CURRENT_READINGS_SQL = f"{_READINGS_CTE} SELECT * FROM readings"


def refresh_cluster_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history's hourly cluster means, then incrementally refresh only the hours affected by the feed."""
    tables = Tables(spark, data_dir)
    history = ObservationHistory(spark, tables.output("history"))
    history.create(tables.train.select(ROW_ID, *READING_KEY, *CLUSTER_MEASURES))
    history.refresh_means(tables.train_clusters)
    history.merge(
        tables.feed.select(MESSAGE_ID, SENT_AT, *READING_KEY, *CLUSTER_MEASURES)
    )
    history.refresh_means(tables.train_clusters)
    return history.means.read()


REFRESHED_MEANS_SQL = f"{_READINGS_CTE} SELECT * FROM " + sql.hour_means(
    sql.clustered("readings", located_by=sql.TRAIN),
    ", bool_or(origin != 'kept') AS refreshed",
)


def refresh_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with nulls filled within each site, then refresh only the rows whose values the feed changes."""
    tables = Tables(spark, data_dir)
    history = ObservationHistory(spark, tables.output("history"))
    history.create(tables.train.select(ROW_ID, *READING_KEY, *MEASUREMENTS))
    history.refresh_fill()
    history.merge(tables.feed.select(MESSAGE_ID, SENT_AT, *READING_KEY, *MEASUREMENTS))
    history.refresh_fill()
    return history.filled.read().drop(MEASURED, FIRST_VALUES)


REFRESHED_FILL_SQL = f"""{_READINGS_CTE}
    SELECT pv_id, obs_time, {sql.format_each("fresh.{0}", MEASUREMENTS)},
           stale.row_id IS NULL OR [{sql.format_each("fresh.{0}", MEASUREMENTS)}]
               IS DISTINCT FROM [{sql.format_each("stale.{0}", MEASUREMENTS)}] AS changed
    FROM {sql.filled_in_sites("readings", MEASUREMENTS, "obs_time")} fresh
    LEFT JOIN {sql.filled_in_sites("history", MEASUREMENTS, "obs_time")} stale USING (pv_id, obs_time)"""
