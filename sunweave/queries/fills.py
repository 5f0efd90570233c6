"""Queries that fill missing values in the labelled observations."""

from pyspark.sql import DataFrame, SparkSession

from sunweave.functions.clock import add_obs_hour
from sunweave.operators.audits import audit_fill_provenance
from sunweave.operators.fills import (
    fill_across_sites,
    fill_clusters_by_hour,
    fill_clusters_by_site,
    fill_within_site,
)
from sunweave.queries import sql
from sunweave.queries.tables import Tables
from sunweave.schema import MEASUREMENTS, ROW_ID, SITE, TIME, WEATHER

_MEASUREMENT_ROWS = (
    f"(SELECT row_id, obs_time, pv_id, {', '.join(MEASUREMENTS)} FROM {sql.TRAIN})"
)


def cluster_fill_site_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in every column from adjacent rows in the same cluster, in site order."""
    return fill_clusters_by_site(
        add_obs_hour(Tables(spark, data_dir).clustered_train_to_fill)
    )


FILLED_BY_SITE_SQL = f"SELECT * FROM {sql.filled_in_clusters(sql.clustered(sql.TRAIN))}"


def cluster_fill_hour_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every column across the sites of each cluster in hour order, and number the rows in that order."""
    filled_df = fill_clusters_by_hour(
        add_obs_hour(Tables(spark, data_dir).clustered_train_to_fill)
    )
    return filled_df.select(*dict.fromkeys([ROW_ID, "position", *filled_df.columns]))


FILLED_BY_HOUR_SQL = "SELECT * FROM " + sql.filled_in_clusters(
    sql.numbered_by_hour(sql.clustered(sql.TRAIN)), order="position"
)


def weather_fill_global_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill weather nulls within each site, then forward-fill across sites, as the feature stage does."""
    return fill_across_sites(
        Tables(spark, data_dir).train.select(ROW_ID, TIME, SITE, *MEASUREMENTS),
        MEASUREMENTS,
    )


FILLED_ACROSS_SITES_SQL = (
    f"SELECT * FROM {sql.filled_across_sites(_MEASUREMENT_ROWS, MEASUREMENTS)}"
)


def weather_fill_within_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill weather nulls from the same site only, so that no value leaks between sites."""
    return fill_within_site(
        Tables(spark, data_dir).train.select(ROW_ID, TIME, SITE, *MEASUREMENTS),
        MEASUREMENTS,
    )


FILLED_WITHIN_SITES_SQL = f"""
    SELECT * FROM {sql.filled_in_sites(_MEASUREMENT_ROWS, MEASUREMENTS)} WHERE pv_id IS NOT NULL
    UNION ALL SELECT * FROM {_MEASUREMENT_ROWS} WHERE pv_id IS NULL"""


def weather_fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per site and weather column by source: measured, filled from the same or another site, or unfilled."""
    return audit_fill_provenance(Tables(spark, data_dir).train, WEATHER)


FILL_PROVENANCE_SQL = f"""
    WITH cells AS (
        SELECT * FROM {_MEASUREMENT_ROWS} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(WEATHER)}))
        WHERE pv_id IS NOT NULL),
    sourced AS (
        SELECT pv_id, column_name,
               max(pv_id) FILTER (value IS NOT NULL) OVER (PARTITION BY column_name ORDER BY pv_id) AS giver,
               CASE WHEN value IS NOT NULL THEN 'measured'
                    WHEN count(value) OVER (PARTITION BY column_name, pv_id ORDER BY obs_time, row_id
                                            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) > 0 THEN 'from_later'
                    WHEN giver = pv_id THEN 'from_earlier'
                    WHEN giver IS NOT NULL THEN 'borrowed'
                    ELSE 'unfilled' END AS source
        FROM cells)
    SELECT pv_id, column_name,
           {sql.format_each("count(*) FILTER (source = '{0}') AS n_{0}", ("measured", "from_later", "from_earlier"))},
           {sql.format_each("count(*) FILTER (source = '{0}') AS n_{0}", ("borrowed", "unfilled"))},
           max(giver) FILTER (source = 'borrowed') AS donor_pv_id
    FROM sourced GROUP BY pv_id, column_name"""
