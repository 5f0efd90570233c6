"""Queries for hourly cluster means, centroid proximity ratios and the feature tables built from them."""

from pyspark.sql import DataFrame, SparkSession

from sunweave.functions.clock import add_obs_hour
from sunweave.operators.cluster_means import (
    CLUSTER_MEASURES,
    compute_baseline_errors,
    compare_means,
    compute_filled_hourly_means,
    compute_hourly_means,
    build_hourly_means_lookup,
    add_leave_site_out_means,
    estimate_site_coverage,
    measure_target_leakage,
    pivot_means,
)
from sunweave.operators.holdout import split_by_site
from sunweave.plans.clustering import ClusterStore
from sunweave.queries import sql
from sunweave.queries.packing import get_cluster_array_columns, pack_columns
from sunweave.queries.tables import Tables
from sunweave.schema import CLUSTER, COORDINATES, HOUR, ROW_ID, SITE
from sunweave.sources.observations import ObservationSource

_CLUSTERED = sql.clustered(sql.TRAIN)


def cluster_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean UV index, irradiance and humidity per cluster and hour."""
    return compute_hourly_means(Tables(spark, data_dir).clustered_train)


HOURLY_MEANS_SQL = f"SELECT * FROM {sql.hour_means(_CLUSTERED)}"


def cluster_hour_means_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the hourly cluster means to wide format, with one row per hour."""
    tables = Tables(spark, data_dir)
    return pivot_means(compute_hourly_means(tables.clustered_train), tables.centroids)


WIDE_MEANS_SQL = f"SELECT * FROM {sql.wide_means(_CLUSTERED)}"


def attach_cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labelled row to its cluster and to the means of all clusters for its hour."""
    tables = Tables(spark, data_dir)
    clustered_df = add_obs_hour(tables.train_clusters.attach(tables.train)).select(
        ROW_ID, SITE, CLUSTER, HOUR
    )
    return build_hourly_means_lookup(
        compute_hourly_means(tables.clustered_train), tables.centroids
    ).attach(clustered_df)


ATTACHED_MEANS_SQL = f"""
    SELECT row_id, pv_id, cluster_no, obs_hour, {", ".join(sql.MEAN_COLUMNS)}
    FROM {sql.clustered(sql.TRAIN, "LEFT")} LEFT JOIN {sql.wide_means(_CLUSTERED)} USING (obs_hour)"""


def centroid_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled row's proximity ratio to every production centroid."""
    tables = Tables(spark, data_dir)
    return tables.centroids.add_closeness(
        tables.train.select(ROW_ID, *COORDINATES)
    ).drop(*COORDINATES)


CENTROID_RATIOS_SQL = (
    f"SELECT row_id, {', '.join(sql.RATIO_COLUMNS)} FROM {sql.with_ratios(sql.TRAIN)}"
)


def leave_site_out_cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly cluster means for each clustered row, excluding the row's own site."""
    peer_means_df = add_leave_site_out_means(Tables(spark, data_dir).clustered_train)
    return peer_means_df.select(
        ROW_ID,
        CLUSTER,
        HOUR,
        "n_peer_sites",
        *(f"peer_{name}" for name in CLUSTER_MEASURES),
    )


LEAVE_SITE_OUT_MEANS_SQL = f"""
    WITH timed AS (SELECT * FROM {_CLUSTERED} WHERE obs_hour IS NOT NULL),
    peers AS (
        SELECT own.pv_id, own.obs_hour, count(DISTINCT peer.pv_id) AS n_peer_sites,
               {sql.format_each("avg(peer.{0}) AS peer_{0}", CLUSTER_MEASURES)}
        FROM (SELECT DISTINCT pv_id, cluster_no, obs_hour FROM timed) own
        LEFT JOIN timed peer
          ON own.cluster_no = peer.cluster_no AND own.obs_hour = peer.obs_hour AND own.pv_id != peer.pv_id
        GROUP BY ALL)
    SELECT row_id, cluster_no, obs_hour, n_peer_sites, {sql.format_each("peer_{0}", CLUSTER_MEASURES)}
    FROM timed JOIN peers USING (pv_id, obs_hour)"""


def cluster_mean_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage per cluster as the MAE of the hourly mean with and without each row's own site."""
    return measure_target_leakage(Tables(spark, data_dir).clustered_train)


TARGET_LEAKAGE_SQL = f"""
    WITH peers AS ({LEAVE_SITE_OUT_MEANS_SQL}), means AS {sql.hour_means(_CLUSTERED)}, labelled AS {sql.LABELLED}
    SELECT cluster_no, count(*) AS n_rows, avg(abs(means.nins - labelled.nins)) AS mae_with_own_site,
           avg(abs(peer_nins - labelled.nins)) AS mae_without_own_site
    FROM peers JOIN means USING (cluster_no, obs_hour) JOIN labelled USING (row_id)
    WHERE peer_nins IS NOT NULL GROUP BY cluster_no"""


def approx_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct site count for each hourly cluster mean, to identify means with low coverage."""
    return estimate_site_coverage(Tables(spark, data_dir).clustered_train)


def filled_versus_raw_cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly means of filled and raw rows, per cluster and measure."""
    tables = Tables(spark, data_dir)
    clustered_df = tables.clustered_train_to_fill
    return compare_means(
        compute_hourly_means(clustered_df),
        compute_filled_hourly_means(clustered_df),
        tables.centroids,
    )


MEAN_DIFFERENCES_SQL = f"""
    WITH raw AS {sql.hour_means(_CLUSTERED)}, filled AS {sql.hour_means(sql.filled_in_clusters(_CLUSTERED))}
""" + " UNION ALL ".join(
    f"""SELECT cluster_no, '{name}' AS metric, count(filled.{name} - raw.{name}) AS n_hours_both,
               count(filled.{name}) FILTER (raw.{name} IS NULL) AS n_hours_filled_only,
               avg(abs(filled.{name} - raw.{name})) AS mean_abs_gap, max(abs(filled.{name} - raw.{name})) AS max_abs_gap
        FROM cluster_centroids LEFT JOIN filled USING (cluster_no) LEFT JOIN raw USING (cluster_no, obs_hour)
        GROUP BY cluster_no"""
    for name in CLUSTER_MEASURES
)


def cluster_baseline_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE per validation site of a baseline that predicts from cluster means only."""
    tables = Tables(spark, data_dir)
    train_df, val_df = split_by_site(tables.train)
    return compute_baseline_errors(
        val_df,
        compute_hourly_means(tables.train_clusters.attach(train_df, "inner")),
        tables.centroids,
    )


BASELINE_ERRORS_SQL = f"""
    WITH sites AS {sql.nearest(sql.locations(sql.VAL_SPLIT))},
    means AS {sql.hour_means(sql.clustered(sql.TRAIN_SPLIT))},
    weighted AS (
        SELECT pv_id, obs_hour, m.nins,
               1 / pow(1 + sqrt(pow(s.coord1 - c.coord1, 2) + pow(s.coord2 - c.coord2, 2)), 2) AS weight
        FROM sites s, cluster_centroids c, means m
        WHERE m.cluster_no = c.cluster_no AND m.nins IS NOT NULL),
    estimates AS (
        SELECT pv_id, obs_hour, greatest(sum(nins * weight) / sum(weight), 0) AS estimate
        FROM weighted GROUP BY pv_id, obs_hour)
    SELECT pv_id, cluster_no, count(estimate - nins) AS n_scored, avg(abs(estimate - nins)) AS mae
    FROM {sql.clustered(sql.VAL_SPLIT)} LEFT JOIN estimates USING (pv_id, obs_hour)
    GROUP BY ALL"""


def train_cluster_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters on the training split and write its rows with means and proximity ratios, filled in site order."""
    tables = Tables(spark, data_dir)
    train_source = _prepare_split(tables)["train"]
    store = ClusterStore(spark, tables.output("clusters"))
    store.fit(train_source)
    return _build_cluster_features(store, train_source, "train", train_source, "raw")


def hour_ordered_cluster_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters on the training split and export its features as CSV, filled and sorted by cluster and hour."""
    tables = Tables(spark, data_dir)
    train_source = _prepare_split(tables)["train"]
    store = ClusterStore(spark, tables.output("clusters"))
    store.fit(train_source)
    exported_df = pack_columns(
        store.export_in_hour_order(train_source, "gzip"),
        get_cluster_array_columns(store.centroids()),
    )
    return exported_df.select(
        *dict.fromkeys([ROW_ID, "position", *exported_df.columns])
    )


def validation_cluster_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write validation features using the production centroids and the hourly means of the *filled* training split."""
    tables = Tables(spark, data_dir)
    splits = _prepare_split(tables)
    store = ClusterStore(spark, tables.output("clusters"))
    store.adopt(tables.centroids)
    return _build_cluster_features(
        store, splits["train"], "val", splits["val"], "filled"
    )


def unlabelled_cluster_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write test features using the production centroids and the hourly means of the raw training split."""
    tables = Tables(spark, data_dir)
    train_source = _prepare_split(tables)["train"]
    store = ClusterStore(spark, tables.output("clusters"))
    store.adopt(tables.centroids)
    return _build_cluster_features(
        store, train_source, "test", tables.source("pv_test"), "raw"
    )


_CLUSTERED_TRAIN_SPLIT = sql.clustered(sql.TRAIN_SPLIT)
_PACKED_SELECT = f"SELECT * EXCLUDE ({', '.join([*sql.MEAN_COLUMNS, *sql.RATIO_COLUMNS])}), {sql.CLUSTER_ARRAYS} FROM "

# These two queries assume that the centroids stored in the data directory match those the jobs fit.
TRAINING_CLUSTER_FEATURES_SQL = _PACKED_SELECT + sql.cluster_features(
    _CLUSTERED_TRAIN_SPLIT, _CLUSTERED_TRAIN_SPLIT
)
HOUR_ORDERED_CLUSTER_FEATURES_SQL = _PACKED_SELECT + sql.cluster_features(
    sql.numbered_by_hour(_CLUSTERED_TRAIN_SPLIT),
    _CLUSTERED_TRAIN_SPLIT,
    order="position",
)

VALIDATION_CLUSTER_FEATURES_SQL = _PACKED_SELECT + sql.cluster_features(
    sql.clustered(sql.VAL_SPLIT), sql.filled_in_clusters(_CLUSTERED_TRAIN_SPLIT)
)
UNLABELLED_CLUSTER_FEATURES_SQL = _PACKED_SELECT + sql.cluster_features(
    sql.clustered(sql.TEST), _CLUSTERED_TRAIN_SPLIT, sql.TEST_FILLABLE_COLUMNS
)


def _prepare_split(tables: Tables) -> dict[str, ObservationSource]:
    run = tables.forecast_in_service("split", test_path=None)
    run.split()
    return run.sources()


def _build_cluster_features(
    store: ClusterStore,
    train_source: ObservationSource,
    dataset: str,
    source: ObservationSource,
    means_variant: str,
) -> DataFrame:
    store.store_means(train_source, means_variant)
    store.build(dataset, source, means_variant)
    return pack_columns(
        store.table(dataset).read(), get_cluster_array_columns(store.centroids())
    )
