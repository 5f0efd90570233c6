"""Hourly means per location cluster, which provide nearby measurements even when a site's own are missing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, expr, lit, zeroifnull

from sunweave.functions.centroids import Centroids, cluster_column
from sunweave.functions.clock import add_obs_hour
from sunweave.functions.values import clip_negative
from sunweave.operators.fills import fill_clusters_by_site
from sunweave.operators.gaps import Derivation
from sunweave.operators.lookup import Lookup
from sunweave.operators.sites import assign_clusters, get_located_sites
from sunweave.schema import (
    CLUSTER,
    COORDINATES,
    HOUR,
    MEASURED_TARGET,
    ROW_ID,
    SITE,
    TARGET,
    TIME,
)

ClusterFill = Callable[[DataFrame, Derivation], DataFrame]

CLUSTER_MEASURES = ("uv_idx", TARGET, "humidity")
CLUSTER_HOUR_KEYS = (HOUR, CLUSTER)

_SUM_COUNT_EXPRS = {
    f"{agg}_{m}": f"nvl({agg}({m}), 0) AS {agg}_{m}"
    for m in CLUSTER_MEASURES
    for agg in ("sum", "count")
}


def filter_valid_cluster_hours(clustered: DataFrame) -> DataFrame:
    """Keep rows with a non-null cluster and hour, adding ``obs_hour`` if the column is missing."""
    return (clustered if HOUR in clustered.columns else add_obs_hour(clustered)).dropna(
        subset=list(CLUSTER_HOUR_KEYS)
    )


def compute_hourly_means(clustered: DataFrame, *extras: Column) -> DataFrame:
    """Compute ``n_rows``, each measure's mean (ignoring nulls) and any extra aggregates per hour and cluster."""
    mean_exprs = (avg(name).alias(name) for name in CLUSTER_MEASURES)
    return (
        filter_valid_cluster_hours(clustered)
        .groupBy(*CLUSTER_HOUR_KEYS)
        .agg(count("*").alias("n_rows"), *mean_exprs, *extras)
    )


def compute_filled_hourly_means(clustered: DataFrame) -> DataFrame:
    """Apply :func:`compute_hourly_means` after the cluster fill, which also imputes the hour for null timestamps."""
    projected_df = add_obs_hour(clustered).select(
        ROW_ID, SITE, *CLUSTER_HOUR_KEYS, *CLUSTER_MEASURES
    )
    return compute_hourly_means(fill_clusters_by_site(projected_df))


def compute_hourly_totals(
    clustered: DataFrame, by: Sequence[str] = CLUSTER_HOUR_KEYS
) -> DataFrame:
    """Compute the sums and counts for :func:`compute_hourly_means`. Unlike means, they can be updated incrementally."""
    return (
        filter_valid_cluster_hours(clustered)
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), *map(expr, _SUM_COUNT_EXPRS.values()))
    )


def means_from_totals(totals_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`compute_hourly_totals` to that of :func:`compute_hourly_means`."""
    mean_exprs = (
        f"try_divide(sum_{name}, count_{name}) AS {name}" for name in CLUSTER_MEASURES
    )
    return totals_df.selectExpr(*CLUSTER_HOUR_KEYS, "n_rows", *mean_exprs)


def pivot_means(
    means_df: DataFrame,
    centroids: Centroids,
    measures: Sequence[str] = CLUSTER_MEASURES,
) -> DataFrame:
    """Pivot to one row per hour with ``cluster_<n>_<measure>`` columns for every cluster, including empty ones."""
    pivot_exprs = (
        expr(
            f"max(if({CLUSTER} = {cluster_id}, {measure}, null)) AS {cluster_column(cluster_id, measure)}"
        )
        for cluster_id in centroids.numbers
        for measure in measures
    )
    return means_df.groupBy(HOUR).agg(*pivot_exprs)


def build_hourly_means_lookup(
    means_df: DataFrame,
    centroids: Centroids,
    measures: Sequence[str] = CLUSTER_MEASURES,
) -> Lookup:
    """Wrap the output of :func:`pivot_means` in a lookup with ``obs_hour`` as the join key."""
    return Lookup(pivot_means(means_df, centroids, measures), [HOUR])


def add_cluster_features(
    df: DataFrame, centroids: Centroids, means_lookup: Lookup
) -> DataFrame:
    """Add ``obs_hour``, every cluster's means for that hour, and the row's closeness to every centroid."""
    return centroids.add_closeness(means_lookup.attach(add_obs_hour(df)))


def build_filled_cluster_features(
    clustered: DataFrame,
    centroids: Centroids,
    means_lookup: Lookup,
    fill_fn: ClusterFill = fill_clusters_by_site,
) -> DataFrame:
    """Build the :func:`add_cluster_features` columns for rows with a cluster, filling all columns per cluster."""
    # Closeness is null exactly when either coordinate is null, so filling the coordinates as a pair also fills it.
    paired_coords = {
        f"_paired_{name}": expr(f"if(coord1 IS NULL OR coord2 IS NULL, null, {name})")
        for name in COORDINATES
    }
    if means_lookup.is_broadcast:
        filled_df = fill_fn(
            add_obs_hour(clustered),
            lambda df: means_lookup.attach(df.withColumns(paired_coords)),
        )
    else:
        # A shuffle join would break the fill's block partitioning, so join before filling.
        filled_df = fill_fn(
            means_lookup.attach_for_reuse(add_obs_hour(clustered)),
            lambda df: df.withColumns(paired_coords),
        )
    return centroids.add_closeness(filled_df, list(paired_coords)).drop(*paired_coords)


def build_cluster_feature_table(
    clustered: DataFrame,
    centroids: Centroids,
    means_lookup: Lookup,
    keep_unclustered: bool = False,
    fill_target: bool = True,
) -> DataFrame:
    """Build the feature table for model training with :func:`build_filled_cluster_features`.

    Rows without a cluster are dropped or, with ``keep_unclustered``, kept unfilled. The target is also filled unless
    ``fill_target`` is false; ``nins_measured`` always holds the original sensor reading.
    """
    if TARGET in clustered.columns:
        clustered = clustered.withColumn(MEASURED_TARGET, col(TARGET))
    fill_fn = partial(
        fill_clusters_by_site,
        spare=[MEASURED_TARGET] if fill_target else [MEASURED_TARGET, TARGET],
    )
    filled_df = build_filled_cluster_features(
        clustered, centroids, means_lookup, fill_fn
    )
    if not keep_unclustered:
        return filled_df
    return filled_df.unionByName(
        add_cluster_features(
            clustered.filter(col(CLUSTER).isNull()), centroids, means_lookup
        )
    )


def add_leave_site_out_means(clustered: DataFrame) -> DataFrame:
    """Add the means of the *other* sites in the row's cluster and hour, to prevent target leakage.

    The means come from window sums over the preceding and following sites. This avoids a self-join, as well as the
    floating-point precision loss of subtracting a site's own, possibly very large, readings from the cluster total.
    """
    valid_df = filter_valid_cluster_hours(clustered)
    return Lookup(
        _aggregate_site_hours(valid_df).drop(f"cluster_{TARGET}"), [SITE, HOUR]
    ).attach(valid_df)


def measure_target_leakage(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's MAE when predicting the target by its hourly mean, with and without the row's own site.

    Training rows get the first mean, while unseen sites effectively get the second. A large difference between the
    errors means a model will rely too heavily on this feature. Only rows with a target and labelled peers are scored.
    """
    valid_df = filter_valid_cluster_hours(clustered)
    means_lookup = Lookup(
        _aggregate_site_hours(valid_df).select(
            SITE, HOUR, f"cluster_{TARGET}", f"peer_{TARGET}"
        ),
        [SITE, HOUR],
    )
    return (
        means_lookup.attach(valid_df)
        .dropna(subset=[TARGET, f"peer_{TARGET}"])
        .groupBy(CLUSTER)
        .agg(
            count("*").alias("n_rows"),
            expr(f"avg(abs(cluster_{TARGET} - {TARGET})) AS mae_with_own_site"),
            expr(f"avg(abs(peer_{TARGET} - {TARGET})) AS mae_without_own_site"),
        )
    )


def _aggregate_site_hours(df: DataFrame) -> DataFrame:
    """Compute the leave-site-out means and the cluster-wide target mean per site and hour."""
    cluster_hour_window = Window.partitionBy(*CLUSTER_HOUR_KEYS)
    peer_windows = [
        cluster_hour_window.orderBy(direction(SITE)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for direction in (asc, desc)
    ]

    def sum_over_peers(column: Column | str) -> Column:
        preceding_sum, following_sum = (
            zeroifnull(F.sum(column).over(window)) for window in peer_windows
        )
        return preceding_sum + following_sum

    totals_df = compute_hourly_totals(df, by=(SITE, *CLUSTER_HOUR_KEYS)).withColumns(
        {
            "n_peer_sites": sum_over_peers(lit(1)),
            **{f"peer_{name}": sum_over_peers(name) for name in _SUM_COUNT_EXPRS},
        }
    )
    return totals_df.selectExpr(
        SITE,
        HOUR,
        "n_peer_sites",
        *(
            f"try_divide(peer_sum_{m}, peer_count_{m}) AS peer_{m}"
            for m in CLUSTER_MEASURES
        ),
        f"try_divide(peer_sum_{TARGET} + sum_{TARGET}, peer_count_{TARGET} + count_{TARGET}) AS cluster_{TARGET}",
    )


def estimate_site_coverage(clustered: DataFrame) -> DataFrame:
    """Estimate the number of distinct reporting sites, and of those reporting the target, per hour and cluster.

    Theta sketches are exact up to 4096 sites, within about 2 percent beyond, and unaffected by order or duplicates.
    """

    def approx_distinct(site_hash_sql: str):
        return expr(f"theta_sketch_estimate(theta_sketch_agg({site_hash_sql}, 12))")

    return (
        filter_valid_cluster_hours(clustered)
        .groupBy(*CLUSTER_HOUR_KEYS)
        .agg(
            count("*").alias("n_rows"),
            approx_distinct(f"xxhash64({SITE})").alias("n_sites"),
            approx_distinct(f"if({TARGET} IS NULL, null, xxhash64({SITE}))").alias(
                "n_labelled_sites"
            ),
        )
    )


def compare_means(
    raw_df: DataFrame, filled_df: DataFrame, centroids: Centroids
) -> DataFrame:
    """Compare filled and raw hourly means per cluster and measure, reporting hour counts and absolute differences."""
    stack_args = ", ".join(
        f"'{name}', raw.{name}, filled.{name}" for name in CLUSTER_MEASURES
    )
    all_clusters_df = centroids.to_table(raw_df.sparkSession).select(CLUSTER)
    abs_diff = F.abs(col("filled_mean") - col("raw_mean"))
    return (
        filled_df.unionByName(all_clusters_df, allowMissingColumns=True)
        .alias("filled")
        .join(raw_df.alias("raw"), list(CLUSTER_HOUR_KEYS), "left")
        .selectExpr(
            CLUSTER,
            f"stack({len(CLUSTER_MEASURES)}, {stack_args}) AS (metric, raw_mean, filled_mean)",
        )
        .groupBy(CLUSTER, "metric")
        .agg(
            count(abs_diff).alias("n_hours_both"),
            (count("filled_mean") - count(abs_diff)).alias("n_hours_filled_only"),
            avg(abs_diff).alias("mean_abs_gap"),
            F.max(abs_diff).alias("max_abs_gap"),
        )
    )


def compute_baseline_errors(
    df: DataFrame, means_df: DataFrame, centroids: Centroids
) -> DataFrame:
    """Compute the MAE of a model-free baseline for each site with coordinates.

    The baseline is the average of the clusters' hourly means, weighted by the site's closeness to each cluster.
    """
    sites_df = assign_clusters(get_located_sites(df), centroids).select(
        SITE, CLUSTER, *COORDINATES
    )
    clustered_df = Lookup(sites_df, [SITE]).attach(
        df.select(ROW_ID, SITE, TIME, TARGET), "inner"
    )
    features_df = add_cluster_features(
        clustered_df,
        centroids,
        build_hourly_means_lookup(means_df, centroids, [TARGET]),
    )
    terms = [
        (cluster_column(cluster_id, TARGET), cluster_column(cluster_id, "ratio"))
        for cluster_id in centroids.numbers
    ]
    weighted_sum = " + ".join(f"nvl({mean} * {ratio}, 0)" for mean, ratio in terms)
    total_weight = " + ".join(f"nvl2({mean}, {ratio}, 0)" for mean, ratio in terms)
    abs_error = F.abs(clip_negative("estimate") - col(TARGET))
    return (
        features_df.withColumn(
            "estimate", expr(f"try_divide({weighted_sum}, {total_weight})")
        )
        .groupBy(SITE, CLUSTER)
        .agg(count(abs_error).alias("n_scored"), avg(abs_error).alias("mae"))
    )
