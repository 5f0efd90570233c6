"""Queries that resolve site locations and group sites into clusters."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from sunweave.operators.audits import find_moved_sites
from sunweave.operators.kmeans import (
    describe_clusters,
    fit_centroids,
    materialize_sites,
)
from sunweave.operators.sites import (
    assign_clusters,
    get_site_locations,
    get_located_sites,
)
from sunweave.plans.clustering import ClusterStore
from sunweave.queries import sql
from sunweave.queries.tables import Tables
from sunweave.schema import CLUSTER, COORDINATES, SITE
from sunweave.session import map_concurrently


def site_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete coordinate pair, in file order, for each labelled site."""
    return get_located_sites(Tables(spark, data_dir).train)


SITE_LOCATIONS_SQL = f"SELECT * FROM {sql.locations(sql.TRAIN)}"


def assign_sites_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test site to the nearest production centroid; sites without a location are kept with nulls."""
    tables = Tables(spark, data_dir)
    return assign_clusters(
        get_site_locations(tables.test).select(SITE, *COORDINATES), tables.centroids
    )


NEAREST_CENTROIDS_SQL = f"""
    SELECT * FROM (SELECT DISTINCT pv_id FROM pv_test WHERE pv_id IS NOT NULL)
    LEFT JOIN {sql.nearest(sql.locations(sql.TEST))} USING (pv_id)"""


def moved_site_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labelled sites whose coordinates changed and count their rows that fall in a different cluster."""
    tables = Tables(spark, data_dir)
    return find_moved_sites(tables.train, tables.centroids)


MOVED_SITES_SQL = f"""
    WITH homes AS {sql.nearest(sql.locations(sql.TRAIN))}, observed AS {sql.TRAIN},
    placed AS (
        SELECT r.pv_id, h.cluster_no, c.cluster_no AS nearest_no,
               sqrt(pow(r.coord1 - h.coord1, 2) + pow(r.coord2 - h.coord2, 2)) AS from_home
        FROM observed r, homes h, cluster_centroids c WHERE r.pv_id = h.pv_id AND r.coord1 + r.coord2 IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY row_id ORDER BY pow(r.coord1 - c.coord1, 2) + pow(r.coord2 - c.coord2, 2), c.cluster_no) = 1)
    SELECT pv_id, cluster_no, count(*) AS n_located, count(*) FILTER (from_home > 0) AS n_elsewhere,
           count(*) FILTER (nearest_no != cluster_no) AS n_other_cluster, max(from_home) AS max_distance
    FROM placed GROUP BY pv_id, cluster_no HAVING n_elsewhere > 0"""


def fit_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save ten location clusters, then return each located site with its centroid from the reloaded model."""
    tables = Tables(spark, data_dir)
    train_source = tables.source("pv_train")
    store = ClusterStore(spark, tables.output("clusters"))
    store.fit(train_source)
    centroids = store.centroids()
    centroids_df = centroids.to_table(spark).toDF(CLUSTER, "centroid1", "centroid2")
    sites_df = assign_clusters(get_located_sites(train_source.rows), centroids)
    return sites_df.join(broadcast(centroids_df), CLUSTER).select(
        SITE, *COORDINATES, *centroids_df.columns
    )


def refine_stored_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the production centroids to the current sites, preserving cluster numbers so features stay consistent."""
    tables = Tables(spark, data_dir)
    sites_df = materialize_sites(get_located_sites(tables.train))
    store = ClusterStore(spark, tables.output("clusters"))
    store.adopt(tables.centroids)
    store.refine(sites_df)
    before_df = describe_clusters(sites_df, tables.centroids).select(
        CLUSTER, col("n_sites").alias("n_sites_before")
    )
    after_df = describe_clusters(sites_df, store.centroids())
    return after_df.join(before_df, CLUSTER).select(
        CLUSTER, *COORDINATES, "n_sites_before", "n_sites"
    )


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, k_values: tuple[int, ...] = (5, 10, 15, 20)
) -> DataFrame:
    """Fit k-means for each of ``k_values`` and summarize the clusters, to help choose k by cluster compactness."""
    sites_df = materialize_sites(get_located_sites(Tables(spark, data_dir).train))

    def fit_and_describe(k: int) -> DataFrame:
        return (
            describe_clusters(sites_df, fit_centroids(sites_df, k))
            .filter("n_sites > 0")
            .select(lit(k).alias("k"), "*")
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, fit_and_describe, k_values).values(),
    )
