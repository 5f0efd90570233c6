"""Site locations and their cluster assignments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, sqrt

from sunweave.functions.centroids import Centroids
from sunweave.operators.lookup import Lookup
from sunweave.schema import CLUSTER, COORDINATES, ROW_ID, SITE, require_columns


def distinct_sites(df: DataFrame) -> DataFrame:
    """Return the distinct non-null site ids. Comparison is case- and whitespace-sensitive."""
    return df.select(SITE).filter(col(SITE).isNotNull()).distinct()


def filter_by_sites(df: DataFrame, sites: DataFrame, keep: bool = True) -> DataFrame:
    """Return the rows whose site is in ``sites`` or, with ``keep=False``, all other rows."""
    return Lookup(distinct_sites(sites), [SITE]).attach(
        df, "left_semi" if keep else "left_anti"
    )


def first_location_aggs(order_col: str) -> list[Column]:
    """Build aggregates for the first complete coordinate pair by ``order_col``, plus its ``first_<order_col>`` value."""
    order_if_complete = (
        f"if(coord1 IS NOT NULL AND coord2 IS NOT NULL, {order_col}, null)"
    )
    return [
        expr(f"min({order_if_complete}) AS first_{order_col}"),
        *(
            expr(f"min_by({name}, {order_if_complete}) AS {name}")
            for name in COORDINATES
        ),
    ]


def get_site_locations(df: DataFrame, order_col: str = ROW_ID) -> DataFrame:
    """Return each site's first complete coordinate pair, or nulls if it has none. Later location changes are ignored."""
    require_columns(df, (SITE, *COORDINATES), "locating sites")
    return (
        df.filter(col(SITE).isNotNull())
        .groupBy(SITE)
        .agg(*first_location_aggs(order_col))
    )


def get_located_sites(df: DataFrame) -> DataFrame:
    """Return the sites from :func:`get_site_locations` that have non-null coordinates."""
    return get_site_locations(df).dropna(subset=list(COORDINATES))


def assign_clusters(sites: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's ``cluster_no`` and the ``distance`` to it. Both are null for sites with no location."""
    nearest = col("_nearest")
    return (
        sites.withColumn("_nearest", centroids.nearest())
        .withColumns(
            {CLUSTER: nearest[CLUSTER], "distance": sqrt(nearest["squared_distance"])}
        )
        .drop("_nearest")
    )


def build_site_cluster_lookup(df: DataFrame, centroids: Centroids) -> Lookup:
    """Build a site-to-cluster lookup for the sites in ``df`` that have a location."""
    return Lookup(
        assign_clusters(get_located_sites(df), centroids).select(SITE, CLUSTER), [SITE]
    )


def with_clusters(
    df: DataFrame, centroids: Centroids, keep_unclustered: bool = False
) -> DataFrame:
    """Add each row's ``cluster_no``. Sites with no location are dropped, or get a null if ``keep_unclustered`` is set."""
    return build_site_cluster_lookup(df, centroids).attach_for_reuse(
        df, "left" if keep_unclustered else "inner"
    )
