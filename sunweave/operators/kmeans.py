"""K-means clustering of sites by location.

Every function takes one row per site with ``coord1`` and ``coord2``. The sites stay distributed; each iteration
collects only one row per cluster to the driver.
"""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, expr, lit, sqrt

from sunweave.functions.centroids import MAX_CLUSTERS, Centroids
from sunweave.operators.holdout import DEFAULT_SEED
from sunweave.schema import CLUSTER, COORDINATES, SITE
from sunweave.session import compute_task_count
from sunweave.storage import checkpoint

log = logging.getLogger(__name__)

DEFAULT_N_CLUSTERS = 10
MAX_ITERATIONS = 300

# Floating-point sums vary slightly with task completion order; rounding to about 0.1 mm masks the difference.
_CENTROID_DECIMALS = 9


def materialize_sites(sites: DataFrame) -> DataFrame:
    """Checkpoint the sites, partitioned and sorted by site id, so that seeded sampling is reproducible."""
    sites = checkpoint(sites.select(SITE, *COORDINATES))
    n_tasks = compute_task_count(
        sites.sparkSession, sites.count(), least_rows=100_000, most_rows=100_000
    )
    return checkpoint(sites.repartition(n_tasks, SITE).sortWithinPartitions(SITE))


def fit_centroids(
    sites: DataFrame, n_clusters: int = DEFAULT_N_CLUSTERS, seed: int = DEFAULT_SEED
) -> Centroids:
    """Fit k-means to the output of :func:`materialize_sites`, numbering the centroids from south to north.

    No cluster is empty as long as there are enough distinct locations. Otherwise the last centroid is repeated to
    pad the result with empty clusters, so the feature columns are the same for every fleet.
    """
    if not 0 < n_clusters <= MAX_CLUSTERS:
        raise ValueError(
            f"the number of clusters must lie between 1 and {MAX_CLUSTERS}, not {n_clusters}"
        )
    if sites.isEmpty():
        raise ValueError("no site has both coordinates, so there is nothing to cluster")
    if n_clusters == 1:
        return refine_centroids(sites, Centroids({0: (0.0, 0.0)}))

    points = sites.select(array_to_vector(array(*COORDINATES)).alias("features"))
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-6, initSteps=5
    ).fit(points)
    centres = [
        tuple(centre)
        for centre, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    for _ in range(MAX_ITERATIONS):
        outlier = (
            _find_farthest_point(sites, _build_centroids(centres))
            if len(centres) < n_clusters
            else None
        )
        if outlier is None:
            break
        refined = refine_centroids(sites, _build_centroids([*centres, outlier]))
        centres = (
            describe_clusters(sites, refined)
            .filter("n_sites > 0")
            .select(*COORDINATES)
            .collect()
        )
    centres = sorted(centres)
    return _build_centroids(centres + centres[-1:] * (n_clusters - len(centres)))


def refine_centroids(
    sites: DataFrame, initial_centroids: Centroids, max_iterations: int = MAX_ITERATIONS
) -> Centroids:
    """Run Lloyd's algorithm until the cluster assignments converge. Cluster numbers are preserved."""
    previous, current = None, initial_centroids
    for _ in range(max_iterations):
        previous_cluster = (
            lit(None) if previous is None else previous.nearest()[CLUSTER]
        )
        means = (
            sites.select(
                *COORDINATES,
                current.nearest()[CLUSTER].alias(CLUSTER),
                previous_cluster.alias("before"),
            )
            .groupBy(CLUSTER)
            .agg(
                *(avg(name).alias(name) for name in COORDINATES),
                expr(f"every(before <=> {CLUSTER}) AS stable"),
            )
            .collect()
        )
        if all(cluster.stable for cluster in means):
            return current
        updated_points = {
            cluster[CLUSTER]: (cluster.coord1, cluster.coord2) for cluster in means
        }
        previous = current
        current = Centroids({**current.points, **updated_points})
    log.warning("sites still change clusters after %d iterations", max_iterations)
    return current


def describe_clusters(sites: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each centroid with its site count (``n_sites``) and within-cluster sum of squares (``sum_sq``)."""
    cluster_stats = (
        sites.select(centroids.nearest().alias("nearest"))
        .groupBy(col("nearest")[CLUSTER].alias(CLUSTER))
        .agg(
            count("*").alias("n_sites"),
            F.sum("nearest.squared_distance").alias("sum_sq"),
        )
    )
    return (
        centroids.to_table(sites.sparkSession)
        .join(cluster_stats, CLUSTER, "left")
        .fillna(0, ["n_sites", "sum_sq"])
    )


def _build_centroids(centres) -> Centroids:
    return Centroids(
        dict(
            enumerate(
                (
                    round(float(x), _CENTROID_DECIMALS),
                    round(float(y), _CENTROID_DECIMALS),
                )
                for x, y in centres
            )
        )
    )


def _find_farthest_point(
    sites: DataFrame, centroids: Centroids
) -> tuple[float, float] | None:
    """Return the location farthest from its nearest centroid, or None if every site coincides with a centroid."""
    distance = sqrt(centroids.nearest()["squared_distance"])
    candidates = sites.select(*COORDINATES, distance.alias("gap")).filter(
        col("gap") > 10.0**-_CENTROID_DECIMALS
    )
    farthest = candidates.orderBy(desc("gap"), *COORDINATES).first()
    return farthest and (farthest.coord1, farthest.coord2)
