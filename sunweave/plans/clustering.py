"""Fitting location clusters and persisting the feature tables derived from them."""

from pyspark.sql import DataFrame, Observation, SparkSession

from sunweave import storage
from sunweave.functions.centroids import Centroids
from sunweave.operators.audits import (
    observe_row_ids,
    summarise_row_ids,
    verify_rows_kept,
)
from sunweave.operators.cluster_means import (
    build_cluster_feature_table,
    build_filled_cluster_features,
    compute_filled_hourly_means,
    compute_hourly_means,
    build_hourly_means_lookup,
)
from sunweave.operators.fills import fill_clusters_by_hour
from sunweave.operators.holdout import DEFAULT_SEED
from sunweave.operators.kmeans import (
    DEFAULT_N_CLUSTERS,
    fit_centroids,
    refine_centroids,
    materialize_sites,
)
from sunweave.operators.lookup import Lookup
from sunweave.operators.sites import get_located_sites, build_site_cluster_lookup
from sunweave.schema import POSITION
from sunweave.session import run_concurrently
from sunweave.sources.csv_files import publish_csv, write_csv
from sunweave.sources.observations import ObservationSource
from sunweave.sources.stored import SnapshotTable
from sunweave.sources.versions import VersionedOutput, compute_fingerprint

_MODEL_FILE = "clusters.json"
_MEANS_FUNCTIONS = {"raw": compute_hourly_means, "filled": compute_filled_hourly_means}


def read_centroids(spark: SparkSession, path: str) -> Centroids:
    """Read centroids from a previous run's output, cluster or cluster model directory, or from a Parquet table."""
    for model_dir in (path, f"{path}/model", f"{path}/cluster/model"):
        latest_version = VersionedOutput(spark, model_dir).newest()
        if latest_version and storage.exists(
            spark, f"{latest_version.path}/{_MODEL_FILE}"
        ):
            return _read_model(spark, latest_version.path)
    return Centroids.from_table(spark.read.parquet(path))


def _read_model(spark: SparkSession, path: str) -> Centroids:
    points = storage.read_json(spark, f"{path}/{_MODEL_FILE}")
    return Centroids(
        {int(cluster_no): tuple(point) for cluster_no, point in points.items()}
    )


class ClusterStore:
    """Storage for a cluster model, the training data's hourly cluster means, and one feature table per dataset.

    Each method reuses its stored output as long as the input data and settings are unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._model = VersionedOutput(spark, f"{folder}/model")
        self._clustered: dict[tuple, DataFrame] = {}

    def fit(
        self,
        train_source: ObservationSource,
        n_clusters: int = DEFAULT_N_CLUSTERS,
        seed: int = DEFAULT_SEED,
    ) -> None:
        """Cluster the training sites by location and save the model."""

        def fit_and_write(path: str) -> None:
            self._write_model(
                path,
                fit_centroids(
                    materialize_sites(get_located_sites(train_source.rows)),
                    n_clusters,
                    seed,
                ),
            )

        self._model.ensure(
            fit_and_write, compute_fingerprint(train_source.tag, n_clusters, seed)
        )

    def adopt(self, centroids: Centroids) -> None:
        """Save pre-fitted centroids as the model."""
        self._model.ensure(
            lambda path: self._write_model(path, centroids),
            compute_fingerprint(centroids.points),
        )

    def refine(self, sites: DataFrame) -> None:
        """Refit the saved centroids to ``sites``, preserving cluster numbers and retaining the previous version."""
        self.adopt(refine_centroids(sites, self.centroids()))

    def centroids(self) -> Centroids:
        """Load the saved centroids."""
        return _read_model(self.spark, self._model.current().path)

    def means(self, kind: str = "raw") -> Lookup:
        """Load the saved hourly means as a lookup table."""
        return build_hourly_means_lookup(self._means(kind).read(), self.centroids())

    def store_means(self, train_source: ObservationSource, kind: str = "raw") -> None:
        """Save the training data's hourly cluster means, computed from either the ``raw`` or the ``filled`` rows."""
        fingerprint = compute_fingerprint(
            train_source.tag, self._model.current().tag, kind
        )
        self._means(kind).build_once(
            lambda: _MEANS_FUNCTIONS[kind](self.with_clusters(train_source)),
            fingerprint,
        )

    def build(
        self,
        dataset: str,
        source: ObservationSource,
        means_kind: str = "raw",
        keep_unclustered: bool = False,
        fill_target: bool = True,
    ) -> bool:
        """Build and save a dataset's cluster features from the saved model and means. Return False if up to date."""
        input_summary = {}
        output_observation = Observation()

        def build_features() -> DataFrame:
            clustered_df, hourly_means, _ = run_concurrently(
                self.spark,
                lambda: self.with_clusters(source),
                lambda: self.means(means_kind),
                lambda: input_summary.update(summarise_row_ids(source.rows)),
            )
            features_df = build_cluster_feature_table(
                clustered_df,
                self.centroids(),
                hourly_means,
                keep_unclustered,
                fill_target,
            )
            return observe_row_ids(features_df, output_observation)

        dependencies = (
            self._model.current().tag,
            self._means(means_kind).current().tag,
            keep_unclustered,
            fill_target,
        )
        was_built = self.table(dataset).build_once(
            build_features, compute_fingerprint(dataset, source.tag, dependencies)
        )
        if was_built:
            verify_rows_kept(
                input_summary, output_observation.get, f"clustering the {dataset} data"
            )
        return was_built

    def table(self, dataset: str) -> SnapshotTable:
        """Return a dataset's cluster feature table. Sort by ``row_id`` to restore the file order."""
        return SnapshotTable(self.spark, f"{self.folder}/{dataset}")

    def export_in_hour_order(
        self, source: ObservationSource, codec: str | None = None
    ) -> DataFrame:
        """Export cluster features computed from the source's own means as CSV, filled and sorted by cluster and hour.

        Every line repeats its hour's means as text, so a ``codec`` such as ``gzip`` greatly reduces the output size.
        """
        centroids = self.centroids()
        clustered_df = self.with_clusters(source)
        hourly_means = build_hourly_means_lookup(
            compute_hourly_means(clustered_df), centroids
        )
        filled_df = build_filled_cluster_features(
            clustered_df, centroids, hourly_means, fill_clusters_by_hour
        )
        # The fill leaves the data range-partitioned by position, so the files are ordered without another shuffle.
        return publish_csv(
            filled_df.sortWithinPartitions(POSITION),
            f"{self.folder}/hour_ordered",
            codec=codec,
        )

    def with_clusters(self, source: ObservationSource) -> DataFrame:
        """Return the source's rows with their cluster, if any. Memoized so the means and features share the lookup."""
        cache_key = (source.path, source.tag, self._model.current())
        if cache_key not in self._clustered:
            self._clustered[cache_key] = build_site_cluster_lookup(
                source.rows, self.centroids()
            ).attach_for_reuse(source.rows)
        return self._clustered[cache_key]

    def _means(self, kind: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/{kind}_means")

    def _write_model(self, path: str, centroids: Centroids) -> None:
        storage.write_json(self.spark, f"{path}/{_MODEL_FILE}", centroids.points)
        write_csv(centroids.to_table(self.spark).coalesce(1), f"{path}/centroids")
