"""Cache of engineered features shared by all trainers and by inference."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from sunweave import storage
from sunweave.functions.solar import FLEET_LATITUDE, FLEET_LONGITUDE
from sunweave.operators.alignment import FeatureLayout, filter_labelled
from sunweave.operators.engineering import engineer_features
from sunweave.schema import HOUR
from sunweave.sources.observations import ObservationSource
from sunweave.sources.stored import SnapshotTable
from sunweave.sources.versions import VersionedOutput, compute_fingerprint


class FeatureCache:
    """Stores one snapshot of engineered features per dataset, with one column per feature.

    A snapshot is rebuilt only if it is missing or incomplete, or if its input data or settings have changed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def build(
        self,
        dataset: str,
        source: ObservationSource,
        latitude: float = FLEET_LATITUDE,
        longitude: float = FLEET_LONGITUDE,
        fill_scope: str = "fleet",
        labelled_only: bool = False,
    ) -> bool:
        """Build the feature snapshot of ``dataset`` from ``source``. Return False if it was already up to date."""

        def build_features() -> DataFrame:
            features_df = engineer_features(
                source.rows.drop(HOUR), latitude, longitude, fill_scope
            )
            return filter_labelled(features_df) if labelled_only else features_df

        fingerprint = compute_fingerprint(
            source.tag, latitude, longitude, fill_scope, labelled_only
        )
        return self.table(dataset).build_once(build_features, fingerprint)

    def table(self, dataset: str) -> SnapshotTable:
        """Return a dataset's snapshot table. Sort by ``row_id`` to restore the file order."""
        return SnapshotTable(self.spark, f"{self.folder}/{dataset}")

    def layout(self) -> FeatureLayout:
        """Return the feature list, medians and cluster codes of the ``train`` snapshot, computed once per version."""
        train_table = self.table("train")
        layout_output = VersionedOutput(self.spark, f"{self.folder}/layout")

        def write_layout(path: str) -> None:
            storage.write_json(
                self.spark,
                f"{path}/layout.json",
                asdict(FeatureLayout.fit(train_table.read())),
            )

        layout_output.ensure(write_layout, train_table.current().tag)
        return FeatureLayout(
            **storage.read_json(
                self.spark, f"{layout_output.current().path}/layout.json"
            )
        )
