"""Model persistence, with one subdirectory per model name."""

from dataclasses import asdict

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from sunweave import storage
from sunweave.models.boosted import IrradianceModel
from sunweave.models.settings import BoostingConfig
from sunweave.operators.alignment import FeatureLayout
from sunweave.operators.blending import sort_models
from sunweave.session import map_concurrently, run_concurrently
from sunweave.sources.csv_files import read_csv, write_csv
from sunweave.sources.versions import MissingOutputError, VersionedOutput

_METADATA_FILE = "model.json"


class ModelStore:
    """Saves and loads models with their settings, feature layout and feature importances."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def save(self, model: IrradianceModel, tag: str | None = None) -> None:
        """Publish ``model`` as the current version under its name; ``tag`` optionally identifies its training inputs."""
        metadata = {
            "settings": asdict(model.settings),
            "layout": asdict(model.layout),
            "unit": model.label_unit,
        }

        def write_artifacts(path: str) -> None:
            run_concurrently(
                self.spark,
                lambda: model.trees.save(f"{path}/trees"),
                lambda: write_csv(
                    model.importances(self.spark).coalesce(1), f"{path}/importances"
                ),
                lambda: storage.write_json(
                    self.spark, f"{path}/{_METADATA_FILE}", metadata
                ),
            )

        self._versions(model.name).publish(write_artifacts, tag)

    def has(self, name: str, tag: str) -> bool:
        """Return whether the current version of the named model was saved with ``tag``."""
        return self._versions(name).is_current(tag)

    def names(self) -> list[str]:
        """List the names of all published models, sorted by family. Other entries, such as clusters, are skipped."""
        return sort_models(
            name
            for name in storage.list_names(self.spark, self.folder)
            if self._is_model(name)
        )

    def load(self, name: str) -> IrradianceModel:
        """Load the current version of the named model."""
        path = self._versions(name).current().path
        metadata = storage.read_json(self.spark, f"{path}/{_METADATA_FILE}")
        settings = BoostingConfig(**metadata["settings"])
        layout = FeatureLayout(**metadata["layout"])
        return IrradianceModel(
            name,
            settings,
            layout,
            metadata["unit"],
            GBTRegressionModel.load(f"{path}/trees"),
        )

    def load_all(self) -> list[IrradianceModel]:
        """Load every saved model, raising ``MissingOutputError`` if there are none."""
        names = self.names()
        if not names:
            raise MissingOutputError(f"no trained model in {self.folder}")
        return list(map_concurrently(self.spark, self.load, names).values())

    def importances(self, name: str) -> DataFrame:
        """Read the feature importances saved with the model."""
        return read_csv(
            self.spark, f"{self._versions(name).current().path}/importances"
        )

    def _versions(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.folder}/{name}")

    def _is_model(self, name: str) -> bool:
        published_versions = self._versions(name).finished()
        return bool(published_versions) and storage.exists(
            self.spark, f"{published_versions[-1].path}/{_METADATA_FILE}"
        )
