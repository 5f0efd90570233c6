"""Access to the standard tables in a data directory and to the output paths of queries over them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sunweave.functions.centroids import Centroids
from sunweave.functions.values import nan_to_null
from sunweave.operators.evaluation import filter_comparable_rows, join_targets
from sunweave.operators.lookup import Lookup
from sunweave.operators.sites import build_site_cluster_lookup
from sunweave.plans.config import RunConfig
from sunweave.plans.forecast import ForecastRun
from sunweave.session import tune_for_wide_rows
from sunweave.sources.observations import (
    ObservationSource,
    SubmissionTemplate,
    read_feed,
    read_submission_template,
)
from sunweave.sources.versions import compute_fingerprint
from sunweave.storage import new_scratch_path, get_shared_folder


class Tables:
    """A data directory with one Parquet file or directory per table, named ``<table>.parquet``; see the README for the list."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = tune_for_wide_rows(spark)
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table, replacing NaN with null."""
        return nan_to_null(self.spark.read.parquet(self.path(table)))

    def source(self, table: str) -> ObservationSource:
        """Return an observation table as a job input source."""
        return ObservationSource(self.spark, self.path(table))

    @cached_property
    def train(self) -> DataFrame:
        """The labelled observations."""
        return self.source("pv_train").rows

    @cached_property
    def test(self) -> DataFrame:
        """The observations to predict."""
        return self.source("pv_test").rows

    @cached_property
    def feed(self) -> DataFrame:
        """The live feed messages, as a batch DataFrame."""
        return read_feed(self.spark, self.path("pv_feed"))

    @cached_property
    def form(self) -> SubmissionTemplate:
        """The sample submission."""
        return read_submission_template(self.spark, self.path("submission_sample"))

    @cached_property
    def centroids(self) -> Centroids:
        """The production cluster centroids."""
        return Centroids.from_table(
            self.spark.read.parquet(self.path("cluster_centroids"))
        )

    @cached_property
    def train_clusters(self) -> Lookup:
        """The site-to-cluster lookup for training sites with coordinates, based on the production centroids."""
        return build_site_cluster_lookup(self.train, self.centroids)

    @cached_property
    def clustered_train(self) -> DataFrame:
        """The labelled observations of sites with coordinates, joined to their cluster."""
        return self.train_clusters.attach(self.train, "inner")

    @cached_property
    def clustered_train_to_fill(self) -> DataFrame:
        """A variant of :attr:`clustered_train` for null filling, which scans its input several times."""
        return self.train_clusters.attach_for_reuse(self.train, "inner")

    @cached_property
    def validation_outputs(self) -> DataFrame:
        """The stored validation predictions for rows that have a target and a prediction from all three models."""
        return filter_comparable_rows(
            join_targets(self.read("val_predictions"), self.train)
        )

    @property
    def workspace(self) -> str:
        """The directory where this Spark application stores intermediate data derived from these tables."""
        return f"{get_shared_folder(self.spark)}/workspace-{compute_fingerprint(self.data_dir)}"

    def output(self, label: str) -> str:
        """Return a new scratch path for one job's output."""
        return new_scratch_path(self.spark, label)

    def forecast(self, label: str, **settings) -> ForecastRun:
        """Create a forecast run over these tables that starts from scratch and fits its own clusters."""
        paths = {
            "train_path": self.path("pv_train"),
            "test_path": self.path("pv_test"),
            "sample_path": self.path("submission_sample"),
            "output_dir": self.output(label),
        }
        return ForecastRun(self.spark, RunConfig(**{**paths, **settings}))

    def forecast_in_service(self, label: str, **settings) -> ForecastRun:
        """Create a forecast run that uses the production centroids; all such runs share the workspace's prepared tables."""
        shared_settings = {
            "centroids_path": self.path("cluster_centroids"),
            "prepared_dir": self.workspace,
        }
        return self.forecast(
            label, **{**shared_settings, "split_format": "view", **settings}
        )
