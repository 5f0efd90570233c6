"""End-to-end forecast pipeline: five steps from raw observations to submissions, linked by persisted outputs."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, lit

from sunweave import storage
from sunweave.models.boosted import IrradianceModel
from sunweave.models.store import ModelStore
from sunweave.operators.submission import COLUMN_RULES
from sunweave.plans.clustering import ClusterStore, read_centroids
from sunweave.plans.config import RunConfig
from sunweave.plans.features import FeatureCache
from sunweave.plans.inference import InferenceResult, infer
from sunweave.plans.split import SPLIT_NAMES, read_split, split_sites
from sunweave.plans.training import ValidationResult, train_models, validate
from sunweave.schema import SITE, TARGET
from sunweave.session import (
    release_shuffles,
    map_concurrently,
    create_small_df,
    tune_for_wide_rows,
)
from sunweave.sources.observations import (
    ObservationSource,
    SubmissionTemplate,
    read_submission_template,
)
from sunweave.sources.versions import VersionedOutput, compute_fingerprint

log = logging.getLogger(__name__)

STEPS = ("split", "cluster", "features", "train", "infer")
SKIPPABLE_STEPS = ("split", "cluster")

# Below this output size, freeing shuffle files is not worth the cost of a garbage collection.
_LARGE_TABLES_BYTES = 2**26


class StepFailedError(RuntimeError):
    """Raised when a pipeline step fails. Later steps are not started."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step


class ForecastRun:
    """Pipeline for one configuration. Steps depend only on persisted upstream outputs, so each can run separately.

    ``actions`` maps ``(step, dataset)`` to whether this run ``built`` or ``reused`` the table.
    """

    def __init__(self, spark: SparkSession, config: RunConfig):
        if config is None:
            raise ValueError("a run needs a configuration")
        self.spark = tune_for_wide_rows(spark)
        self.config = config
        prepared_dir = config.prepared_dir or config.output_dir
        self.split_dir = f"{prepared_dir}/split"
        self.clusters = ClusterStore(spark, f"{prepared_dir}/cluster")
        self.cache = FeatureCache(spark, config.cache_dir or f"{prepared_dir}/features")
        self.models = ModelStore(spark, f"{config.output_dir}/models")
        self.predictions_dir = f"{config.output_dir}/predictions"
        self._holds_out = config.val_ratio > 0 and not config.val_path
        has_dataset = {
            "train": True,
            "val": self._holds_out or bool(config.val_path),
            "test": bool(config.test_path),
        }
        self.datasets = [dataset for dataset in has_dataset if has_dataset[dataset]]
        self.actions: dict[tuple[str, str], str] = {}

    @classmethod
    def saved_in(cls, spark: SparkSession, output_dir: str) -> "ForecastRun":
        """Restore the latest training run in ``output_dir`` from its saved configuration."""
        settings_version = VersionedOutput(spark, f"{output_dir}/settings").current()
        settings = storage.read_json(spark, f"{settings_version.path}/settings.json")[
            "run"
        ]
        return cls(spark, RunConfig(**{**settings, "output_dir": output_dir}))

    def run(
        self, step: str = "all", skip: Collection[str] = ()
    ) -> ValidationResult | InferenceResult | None:
        """Run one step, or all in order, and return the last result. Steps in ``skip`` must already be complete."""
        if step != "all" and step not in STEPS:
            raise ValueError(
                f"step must be all or one of {', '.join(STEPS)}, not {step!r}"
            )
        runnable_steps = [
            name for name in STEPS if name != "infer" or self.config.test_path
        ]
        result = self.run_steps(runnable_steps if step == "all" else [step], skip)
        log.info(
            "saved models: %s; prediction files: %s",
            self.models.names(),
            self.prediction_files(),
        )
        return result

    def prepare(self, skip: Collection[str] = ()) -> "ForecastRun":
        """Run the split, cluster and features steps, without training."""
        self.run_steps(STEPS[:3], skip)
        return self

    def run_steps(
        self, steps: Collection[str], skip: Collection[str] = ()
    ) -> ValidationResult | InferenceResult | None:
        """Run the given steps in order, stopping at the first failure."""
        if not set(skip) <= set(SKIPPABLE_STEPS):
            raise ValueError(f"only {' and '.join(SKIPPABLE_STEPS)} can be skipped")
        result = None
        for step in steps:
            log.info("step %s%s", step, " is skipped" if step in skip else "")
            try:
                result = (
                    self._take_stored(step) if step in skip else getattr(self, step)()
                )
            except Exception as exc:
                raise StepFailedError(step, exc) from exc
        return result

    def split(self) -> None:
        """Hold out validation sites. If ``val_path`` is set or ``val_ratio`` is 0, all sites are used for training."""
        if self._holds_out:
            config = self.config
            built = split_sites(
                self._labelled,
                self.split_dir,
                config.val_ratio,
                config.seed,
                config.split_format,
            )
            self._record("split", built)

    def cluster(self) -> None:
        """Fit clusters on the training split, or load existing centroids, and add cluster features to each dataset."""
        with storage.Workspace(self.spark, "input") as workspace:
            self._cluster(
                {
                    dataset: replace(source, workspace=workspace)
                    for dataset, source in self.sources().items()
                }
            )

    def _cluster(self, sources: Mapping[str, ObservationSource]) -> None:
        # A ClusterStore caches its sources' rows, so use a local instance that does not outlive these sources.
        config = self.config
        cluster_store = ClusterStore(self.spark, self.clusters.folder)
        if config.centroids_path:
            cluster_store.adopt(read_centroids(self.spark, config.centroids_path))
        else:
            cluster_store.fit(sources["train"], config.n_clusters, config.seed)

        def build_dataset(dataset: str) -> bool:
            means_mode = config.validation_means if dataset == "val" else "raw"
            cluster_store.store_means(sources["train"], means_mode)
            return cluster_store.build(
                dataset,
                sources[dataset],
                means_mode,
                config.keep_unclustered,
                config.fill_target,
            )

        self._build_tables("cluster", build_dataset, cluster_store.folder)

    def features(self) -> None:
        """Build features for each dataset that is not already cached."""
        self._build_tables("features", self.build_features, self.cache.folder)

    def train(self) -> ValidationResult | None:
        """Train and save the model families selected by ``mode``, and evaluate them on the validation set, if any."""
        self.features()
        settings = self.config.model_settings()
        self.record_settings(settings)
        train_df = self.features_of("train")
        val_df = self.features_of("val") if "val" in self.datasets else None
        models = train_models(
            train_df, self.cache.layout(), settings, self.models, self._training_tag()
        )
        return None if val_df is None else self.validate(val_df, models)

    def validate(
        self, val_df: DataFrame, models: Sequence[IrradianceModel]
    ) -> ValidationResult:
        """Evaluate newly trained models and write their MAE, overall and by number of trees, to ``validation``."""
        result = validate(val_df, models)
        self._publish(
            "validation", {"mae": result.errors, "mae_by_trees": result.errors_by_trees}
        )
        return result

    def is_trained(self) -> bool:
        """Return whether the saved models are up to date with the cached features and the current settings."""
        return all(
            self.models.has(name, self._training_tag())
            for name in self.config.model_settings()
        )

    def infer(self) -> InferenceResult:
        """Score the cached features with every saved model, and write the per-model and blended submissions."""
        models = self.models.load_all()
        val_df = self.cache.table("val").read() if "val" in self.datasets else None
        test_df = self.cache.table("test").read()
        column_rule = COLUMN_RULES[self.config.submission_column]
        result = infer(
            models,
            val_df,
            test_df,
            self.form(),
            self.predictions_dir,
            self.config.weights,
            column_rule,
        )
        self._release_shuffles_behind(self.predictions_dir)
        return result

    def sources(self) -> dict[str, ObservationSource]:
        """Return the raw observation source for each dataset."""
        splits = (
            read_split(self.spark, self.split_dir)
            if self._holds_out
            else {"train": self._labelled}
        )
        paths = {"val": self.config.val_path, "test": self.config.test_path}
        provided = {
            dataset: ObservationSource(self.spark, path, self.config.first_rows)
            for dataset, path in paths.items()
            if path
        }
        return {**splits, **provided}

    def clustered(self, dataset: str) -> ObservationSource:
        """Return a source for a dataset's persisted cluster features."""
        table = self.clusters.table(dataset)
        table.current()
        return ObservationSource(self.spark, table.folder)

    def build_features(self, dataset: str) -> bool:
        """Build a dataset's feature snapshot if it is missing or stale. Only training rows require a target."""
        config = self.config
        source = self.clustered(dataset)
        return self.cache.build(
            dataset,
            source,
            config.latitude,
            config.longitude,
            config.fill_scope,
            labelled_only=dataset == "train",
        )

    def features_of(self, dataset: str) -> DataFrame:
        """Read a dataset's cached features, raising if any training feature is missing."""
        df = self.cache.table(dataset).read()
        self.cache.layout().check(df, dataset)
        return df

    def form(self) -> SubmissionTemplate | None:
        """Read the submission template, or return None if no sample submission is configured."""
        return (
            read_submission_template(self.spark, self.config.sample_path)
            if self.config.sample_path
            else None
        )

    def record_settings(self, model_settings: Mapping) -> None:
        """Save the run configuration and model settings alongside the results, one version per training run."""
        payload = {
            "run": asdict(self.config),
            "models": {
                name: asdict(settings) for name, settings in model_settings.items()
            },
        }
        self._publish("settings", payload)

    def prediction_files(self) -> list[str]:
        """Return the directory of the latest completed version of each submission."""
        names = storage.list_names(self.spark, self.predictions_dir)
        versions_per_output = (
            VersionedOutput(self.spark, f"{self.predictions_dir}/{name}").finished()
            for name in names
        )
        return [versions[-1].path for versions in versions_per_output if versions]

    def describe_tables(self) -> DataFrame:
        """Return the action taken, row count, site count and mean target for each table in ``actions``."""

        def describe_table(step: str, dataset: str) -> tuple:
            stores = {"cluster": self.clusters, "features": self.cache}
            df = (
                stores[step].table(dataset).read()
                if step in stores
                else self.sources()[dataset].rows
            )
            mean_target = avg(TARGET) if TARGET in df.columns else lit(None)
            stats = df.agg(count("*"), count_distinct(SITE), mean_target).first()
            return step, dataset, self.actions[step, dataset], *stats

        summaries = map_concurrently(
            self.spark, lambda table_key: describe_table(*table_key), self.actions
        ).values()
        schema = "stage string, dataset string, action string, n_rows bigint, n_sites bigint, mean_nins double"
        return create_small_df(self.spark, summaries, schema)

    @cached_property
    def _labelled(self) -> ObservationSource:
        return ObservationSource(
            self.spark, self.config.train_path, self.config.first_rows
        )

    def _build_tables(
        self, step: str, build_fn: Callable[[str], bool], output_dir: str
    ) -> None:
        """Build each dataset's table, then release shuffle files to free disk space for the next step."""
        built = map_concurrently(self.spark, build_fn, self.datasets)
        self._record(step, built)
        if any(built.values()):
            self._release_shuffles_behind(output_dir)

    def _release_shuffles_behind(self, output_dir: str) -> None:
        if storage.get_size_bytes(self.spark, output_dir) > _LARGE_TABLES_BYTES:
            release_shuffles(self.spark)

    def _publish(self, name: str, payload: Mapping) -> None:
        output = VersionedOutput(self.spark, f"{self.config.output_dir}/{name}")
        output.publish(
            lambda path: storage.write_json(self.spark, f"{path}/{name}.json", payload)
        )

    def _training_tag(self) -> str:
        return compute_fingerprint(
            self.cache.table("train").current().tag, self.config.model_settings()
        )

    def _take_stored(self, step: str) -> None:
        reused_datasets = (
            [name for name in self.sources() if name in SPLIT_NAMES]
            if step == "split"
            else self.datasets
        )
        if step == "cluster":
            for dataset in reused_datasets:
                self.clustered(dataset)
        self._record(step, dict.fromkeys(reused_datasets, False))

    def _record(self, step: str, built: Mapping[str, bool]) -> None:
        for dataset, was_built in built.items():
            if was_built or (step, dataset) not in self.actions:
                self.actions[step, dataset] = "built" if was_built else "reused"
                log.info(
                    "%s table of %s: %s", step, dataset, self.actions[step, dataset]
                )
