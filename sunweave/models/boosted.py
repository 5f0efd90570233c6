"""Training and scoring with MLlib's gradient-boosted trees."""

import logging
import math
import threading
import time
from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, expr, log1p, xxhash64

from sunweave.functions.values import clip_negative
from sunweave.models.grid import N_LEVELS, VALUES, ValueGrid
from sunweave.models.histograms import MAX_LEAVES, BinnedRows
from sunweave.models.settings import BoostingConfig
from sunweave.operators.alignment import FeatureLayout, filter_labelled, add_label
from sunweave.operators.blending import prediction_column
from sunweave.schema import LABEL, ROW_ID
from sunweave.session import (
    periodic_shuffle_cleanup,
    create_small_df,
    compute_task_count,
)
from sunweave.storage import get_shared_folder

log = logging.getLogger(__name__)

_FEATURES_COL = "_features"
_OUTPUT_COL = "_output"
_DITHER_COL = "_dither"
# Every task sends one histogram per node and feature at each level of each tree, regardless of its row count.
_MIN_ROWS_PER_TASK = 75_000
_MAX_ROWS_PER_TASK = 500_000
_DEEP_TREE_LEVELS = 10
_MAX_ROWS_PER_DEEP_TASK = 2_000_000
# Up to this size, the feature vectors and the copies made by concurrent fits use less than 1 GB per core.
_SMALL_ROWS_PER_CORE = 300_000
_ROWS_PER_RUN = 512
_MOST_ROWS_FOR_MLLIB = 1_000_000
# Python task startup takes longer than aggregating a small partition of binned rows, and recurs at every tree level.
_MAX_BINNED_ROWS_PER_TASK = 3_000_000
_large_fit_lock = threading.Lock()


@dataclass(frozen=True)
class IrradianceModel:
    """A fitted tree ensemble with its settings and feature layout. Raw outputs are in multiples of ``label_unit``."""

    name: str
    settings: BoostingConfig
    layout: FeatureLayout
    label_unit: float
    trees: GBTRegressionModel

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the error reduction (0 if unused) and its 1-based rank in ``place``."""
        importances = zip(
            self.layout.features, self.trees.featureImportances.toArray().tolist()
        )
        ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))
        rows = [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
        return create_small_df(
            spark, rows, "feature string, importance double, place int"
        )

    def staged_errors(self, df: DataFrame) -> list[float]:
        """Return the mean absolute error of the unclipped output against the training label after each tree, in one scan.

        For a log-target model, the error is measured in log space.
        """
        eval_df = add_label(filter_labelled(df)).select(
            _scaled_label(self.settings, self.label_unit),
            array_to_vector(_feature_array(df, self.layout)).alias(_FEATURES_COL),
        )
        return [
            error * self.label_unit
            for error in self.trees.evaluateEachIteration(eval_df, "absolute")
        ]


def score(df: DataFrame, models: Iterable[IrradianceModel]) -> DataFrame:
    """Add a non-negative prediction column ``p_<name>`` for each model to a batch or streaming DataFrame.

    Each model uses its own feature layout; missing values and columns are imputed with its training medians.
    """
    current_layout = None
    for model in models:
        if model.layout != current_layout:
            df = df.withColumn(
                _FEATURES_COL, array_to_vector(_feature_array(df, model.layout))
            )
            current_layout = model.layout
        output = col(_OUTPUT_COL) * model.label_unit
        prediction = clip_negative(
            expm1(output) if model.settings.log_target else output
        )
        df = (
            model.trees.transform(df)
            .withColumn(prediction_column(model.name), prediction)
            .drop(_OUTPUT_COL)
        )
    return df.drop(_FEATURES_COL)


class TrainingSet:
    """Labelled feature vectors, persisted for reuse by all fits inside the ``with`` block.

    Rows are repartitioned and sorted by ``row_id``, so seeded sampling is reproducible regardless of how the input was
    stored, even when a lost partition is recomputed.

    Each MLlib fit makes its own binned copy of the data and scans it once per tree level. For a large dataset, memory
    is reserved for one such copy: fits run one at a time, and rows are quantised to one byte per value with a
    :class:`ValueGrid`, shuffled and persisted on disk. A fit with more bins than the grid has levels reads the original
    values instead. Large datasets are partitioned in runs of consecutive rows, which tend to share site and hour
    features and therefore compress well.

    Above one million rows, the same kind of model is trained on :class:`BinnedRows`, avoiding both that shuffle and
    MLlib's copies. These fits run concurrently, so each can use the cores the others leave idle at the end of a level.
    Only configurations with more bins or leaves than :class:`BinnedRows` supports fall back to MLlib.
    """

    def __init__(self, df: DataFrame, layout: FeatureLayout, max_depth: int = 0):
        """``max_depth`` is an optional hint of the deepest trees to train, whose large histograms favour fewer tasks."""
        spark = df.sparkSession
        get_shared_folder(spark)
        self.layout = layout
        df = add_label(filter_labelled(df))
        self.n_rows = df.count()
        if not self.n_rows:
            raise ValueError("there is no labelled row to train on")
        max_rows_per_task = (
            _MAX_ROWS_PER_DEEP_TASK
            if max_depth >= _DEEP_TREE_LEVELS
            else _MAX_ROWS_PER_TASK
        )
        n_tasks = _count_training_tasks(spark, self.n_rows, max_rows_per_task)
        self._is_large = (
            self.n_rows > _SMALL_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        features_df = df.select(ROW_ID, LABEL, _feature_array(df, layout).alias(VALUES))
        partition_key = (
            expr(f"{ROW_ID} div {_ROWS_PER_RUN}") if self._is_large else ROW_ID
        )
        self._exact_points = _to_feature_vectors(
            features_df.repartition(n_tasks, partition_key).sortWithinPartitions(ROW_ID)
        )
        self._kept = self._points = self._exact_points
        self._binned = None
        if self._is_large or self.n_rows > _MOST_ROWS_FOR_MLLIB:
            n_categories = {
                layout.features.index(name): len(layout.clusters)
                for name in layout.categorical
            }
            grid = ValueGrid.fit(
                features_df, self.n_rows, n_categories if layout.clusters else {}
            )
            if self.n_rows > _MOST_ROWS_FOR_MLLIB:
                n_binned_tasks = _count_training_tasks(
                    spark, self.n_rows, _MAX_BINNED_ROWS_PER_TASK
                )
                self._binned = BinnedRows(
                    features_df,
                    grid,
                    max(n_binned_tasks, spark.sparkContext.defaultParallelism),
                )
            self._kept = (
                grid.encode(features_df)
                .repartition(n_tasks, partition_key)
                .sortWithinPartitions(ROW_ID)
            )
            self._points = _to_feature_vectors(grid.decode(self._kept))

    def __enter__(self) -> "TrainingSet":
        self._kept.persist(
            StorageLevel.DISK_ONLY
            if self._is_large
            else StorageLevel.MEMORY_AND_DISK_DESER
        )
        if self._binned:
            self._binned.blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info) -> None:
        self._kept.unpersist()
        if self._binned:
            self._binned.blocks.unpersist()

    def fit(self, name: str, settings: BoostingConfig) -> IrradianceModel:
        """Train one model. Safe to call concurrently."""
        shuffle_cleanup = (
            periodic_shuffle_cleanup(self._points.sparkSession)
            if self._is_large
            else nullcontext()
        )
        with (
            _large_fit_lock if self._takes_turns(settings) else nullcontext()
        ), shuffle_cleanup:
            start_time = time.monotonic()
            label_unit = self._label_unit(settings)
            if self._grows_from_bins(settings):
                trees, _ = self._fit_binned(settings, label_unit)
            else:
                trees = self._estimator(settings).fit(
                    self._labelled_points(settings, label_unit)
                )
        log.info(
            "trained %s on %d rows in %.1f s",
            name,
            self.n_rows,
            time.monotonic() - start_time,
        )
        return IrradianceModel(name, settings, self.layout, label_unit, trees)

    def _takes_turns(self, settings: BoostingConfig) -> bool:
        """Return whether the fit must run alone to leave memory for MLlib's large data copy or deep-tree histograms."""
        return self._is_large and not (
            self._grows_from_bins(settings)
            and settings.most_leaves < 2**_DEEP_TREE_LEVELS
        )

    def _grows_from_bins(self, settings: BoostingConfig) -> bool:
        return (
            bool(self._binned)
            and not self._is_finer_than_grid(settings)
            and settings.most_leaves <= MAX_LEAVES
        )

    def _is_finer_than_grid(self, settings: BoostingConfig) -> bool:
        return max(settings.max_bins, len(self.layout.clusters)) > N_LEVELS

    def _fit_binned(
        self, settings: BoostingConfig, label_unit: float
    ) -> tuple[GBTRegressionModel, float]:
        categorical_indices = [
            self.layout.features.index(name) for name in self._categorical(settings)
        ]
        params = {
            param.name: value
            for param, value in self._estimator(settings).extractParamMap().items()
        }
        return self._binned.fit(settings, label_unit, categorical_indices, params)

    def _labelled_points(
        self, settings: BoostingConfig, label_unit: float
    ) -> DataFrame:
        """Return training data with labels divided by ``label_unit`` and, for absolute loss, dithered by up to one step.

        Absolute-loss trees see only the signs of the residuals, so well-fitted rows, such as all night-time rows, would
        oscillate by a full step indefinitely. With dithering, their mean sign shrinks as the fit converges.
        """
        label = _scaled_label(settings, label_unit) + col(_DITHER_COL) * (
            settings.rate if settings.steps_by_signs else 0
        )
        features = col(_FEATURES_COL).alias(
            _FEATURES_COL, metadata=self._describe_features(settings)
        )
        train_df = (
            self._exact_points if self._is_finer_than_grid(settings) else self._points
        )
        return train_df.select(label.alias(LABEL), features)

    def _estimator(self, settings: BoostingConfig) -> GBTRegressor:
        return GBTRegressor(
            featuresCol=_FEATURES_COL,
            labelCol=LABEL,
            predictionCol=_OUTPUT_COL,
            lossType=settings.loss,
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.step_size,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.feature_share)),
            minWeightFractionPerNode=settings.least_leaf_share,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=max(settings.max_bins, len(self.layout.clusters)),
            seed=settings.seed,
        )

    def _label_unit(self, settings: BoostingConfig) -> float:
        """Choose the label scale. Absolute-loss trees step by at most ``rate`` units, so use about half the first tree's MAE."""
        if not settings.steps_by_signs:
            return 1.0
        first_tree_settings = replace(settings, loss="squared", n_trees=1)
        if self._grows_from_bins(first_tree_settings):
            _, mae = self._fit_binned(first_tree_settings, 1.0)
        else:
            train_df = self._labelled_points(first_tree_settings, 1.0)
            predictions_df = (
                self._estimator(first_tree_settings).fit(train_df).transform(train_df)
            )
            (mae,) = predictions_df.agg(
                avg(F.abs(col(LABEL) - col(_OUTPUT_COL)))
            ).first()
        return 2.0 ** round(math.log2(max(mae / 2, 1e-6)))

    def _categorical(self, settings: BoostingConfig) -> list[str]:
        return (
            self.layout.categorical
            if settings.cluster_as_category and self.layout.clusters
            else []
        )

    def _describe_features(self, settings: BoostingConfig) -> dict:
        categorical = self._categorical(settings)
        attributes = {"numeric": [], "nominal": []}
        for idx, name in enumerate(self.layout.features):
            if name in categorical:
                attributes["nominal"].append(
                    {"idx": idx, "name": name, "num_vals": len(self.layout.clusters)}
                )
            else:
                attributes["numeric"].append({"idx": idx, "name": name})
        non_empty_attrs = {
            attr_type: attrs for attr_type, attrs in attributes.items() if attrs
        }
        return {
            "ml_attr": {
                "attrs": non_empty_attrs,
                "num_attrs": len(self.layout.features),
            }
        }


def _count_training_tasks(
    spark: SparkSession, n_rows: int, max_rows_per_task: int
) -> int:
    """Return the task count, rounded up to full waves if it exceeds the cores, as each tree level waits for its last task."""
    n_tasks = compute_task_count(
        spark, n_rows, least_rows=_MIN_ROWS_PER_TASK, most_rows=max_rows_per_task
    )
    wave_size = min(n_tasks, spark.sparkContext.defaultParallelism)
    return math.ceil(n_tasks / wave_size) * wave_size


def _to_feature_vectors(df: DataFrame) -> DataFrame:
    dither = xxhash64(ROW_ID) / float(2**63)
    return df.select(
        LABEL,
        dither.alias(_DITHER_COL),
        array_to_vector(col(VALUES)).alias(_FEATURES_COL),
    )


def _feature_array(df: DataFrame, layout: FeatureLayout) -> Column:
    return expr(
        f"array({', '.join(f'double({value})' for value in layout.feature_sql(df).values())})"
    )


def _scaled_label(settings: BoostingConfig, label_unit: float) -> Column:
    return ((log1p(LABEL) if settings.log_target else col(LABEL)) / label_unit).alias(
        LABEL
    )
