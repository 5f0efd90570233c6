"""Tests for model accuracy on held-out sites, deterministic training and save/load round trips."""

import json
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, expr, floor, rand

from sunweave.models import histograms
from sunweave.models.boosted import TrainingSet, score
from sunweave.models.settings import SIZE_PRESETS, get_boosting_config
from sunweave.models.store import ModelStore
from sunweave.operators.alignment import FeatureLayout
from sunweave.operators.blending import FAMILIES
from sunweave.plans.clustering import ClusterStore
from sunweave.plans.training import train_models
from sunweave.queries import models, sql
from sunweave.queries.tables import Tables
from sunweave.sources.observations import read_observations
from sunweave.sources.versions import MissingOutputError
from tests.accuracy import (
    assert_accurate,
    assert_complete_submission,
    assert_rows_match_relation,
)
from tests.builders import get_physical_plan
from tests.compare import assert_same_rows, run_sql

LOCATED_VAL_SQL = sql.clustered(sql.VAL_SPLIT)


@pytest.fixture(scope="module")
def made_up_rows(spark):
    """Synthetic rows whose irradiance tracks ``uv_idx`` and is higher in clusters 1 and 3."""
    return spark.range(3000).selectExpr(
        "id AS row_id",
        "id % 4 AS cluster_no",
        "id / 3D AS uv_idx",
        "1D AS constant",
        "id / 3D + 500 * (id % 2) + 20 * sin(id) AS nins",
    )


@pytest.fixture(scope="module")
def training_set(made_up_rows):
    with TrainingSet(made_up_rows, FeatureLayout.fit(made_up_rows)) as dataset:
        yield dataset


def assert_blended(pdf: pd.DataFrame) -> None:
    """Assert that the prediction is the weighted sum and that no single model family has a lower validation MAE."""
    assert np.allclose(
        sum(pdf[f"w_{name}"] * pdf[f"p_{name}"] for name in FAMILIES),
        pdf.prediction,
        equal_nan=True,
    )
    maes = [
        (pdf[name] - pdf.nins).abs().mean()
        for name in ("prediction", *(f"p_{name}" for name in FAMILIES))
    ]
    assert maes[0] <= min(maes) + 1e-6


def test_saved_model_predictions_ignore_column_order(
    spark, data_dir, made_up_rows, training_set, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    ClusterStore(spark, str(tmp_path)).adopt(Tables(spark, data_dir).centroids)
    with pytest.raises(MissingOutputError, match="no trained model"):
        store.load_all()
    model = training_set.fit(
        "absolute", get_boosting_config("absolute", n_trees=2, log_target=True)
    )
    store.save(model)
    reordered_df = made_up_rows.select(*reversed(made_up_rows.columns)).drop("constant")
    columns = ["row_id", "p_absolute"]
    assert_same_rows(
        score(reordered_df, store.load_all()).select(columns),
        score(made_up_rows, [model]).select(columns),
    )
    assert store.importances("absolute").where("importance = 0").collect() == [
        ("constant", 0.0, 3)
    ]


def test_fit_is_independent_of_partitioning_and_row_order(made_up_rows, training_set):
    config = get_boosting_config("squared", n_trees=2)
    with TrainingSet(
        made_up_rows.repartition(3).sortWithinPartitions("nins"), training_set.layout
    ) as shuffled_set:
        model = shuffled_set.fit("squared", config)
    assert_same_rows(
        score(made_up_rows, [model]),
        score(made_up_rows, [training_set.fit("squared", config)]),
    )


def test_full_size_leafwise_trees_respect_max_leaves(training_set):
    (tree,) = training_set.fit(
        "leafwise", get_boosting_config("leafwise", "full", n_trees=1, max_bins=256)
    ).trees.trees
    assert 50 < (tree.numNodes + 1) // 2 <= SIZE_PRESETS["full"]["leafwise"].max_leaves


def test_cluster_is_split_as_categorical_feature(training_set):
    stump = training_set.fit(
        "absolute", get_boosting_config("absolute", n_trees=1, max_depth=1)
    )
    assert "in {0.0,2.0}" in stump.trees.toDebugString


def test_absolute_loss_boosting_substantially_reduces_error(made_up_rows, training_set):
    errors = training_set.fit(
        "absolute", get_boosting_config("absolute", max_depth=2)
    ).staged_errors(made_up_rows)
    assert errors[-1] < 0.75 * errors[0]


@pytest.mark.parametrize(
    "family",
    [
        pytest.param(
            name,
            marks=pytest.mark.job(query=getattr(models, f"train_{name}_model_job")),
        )
        for name in FAMILIES
    ],
)
def test_each_family_is_accurate_on_held_out_sites(data_dir, family, result):
    pdf = result.toPandas()
    assert_rows_match_relation(pdf, LOCATED_VAL_SQL, data_dir)
    assert_accurate(pdf, data_dir)


def test_default_models_improve_steadily_and_report_validation_curves(
    spark, data_dir, default_models, tmp_path
):
    run = (
        Tables(spark, data_dir)
        .forecast_in_service("default", output_dir=str(tmp_path), test_path=None)
        .prepare()
    )
    trained_models = train_models(
        run.features_of("train"), run.cache.layout(), default_models, run.models
    )
    curves = run.validate(run.features_of("val"), trained_models).errors_by_trees
    (report_path,) = tmp_path.glob("validation/*/validation.json")
    assert json.loads(report_path.read_text())["mae_by_trees"] == curves
    for model in trained_models:
        train_mae = np.array(model.staged_errors(run.features_of("train")))
        val_mae = np.array(curves[model.name])
        assert len(val_mae) == model.settings.n_trees >= 20
        assert (val_mae[1:] < 1.05 * val_mae[:-1]).all() and train_mae[
            -1
        ] < 0.95 * train_mae[0]
        if model.settings.max_leaves:
            assert (
                max((tree.numNodes + 1) // 2 for tree in model.trees.trees)
                <= model.settings.max_leaves
            )


@pytest.mark.job(query=models.leak_free_model_job)
def test_leak_free_model_excludes_own_site_from_training_means(data_dir, result):
    pdf = result.toPandas()
    train = pdf[pdf.dataset == "train"]
    val = pdf[pdf.dataset == "val"]
    assert_rows_match_relation(train, sql.clustered(sql.TRAIN_SPLIT), data_dir)
    assert_rows_match_relation(val, LOCATED_VAL_SQL, data_dir)
    assert (val.mean_nins_standard == val.mean_nins_leak_free).all()
    for split in (train, val):
        for column in ("p_standard", "p_leak_free"):
            assert_accurate(split.assign(prediction=split[column]), data_dir)

    peer_means_sql = f"""(
        SELECT own.row_id, own.pv_id, own.obs_time, avg(peer.nins) AS mean FROM side own LEFT JOIN side peer
        ON own.cluster_no = peer.cluster_no AND own.obs_hour = peer.obs_hour AND own.pv_id != peer.pv_id
        GROUP BY ALL)"""
    filled_sql = sql.filled_in_sites(peer_means_sql, ["mean"])
    expected_sql = f"WITH side AS {sql.clustered(sql.TRAIN_SPLIT)} SELECT row_id, mean FROM {filled_sql}"
    expected = (
        run_sql(expected_sql, data_dir).to_pandas().dropna().merge(train, on="row_id")
    )
    assert len(expected) > len(train) / 2 and np.allclose(
        expected["mean"], expected.mean_nins_leak_free
    )


@pytest.mark.job(query=models.train_ensemble_job)
def test_ensemble_training_and_inference_with_fixed_and_searched_weights(
    spark, data_dir, monkeypatch, result
):
    ensemble_pdf = result.toPandas().set_index("row_id")
    assert_accurate(ensemble_pdf, data_dir)
    assert_blended(ensemble_pdf)

    monkeypatch.setattr(
        TrainingSet, "fit", lambda *args: pytest.fail("inference must not train")
    )
    fixed_pdf = models.infer_fixed_weights_job(spark, data_dir).toPandas()
    searched_pdf = models.infer_searched_weights_job(spark, data_dir).toPandas()
    assert_blended(searched_pdf)
    expected = (
        0.10 * fixed_pdf.p_leafwise
        + 0.88 * fixed_pdf.p_squared
        + 0.02 * fixed_pdf.p_absolute
    )
    assert np.allclose(fixed_pdf.prediction, expected, equal_nan=True)
    for pdf in (fixed_pdf, searched_pdf):
        val = pdf[pdf.dataset == "val"]
        assert_rows_match_relation(val, LOCATED_VAL_SQL, data_dir)
        assert (val.p_squared.to_numpy() == ensemble_pdf.p_squared[val.row_id]).all()
        assert_complete_submission(pdf, data_dir)


@pytest.mark.job(query=models.train_log_target_ensemble_job)
def test_log_target_ensemble_scores_every_test_row(data_dir, result):
    pdf = result.toPandas()
    assert_rows_match_relation(
        pdf[pdf.dataset == "val"],
        f"{sql.LABELLED} JOIN {sql.holdout_sites(4)} USING (pv_id)",
        data_dir,
    )
    assert_rows_match_relation(
        pdf[pdf.dataset == "test"],
        "(SELECT *, NULL::DOUBLE AS nins FROM pv_test)",
        data_dir,
    )
    assert_accurate(pdf, data_dir)
    assert_blended(pdf)


@pytest.mark.job(query=models.feature_importance_ranking)
def test_importances_rank_every_feature(result):
    ranking = result.toPandas().sort_values("place")
    assert (
        list(ranking.place) == list(range(1, 86))
        and ranking.importance.is_monotonic_decreasing
    )
    assert ranking.importance.sum() == pytest.approx(1)
    assert "cluster_code" in set(ranking.feature) and not {
        "row_id",
        "energy",
        "nins_measured",
    } & set(ranking.feature)


@pytest.mark.job(query=models.boosting_validation_curve)
def test_validation_curve_beats_baseline_at_each_tree_count(result):
    curve = result.toPandas()
    assert list(curve.n_trees) == list(range(2, 21, 2)) and curve.mae.nunique() > 1
    assert (curve.mae <= curve.baseline_mae / 2).all()


@pytest.mark.job(query=models.tune_model_settings)
def test_tuning_flags_best_hyperparameters(result):
    trials = result.toPandas()
    assert trials[["n_trees", "max_depth"]].to_numpy().tolist() == [
        [15, 9],
        [25, 11],
        [30, 11],
    ]
    assert list(trials.is_best) == list(trials.mae == trials.mae.min())
    assert (trials.mae <= trials.baseline_mae / 2).all()


def test_large_fits_run_sequentially_and_persist_input_to_disk(
    spark, made_up_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sunweave.models.boosted._SMALL_ROWS_PER_CORE", 1, raising=False
    )
    df = made_up_rows.where("row_id > 0")
    fit_calls = []
    original_fit = GBTRegressor.fit
    layout = FeatureLayout.fit(df)

    def timed_fit(estimator, points_df):
        start_time = time.monotonic()
        model = original_fit(estimator, points_df)
        fit_calls.append((start_time, time.monotonic(), get_physical_plan(points_df)))
        return model

    monkeypatch.setattr(GBTRegressor, "fit", timed_fit)
    configs = {
        name: get_boosting_config(name, n_trees=2) for name in ("squared", "leafwise")
    }
    trained_models = train_models(df, layout, configs, ModelStore(spark, str(tmp_path)))
    (_, first_end, plan), (second_start, *_) = sorted(fit_calls)
    assert first_end <= second_start and "StorageLevel(disk, 1 replicas)" in plan
    with TrainingSet(
        df.repartition(3).sortWithinPartitions("nins"), layout
    ) as shuffled_set:
        assert_same_rows(
            score(df, [shuffled_set.fit("squared", configs["squared"])]),
            score(df, trained_models[:1]),
        )


@pytest.mark.parametrize("rows_per_core", [600_000, 2_200_000])
def test_training_partitions_have_bounded_size_and_divide_evenly_across_cores(
    spark, rows_per_core
):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(rows_per_core * n_cores).selectExpr(
        "id AS row_id", "1D AS uv_idx", "1D AS nins"
    )
    plan = get_physical_plan(TrainingSet(df, FeatureLayout(["uv_idx"], {}))._points)
    n_partitions = int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])
    assert (
        n_partitions % n_cores == 0
        and rows_per_core * n_cores / n_partitions <= 500_000
    )


def test_large_training_set_uses_one_byte_per_value_with_similar_accuracy(
    spark, monkeypatch
):
    noise_columns = {f"noise_{n}": rand(n) for n in range(38)}
    df = (
        spark.range(4000)
        .selectExpr("id AS row_id", "id % 4 AS cluster_no", "id / 4D AS uv_idx")
        .withColumns(noise_columns)
    )
    df = df.withColumn("nins", expr("uv_idx + 500 * (cluster_no % 2)"))
    layout = FeatureLayout(["cluster_code", "uv_idx", *noise_columns], {}, range(4), 0)
    config = get_boosting_config("absolute", n_trees=1, max_depth=4)

    def get_rdd_disk_sizes() -> dict[int, int]:
        return {
            info.id(): info.diskSize()
            for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    (expected_error,) = TrainingSet(df, layout).fit("small", config).staged_errors(df)
    monkeypatch.setattr("sunweave.models.boosted._SMALL_ROWS_PER_CORE", 1)
    sizes_before = get_rdd_disk_sizes()
    with TrainingSet(df, layout) as large_set:
        assert large_set.fit("large", config).staged_errors(df) == pytest.approx(
            [expected_error], rel=0.02
        )
        assert (
            0
            < sum(
                size
                for rdd_id, size in get_rdd_disk_sizes().items()
                if rdd_id not in sizes_before
            )
            < 4000 * (40 + 30)
        )
        for max_bins, n_distinct in ((256, 256), (257, 4000)):
            points = large_set._labelled_points(
                get_boosting_config("squared", max_bins=max_bins), 1.0
            ).collect()
            assert (
                len(points) == 4000
                and len({vector[1] for _, vector in points}) == n_distinct
            )


def test_large_fit_cleans_up_unreferenced_shuffles(
    spark, made_up_rows, training_set, monkeypatch
):
    monkeypatch.setattr("sunweave.models.boosted._SMALL_ROWS_PER_CORE", 1)
    large_set = TrainingSet(made_up_rows, training_set.layout)
    shuffled_df = spark.range(9).repartition(2).select(rand(0))
    shuffled_df.collect()
    rdd = shuffled_df._jdf.rdd()
    while rdd.getClass().getSimpleName() != "ShuffledRowRDD":
        rdd = rdd.dependencies().head().rdd()
    shuffle_id = rdd.dependency().shuffleId()
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    # Objects that survive a full GC can only be freed by another full GC.
    spark._jvm.System.gc()
    assert tracker.containsShuffle(shuffle_id)
    del shuffled_df, rdd
    large_set.fit("squared", get_boosting_config("squared", n_trees=1, max_depth=1))
    deadline = time.monotonic() + 60
    while tracker.containsShuffle(shuffle_id) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not tracker.containsShuffle(shuffle_id)


def test_shared_fitted_run_writes_compressed_split(spark, data_dir):
    run = models.get_fitted_run(Tables(spark, data_dir))
    run.split()
    files = read_observations(spark, f"{run.split_dir}/train").inputFiles()
    assert {path.rpartition(".")[2] for path in files} == {"gz"}


@pytest.fixture
def from_bins(monkeypatch):
    """Force histogram-based training by treating every new training set as too large for MLlib to copy."""
    monkeypatch.setattr(
        "sunweave.models.boosted._MOST_ROWS_FOR_MLLIB", 0, raising=False
    )


@pytest.mark.parametrize("family, log_target", [("squared", True), ("absolute", False)])
def test_histogram_training_bypasses_mllib_fit_with_similar_accuracy(
    spark,
    made_up_rows,
    training_set,
    from_bins,
    monkeypatch,
    tmp_path,
    family,
    log_target,
):
    config = get_boosting_config(family, n_trees=3, max_depth=3, log_target=log_target)
    expected = training_set.fit(family, config)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *args: pytest.fail("MLlib must not copy the rows")
    )
    store = ModelStore(spark, str(tmp_path))
    (model,) = train_models(made_up_rows, training_set.layout, {family: config}, store)
    assert model.label_unit == expected.label_unit
    assert model.staged_errors(made_up_rows) == pytest.approx(
        expected.staged_errors(made_up_rows), rel=0.15
    )
    assert_same_rows(
        score(made_up_rows, store.load_all()), score(made_up_rows, [model])
    )
    assert store.importances(family).where("importance = 0").collect() == [
        ("constant", 0.0, 3)
    ]


def test_histogram_trees_match_mllib_when_binning_is_lossless(
    made_up_rows, training_set, monkeypatch
):
    df = made_up_rows.withColumn("uv_idx", floor(col("uv_idx") / 50).cast("double"))
    config = get_boosting_config(
        "leafwise", n_trees=3, max_depth=3, row_share=1.0, feature_share=1.0
    )
    expected = TrainingSet(df, training_set.layout).fit("leafwise", config)
    monkeypatch.setattr("sunweave.models.boosted._MOST_ROWS_FOR_MLLIB", 0)
    model = TrainingSet(df, training_set.layout).fit("leafwise", config)
    assert model.staged_errors(df) == pytest.approx(expected.staged_errors(df))
    assert np.allclose(
        model.trees.featureImportances.toArray(),
        expected.trees.featureImportances.toArray(),
    )
    assert_same_rows(score(df, [model]), score(df, [expected]))


def test_histogram_trees_respect_max_leaves_regardless_of_partitioning_and_aggregation(
    made_up_rows, training_set, from_bins, monkeypatch
):
    config = get_boosting_config("leafwise", "full", n_trees=2, max_leaves=8)
    with TrainingSet(
        made_up_rows.coalesce(1), training_set.layout
    ) as single_partition_set:
        expected = single_partition_set.fit("leafwise", config)
    monkeypatch.setattr("sunweave.models.histograms._UNSHUFFLED_SUMS_BYTES", 1)
    monkeypatch.setattr("sunweave.models.histograms._TREES_PER_CHECKPOINT", 1)
    with TrainingSet(
        made_up_rows.repartition(3).sortWithinPartitions("nins"), training_set.layout
    ) as shuffled_set:
        model = shuffled_set.fit("leafwise", config)
    assert all(3 < (tree.numNodes + 1) // 2 <= 8 for tree in model.trees.trees)
    assert model.trees.toDebugString == expected.trees.toDebugString


def test_step_cleans_up_shuffles_after_building_large_tables(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr("sunweave.plans.forecast._LARGE_TABLES_BYTES", 0, raising=False)
    jvm_sc = spark.sparkContext._jsc.sc()
    shuffle_ids = []

    def record_shuffle_and_run_gc(*args):
        shuffle_ids.append(jvm_sc.newShuffleId() - 1)
        # Objects that survive a full GC can only be freed by another full GC.
        spark._jvm.System.gc()

    monkeypatch.setattr(
        "sunweave.plans.clustering.verify_rows_kept", record_shuffle_and_run_gc
    )
    Tables(spark, data_dir).forecast("released", val_ratio=0, test_path=None).cluster()
    (shuffle_id,), tracker, deadline = (
        shuffle_ids,
        jvm_sc.env().mapOutputTracker(),
        time.monotonic() + 30,
    )
    while tracker.containsShuffle(shuffle_id) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not tracker.containsShuffle(shuffle_id)


def test_each_tree_level_cleans_up_histogram_shuffle_immediately(
    spark, made_up_rows, training_set, from_bins, monkeypatch
):
    jvm_sc = spark.sparkContext._jsc.sc()
    original_sums = histograms._TreeGrower.sums
    shuffle_retained = []

    def spy_on_sums(*args):
        level_sums = original_sums(*args)
        shuffle_retained.append(
            jvm_sc.env().mapOutputTracker().containsShuffle(jvm_sc.newShuffleId() - 1)
        )
        return level_sums

    monkeypatch.setattr(histograms, "_UNSHUFFLED_SUMS_BYTES", 1)
    monkeypatch.setattr(histograms._TreeGrower, "sums", spy_on_sums)
    with TrainingSet(made_up_rows.coalesce(2), training_set.layout) as binned_set:
        binned_set.fit(
            "squared", get_boosting_config("squared", n_trees=1, max_depth=3)
        )
    assert shuffle_retained == [False] * 3


@pytest.mark.parametrize("shape", [(1, 1, 2), (4, 16, 32), (5, 3, 33), (3, 1, 128)])
def test_pairwise_histograms_match_per_feature_histograms(shape):
    (n_features, n_leaves, n_bins), rng = shape, np.random.default_rng(0)
    bins = rng.integers(n_bins, size=(n_features, 900), dtype=np.uint8)
    row_indices = np.arange(0, 900, 3)
    leaves = rng.integers(n_leaves, size=300)
    values = 1 + 1j * rng.integers(-99, 99, size=300)
    expected = np.zeros(shape, complex)
    for row_index, leaf, value in zip(row_indices, leaves, values):
        expected[range(n_features), leaf, bins[:, row_index]] += 2 * value
    blocks = [
        histograms._HistogramTerms(bins, row_indices, leaves * n_bins, values)
    ] * 2
    assert np.array_equal(
        histograms._build_histograms_pairwise(blocks, *shape), expected
    )
    assert np.array_equal(histograms._build_histograms(blocks, *shape), expected)
