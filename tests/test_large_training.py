"""Test large-scale training on synthetic data: features are cached once for all fits and aggregated efficiently."""

import threading

import numpy as np
import pytest
from pyspark.sql.functions import col, rand

from sunweave.models import histograms
from sunweave.models.boosted import TrainingSet
from sunweave.models.bundles import bundle_features, unbundle_features
from sunweave.models.settings import get_boosting_config
from sunweave.operators.alignment import FeatureLayout
from sunweave.operators.blending import FAMILIES
from sunweave.session import map_concurrently

FEATURE_LAYOUT = FeatureLayout([f"noise_{n}" for n in range(60)], {})


@pytest.fixture
def noisy_rows(spark, monkeypatch):
    """Return incompressible random data, with the MLlib row limit set to zero to force the histogram trainer."""
    monkeypatch.setattr("sunweave.models.boosted._MOST_ROWS_FOR_MLLIB", 0)
    df = spark.range(4000, numPartitions=2).toDF("row_id")
    noise_cols = {name: rand(100 * n) for n, name in enumerate(FEATURE_LAYOUT.features)}
    return df.withColumns(noise_cols).withColumn("nins", 100 * col("noise_0"))


def test_fit_does_not_cache_extra_copy_of_features(spark, noisy_rows, monkeypatch):
    def get_cached_rdd_sizes() -> dict[int, int]:
        return {
            info.id(): info.memSize() + info.diskSize()
            for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    original_sums = histograms._TreeGrower.sums
    initial_rdds = get_cached_rdd_sizes()
    cache_sizes = []

    def sums_spy(*args):
        result = original_sums(*args)
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_rdd_sizes().items()
                if rdd_id not in initial_rdds
            )
        )
        return result

    monkeypatch.setattr(histograms._TreeGrower, "sums", sums_spy)
    with TrainingSet(noisy_rows, FEATURE_LAYOUT) as training_set:
        training_set.fit(
            "squared", get_boosting_config("squared", n_trees=3, max_depth=1)
        )
    assert 4000 * 60 < max(cache_sizes) < 4000 * (60 + 40)


def test_fit_fails_when_residuals_are_misaligned(noisy_rows, monkeypatch):
    def corrupt_digests(blocks, *args):
        return blocks.map(lambda block: (block.digest + 1, block.residuals))

    monkeypatch.setattr(histograms, "_after_tree", corrupt_digests)
    with pytest.raises(Exception, match="came back in another order"):
        TrainingSet(noisy_rows, FEATURE_LAYOUT).fit(
            "squared", get_boosting_config("squared", n_trees=2, max_depth=1)
        )


def test_concurrent_training_matches_standalone_training(
    spark, noisy_rows, monkeypatch
):
    monkeypatch.setattr("sunweave.models.boosted._SMALL_ROWS_PER_CORE", 1)
    barrier = threading.Barrier(len(FAMILIES))
    original_label_unit = TrainingSet._label_unit

    def label_unit_with_barrier(*args):
        barrier.wait(timeout=30)
        return original_label_unit(*args)

    with TrainingSet(noisy_rows, FEATURE_LAYOUT) as training_set:

        def fit_and_dump_trees(family: str) -> str:
            config = get_boosting_config(
                family, n_trees=2, max_depth=2, log_target=True
            )
            return training_set.fit(family, config).trees.toDebugString

        standalone_trees = fit_and_dump_trees("squared")
        monkeypatch.setattr(TrainingSet, "_label_unit", label_unit_with_barrier)
        assert (
            map_concurrently(spark, fit_and_dump_trees, FAMILIES)["squared"]
            == standalone_trees
        )


@pytest.mark.parametrize("n_leaves, most_terms", [(1, 50), (4, 200), (300, 1000)])
def test_hourly_features_are_aggregated_once_per_hour_and_leaf(n_leaves, most_terms):
    rng = np.random.default_rng(0)
    hourly_features = rng.integers(256, size=(30, 50), dtype=np.uint8)[
        :, rng.integers(50, size=3000)
    ]
    noise = rng.integers(256, size=(4, 3000), dtype=np.uint8)
    feature_bins = np.concatenate([noise[:3], hourly_features, noise[3:]])
    bundles = bundle_features(feature_bins)
    assert [bundle.features for bundle in bundles] == [
        list(range(3, 33)),
        [0, 1, 2, 33],
    ]
    assert np.array_equal(unbundle_features(bundles), feature_bins) and np.array_equal(
        unbundle_features(bundles, [33, 4]), feature_bins[[33, 4]]
    )

    row_indices = np.arange(0, 3000, 3)
    leaves = rng.integers(n_leaves, size=1000)
    values = 1 + 1j * rng.integers(-99, 99, size=1000)
    expected = np.zeros((34, n_leaves, 256), complex)
    for row_index, leaf, value in zip(row_indices, leaves, values):
        expected[range(34), leaf, feature_bins[:, row_index]] += value
    terms = [
        histograms._build_histogram_terms(
            bundle, row_indices, leaves, values, n_leaves, 256
        )
        for bundle in bundles
    ]
    assert len(terms[0].values) <= most_terms
    for bundle, bundle_terms in zip(bundles, terms):
        actual = histograms._build_histograms(
            [bundle_terms], len(bundle.features), n_leaves, 256
        )
        assert np.array_equal(actual, expected[bundle.features])


@pytest.mark.parametrize("shape", [(1, 1), (9, 1), (9, 100)])
def test_bundling_round_trips_constant_features_and_single_rows(shape):
    feature_bins = np.full(shape, 255, np.uint8)
    assert np.array_equal(
        unbundle_features(bundle_features(feature_bins)), feature_bins
    )


def test_binned_data_has_one_partition_per_core(spark, noisy_rows):
    n_cores = spark.sparkContext.defaultParallelism
    blocks = TrainingSet(
        noisy_rows.repartition(5 * n_cores), FEATURE_LAYOUT
    )._binned.blocks
    assert blocks.getNumPartitions() == n_cores
    assert blocks.map(lambda block: len(block.hashes)).sum() == 4000
