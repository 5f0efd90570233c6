"""Tests for site-level holdout splits and k-means site clustering."""

import gzip

import numpy as np
import pytest

from sunweave.operators.holdout import (
    count_holdout_sites,
    assign_site_folds,
    split_by_site,
)
from sunweave.operators.kmeans import (
    describe_clusters,
    fit_centroids,
    materialize_sites,
)
from sunweave.operators.sites import filter_by_sites, get_located_sites
from sunweave.plans.split import SPLIT_FORMATS, read_split, split_sites
from sunweave.queries import sites
from sunweave.queries.tables import Tables
from sunweave.schema import MissingColumnsError
from sunweave.session import create_small_df
from sunweave.sources.versions import MissingOutputError, VersionedOutput
from tests.builders import collect_column, observations
from tests.compare import assert_same_rows

COORDINATE_COLUMNS = ["coord1", "coord2"]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def make_sites_df(spark, *points):
    rows = [(f"site {i}", *map(float, point)) for i, point in enumerate(points)]
    return materialize_sites(
        create_small_df(spark, rows, "pv_id string, coord1 double, coord2 double")
    )


def test_holdout_count_rounds_up_without_float_error():
    assert [
        count_holdout_sites(n, ratio)
        for n, ratio in ((100, 0.07), (31, 0.1), (0, 0.1), (5, 0))
    ] == [7, 4, 0, 0]


def test_table_without_site_ids_goes_entirely_to_train_split(spark):
    train_df, val_df = split_by_site(observations(spark, [{}, {}]))
    assert (train_df.count(), val_df.count()) == (2, 0)


def test_folds_are_balanced_and_site_filters_are_complementary(spark, small_blocks):
    df = observations(spark, [{}, *({"pv_id": f"site {i % 10}"} for i in range(30))])
    folds_df = assign_site_folds(df, 5).table
    assert collect_column(folds_df.groupBy("fold").count(), "count", "fold") == [2] * 5
    first_fold_df = folds_df.where("fold = 0")
    assert (
        filter_by_sites(df, first_fold_df).count(),
        filter_by_sites(df, first_fold_df, keep=False).count(),
    ) == (6, 25)


@pytest.mark.parametrize("file_format", SPLIT_FORMATS)
def test_rerun_overwrites_split_only_on_change(spark, data_dir, tmp_path, file_format):
    source = Tables(spark, data_dir).source("pv_train")
    split_dir = str(tmp_path)
    assert all(split_sites(source, split_dir, 0.1, file_format=file_format).values())
    assert not any(
        split_sites(source, split_dir, 0.1, file_format=file_format).values()
    )
    assert all(split_sites(source, split_dir, 0.5, file_format=file_format).values())
    assert_same_rows(
        read_split(spark, split_dir)["val"].rows, split_by_site(source.rows, 0.5)[1]
    )

    VersionedOutput(spark, f"{split_dir}/train").publish(source.rows.write.parquet)
    with pytest.raises(MissingOutputError, match="different runs"):
        read_split(spark, split_dir)


def test_get_located_sites_requires_both_coordinate_columns(spark):
    with pytest.raises(MissingColumnsError, match="coord2"):
        get_located_sites(observations(spark, []).drop("coord2"))


def test_kmeans_converges_to_compact_clusters(spark, data_dir):
    clustered_pdf = sites.fit_site_clusters(spark, data_dir).toPandas()
    points = clustered_pdf[COORDINATE_COLUMNS].to_numpy()
    centroids = (
        clustered_pdf.groupby("cluster_no")[["centroid1", "centroid2"]]
        .first()
        .to_numpy()
    )
    distances = squared_distances(points, centroids)
    assert (
        len(centroids) == 10
        and (distances.argmin(axis=1) == clustered_pdf.cluster_no).all()
    )
    assert np.allclose(
        clustered_pdf.groupby("cluster_no")[COORDINATE_COLUMNS].mean(),
        centroids,
        atol=1e-5,
    )
    assert (
        distances.min(axis=1).sum()
        <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_centroids_are_independent_of_partitioning_and_row_order(spark, data_dir):
    located_df = get_located_sites(Tables(spark, data_dir).train)
    reordered_df = located_df.repartition(5).sortWithinPartitions("coord2")
    assert fit_centroids(materialize_sites(located_df)) == fit_centroids(
        materialize_sites(reordered_df)
    )


def test_skewed_locations_leave_no_cluster_empty(spark):
    skewed_sites = make_sites_df(
        spark, *[(0, 0)] * 200, *((10.0**-power, 0) for power in range(-3, 6))
    )
    assert (
        min(
            collect_column(
                describe_clusters(skewed_sites, fit_centroids(skewed_sites, 10)),
                "n_sites",
                "cluster_no",
            )
        )
        == 1
    )


def test_handles_fewer_distinct_locations_than_clusters(spark):
    sites_df = make_sites_df(spark, (0, 0), (0, 0), (1, 1))
    assert collect_column(
        describe_clusters(sites_df, fit_centroids(sites_df, 4)), "n_sites", "cluster_no"
    ) == [2, 1, 0, 0]
    assert fit_centroids(sites_df, 1).points[0] == pytest.approx((1 / 3, 1 / 3))
    with pytest.raises(ValueError, match="nothing to cluster"):
        fit_centroids(make_sites_df(spark))


def test_refined_centroids_match_reference_lloyd_iterations(spark, rough_dir):
    tables = Tables(spark, rough_dir)
    points = get_located_sites(tables.train).toPandas()[COORDINATE_COLUMNS].to_numpy()
    centroids = np.array(
        [tables.centroids.points[cluster_no] for cluster_no in range(10)]
    )
    cluster_sizes = []
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        cluster_sizes.append(np.bincount(labels, minlength=10))
        for cluster_no in set(labels):
            centroids[cluster_no] = points[labels == cluster_no].mean(axis=0)
    refined = (
        sites.refine_stored_centroids(spark, rough_dir).orderBy("cluster_no").toPandas()
    )
    assert np.allclose(refined[COORDINATE_COLUMNS], centroids, rtol=0, atol=1e-9)
    assert (refined.n_sites_before == cluster_sizes[0]).all() and (
        refined.n_sites == cluster_sizes[-1]
    ).all()


def test_cluster_count_sweep_reports_sizes_and_inertia_for_each_k(spark, data_dir):
    points = (
        get_located_sites(Tables(spark, data_dir).train)
        .toPandas()[COORDINATE_COLUMNS]
        .to_numpy()
    )
    sweep = (
        sites.cluster_count_sweep(spark, data_dir).orderBy("k", "cluster_no").toPandas()
    )
    for k, clusters in sweep.groupby("k"):
        distances = squared_distances(points, clusters[COORDINATE_COLUMNS].to_numpy())
        assert (
            len(clusters) == k
            and (np.bincount(distances.argmin(axis=1)) == clusters.n_sites).all()
        )
        assert clusters.sum_sq.sum() == pytest.approx(distances.min(axis=1).sum())
    assert sweep.groupby("k").sum_sq.sum().is_monotonic_decreasing


def test_gzipped_split_matches_plain_csv_and_is_smaller(spark, data_dir, tmp_path):
    for file_format in ("csv", "csv.gz"):
        split_sites(
            Tables(spark, data_dir).source("pv_train"),
            str(tmp_path),
            file_format=file_format,
        )
    plain, gzipped = (
        [path.read_bytes() for path in tmp_path.glob(f"train/*/*.{ext}")]
        for ext in ("csv", "csv.gz")
    )
    assert sorted(b"".join(map(gzip.decompress, gzipped)).splitlines()) == sorted(
        b"".join(plain).splitlines()
    )
    assert sum(map(len, gzipped)) < sum(map(len, plain)) / 2
