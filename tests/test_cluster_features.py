"""Test feature tables built from refitted clusters, their options, and approximate site coverage."""

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import expr, lit

from sunweave.functions.centroids import Centroids
from sunweave.operators.audits import (
    observe_row_ids,
    summarise_row_ids,
    verify_rows_kept,
)
from sunweave.operators.cluster_means import (
    build_cluster_feature_table,
    compute_hourly_means,
    build_hourly_means_lookup,
    add_leave_site_out_means,
    estimate_site_coverage,
)
from sunweave.operators.holdout import split_by_site
from sunweave.operators.kmeans import fit_centroids, materialize_sites
from sunweave.operators.sites import get_located_sites, with_clusters
from sunweave.plans.clustering import ClusterStore
from sunweave.queries import cluster_features, sql
from sunweave.queries.tables import Tables
from sunweave.sources.observations import ObservationSource
from tests.builders import hours_after_noon, collect_column, observations
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def refitted_dir(spark, rough_dir, tmp_path_factory) -> str:
    """Return a data directory with the labelled rows and the centroids fitted on their training split."""
    output_dir = tmp_path_factory.mktemp("refitted")
    (output_dir / "pv_train.parquet").symlink_to(Path(rough_dir) / "pv_train.parquet")
    train_df, _ = split_by_site(Tables(spark, rough_dir).train)
    centroids = fit_centroids(materialize_sites(get_located_sites(train_df)))
    centroids.to_table(spark).write.parquet(
        str(output_dir / "cluster_centroids.parquet")
    )
    return str(output_dir)


def test_training_features_match_sql_with_fitted_centroids(
    spark, refitted_dir, small_blocks
):
    expected = run_sql(cluster_features.TRAINING_CLUSTER_FEATURES_SQL, refitted_dir)
    assert_same_rows(
        cluster_features.train_cluster_features_job(spark, refitted_dir), expected
    )


def test_hour_ordered_features_match_sql_with_fitted_centroids(
    spark, refitted_dir, small_blocks
):
    expected = run_sql(cluster_features.HOUR_ORDERED_CLUSTER_FEATURES_SQL, refitted_dir)
    assert_same_rows(
        cluster_features.hour_ordered_cluster_features_job(spark, refitted_dir),
        expected,
    )


@pytest.mark.parametrize(
    "fixtures", [["small_blocks"], ["small_blocks", "no_broadcast"]], ids="+".join
)
def test_exported_files_are_sorted_by_position(
    spark, data_dir, tmp_path, request, fixtures
):
    for name in fixtures:
        request.getfixturevalue(name)
    tables = Tables(spark, data_dir)
    store = ClusterStore(spark, str(tmp_path))
    store.adopt(tables.centroids)
    n_rows = store.export_in_hour_order(tables.source("pv_train")).count()
    part_files = sorted(tmp_path.glob("hour_ordered/*/*.csv"))
    positions = [
        int(row["position"])
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert positions == list(range(n_rows))
    assert store.centroids() == tables.centroids


def test_options_keep_unclustered_sites_and_skip_target_imputation(spark, caplog):
    located_row = {
        "pv_id": "a",
        "coord1": 0.0,
        "coord2": 0.0,
        "obs_time": hours_after_noon(0),
    }
    df = observations(
        spark,
        [
            {**located_row, "nins": 5.0},
            located_row,
            {"pv_id": "nowhere", "obs_time": hours_after_noon(0)},
        ],
    )
    centroids = Centroids({0: (0.0, 0.0)})
    df = with_clusters(df, centroids, keep_unclustered=True)
    means_lookup = build_hourly_means_lookup(compute_hourly_means(df), centroids)

    default_df = build_cluster_feature_table(df, centroids, means_lookup)
    assert (
        collect_column(default_df, "nins"),
        collect_column(default_df, "nins_measured"),
    ) == ([5.0, 5.0], [5.0, None])
    input_summary = summarise_row_ids(df)
    output_observation = Observation()
    observe_row_ids(default_df, output_observation).collect()
    assert (
        not verify_rows_kept(input_summary, output_observation.get, "clustering")
        and "lost 1 rows" in caplog.text
    )

    unfiltered_df = build_cluster_feature_table(
        df, centroids, means_lookup, keep_unclustered=True, fill_target=False
    )
    assert (
        collect_column(unfiltered_df, "nins"),
        collect_column(unfiltered_df, "cluster_0_nins"),
    ) == ([5.0, None, None], [5.0] * 3)
    assert verify_rows_kept(
        input_summary, summarise_row_ids(unfiltered_df), "clustering"
    )
    assert not verify_rows_kept(
        input_summary,
        summarise_row_ids(df.selectExpr("row_id + 1 AS row_id")),
        "renumbering",
    )


def test_coverage_is_exact_at_low_cardinality(spark, rough_dir):
    exact_sql = f"""
        SELECT obs_hour, cluster_no, count(*) AS n_rows, count(DISTINCT pv_id) AS n_sites,
               count(DISTINCT pv_id) FILTER (nins IS NOT NULL) AS n_labelled_sites
        FROM {sql.clustered(sql.TRAIN)} WHERE obs_hour IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        cluster_features.approx_site_coverage(spark, rough_dir),
        run_sql(exact_sql, rough_dir),
    )


def test_coverage_is_within_tolerance_at_high_cardinality_and_ignores_duplicates(spark):
    df = spark.range(60_000).selectExpr(
        "string(id) AS pv_id", "0L AS cluster_no", "if(id % 3 = 0, 1D, null) AS nins"
    )
    df = df.withColumn("obs_time", expr("TIMESTAMP_NTZ '2024-06-01 12:00:00'"))
    coverage = estimate_site_coverage(df).first()
    assert (coverage.n_sites, coverage.n_labelled_sites) == pytest.approx(
        (60_000, 20_000), rel=0.05
    )
    assert (
        estimate_site_coverage(df.union(df).repartition(3)).first()[3:] == coverage[3:]
    )


def test_leave_site_out_mean_is_unaffected_by_outlier_at_excluded_site(spark):
    targets = {"a": 500.25, "b": 9.97e36, "c": 500.35}
    readings = [
        {"pv_id": site, "obs_time": hours_after_noon(0), "nins": nins}
        for site, nins in targets.items()
    ]
    peer_means_df = add_leave_site_out_means(
        observations(spark, readings).withColumn("cluster_no", lit(0))
    )
    assert collect_column(peer_means_df, "peer_nins")[1] == (500.25 + 500.35) / 2


def test_compressed_export_has_headers_and_is_sorted_by_position(
    spark, tmp_path, small_blocks
):
    readings = [
        {
            "pv_id": f"s{n % 3}",
            "coord1": 0.0,
            "coord2": 0.0,
            "obs_time": hours_after_noon(-n),
        }
        for n in range(60)
    ]
    observations(spark, readings).write.parquet(str(tmp_path / "in"))
    store = ClusterStore(spark, str(tmp_path))
    store.adopt(Centroids({0: (0.0, 0.0)}))
    exported_df = store.export_in_hour_order(
        ObservationSource(spark, str(tmp_path / "in")), "gzip"
    )
    assert collect_column(exported_df, "position") == list(reversed(range(60)))
    csv_texts = [
        gzip.decompress(part.read_bytes()).decode()
        for part in sorted(tmp_path.glob("hour_ordered/*/*.csv.gz"))
    ]
    assert len(csv_texts) > 1
    assert [
        int(row["position"])
        for text in csv_texts
        for row in csv.DictReader(text.splitlines())
    ] == list(range(60))
