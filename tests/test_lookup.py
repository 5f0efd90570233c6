"""Test that lookups return the same rows with broadcast joins and salted joins."""

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from sunweave.operators.lookup import Lookup
from sunweave.queries import cluster_features, loading, revisions
from tests.builders import get_physical_plan
from tests.compare import assert_same_rows, run_sql


def make_skewed_df(spark):
    return spark.range(6000).selectExpr(
        "id AS row_id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def names(spark):
    return spark.range(3000).selectExpr("id AS key", "'site ' || id AS name")


def test_small_lookup_table_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        Lookup(names(spark), ["key"]).attach(make_skewed_df(spark))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcast, how):
    joined_df = Lookup(names(spark), ["key"]).attach(make_skewed_df(spark), how)
    assert_same_rows(
        joined_df,
        make_skewed_df(spark).join(names(spark), "key", how).select(*joined_df.columns),
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark, no_broadcast):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = (
            Lookup(names(spark), ["key"])
            .attach(make_skewed_df(spark))
            .withColumn("task", spark_partition_id())
        )
        partitions_per_key = dict(
            joined_df.groupBy("key").agg(count_distinct("task")).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert partitions_per_key[0] >= 4 and partitions_per_key[None] >= 4


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (
            cluster_features.unlabelled_cluster_features_job,
            cluster_features.UNLABELLED_CLUSTER_FEATURES_SQL,
        ),
        (
            cluster_features.leave_site_out_cluster_means,
            cluster_features.LEAVE_SITE_OUT_MEANS_SQL,
        ),
        (loading.ingest_observation_csv, loading.PARSED_LINES_SQL),
        (revisions.refresh_weather_fill, revisions.REFRESHED_FILL_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_reference_sql_with_broadcast_disabled(
    spark, rough_dir, no_broadcast, small_blocks, query, statement
):
    assert_same_rows(query(spark, rough_dir), run_sql(statement, rough_dir))
