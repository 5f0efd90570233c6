"""Tests that incrementally updated tables match a full recomputation."""

import random
from pathlib import Path

import pytest

from sunweave.operators.lookup import Lookup
from sunweave.plans.refresh import ObservationHistory
from sunweave.queries import revisions
from sunweave.queries.tables import Tables
from sunweave.session import create_small_df
from sunweave.sources.stored import KeyedTable
from tests.builders import (
    hours_after_noon,
    collect_column,
    make_feed_df,
    count_shuffled_rows,
    observations,
)
from tests.compare import assert_same_rows, run_sql

READING_SCHEMA = (
    "pv_id string, obs_time timestamp_ntz, n int, a double, b double, c double"
)


def test_merge_is_idempotent_and_independent_of_batch_order(spark, rough_dir, tmp_path):
    tables = Tables(spark, rough_dir)
    history = ObservationHistory(spark, str(tmp_path))

    def refresh_and_count_versions() -> list[int]:
        history.refresh_means(tables.train_clusters)
        history.refresh_fill()
        return [
            len(table.finished())
            for table in (history.readings, history.means, history.filled)
        ]

    history.create(tables.train)
    refresh_and_count_versions()
    history.merge(tables.feed.filter("msg_id % 3 = 2"))
    refresh_and_count_versions()
    history.merge(tables.feed.filter("msg_id % 3 = 0"))
    history.merge(tables.feed.filter("msg_id % 3 = 1"))
    version_counts = refresh_and_count_versions()
    history.create(tables.train)
    history.merge(tables.feed)
    assert refresh_and_count_versions() == version_counts

    assert_same_rows(
        history.readings.read().drop("sent_at"),
        run_sql(revisions.CURRENT_READINGS_SQL, rough_dir),
    )
    assert_same_rows(
        history.means.read(), run_sql(revisions.REFRESHED_MEANS_SQL, rough_dir)
    )
    expected_filled = run_sql(revisions.REFRESHED_FILL_SQL, rough_dir)
    assert_same_rows(
        history.filled.read().select(*expected_filled.column_names), expected_filled
    )
    has_null_key = "pv_id IS NULL OR obs_time IS NULL"
    assert (
        history.rejected_rows.read().count()
        == tables.train.filter(has_null_key).count()
    )
    assert (
        history.rejected_messages.read().count()
        == tables.feed.filter(has_null_key).distinct().count()
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    key = {"pv_id": "a", "obs_time": hours_after_noon(0)}
    history = ObservationHistory(spark, str(tmp_path))
    feed_df = make_feed_df(spark, [{**key, "msg_id": 1}])
    history.create(observations(spark, [{**key, "nins": 1.0}]))

    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("sunweave.storage.touch", raise_connection_error)
        history.merge(feed_df)
    assert history.readings.read().select("origin", "nins").collect() == [("kept", 1.0)]
    history.merge(feed_df)
    assert history.readings.read().select("origin", "nins").collect() == [
        ("updated", None)
    ]


def test_sparse_corrections_touch_only_affected_partitions_and_can_be_reverted(
    spark, tmp_path
):
    def make_reading(day: int, value: float, **extra_fields) -> dict:
        return {
            "pv_id": "a",
            "obs_time": hours_after_noon(24 * day),
            "uv_idx": value,
            "nins": value,
            **extra_fields,
        }

    def get_day_by_file() -> dict[Path, int]:
        first_partition = (hours_after_noon(0).toordinal() - 719_163) % 4096
        return {
            path: int(path.parent.name[5:]) - first_partition
            for path in tmp_path.glob("*/changed*/part=*/*.parquet")
        }

    def merge_and_refresh(*messages: dict) -> None:
        history.merge(make_feed_df(spark, messages))
        history.refresh_means(cluster_lookup)
        history.refresh_fill()

    cluster_lookup = Lookup(
        create_small_df(spark, [("a", 0)], "pv_id string, cluster_no bigint"), ["pv_id"]
    )
    history = ObservationHistory(spark, str(tmp_path))
    history.create(observations(spark, [make_reading(day, 1.0) for day in range(20)]))
    merge_and_refresh()
    merge_and_refresh(make_reading(3, 2.0, msg_id=1))

    # Temporarily corrupt the files of unrelated day partitions so that any job that reads them fails.
    files_before = get_day_by_file()
    unrelated_files = {
        path: path.read_bytes()
        for path, day in files_before.items()
        if day not in (2, 3, 4, 15, 16, 17)
    }
    for path in unrelated_files:
        path.write_bytes(b"junk")
    merge_and_refresh(make_reading(3, 1.0, msg_id=2), make_reading(16, 5.0, msg_id=3))
    for path, content in unrelated_files.items():
        path.write_bytes(content)

    assert len(unrelated_files) == 3 * 14
    assert sorted(
        day for path, day in get_day_by_file().items() if path not in files_before
    ) == [3, 3, 3, 16, 16, 16]
    assert collect_column(history.means.read(), "nins", "obs_hour") == [
        5.0 if day == 16 else 1.0 for day in range(20)
    ]
    assert collect_column(history.filled.read(), "changed", "obs_time") == [
        day == 16 for day in range(20)
    ]


def make_sparse_readings_df(spark):
    """Build eight days of readings for five sites; ``b`` is non-null only days apart and ``c`` only once."""
    return spark.range(4000).selectExpr(
        "string(id % 5) AS pv_id",
        "timestamp_ntz '2024-06-01' + make_dt_interval(0, 0, 3 * int(id)) AS obs_time",
        "if(id % 7 < 4, double(id), null) AS a",
        "if(id % 333 = 0, double(id), null) AS b",
        "if(id = 2000, 1D, null) AS c",
    )


def test_large_upserts_do_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr("sunweave.sources.stored._SMALL_UPDATE_BYTES", 0, raising=False)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(5000).selectExpr("id", "0 AS value"))
    table.upsert(spark.range(4950, 5050).selectExpr("id", "1 AS value"))
    assert count_shuffled_rows(table.read()) < 200
    assert count_shuffled_rows(table.matching(spark.range(10))) < 200
    assert collect_column(table.read(), "value", "id") == [0] * 4950 + [1] * 100
