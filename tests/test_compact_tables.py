"""Test that large tables use less storage than plain Parquet and contain the same rows. The readings are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from sunweave.plans.split import read_split, split_sites
from sunweave.queries.models import leak_free_model_job
from sunweave.sources.observations import ObservationSource
from sunweave.sources.stored import KeyedTable, SnapshotTable
from sunweave.storage import materialize
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def readings(spark):
    """Return readings for ten sites with identical weather series, ordered by site."""
    return spark.range(120_000, numPartitions=1).selectExpr(
        "id AS row_id",
        "timestampadd(HOUR, id % 12000, timestamp_ntz '2024-01-01') AS obs_time",
        "concat('site ', id div 12000) AS pv_id",
        "double(pmod(hash(id % 12000), 1000)) AS humidity",
    )


def get_stored_bytes(df) -> int:
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def measure_plain_parquet_bytes(df, output_dir: Path, codec: str = "snappy") -> int:
    df.write.parquet(path := str(output_dir / "plain"), compression=codec)
    return get_stored_bytes(df.sparkSession.read.parquet(path))


def test_snapshot_compresses_values_repeated_across_sites(spark, readings, tmp_path):
    df = readings.drop("row_id")
    snapshot = SnapshotTable(spark, str(tmp_path / "table"))
    snapshot.build_once(lambda: df, "first")
    assert get_stored_bytes(snapshot.read()) < 0.6 * measure_plain_parquet_bytes(
        df, tmp_path, "zstd"
    )
    assert_same_rows(snapshot.read(), df)


def test_materialized_copy_is_smaller_than_plain_parquet(readings, tmp_path):
    materialized_df = materialize(readings, "input")
    assert get_stored_bytes(materialized_df) < 0.6 * measure_plain_parquet_bytes(
        readings, tmp_path
    )
    assert_same_rows(materialized_df, readings)


def test_parquet_split_is_smaller_than_source(spark, readings, tmp_path, monkeypatch):
    monkeypatch.setattr("sunweave.plans.split.use_all_cores", lambda df, key: df)
    source_bytes = measure_plain_parquet_bytes(readings, tmp_path)
    source = ObservationSource(spark, str(tmp_path / "plain"))
    split_sites(source, str(tmp_path / "split"), file_format="parquet")
    train_df, val_df = (
        split.rows for split in read_split(spark, str(tmp_path / "split")).values()
    )
    assert get_stored_bytes(train_df) + get_stored_bytes(val_df) < 0.6 * source_bytes
    assert_same_rows(train_df.unionByName(val_df), source.rows)


def test_keyed_table_is_smaller_than_plain_parquet(spark, readings, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["row_id"])
    table.create(lambda: readings, rebalance=False)
    assert get_stored_bytes(table.read()) < 0.6 * measure_plain_parquet_bytes(
        readings, tmp_path
    )
    assert_same_rows(table.read(), readings)
