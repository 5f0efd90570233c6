"""Tests that streams match the batch result when files arrive one at a time and queries crash and restart."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sunweave import storage
from sunweave.models.boosted import score
from sunweave.models.store import ModelStore
from sunweave.operators.engineering import add_row_features
from sunweave.plans.training import train_streaming_model
from sunweave.queries.tables import Tables
from sunweave.schema import FEED_TYPES
from sunweave.streaming.deliveries import StreamingIngestion
from sunweave.streaming.enrichment import StreamingScores
from sunweave.streaming.runner import read_stream, await_queries
from tests.compare import assert_same_rows


def run_until_crash_after_write(
    start_queries, monkeypatch, path_filter: str = ""
) -> None:
    """Run the queries and crash after writing to a path containing ``path_filter``, before the batch is committed."""
    original_touch = storage.touch

    def touch_then_fail(spark, path):
        original_touch(spark, path)
        if path_filter in path:
            raise ConnectionError("lost after the write")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost after the write"
    ):
        patch.setattr(storage, "touch", touch_then_fail)
        await_queries(*start_queries())


class LandingZone:
    """Landing directories that receive the three part files of each dirty test table one at a time."""

    def __init__(self, spark, source_dir: str, landing_dir: Path, monkeypatch):
        self.spark = spark
        self.source = Path(source_dir)
        self.folder = landing_dir
        self.monkeypatch = monkeypatch
        self.output = str(landing_dir / "output")
        self.tables = []

    def stream(self, table: str, column_types: dict):
        self.tables.append(table)
        (self.folder / table).mkdir()
        return read_stream(
            self.spark, str(self.folder / table), column_types, files_per_batch=1
        )

    def run(self, start_queries, path_filter: str = "") -> None:
        """Process the first file, crash between write and commit on the second, then restart with the third."""
        self._deliver(0)
        await_queries(*start_queries())
        self._deliver(1)
        run_until_crash_after_write(start_queries, self.monkeypatch, path_filter)
        self._deliver(2)
        await_queries(*start_queries())

    def _deliver(self, part_index: int) -> None:
        for table in self.tables:
            shutil.copy(
                self.source / f"{table}.parquet" / f"part-{part_index}.parquet",
                self.folder / table,
            )


@pytest.fixture
def landing(spark, rough_dir, tmp_path, monkeypatch) -> LandingZone:
    return LandingZone(spark, rough_dir, tmp_path, monkeypatch)


@pytest.fixture
def feed(landing):
    return landing.stream("pv_feed", FEED_TYPES)


@pytest.fixture
def n_keyless(spark, rough_dir) -> int:
    return (
        Tables(spark, rough_dir)
        .feed.filter("pv_id IS NULL OR obs_time IS NULL")
        .distinct()
        .count()
    )


def test_streaming_scores_match_batch_scores_of_saved_model(
    spark, rough_dir, landing, feed
):
    tables = Tables(spark, rough_dir)
    store = ModelStore(spark, f"{landing.output}/models")
    train_streaming_model(tables.train, store, "squared")
    job = StreamingScores(spark, landing.output, store.load("squared"))
    landing.run(lambda: job.follow(feed))
    batch_df = score(add_row_features(tables.feed.distinct()), store.load_all())
    assert_same_rows(
        job.read(),
        batch_df.withColumnRenamed("p_squared", "prediction").select(
            *job.read().columns
        ),
    )


def test_each_file_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    # The input files, including the malformed lines, are synthetic.
    landing_dir = tmp_path / "landing"
    job = StreamingIngestion(spark, str(tmp_path / "output"))
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        "time,pv_id,coord1,coord2,nins\n,a,1,2,10\n\n,a,1,2,20\ncut short\n"
    )
    await_queries(*job.follow(str(landing_dir)))
    (landing_dir / "b.csv").write_text("nins,coord2,coord1,pv_id,time\n1,2,3,b,soon\n")
    (landing_dir / "c.csv").write_text("pv_id\n")
    run_until_crash_after_write(
        lambda: job.follow(str(landing_dir), files_per_batch=1), monkeypatch
    )
    await_queries(*job.follow(str(landing_dir), files_per_batch=1))
    assert sorted(job.read().drop("first_time", "last_time").collect()) == [
        ("a.csv", 2, 0, 1, 0, 15.0),
        ("b.csv", 0, 0, 0, 1, None),
        ("c.csv", 0, 0, 0, 0, None),
    ]
    assert (job.observations.read().count(), job.quarantine.read().count()) == (2, 2)
