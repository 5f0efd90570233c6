"""Spark session and data fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from sunweave.models.settings import DEFAULT_SIZE, SIZE_PRESETS
from sunweave.operators.lookup import BROADCAST_LIMIT_KEY
from sunweave.session import start_session
from sunweave.storage import checkpoint
from tests.builders import use_small_blocks
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # The tests run thousands of tiny jobs, which finish before the JVM's optimising JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Hadoop forks a process for every local file it creates, so skip checksum files.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with DST that is far from the fleet's.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def default_models():
    """Make the many test jobs train compact models instead of the defaults, and yield the original preset."""
    original_preset = SIZE_PRESETS[DEFAULT_SIZE]
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(SIZE_PRESETS, DEFAULT_SIZE, SIZE_PRESETS["compact"])
        yield original_preset


@pytest.fixture(scope="session")
def data_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(data_dir, dirty_dir)
    return str(dirty_dir)


@pytest.fixture(scope="session")
def marked_jobs(request, spark, data_dir):
    """Run the jobs from the selected tests' ``job`` markers concurrently, since a single job leaves cores idle."""
    jobs = dict.fromkeys(
        mark.kwargs["query"]
        for item in request.session.items
        for mark in item.iter_markers("job")
    )
    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(lambda query: checkpoint(query(spark, data_dir)), job)
            for job in reversed(jobs)
        }


@pytest.fixture
def result(request, marked_jobs):
    return marked_jobs[request.node.get_closest_marker("job").kwargs["query"]].result()


@pytest.fixture
def small_blocks(monkeypatch):
    use_small_blocks(monkeypatch)


@pytest.fixture
def no_broadcast(spark):
    """Treat every lookup table as too large to broadcast."""
    conf_overrides = {
        BROADCAST_LIMIT_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
