"""Helpers for session setup, partition sizing and running independent Spark jobs concurrently."""

import gc
import math
import threading
import time
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SESSION_DEFAULTS = {
    # Delete unreferenced checkpoints, which would otherwise accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One run generates about a thousand classes, most of them once per dataset.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_METHOD_LIMIT_BYTES = 4000
_CLEANUP_INTERVAL_SECONDS = 30
_CLEANUP_WAIT_SECONDS = 2


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session; the master and resource sizing come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("sunweave").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return tune_for_wide_rows(builder.getOrCreate())


def tune_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Limit the size of generated methods, unless the session already sets a limit. This does not affect results.

    With about sixty or more columns, whole-stage codegen produces a method that is too large for the JVM to
    JIT-compile and runs several times slower than the individual operators.
    """
    if spark.conf.get(_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_METHOD_LIMIT_KEY, _METHOD_LIMIT_BYTES)
    return spark


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes unreferenced shuffle files.

    Spark only detects them during a driver GC, which by default may run just once every 30 minutes. This has the same
    effect as a short ``spark.cleaner.periodicGC.interval``, which cannot be set on a running session.
    """
    # Python releases its references to JVM objects asynchronously, so a single GC pass would run too early.
    for delay_seconds in (0, _CLEANUP_WAIT_SECONDS):
        time.sleep(delay_seconds)
        gc.collect()
        spark._jvm.System.gc()


@contextmanager
def periodic_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Release unused shuffle files on entry and every 30 seconds until the context exits."""
    stop_event = threading.Event()

    def run_cleanup_loop() -> None:
        while not stop_event.wait(_CLEANUP_INTERVAL_SECONDS):
            release_shuffles(spark)

    release_shuffles(spark)
    with ThreadPoolExecutor(1) as pool:
        pool.submit(run_cleanup_loop)
        try:
            yield
        finally:
            stop_event.set()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def compute_task_count(
    spark: SparkSession, n_rows: int, *, least_rows: int, most_rows: int
) -> int:
    """Return a task count that uses as many cores as possible with ``least_rows`` to ``most_rows`` rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / least_rows)
    )
    return max(1, parallelism, math.ceil(n_rows / most_rows))


def use_all_cores(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan with few partitions across all cores; return a larger scan unchanged to avoid a shuffle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > n_cores
        else df.repartition(n_cores, partition_key)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, so that executors are not idle during one job's short stages."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently for each item and return the results keyed by item, in input order."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, *(lambda item=item: job(item) for item in items)),
        )
    )
