"""Helpers for reading streams and starting streaming queries.

No stream sets a watermark, because corrections can arrive days late and must still be applied. Per-key state is
therefore kept in stored tables, and each micro-batch reads only the partitions it touches. The only data in Spark's
state store is the set of message IDs, kept on disk in RocksDB unless the session configures another provider. Every job
checkpoints to its output directory and tags its writes with the batch ID, so it resumes after a restart without losing
or duplicating rows.
"""

import re
import threading
from collections.abc import Callable, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunweave import storage
from sunweave.functions.values import nan_to_null
from sunweave.schema import to_ddl

# Backlogs are processed in micro-batches of this many files, which also bounds the data a hot key sends to one task.
FILES_PER_BATCH = 1_000

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet from a directory or a single file with an explicit schema, converting NaN to null."""
    reader = spark.readStream.schema(to_ddl(column_types)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if storage.is_file(spark, path):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return nan_to_null(reader.parquet(path))


def start(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    trigger_interval: str | None = None,
    compact: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream_df`` and its tag to ``write_batch``.

    With a ``trigger_interval``, such as ``"1 minute"``, the query keeps running; otherwise it stops once caught up.
    With ``compact``, each batch is staged as compressed Parquet until it is written, which suits backlogs of wide rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the stream's state, so materialize it exactly once, however it is used later.
        if compact:
            with storage.Workspace(batch_df.sparkSession, "batch") as workspace:
                write_batch(workspace.store(batch_df, compact=True), f"batch{batch_id}")
        else:
            write_batch(storage.checkpoint(batch_df), f"batch{batch_id}")

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    with _stream_defaults(stream_df.sparkSession):
        return writer.start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _stream_defaults(spark: SparkSession):
    """Apply streaming defaults temporarily. A query copies the session config at startup, so it retains them."""
    defaults = dict(_ROCKSDB_STATE_STORE_CONF)
    if storage.is_local_mode(spark):
        # Each shuffle partition gets its own state store, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        missing_conf = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in missing_conf:
                spark.conf.unset(key)
