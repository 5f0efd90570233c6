"""Shared file system access through Spark's configured Hadoop connectors.

Nothing here overwrites a file. Only :class:`Workspace` deletes files, and only those it wrote itself.
"""

import json
import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet compresses per page. Timestamps and hourly means repeat across sites, which only helps compression when a page
# spans several sites.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
    "parquet.page.row.count.limit": "125000",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of ``spark.checkpoint.dir``, which all executors must share.

    If the setting is missing, only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir
        and absolute_path(spark, current_dir).startswith(
            absolute_path(spark, configured_dir)
        )
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sunweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_compact_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write a large table of readings or features to a new Parquet directory, compressed well at low CPU cost."""
    df.write.options(**_COMPACT_PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a wide table as Parquet in the shared directory. Unlike a checkpoint, it supports column pruning."""
    return Workspace(df.sparkSession, label).store(df, compact=True)


class Workspace:
    """A scratch area in the shared directory for intermediate tables, deleted when the ``with`` block exits.

    Unlike checkpoints, the tables are compressed and support column pruning. Like them, they survive executor loss.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._folder = new_scratch_path(spark, label)

    def new_path(self) -> str:
        """Return a unique path in this workspace."""
        return f"{self._folder}/{uuid.uuid4().hex[:12]}"

    def store(
        self, df: DataFrame, partition_by: str | None = None, compact: bool = False
    ) -> DataFrame:
        """Write ``df`` to Parquet and read it back. For ``compact``, see :func:`write_compact_parquet`."""
        path = self.new_path()
        if compact:
            write_compact_parquet(df, path, partition_by)
        else:
            df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it is not a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create a new, empty file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by :func:`write_json`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
