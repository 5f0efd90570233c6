"""Lossless CSV round trips that preserve types, microseconds, surrounding whitespace, quotes and empty strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunweave import storage
from sunweave.schema import to_ddl
from sunweave.sources.versions import VersionedOutput

_TYPES_FILE = "_column_types.json"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST"}
# Null is written as an empty field and an empty string as "". Spark reads both as null unless nullValue is overridden.
_NULL_SENTINEL = "\x00null\x00"
# Cap the file size: fields may contain line breaks, so files are not splittable and each is read by a single task.
_MOST_FIELDS_PER_FILE = 10_000_000


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    folder_per: str | None = None,
    codec: str | None = None,
) -> None:
    """Write part files with headers to a new directory; read in file name order, rows are sorted by ``order_by``.

    Sort columns whose names start with an underscore are not written. ``folder_per`` is the column to partition the
    output by. ``codec`` is the compression codec, such as ``gzip``.
    """
    partition_columns = [folder_per] if folder_per else []
    if order_by:
        df = df.orderBy(*partition_columns, *order_by).drop(
            *(name for name in order_by if name.startswith("_"))
        )
    # In single-column output a null would produce an empty line, which is skipped and would shift all later rows up.
    null_value = '""' if len(df.columns) - len(partition_columns) == 1 else ""
    writer = df.write.option(
        "maxRecordsPerFile", _MOST_FIELDS_PER_FILE // len(df.columns)
    )
    writer.options(**_WRITE_OPTIONS, nullValue=null_value).partitionBy(
        *partition_columns
    ).csv(path, compression=codec)
    storage.write_json(
        df.sparkSession,
        f"{path}/{_TYPES_FILE}",
        {"types": dict(df.dtypes), "null": null_value},
    )


def is_exported_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the directory was written by :func:`write_csv`."""
    return storage.exists(spark, f"{path}/{_TYPES_FILE}")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory written by :func:`write_csv` using its saved schema."""
    metadata = storage.read_json(spark, f"{path}/{_TYPES_FILE}")
    null_value = "" if metadata["null"] else _NULL_SENTINEL
    return (
        spark.read.schema(to_ddl(metadata["types"]))
        .options(**_CSV_READ_OPTIONS, nullValue=null_value)
        .csv(path)
    )


def publish_csv(
    df: DataFrame,
    output_dir: str,
    order_by: Sequence[str] = (),
    folder_per: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Publish ``df`` as the current version of a CSV output and read it back."""
    version = VersionedOutput(df.sparkSession, output_dir).publish(
        lambda path: write_csv(df, path, order_by, folder_per, codec)
    )
    return read_csv(df.sparkSession, version.path)
