"""Assignment of sequential row numbers to records in file order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, nvl

from sunweave.operators.lookup import Lookup
from sunweave.storage import checkpoint

FILE_PATH = "_file_path"
_SPLIT_START = "_split_start"


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each record of a batch or streaming scan."""
    return df.selectExpr(
        "*",
        f"_metadata.file_path AS {FILE_PATH}",
        f"_metadata.file_block_start AS {_SPLIT_START}",
    )


def number_records(
    df: DataFrame, output_column: str, per_file: bool = False
) -> DataFrame:
    """Number :func:`with_file_metadata` records from 0 in file order, either across files sorted by path or per file.

    Large files are still read in parallel and no records are shuffled: each task numbers its own split, and a small
    lookup table supplies each split's offset. The generated IDs are checkpointed so that they cannot change.
    """
    split_key = [FILE_PATH, _SPLIT_START]
    indexed_df = checkpoint(df.withColumn("_serial", monotonically_increasing_id()))
    preceding_splits = (
        Window.partitionBy(*split_key[:per_file])
        .orderBy(*split_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        indexed_df.groupBy(*split_key)
        .agg(F.min("_serial").alias("first_serial"), count("*").alias("n_records"))
        .select(
            *split_key,
            (
                nvl(F.sum("n_records").over(preceding_splits), lit(0))
                - col("first_serial")
            ).alias("_shift"),
        )
    )
    numbered_df = (
        Lookup(offsets_df, split_key)
        .attach(indexed_df)
        .withColumn(output_column, col("_serial") + col("_shift"))
    )
    return numbered_df.drop("_serial", "_shift", _SPLIT_START)
