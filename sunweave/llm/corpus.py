"""Shared utilities for corpus operators: column names, the document key and bounded sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from sunweave.operators.lookup import Lookup

DOC_ID = "doc_id"
TEXT = "text"
DOCUMENT = "document"
ROW = "row"

_SAMPLE_HASH_RANGE = 2**40
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def document_key() -> Column:
    """Return a composite key that identifies a document even when ids are null or duplicated.

    The key sorts by id with nulls last. Rows with the same id and text are treated as one document.
    """
    key_fields = (
        col(DOC_ID).isNull().alias("unnamed"),
        col(DOC_ID),
        xxhash64(TEXT).alias("text_hash"),
    )
    return struct(*key_fields).alias(DOCUMENT)


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(TEXT).cast("string"), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless already configured. This does not affect results.

    Spark's default suits narrow rows. With text columns, copies of a batch use hundreds of megabytes off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def repartition_if_needed(documents: DataFrame) -> DataFrame:
    """Repartition the input if it would leave at least half the cores idle; otherwise return it without a shuffle."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = documents.filter(
        spark_partition_id() >= parallelism // 2
    ).isEmpty()
    return (
        documents.repartition(parallelism, DOC_ID) if is_underpartitioned else documents
    )


def join_document_results(
    documents: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df``, one row per ``DOCUMENT``, to the documents. Texts are only shuffled if it is large.

    The original document columns are nested in the ``ROW`` struct to avoid column name collisions.
    """
    keyed_df = documents.select(struct("*").alias(ROW), document_key())
    return Lookup(results_df, [DOCUMENT]).attach(keyed_df, how, keys_repeat=False)


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` rows with distinct ``key``. Sampling is by key hash, so row order does not affect it."""
    fraction = min(1.0, (1.1 * limit + 100) / max(1, df.count()))
    key_hash = pmod(xxhash64(lit(seed), key), lit(_SAMPLE_HASH_RANGE))
    sampled_df = (
        df.filter(key_hash < fraction * _SAMPLE_HASH_RANGE)
        .groupBy(key)
        .agg(min_by(struct("*"), xxhash64("*")).alias(ROW))
    )
    return sampled_df.orderBy(key_hash, key).limit(limit).select(f"{ROW}.*")


def sample_labels(labels_df: DataFrame, label_col: str, limit: int) -> Lookup:
    """Return a lookup of the binary ``label`` for at most ``limit`` ids.

    Null ids and labels are ignored. Conflicting labels for an id resolve to 1.
    """
    valid_df = labels_df.select(
        DOC_ID, (col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return Lookup(
        bounded_sample(
            valid_df.groupBy(DOC_ID).agg(F.max("label").alias("label")), DOC_ID, limit
        ),
        [DOC_ID],
    )
