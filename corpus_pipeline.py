"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, documents, data_dir)``. Its output is written as Parquet to shared storage and read back
as the next stage's input. All stages except the last preserve their input columns, including extra ones, and every
stage returns an empty DataFrame for empty input. See each operator for how it handles nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from sunweave import storage
from sunweave.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from sunweave.llm.corpus import repartition_if_needed
from sunweave.llm.queries import TOKENIZER_FILE, read_table, build_toxicity_model
from sunweave.llm.tokens import read_tokenizer


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on ``labels``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    documents = repartition_if_needed(documents)
    return toxicity.drop_toxic(
        documents, build_toxicity_model(spark, documents, data_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left empty. Null and empty texts are kept."""
    return line_dedup.remove_repeated_lines(documents)


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, at a similarity threshold of 0.8 on five-word shingles.

    A text with no words forms its own cluster.
    """
    return near_duplicates.drop_near_duplicates(repartition_if_needed(documents))


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from ``benchmark``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        repartition_if_needed(documents), read_table(spark, data_dir, "benchmark")
    )


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Split each row's token ids into segments of 2,048-token sequences. A null or empty text yields only EOS."""
    return packing.pack_documents(
        repartition_if_needed(documents), read_tokenizer(TOKENIZER_FILE)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    scratch_dir = storage.new_scratch_path(spark, "corpus")
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, documents, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        documents = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return documents
