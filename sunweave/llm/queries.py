"""Corpus jobs with their production settings. Each job takes a Spark session and the input data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from sunweave import storage
from sunweave.llm import (
    chat,
    decontamination,
    line_dedup,
    masked_lm,
    packing,
    sharding,
    toxicity,
)
from sunweave.llm.corpus import DOC_ID, repartition_if_needed
from sunweave.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from sunweave.llm.quality_classifier import score_quality
from sunweave.llm.quality_rules import apply_quality_rules
from sunweave.llm.tokens import read_tokenizer

N_SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"

# DuckDB query that computes the counts used by the base quality rules.
BASE_QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), tokens AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM texts
), windows AS (
    SELECT row_no, word_no,
           list(word) OVER (PARTITION BY row_no ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM tokens
), repeated AS (
    SELECT row_no, word_no FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1
), covered AS (
    SELECT row_no, count(DISTINCT inside) AS n
    FROM (SELECT row_no, unnest(range(word_no, word_no + 5)) AS inside FROM repeated) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across cores if it consists of a few small files."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether a row is in the 25% of ids held out for toxicity evaluation. Null ids are never held out."""
    return (crc32(col(DOC_ID).cast("string").cast("binary")) % 4).eqNullSafe(2)


def build_toxicity_model(
    spark: SparkSession, documents_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return toxicity.train_toxicity_model(
        documents_df, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards and save the slot map. ``slot`` is the position within a shard."""
    manifest_df = storage.checkpoint(
        sharding.build_manifest(read_table(spark, data_dir, "documents"))
    )
    slot_map_dir = storage.new_scratch_path(spark, "slot-maps")
    sharding.rebalance(manifest_df, N_SHARDS).save(spark, slot_map_dir)
    slot_map = sharding.SlotMap.load(spark, slot_map_dir)
    return sharding.assign_shards(manifest_df, slot_map).select(
        DOC_ID,
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document, and report the removed ranges."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with co-trained content and metadata classifiers."""
    return score_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's location and checksum, without token ids."""
    return packing.pack_documents(
        read_documents(spark, data_dir), read_tokenizer(TOKENIZER_FILE)
    ).drop("ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class, using a Jaccard threshold of 0.85 on three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with altered numbers, names or units."""
    return decontamination.find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on the same corpus."""
    documents_df = read_documents(spark, data_dir)
    return masked_lm.score_pseudo_likelihood(
        documents_df, masked_lm.train_masked_model(documents_df)
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that is a prefix of another."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, toxic spans and holdout flag."""
    documents_df = read_documents(spark, data_dir)
    scored_df = toxicity.score_toxicity(
        documents_df, build_toxicity_model(spark, documents_df, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored_df.select(
        DOC_ID,
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, distances from its language's histograms, and keep/drop decision."""
    return apply_quality_rules(read_documents(spark, data_dir))
