"""Pack documents into token sequences so that similar documents share a context window.

Each document's bag of hashed words is randomly projected to a few dimensions, normalised, and mapped to a position on
a Hilbert curve. The corpus is range-partitioned and sorted by that position into blocks of roughly equal byte size.
Each block is tokenised and split into full sequences as it streams through its task, so only the last sequence of a
block needs padding. The texts are shuffled once and tokenised once.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sunweave.llm.arrays import (
    to_binary_array,
    coalesce_batches,
    reduce_segments,
    iter_text_slices,
)
from sunweave.llm.corpus import DOC_ID, TEXT, text_or_empty, limit_arrow_batch_size
from sunweave.llm.hilbert import hilbert_keys
from sunweave.llm.tokens import BYTES_PER_DICTIONARY, BatchEncoder
from sunweave.llm.words import Words

_DIMENSIONS = 6
_BITS_PER_DIMENSION = 7
# Documents in the same Hilbert cell, such as duplicates, are ordered by this many bits of a hash of their id and text,
# so that a block boundary can fall between them.
_TIE_BITS = 63 - _DIMENSIONS * _BITS_PER_DIMENSION
_SAMPLES_PER_BLOCK = 32
_PIECE_SCHEMA = """
    start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, curve_key long, ids binary
"""


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequence length, end-of-document token id, and minimum and maximum block size in bytes of text."""

    sequence_length: int = 2048
    end_id: int = 1
    least_block_bytes: int = 2**21
    most_block_bytes: int = 2**28


def pack_documents(
    documents: DataFrame, tokenizer: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece (the part of a document within one sequence).

    ``tokenizer`` is a definition from :func:`sunweave.llm.tokens.read_tokenizer`.

    Each piece has the document's id, ``doc_tokens`` and ``curve_key``; its ``start`` in the document and ``length``;
    its token ``ids`` as little-endian 32-bit integers with their ``ids_crc32`` checksum; and its ``sequence_id`` and
    ``offset`` within that sequence. Sequence ids increase along the Hilbert curve, with gaps between blocks. The result
    is independent of input row order.

    A null text is treated as empty and produces only the end-of-document token. A long document spans as many sequences
    as needed. Every row is packed, including duplicates and rows with a null id. Only the id and text columns are read.
    Empty input produces empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        DOC_ID, text_or_empty().alias(TEXT), xxhash64(DOC_ID, TEXT).alias("draw")
    )
    boundaries = _sample_block_boundaries(texts, config)
    sorted_texts = (
        _assign_blocks(texts, boundaries)
        .repartitionById(len(boundaries) + 1, "block")
        .sortWithinPartitions("place", "draw")
    )

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n_packed = BatchEncoder(tokenizer), 0
        for batch in coalesce_batches(batches, BYTES_PER_DICTIONARY):
            for rows, token_ids, doc_offsets in encoder.encode(batch[TEXT]):
                ids_with_eos = np.insert(
                    token_ids, doc_offsets[1:], config.end_id
                ).astype("<u4")
                yield _cut(
                    batch[rows],
                    ids_with_eos,
                    doc_offsets + np.arange(len(doc_offsets)),
                    n_packed,
                    config.sequence_length,
                )
                n_packed += len(ids_with_eos)

    return sorted_texts.mapInArrow(
        pack_block,
        StructType([texts.schema[DOC_ID], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``: padded ``ids``, unpadded ``n_tokens``, and piece ``doc_ids`` and ``offsets``."""
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", DOC_ID, "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        rpad(
            concatenated_ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        "n_tokens",
        col(f"pieces.{DOC_ID}").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def compute_curve_keys(texts: pa.Array) -> np.ndarray:
    """Return each text's Hilbert curve key. The bytes of a word's hash serve as its random projection vector."""
    words = Words.between_spaces(texts)
    word_vectors = words.hashes.view(np.int8).reshape(-1, 8)[:, :_DIMENSIONS]
    doc_vectors = np.stack(
        [reduce_segments(np.add, axis + 0.5, words.bounds) for axis in word_vectors.T],
        axis=1,
    )
    unit_vectors = doc_vectors / np.maximum(
        np.linalg.norm(doc_vectors, axis=1, keepdims=True), 1e-9
    )
    n_cells = 2**_BITS_PER_DIMENSION
    return hilbert_keys(
        np.minimum((unit_vectors + 1) / 2 * n_cells, n_cells - 1).astype(np.int64),
        _BITS_PER_DIMENSION,
    )


def _assign_blocks(texts: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Add each row's sort key (``place``) and range partition id (``block``)."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch[TEXT]):
                sub_batch = batch[rows]
                sort_keys = compute_curve_keys(
                    sub_batch[TEXT]
                ) << _TIE_BITS | sub_batch["draw"].to_numpy() & (2**_TIE_BITS - 1)
                blocks = np.searchsorted(boundaries, sort_keys, side="right").astype(
                    np.int32
                )
                yield sub_batch.append_column(
                    "place", pa.array(sort_keys)
                ).append_column("block", pa.array(blocks))

    return texts.mapInArrow(
        assign_batches,
        StructType([*texts.schema, *StructType.fromDDL("place long, block int")]),
    )


def _sample_block_boundaries(texts: DataFrame, config: PackingConfig) -> np.ndarray:
    """Return the sort keys at which blocks start, from a size-weighted hash sample of a few dozen documents per block.

    Unlike the boundaries from ``repartitionByRange``, these balance bytes rather than rows and are deterministic.
    """
    row_bytes = octet_length(TEXT) + 1
    n_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    parallelism = min(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_bytes // config.least_block_bytes,
    )
    n_blocks = max(parallelism, -(-n_bytes // config.most_block_bytes))
    no_boundaries = np.zeros(0, np.int64)
    if n_blocks <= 1:
        return no_boundaries
    sample = texts.filter(
        shiftrightunsigned("draw", 11) / 2**53
        < row_bytes * (n_blocks * _SAMPLES_PER_BLOCK / n_bytes)
    )
    sort_keys = np.sort(
        _assign_blocks(sample, no_boundaries)
        .select("place")
        .distinct()
        .toArrow()["place"]
        .to_numpy()
    )
    return (
        np.unique(sort_keys[np.arange(1, n_blocks) * len(sort_keys) // n_blocks])
        if len(sort_keys)
        else no_boundaries
    )


def _cut(
    documents: pa.RecordBatch,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    n_packed: int,
    sequence_length: int,
) -> pa.RecordBatch:
    """Split tokens into pieces at document and sequence boundaries, given ``n_packed`` tokens already in the block."""
    split_points = np.union1d(
        doc_offsets,
        np.arange(-n_packed % sequence_length, len(token_ids), sequence_length),
    )
    starts = split_points[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices, sequence_offsets = np.divmod(n_packed + starts, sequence_length)
    return pa.record_batch(
        {
            DOC_ID: documents[DOC_ID].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(split_points),
            "ids_crc32": pa.array(
                [
                    zlib.crc32(token_ids[start:end])
                    for start, end in zip(starts, split_points[1:])
                ],
                pa.int64(),
            ),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": documents["block"].to_numpy()[doc_indices].astype(np.int64)
            << 32
            | sequence_indices,
            "offset": sequence_offsets,
            "curve_key": documents["place"].to_numpy()[doc_indices] >> _TIE_BITS,
            "ids": to_binary_array(token_ids, split_points),
        }
    )
