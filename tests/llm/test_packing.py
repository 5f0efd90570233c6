"""Tests that sequence packing preserves token ids exactly and places similar documents next to each other."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunweave.llm import queries
from sunweave.llm.packing import PackingConfig, assemble_sequences, pack_documents
from sunweave.llm.tokens import BatchEncoder, read_tokenizer
from tests.builders import get_physical_plan
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    with_clashing_columns,
)

WHITESPACE_CHARS = "     \n\t\r\x00\x1c\x85\xa0" + "".join(
    map(chr, (0x1680, 0x2003, 0x2028, 0x3000))
)
FRAGMENTS = [*WHITESPACE_CHARS, *"aZé日😀7.<'", "the", "'s", "<|endoftext|>"]
SMALL_PACKING = PackingConfig(sequence_length=64, least_block_bytes=1)


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[BatchEncoder, Tokenizer]:
    return BatchEncoder(read_tokenizer(request.param)), Tokenizer.from_str(
        read_tokenizer(request.param)
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        max_size=8,
    )
)
def test_encoding_distinct_words_matches_encoding_full_texts(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        ids[start:end].tolist()
        for _, ids, offsets in encoder.encode(pa.array(texts, pa.string()))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_documents(pieces: list, sequence_length: int) -> list[tuple]:
    """Return (doc_id, token count, token ids) per document, checking sequences and documents for gaps and overlaps."""
    tokens_per_sequence, docs = defaultdict(int), []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == tokens_per_sequence[piece.sequence_id]
            and piece.offset + piece.length <= sequence_length
        )
        assert (
            piece.ids_crc32 == zlib.crc32(piece.ids)
            and len(piece.ids) == 4 * piece.length > 0
        )
        tokens_per_sequence[piece.sequence_id] += piece.length
        if piece.start == 0:
            docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (docs[-1][0], len(docs[-1][2]))
        docs[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert sum(size < sequence_length for size in tokens_per_sequence.values()) <= len(
        {sequence_id >> 32 for sequence_id in tokens_per_sequence}
    )
    return docs


def test_packing_round_trips_all_token_ids(spark, definition):
    rows = [
        *((n, generate_text(n, n * 7 % 300)) for n in range(60)),
        *make_edge_case_rows(),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    pieces = pack_documents(
        docs_df, definition, PackingConfig(least_block_bytes=1)
    ).collect()
    encodings = Tokenizer.from_str(definition).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = [
        (doc_id, len(encoding) + 1, [*encoding.ids, 1])
        for (doc_id, _), encoding in zip(rows, encodings)
    ]
    assert normalize_rows(unpack_documents(pieces, 2048)) == normalize_rows(expected)


def test_spreads_duplicates_across_blocks_deterministically_in_one_shuffle(
    spark, definition
):
    docs_df = make_documents_df(spark, [(n, generate_text(0, 30)) for n in range(1200)])
    packed_df = pack_documents(docs_df, definition, SMALL_PACKING)
    assert get_physical_plan(packed_df).count("Exchange ") == 1
    pieces = packed_df.collect()
    assert (
        np.bincount([piece.sequence_id >> 32 for piece in pieces]).max()
        < len(pieces) / 5
    )
    assert normalize_rows(pieces) == normalize_rows(
        pack_documents(docs_df.repartition(3), definition, SMALL_PACKING).collect()
    )


def test_same_topic_documents_are_adjacent(spark, definition):
    rows = [
        (n, " ".join(f"{word}{n % 5}" for word in generate_text(n, 600).split()))
        for n in range(150)
    ]
    topics = [
        doc_id % 5
        for doc_id, *_ in unpack_documents(
            pack_documents(make_documents_df(spark, rows), definition).collect(), 2048
        )
    ]
    assert np.mean(np.diff(topics) == 0) > 0.6


def test_sequences_are_assembled_and_padded(spark, definition):
    pieces_df = pack_documents(
        make_documents_df(spark, [(n, generate_text(n, 20)) for n in range(5)]),
        definition,
        PackingConfig(64),
    )
    token_ids = [
        token for *_, ids in unpack_documents(pieces_df.collect(), 64) for token in ids
    ]
    sequences = (
        assemble_sequences(pieces_df, 64, pad_id=70_000)
        .orderBy("sequence_id")
        .collect()
    )
    padded_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert padded_ids.tolist() == token_ids + [70_000] * (-len(token_ids) % 64)
    assert sum(row.n_tokens for row in sequences) == len(token_ids)


def test_handles_empty_input(spark, definition):
    assert pack_documents(make_documents_df(spark, []), definition).collect() == []


def test_sample_corpus_needs_little_padding(spark, data_dir):
    sizes = [
        size
        for _, size in queries.packed_pieces(spark, data_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    ]
    assert max(sizes) == 2048 and sum(sizes) > 0.98 * 2048 * len(sizes)
