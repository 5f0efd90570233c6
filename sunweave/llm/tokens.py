"""Batch tokenization that encodes each distinct word in a batch only once."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sunweave.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    iter_text_slices,
)

# Larger batches contain more repeated words, so dictionary encoding saves more work.
BYTES_PER_DICTIONARY = 24 * 2**20

_WORDS_PER_CALL = 128


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class BatchEncoder:
    """A batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the boundary before a space followed by a visible character. Texts are split
    there and the words deduplicated, which saves most of the work. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threads, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._cuts_at_spaces = _is_plain_byte_level(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Bytes guaranteed to start a visible character. Excludes the first bytes of Unicode spaces and added tokens.
        self._is_visible = np.arange(256) > 0x20
        self._is_visible[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        self._is_visible[
            [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = False

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, flat token ids, per-text offsets) for each slice of ``texts``, treating nulls as empty."""
        texts = texts.fill_null("")
        if not self._cuts_at_spaces:
            yield from (
                (rows, *self._encode_whole(texts[rows]))
                for rows in iter_text_slices(texts)
            )
            return
        for batch in iter_text_slices(texts, BYTES_PER_DICTIONARY):
            slices = [
                slice(batch.start + rows.start, batch.start + rows.stop)
                for rows in iter_text_slices(texts[batch])
            ]
            words, text_offsets = zip(*(self._cut(texts[rows]) for rows in slices))
            dict_encoded = pa.chunked_array(words).dictionary_encode()
            dictionary = (
                dict_encoded.chunks[-1].dictionary
                if dict_encoded.num_chunks
                else words[0]
            )
            ids, id_offsets = self._encode_words(dictionary)
            chunks = (chunk for chunk in dict_encoded.chunks if len(chunk))
            for rows, offsets in zip(slices, text_offsets):
                word_indices = (
                    next(chunks).indices.to_numpy()
                    if offsets[-1]
                    else np.zeros(0, np.int32)
                )
                starts = id_offsets[word_indices]
                counts = id_offsets[word_indices + 1] - starts
                yield rows, ids[concat_ranges(starts, counts)], counts_to_offsets(
                    counts
                )[offsets]

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark spaces followed by a visible character in the same string. The mask has an extra entry for the end."""
        is_word_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_word_start[spaces] = self._is_visible[data[spaces + 1]]
        is_word_start[offsets[1:] - 1] = False
        return is_word_start

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = self._word_starts(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words concatenated into longer strings, then recover per-word offsets from token byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        joins_previous = self._word_starts(data, offsets)[offsets]
        joins_previous[::_WORDS_PER_CALL] = False
        strings = to_binary_array(data, offsets[~joins_previous]).cast(pa.string())
        ids = np.concatenate(
            [
                self._encode_whole(strings[rows])[0]
                for rows in iter_text_slices(strings, 2**17)
            ]
        )
        return ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        offsets = counts_to_offsets([len(encoding) for encoding in encodings])
        ids = np.empty(offsets[-1], np.int32)
        for encoding, (start, end) in zip(encodings, pairwise(offsets)):
            ids[start:end] = encoding.ids
        return ids, offsets


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer.items()
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
