"""Vectorised word tokenisation and hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunweave.llm.arrays import (
    counts_to_offsets,
    splitmix64,
    concat_ranges,
    get_bytes_and_offsets,
    reduce_segments,
)

_GAP, _LETTER, _MARK = 0, 1, 2
_SPACES = string.whitespace.encode()
_PUNCTUATION = string.punctuation.encode()
_WHITESPACE_SPLIT_TABLE = bytes(
    _GAP if byte in _SPACES else _LETTER for byte in range(256)
)
_PUNCTUATION_SPLIT_TABLE = bytes(
    _MARK if byte in _PUNCTUATION else byte_class
    for byte, byte_class in enumerate(_WHITESPACE_SPLIT_TABLE)
)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """The words of a batch of texts, stored in flat arrays.

    For each word, ``starts`` and ``ends`` hold its byte offsets in ``data``, ``hashes`` its 64-bit hash and
    ``heads`` its first eight bytes in little-endian order. Text ``i`` starts at byte ``byte_bounds[i]`` and
    at word ``bounds[i]``.
    """

    def __init__(self, data: bytes, byte_bounds: np.ndarray, byte_classes: np.ndarray):
        self.data, self.byte_bounds = data, byte_bounds
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = (byte_classes[1:] & byte_classes[:-1]) == _LETTER
        continues_word[byte_bounds] = False
        is_word_byte = byte_classes != _GAP
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, byte_bounds)
        self.counts = np.diff(self.bounds)
        self.heads, self.hashes = _hash_words(data, self.starts, self.ends)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, lowercasing ASCII letters only."""
        raw_bytes, byte_bounds = get_bytes_and_offsets(texts)
        data = raw_bytes.tobytes().lower()
        return cls(
            data,
            byte_bounds,
            np.frombuffer(data.translate(_WHITESPACE_SPLIT_TABLE), np.uint8),
        )

    @classmethod
    def with_punctuation_apart(cls, texts: pa.Array) -> "Words":
        """Split into lowercase words and single ASCII punctuation marks. Typographic quotes, dashes and spaces are delimiters."""
        raw_bytes, byte_bounds = get_bytes_and_offsets(pc.utf8_lower(texts))
        data = raw_bytes.tobytes()
        byte_classes = np.frombuffer(
            data.translate(_PUNCTUATION_SPLIT_TABLE), np.uint8
        ).copy()
        # In UTF-8, Latin-1 symbols start with C2 and general punctuation starts with E2 80.
        c2_offsets = np.flatnonzero(raw_bytes == 0xC2)
        e2_offsets = np.flatnonzero(raw_bytes == 0xE2)
        byte_classes[c2_offsets[:, None] + np.arange(2)] = _GAP
        byte_classes[
            e2_offsets[raw_bytes[e2_offsets + 1] == 0x80, None] + np.arange(3)
        ] = _GAP
        return cls(data, byte_bounds, byte_classes)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and per-text offsets. A shorter, non-empty text is one shingle."""
        shingle_counts = np.where(
            self.counts >= width, self.counts - width + 1, self.counts > 0
        )
        padded_starts = self.bounds[:-1] + width * np.arange(len(shingle_counts))
        padded = np.zeros(
            len(self.hashes) + width * (len(shingle_counts) + 1), np.uint64
        )
        padded[concat_ranges(padded_starts, self.counts)] = self.hashes
        shingle_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            shingle_hashes = (
                shingle_hashes * np.uint64(0x9E3779B97F4A7C15)
                + padded[shift : shift + len(shingle_hashes)]
            )
        return splitmix64(
            shingle_hashes[concat_ranges(padded_starts, shingle_counts)]
        ), counts_to_offsets(shingle_counts)

    def characters_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the texts given by ``text_indices``."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        text_starts = self.byte_bounds[text_indices]
        return (
            byte_offsets
            - text_starts
            - np.searchsorted(continuation_offsets, byte_offsets)
            + np.searchsorted(continuation_offsets, text_starts)
        )


def _hash_words(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's eight-byte prefix and a hash of the whole word, computed in eight-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(prefixes) + lengths.astype(np.uint64)

    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, n_tail_blocks)
    block_ids = concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        uint64_view[starts[word_ids] + 8 * block_ids]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - 8 * block_ids, 8)]
    )
    hashes[long_words] += reduce_segments(
        np.add,
        splitmix64(splitmix64(tail_blocks) + block_ids.astype(np.uint64)),
        counts_to_offsets(n_tail_blocks),
    )
    return prefixes, splitmix64(hashes)
