"""Vectorized CRC-32 hashing of word n-grams into buckets, without allocating a Python object per word."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.arrays import lengths_to_offsets, concat_ranges, to_binary, to_bytes
from formbook.llm.words import split_words

_LONG_WORD_BYTES = 48
_UINT32_MASK = 0xFFFFFFFF
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _UINT32_MASK) ^ _UINT32_MASK for byte in range(256)],
    np.uint32,
)

# Lowercases A-Z and maps non-alphanumeric ASCII characters to a space.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
        for byte in range(256)
    ],
    np.uint8,
)


def update_crc32(
    checksums: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute ``zlib.crc32`` over many byte ranges of ``data``, each continuing from its own running checksum.

    Short ranges are processed together, one byte per step. They are sorted by length, so the active ones form a suffix.
    """
    is_long = lengths > _LONG_WORD_BYTES
    steps = np.where(is_long, 0, lengths).astype(np.uint8)
    order = np.argsort(steps, kind="stable")
    states = ~checksums.take(order)
    positions = starts.take(order)
    for step, num_finished in enumerate(np.cumsum(np.bincount(steps))[:-1]):
        active = states[num_finished:]
        active[:] = _CRC_TABLE.take(
            active.astype(np.uint8) ^ data[step:].take(positions[num_finished:])
        ) ^ (active >> 8)
    updated = np.empty_like(checksums)
    updated[order] = ~states
    for row in np.flatnonzero(is_long):
        updated[row] = zlib.crc32(
            data[starts[row] : starts[row] + lengths[row]], int(checksums[row])
        )
    return updated


def hash_ngrams_to_buckets(
    texts: pa.Array, max_words: int, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``max_words``, yield the bucket of every space-joined n-gram and each text's offsets into them.

    A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A null text has no words.
    """
    raw_bytes, text_offsets = to_bytes(texts.fill_null(""))
    words, word_offsets = split_words(
        to_binary(_CASE_FOLD_TABLE.take(raw_bytes), text_offsets).view(pa.string())
    )
    data, byte_offsets = to_bytes(pc.binary_replace_slice(words, 0, 0, " "))
    starts = byte_offsets[:-1]
    lengths = np.diff(byte_offsets)
    checksums = update_crc32(
        np.zeros(len(words), np.uint32), data, starts + 1, lengths - 1
    )
    for shift in range(max_words):
        if shift:
            checksums = update_crc32(
                checksums[:-1], data, starts[shift:], lengths[shift:]
            )
        ngram_counts = np.maximum(np.diff(word_offsets) - shift, 0)
        yield checksums.take(
            concat_ranges(word_offsets[:-1], ngram_counts)
        ) % num_buckets, lengths_to_offsets(ngram_counts)
