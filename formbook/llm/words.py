"""Split and hash the texts of an Arrow batch without creating a Python object per word."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.arrays import (
    lengths_to_offsets,
    expand_row_indices,
    splitmix64,
    slice_by_size,
    concat_ranges,
    row_sums,
    to_bytes,
)

SMALL_SLICE_BYTES = 1 << 19
"""Slice size for operations on every word, small enough that the arrays stay in the CPU cache."""

LARGE_SLICE_BYTES = 1 << 22
"""Slice size for operations on distinct words. Most words repeat within a slice, and its arrays take about 30 MB."""

MAX_BUFFERED_COUNTS = 1 << 20
"""Number of word counts a task buffers before merging and flushing them."""

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts, about ``max_bytes`` each, so memory use is independent of batch size."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's offsets. Null texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def index_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the words. Return the dictionary, the indices, and each text's offsets into the indices."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def count_words(
    labelled_texts: Iterable[tuple[str, pa.Array]],
) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Yield ``(label, distinct words, counts)`` for ASCII-lowercased texts. A label may be yielded more than once."""
    buffered_counts = defaultdict(list)

    def flush() -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        for label in list(buffered_counts):
            partial_counts = pa.concat_arrays(buffered_counts.pop(label))
            words = partial_counts.field("values").dictionary_encode()
            yield label, words.dictionary, np.bincount(
                words.indices, partial_counts.field("counts")
            ).astype(np.int64)

    buffer_size = 0
    for label, texts in labelled_texts:
        for text_slice in iter_text_slices(texts, LARGE_SLICE_BYTES):
            buffered_counts[label].append(
                split_words(pc.ascii_lower(texts[text_slice]))[0].value_counts()
            )
            buffer_size += len(buffered_counts[label][-1]) + 1
            if buffer_size >= MAX_BUFFERED_COUNTS:
                yield from flush()
                buffer_size = 0
    yield from flush()


class WordMemo:
    """Memoizes ``compute`` per word. The cache is cleared once it holds more than ``capacity`` words."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the cached values and each word's index into them. Only cache misses are computed."""
        num_cached = len(self._words) if len(self._words) <= self._capacity else 0
        encoded = pa.concat_arrays(
            [self._words[:num_cached], words.cast(pa.string())]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._values = pa.concat_arrays(
            [self._values[:num_cached], self._compute(self._words[num_cached:])]
        )
        return self._values, encoded.indices.to_numpy()[num_cached:]


class DirectMappedWordCache:
    """Caches the ``width`` values that ``compute`` returns per word, in ``num_slots`` slots keyed by a 64-bit hash.

    A new word evicts whichever word occupies its slot, so frequent words tend to stay cached and lookups take
    constant time.
    """

    def __init__(
        self, compute: Callable[[pa.Array], np.ndarray], num_slots: int, width: int
    ) -> None:
        self._compute = compute
        self._owners = np.zeros(num_slots, np.uint64)
        self._values = np.zeros((num_slots, width))

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return one row of values per word. Cache misses are deduplicated before they are computed."""
        hashes = hash_words(words)
        slots = (hashes % len(self._owners)).view(np.int64)
        values = self._values.take(slots, axis=0)
        misses = np.flatnonzero(self._owners.take(slots) != hashes)
        if len(misses):
            encoded = words.take(misses).dictionary_encode()
            values[misses] = self._compute(encoded.dictionary).take(
                encoded.indices.to_numpy(), axis=0
            )
            self._owners[slots[misses]] = hashes[misses]
            inserted = misses[self._owners.take(slots[misses]) == hashes[misses]]
            self._values[slots[inserted]] = values.take(inserted, axis=0)
        return values


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, reading eight bytes at a time."""
    data, offsets = to_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) // 8
    word_indices, chunk_indices = expand_row_indices(extra_chunk_counts)
    word_indices = long_indices[word_indices]
    byte_offsets = 8 * (chunk_indices + 1)
    chunks = (
        uint64_view[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_indices] += row_sums(
        splitmix64(splitmix64(chunks) + byte_offsets.view(np.uint64)),
        lengths_to_offsets(extra_chunk_counts),
    )
    return splitmix64(hashes)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` consecutive word hashes. The result is indexed by start position."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_ngrams]
    for shift in range(1, width):
        combined = combined * _ODD_MULTIPLIER + hashes[shift : shift + num_ngrams]
    return splitmix64(combined)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each ASCII-lowercased text's ``width``-word shingles, and their offsets.

    A text with fewer than ``width`` words produces a single shingle, and a text without words produces none.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(word_offsets)
    starts = word_offsets[:-1] + width * np.arange(len(lengths))
    padded_hashes = np.zeros(len(words) + width * len(lengths), np.uint64)
    padded_hashes[concat_ranges(starts, lengths)] = hash_words(words)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = hash_ngrams(padded_hashes, width)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )
