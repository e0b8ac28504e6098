"""Detect benchmark items in a batch of texts with sliding-window SimHash, verified by weighted shingle overlap.

Each item is indexed by the fingerprints of all its windows of one size: the largest predefined size that fits the item
with a 25% margin. Documents are fingerprinted at these sizes at every word position, so a quotation is found wherever
it starts: a verbatim copy has the same fingerprints as the item, and a lightly edited copy has similar ones. A window
is skipped only if no item shingle occurs nearby, since any candidate it produced would have a similarity of zero.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.arrays import lengths_to_offsets, concat_ranges, to_binary, to_bytes
from formbook.llm.simhash import MAX_WEIGHT, MAX_WINDOW, HammingIndex, RollingSimHash
from formbook.llm.words import hash_ngrams, hash_words, split_words

LEAKS_TYPE = (
    "array<struct<item_id: long, similarity: double, first_word: long, end_word: long>>"
)
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "first_word": pa.int64(),
            "end_word": pa.int64(),
        }
    )
)

UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
)
"""Scripts written without spaces between words. Each of their characters is treated as a word."""

_UNSPACED_SCRIPT_PATTERN = (
    "([" + "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS) + "])"
)
_MIN_THREE_BYTE_LEAD = 0xE0

# 1, 2, 3, 4, 6, 8, 12, 16, 24 and so on.
_WINDOW_SIZES = sorted(
    {
        size
        for power in range(13)
        for size in (1 << power, 3 << power)
        if size <= MAX_WINDOW
    }
)
_WORDS_PER_BATCH = 1 << 13
_WINDOW_WORDS_PER_LOOKUP = 1 << 15
_PREFILTER_BITS = 20
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. An item has leaked if a document span of about its length reaches ``min_similarity``.

    Similarity is the weighted fraction of the item's ``shingle_words``-word shingles, including duplicates, that also
    occur in the span. An item shorter than that is a single shingle and must match exactly; ``min_item_words`` skips
    items too short to be evidence of a leak. Words are weighted by byte length, capped at 8, to downweight function
    words. Windows are compared if their 64-bit fingerprints are within Hamming distance ``radius``. ``index_entries``
    caps the index size per task; larger benchmarks are searched in multiple blocks.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    index_entries: int = 1 << 25
    min_item_words: int = 1


def _window_size(item_length: int) -> int:
    return max(
        size for size in _WINDOW_SIZES if size + max(size // 4, 1) - 1 <= item_length
    )


def _padding_words(item_length: int) -> int:
    """Return the number of words added to each side of a compared span to allow for insertions."""
    return item_length // 8


class TokenizedTexts:
    """Texts tokenized into lowercased alphanumeric words, stored as hashes and weights."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = to_bytes(pc.utf8_lower(texts.fill_null("")))
        normalized = to_binary(_PUNCTUATION_TO_SPACE.take(data), offsets).view(
            pa.string()
        )
        normalized = pc.replace_substring_regex(normalized, r"[^\pL\pM\pN ]", " ")
        if data.max(initial=0) >= _MIN_THREE_BYTE_LEAD:
            normalized = pc.replace_substring_regex(
                normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 "
            )
        words, self.bounds = split_words(normalized)
        self.hashes = hash_words(words)
        self.weights = np.minimum(
            pc.binary_length(words).to_numpy(), MAX_WEIGHT
        ).astype(np.uint8)


class Item(NamedTuple):
    """A benchmark item: its ``row`` index, its words, and the sorted hashes of its distinct ``width``-word shingles."""

    row: int
    hashes: np.ndarray
    weights: np.ndarray
    width: int
    shingles: np.ndarray
    shingle_counts: np.ndarray
    shingle_weights: np.ndarray

    @property
    def total_weight(self) -> int:
        """Total weight of all shingles, including duplicates."""
        return int(self.shingle_counts @ self.shingle_weights)

    def telltale_shingles(self, min_similarity: float) -> np.ndarray:
        """Return the smallest set of shingles such that every leak contains at least one of them.

        These are the highest-weighted shingles, which also tend to be rare.
        """
        weights = self.shingle_counts * self.shingle_weights
        order = np.argsort(weights)
        return self.shingles[
            order[np.cumsum(weights[order]) / self.total_weight >= min_similarity]
        ]

    def best_match(
        self, hashes: np.ndarray, min_start: int, max_start: int
    ) -> tuple[float, int, int]:
        """Return the best similarity over start positions ``min_start`` to ``max_start``, and the matched word range.

        A shingle occurrence counts toward a start position if that position's span contains it, and contains fewer
        earlier occurrences than the item has in total. These start positions form a contiguous range, so a single
        cumulative sum gives the overlap weight at every start position.
        """
        padding = _padding_words(len(self.hashes))
        length = len(self.hashes)
        offset = max(min_start - padding, 0)
        text_shingles = hash_ngrams(
            hashes[offset : max_start + length + padding], self.width
        )
        shingle_ids = np.searchsorted(self.shingles, text_shingles).clip(
            max=len(self.shingles) - 1
        )
        positions = np.flatnonzero(self.shingles[shingle_ids] == text_shingles)
        positions = positions[np.argsort(shingle_ids[positions], kind="stable")]
        shingle_ids = shingle_ids[positions]
        positions = positions + offset

        lag_idx = np.arange(len(positions)) - self.shingle_counts[shingle_ids]
        has_lag = (lag_idx >= 0) & (
            shingle_ids.take(lag_idx, mode="clip") == shingle_ids
        )
        starts = np.where(
            has_lag, positions.take(lag_idx, mode="clip") + padding + 1, min_start
        )
        starts = (
            np.maximum(starts, positions + self.width - length - padding).clip(
                min_start, max_start + 1
            )
            - min_start
        )
        ends = np.maximum(
            np.minimum(positions + padding, max_start) + 1 - min_start, starts
        )
        weights = self.shingle_weights[shingle_ids]
        n_bins = max_start - min_start + 2
        overlap = np.cumsum(
            np.bincount(starts, weights, n_bins) - np.bincount(ends, weights, n_bins)
        )
        best_idx = overlap.argmax()
        if not len(
            matched_positions := positions[(starts <= best_idx) & (best_idx < ends)]
        ):
            return 0.0, 0, 0
        return (
            overlap[best_idx] / self.total_weight,
            matched_positions.min(),
            matched_positions.max() + self.width,
        )


def iter_searchable_items(texts: pa.Array, config: LeakSearchConfig) -> Iterator[Item]:
    """Yield an ``Item`` for each text that has at least ``min_item_words`` words, skipping texts with none."""
    words = TokenizedTexts(texts)
    for row in np.flatnonzero(
        np.diff(words.bounds) >= max(config.min_item_words, 1)
    ).tolist():
        span = slice(*words.bounds[row : row + 2])
        hashes = words.hashes[span]
        cum_weights = lengths_to_offsets(words.weights[span])
        width = min(config.shingle_words, len(hashes))
        shingles, starts, counts = np.unique(
            hash_ngrams(hashes, width), return_index=True, return_counts=True
        )
        yield Item(
            row,
            hashes,
            words.weights[span],
            width,
            shingles,
            counts,
            cum_weights[starts + width] - cum_weights[starts],
        )


class _WindowIndex:
    """Index of the distinct window fingerprints and shingles of items with the same window size and shingle width."""

    def __init__(self, items: list[Item], size: int, radius: int) -> None:
        def get_fingerprints(item: Item) -> np.ndarray:
            starts = np.arange(len(item.hashes) - size + 1)
            return np.unique(
                RollingSimHash(item.hashes, item.weights).fingerprints(starts, size)
            )

        fingerprints = list(map(get_fingerprints, items))
        max_length = max(len(item.hashes) for item in items)
        self._items = items
        self._owners = np.repeat(np.arange(len(items)), list(map(len, fingerprints)))
        self._index = HammingIndex(np.concatenate(fingerprints), radius)
        self._shingles = np.unique(np.concatenate([item.shingles for item in items]))
        self._size = size
        self._reach = max_length + _padding_words(max_length)

    def _stretches(
        self, offsets: np.ndarray, positions: np.ndarray, shingles: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, start and end of the merged, disjoint spans around shingles that occur in an item."""
        positions = positions[
            self._shingles.take(np.searchsorted(self._shingles, shingles), mode="clip")
            == shingles
        ]
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        starts = np.maximum(positions - self._reach, offsets[text_idx])
        ends = np.minimum(positions + self._reach, offsets[text_idx + 1])
        is_span_start = np.ones(len(positions), bool)
        is_span_start[1:] = starts[1:] >= ends[:-1]
        return (
            text_idx[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )

    def _near_windows(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[Item, np.ndarray]]:
        """Yield each item with a window within the Hamming radius, and the sorted indices of the matching fingerprints.

        Fingerprints are deduplicated before the lookup.
        """
        distinct, inverse = np.unique(fingerprints, return_inverse=True)
        match_masks = defaultdict(lambda: np.zeros(len(distinct), bool))
        # Longer windows match more of their neighbouring windows, so look them up in smaller batches.
        batch_size = _WINDOW_WORDS_PER_LOOKUP // self._size
        for start in range(0, len(distinct), batch_size):
            query_idx, entry_idx = self._index.within_radius(
                distinct[start : start + batch_size]
            )
            item_indices = self._owners[entry_idx]
            for item_idx in np.flatnonzero(np.bincount(item_indices)):
                match_masks[item_idx][
                    start + query_idx[item_indices == item_idx]
                ] = True
        return (
            (self._items[item_idx], np.flatnonzero(mask[inverse]))
            for item_idx, mask in match_masks.items()
        )

    def candidates(
        self, words: TokenizedTexts, shingle_positions: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[int, Item, int, int]]:
        """Yield (text index, item, min start, max start) for start ranges where the item covers a matching window."""
        span_text_idx, starts, ends = self._stretches(
            words.bounds, shingle_positions, shingles
        )
        text_idx = np.repeat(span_text_idx, ends - starts)
        positions = concat_ranges(starts, ends - starts)
        window_fits = positions + self._size <= np.repeat(ends, ends - starts)
        for batch_start in range(0, len(positions), _WORDS_PER_BATCH):
            word_idx = positions[
                batch_start : batch_start + _WORDS_PER_BATCH + self._size
            ]
            windows = np.flatnonzero(
                window_fits[batch_start : batch_start + _WORDS_PER_BATCH]
            )
            fingerprints = RollingSimHash(
                words.hashes[word_idx], words.weights[word_idx]
            ).fingerprints(windows, self._size)
            for item, hits in self._near_windows(fingerprints):
                hits = batch_start + windows[hits]
                slack = len(item.hashes) - self._size
                is_gap = (np.diff(positions[hits]) > slack + 1) | (
                    np.diff(text_idx[hits]) > 0
                )
                for group in np.split(hits, np.flatnonzero(is_gap) + 1):
                    group_text_idx = text_idx[group[0]]
                    first_hit, last_hit = (
                        positions[group[[0, -1]]] - words.bounds[group_text_idx]
                    )
                    yield group_text_idx, item, first_hit - slack, last_hit


class LeakFinder:
    """Indexes one block of benchmark items and searches batches of texts for them."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        self._min_similarity = config.min_similarity
        self._ids = items["item_id"].to_pylist()
        # Bitmap prefilter over item shingles, with no false negatives and few false positives.
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        item_groups = defaultdict(list)
        for item in iter_searchable_items(items["text"].combine_chunks(), config):
            self._sieve[item.shingles >> (64 - _PREFILTER_BITS)] = True
            item_groups[item.width, _window_size(len(item.hashes))].append(item)
        self._indexes = defaultdict(list)
        for (width, size), group in item_groups.items():
            self._indexes[width].append(_WindowIndex(group, size, config.radius))

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, Item, int, int]]:
        for width, indexes in self._indexes.items():
            shingles = hash_ngrams(words.hashes, width)
            positions = np.flatnonzero(
                self._sieve.take((shingles >> (64 - _PREFILTER_BITS)).view(np.int64))
            )
            for index in indexes:
                yield from index.candidates(words, positions, shingles[positions])

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the best match of each leaked item in each text. Ties go to the earliest match."""
        words = TokenizedTexts(texts)
        best_matches = [{} for _ in range(len(texts))]
        for i, item, min_start, max_start in self._candidates(words):
            hashes = words.hashes[slice(*words.bounds[i : i + 2])]
            best_score = best_matches[i].get(item.row, (0.0,))[0]
            if (
                best_score < 1
                and (match := item.best_match(hashes, min_start, max_start))[0]
                > best_score
            ):
                best_matches[i][item.row] = match
        leaks = [
            [
                (self._ids[row], *match)
                for row, match in matches.items()
                if match[0] >= self._min_similarity
            ]
            for matches in best_matches
        ]
        return pa.array(leaks, _LEAKS_ARROW_TYPE)
