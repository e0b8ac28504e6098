"""Split texts into segments of consecutive windows that share a minimizer (Schleimer et al., 2003; Roberts et al., 2004).

A window is any ``window_bytes`` consecutive bytes of a text. Its anchor (minimizer) is the leftmost k-gram of
``anchor_bytes`` bytes with the lowest hash. The anchor depends only on the window's bytes, so equal windows have equal
anchors at equal offsets, and a window whose anchor is not selected at any other position is unique.
"""

import numpy as np
import pyarrow as pa

from formbook.llm.arrays import (
    expand_row_indices,
    slice_by_size,
    row_sums,
    to_bytes,
    to_lists,
)

SEGMENTS_TYPE = "array<struct<start: int, windows: int, head: int, echo: int, anchor: long, head_hash: long>>"
"""A segment covers ``windows`` consecutive windows from ``start``. ``head`` is the number of bytes before its anchor;
``anchor`` and ``head_hash`` are the hashes of the anchor and of those bytes.

Text with a short period produces runs of identical segments. Only the first two of a run are emitted, and the
second one's ``echo`` is the total number of windows in the omitted segments.
"""

_WINDOWS_PER_STEP = 1 << 14
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


class TextSegmenter:
    """Computes the segments of each text in a batch. Working memory is independent of text length."""

    def __init__(self, window_bytes: int, anchor_bytes: int) -> None:
        self._window_bytes = window_bytes
        self._anchor_bytes = anchor_bytes
        max_length = 2 * _WINDOWS_PER_STEP + window_bytes
        self._powers = np.cumprod(
            np.full(max_length, _HASH_BASE, np.uint64)
        ) * np.uint64(_HASH_BASE)
        self._inverses = np.cumprod(
            np.full(max_length, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._positions = np.arange(max_length, dtype=np.uint64)

    def _cut(
        self, data: np.ndarray, chunk_starts: np.ndarray, chunk_ends: np.ndarray
    ) -> np.ndarray:
        """Segment the windows that start in each half-open chunk range. Return one array row per segment field."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            (data + np.uint64(1)) * self._powers[: len(data)], out=prefix_sums[1:]
        )

        def hash_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return (
                (prefix_sums[starts + lengths] - prefix_sums[starts])
                * self._inverses[starts]
            ).view(np.int64)

        kgram_hashes = (
            prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        )
        kgram_hashes *= self._inverses[: len(kgram_hashes)]
        sort_keys = (
            kgram_hashes & ~_LOW_32_BITS_MASK | self._positions[: len(kgram_hashes)]
        )
        minimizers = sliding_minimum(
            sort_keys, self._window_bytes - self._anchor_bytes + 1
        )

        boundaries = np.unique(
            np.concatenate(
                [
                    np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                    chunk_starts,
                    chunk_ends,
                ]
            )
        )
        within_text = (
            boundaries[:-1]
            < chunk_ends[np.searchsorted(chunk_starts, boundaries[:-1], "right") - 1]
        )
        starts, window_counts = (
            boundaries[:-1][within_text],
            np.diff(boundaries)[within_text],
        )
        anchors = (minimizers[starts] & _LOW_32_BITS_MASK).view(np.int64)

        content_hashes = hash_ranges(starts, window_counts + self._window_bytes - 1)
        same_as_previous = (content_hashes[1:] == content_hashes[:-1]) & (
            np.diff(starts) == window_counts[:-1]
        )
        is_emitted = np.ones(len(starts), bool)
        is_emitted[2:] = ~(same_as_previous[1:] & same_as_previous[:-1])
        emitted = np.flatnonzero(is_emitted)
        omitted_windows = (
            row_sums(window_counts, np.append(emitted, len(starts)))
            - window_counts[emitted]
        )
        starts, window_counts, anchors = (
            starts[emitted],
            window_counts[emitted],
            anchors[emitted],
        )
        head_lengths = anchors - starts
        return np.stack(
            [
                starts,
                window_counts,
                head_lengths,
                omitted_windows,
                kgram_hashes[anchors].view(np.int64),
                hash_ranges(starts, head_lengths),
            ]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return a ``SEGMENTS_TYPE`` list for each text, independent of the other texts in the batch."""
        data, offsets = to_bytes(texts.fill_null(""))
        window_counts = np.maximum(np.diff(offsets) - self._window_bytes + 1, 0)
        text_indices, chunk_indices = expand_row_indices(
            -(-window_counts // _WINDOWS_PER_STEP)
        )
        chunk_starts = offsets[text_indices] + chunk_indices * _WINDOWS_PER_STEP
        chunk_ends = np.minimum(
            chunk_starts + _WINDOWS_PER_STEP,
            offsets[text_indices] + window_counts[text_indices],
        )

        results = [np.zeros((6, 0), np.int64)]
        for batch in slice_by_size(
            np.diff(chunk_starts, append=len(data)), _WINDOWS_PER_STEP
        ):
            low = chunk_starts[batch][0]
            high = chunk_ends[batch][-1] + self._window_bytes - 1
            results.append(
                self._cut(
                    data[low:high], chunk_starts[batch] - low, chunk_ends[batch] - low
                )
            )
            results[-1][0] += low
        fields = np.concatenate(results, axis=1)
        list_offsets = np.searchsorted(fields[0], offsets)
        fields[0] -= np.repeat(offsets[:-1], np.diff(list_offsets))
        field_names = ["start", "windows", "head", "echo", "anchor", "head_hash"]
        return to_lists(
            pa.StructArray.from_arrays(
                [*fields[:4].astype(np.int32), *fields[4:]], field_names
            ),
            list_offsets,
        )
