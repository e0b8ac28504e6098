"""A bit-sliced index over one block of integer vectors (Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap that stores one bit of one attribute for every row, packed 64 rows per machine word. Weighted sums
of attributes and top-k queries are computed with bitwise operations on whole slices.
"""

from dataclasses import dataclass

import numpy as np

from formbook.llm.arrays import expand_row_indices

_WORDS_PER_BATCH = 512
"""Target number of bitmap words per batch of queries. Batching amortizes the overhead of each NumPy call."""


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sum bit and carries from carry-save adding bitmaps of equal significance. Overwrites the input."""
    carries = []
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        first = bitmaps[:third]
        second = bitmaps[third : 2 * third]
        last = bitmaps[2 * third : 3 * third]
        partial_sum = first ^ second
        first &= second
        first |= np.bitwise_and(partial_sum, last, out=second)
        last ^= partial_sum
        carries.append(first)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


@dataclass(frozen=True)
class BitSlices:
    """An index of rows sorted by id. ``slices[bit, attribute]`` stores that bit of ``value - lowest[attribute]``."""

    ids: np.ndarray
    lowest: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "BitSlices":
        """Build the index. Requires at least one row."""
        order = np.argsort(ids, kind="stable")
        min_values = vectors.min(axis=0)
        deltas = np.ascontiguousarray((vectors[order] - min_values).T)
        bits = range(max(int(deltas.max()).bit_length(), 1))
        return cls(
            ids[order],
            min_values,
            np.stack([_pack_bits((deltas >> bit & 1).astype(bool)) for bit in bits]),
        )

    def weighted_sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return each query's inner products as bit slices, lowest bit first, offset by a constant to be non-negative.

        Uses shift-and-add: each set bit of a weight adds the attribute's shifted slices, complemented if the weight
        is negative.
        """
        num_bits, num_attrs, num_words = self.slices.shape
        zero_index = 2 * num_attrs
        terms = np.concatenate(
            [self.slices, ~self.slices, np.zeros((num_bits, 1, num_words), np.uint64)],
            axis=1,
        )
        signed_indices = np.arange(num_attrs) + num_attrs * (weights < 0)
        magnitudes = np.abs(weights)
        term_indices = []
        for shift in range(max(int(magnitudes.max()).bit_length(), 1)):
            is_set = magnitudes >> shift & 1
            term_indices.append(
                np.sort(np.where(is_set, signed_indices, zero_index))[
                    :, : is_set.sum(axis=1).max()
                ].T
            )

        sums, carries = [], []
        while len(sums) < num_bits + len(term_indices) - 1 or carries:
            bit = len(sums)
            shifted = [
                terms[bit - shift][idx]
                for shift, idx in enumerate(term_indices)
                if 0 <= bit - shift < num_bits
            ]
            sum_slice, carries = _carry_save_add(np.concatenate(shifted + carries))
            sums.append(sum_slice)
        return sums

    def _constants(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-query offset to add to ``weighted_sums`` to recover the true inner products."""
        return weights @ self.lowest + np.minimum(weights, 0).sum(axis=1) * (
            2 ** len(self.slices) - 1
        )

    def _best(self, query_ids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        sums = self.weighted_sums(weights)
        tied = _pack_bits(self.ids != query_ids[:, None])
        selected = np.zeros_like(tied)
        for bitmap in reversed(sums):
            candidates = selected | (tied & bitmap)
            exceeds_k = (_popcount(candidates) > k)[:, None]
            selected = np.where(exceeds_k, selected, candidates)
            tied &= np.where(exceeds_k, bitmap, ~bitmap)

        # Rows that are still tied have exactly equal sums, so fill the remaining top-k slots by smallest id.
        tied_query, tied_row = np.nonzero(_unpack_bits(tied))
        in_top_k = (
            expand_row_indices(_popcount(tied))[1]
            < (k - _popcount(selected))[tied_query]
        )
        query, row = np.concatenate(
            [
                np.nonzero(_unpack_bits(selected)),
                [tied_query[in_top_k], tied_row[in_top_k]],
            ],
            axis=1,
        )
        word = row // 64
        bit = (row % 64).astype(np.uint64)
        score_bits = np.stack(
            [bitmap[query, word] >> bit & 1 for bitmap in sums], axis=1
        ).astype(np.int64)
        shifts = np.arange(len(sums))
        if (
            np.abs(
                score_bits @ 2.0**shifts + self._constants(weights.astype(float))[query]
            ).max(initial=0)
            >= 2.0**63
        ):
            raise OverflowError(
                "an inner product does not fit 64 bits; quantize with a smaller scale"
            )
        scores = (score_bits << shifts).sum(axis=1) + self._constants(weights)[query]
        return np.stack([query_ids[query], self.ids[row], scores])

    def top(self, query_ids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Return query ids, row ids and scores of each query's top ``k`` rows.

        Rows with the query's own id are excluded, and ties are broken by the smaller id.
        """
        batch_size = max(_WORDS_PER_BATCH // self.slices.shape[2], 1)
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(weights), batch_size)
        )
        return np.concatenate(
            [self._best(query_ids[batch], weights[batch], k) for batch in batches],
            axis=1,
        )
