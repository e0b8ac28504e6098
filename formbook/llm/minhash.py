"""MinHash with tensored LSH banding (Andoni and Indyk, 2006), and exact intersection sizes of shingle sets."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from formbook.llm.arrays import (
    lengths_to_offsets,
    expand_row_indices,
    splitmix64,
    slice_by_size,
    concat_ranges,
    row_sums,
    to_lists,
)
from formbook.llm.words import build_shingle_sets

SKETCH_TYPE = "struct<size: long, digest: binary, halves: array<long>>"

_MATRIX_CELLS = 1 << 20
_COMMON_SHARE = 1 / 16


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding with ``halves`` half keys of ``rows`` minhashes each. Each pair of half keys keys one hash table.

    The defaults produce 190 tables with 6-minhash keys from only 60 minhashes; standard banding would need 1,140.
    The false negative rate is about 1 in 80,000 at a Jaccard similarity of 0.8, and 1 in 5 million at 0.85.
    """

    halves: int = 20
    rows: int = 3

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match on fewer than two half keys."""
        match_probability = similarity**self.rows
        return (
            1 - match_probability
        ) ** self.halves + self.halves * match_probability * (
            1 - match_probability
        ) ** (
            self.halves - 1
        )

    def half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of half keys per set, or zeros for an empty set. Each half key is salted with its index."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        permuted = np.empty(len(shingles), np.uint32)
        values = shingles.astype(np.uint32) | np.uint32(1)
        seeds = np.arange(1, self.halves * self.rows + 1, dtype=np.uint64).reshape(
            self.halves, self.rows
        )
        keys = np.zeros((len(non_empty), self.halves), np.uint64)
        for half_index, multipliers in enumerate(
            splitmix64(seeds).astype(np.uint32) | np.uint32(1)
        ):
            key = np.full(len(starts), half_index << 32, np.uint64)
            for multiplier in multipliers:
                key = splitmix64(
                    key
                    + np.minimum.reduceat(
                        np.multiply(values, multiplier, out=permuted), starts
                    )
                )
            keys[non_empty, half_index] = key
        return keys.view(np.int64)

    def sketch(self, texts: pa.Array, shingle_words: int) -> pa.Array:
        """Return each text's shingle set size, a digest for detecting identical sets, and its half keys."""
        shingles, offsets = build_shingle_sets(texts, shingle_words)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets.tolist())
        ]
        halves = to_lists(
            self.half_keys(shingles, offsets).ravel(),
            self.halves * np.arange(len(texts) + 1),
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, halves], ["size", "digest", "halves"]
        )


def iter_weighted_overlaps(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``left``, each with the matrix of its weighted overlaps with every set in ``right``.

    Each set is a list of ``token`` and ``weight`` structs. Tokens that are frequent on both sides are matched by
    multiplying incidence matrices; the rest are matched through an inverted index.
    """
    left_sizes, right_sizes = (
        sets.value_lengths().to_numpy() for sets in (left, right)
    )
    left_rows = expand_row_indices(left_sizes)[0]
    right_rows = expand_row_indices(right_sizes)[0]
    left_offsets = lengths_to_offsets(left_sizes)
    encoded = pa.concat_arrays(
        [sets.flatten().field("token") for sets in (left, right)]
    ).dictionary_encode()
    left_tokens, right_tokens = np.split(encoded.indices.to_numpy(), [len(left_rows)])
    vocab_size = len(encoded.dictionary)
    left_counts, right_counts = (
        np.bincount(tokens, minlength=vocab_size)
        for tokens in (left_tokens, right_tokens)
    )
    is_common = (left_counts > _COMMON_SHARE * len(left)) & (
        right_counts > _COMMON_SHARE * len(right)
    )
    weights = left.flatten().field("weight").to_numpy()
    column_indices = lengths_to_offsets(is_common)

    def build_incidence_matrix(
        num_rows: int, rows: np.ndarray, tokens: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((num_rows, column_indices[-1]))
        mask = is_common[tokens]
        matrix[rows[mask], column_indices[tokens[mask]]] = values[mask]
        return matrix

    left_matrix = build_incidence_matrix(len(left), left_rows, left_tokens, weights)
    right_matrix = build_incidence_matrix(
        len(right), right_rows, right_tokens, np.ones(len(right_rows))
    )
    postings = right_rows[np.argsort(right_tokens)]
    posting_starts = lengths_to_offsets(right_counts)[left_tokens]
    posting_lengths = np.where(is_common, 0, right_counts)[left_tokens]
    for row_slice in slice_by_size(
        row_sums(posting_lengths, left_offsets) + len(right), _MATRIX_CELLS
    ):
        token_slice = slice(left_offsets[row_slice.start], left_offsets[row_slice.stop])
        overlaps = left_matrix[row_slice] @ right_matrix.T
        flat_indices = np.repeat(
            (left_rows[token_slice] - row_slice.start) * len(right),
            posting_lengths[token_slice],
        )
        flat_indices += postings[
            concat_ranges(posting_starts[token_slice], posting_lengths[token_slice])
        ]
        np.add.at(
            overlaps.ravel(),
            flat_indices,
            np.repeat(weights[token_slice].astype(float), posting_lengths[token_slice]),
        )
        yield row_slice, overlaps
