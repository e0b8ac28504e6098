"""A hashed maximum-entropy sequence model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

P(token | context) is the product of the softmax probabilities along the token's path through a tree: its class, its
nested subclasses and finally the word itself. Each logit is a count-based log prior plus one weight per context
feature. Each (feature, node) pair is hashed to one row of the weight table. Every word therefore has its own weight
for every feature, and each softmax is normalized exactly over 16 terms. With zero weights this is the unigram model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from formbook.llm.arrays import (
    lengths_to_offsets,
    expand_row_indices,
    splitmix64,
    slice_by_size,
    concat_ranges,
)
from formbook.llm.word_classes import BRANCHING_FACTOR, WordClasses

WORD_CONTEXTS = ((1,), (1, 2), (2,))
"""Lookback distances of the word features: bigram, trigram and skip bigram."""

CLASS_CONTEXT = (1, 2, 3)
"""Lookback distances of the word-class feature."""

RELATIVE_RATES = (0.2, 0.2, 0.2, 1.0)
"""Learning rate multipliers for the four features. The word features are sparse and would otherwise overfit."""

DAMPING = 2.0
"""How much each use of a row in a mini-batch reduces its step size. Bounds the four features' combined curvature."""

_BATCH_BITS = 11
_CHOICES_PER_BATCH = 1 << _BATCH_BITS
_TOKENS_PER_CHUNK = 1 << 15
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_CACHE_LINE_BYTES = 64


def hash_context_features(
    tokens: np.ndarray, classes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each token's context hashes, one row per feature. Contexts never cross text boundaries."""
    positions = expand_row_indices(lengths)[1]
    contexts = [
        *((tokens, distances) for distances in WORD_CONTEXTS),
        (classes, CLASS_CONTEXT),
    ]
    features = np.empty((len(contexts), len(tokens)), np.uint32)
    for feature_idx, (values, distances) in enumerate(contexts):
        values = values.astype(np.uint32) + 1
        hashes = np.uint32(feature_idx << 28)
        for distance in distances:
            hashes = (
                hashes + np.roll(values, distance) * (positions >= distance)
            ) * _ODD_MULTIPLIER
            hashes ^= hashes >> 15
        features[feature_idx] = hashes
    return features


class _SoftmaxBatch(NamedTuple):
    """A mini-batch of softmaxes.

    ``rows`` holds each feature's weight table rows, ``odds`` the unnormalized probabilities, and ``chosen`` the indices
    of the target branches in the flattened ``odds``.
    """

    rows: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray
    chosen: np.ndarray


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a copy with each row aligned to one cache line, which halves the memory traffic of random lookups."""
    buffer = np.empty(4 * weights.size + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        weights.shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = weights
    return aligned


def _sum_by_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group a mini-batch's values by table row and return the distinct rows, their counts and their sums."""
    keys = rows << _BATCH_BITS | np.arange(len(rows))
    keys.sort()
    sorted_rows = keys >> _BATCH_BITS
    is_boundary = np.ones(len(rows) + 1, bool)
    np.not_equal(sorted_rows[1:], sorted_rows[:-1], out=is_boundary[1:-1])
    # View pairs of floats as complex numbers so that each addition sums two values.
    offsets = np.flatnonzero(is_boundary)
    prefix_sums = np.zeros((len(rows) + 1, BRANCHING_FACTOR // 2), np.complex64)
    values.take(keys & (_CHOICES_PER_BATCH - 1), axis=0).view(np.complex64).cumsum(
        axis=0, out=prefix_sums[1:]
    )
    boundary_sums = prefix_sums.take(offsets, axis=0).view(np.float32)
    return (
        sorted_rows.take(offsets[:-1]),
        offsets[1:] - offsets[:-1],
        boundary_sums[1:] - boundary_sums[:-1],
    )


class MaxEnt:
    """Maximum-entropy model with its own copy of the weight table, whose row count must be a power of two."""

    def __init__(self, classes: WordClasses, weights: np.ndarray) -> None:
        self.weights = _aligned_copy(weights)
        self._classes = classes
        self._depths = np.diff(classes.way_bounds)
        self._salts = splitmix64(
            np.arange(1, len(classes.log_shares) + 1, dtype=np.uint64)
        ).astype(np.uint32)
        self._hash_shift = np.uint32(33 - len(weights).bit_length())

    def rows_of(self, features: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Hash each (feature, node) pair to the table row that holds the feature's weights for the node's branches."""
        return (
            (features ^ self._salts.take(nodes)) * _ODD_MULTIPLIER >> self._hash_shift
        ).astype(np.intp)

    def _runs(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tokens in chunks of bounded size, along with their context features."""
        lengths = np.diff(offsets)
        for text_slice in slice_by_size(lengths, _TOKENS_PER_CHUNK):
            text_tokens = tokens[offsets[text_slice.start] : offsets[text_slice.stop]]
            features = hash_context_features(
                text_tokens,
                self._classes.class_of.take(text_tokens),
                lengths[text_slice],
            )
            for start in range(0, len(text_tokens), 2 * _TOKENS_PER_CHUNK):
                chunk = slice(start, start + 2 * _TOKENS_PER_CHUNK)
                yield text_tokens[chunk], features[:, chunk]

    def _steps(
        self, tokens: np.ndarray, features: np.ndarray
    ) -> Iterator[_SoftmaxBatch]:
        """Yield mini-batches of the softmaxes along the tree paths of a chunk's tokens, in order."""
        depths = self._depths.take(tokens)
        path_edges = self._classes.ways.take(
            concat_ranges(self._classes.way_bounds.take(tokens), depths)
        )
        nodes = path_edges // BRANCHING_FACTOR
        branches = path_edges & (BRANCHING_FACTOR - 1)
        all_rows = self.rows_of(np.repeat(features, depths, axis=1), nodes)
        for start in range(0, len(path_edges), _CHOICES_PER_BATCH):
            batch = slice(start, start + _CHOICES_PER_BATCH)
            rows = all_rows[:, batch]
            scores = self._classes.log_shares.take(nodes[batch], axis=0)
            for feature_rows in rows:
                scores += self.weights.take(feature_rows, axis=0)
            np.exp(scores, out=scores)
            yield _SoftmaxBatch(
                rows,
                scores,
                np.einsum("ij->i", scores),
                np.arange(0, scores.size, BRANCHING_FACTOR) + branches[batch],
            )

    def log10_probabilities(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens in its text."""
        chunk_log_probs = [np.zeros(0)]
        for chunk, features in self._runs(tokens, offsets):
            probs = [
                batch.odds.take(batch.chosen) / batch.total_odds
                for batch in self._steps(chunk, features)
            ]
            log_probs = np.log(np.concatenate(probs))
            path_starts = lengths_to_offsets(self._depths.take(chunk))[:-1]
            chunk_log_probs.append(np.add.reduceat(log_probs, path_starts, dtype=float))
        return np.concatenate(chunk_log_probs) / np.log(10)

    def learn(
        self, tokens: np.ndarray, offsets: np.ndarray, learning_rate: float
    ) -> None:
        """Run one pass of mini-batch gradient descent.

        A row used by n softmaxes in a mini-batch is updated by the sum of their gradients times
        r / (1 + ``DAMPING`` * r * n), where r is the feature's learning rate. Rare features therefore learn at about
        their full rate, while frequent ones follow their mean gradient.
        """
        row_dtype = np.dtype((np.void, _CACHE_LINE_BYTES))
        rates = learning_rate * np.array(RELATIVE_RATES)[:, None]
        row_counts = np.arange(_CHOICES_PER_BATCH + 1)
        step_sizes = (
            (rates / (1 + DAMPING * rates * row_counts))
            .astype(np.float32)[..., None]
            .repeat(BRANCHING_FACTOR, axis=2)
        )
        for chunk in self._runs(tokens, offsets):
            for batch in self._steps(*chunk):
                errors = np.multiply(
                    batch.odds, (-1 / batch.total_odds)[:, None], out=batch.odds
                )
                errors.ravel()[batch.chosen] += 1
                for rows, step_size_by_count in zip(batch.rows, step_sizes):
                    distinct_rows, counts, new_weights = _sum_by_row(rows, errors)
                    new_weights *= step_size_by_count.take(counts, axis=0)
                    new_weights += self.weights.take(distinct_rows, axis=0)
                    self.weights.view(row_dtype).put(
                        distinct_rows, new_weights.view(row_dtype)
                    )
