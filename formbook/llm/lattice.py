"""Lattices of all segmentations of words into vocabulary pieces, marginalized with the forward algorithm."""

from collections.abc import Sequence
from itertools import count, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from formbook.llm.arrays import lengths_to_offsets, expand_row_indices, to_bytes

_MIN_SAFE_LOG_PROB = -700.0
"""Probabilities whose log is above this threshold fit in a float64 without underflow or loss of precision."""

_WORD_END, _SYMBOLS = 256, 257
"""Each word ends with a sentinel outside the byte range, so no piece can match across a word boundary."""


def build_trie(pieces: Sequence[bytes]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie and return its transitions and the ID of the piece that each completes (-1 if none).

    A transition is encoded as ``257 * state + byte``. State 0 is the root, and transition i leads to state i + 1.
    """
    if len({piece for piece in pieces if len(piece) == 1}) < 256:
        raise ValueError(
            "the vocabulary must hold all 256 single bytes, so that it can spell any text"
        )
    transitions: dict[int, int] = {}
    final_transitions = []
    for piece in pieces:
        state = 0
        for byte in piece:
            state = transitions.setdefault(
                _SYMBOLS * state + byte, len(transitions) + 1
            )
        final_transitions.append(state - 1)
    piece_ids = np.full(len(transitions), -1, np.int32)
    piece_ids[final_transitions] = np.arange(len(pieces))
    return pd.Index(list(transitions), dtype=np.int64), piece_ids


def _put_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``table[indices] = rows``. Copying each row as a single value is several times faster for narrow rows."""
    row_dtype = np.dtype((np.void, table.shape[1] * table.itemsize))
    table.view(row_dtype).put(indices, rows.view(row_dtype))


class Lattice:
    """Segmentation graph with a node at every byte boundary of each word and an arc for every matching piece."""

    def __init__(self, words: pa.Array, trie: tuple[pd.Index, np.ndarray]) -> None:
        transitions, piece_ids = trie
        data, offsets = to_bytes(words)
        lengths = np.diff(offsets)
        self._word, self._depth = expand_row_indices(lengths + 1)
        self._height = lengths[self._word] - self._depth
        self._first, self._last = np.flatnonzero(self._depth == 0), np.flatnonzero(
            self._height == 0
        )

        symbols = np.insert(data.astype(np.int16), offsets[1:], _WORD_END)
        source = np.flatnonzero(self._height)
        state = np.int64(0)
        arcs = []
        for piece_length in count(1):
            transition = transitions.get_indexer(
                _SYMBOLS * state + symbols[piece_length - 1 :].take(source)
            )
            active_idx = np.flatnonzero(transition >= 0)
            source = source.take(active_idx)
            transition = transition.take(active_idx)
            piece = piece_ids.take(transition)
            state = transition + 1
            match_idx = np.flatnonzero(piece >= 0)
            start = source.take(match_idx)
            arcs.append((start, start + piece_length, piece.take(match_idx)))
            if not len(source):
                break
        self._source, self._target, self._piece = map(np.concatenate, zip(*arcs))

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        level: np.ndarray,
        log_pieces: np.ndarray,
    ) -> np.ndarray:
        """Return, per node and model, the log total probability of all paths from the word's level-0 node.

        Arcs leaving the same level have distinct targets, so each level is one vectorized step. Steps run in linear
        space as long as no path can underflow, which covers most words entirely, and in log space after that.
        """
        source_levels = level.astype(np.min_scalar_type(level.max(initial=0))).take(
            source
        )
        order = np.argsort(source_levels, kind="stable")
        arcs_by_level = (
            order[low:high]
            for low, high in pairwise(lengths_to_offsets(np.bincount(source_levels)))
        )
        steps = (
            (source.take(arcs), target.take(arcs), self._piece.take(arcs))
            for arcs in arcs_by_level
        )
        node_scores = np.zeros((len(level), log_pieces.shape[1]))
        piece_probs = np.exp(log_pieces)
        node_scores[level == 0] = 1
        for start, end, piece in islice(
            steps, int(_MIN_SAFE_LOG_PROB / log_pieces.min(initial=-1))
        ):
            path_scores = node_scores.take(start, axis=0)
            path_scores *= piece_probs.take(piece, axis=0)
            path_scores += node_scores.take(end, axis=0)
            _put_rows(node_scores, end, path_scores)
        with np.errstate(divide="ignore"):
            np.log(node_scores, out=node_scores)
        for start, end, piece in steps:
            path_scores = node_scores.take(start, axis=0) + log_pieces.take(
                piece, axis=0
            )
            node_scores[end] = np.logaddexp(node_scores.take(end, axis=0), path_scores)
        return node_scores

    def log_likelihoods(self, log_pieces: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, summed over all segmentations, for each column of ``log_pieces``."""
        return self._sweep(self._source, self._target, self._depth, log_pieces)[
            self._last
        ]

    def expected_counts(
        self, log_pieces: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model (forward-backward), weighted by ``word_counts``."""
        forward = self._sweep(
            self._source, self._target, self._depth, log_pieces[:, None]
        )[:, 0]
        backward = self._sweep(
            self._target, self._source, self._height, log_pieces[:, None]
        )[:, 0]
        word_idx = self._word[self._source]
        arc_log_probs = (
            forward[self._source] + log_pieces[self._piece] + backward[self._target]
        )
        arc_posteriors = np.exp(arc_log_probs - backward[self._first][word_idx])
        return np.bincount(
            self._piece, arc_posteriors * word_counts[word_idx], len(log_pieces)
        )
