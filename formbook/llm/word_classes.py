"""Build a tree of word classes.

The first level clusters words that occur in similar texts, using random indexing and k-means. Each class is then a
Huffman tree, in which every word has its own leaf and frequent words have the shortest paths.
"""

import heapq
from typing import NamedTuple

import numpy as np

from formbook.llm.arrays import lengths_to_offsets, splitmix64, row_sums

BRANCHING_FACTOR = 16
PROFILE_SIZE = 8

_K_MEANS_ITERATIONS = 12


class WordClasses(NamedTuple):
    """Each token's class and its path from the root (node 0).

    ``ways`` holds the flattened paths, with each step encoded as ``BRANCHING_FACTOR * node + branch``, and
    ``way_bounds`` holds each token's offsets into them. ``log_shares`` has one row per node, with the natural log of
    each branch's fraction of the counts in that node's subtree.
    """

    class_of: np.ndarray
    ways: np.ndarray
    way_bounds: np.ndarray
    log_shares: np.ndarray


def sum_token_profiles(
    tokens: np.ndarray, offsets: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """For each token, sum the profiles of the texts it occurs in.

    A text's profile is the mean of its tokens' random sign vectors.
    """
    lengths = np.diff(offsets)
    sign_bits = (splitmix64(tokens.astype(np.uint64) + np.uint64(1)) >> 56).astype(
        np.uint8
    )
    tokens = tokens.astype(np.intp)
    sums = np.empty((vocabulary_size, PROFILE_SIZE))
    for dim in range(PROFILE_SIZE):
        profile = (
            row_sums((sign_bits >> dim & 1).astype(np.int32), offsets)
            / np.maximum(lengths, 1)
            - 0.5
        )
        # Multiples of 1/1024 sum exactly in floating point, so the classes don't depend on how texts are partitioned.
        sums[:, dim] = np.bincount(
            tokens, np.repeat(np.round(profile * 1024) / 1024, lengths), vocabulary_size
        )
    return sums


def _weighted_k_means(
    profiles: np.ndarray, counts: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Cluster words with weighted k-means, initialized at evenly spaced quantiles of the cumulative counts."""
    if not len(counts):
        return np.zeros(0, int)
    cumulative_counts = np.cumsum(counts)
    centroids = profiles[
        np.searchsorted(
            cumulative_counts,
            cumulative_counts[-1] * (np.arange(num_clusters) + 0.5) / num_clusters,
        )
    ]
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = (
            2 * profiles @ centroids.T - (centroids**2).sum(axis=1)
        ).argmax(axis=1)
        cluster_weights = np.bincount(assignments, counts, num_clusters)[:, None]
        sums = np.column_stack(
            [
                np.bincount(assignments, counts * feature, num_clusters)
                for feature in profiles.T
            ]
        )
        centroids = np.divide(
            sums, cluster_weights, out=centroids, where=cluster_weights > 0
        )
    return assignments


def _build_tree(
    counts: np.ndarray, token_classes: np.ndarray
) -> list[list[tuple[int, int]]]:
    """Build a Huffman tree per class under a shared root, and return each node's children as ``(count, id)`` pairs.

    A leaf's id is its token id; internal node ``n`` has id ``len(counts) + n``.
    """
    nodes = [[]]
    for class_id in np.unique(token_classes):
        members = np.flatnonzero(token_classes == class_id)
        heap = sorted(zip(counts[members].tolist(), members.tolist()))
        while len(heap) > 1:
            # Only the first node, which merges the rarest words, may have fewer than BRANCHING_FACTOR children.
            nodes.append(
                [
                    heapq.heappop(heap)
                    for _ in range((len(heap) - 2) % (BRANCHING_FACTOR - 1) + 2)
                ]
            )
            heapq.heappush(
                heap,
                (sum(count for count, _ in nodes[-1]), len(counts) + len(nodes) - 1),
            )
        nodes[0] += heap
    return nodes


def build_word_classes(
    counts: np.ndarray, profiles: np.ndarray, num_reserved: int
) -> WordClasses:
    """Build the class tree from positive token counts.

    The first ``num_reserved`` tokens each get their own class. The rest follow in descending order of count.
    """
    clusters = _weighted_k_means(
        profiles[num_reserved:], counts[num_reserved:], BRANCHING_FACTOR - num_reserved
    )
    token_classes = np.concatenate([np.arange(num_reserved), num_reserved + clusters])
    nodes = _build_tree(counts, token_classes)
    branch_counts = np.zeros((len(nodes), BRANCHING_FACTOR))
    parent_edges = np.full(len(counts) + len(nodes), -1, np.int32)
    for node, children in enumerate(nodes):
        branch_counts[node, : len(children)], child_ids = zip(*children)
        parent_edges[list(child_ids)] = BRANCHING_FACTOR * node + np.arange(
            len(children)
        )

    edges_to_root = [parent_edges[: len(counts)]]
    while edges_to_root[-1].max() >= BRANCHING_FACTOR:
        edges_to_root.append(
            parent_edges[
                len(counts) + np.maximum(edges_to_root[-1], 0) // BRANCHING_FACTOR
            ]
        )
    paths = np.column_stack(edges_to_root[::-1])
    log_probs = np.log(
        branch_counts / branch_counts.sum(axis=1, keepdims=True),
        out=np.full(branch_counts.shape, -np.inf),
        where=branch_counts > 0,
    )
    path_offsets = lengths_to_offsets((paths >= 0).sum(axis=1))
    return WordClasses(
        token_classes.astype(np.uint8),
        paths[paths >= 0],
        path_offsets,
        log_probs.astype(np.float32),
    )
