"""SimHash fingerprints of word windows (Charikar, 2002), and multi-index Hamming search (Norouzi et al., 2012)."""

import numpy as np

from formbook.llm.arrays import lengths_to_offsets, concat_ranges

MAX_WEIGHT, MAX_WINDOW = 8, 4096
"""These limits keep a window's total weight within the 16-bit vote counter of each fingerprint bit."""

_BLOCKS, _BLOCK_BITS = 4, 16


class RollingSimHash:
    """Prefix sums of a word sequence's weighted votes on each of the 64 bits, so any window takes one subtraction."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray) -> None:
        votes = np.zeros((len(hashes) + 1, 64), np.uint16)
        np.multiply(
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64),
            weights[:, None],
            out=votes[1:],
        )
        # Four counters are packed into each 64-bit word. Their carries cancel when two prefix sums are subtracted.
        self._votes = votes.view(np.uint64)
        np.cumsum(self._votes, axis=0, out=self._votes)
        self._weights = lengths_to_offsets(weights)

    def fingerprints(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Return each window's fingerprint: the bits that are set in a strict weighted majority of its word hashes."""
        votes = self._votes.take(starts + window_size, axis=0)
        votes -= self._votes.take(starts, axis=0)
        half_weight = (
            (self._weights[starts + window_size] - self._weights[starts]) // 2
        ).astype(np.uint16)
        return np.packbits((votes.view(np.uint16) > half_weight[:, None]).ravel()).view(
            np.uint64
        )


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius // _BLOCKS`` bits of one block."""
    masks = np.arange(1 << _BLOCK_BITS).astype(np.uint16)
    return masks[np.bitwise_count(masks) <= radius // _BLOCKS]


class HammingIndex:
    """Finds every stored fingerprint within Hamming distance ``radius`` of a probe.

    Two such fingerprints differ by at most ``radius // 4`` bits in at least one of their four blocks. Each block has
    a table that indexes a fingerprint under all block values within that distance, so a probe takes four lookups and
    has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        masks = _bit_flip_masks(radius)
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T:
            bucket_keys = (block[:, None] ^ masks).ravel()
            counts = np.bincount(bucket_keys, minlength=1 << _BLOCK_BITS).astype(
                np.int32
            )
            members = (np.argsort(bucket_keys, kind="stable") // len(masks)).astype(
                np.int32
            )
            self._tables.append(
                (lengths_to_offsets(counts).astype(np.int32), counts, members)
            )

    @staticmethod
    def entries_per_fingerprint(radius: int) -> int:
        """Return the number of four-byte table entries per stored fingerprint."""
        return _BLOCKS * len(_bit_flip_masks(radius))

    def within_radius(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and stored fingerprint indices of all pairs within the radius, possibly with duplicates."""
        pairs = []
        for block, (starts, counts, members) in zip(
            probes.view(np.uint16).reshape(-1, _BLOCKS).T, self._tables
        ):
            bucket_sizes = counts.take(block)
            candidates = members.take(concat_ranges(starts.take(block), bucket_sizes))
            distances = np.bitwise_count(
                np.repeat(probes, bucket_sizes) ^ self._fingerprints.take(candidates)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append(
                [
                    np.searchsorted(np.cumsum(bucket_sizes), matches, "right"),
                    candidates[matches],
                ]
            )
        return tuple(np.concatenate(pairs, axis=1))
