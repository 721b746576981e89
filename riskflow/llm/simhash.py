"""Sliding-window SimHash fingerprints, and multi-index hashing to find all fingerprints within a Hamming radius."""

from typing import NamedTuple

import numpy as np

from riskflow.llm.arrays import lengths_to_offsets, concat_ranges

MAX_FEATURES = 255
NUM_BLOCKS = 4
BLOCK_VALUES = 1 << 16


def cumulative_bit_counts(feature_hashes: np.ndarray) -> np.ndarray:
    """Return prefix sums in which row ``i`` counts how many of the first ``i`` feature hashes have each bit set.

    Each row packs 64 one-byte counters into eight uint64 values. Counters can overflow into adjacent bytes, but the
    difference between two rows at most ``MAX_FEATURES`` apart is still exact.
    """
    bits = np.unpackbits(
        np.concatenate([np.zeros(1, np.uint64), feature_hashes]).view(np.uint8)
    )
    return bits.view(np.uint64).reshape(-1, 8).cumsum(axis=0)


def compute_window_fingerprints(
    prefix_sums: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the 64-bit SimHash of each window of ``window_size`` features by per-bit majority vote."""
    bit_counts = (prefix_sums[window_size:] - prefix_sums[:-window_size]).view(np.uint8)
    return np.packbits(bit_counts > window_size // 2).view(np.uint64)


class HammingIndex(NamedTuple):
    """Index of fingerprints keyed by each of their four 16-bit blocks and all values within a per-block radius.

    The per-block radii, each plus one, sum to more than the overall radius. By the pigeonhole principle, a fingerprint
    within the overall radius of a query therefore matches on at least one block.
    """

    fingerprints: np.ndarray
    radius: int
    occupied: np.ndarray
    bounds: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, radius: int) -> "HammingIndex":
        popcounts = np.bitwise_count(np.arange(BLOCK_VALUES))
        keys = []
        entries = []
        for block, values in enumerate(_block_keys(fingerprints).T):
            masks = np.flatnonzero(popcounts <= (radius - block) // NUM_BLOCKS)
            keys.append((values[:, None] ^ masks).ravel())
            entries.append(
                np.arange(len(fingerprints), dtype=np.int32).repeat(len(masks))
            )
        keys = np.concatenate(keys)
        bounds = lengths_to_offsets(
            np.bincount(keys, minlength=NUM_BLOCKS * BLOCK_VALUES)
        ).astype(np.int32)
        return cls(
            fingerprints,
            radius,
            np.diff(bounds) > 0,
            bounds,
            np.concatenate(entries)[np.argsort(keys)],
        )

    def search(
        self, queries: np.ndarray, slack: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all (query, fingerprint) pairs within the radius, once per matching block.

        Block lookups also yield many candidates just outside the radius. Those within ``slack`` extra bits are kept.
        """
        keys = _block_keys(queries).ravel()
        hits = np.flatnonzero(self.occupied.take(keys))
        keys = keys.take(hits)
        starts = self.bounds.take(keys)
        counts = self.bounds[1:].take(keys) - starts
        query_idx = np.repeat(hits // NUM_BLOCKS, counts)
        candidate_idx = self.entries.take(concat_ranges(starts, counts))
        distances = np.bitwise_count(
            queries.take(query_idx) ^ self.fingerprints.take(candidate_idx)
        )
        matches = np.flatnonzero(distances <= self.radius + slack)
        return query_idx[matches], candidate_idx[matches]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(
        -1, NUM_BLOCKS
    ) + BLOCK_VALUES * np.arange(NUM_BLOCKS)
