"""Sliding-window SimHash fingerprints and exact search within a Hamming radius."""

from itertools import combinations

import numpy as np

from cinderband.llm.arrays import concat_ranges

# Each uint64 packs eight one-byte vote counters, which limits the window size.
MAX_FEATURES = 255
_BYTE_LANE_MASK = 0x0101010101010101

_BLOCKS, _BLOCK_BITS = 3, 21


class SlidingSimHash:
    """Computes sliding-window fingerprints of 64-bit feature hashes from prefix sums of bit votes."""

    def __init__(self, features: np.ndarray):
        self._votes = np.zeros((8, len(features) + 1), np.uint64)
        for bit, votes in enumerate(self._votes):
            np.cumsum((features >> bit) & _BYTE_LANE_MASK, out=votes[1:])

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint (bitwise majority) of each window of ``size`` features."""
        fingerprints = np.zeros(max(0, self._votes.shape[1] - size), np.uint64)
        majority_bias = np.uint64(_BYTE_LANE_MASK * (127 - size // 2))
        for bit, votes in enumerate(self._votes):
            counts = votes[size:] - votes[:-size] + majority_bias
            fingerprints |= (counts >> (7 - bit)) & np.uint64(_BYTE_LANE_MASK << bit)
        return fingerprints


class HammingIndex:
    """Finds all indexed fingerprints within ``radius`` bits of a query using multi-index hashing.

    Matching fingerprints differ by at most ``radius // 3`` bits in at least one of three disjoint
    blocks. Each block is indexed under every value within that distance, so a query needs only one
    lookup per block. See Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
    hashing" (2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = _bit_flip_masks(radius)
        for block in range(_BLOCKS):
            keys = (_extract_block(fingerprints, block)[:, None] ^ flip_masks).ravel()
            order = np.argsort(keys)
            has_key = np.zeros(1 << _BLOCK_BITS, bool)
            has_key[keys] = True
            self._tables.append(
                (has_key, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    @staticmethod
    def keys_per_fingerprint(radius: int) -> int:
        """Return the number of eight-byte index entries per fingerprint."""
        return _BLOCKS * len(_bit_flip_masks(radius))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return matches as a 2 x N array of query and fingerprint indices. Pairs may repeat."""
        pairs = []
        for block, (has_key, keys, fingerprint_ids) in enumerate(self._tables):
            query_keys = _extract_block(queries, block)
            hits = np.flatnonzero(has_key.take(query_keys))
            starts = np.searchsorted(keys, query_keys[hits])
            counts = np.searchsorted(keys, query_keys[hits], side="right") - starts
            candidates = np.array(
                [
                    np.repeat(hits, counts),
                    fingerprint_ids[concat_ranges(starts, counts)],
                ]
            )
            distances = np.bitwise_count(
                queries[candidates[0]] ^ self._fingerprints[candidates[1]]
            )
            pairs.append(candidates[:, distances <= self._radius])
        return np.hstack(pairs)


def _extract_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return ((fingerprints >> (block * _BLOCK_BITS)) & ((1 << _BLOCK_BITS) - 1)).astype(
        np.int32
    )


def _bit_flip_masks(radius: int) -> np.ndarray:
    bits = [1 << bit for bit in range(_BLOCK_BITS)]
    distances = range(radius // _BLOCKS + 1)
    return np.array(
        [sum(subset) for n in distances for subset in combinations(bits, n)], np.int32
    )
