"""NumPy kernels for near-duplicate detection: sketching, Bayesian pruning and exact comparison."""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cinderband.errors import SettingError
from cinderband.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    struct_array,
)
from cinderband.llm.text import CharacterMap, Words, ngram_hashes

SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>, signature binary"

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. Half of the false negative budget ``miss_probability`` goes
    to LSH banding, for a pair exactly at the threshold. The other half goes to ``batches`` pruning
    rounds, each comparing ``batch_hashes`` additional hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 5
    batches: int = 4
    batch_hashes: int = 32

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.miss_probability < 1):
            raise SettingError(
                "percent must be in (0, 100] and miss_probability in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to reach the target recall at the threshold."""
        band_miss = max(
            1 - (self.percent / 100) ** self.band_rows, self.miss_probability / 2
        )
        return math.ceil(math.log(self.miss_probability / 2, band_miss))

    def posterior(self, matches: int, num_hashes: int) -> float:
        """Return the posterior probability that a pair meets the threshold, under a uniform prior.

        This upper tail of a beta distribution equals the lower tail of a binomial one. See Satuluri
        and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search" (2012).
        """
        t, n = self.percent / 100, num_hashes + 1
        return sum(
            math.comb(n, i) * t**i * (1 - t) ** (n - i) for i in range(matches + 1)
        )

    def fewest_matches(self) -> list[int]:
        """Return the minimum cumulative matches needed after each batch to avoid pruning."""
        cutoff = self.miss_probability / 2 / self.batches
        hash_counts = (self.batch_hashes * (batch + 1) for batch in range(self.batches))
        return [
            next((m for m in range(n) if self.posterior(m, n) >= cutoff), n)
            for n in hash_counts
        ]


def _encode_word_character(character: str) -> int:
    if character in " \t\n\v\f\r":
        return 0
    return 1 + ord(character.lower() if character.isascii() else character)


class MinHashSketcher:
    """Computes each text's shingle count, shingle set digest, LSH band keys and signature."""

    def __init__(self, config: MinHashConfig):
        self._rule = config
        self._fold = CharacterMap(_encode_word_character)
        num_hashes = (
            config.bands * config.band_rows + config.batches * config.batch_hashes
        )
        self._factors = mix64(np.arange(num_hashes)).astype(np.uint32) | np.uint32(1)

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        shingles, sizes = self._shingle_sets(texts)
        minhashes = self._minima(shingles, sizes)
        num_bands = self._rule.bands
        num_band_hashes = self._rule.bands * self._rule.band_rows
        band_keys = np.arange(num_bands)[:, None]
        for row in minhashes[:num_band_hashes].reshape(-1, num_bands, len(texts)):
            band_keys = mix64(band_keys) + row
        # Keep one byte of each remaining hash. Collisions only make pruning more conservative.
        signatures = mix64(minhashes[num_band_hashes:]).astype(np.uint8).T
        shingle_sets = (
            shingles[start:end] for start, end in pairwise(lengths_to_offsets(sizes))
        )
        return struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [hashlib.blake2b(x, digest_size=16).digest() for x in shingle_sets]
            ),
            bands=list_array(
                np.full(len(texts), num_bands), band_keys.T.ravel().view(np.int64)
            ),
            signature=pa.array([signature.tobytes() for signature in signatures]),
        )

    def shingles(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the hashes of each text's distinct shingles."""
        shingles, sizes = self._shingle_sets(texts)
        return list_array(sizes, shingles.view(np.int64))

    def _shingle_sets(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, self._fold)
        shingle_size = self._rule.shingle_words
        padded_counts = np.maximum(words.counts, shingle_size)
        starts = lengths_to_offsets(padded_counts)[:-1]
        padded = np.zeros(padded_counts.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        counts = np.where(words.counts > 0, padded_counts - shingle_size + 1, 0)
        shingles = mix64(
            ngram_hashes(padded, shingle_size)[concat_ranges(starts, counts)]
        )
        for start, end in pairwise(lengths_to_offsets(counts)):
            shingles[start:end].sort()
        text_indices = parent_indices(counts)
        is_distinct = run_start_mask(shingles) | run_start_mask(text_indices)
        return shingles[is_distinct], np.bincount(
            text_indices[is_distinct], minlength=len(texts)
        )

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        values = shingles.astype(np.uint32)
        minhashes = np.zeros((len(self._factors), len(sizes)), np.uint32)
        minhashes[:, sizes > 0] = [
            np.minimum.reduceat(values * x, starts) for x in self._factors
        ]
        return minhashes


def find_candidate_pairs(signatures: list[bytes], min_matches: list[int]) -> np.ndarray:
    """Return pairs with enough matches after every batch. Pruned pairs are not compared again."""
    batches = np.frombuffer(b"".join(signatures), np.uint8)
    batches = batches.reshape(len(signatures), len(min_matches), -1).swapaxes(0, 1)
    pairs = np.array(np.triu_indices(len(signatures), 1))
    matches = 0
    for batch, required in zip(batches, min_matches, strict=True):
        matches = matches + (batch.take(pairs[0], 0) == batch.take(pairs[1], 0)).sum(
            axis=1
        )
        pairs = pairs[:, matches >= required]
        matches = matches[matches >= required]
    return pairs


def find_verified_pairs(texts: list[bytes], config: MinHashConfig) -> np.ndarray:
    """Return pairs whose exact Jaccard similarity on unhashed shingles meets the threshold."""
    vocab: dict[tuple[bytes, ...], int] = {}
    id_sets = [
        np.array(
            [
                vocab.setdefault(x, len(vocab))
                for x in _shingles(text, config.shingle_words)
            ]
        )
        for text in texts
    ]
    sizes = np.array([len(shingle_ids) for shingle_ids in id_sets])
    overlap = _count_intersections(
        parent_indices(sizes), np.concatenate(id_sets), len(id_sets)
    )
    is_similar = 100 * overlap >= config.percent * (sizes[:, None] + sizes - overlap)
    return np.array(np.nonzero(np.triu(is_similar, 1)))


def label_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        edge_roots = roots[edges]
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(min(size, len(words)))), strict=False))


def _count_intersections(
    rows: np.ndarray, shingles: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the shingles shared by each pair of rows, using batched incidence matrix products."""
    is_shared = np.bincount(shingles) > 1
    mask = is_shared[shingles]
    rows = rows[mask]
    columns = (np.cumsum(is_shared) - 1)[shingles[mask]]
    intersections = np.zeros((num_rows, num_rows), np.int64)
    for start in range(0, int(is_shared.sum()), _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (num_rows, columns[in_batch].max() - start + 1), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
