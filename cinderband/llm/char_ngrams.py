"""Sparse TF-IDF vectorization of text using hashed character n-grams."""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from cinderband.llm.arrays import lengths_to_offsets, parent_indices, find_runs
from cinderband.llm.text import CharacterMap, code_points

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix where row ``i`` has the next ``lengths[i]`` entries. No row is empty."""

    lengths: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def sum_rows(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one scalar or vector per entry."""
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1])

    def tf_idf(self, idf: np.ndarray) -> Self:
        """Convert counts to L2-normalized, sublinear TF-IDF rows."""
        values = (1 + np.log(self.values)) * idf[self.buckets]
        norms = np.sqrt(self.sum_rows(values * values))
        return type(self)(
            self.lengths, self.buckets, values / np.repeat(norms, self.lengths)
        )

    def dense(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets in use and a dense matrix with one column for each."""
        used_buckets, columns = np.unique(self.buckets, return_inverse=True)
        matrix = np.zeros((len(self.lengths), len(used_buckets)))
        matrix[parent_indices(self.lengths), columns] = self.values
        return used_buckets, matrix


def _lower_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


class NgramCounter:
    """Counts character n-grams of length 1 to ``max_n`` in each space-padded word.

    Every text also counts once in bucket 0, which serves as an intercept.
    """

    def __init__(self, max_n: int):
        self._longest = max_n
        self._fold = CharacterMap(_lower_letter)

    def __call__(self, texts: pa.StringArray) -> SparseRows:
        codes, offsets = code_points(texts)
        padded = np.pad(self._fold(codes), (1, self._longest)).view(np.uint32)
        previous, current, *following = (
            padded[i:][: len(codes)] for i in range(self._longest + 1)
        )
        key_type = np.min_scalar_type(len(texts) << BUCKET_BITS)
        intercepts = np.arange(len(texts), dtype=key_type) << BUCKET_BITS
        row_prefixes = np.repeat(intercepts, np.diff(offsets))

        def build_keys(hashes: np.ndarray, mask: np.ndarray) -> np.ndarray:
            return (row_prefixes | ((hashes * _HASH_MULTIPLIER) >> (32 - BUCKET_BITS)))[
                mask
            ]

        key_arrays = [intercepts, build_keys(current, current != 0)]
        hashes, in_word = previous + 1, (previous | current) != 0
        for last_chars in [current, *following][: self._longest - 1]:
            hashes = hashes * _HASH_MULTIPLIER + last_chars
            key_arrays.append(build_keys(hashes, in_word))
            in_word = in_word & (last_chars != 0)
        sorted_keys = np.sort(np.concatenate(key_arrays))
        starts, counts = find_runs(sorted_keys)
        unique_keys = sorted_keys[starts].astype(np.int64)
        return SparseRows(
            np.bincount(unique_keys >> BUCKET_BITS), unique_keys % BUCKETS, counts
        )
