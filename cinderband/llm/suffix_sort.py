"""NumPy routines for repeated-span removal: window bucketing and depth-limited suffix sorting."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cinderband.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
)

DIGIT_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``size`` bytes over each of the byte strings concatenated in ``data``."""

    data: bytes
    offsets: np.ndarray
    counts: np.ndarray
    size: int

    @classmethod
    def of(cls, strings: list[bytes], size: int) -> Self:
        lengths = np.array([len(string) for string in strings], np.int64)
        data = b"".join([*strings, bytes(size + DIGIT_BYTES)])
        return cls(
            data, lengths_to_offsets(lengths), np.maximum(0, lengths - size + 1), size
        )

    def places(self) -> np.ndarray:
        """Return the start position of each window in ``data``."""
        return concat_ranges(self.offsets[:-1], self.counts)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position in ``data`` to a string index and an offset within that string."""
        string_ids = np.searchsorted(self.offsets, positions, side="right") - 1
        return string_ids, positions - self.offsets[string_ids]

    def digits(self) -> np.ndarray:
        """Return the eight-byte radix digit at each position, big-endian to preserve sort order."""
        count = len(self.data) - DIGIT_BYTES + 1
        return np.ndarray(count, ">u8", self.data, strides=(1,)).astype(np.uint64)


def find_anchor_runs(
    windows: ByteWindows, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, start position and length of each run of windows sharing an anchor.

    A window's anchor is its minimizer: the substring of ``anchor_bytes`` bytes with the smallest
    hash, taking the leftmost on ties. It depends only on the window's bytes, so identical windows
    have identical anchors. They never share a run, because their anchors are at different positions.
    """
    hashes = _mix_hashes(windows.digits())
    width = DIGIT_BYTES
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        width = width + step
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    while width < windows.size:
        step = min(width - anchor_bytes + 1, windows.size - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    positions = windows.places()
    minimizers = minimizers[positions]
    starts, lengths = find_runs(minimizers)
    return (
        hashes[minimizers[starts] & _POSITION_MASK].view(np.int64),
        positions[starts],
        lengths,
    )


def find_unique_windows(windows: ByteWindows, buckets: np.ndarray) -> np.ndarray:
    """Return the positions of windows that occur only once, given each string's bucket.

    Strings in the same bucket must be contiguous. Each bucket's suffixes are ordered by MSD radix
    sort, up to the window size. A suffix is dropped from the sort once its group is a singleton;
    the groups remaining at full depth are exactly the repeated windows.
    """
    all_digits = windows.digits()
    suffixes = windows.places()
    is_group_start = run_start_mask(np.repeat(buckets, windows.counts))
    unique_positions = []
    for depth in range(0, windows.size, DIGIT_BYTES):
        digits = all_digits[min(depth, windows.size - DIGIT_BYTES) :][suffixes]
        _sort_mixed_groups(suffixes, digits, is_group_start)
        is_group_start |= run_start_mask(digits)
        is_singleton = is_group_start & np.roll(is_group_start, -1)
        unique_positions.append(suffixes[is_singleton])
        suffixes = suffixes[~is_singleton]
        is_group_start = is_group_start[~is_singleton]
    return np.sort(np.concatenate(unique_positions))


def _sort_mixed_groups(
    suffixes: np.ndarray, digits: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort each group by digit in place, skipping groups whose digits are all equal."""
    group_ids = np.cumsum(is_group_start) - 1
    is_mixed = np.zeros(len(group_ids), bool)
    is_mixed[group_ids[run_start_mask(digits) & ~is_group_start]] = True
    indices = np.flatnonzero(is_mixed[group_ids])
    by_digit = indices[np.argsort(digits[indices])]
    ranks = np.sort(group_ids[by_digit] * len(indices) + np.arange(len(indices))) % max(
        1, len(indices)
    )
    order = by_digit[ranks]
    suffixes[indices], digits[indices] = suffixes[order], digits[order]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER
