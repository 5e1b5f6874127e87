"""Shared SimHash utilities: per-bit counts and bit masks for pigeonhole lookup tables."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MAX = 255


def count_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how many 64-bit `hashes` have each bit set (lowest bit first) in each segment delimited by `offsets`.

    Each addition counts eight bit positions at once, one per byte. Chunks are short enough that no byte can overflow.
    """
    chunk_starts = np.union1d(
        offsets[offsets < len(hashes)], np.arange(0, len(hashes), _BYTE_MAX)
    )
    counts = np.zeros((len(chunk_starts) + 1, 8, 8), np.int32)
    for shift in range(8):
        packed_counts = np.add.reduceat(hashes >> shift & _BYTE_LSB_MASK, chunk_starts)
        counts[1:, :, shift] = (
            packed_counts.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        )
    counts = counts.reshape(-1, 64).cumsum(axis=0, dtype=np.int32)
    return np.diff(counts[np.searchsorted(chunk_starts, offsets)], axis=0)


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return signed 64-bit masks such that fingerprints within Hamming distance `radius` match under at least one.

    The bits are split into `radius + key_blocks` blocks. At most `radius` blocks can differ, so at least one
    combination of `key_blocks` blocks is identical, and each combination gets a mask (Manku et al., 2007).
    Increasing `key_blocks` gives more tables with longer keys, and therefore fewer collisions.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > 64:
        raise ValueError("need radius >= 0, key_blocks >= 1 and at most 64 blocks")
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    return (
        np.array(
            [sum(combo) for combo in combinations(block_masks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )
