"""Banded, bit-parallel edit similarity, vectorized over many pairs of lines.

An alignment with at most k edits stays within a band of k + 1 diagonals of the dynamic programming matrix. The band is
stored in a few machine words that shift down one row per column (Hyyrö, 2003), and each operation advances all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from footfall.llm.batches import lengths_to_offsets
from footfall.llm.edits import max_edit_distance, are_similar

# Use only 56 of 64 bits: words are read at any bit offset within a byte, and addition needs room for a carry.
_WORD_BITS = 56
_WORD = np.uint64((1 << _WORD_BITS) - 1)
_BAND_WORDS = (1, 2, 4, 8, 16)
_COLUMNS_AT_ONCE = 16
_WORDS_AT_ONCE = 4096
# Per-pair comparison is faster below this many pairs per band width, or if the alphabet exceeds the table size limit.
FEW_PAIRS = 16
_MAX_TABLE_BYTES = 64 << 20
_MARGIN = 2 * _WORD_BITS * _BAND_WORDS[-1]


def are_similar_batch(
    lines: Sequence[str], pairs: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Apply `are_similar` to a (2, n) array of line indices. The first row must hold the shorter line of each pair."""
    used_indices, pairs = np.unique(pairs, return_inverse=True)
    lines, (shorter, longer) = [lines[index] for index in used_indices], pairs
    encoded = _EncodedLines(lines, min_similarity)
    is_similar = np.zeros(len(longer), bool)
    candidates = np.flatnonzero(
        encoded.lengths[longer] - encoded.lengths[shorter] <= encoded.allowed[longer]
    )
    width_ids = np.searchsorted(
        np.multiply(_BAND_WORDS, _WORD_BITS), encoded.allowed[longer[candidates]] + 1
    )
    for width_id in np.unique(width_ids):
        group = candidates[width_ids == width_id]
        if len(group) < FEW_PAIRS or width_id == len(_BAND_WORDS) or not encoded.fit:
            is_similar[group] = [
                are_similar(lines[shorter[pair]], lines[longer[pair]], min_similarity)
                for pair in group
            ]
        else:
            for batch in np.array_split(
                group, len(group) * _BAND_WORDS[width_id] // _WORDS_AT_ONCE + 1
            ):
                is_similar[batch] = encoded.stay_within(
                    shorter[batch], longer[batch], _BAND_WORDS[width_id]
                )
    return is_similar


class _EncodedLines:
    """Lines concatenated into one buffer of dictionary-encoded characters."""

    def __init__(self, lines: Sequence[str], min_similarity: float):
        self.lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self.allowed = np.array(
            [max_edit_distance(len(line), min_similarity) for line in lines], np.int64
        )
        self._starts = _MARGIN + lengths_to_offsets(self.lengths)
        code_points = np.frombuffer(
            "".join([" " * _MARGIN, *lines, " " * _MARGIN]).encode("utf-32-le"), "<u4"
        )
        encoded = pa.array(code_points).dictionary_encode()
        self._n_codes = len(encoded.dictionary)
        self._codes = encoded.indices.to_numpy().astype(
            np.min_scalar_type(self._n_codes)
        )
        self.fit = self._n_codes * len(code_points) <= 8 * _MAX_TABLE_BYTES

    @cached_property
    def _places(self) -> np.ndarray:
        """One bitmap per distinct character, marking the positions where it occurs."""
        return np.array(
            [
                np.packbits(self._codes == code, bitorder="little")
                for code in range(self._n_codes)
            ]
        )

    def stay_within(
        self, shorter: np.ndarray, longer: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return whether each pair is within its maximum edit distance.

        Tracks the diagonal that ends in the final distance. Its values never decrease, so a pair exits early once it
        exceeds its edit budget.
        """
        n_columns = self.lengths[shorter]
        length_diff = self.lengths[longer] - self.lengths[shorter]
        budget = self.allowed[longer] - length_diff
        n_above = budget // 2
        word_offsets = _WORD_BITS * np.arange(n_words)[:, None]

        def low_bits_mask(n_bits: np.ndarray) -> np.ndarray:
            return (
                np.uint64(1)
                << np.clip(n_bits - word_offsets, 0, _WORD_BITS).astype(np.uint64)
            ) - np.uint64(1)

        vn, diagonal = low_bits_mask(n_above), low_bits_mask(
            n_above + length_diff + 1
        ) ^ low_bits_mask(n_above + length_diff)
        vp, band_starts = vn ^ _WORD, self._starts[longer] - n_above
        active, n_processed = np.arange(len(longer)), 0
        while len(active):
            columns = n_processed + np.arange(_COLUMNS_AT_ONCE)[:, None]
            d0_columns = self._matches(
                self._starts[shorter[active]] + columns,
                band_starts[active] + columns,
                n_words,
            )
            for d0 in d0_columns:
                vp, vn = _advance_column(d0, vp, vn)
            is_edit = np.bitwise_or.reduce(d0_columns & diagonal, axis=1) == 0
            budget[active] -= (is_edit & (columns < n_columns[active])).sum(axis=0)
            n_processed += _COLUMNS_AT_ONCE
            still_active = np.flatnonzero(
                (budget[active] >= 0) & (n_columns[active] > n_processed)
            )
            active, vp, vn, diagonal = (
                values.take(still_active, -1) for values in (active, vp, vn, diagonal)
            )
        return budget >= 0

    def _matches(
        self, char_positions: np.ndarray, band_starts: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return bitmasks, indexed by (column, word, pair), of where each given character occurs in its band."""
        n_bytes = n_words * _WORD_BITS // 8 + 1
        windows = np.ndarray(
            self._places.size - n_bytes, f"V{n_bytes}", self._places, strides=1
        )
        band_bytes = windows[
            self._codes.take(char_positions).astype(np.int64) * self._places.shape[1]
            + (band_starts >> 3)
        ]
        shape = (len(band_bytes), n_words, band_bytes.shape[1])
        strides = (band_bytes.strides[0], _WORD_BITS // 8, n_bytes)
        words = np.ndarray(shape, "<u8", band_bytes, strides=strides).copy()
        words >>= (band_starts & 7).view(np.uint64)[:, None]
        words &= _WORD
        return words


def _advance_column(
    d0: np.ndarray, vp: np.ndarray, vn: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next column's positive and negative vertical deltas (VP and VN in Hyyrö's notation).

    `d0` is passed in as the column's match mask and updated in place to mark the zero diagonal deltas (D0).
    """
    total = (d0 & vp) + vp
    for word in range(1, len(total)):
        total[word] += total[word - 1] >> _WORD_BITS
    d0 |= (total ^ vp) & _WORD | vn
    hp, hn = vn | (d0 | vp) ^ _WORD, d0 & vp
    d0_shifted = d0 >> 1
    d0_shifted[:-1] |= (d0[1:] & 1) << _WORD_BITS - 1
    return hn | (d0_shifted | hp) ^ _WORD, d0_shifted & hp
