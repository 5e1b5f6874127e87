"""Vectorized edit distance lower bounds that prune most dissimilar pairs with no false negatives.

Characters and segments are hashed. A collision only makes two lines look more similar, so it costs time but not recall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np

from footfall.llm.edits import max_edit_distance

# Batch sizes for longer lines (strips) and shorter lines (slabs), chosen to keep the working set in the CPU cache.
_STRIP_ROWS = 256
_SLAB_ROWS = 2048
# Up to this many pairs, direct verification is cheaper than filtering.
_FEW_PAIRS = 24
# Longer lines share more segments by chance, so the segment width grows by one at each of these lengths.
_WIDER_FROM = (10, 50, 900)
# Minimum line length at which it is worth trying every start offset within a segment.
_SLIDING_FROM = 280
_WORD_BITS = 63
_FULL_WORD = np.uint64((1 << _WORD_BITS) - 1)


class EditFilters:
    """Candidate filters for non-empty lines sorted by length. Pairs are two rows of line indices: longer, shorter."""

    def __init__(self, lines: Sequence[str], min_similarity: float):
        self._lengths = np.fromiter(map(len, lines), np.int64)
        self._allowed = np.array(
            [max_edit_distance(len(line), min_similarity) for line in lines]
        )
        self._chars = (
            np.array(lines, np.str_)
            .view(np.uint32)
            .astype(np.uint8)
            .reshape(len(lines), -1)
        )
        max_length = int(self._lengths[-1])
        max_edits = int(self._allowed[-1])
        # At least a fifth of the segments must remain intact after all edits for the count filter to be selective.
        max_width = 4 * max_length // max(5 * max_edits, 4)
        self._width = max(
            1, min(1 + sum(max_length >= bound for bound in _WIDER_FROM), max_width)
        )
        self._n_starts = self._width if max_length >= _SLIDING_FROM else 1

    def sharing_segments(
        self, longer: np.ndarray, shorter: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the pairs of a line in `longer` and an earlier line in `shorter` that share enough segments.

        The longer line is split into segments. Each edit changes at most one segment, and the rest must occur in the
        shorter line near their original position.
        """
        for slab in _split_into_batches(shorter, _SLAB_ROWS):
            in_length_range = (
                self._lengths[longer] - self._allowed[longer] <= self._lengths[slab[-1]]
            )
            rows = longer[in_length_range & (longer > slab[0])]
            for left, right in self._slab_pairs(rows, slab):
                is_valid = (left > right) & (
                    self._lengths[left] - self._lengths[right] <= self._allowed[left]
                )
                yield np.stack([left[is_valid], right[is_valid]])

    def sharing_subsequence(self, pairs: np.ndarray) -> np.ndarray:
        """Prune pairs whose longest common subsequence omits more of the longer line than the edit budget allows."""
        n_unmatched = np.zeros(pairs.shape[1], np.int64)
        for start in range(0, self._chars.shape[1], _WORD_BITS):
            if len(n_unmatched) <= _FEW_PAIRS:
                break
            longer, shorter = pairs
            max_edits = self._allowed[longer]
            length_diff = self._lengths[longer] - self._lengths[shorter]
            if not start:
                lookbehind = (max_edits + length_diff).max() // 2
                lookahead = (max_edits - length_diff).max() // 2
                carries = np.zeros((self._chars.shape[1], len(n_unmatched)), np.uint8)
            band = slice(max(0, start - lookbehind), start + _WORD_BITS + lookahead)
            char_masks, offsets = self._places(longer, start)
            unmatched = np.full(len(n_unmatched), _FULL_WORD)
            for chars, carry in zip(
                np.ascontiguousarray(self._chars[shorter, band].T), carries[band]
            ):
                matches = char_masks.take(offsets + chars) & unmatched
                total = unmatched + matches + carry
                carry[:] = total >> _WORD_BITS
                unmatched = total & _FULL_WORD | unmatched ^ matches
            padding = np.clip(
                start + _WORD_BITS - self._lengths[longer], 0, _WORD_BITS
            ).astype(np.uint64)
            n_unmatched += np.bitwise_count(unmatched & _FULL_WORD >> padding)
            if not (in_budget := n_unmatched <= max_edits).all():
                pairs = pairs[:, in_budget]
                n_unmatched = n_unmatched[in_budget]
                carries = carries.compress(in_budget, axis=1)
        return pairs

    def _places(self, rows: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return position bitmasks per (line, character) for the machine word at `start`, and each row's offset."""
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        char_masks = np.zeros(256 * len(unique_rows), np.uint64)
        offsets = 256 * np.arange(len(unique_rows))
        for bit, chars in enumerate(
            self._chars[unique_rows, start : start + _WORD_BITS].T
        ):
            char_masks[offsets + chars] |= np.uint64(1 << bit)
        return char_masks, offsets[inverse]

    def _slab_pairs(
        self, rows: np.ndarray, slab: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(rows) * len(slab) <= _FEW_PAIRS:
            yield rows.repeat(len(slab)), np.tile(slab, len(rows))
            return
        n_bits = min(int(self._allowed[rows[-1]]).bit_length() + 6, 15)
        bitmap_index, offsets = self._holders(rows, slab, n_bits)
        for strip in _split_into_batches(rows, _STRIP_ROWS):
            n_segments = self._lengths[strip[-1]] // self._width
            positions = np.arange(n_segments)[:, None] * self._width + np.arange(
                self._n_starts
            )
            keys = (
                self._hashes(strip, n_bits).T.take(positions, axis=0, mode="clip")
                + offsets[:n_segments, None, None]
            )
            keys[positions[:, :, None] + self._width > self._lengths[strip]] = (
                len(bitmap_index) - 1
            )
            candidates = _bits_set_at_least(
                _spared(bitmap_index, keys),
                n_segments - self._allowed[strip],
                bitmap_index.shape[1],
            )
            left, words = candidates.nonzero()
            bits = np.flatnonzero(
                np.unpackbits(candidates[left, words].view(np.uint8)).view(bool)
            )
            left = left[bits >> 6]
            right = words[bits >> 6] * 64 + (bits & 63)
            yield strip[left[right < len(slab)]], slab[right[right < len(slab)]]

    def _holders(
        self, rows: np.ndarray, slab: np.ndarray, n_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a bitmap index from (zone of `rows`, segment hash) to the `slab` lines with that segment in range.

        The last entry is an all-ones sentinel for positions past the end of a line. Also returns the offset of each
        segment's zone. Any shift must be undone for the line ends to align, so beyond the length difference a segment
        can shift by at most half the remaining edits.
        """
        lengths = self._lengths[rows]
        max_edits = self._allowed[rows]
        width = self._width
        lookbehind = ((max_edits + lengths).max() - self._lengths[slab, None]) // 2
        lookahead = (
            np.minimum(
                (max_edits - lengths).max() + self._lengths[slab, None], max_edits[-1]
            )
            // 2
        )
        n_segments = lengths[-1] // width
        zone_size = n_segments // 24 + 1
        zone_starts = range(0, n_segments, zone_size)
        n_columns = -(-len(slab) // 64) * 64
        bit_indices = (
            self._hashes(slab, n_bits) * n_columns + np.arange(len(slab))[:, None]
        )
        bitmap_index = ~np.zeros(
            ((len(zone_starts) << n_bits) + 1, n_columns // 64), np.uint64
        )
        is_present = np.zeros(n_columns << n_bits, bool)
        for zone, zone_start in zip(
            bitmap_index[:-1].reshape(-1, len(is_present) // 64), zone_starts
        ):
            low = zone_start * width - lookbehind
            high = (zone_start + zone_size - 1) * width + self._n_starts - 1 + lookahead
            window = slice(max(low.min(), 0), high.max() + 1)
            positions = np.arange(bit_indices.shape[1])[window]
            bits_to_set = bit_indices[:, window][
                (low <= positions) & (positions <= high)
            ]
            is_present[bits_to_set] = True
            zone[:] = np.packbits(is_present).view(np.uint64)
            is_present[bits_to_set] = False
        return bitmap_index, np.arange(n_segments) // zone_size << n_bits

    def _hashes(self, rows: np.ndarray, n_bits: int) -> np.ndarray:
        """Hash the segment starting at every position of each line."""
        chars, hashes = self._chars[rows], np.uint32(0)
        for offset in range(self._width):
            hashes = (
                hashes + chars[:, offset : chars.shape[1] - self._width + offset + 1]
            ) * 0x9E3779B1
        return hashes >> 32 - n_bits


def _split_into_batches(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _spared(bitmap_index: np.ndarray, keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a bitmap per segment of the pairs for which it implies no edit. `keys` is indexed by (segment, start, line).

    A segment implies an edit at the first start offset where it has no match and does not overlap the previous
    segment's mismatch.
    """
    overlaps = []
    for segment_keys in keys:
        no_edit = [bitmap_index.take(start_keys, axis=0) for start_keys in segment_keys]
        for bits, overlap in zip(no_edit, overlaps):
            bits |= overlap
        for previous, bits in pairwise(no_edit):
            bits &= previous
        overlaps = [bits ^ no_edit[-1] for bits in no_edit[:-1]]
        yield no_edit[-1]


def _bits_set_at_least(
    matrices: Iterable[np.ndarray], min_counts: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the bits that are set in at least `min_counts[row]` of `matrices`.

    Each bit has a bit-sliced counter initialized to overflow at that threshold. Operands are buffered per digit until
    three can be summed at once (carry-save addition).
    """
    min_counts = np.maximum(min_counts, 0)[:, None]
    all_ones = ~np.zeros((len(min_counts), n_words), np.uint64)
    digits = [
        [all_ones * (-min_counts >> digit & 1 == 1)]
        for digit in range(int(min_counts.max()).bit_length())
    ]
    overflow = all_ones * (min_counts == 0)
    for carry in matrices:
        for operands in digits:
            if len(operands) == 1:
                operands.append(carry)
                break
            total, carry = _full_adder(*operands, carry)
            operands[:] = [total]
        else:
            overflow |= carry
    carry = np.zeros_like(overflow)
    for operands in digits:
        carry = (
            operands[0] & carry
            if len(operands) == 1
            else _full_adder(*operands, carry)[1]
        )
    return overflow | carry


def _full_adder(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitwise sum and carry of three bit arrays. Overwrites `first` and `second`."""
    carry = first & second
    first ^= second
    carry |= np.bitwise_and(first, third, out=second)
    first ^= third
    return first, carry
