"""Levenshtein distance threshold checks. Results are exact, but cheap bounds are tried first."""

from __future__ import annotations

import math
from bisect import bisect
from itertools import batched, product

import numpy as np

_STRIPE_CHARS = 1 << 15
_ANCHOR_ATTEMPTS = 8
_CHECK_EVERY = 32
# (left, right) word counts to skip when realigning after a mismatch, smallest first.
_SKIPS = sorted(product(range(4), repeat=2), key=max)[1:]


def max_edit_distance(length: int, min_similarity: float) -> int:
    """Return the largest edit distance that meets `min_similarity`, given the length of the longer string."""
    return math.floor((1 - min_similarity) * length + 1e-9)


def are_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether 1 - edit distance / length of the longer string is at least `min_similarity`."""
    max_distance = max_edit_distance(max(len(left), len(right)), min_similarity)
    if abs(len(left) - len(right)) > max_distance:
        return False
    left, right = _strip_common_affixes(left, right)
    if max(len(left), len(right)) <= max_distance:
        return True
    if (
        _word_alignment_upper_bound(left, right, max_distance) <= max_distance
        or _anchor_upper_bound(left, right) <= max_distance
    ):
        return True
    if max(len(left), len(right)) <= _STRIPE_CHARS:
        return _is_within_distance(*sorted((left, right), key=len), max_distance)
    # Trimming equal-length suffixes never increases the distance, and the first third is enough to reject unrelated text.
    n_trimmed = 2 * min(len(left), len(right)) // 3
    return all(
        edit_distance(left[: len(left) - n], right[: len(right) - n]) <= max_distance
        for n in (n_trimmed, 0)
    )


def are_similar_by_word_alignment(left: str, right: str, min_similarity: float) -> bool:
    """Check a fast sufficient condition for `are_similar` that most near-duplicates meet. False is inconclusive."""
    max_distance = max_edit_distance(max(len(left), len(right)), min_similarity)
    return _word_alignment_upper_bound(left, right, max_distance) <= max_distance


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance in code points, computed bit-parallel one stripe at a time (Myers, 1999)."""
    deltas = [1] * len(right)
    for start in range(0, len(left), _STRIPE_CHARS):
        deltas = _stripe_horizontal_deltas(
            left[start : start + _STRIPE_CHARS], right, deltas
        )
    return len(left) + sum(deltas)


def _stripe_horizontal_deltas(
    stripe: str, right: str, deltas_above: list[int]
) -> list[int]:
    """Return the horizontal deltas of the stripe's last DP row, given those of the row above the stripe."""
    char_masks = _places(stripe)
    full_mask = (1 << len(stripe)) - 1
    last_bit = len(stripe) - 1
    v_pos, v_neg, deltas = full_mask, 0, []
    for char, delta in zip(right, deltas_above):
        matches = char_masks.get(char, 0) | (delta < 0)
        diag_zero = ((matches & v_pos) + v_pos) ^ v_pos | matches | v_neg
        h_pos = v_neg | (diag_zero | v_pos) ^ full_mask
        h_neg = v_pos & diag_zero
        deltas.append((h_pos >> last_bit & 1) - (h_neg >> last_bit))
        h_pos = h_pos << 1 | (delta > 0)
        h_neg = h_neg << 1 | (delta < 0)
        v_pos = (h_neg | (diag_zero | h_pos) ^ full_mask) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return deltas


def _is_within_distance(shorter: str, longer: str, max_distance: int) -> bool:
    """Return whether the distance is at most `max_distance`. The final DP diagonal never decreases, allowing early exit."""
    char_masks = _places(longer)
    full_mask = (1 << len(longer)) - 1
    v_pos, v_neg, n_processed = full_mask, 0, 0
    for chars in batched(shorter, _CHECK_EVERY):
        for char in chars:
            matches = char_masks.get(char, 0) | v_neg
            diag_zero = ((matches & v_pos) + v_pos) ^ v_pos | matches
            h_pos = (v_neg | (diag_zero | v_pos) ^ full_mask) << 1 | 1
            v_pos = (
                (v_pos & diag_zero) << 1 | (diag_zero | h_pos) ^ full_mask
            ) & full_mask
            v_neg = h_pos & diag_zero
        n_processed += len(chars)
        prefix_mask = full_mask >> len(shorter) - n_processed
        if (
            n_processed
            + (v_pos & prefix_mask).bit_count()
            - (v_neg & prefix_mask).bit_count()
            > max_distance
        ):
            return False
    return len(longer) - len(shorter) <= max_distance


def _places(text: str) -> dict[str, int]:
    """Map each character of `text` to a bitmask of the positions where it occurs."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return {
        char: int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )
        for char in set(text)
    }


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _common_prefix_length(left: str, right: str) -> int:
    if left[:1] != right[:1]:
        return 0
    return bisect(
        range(1, len(right) + 1),
        False,
        key=lambda length: not left.startswith(right[:length]),
    )


def _word_alignment_upper_bound(left: str, right: str, limit: float = math.inf) -> int:
    """Return an upper bound on the distance by greedily aligning words and replacing the text between matches."""
    left_words = left.split(" ")
    right_words = right.split(" ")
    n_left = len(left_words)
    n_right = len(right_words)
    i = 0
    j = 0
    cost = 0
    while i < n_left and j < n_right and cost <= limit:
        if left_words[i] != right_words[j]:
            for left_skip, right_skip in _SKIPS:
                if i + left_skip < n_left and j + right_skip < n_right:
                    if left_words[i + left_skip] == right_words[j + right_skip]:
                        break
            else:
                left_skip = right_skip = 1
            cost += max(
                _length_with_spaces(left_words[i : i + left_skip]),
                _length_with_spaces(right_words[j : j + right_skip]),
            )
            i, j = i + left_skip, j + right_skip
        else:
            i, j = i + 1, j + 1
    return cost + _length_with_spaces(left_words[i:] + right_words[j:])


def _length_with_spaces(words: list[str]) -> int:
    return len("".join(words)) + len(words)


def _anchor_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the distance by recursively splitting both strings at a common substring."""
    width = len(left).bit_length() ** 2 // 10 + 4
    middle = len(left) // 2
    for left_pos in range(middle, len(left) - width, width)[:_ANCHOR_ATTEMPTS]:
        anchor, expected_pos = left[left_pos : left_pos + width], left_pos * len(
            right
        ) // len(left)
        candidates = {
            right.find(anchor, expected_pos),
            right.rfind(anchor, 0, expected_pos + width),
        } - {-1}
        if candidates:
            right_pos = min(candidates, key=lambda pos: abs(pos - expected_pos))
            halves = (left[:left_pos], right[:right_pos]), (
                left[left_pos:],
                right[right_pos:],
            )
            return sum(
                _anchor_upper_bound(*_strip_common_affixes(*half)) for half in halves
            )
    return max(len(left), len(right))
