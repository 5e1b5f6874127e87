"""Line features for the quality model. They are structural rather than lexical, so one model serves many languages."""

from __future__ import annotations

import operator
import unicodedata
from collections import Counter
from itertools import batched
from typing import NamedTuple

import numpy as np

from footfall.llm.batches import lengths_to_offsets

_LOWER, _UPPER, _DIGIT, _SPACE, _PAUSE, _EXCLAMATION, _BRACKET, _SYMBOL, _BROKEN = (
    range(_N_KINDS := 9)
)
# Character class by Unicode general category, keyed by full code or first letter. Unlisted categories are symbols.
_CHAR_CLASS_BY_CATEGORY = {
    "Lu": _UPPER,
    "L": _LOWER,
    "M": _LOWER,
    "N": _DIGIT,
    "C": _BROKEN,
}
_CHAR_CLASS_BY_CATEGORY |= dict.fromkeys(["Ps", "Pe", "Pi", "Pf", "Pd"], _BRACKET)
_CHAR_CLASS_BY_PUNCTUATION = (
    dict.fromkeys(".,;:。、，", _PAUSE)
    | dict.fromkeys("!?¡¿！？", _EXCLAMATION)
    | dict.fromkeys("'\"", _BRACKET)
)
_CHAR_CLASS_BY_PUNCTUATION["\N{REPLACEMENT CHARACTER}"] = _BROKEN
_SHORT_WORD_LENGTH = 3
_LINES_PER_BATCH = 4096
# Any long enough text repeats most of its words, so repeats are counted within fixed-size windows.
_REPEAT_WINDOW_WORDS = 64
# Smoothing terms added to ratio denominators, so that a line of one or two words is only weak evidence either way.
_PRIOR_CHARS, _PRIOR_WORDS = 20, 4

N_FEATURES = 2 * (_N_KINDS + 4) + 3


class LineFeatures(NamedTuple):
    """Flattened features for the non-blank lines in a batch of texts; `offsets` delimits each text's lines."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: list[str]) -> LineFeatures:
    """Split `texts` on line feeds and compute features for each non-blank line, stripped of surrounding whitespace."""
    line_counts, line_numbers, lines, is_repeated = [], [], [], []
    for text in texts:
        lines_by_number = {
            line_no: line
            for line_no, line in enumerate(map(str.strip, text.split("\n")))
            if line
        }
        frequencies = Counter(lines_by_number.values())
        line_counts.append(len(lines_by_number))
        line_numbers += lines_by_number
        lines += lines_by_number.values()
        is_repeated += [frequencies[line] > 1 for line in lines_by_number.values()]
    lengths = np.array(list(map(len, lines)), np.int64)
    features = np.zeros((len(lines), N_FEATURES), np.float32)
    for batch in (
        slice(start, start + _LINES_PER_BATCH)
        for start in range(0, len(lines), _LINES_PER_BATCH)
    ):
        features[batch] = np.column_stack(
            [*_compute_char_features(lines[batch], lengths[batch]), is_repeated[batch]]
        )
    return LineFeatures(
        lengths_to_offsets(line_counts),
        np.array(line_numbers, np.int32),
        lengths,
        features,
    )


def with_neighbor_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features to each line's. At a text boundary, the line itself is used."""
    indices = np.arange(len(features))
    line_counts = np.diff(offsets)
    prev_indices = np.maximum(indices - 1, np.repeat(offsets[:-1], line_counts))
    next_indices = np.minimum(indices + 1, np.repeat(offsets[1:] - 1, line_counts))
    return np.hstack([features, features[prev_indices], features[next_indices]])


def _compute_char_features(lines: list[str], lengths: np.ndarray) -> list[np.ndarray]:
    char_classes = _classify_chars("\n".join(lines) + "\n")
    line_offsets = lengths_to_offsets(lengths + 1)
    bin_indices = (
        np.repeat(np.arange(len(lines)) * _N_KINDS, lengths + 1) + char_classes
    )
    char_counts = np.bincount(bin_indices, minlength=len(lines) * _N_KINDS).reshape(
        -1, _N_KINDS
    )

    word_starts, word_ends = (
        np.flatnonzero(np.diff(char_classes == _SPACE, prepend=True)).reshape(-1, 2).T
    )
    word_offsets = np.searchsorted(word_starts, line_offsets)
    n_words = np.diff(word_offsets)
    n_short = np.add.reduceat(
        word_ends - word_starts <= _SHORT_WORD_LENGTH, word_offsets[:-1], dtype=np.int64
    )
    word_counts = np.column_stack(
        [
            n_short,
            n_words - n_short,
            [_count_repeated_words(line.split()) for line in lines],
        ]
    )

    ratios = np.hstack(
        [
            char_counts / (lengths + _PRIOR_CHARS)[:, None],
            word_counts / (n_words + _PRIOR_WORDS)[:, None],
        ]
    )
    log_length = np.log(np.minimum(lengths, 2000))
    log_word_length = np.log(np.minimum(lengths / n_words, 20))
    return [ratios, np.sqrt(ratios), log_length, log_word_length]


def _count_repeated_words(words: list[str]) -> tuple[int, int]:
    """Count the words that repeat an earlier word in their window, and those that repeat the previous word."""
    n_distinct = sum(map(len, map(set, batched(words, _REPEAT_WINDOW_WORDS))))
    return len(words) - n_distinct, sum(map(operator.eq, words, words[1:]))


def _classify_chars(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup_table = np.zeros(max(code_points.max(), 255) + 1, np.uint8)
    alphabet = np.concatenate(
        [np.arange(256), np.unique(code_points[code_points > 255])]
    )
    lookup_table[alphabet] = [
        _classify_char(chr(code_point)) for code_point in alphabet.tolist()
    ]
    return lookup_table.take(code_points)


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    return (
        _SPACE
        if char.isspace()
        else _CHAR_CLASS_BY_PUNCTUATION.get(
            char,
            _CHAR_CLASS_BY_CATEGORY.get(
                category, _CHAR_CLASS_BY_CATEGORY.get(category[0], _SYMBOL)
            ),
        )
    )
