"""Line normalization, SimHash fingerprints and blocking keys for near-duplicate detection.

Editing a tenth of a line flips a seventh of the bits in a standard SimHash, which leaves no block intact, so this
variant uses sparse weights. A line's character n-grams are placed on a hash ring, and each block is a majority vote
over the few n-grams that follow its anchor point on the ring. A block is unchanged as long as edits do not affect
those n-grams, regardless of where in the line the edits occur.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Sequence
from itertools import batched, combinations

import numpy as np
import xxhash

from footfall.llm.batches import lengths_to_offsets, splitmix64
from footfall.llm.edits import max_edit_distance

N_BLOCKS = 24
# Lines up to this length have too few long n-grams, so they use short n-grams on several hash rings.
SHORT_LINE_CHARS = 48
_LONG_GRAM, _SHORT_GRAM, _SHORT_RINGS = 8, 3, 6
# Lines up to this length are also indexed by their deletion variants.
TINY_LINE_CHARS = 14
_MAX_DELETIONS = 2
# Keys are seven bytes. The low six bits identify the hash table: a long block, a short block or the deletion variants.
KEY_BYTES, TABLE_BITS = 7, 6
# Bits of each 64-bit n-gram hash reserved for the line's index within its fingerprinting batch.
_LINE_BITS = 7
# N-grams in very long lines are salted per zone. Otherwise all such lines in a language would share the same n-grams.
_ZONE_CHARS = 1 << 17

# Matches Unicode punctuation and symbol blocks, and captures scripts written without spaces: Thai, Lao, kana and Han.
_MULTIBYTE_PATTERN = re.compile(
    r"[\x80-\xbf\u2000-\u2bff\u3000-\u303f]|([\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff])"
)
# Bytes that are never the UTF-8 lead byte of a character matched above.
_NON_TRIGGER_BYTES = bytes(
    byte for byte in range(256) if byte != 0xC2 and not 0xE0 <= byte <= 0xE9
)
_KEPT_ASCII = (string.ascii_letters + string.digits + "\n").encode()
_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or byte in _KEPT_ASCII else ord(" ") for byte in range(256)
).lower()
_DIGITS = string.digits.encode()
_NUMBER = re.compile(b"[0-9]+")


def normalize_lines(text: str) -> list[bytes]:
    """Return each line of `text` as UTF-8: NFKC-normalized, case-folded, single-spaced and without punctuation.

    In scripts written without spaces, each character is a word. Numbers are masked as 0 so that boilerplate differing
    only in dates or counters still matches, except in lines with more digits than letters, where they are the content.
    """
    text = text if text.isascii() else unicodedata.normalize("NFKC", text).casefold()
    encoded = text.encode()
    if len(encoded) > len(text) and encoded.translate(None, _NON_TRIGGER_BYTES):
        encoded = _MULTIBYTE_PATTERN.sub(r" \1 ", text).encode()
    encoded = encoded.translate(_ASCII_NORMALIZATION_TABLE)
    while len(collapsed := encoded.replace(b"  ", b" ")) < len(encoded):
        encoded = collapsed
    lines = map(bytes.strip, encoded.split(b"\n"))
    return list(
        map(_mask_numbers, lines) if any(map(encoded.__contains__, _DIGITS)) else lines
    )


def _mask_numbers(line: bytes) -> bytes:
    n_digits = len(line) - len(line.translate(None, _DIGITS))
    return (
        _NUMBER.sub(b"0", line)
        if n_digits and 2 * n_digits <= len(line.decode()) - line.count(b" ")
        else line
    )


def compute_blocking_keys(
    lines: Sequence[bytes], min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking keys for non-empty normalized lines, and the offsets that delimit each line's keys.

    The length ranges overlap, so any two lines close enough in length to reach `min_similarity` share hash tables.
    """
    lengths = np.fromiter(
        (len(line) if line.isascii() else len(line.decode()) for line in lines),
        np.int64,
        len(lines),
    )

    def rows_in_length_range(lower: int, upper: float) -> np.ndarray:
        return np.flatnonzero(
            (lengths > lower - max_edit_distance(lower + 1, min_similarity))
            & (lengths <= upper)
        )

    long_rows = rows_in_length_range(SHORT_LINE_CHARS, np.inf)
    short_rows = rows_in_length_range(TINY_LINE_CHARS, SHORT_LINE_CHARS)
    block_ids = np.arange(N_BLOCKS)
    variants = [
        (row, variant)
        for row in rows_in_length_range(0, TINY_LINE_CHARS)
        for variant in _deletion_variants(lines[row].decode(), min_similarity)
    ]
    row_ids = np.concatenate(
        [
            long_rows.repeat(N_BLOCKS),
            short_rows.repeat(N_BLOCKS),
            np.array([row for row, _ in variants], int),
        ]
    )
    keys = [
        _make_table_keys(
            compute_simhash_blocks([lines[row] for row in long_rows]), block_ids
        ),
        _make_table_keys(
            compute_simhash_blocks(
                [lines[row] for row in short_rows], _SHORT_GRAM, _SHORT_RINGS
            ),
            N_BLOCKS + block_ids,
        ),
        _make_table_keys(
            np.array(
                [xxhash.xxh3_64_intdigest(variant) for _, variant in variants],
                np.uint64,
            ),
            2 * N_BLOCKS,
        ),
    ]
    return np.concatenate(keys)[np.argsort(row_ids, kind="stable")], lengths_to_offsets(
        np.bincount(row_ids)
    )


def compute_simhash_blocks(
    lines: Sequence[bytes], ngram_size: int = _LONG_GRAM, n_rings: int = 1
) -> np.ndarray:
    """Return the SimHash of each non-empty normalized line as `N_BLOCKS` 64-bit blocks."""
    blocks = [np.zeros((0, N_BLOCKS), np.uint64)]
    for batch in batched(lines, 1 << _LINE_BITS):
        ngrams, offsets = _char_ngrams(batch, ngram_size)
        blocks.append(
            np.hstack(
                [
                    _majority_bits(ngrams, offsets, ring, N_BLOCKS // n_rings)
                    for ring in range(n_rings)
                ]
            )
        )
    return np.vstack(blocks)


def _char_ngrams(
    lines: Sequence[bytes], ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of the newline-padded lines, packed at one byte per character, and each line's offsets."""
    text = (b"\n" + b"\n\n".join(lines) + b"\n" * 9).decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    offsets = np.flatnonzero(code_points == ord("\n"))[: 2 * len(lines) + 1 : 2]
    ngrams = (
        np.ndarray(offsets[-1], "<u8", code_points.astype(np.uint8), strides=1)
        << 64 - 8 * ngram_size
    )
    # Replace n-grams that would cross the end of a line with the line's first n-gram, truncated to the line's length.
    sizes, starts = np.diff(offsets), offsets[:-1]
    first_ngrams = ngrams[starts] << (8 * np.maximum(ngram_size - sizes, 0)).view(
        np.uint64
    )
    ngrams[
        np.maximum(offsets[1:, None] - np.arange(1, ngram_size), starts[:, None])
    ] = first_ngrams[:, None]
    for row in np.flatnonzero(sizes > _ZONE_CHARS):
        ngrams[starts[row] : offsets[row + 1]] += splitmix64(
            np.arange(sizes[row], dtype=np.uint64) // _ZONE_CHARS, 0
        )
    ngrams ^= ngrams >> 32
    return ngrams, offsets


def _majority_bits(
    ngrams: np.ndarray, offsets: np.ndarray, ring: int, n_anchors: int
) -> np.ndarray:
    """For each line and anchor point on the ring, return the bitwise majority of the next four distinct n-gram hashes."""
    line_prefixes = np.arange(len(offsets) - 1, dtype=np.uint64) << 64 - _LINE_BITS
    ring_positions = ngrams * (splitmix64(np.uint64(1), ring) | 1)
    ring_positions >>= _LINE_BITS
    ring_positions |= np.repeat(line_prefixes, np.diff(offsets))
    ring_positions.sort()
    ring_positions = ring_positions.compress(
        np.append(True, ring_positions[1:] != ring_positions[:-1])
    )

    starts = np.searchsorted(ring_positions, line_prefixes)[:, None]
    ends = np.append(starts[1:], len(ring_positions))[:, None]
    anchors = np.arange(n_anchors, dtype=np.uint64) * (
        (1 << 64 - _LINE_BITS) // n_anchors
    )
    indices = np.searchsorted(ring_positions, line_prefixes[:, None] | anchors)
    hashes = []
    for _ in range(4):
        indices = np.where(indices == ends, starts, indices)
        hashes.append(splitmix64(ring_positions[indices] << _LINE_BITS, 1))
        indices += 1
    a, b, c, d = hashes
    return a & b & (c | d) | c & d & (a | b)


def _deletion_variants(line: str, min_similarity: float) -> set[bytes]:
    """Return the deletion neighbourhood of a tiny line. Two lines within the edit limit share at least one variant."""
    lengths = range(len(line), TINY_LINE_CHARS + 1)
    max_edits = max(
        edits
        for other_length in lengths
        if (edits := max_edit_distance(other_length, min_similarity))
        >= other_length - len(line)
    )
    sizes = range(max(len(line) - min(max_edits, _MAX_DELETIONS), 0), len(line) + 1)
    return {
        "".join(chars).encode() for size in sizes for chars in combinations(line, size)
    }


def _make_table_keys(values: np.ndarray, table_ids: np.ndarray | int) -> np.ndarray:
    hashes = splitmix64(values, 1) >> 64 - 8 * KEY_BYTES + TABLE_BITS
    return (hashes << TABLE_BITS | np.array(table_ids, np.uint64)).ravel()
