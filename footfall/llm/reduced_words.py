"""Find all word pairs at edit distance 1 using neighborhood generation over a reduced alphabet (Boytsov, 2011).

Characters are hashed to a small set of symbols. One edit to a word is at most one edit to its reduced form, and the
alphabet is small enough to enumerate every deletion, substitution and insertion. Joining this neighborhood to the
reduced vocabulary finds every true match, and comparing the original strings removes the false positives.

In a large vocabulary, many words share a reduced form. Since a single edit leaves one half of a word unchanged, the
join key also includes a hash of that half's original characters. Each word is indexed under two keys, one per half.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    to_byte_buffer,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
)
from footfall.llm.sieve import HashFilter
from footfall.llm.words import HASH_BASE, INVERSE_BASE, modular_powers
from footfall.plans.lineage import materialize_with_count
from footfall.plans.spreading import get_parallelism

_SLICE_BYTES = 1 << 15
_SHORT_WORD_BYTES = 256


def find_one_edit_neighbors(vocabulary: DataFrame, n_symbols: int = 8) -> DataFrame:
    """Return (word, near, near_n) for all word pairs in `vocabulary` (word, n) that are one code point edit apart.

    Each pair appears once in each direction. `n_symbols` trades neighborhood size against the number of false
    positive candidates and does not affect the result.
    """
    partitioned = vocabulary.repartition(
        get_parallelism(vocabulary.sparkSession), "word"
    )
    index_keys = map_texts(
        partial(_word_keys, n_symbols=n_symbols), "array<bigint>", "word"
    )
    index = partitioned.select("word", "n", F.posexplode_outer(index_keys)).toDF(
        "near", "near_n", "half", "hash"
    )
    index, n_entries = materialize_with_count(index)
    # Most neighborhood keys match no word, so drop them with a Bloom filter before the shuffle.
    neighbor_keys_fn = partial(
        _neighbor_keys, n_symbols=n_symbols, sieve=HashFilter(index, n_entries)
    )
    probe_keys = map_texts(
        neighbor_keys_fn, "array<bigint>", "word", slice_bytes=_SLICE_BYTES
    )
    probes = partitioned.select("word", F.explode_outer(probe_keys).alias("hash"))

    # A pair can match on both halves (e.g. 'aab' and 'ab'). Keep only the first-half match to avoid duplicates.
    first_half_matches = F.expr("startswith(word, left(near, length(near) div 2))")
    is_match = one_edit_apart(F.col("word"), F.col("near")) & (
        first_half_matches == (F.col("half") == 0)
    )
    return probes.join(index, "hash").filter(is_match).select("word", "near", "near_n")


def one_edit_apart(left: Column, right: Column) -> Column:
    """Return whether two strings differ by exactly one code point insertion, deletion or substitution.

    Spark's `levenshtein` takes quadratic time, so long strings are compared by their suffixes after the first mismatch.
    """
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    first_mismatch = F.array_position(char_matches, False).cast("int")

    def get_suffix(word: Column, other: Column) -> Column:
        return F.substr(
            word, first_mismatch + (F.length(word) >= F.length(other)).cast("int")
        )

    is_short = F.octet_length(left) <= _SHORT_WORD_BYTES
    return F.when(is_short, F.levenshtein(left, right, 1) == 1).otherwise(
        (left != right) & (get_suffix(left, right) == get_suffix(right, left))
    )


class _PolynomialWordHashes:
    """Polynomial hashes of reduced words, which can be updated for any single edit in constant time.

    Per-position arrays have one entry for each character, plus one for the end of each word.
    """

    def __init__(self, words: pa.Array, n_symbols: int):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_hashes = splitmix64(
            np.insert(code_points, self.lengths.cumsum(), 0).astype(np.uint64), 1
        )
        offsets = lengths_to_offsets(self.lengths + 1)
        self._firsts = offsets[:-1]
        self.owners = offsets_to_segment_ids(offsets)
        self._places = np.arange(len(char_hashes)) - self._firsts[self.owners]
        self._weights = modular_powers(HASH_BASE, self.lengths.max() + 1)[self._places]
        self._unweights = modular_powers(INVERSE_BASE, self.lengths.max() + 1)
        self._letter_sums = _exclusive_cumsum(char_hashes * self._weights)

        self._terms = (char_hashes % n_symbols + 1) * self._weights
        prefix_sums = _exclusive_cumsum(self._terms)
        self._before = prefix_sums - prefix_sums[self._firsts][self.owners]
        self.forms = self._before[offsets[1:] - 1]
        self._symbols = np.arange(1, n_symbols + 1, dtype=np.uint64)

    def halves(self, length_delta: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash each half of a word after an edit in the other half changes its length by `length_delta`."""
        sums = self._letter_sums
        starts = self._firsts
        new_lengths = np.maximum(self.lengths + length_delta, 0)
        second_start = np.maximum(self.lengths - (new_lengths + 1) // 2, 0)
        first_half = sums[starts + new_lengths // 2] - sums[starts]
        second_half = (
            sums[starts + self.lengths] - sums[starts + second_start]
        ) * self._unweights[second_start]
        return splitmix64(first_half, 2 * new_lengths), splitmix64(
            second_half, 2 * new_lengths + 1
        )

    def neighbourhood(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, keys) for all deletions, then for all substitutions and insertions of each symbol."""
        suffix = self.forms[self.owners] - self._before
        char_idx = np.flatnonzero(self._places < self.lengths[self.owners])
        deletion_keys = (
            self._before
            + (suffix - self._terms) * np.uint64(INVERSE_BASE)
            + self._spared(-1)
        )[char_idx]
        substitution_base = (self._before + suffix - self._terms + self._spared(0))[
            char_idx
        ]
        insertion_base = self._before + suffix * np.uint64(HASH_BASE) + self._spared(1)
        word_idx = self.owners[char_idx]
        weights = self._weights[char_idx]
        yield word_idx, deletion_keys
        for symbol in self._symbols:
            yield word_idx, substitution_base + symbol * weights
            yield self.owners, insertion_base + symbol * self._weights

    def _spared(self, length_delta: int) -> np.ndarray:
        """Return, for each position, the hash of the half that an edit at that position leaves unchanged."""
        first_half, second_half = self.halves(length_delta)
        in_second_half = (
            self._places >= ((self.lengths + length_delta) // 2)[self.owners]
        )
        return np.where(
            in_second_half, first_half[self.owners], second_half[self.owners]
        )


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return values.cumsum() - values


def _word_keys(words: pa.Array, n_symbols: int) -> pa.Array:
    hashes = _PolynomialWordHashes(words, n_symbols)
    keys = hashes.forms[:, None] + np.column_stack(hashes.halves(0))
    return pa.ListArray.from_arrays(
        np.arange(0, keys.size + 1, 2, np.int32), keys.ravel().view(np.int64)
    )


def _neighbor_keys(words: pa.Array, n_symbols: int, sieve: HashFilter) -> pa.Array:
    """Return each word's distinct neighborhood keys that pass the Bloom filter `sieve`."""
    candidates = []
    for word_idx, keys in _PolynomialWordHashes(words, n_symbols).neighbourhood():
        hits = sieve.passing(keys)
        candidates.append((word_idx[hits], keys[hits].view(np.int64)))
    word_idx, keys = map(np.concatenate, zip(*candidates))
    order = np.lexsort((keys, word_idx))
    word_idx, keys = word_idx[order], keys[order]
    is_distinct = (np.diff(word_idx, prepend=-1) != 0) | (np.diff(keys, prepend=0) != 0)
    offsets = np.searchsorted(word_idx[is_distinct], np.arange(len(words) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), keys[is_distinct])
