"""Exact counts of the frequent words and phrases (n-grams) in a corpus.

Uses Apriori pruning (Agrawal and Srikant, 1994): an n-gram is no more frequent than its prefix and suffix (n-1)-grams.
Each length is counted in turn, and an occurrence is counted only if both pass a hash filter of the frequent (n-1)-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    from_byte_buffer,
    rebatch_by_bytes,
    map_texts,
    offsets_to_segment_ids,
)
from footfall.llm.sieve import HashFilter
from footfall.llm.words import TokenizedTexts, byte_isin, rolling_hashes
from footfall.plans.lineage import materialize, materialize_with_count
from footfall.plans.shapes import require_columns, union_by_name

UNKNOWN_LANGUAGE = "und"
# Phrases never span these delimiters.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_SEPARATORS = PIECE_ENDS + b" \t"
_COMBINED_BYTES = 1 << 20


def frequent_phrases(
    docs: DataFrame, max_words: int = 4, min_count: int = 30
) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of 1 to `max_words` words that occur at least `min_count` times.

    Returns (lang, phrase, n_words, count) and (lang, n), where `n` is the total word count of a language, including
    infrequent words. Texts are tokenized as described in `mine_collocations`.
    """
    require_columns(docs, "text")
    raw_lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    lang = F.make_valid_utf8(F.coalesce(raw_lang, F.lit(UNKNOWN_LANGUAGE)))
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = docs.select(
        lang.alias("lang"), F.xxhash64(lang).alias("salt"), text.alias("text")
    )

    word_counts = materialize(_count_ngrams(texts, 1, None))
    levels = [materialize_with_count(word_counts.filter(F.col("count") >= min_count))]
    while len(levels) < max_words and levels[-1][1]:
        prev_level, n_prev = levels[-1]
        hashes = map_texts(
            partial(_phrase_hashes, n_words=len(levels)),
            "bigint",
            "phrase",
            F.xxhash64("lang"),
        )
        hash_filter = HashFilter(prev_level.select(hashes.alias("hash")), n_prev)
        levels.append(
            materialize_with_count(
                _count_ngrams(texts, len(levels) + 1, hash_filter).filter(
                    F.col("count") >= min_count
                )
            )
        )
        hash_filter.release()
    return union_by_name(level for level, _ in levels), word_counts.groupBy("lang").agg(
        F.sum("count").alias("n")
    )


def _count_ngrams(
    texts: DataFrame, n_words: int, sieve: HashFilter | None
) -> DataFrame:
    """Count n-grams of `n_words` words, pre-aggregating per batch in Python and again per task before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _COMBINED_BYTES):
            yield from _partial_counts(batch, n_words, sieve).to_batches(1 << 16)

    return (
        texts.mapInArrow(count_batches, "lang string, phrase binary, count bigint")
        .groupBy("lang", F.col("phrase").cast("string").alias("phrase"))
        .agg(F.lit(n_words).alias("n_words"), F.sum("count").alias("count"))
    )


def _partial_counts(
    batch: pa.RecordBatch, n_words: int, sieve: HashFilter | None
) -> pa.Table:
    words = TokenizedTexts(pc.ascii_lower(batch["text"]), _SEPARATORS)
    langs = batch["lang"].dictionary_encode()
    text_indices = offsets_to_segment_ids(words.offsets)
    starts = np.arange(len(words))
    if sieve:
        salts = batch["salt"].to_numpy().view(np.uint64)
        candidates = sieve.passing(
            rolling_hashes(words.hashes() ^ salts[text_indices], n_words - 1)
        )
        starts = candidates[:-1][np.diff(candidates) == 1]
        clause_starts = np.searchsorted(
            words.starts, np.flatnonzero(byte_isin(words.data, PIECE_ENDS))
        )
        clause_ids = np.bincount(clause_starts, minlength=len(words)).cumsum()
        starts = starts[clause_ids[starts] == clause_ids[starts + n_words - 1]]

    # Phrases that start `n_words` apart are contiguous, so each phase can be viewed as an array over the same buffer.
    (data, offsets), lang_codes, tables = words.spaced(), langs.indices.to_numpy(), []
    for phase in range(min(n_words, len(offsets))):
        phase_starts = starts[starts % n_words == phase]
        phrases = (
            from_byte_buffer(data, offsets[phase::n_words])
            .take(phase_starts // n_words)
            .cast(pa.binary())
        )
        tables.append(
            pa.table(
                {"lang": lang_codes[text_indices[phase_starts]], "phrase": phrases}
            )
        )
    counts = (
        pa.concat_tables(tables)
        .group_by(["lang", "phrase"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    phrases = pc.binary_slice(counts["phrase"], 0, -1)
    return pa.table(
        {
            "lang": langs.dictionary.take(counts["lang"]),
            "phrase": phrases,
            "count": counts["count_all"],
        }
    )


def _phrase_hashes(phrases: pa.Array, salts: pa.Array, n_words: int) -> pa.Array:
    """Return each phrase's salted hash, matching the rolling hash that `_partial_counts` computes for it in a text."""
    salted = TokenizedTexts(phrases, _SEPARATORS).hashes() ^ np.repeat(
        salts.to_numpy().view(np.uint64), n_words
    )
    return pa.array(rolling_hashes(salted, n_words)[::n_words].view(np.int64))
