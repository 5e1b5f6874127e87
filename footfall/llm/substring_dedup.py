"""Exact substring deduplication across a corpus (Lee et al., 2022) using Aho-Corasick automata.

The `passages` module identifies repeated passages. Each document shard compiles its relevant passages into automata
and scans all of its documents with them, so a word is only removed where the text exactly matches an earlier passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import from_byte_buffer, lengths_to_offsets
from footfall.llm.documents import document_key
from footfall.llm.passages import (
    SHARD_BYTES,
    Shard,
    find_repeated_passages,
    shard_documents,
)
from footfall.llm.words import TokenizedTexts
from footfall.plans.shapes import require_columns

# An automaton uses about 80 bytes of memory per byte of passage text.
AUTOMATON_BYTES = 1 << 20

_ADDED_COLUMNS = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<first_word bigint, n_words bigint>>",
}


def dedup_substrings(
    docs: DataFrame, window: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from `docs` every sequence of `window` consecutive words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller `doc_id` (nulls first) or an
    earlier start in the same text. Windows are matched against the original input, so the first occurrence of a passage
    is kept. Each removed word's trailing whitespace is also removed; the rest of `text` is unchanged.

    Every row is returned with `n_words` (the original count), `n_removed` and `removed_spans` (zero-based first_word,
    n_words). These overwrite existing columns with the same names; other columns pass through. Null, blank and short
    texts are unchanged, long texts are not truncated, and an empty input returns no rows. Duplicate rows count as one
    document and get the same result. Different texts with the same id are ordered by hash. `shard_bytes` limits the
    amount of text per task and does not affect the result.
    """
    require_columns(docs, "doc_id", "text")
    if window < 2 or shard_bytes < 1:
        raise ValueError(
            "a window needs at least two words, and shard_bytes must be positive"
        )
    shards = shard_documents(docs, shard_bytes)
    added_fields = (f"{name} {data_type}" for name, data_type in _ADDED_COLUMNS.items())
    schema = ", ".join(
        [
            shards.rows.select("document").schema.toDDL(),
            "cut_text string",
            *added_fields,
        ]
    )
    deduped = shards.visited_by(find_repeated_passages(shards, window)).applyInArrow(
        _dedup_shard, schema
    )

    # Blank the original text to keep it out of the shuffle. The deduplicated text replaces it after the join.
    row = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), ""))
    joined = docs.select(document_key().alias("document"), row.alias("row")).join(
        deduped, "document"
    )
    row = F.col("row").withField("text", F.concat("row.text", "cut_text"))
    for name in _ADDED_COLUMNS:
        row = row.withField(name, F.col(name))
    return joined.select(row.alias("row")).select("row.*")


def _dedup_shard(rows: pa.Table, passages: pa.Table) -> pa.Table:
    if not len(rows):
        return pa.table({})
    shard = Shard(rows)
    coverage_diff = np.zeros(len(shard.words) + 1, np.int64)
    for starts, stops in _find_later_occurrences(shard, passages):
        coverage_diff += np.bincount(
            starts, minlength=len(coverage_diff)
        ) - np.bincount(stops, minlength=len(coverage_diff))
    return _cut(shard.words, coverage_diff.cumsum()[:-1] > 0).add_column(
        0, "document", shard.rows["document"]
    )


def _find_later_occurrences(
    shard: Shard, passages: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each automaton, yield the start and stop word indices of in-document matches, excluding first occurrences."""
    stream, space_offsets = shard.stream
    # Deduplicate: a passage from an earlier shard that also repeats within this shard is listed twice.
    passages = passages.group_by(["passage", "n_words"], use_threads=False).aggregate(
        [("first", "min")]
    )
    first_positions = passages["first_min"].to_numpy()
    lengths = passages["n_words"].to_numpy()
    doc_offsets = shard.words.offsets
    for automaton in _build_automata(passages["passage"]):
        matches = np.fromiter(
            chain.from_iterable(automaton.iter(stream.decode("latin-1"))), np.int64
        )
        match_ends, passage_idx = matches.reshape(-1, 2).T
        stops = np.searchsorted(space_offsets, match_ends)
        starts = stops - lengths[passage_idx]
        in_one_document = (
            stops <= doc_offsets[np.searchsorted(doc_offsets, starts, side="right")]
        )
        is_duplicate = in_one_document & (
            shard.first_place + starts > first_positions[passage_idx]
        )
        yield starts[is_duplicate], stops[is_duplicate]


def _build_automata(passages: pa.ChunkedArray) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that map passages to their indices. Each byte is treated as one character."""
    batch_ids = (
        np.cumsum(pc.binary_length(passages).to_numpy(), dtype=np.int64)
        // AUTOMATON_BYTES
    )
    for batch_id in np.unique(batch_ids):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        indices = np.flatnonzero(batch_ids == batch_id)
        for index, passage in zip(indices.tolist(), passages.take(indices).to_pylist()):
            automaton.add_word(passage.decode("latin-1"), index)
        automaton.make_automaton()
        yield automaton
        automaton.clear()


def _cut(words: TokenizedTexts, remove_mask: np.ndarray) -> pa.Table:
    """Drop the words flagged in `remove_mask` and return each text with its word counts and removed spans."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = remove_mask[:-1] & remove_mask[1:]
    continues_span[words.offsets] = False
    starts = np.flatnonzero(remove_mask & ~continues_span[:-1])
    stops = np.flatnonzero(remove_mask & ~continues_span[1:]) + 1
    span_offsets = np.searchsorted(starts, words.offsets)
    doc_idx = np.searchsorted(words.offsets, starts, side="right") - 1

    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[stops], text_ends[doc_idx]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[text_ends] = False
    text_offsets = (
        words.text_starts
        - np.arange(len(span_offsets))
        - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )

    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[doc_idx], stops - starts], ["first_word", "n_words"]
    )
    return pa.table(
        {
            "cut_text": from_byte_buffer(words.data[keep_mask], text_offsets).cast(
                pa.string()
            ),
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
            "removed_spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans
            ),
        }
    )
