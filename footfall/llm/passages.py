"""Find the repeated passages in a corpus and the document shards to search for each one.

Documents are sorted by id and range-partitioned into shards of bounded size. A word's global position (`place`) packs
its shard and its index in that shard into one integer, so positions follow corpus order. Repeats within a shard are
found locally. Cross-shard repeats take two shuffles, and each shard deduplicates its keys before emitting them:

1. Anchors. A window's anchor is the minimum hash of its shorter word n-grams (winnowing; Schleimer et al., 2003).
   Equal windows have equal anchors and adjacent windows usually share one, so non-repeated text is filtered out
   with about a seventh as many rows.
2. Windows. Windows with a shared anchor are verified by fingerprint, which gives the first occurrence of each.

Adjacent repeated windows are then merged into passages, whose text is read from their first occurrence.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div, total
from footfall.llm.batches import lengths_to_offsets
from footfall.llm.documents import document_key
from footfall.llm.words import SPACE, TokenizedTexts, rolling_hashes
from footfall.plans.lineage import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)
from footfall.plans.ordering import RangePartitionedOrder
from footfall.plans.pinning import PrepartitionedTable
from footfall.plans.spreading import get_parallelism

SHARD_BYTES = 4 << 20
# Fixed per-document overhead, so that a shard of empty documents is also bounded in size.
_ROW_BYTES = 64
_WORD_BITS = 32
# Longer passages are matched in chunks, and longer words by their digest, to limit the depth of the matching automaton.
_PASSAGE_WINDOWS = 256
_MAX_WORD_LENGTH = 65

_PASSAGE_SCHEMA = "shard bigint, first bigint, n_words bigint"


def shard_documents(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES
) -> PrepartitionedTable:
    """Return (document, text, offset, shard) per distinct document, sharded in id order at about `shard_bytes` each."""
    texts = docs.select(
        document_key().alias("document"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    n_bytes = F.max(F.octet_length("text").cast("bigint") + _ROW_BYTES)
    doc_sizes = texts.groupBy("document").agg(
        n_bytes.alias("n_bytes"), F.count("*").alias("n_copies")
    )
    metrics = {
        "n_rows": F.count("*"),
        "n_bytes": total("n_bytes"),
        "n_repeated": F.count_if(F.col("n_copies") > 1),
    }
    doc_sizes, stats = materialize_with_metrics(doc_sizes, **metrics)
    ordered = RangePartitionedOrder(doc_sizes, [], ["document"], stats["n_rows"])
    offsets = ordered.rows.select(
        "document", ordered.total_before(F.col("n_bytes")).alias("offset")
    )

    shard_bytes = min(
        shard_bytes, stats["n_bytes"] // get_parallelism(docs.sparkSession) + 1
    )
    unique_docs = (
        texts.dropDuplicates(["document"]) if stats["n_repeated"] else texts
    ).join(offsets, "document")
    unique_docs = unique_docs.withColumn(
        "shard", floor_div(F.col("offset"), shard_bytes)
    )
    shards = PrepartitionedTable(
        unique_docs, "shard", -(-stats["n_bytes"] // shard_bytes)
    )
    release_materialized(doc_sizes)
    return shards


def find_repeated_passages(shards: PrepartitionedTable, window: int) -> DataFrame:
    """Return (shard, first, n_words, passage) for each shard's repeated passages; `first` is the first occurrence.

    Every window that also occurs at an earlier position is covered by an occurrence of one of its shard's passages.
    """

    def scan_shard(rows: pa.Table) -> pa.Table:
        windows = _Windows(Shard(rows), window)
        first_positions = windows.places[
            _first_occurrence_indices(windows.fingerprints)
        ]
        is_repeat = first_positions != windows.places
        repeats = (
            _windows_to_passages(
                windows.places[is_repeat], first_positions[is_repeat], window
            )
            .to_struct_array()
            .combine_chunks()
        )
        columns = {"anchors": pa.array(windows.anchors).unique(), "repeats": repeats}
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
        return pa.table({"shard": rows["shard"][:1], **columns})

    def extract_passages(rows: pa.Table, spans: pa.Table) -> pa.Table:
        shard = Shard(rows) if len(spans) else None
        passages = [
            shard.quote(*span)
            for span in zip(spans["first"].to_pylist(), spans["n_words"].to_pylist())
        ]
        return spans.select(["first", "n_words"]).append_column(
            "passage", pa.array(passages, pa.binary())
        )

    schema = (
        f"shard bigint, anchors array<bigint>, repeats array<struct<{_PASSAGE_SCHEMA}>>"
    )
    shard_summaries = materialize(shards.parts().applyInArrow(scan_shard, schema))
    cross_shard_repeats = _find_cross_shard_repeats(
        shards, _shared_anchors(shard_summaries), window
    )
    all_repeats = materialize(
        shard_summaries.select(F.inline("repeats")).union(cross_shard_repeats)
    )
    release_materialized(shard_summaries)
    spans = all_repeats.select(
        F.shiftright("first", _WORD_BITS).alias("shard"), "first", "n_words"
    ).distinct()
    texts = materialize(
        shards.visited_by(spans).applyInArrow(
            extract_passages, "first bigint, n_words bigint, passage binary"
        )
    )
    return all_repeats.join(texts, ["first", "n_words"])


def _shared_anchors(shard_summaries: DataFrame) -> DataFrame:
    """Return (shard, anchor) for anchors that occur in more than one shard."""
    anchors = shard_summaries.select("shard", F.explode("anchors").alias("anchor"))
    anchor_counts = anchors.withColumn(
        "n_shards", F.count("*").over(Window.partitionBy("anchor"))
    )
    return materialize(anchor_counts.filter("n_shards > 1").drop("n_shards"))


def _find_cross_shard_repeats(
    shards: PrepartitionedTable, anchors: DataFrame, window: int
) -> DataFrame:
    """Return (shard, first, n_words) for passages that also occur in an earlier shard."""

    def find_candidate_windows(rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        if not len(shared_anchors):
            return pa.table({})
        windows = _Windows(Shard(rows), window)
        candidates = np.flatnonzero(
            pc.is_in(windows.anchors, shared_anchors["anchor"].combine_chunks())
        )
        candidates = candidates[
            _first_occurrence_indices(windows.fingerprints[candidates])
            == np.arange(len(candidates))
        ]
        columns = {
            "anchor": windows.anchors,
            "fingerprint": windows.fingerprints,
            "place": windows.places,
        }
        return pa.table({name: values[candidates] for name, values in columns.items()})

    def merge_windows(repeats: pa.Table) -> pa.Table:
        positions = repeats["place"].to_numpy()
        first_positions = repeats["first"].to_numpy()
        order = np.argsort(positions)
        return _windows_to_passages(positions[order], first_positions[order], window)

    return (
        shards.visited_by(anchors)
        .applyInArrow(
            find_candidate_windows, "anchor bigint, fingerprint bigint, place bigint"
        )
        .select(
            "place",
            F.min("place")
            .over(Window.partitionBy("fingerprint", "anchor"))
            .alias("first"),
        )
        .filter("first < place")
        .groupBy(F.shiftright("place", _WORD_BITS))
        .applyInArrow(merge_windows, _PASSAGE_SCHEMA)
    )


class Shard:
    """One shard's documents, sorted and tokenized. `first_place` is the global position of its first word."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("offset")
        self.words = TokenizedTexts(self.rows["text"].combine_chunks())
        self.first_place = rows["shard"][0].as_py() << _WORD_BITS

    @cached_property
    def stream(self) -> tuple[bytes, np.ndarray]:
        """All words joined by single spaces, with a leading and a trailing space, and the offset of each space."""
        data, offsets = self.words.spaced()
        sizes = np.diff(offsets)
        keep_mask = np.ones(len(data), bool)
        for word_index in np.flatnonzero(sizes > _MAX_WORD_LENGTH + 1):
            start = offsets[word_index]
            end = offsets[word_index + 1] - 1
            # Words never contain tabs, so a tab-prefixed digest cannot collide with a real word.
            data[start : start + _MAX_WORD_LENGTH] = bytearray(
                f"\t{hashlib.sha256(data[start:end]).hexdigest()}", "ascii"
            )
            keep_mask[start + _MAX_WORD_LENGTH : end] = False
        return bytes([SPACE]) + data[keep_mask].tobytes(), lengths_to_offsets(
            np.minimum(sizes, _MAX_WORD_LENGTH + 1)
        )

    def quote(self, position: int, n_words: int) -> bytes:
        """Return the slice of `stream` containing `n_words` words, starting at the global `position`."""
        stream, space_offsets = self.stream
        return stream[
            space_offsets[position - self.first_place] : space_offsets[
                position - self.first_place + n_words
            ]
            + 1
        ]


class _Windows:
    """The position, fingerprint and anchor of every sliding window of `length` words in each document of a shard."""

    def __init__(self, shard: Shard, length: int):
        hashes = shard.words.hashes()
        offsets = shard.words.offsets
        starts = np.flatnonzero(
            np.arange(len(hashes)) + length <= np.repeat(offsets[1:], np.diff(offsets))
        )
        anchor_words = max(1, 2 * length // 5)
        self.places = shard.first_place + starts
        self.fingerprints = rolling_hashes(hashes, length)[starts].view(np.int64)
        ngram_hashes = rolling_hashes(hashes, anchor_words).view(np.int64)
        self.anchors = _sliding_min(ngram_hashes, length - anchor_words + 1)[starts]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _windows_to_passages(
    positions: np.ndarray, first_positions: np.ndarray, window: int
) -> pa.Table:
    """Merge one shard's repeated windows, sorted by position, into (shard, first, n_words) passages.

    The source text is split wherever one of its repeats starts or ends, so each window belongs to exactly one passage.
    """
    is_break = (
        (np.diff(positions) != 1)
        | (np.diff(first_positions) != 1)
        | (first_positions[1:] % _PASSAGE_WINDOWS == 0)
    )
    bounds = np.unique(
        np.concatenate(
            [
                first_positions[:1],
                first_positions[1:][is_break],
                first_positions[:-1][is_break] + 1,
                first_positions[-1:] + 1,
            ]
        )
    )
    repeated = np.flatnonzero(pc.is_in(bounds[:-1], pa.array(first_positions)))
    shard = np.repeat(positions[:1] >> _WORD_BITS, len(repeated))
    return pa.table(
        {
            "shard": shard,
            "first": bounds[repeated],
            "n_words": np.diff(bounds)[repeated] + window - 1,
        }
    )
