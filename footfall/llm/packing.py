"""Sequence packing: pack documents into full training sequences with balanced compute cost.

Attention cost is quadratic in document length, so sequences with the same token count can differ several-fold in
cost. Documents are split into pieces, which are assigned longest first to the lowest-cost sequence with room.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from footfall.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder
from footfall.plans.shapes import require_columns
from footfall.plans.spreading import explode_range, get_parallelism

_PIECES_SCHEMA = "array<struct<doc_tokens: bigint, start: bigint, ids: binary>>"
_SHARDS_PER_TASK = 128


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    `end_id` is appended to every document. A piece of n tokens costs n + `attention_weight` * n * n; the default
    weight is 1 / (6 * model width) for a width of 768. A piece that fits in no sequence is split to fill a gap of at
    least `min_cut` tokens, or else starts a new sequence. The corpus is hash-partitioned into shards of about
    `shard_bytes` of text, which are packed independently.
    """

    capacity: int = 1024
    end_id: int = 0
    attention_weight: float = 1 / (6 * 768)
    min_cut: int = 32
    shard_bytes: int = 1 << 21

    def __post_init__(self):
        if (
            min(self.capacity, self.min_cut, self.shard_bytes) < 1
            or self.attention_weight < 0
        ):
            raise ValueError(
                "capacity, min_cut and shard_bytes must be positive, and attention_weight not negative"
            )

    def cost(self, length):
        """Estimate the training cost of one piece. `length` may be a scalar, an array or a Column."""
        return length + self.attention_weight * length * length


class Placement(NamedTuple):
    """Assignment of `length` tokens of the input at index `piece`, starting at token `skip`, to `offset` in `sequence`."""

    piece: int
    skip: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per document piece. Every token appears in exactly one piece.

    Columns: `doc_id`, `doc_tokens` (including the end id), `start` in the document, `length`, `ids` (little-endian
    uint32), `sequence_id`, `offset` in the sequence, and the piece's `cost`. Sequence ids are unique but not
    consecutive. The result does not depend on how `docs` is partitioned; ties in piece length are broken by doc_id.

    A null or empty text yields only the end id, and a long text is split into full sequences plus a remainder. Every
    row is packed, including duplicates and null ids. Other columns are ignored, and empty input returns no rows.
    """
    require_columns(docs, "doc_id", "text")
    doc_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    n_bytes, has_unique_ids = docs.agg(
        F.sum(doc_bytes), F.count("*") == F.count_distinct("doc_id")
    ).first()
    docs = (
        docs.select("doc_id", "text", F.lit(None).alias("copy"))
        if has_unique_ids
        else _with_copy_numbers(docs)
    )
    n_shards = math.ceil((n_bytes or 1) / packing.shard_bytes)

    tokenize = partial(_tokenize_into_pieces, encoder=encoder, packing=packing)
    pieces = (
        docs.select(
            "doc_id",
            "copy",
            F.inline_outer(
                map_texts(tokenize, _PIECES_SCHEMA, "text", slice_bytes=1 << 22)
            ),
        )
        .withColumn(
            "shard",
            F.pmod(F.xxhash64("doc_id", "start", "ids", "copy"), F.lit(n_shards)).cast(
                "int"
            ),
        )
        .drop("copy")
        .repartitionById(
            max(2, get_parallelism(docs.sparkSession), n_shards // _SHARDS_PER_TASK),
            "shard",
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, n_shards, packing)

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, doc_tokens bigint, start bigint, length bigint, "
        "ids binary, sequence_id bigint, offset bigint"
    )
    return (
        pieces.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .withColumn("cost", packing.cost(F.col("length")))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per training sequence.

    Columns: `sequence_id`, `ids` padded to `capacity`, the `lengths` of its pieces for the attention mask, and `cost`.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("cost").alias("cost"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("lengths"),
        "cost",
    )


def place_pieces(lengths: Sequence[int], packing: PackingConfig) -> Iterator[Placement]:
    """Greedily assign pieces, longest first, to the lowest-cost sequence with room. Lengths must not exceed the capacity."""
    n_sequences = math.ceil(sum(lengths) / packing.capacity)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    pending = sorted((-length, piece, 0) for piece, length in enumerate(lengths))
    # Lengths are non-increasing, so a sequence with room stays eligible until it is assigned a piece.
    usage_heap = [(0, sequence) for sequence in range(n_sequences)]
    eligible_heap = []
    while pending:
        neg_length, piece, skip = heapq.heappop(pending)
        length = -neg_length
        while usage_heap and usage_heap[0][0] + length <= packing.capacity:
            _, sequence = heapq.heappop(usage_heap)
            heapq.heappush(eligible_heap, (costs[sequence], sequence))
        if eligible_heap:
            _, sequence = heapq.heappop(eligible_heap)
        elif (gap := packing.capacity - usage_heap[0][0]) >= packing.min_cut:
            _, sequence = heapq.heappop(usage_heap)
            heapq.heappush(pending, (gap - length, piece, skip + gap))
            length = gap
        else:
            sequence = len(used)
            used.append(0)
            costs.append(0.0)
        yield Placement(piece, skip, length, sequence, used[sequence])
        used[sequence] += length
        costs[sequence] += packing.cost(length)
        heapq.heappush(usage_heap, (used[sequence], sequence))


def _with_copy_numbers(docs: DataFrame) -> DataFrame:
    """Number the duplicates of each row from 1 in `copy`, which salts the shard key to avoid skew."""
    row_counts = docs.groupBy("doc_id", "text").agg(F.count("*").alias("n_rows"))
    copies = explode_range(row_counts, "copy", F.lit(0), F.col("n_rows") - 1)
    return copies.select("doc_id", "text", F.nullifzero("copy").alias("copy"))


def _tokenize_into_pieces(
    texts: pa.Array, encoder: TextEncoder, packing: PackingConfig
) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    ids = np.insert(ids, offsets[1:], packing.end_id)
    offsets = offsets + np.arange(len(offsets))
    doc_tokens = np.diff(offsets)
    piece_offsets = lengths_to_offsets(-(-doc_tokens // packing.capacity))
    doc_indices = offsets_to_segment_ids(piece_offsets)
    starts = (
        np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    ) * packing.capacity
    pieces = _split_token_ids(
        ids.view(np.uint8), (offsets[doc_indices] + starts) * TOKEN_ID_DTYPE.itemsize
    )
    entries = pa.StructArray.from_arrays(
        [doc_tokens[doc_indices], starts, pieces], ["doc_tokens", "start", "ids"]
    )
    return pa.ListArray.from_arrays(piece_offsets, entries)


def _split_token_ids(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return from_byte_buffer(data, np.append(starts, len(data))).cast(pa.binary())


def _pack_shard(pieces: pa.Table, n_shards: int, packing: PackingConfig) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    data, offsets = to_byte_buffer(pieces["ids"].combine_chunks())
    placements = sorted(
        place_pieces((np.diff(offsets) // TOKEN_ID_DTYPE.itemsize).tolist(), packing)
    )
    piece, skip, length, sequence, offset = np.array(placements, np.int64).T
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(piece),
            "doc_tokens": pieces["doc_tokens"].take(piece),
            "start": pieces["start"].to_numpy()[piece] + skip,
            "length": length,
            "ids": _split_token_ids(
                data, offsets[piece] + skip * TOKEN_ID_DTYPE.itemsize
            ),
            "sequence_id": sequence * n_shards + pieces["shard"][0].as_py(),
            "offset": offset,
        }
    )
