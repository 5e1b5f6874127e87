"""Find lines that share a blocking key, using a single shuffle of packed keys.

Nearly all keys are unique, so shuffling one row per key would be wasteful. Instead, each task sorts its keys and
packs them into one binary value per key range. To avoid skew, a task sends only one line of a hot key to that key's
range. The remaining lines are flagged as already matched and spread across the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    rebatch_by_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from footfall.llm.line_prints import KEY_BYTES, TABLE_BITS
from footfall.plans.lineage import materialize
from footfall.plans.skew import join_aggregate
from footfall.plans.spreading import get_parallelism

LARGE_BUCKET_LINES = 8
_SORT_BATCH_BYTES = 4 << 20
_BYTES_PER_RANGE = 4 << 20
_ENTRY_DTYPE = np.dtype([("key", "<i8"), ("form", "<i8")])


def pack_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of 64-bit integers delimited by `offsets` into a binary value, using `KEY_BYTES` per key."""
    low_bytes = np.ndarray(len(keys), f"V{KEY_BYTES}", keys, strides=8)
    return from_byte_buffer(low_bytes.copy().view(np.uint8), offsets * KEY_BYTES).cast(
        pa.binary()
    )


def _unpack_keys(data: np.ndarray) -> np.ndarray:
    words = np.ndarray(
        len(data) // KEY_BYTES, "<i8", np.append(data, np.uint8(0)), strides=KEY_BYTES
    )
    return words & (1 << 8 * KEY_BYTES) - 1


def sharers(lines: DataFrame, n_bytes: int) -> DataFrame:
    """Return (bucket, form, tables) for the `lines` (form, keys) that share a key with a line of a different `form`.

    Lines with the same key are bucketed by their minimum `form`, so near-duplicates, which share many keys, usually
    land in a single bucket. Two lines share a key within a bucket if their `tables` bitmasks overlap.
    `form` is a bigint that fits in `KEY_BYTES` bytes.
    """
    n_tasks = get_parallelism(lines.sparkSession)
    pack_partition = partial(
        _pack_by_key_range,
        n_ranges=n_tasks * (n_bytes // (n_tasks * _BYTES_PER_RANGE) + 1),
    )
    packed_df = lines.select("form", "keys").mapInArrow(
        pack_partition, "range int, crowded boolean, entries binary"
    )
    matches = packed_df.repartitionById(max(n_tasks, 2), "range").groupBy("range")
    matches = materialize(
        matches.applyInArrow(
            _find_shared_keys, "key bigint, form bigint, bucket bigint"
        )
    )

    hot_matches = matches.filter("bucket IS NULL").drop("bucket")
    hot_matches = join_aggregate(
        hot_matches,
        hot_matches.groupBy("key").agg(F.min("form").alias("bucket")),
        "key",
    )
    table_bit = F.expr(f"shiftleft(1L, int(key % {1 << TABLE_BITS}))")
    return (
        matches.dropna()
        .unionByName(hot_matches)
        .groupBy("bucket", "form")
        .agg(F.bit_or(table_bit).alias("tables"))
    )


def _pack_by_key_range(
    batches: Iterator[pa.RecordBatch], n_ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "keys", _SORT_BATCH_BYTES):
        batch = batch.take(np.unique(batch["form"].to_numpy(), return_index=True)[1])
        data, offsets = to_byte_buffer(batch["keys"])
        entries = np.empty(len(data) // KEY_BYTES, _ENTRY_DTYPE)
        entries["key"] = _unpack_keys(data)
        entries["form"] = batch["form"].to_numpy().repeat(np.diff(offsets) // KEY_BYTES)
        entries, starts, sizes = _group_by_key(entries)

        hot_mask = np.repeat(sizes > LARGE_BUCKET_LINES, sizes)
        range_ids = (entries["key"] >> 8 * KEY_BYTES - 32) * n_ranges >> 32
        redistributed = np.setdiff1d(
            np.flatnonzero(hot_mask),
            starts[sizes > LARGE_BUCKET_LINES],
            assume_unique=True,
        )
        range_ids[redistributed] = entries["form"][redistributed] % n_ranges
        for is_hot in (False, True):
            indices = np.flatnonzero(hot_mask == is_hot)
            indices = indices[np.argsort(range_ids[indices], kind="stable")]
            range_starts = np.flatnonzero(np.diff(range_ids[indices], prepend=-1))
            packed = pack_keys(
                entries.take(indices).view(np.int64),
                2 * np.append(range_starts, len(indices)),
            )
            columns = [
                range_ids[indices[range_starts]].astype(np.int32),
                np.full(len(range_starts), is_hot),
                packed,
            ]
            yield pa.record_batch(columns, ["range", "crowded", "entries"])


def _find_shared_keys(packs: pa.Table) -> pa.Table:
    """Return the entries in one range that have a shared key. `bucket` is null for hot keys, which can span ranges."""
    packs = packs.sort_by("crowded")
    data, offsets = to_byte_buffer(packs["entries"].combine_chunks())
    entries = _unpack_keys(data).view(_ENTRY_DTYPE)
    n_regular = offsets[packs["crowded"].combine_chunks().false_count] // (
        2 * KEY_BYTES
    )
    hot_keys = np.unique(entries["key"][n_regular:])
    entries, starts, sizes = _group_by_key(entries)
    hot_mask = np.zeros(len(starts), bool)
    hot_mask[np.searchsorted(entries["key"][starts], hot_keys)] = True
    shared_groups = np.flatnonzero(hot_mask | (sizes > 1))
    group_offsets = lengths_to_offsets(sizes[shared_groups])
    group_ids = offsets_to_segment_ids(group_offsets)
    entries = entries.take(
        (starts[shared_groups] - group_offsets[:-1])[group_ids]
        + np.arange(len(group_ids))
    )
    hot_mask = hot_mask[shared_groups][group_ids]
    min_form, max_form = (
        ufunc.reduceat(entries["form"], group_offsets[:-1])[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )
    matches = pa.table(
        {
            "key": entries["key"],
            "form": entries["form"],
            "bucket": pa.array(min_form, mask=hot_mask),
        }
    )
    return matches.filter(hot_mask | (min_form != max_form))


def _group_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries sorted by key, along with the start index and size of each key group."""
    entries = entries.take(np.argsort(entries["key"].copy()))
    starts = np.flatnonzero(np.diff(entries["key"], prepend=-1))
    return entries, starts, np.diff(starts, append=len(entries))
