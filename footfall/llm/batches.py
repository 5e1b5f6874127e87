"""Helpers for processing text in slices, so memory usage scales with slice size rather than partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func(texts, *extra_cols)` as an Arrow UDF to slices of whole rows with about `slice_bytes` of text.

    Null texts are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            cumulative_bytes = np.cumsum(
                pc.binary_length(columns[0]).to_numpy(), dtype=np.int64
            )
            starts = np.flatnonzero(
                np.diff(cumulative_bytes // slice_bytes, prepend=-1)
            )
            for start, stop in pairwise([*starts, len(cumulative_bytes)]):
                yield func(*(column[start:stop] for column in columns))

    return F.arrow_udf(run, return_type)(
        F.make_valid_utf8(F.coalesce(text, F.lit(""))), *extra_cols
    )


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or merge batches so that each has about `target_bytes` in `column`, a non-null string column."""
    pending, pending_bytes = [], 0
    for batch in batches:
        cumulative_bytes = pending_bytes + np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + np.int64(8)
        )
        start = 0
        for stop in (
            np.flatnonzero(np.diff(cumulative_bytes // target_bytes, prepend=0)) + 1
        ):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending, start = [], stop
        pending.append(batch[start:])
        pending_bytes = (
            cumulative_bytes[-1] % target_bytes
            if len(cumulative_bytes)
            else pending_bytes
        )
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array, and the offsets delimiting its values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_split_offsets(
    data: np.ndarray, offsets: np.ndarray, can_split: np.ndarray
) -> np.ndarray:
    """Return `offsets` plus every offset between a byte pair allowed by the 256 x 256 lookup table `can_split`."""
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = can_split.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def splitmix64(seeds: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    """Return the `step`-th SplitMix64 output for each of the unsigned 64-bit `seeds`."""
    state = seeds + np.array(step, np.uint64, ndmin=1) * np.uint64(0x9E3779B97F4A7C15)
    state ^= state >> 30
    state *= 0xBF58476D1CE4E5B9
    state ^= state >> 27
    state *= 0x94D049BB133111EB
    state ^= state >> 31
    return state
