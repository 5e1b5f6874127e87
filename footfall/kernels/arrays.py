"""Conversions between Arrow list columns, NumPy matrices and binary values."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BYTES = 8


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a writable matrix."""
    return np.asarray(pc.list_flatten(vectors)).astype(dtype).reshape(len(vectors), -1)


def to_list_array(values: pa.Array, width: int) -> pa.ListArray:
    """Convert a flat array to a list column with `width` values per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def sparse_nonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` for a sparse boolean mask by bit-packing it and skipping all-zero words."""
    packed = np.packbits(mask)
    words = np.append(packed, np.zeros(-len(packed) % 4, np.uint8)).view(np.uint32)
    word_indices = np.flatnonzero(words != 0)
    word_bytes = words[word_indices].view(np.uint8)
    byte_indices = np.flatnonzero(word_bytes != 0)
    bit_indices = np.flatnonzero(np.unpackbits(word_bytes[byte_indices]).view(bool))
    return (word_indices[byte_indices >> 2] << 5 | (byte_indices & 3) << 3)[
        bit_indices >> 3
    ] | bit_indices & 7


def to_bytes(arrays: Iterable) -> bytes:
    """Serialize arrays to a single binary value that Spark can store and shuffle without decoding."""
    return pickle.dumps(tuple(arrays), pickle.HIGHEST_PROTOCOL)


def from_bytes(payload: bytes) -> tuple:
    """Deserialize the output of `to_bytes`. Only use this on values produced by the same job."""
    return pickle.loads(payload)


def compress(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch to an Arrow IPC stream with per-column zstd compression."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress(payload: bytes) -> pa.Table:
    """Deserialize the output of `compress` to an Arrow table."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytearray:
    """Pack numeric arrays into one buffer, which `unpack_array_views` exposes as writable zero-copy views."""
    arrays = list(arrays)
    header = pickle.dumps([(array.shape, array.dtype.str) for array in arrays])
    buffer = bytearray(len(header).to_bytes(_WORD_BYTES) + header)
    for array in arrays:
        buffer += bytes(-len(buffer) % _WORD_BYTES)
        buffer += array.ravel().data
    return buffer


def unpack_array_views(buffer: bytearray) -> list[np.ndarray]:
    """Return zero-copy views of the arrays in a `pack_arrays` buffer, which must come from the same job."""
    offset = _WORD_BYTES + int.from_bytes(buffer[:_WORD_BYTES])
    arrays = []
    for shape, dtype in pickle.loads(buffer[_WORD_BYTES:offset]):
        offset += -offset % _WORD_BYTES
        arrays.append(np.ndarray(shape, dtype, buffer, offset))
        offset += arrays[-1].nbytes
    return arrays


def split_into_chunks(payload: bytes | bytearray, n_chunks: int) -> Iterator[bytes]:
    """Split `payload` into exactly `n_chunks` consecutive chunks. Trailing chunks may be empty."""
    view = memoryview(payload)
    chunk_size = -(-len(payload) // n_chunks)
    return (bytes(view[i * chunk_size : (i + 1) * chunk_size]) for i in range(n_chunks))
