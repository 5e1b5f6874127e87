"""Vectorized tokenization of text batches into byte offsets, with word and n-gram hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from footfall.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
SPACE = ord(" ")
# Any odd number has an inverse modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(HASH_BASE, -1, 2**64)


class TokenizedTexts:
    """A batch of texts split into words on `separators`, which must include the line feed appended to each text.

    Word i is `data[starts[i]:ends[i]]`. Text t has the words `offsets[t]` to `offsets[t + 1]`, and begins at
    `text_starts[t]` in `data`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        data, text_offsets = to_byte_buffer(texts)
        # Words are hashed eight bytes at a time, so pad the end of the buffer with eight bytes.
        self.data = np.insert(
            data, np.append(text_offsets[1:], [len(data)] * 8), ord("\n")
        )
        self.text_starts = text_offsets + np.arange(len(text_offsets))
        self._inside = ~byte_isin(self.data, separators)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self._inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = splitmix64(
            uint64_view[self.starts]
            << (8 * np.maximum(8 - lengths, 0)).view(np.uint64),
            lengths,
        )
        long_words = np.flatnonzero(lengths > 8)
        chunk_offsets = lengths_to_offsets((lengths[long_words] - 1) // 8)
        segment_ids = offsets_to_segment_ids(chunk_offsets)
        chunks_from_end = np.arange(len(segment_ids)) - chunk_offsets[segment_ids] + 1
        chunk_hashes = splitmix64(
            uint64_view[self.ends[long_words][segment_ids] - 8 * chunks_from_end],
            chunks_from_end + 1,
        )
        hashes[long_words] += np.add.reduceat(chunk_hashes, chunk_offsets[:-1])
        return hashes

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the offsets of each word with its space."""
        keep_mask = self._inside.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = SPACE
        return data, offsets


def byte_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that are in `values`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )


def modular_powers(base: int, n: int) -> np.ndarray:
    """Return `base` raised to the powers 1 to `n`, modulo 2 ** 64."""
    return np.full(n, base, np.uint64).cumprod()


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a position-independent rolling hash of each window of `window_size` consecutive `hashes`."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * modular_powers(HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[window_size:] - prefix_sums[:n_windows]) * modular_powers(
        INVERSE_BASE, n_windows
    )
