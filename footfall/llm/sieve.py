"""A size-bounded Bloom filter for dropping rows with no join match before a shuffle.

It allows false positives but no false negatives, so it never changes a result. It prunes fewer rows as it saturates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MB (2 ** 22 slots of 64 bits).
MAX_SLOT_BITS = 22
# Bit offsets of the two 6-bit hash fields that select which bits to set within a slot.
_BIT_FIELDS = (24, 30)


class HashFilter:
    """A broadcast Bloom filter over the bigint `hash` column of a DataFrame with about `n_rows` rows."""

    def __init__(self, df: DataFrame, n_rows: int):
        slot_bits = min(max(n_rows.bit_length() - 1, 1), MAX_SLOT_BITS)
        self._shift = 64 - slot_bits
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
            for offset in _BIT_FIELDS
        )
        slot_idx, bits = (
            df.groupBy(F.shiftrightunsigned("hash", self._shift))
            .agg(F.bit_or(F.expr(mask_sql)))
            .toArrow()
        )
        slots = np.zeros(1 << slot_bits, np.uint64)
        slots[slot_idx.to_numpy()] = bits.to_numpy().view(np.uint64)
        self._slots = df.sparkSession.sparkContext.broadcast(slots)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that may be in the filter."""
        slots = self._slots.value.take((hashes >> self._shift).view(np.int64))
        first_offset, second_offset = _BIT_FIELDS
        hits = np.flatnonzero((slots >> (hashes >> first_offset & 63) & 1).astype(bool))
        return hits[
            (slots[hits] >> (hashes[hits] >> second_offset & 63) & 1).astype(bool)
        ]

    def release(self) -> None:
        """Unpersist the broadcast filter from the executors."""
        self._slots.unpersist()
