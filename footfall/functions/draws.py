"""Deterministic random sampling based on a seed and a row's keys.

`rand()` depends on partitioning and row order, so its results can change on a task retry or a different
cluster. Hashing the keys gives each row the same value every time it is computed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform double in [0, 1). Different salts give independent samples, even for equal keys."""
    return F.shiftrightunsigned(keyed_hash(seed, salt, *keys), 11) / float(2**53)


def keyed_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return the 64-bit hash used by `uniform`. Each key's hash is seeded with the hash of the preceding inputs."""
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *keys)


def ticket(sample: Column, n_buckets: Column | int) -> Column:
    """Map a uniform sample to an integer from 0 to `n_buckets - 1`."""
    return F.least(F.floor(sample * n_buckets), F.lit(n_buckets) - 1)


def geometric_from_uniform(sample: Column, stop_prob: float) -> Column:
    """Map a uniform sample to a geometric one: the number of trials before a stop with probability `stop_prob`."""
    if stop_prob >= 1:
        return F.lit(0).cast("bigint")
    return F.floor(F.log1p(-sample) / math.log1p(-stop_prob))
