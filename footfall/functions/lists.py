"""Column expressions for recommendation lists, and general array helpers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_k_length(list_length: Column, k: Column) -> Column:
    """Return the top-k result size: all entries for null `k`, at most `k`, or all but the last `-k` if negative."""
    return (
        F.when(k.isNull(), list_length)
        .when(k >= 0, F.least(k, list_length))
        .otherwise(F.greatest(list_length + k, F.lit(0)))
        .cast("int")
    )


def take_top(items: Column, k: Column) -> Column:
    """Slice an array like Python's `items[:k]`. Returns null for a null array."""
    return F.when(items.isNotNull(), F.slice(items, 1, top_k_length(F.size(items), k)))


def constant_array(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal in one call, avoiding the per-element expressions that `F.lit` would create."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so downstream filters reuse the result instead of recomputing it."""
    return F.explode(F.array(value))
