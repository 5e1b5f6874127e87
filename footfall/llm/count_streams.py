"""Look up n-gram prefix and extension counts with a merge join over sorted streams (Heafield et al., 2013).

In prefix order, a phrase immediately precedes all phrases that start with it. When the streams for all lengths are
merged in that order, the last phrase seen in each shorter stream is therefore a prefix of the current one. One cursor
per stream is enough to join them, with no hash table and only one batch in memory. Suffix order applies the same
method to reversed phrases to look up suffixes.

Spark sorts the streams in range partitions (slices). The few phrases whose extensions cross a slice boundary are
replicated at the start of the following slices, so even a word that starts a third of all phrases causes no skew.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import lengths_to_offsets
from footfall.plans.lineage import materialize
from footfall.plans.skew import bounded_sample
from footfall.plans.spreading import get_parallelism

_SAMPLES_PER_SLICE = 16
# This byte never occurs in UTF-8, so appending it to a key gives an upper bound for all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def add_prefix_and_extension_counts(
    counts: DataFrame, max_words: int, backwards: bool, parts: str, extension: str
) -> DataFrame:
    """Add two columns, named by `parts` and `extension`, to `counts` (lang, phrase, n_words, count, ...).

    Element k - 1 of `parts` is the count of the phrase's k-word prefix. `extension` is the highest count of any phrase
    formed by appending one word, or 0. With `backwards`, suffixes and prepended words are used instead.
    `counts` must include every sub-phrase of each of its phrases.
    """
    words = F.split("phrase", " ")
    sort_key = F.concat_ws(
        " ", F.hex("lang"), F.reverse(words) if backwards else words, F.lit("")
    )
    keyed = counts.withColumn("key", sort_key.cast("binary"))
    boundaries = _cuts(keyed)

    def assign_slices(keys: pa.Array) -> pa.Array:
        """Return, for each key, the IDs of the slices whose range covers any key with that prefix."""
        spans = (
            range(
                bisect_left(boundaries, key),
                bisect_left(boundaries, key + _MAX_KEY_SENTINEL) + 1,
            )
            for key in keys.to_pylist()
        )
        return pa.array(map(list, spans), pa.list_(pa.int32()))

    streams = (
        keyed.withColumn("slices", F.arrow_udf(assign_slices, "array<int>")("key"))
        .select(
            *keyed.columns,
            (F.size("slices") > 1).alias("repeated"),
            F.explode_outer("slices").alias("slice"),
        )
        .repartitionById(max(2, len(boundaries) + 1), "slice")
        .sortWithinPartitions("key")
        .select(*counts.columns, "repeated", F.lit(0).cast("bigint").alias("extension"))
    )
    schema = f"{streams.schema.toDDL()}, parts array<bigint>"
    scanned = materialize(
        streams.mapInArrow(partial(_scan_sorted_slice, max_words=max_words), schema)
    )
    columns = [*counts.columns, F.col("parts").alias(parts)]
    merged_replicas = (
        scanned.filter("repeated")
        .groupBy(*columns)
        .agg(F.max("extension").alias(extension))
    )
    return (
        scanned.filter("NOT repeated")
        .select(*columns, F.col("extension").alias(extension))
        .union(merged_replicas)
    )


def _cuts(keyed: DataFrame) -> list[bytes]:
    """Sample range boundaries for similar-sized slices. Their number is bounded by parallelism, not data size."""
    rows_per_sample = keyed.count() / (
        _SAMPLES_PER_SLICE * get_parallelism(keyed.sparkSession)
    )
    sampled_keys = sorted(
        bytes(row.key)
        for row in bounded_sample(keyed.select("key"), rows_per_sample).collect()
    )
    return sampled_keys[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]


def _scan_sorted_slice(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Scan one slice. Each batch's last phrase and its prefixes carry over, since the next batch may extend them."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches(
            [*(pending_batch.drop_columns("parts") for pending_batch in pending), batch]
        )
        lengths, counts, extensions = (
            np.array(rows[name]) for name in ("n_words", "count", "extension")
        )
        stream_lengths = np.arange(1, max_words + 1)
        row_indices = np.arange(len(rows))
        cursors = np.maximum.accumulate(
            np.where(lengths[:, None] == stream_lengths, row_indices[:, None], 0)
        )

        multiword = np.flatnonzero(lengths > 1)
        np.maximum.at(
            extensions, cursors[multiword, lengths[multiword] - 2], counts[multiword]
        )
        prefix_counts = counts[cursors[lengths[:, None] > stream_lengths]]
        rows = rows.set_column(
            rows.num_columns - 1, rows.schema.field("extension"), pa.array(extensions)
        )
        rows = rows.append_column(
            "parts",
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths - 1).astype(np.int32), prefix_counts
            ),
        )

        is_pending = np.isin(row_indices, cursors[-1, : lengths[-1]])
        pending = [rows.filter(is_pending)]
        yield rows.filter(~is_pending)
    yield from pending
