"""Near-duplicate detection: SimHash over word shingles, candidate pairs by pigeonhole blocking, and a Hamming check."""

from __future__ import annotations

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.lists import constant_array
from footfall.llm.batches import map_texts, lengths_to_offsets
from footfall.llm.buckets import (
    TILE_ROWS,
    find_linked_components,
    drop_singleton_buckets,
)
from footfall.llm.documents import document_key
from footfall.llm.simhash import count_bits, table_masks
from footfall.plans.lineage import (
    release_materialized,
    materialize,
    materialize_with_count,
)
from footfall.plans.shapes import require_columns
from footfall.plans.skew import join_aggregate

HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of `docs`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A bit of the bigint `fingerprint` is set if it is
    set in more than half of the shingles' XXH64 hashes. Fingerprints within Hamming distance `max_distance` are
    linked, and `component_id` is the smallest doc_id in the connected component. `key_blocks` (see `table_masks`)
    and `tile_rows` only affect performance; the defaults give 20 hash tables with keys of about 32 bits.

    A text shorter than `shingle_words` is a single shingle. Null and blank texts have fingerprint 0 and so form a
    group. Texts are never truncated. Duplicate rows are preserved, a group whose ids are all null has a null
    `component_id`, other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, key_blocks, tile_rows)
    return grouped.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id, unchanged, from each of the `near_duplicate_groups`.

    If several rows in a group share that id, or all ids are null, a hash of the whole row breaks the tie.
    """
    grouped = materialize(
        _assign_groups(docs, shingle_words, max_distance, key_blocks, tile_rows)
    )
    has_min_id = F.expr("document.doc_id <=> component_id")
    tied_groups = (
        grouped.filter(has_min_id).groupBy("group").count().filter("count > 1")
    )
    tied_docs, n_tied = materialize_with_count(
        join_aggregate(
            grouped.filter(has_min_id), tied_groups, "group", "semi"
        ).distinct()
    )
    keyed_rows = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    excluded_keys = materialize(
        grouped.filter(~has_min_id).unionByName(tied_docs).select("document")
    )
    release_materialized(grouped)

    deduplicated = keyed_rows.join(excluded_keys, "document", "anti").select("row")
    if n_tied:
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduplicated = deduplicated.union(
            keyed_rows.join(tied_docs, "document")
            .groupBy("group")
            .agg(min_hash_row)
            .select("row")
        )
    return deduplicated.select("row.*")


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    key_blocks: int,
    tile_rows: int,
) -> DataFrame:
    """Assign each document to a group. Fingerprints are deduplicated before any join, so exact copies cost one row."""
    require_columns(docs, "doc_id", "text")
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    masks = constant_array(table_masks(max_distance, key_blocks), "bigint")
    fingerprint = map_texts(
        partial(_fingerprints, shingle_words=shingle_words), "bigint", "text"
    )
    fingerprints = materialize(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint"))
    )
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("document.doc_id").alias("first")
        )
    )

    node_masks = nodes.select("node", F.explode(masks).alias("mask"))
    bucket = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    members = materialize(
        drop_singleton_buckets(node_masks.select("node", bucket.alias("bucket")))
    )
    roots = find_linked_components(
        members, partial(_HammingMatcher, max_distance=max_distance), tile_rows
    )
    release_materialized(members)

    min_ids = (
        nodes.join(roots, "node").groupBy("root").agg(F.min("first").alias("smallest"))
    )
    labeled_nodes = nodes.join(join_aggregate(roots, min_ids, "root"), "node", "left")
    components = labeled_nodes.selectExpr(
        "node AS fingerprint",
        "coalesce(root, node) AS group",
        "coalesce(smallest, first) AS component_id",
    )
    return join_aggregate(fingerprints, components, "fingerprint")


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    return np.array(
        [
            xxhash.xxh64_intdigest(shingle, HASH_SEED)
            for shingle in map(b" ".join, shingles)
        ],
        np.uint64,
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = [
        _shingle_hashes(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
    majority_bits = (
        2 * count_bits(np.concatenate(hashes), offsets) > np.diff(offsets)[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


class _HammingMatcher:
    """Matches fingerprints by Hamming distance, with no further verification."""

    def __init__(self, members: pa.Table, max_distance: int):
        self._fingerprints = members["node"].to_numpy().view(np.uint64)
        self._max_distance = max_distance

    def candidates(self, rows: slice) -> np.ndarray:
        fingerprints = self._fingerprints[rows]
        return (
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= self._max_distance
        )

    def confirm(self, row: int, other: int) -> bool:
        return True
