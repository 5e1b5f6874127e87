"""Exact and near-duplicate line removal across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.lists import evaluate_once
from footfall.functions.numbers import total
from footfall.llm.batches import map_texts, lengths_to_offsets, offsets_to_segment_ids
from footfall.llm.block_join import pack_keys, sharers
from footfall.llm.buckets import (
    ANY_SIDE,
    TILE_ROWS,
    find_linked_components,
    drop_singleton_buckets,
    tile_starts,
)
from footfall.llm.documents import document_key
from footfall.llm.edit_bands import are_similar_batch
from footfall.llm.edit_join import find_similar_components
from footfall.llm.edits import max_edit_distance, are_similar_by_word_alignment
from footfall.llm.line_prints import KEY_BYTES, compute_blocking_keys, normalize_lines
from footfall.plans.lineage import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)
from footfall.plans.shapes import require_columns
from footfall.plans.skew import join_aggregate

# The exhaustive join needs only one bit per pair, so each chunk can hold many tiles' worth of rows.
_TILES_PER_CHUNK = 16
_PAIRS_LISTED = 1 << 18
_PAIRS_AT_ONCE = 1 << 14
_SIGNATURES = "array<struct<line_no: int, form: bigint, check: bigint, keys: binary>>"


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    exhaustive: bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Deduplicate lines across `docs`, keeping only the first occurrence of each group of similar lines in `text`.

    Texts are split on line feeds and lines are compared after normalization (`line_prints.normalize_lines`). Two lines
    match if their SimHashes agree in one of 24 blocks (guaranteed up to a Hamming distance of 23) and their edit
    similarity is at least `min_similarity`. Lines of up to 14 characters are candidates if they are within two edits.
    In each connected component, the line with the smallest `doc_id` (nulls first), then line number, is kept verbatim.

    Blocking can miss a pair when edits affect nearly every word, or a fifth of a short line. `exhaustive` finds those
    pairs too, in time quadratic in the number of distinct lines. `tile_rows` does not affect the result.

    Every row is returned with `n_lines` (the original count) and `n_removed_lines`, overwriting any existing columns
    with those names. Lines with no words are always kept, so null and blank texts are unchanged; a text whose lines
    are all removed becomes empty. Empty input gives empty output. Lines are never truncated, so comparing two
    dissimilar lines that share a block takes time proportional to the product of their lengths. Duplicate rows are
    treated as one document and get the same result.
    """
    row = (
        F.col("row")
        .withField("n_lines", F.col("n_lines"))
        .withField("n_removed_lines", F.col("n_removed_lines"))
    )
    return (
        _dedup_with_line_counts(docs, min_similarity, exhaustive, tile_rows)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    exhaustive: bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Like `dedup_lines`, but add no columns and drop documents that deduplication leaves with only whitespace."""
    deduped = _dedup_with_line_counts(docs, min_similarity, exhaustive, tile_rows)
    return deduped.filter(
        (F.col("n_removed_lines") == 0) | F.col("row.text").rlike(r"\S")
    ).select("row.*")


def _dedup_with_line_counts(
    docs: DataFrame, min_similarity: float, exhaustive: bool, tile_rows: int
) -> DataFrame:
    """Return (row, n_lines, n_removed_lines). Input columns are nested in the `row` struct to avoid name collisions."""
    require_columns(docs, "doc_id", "text")
    if not 0 <= min_similarity <= 1:
        raise ValueError("min_similarity must be between 0 and 1")
    removals = _find_lines_to_remove(
        docs.select(document_key().alias("document"), "text"),
        min_similarity,
        exhaustive,
        tile_rows,
    )

    rows = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    ).join(removals, "document", "left")
    lines, removed = F.col("lines"), F.col("removed")
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed),
        lambda line_no: lines[line_no],
    )
    return (
        rows.withColumn("lines", evaluate_once(F.split("row.text", "\n")))
        .withColumn(
            "text",
            evaluate_once(
                F.when(removed.isNull(), F.col("row.text")).otherwise(
                    F.array_join(retained_lines, "\n")
                )
            ),
        )
        .select(
            F.col("row").withField("text", F.col("text")).alias("row"),
            F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(F.array_size(removed), F.lit(0)).alias("n_removed_lines"),
        )
    )


def _find_lines_to_remove(
    texts: DataFrame, min_similarity: float, exhaustive: bool, tile_rows: int
) -> DataFrame:
    """Return (document, removed), where `removed` lists the line numbers to remove from each document.

    Initially only signatures are shuffled. Exact duplicates collapse into one `node` at their `first` occurrence, and
    line text is joined back only for nodes that share a block with another node.
    """
    signatures = map_texts(
        partial(_compute_signatures, min_similarity=min_similarity), _SIGNATURES, "text"
    )
    line_signatures = texts.select("document", F.inline_outer(signatures)).dropna(
        subset="form"
    )
    line_signatures = line_signatures.select(
        "form", "check", "keys", F.struct("document", "line_no").alias("place")
    )
    occurrences, metrics = materialize_with_metrics(
        line_signatures, n_bytes=total(F.octet_length("keys"))
    )
    distinct_lines = occurrences.groupBy("form", "check").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    distinct_lines = materialize(
        distinct_lines.withColumn("node", F.monotonically_increasing_id())
    )
    repeated = occurrences.join(distinct_lines.filter("n > 1"), ["form", "check"])
    exact_duplicates = materialize(repeated.filter("place != first").select("place.*"))
    bucket_members = materialize(sharers(occurrences, metrics["n_bytes"]))
    release_materialized(occurrences)

    buckets = F.collect_list(F.struct("bucket", "bucket_size", "tables")).alias(
        "buckets"
    )
    candidate_nodes = (
        drop_singleton_buckets(bucket_members)
        .repartition("form")
        .groupBy("form")
        .agg(buckets)
        .join(distinct_lines, "form")
    )
    candidate_lines = materialize(_with_line_text(candidate_nodes, texts))
    matcher_factory = partial(_EditSimilarityMatcher, min_similarity=min_similarity)
    roots = find_linked_components(
        candidate_lines.select("node", "line", F.inline("buckets")),
        matcher_factory,
        tile_rows,
    )
    components = _relabel_by_earliest_node(
        candidate_lines.join(roots, "node").selectExpr("first AS node", "root")
    )
    if exhaustive:
        chunk_rows = _TILES_PER_CHUNK * tile_rows
        components = _relabel_by_earliest_node(
            find_similar_components(
                _distinct_normalized_lines(texts),
                components,
                min_similarity,
                chunk_rows,
            )
        )
    duplicates = exact_duplicates.union(
        components.filter("node != root").select("node.*")
    )
    removals = materialize(
        duplicates.repartition("document")
        .groupBy("document")
        .agg(F.collect_list("line_no"))
    )
    for df in (distinct_lines, exact_duplicates, bucket_members, candidate_lines):
        release_materialized(df)
    return removals.toDF("document", "removed")


def _relabel_by_earliest_node(components: DataFrame) -> DataFrame:
    """Return (node, root), using the earliest node of each component as its root."""
    earliest_nodes = components.groupBy("root").agg(F.min("node").alias("first"))
    return join_aggregate(components, earliest_nodes, "root").selectExpr(
        "node", "first AS root"
    )


def _with_line_text(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a `line` column to `nodes` (first, node, buckets) with the text of each node's first occurrence."""
    lookups = (
        nodes.select("first.*", "node", "buckets")
        .repartition("document")
        .groupBy("document")
    )
    lookups = lookups.agg(
        F.collect_list(F.struct("line_no", "node", "buckets")).alias("wishes")
    )
    doc_lines = join_aggregate(texts, lookups, "document").select(
        "document", "wishes", evaluate_once(F.split("text", "\n")).alias("lines")
    )
    resolved = F.transform(
        "wishes",
        lambda lookup: lookup.withField("line", F.col("lines")[lookup["line_no"]]),
    )
    return doc_lines.select("document", F.inline(resolved)).select(
        F.struct("document", "line_no").alias("first"), "node", "line", "buckets"
    )


def _distinct_normalized_lines(texts: DataFrame) -> DataFrame:
    """Return (line, node): each distinct non-empty normalized line and its first occurrence."""
    normalized = texts.select(
        "document",
        F.posexplode_outer(map_texts(_normalize_texts, "array<string>", "text")),
    )
    position = F.struct("document", F.col("pos").alias("line_no"))
    return (
        normalized.filter("col != ''")
        .groupBy(F.col("col").alias("line"))
        .agg(F.min(position).alias("node"))
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pa.array(map(normalize_lines, texts.to_pylist()), pa.list_(pa.string()))


def _compute_signatures(texts: pa.Array, min_similarity: float) -> pa.Array:
    """Return a signature per non-empty normalized line of each text: its number, two-part hash and blocking keys."""
    numbered_lines = [
        [line for line in enumerate(normalize_lines(text)) if line[1]]
        for text in texts.to_pylist()
    ]
    lines = [line for doc_lines in numbered_lines for _, line in doc_lines]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, lines)), np.int64)
    fields = {
        "line_no": pa.array(
            [line_no for doc_lines in numbered_lines for line_no, _ in doc_lines],
            pa.int32(),
        ),
        "form": hashes[::2] & (1 << 8 * KEY_BYTES) - 1,
        "check": hashes[1::2],
        "keys": pack_keys(*compute_blocking_keys(lines, min_similarity)),
    }
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, numbered_lines))), entries
    )


class _EditSimilarityMatcher:
    """Clusters the lines of each tile by edit similarity, comparing only lines that share a block in that tile.

    Large clusters of near-duplicates are merged in linear time by a cheap word alignment check, applied first to lines
    adjacent in length order, then to one pair per group. Edit distance is computed in batches for the pairs that are
    still unconnected.
    """

    def __init__(self, members: pa.Table, min_similarity: float):
        self._lines = lines = [
            normalize_lines(line)[0].decode() for line in members["line"].to_numpy()
        ]
        self._lengths = np.array([len(line) for line in lines])
        self._least_lengths = self._lengths - [
            max_edit_distance(len(line), min_similarity) for line in lines
        ]
        self._tables = members["tables"].to_numpy()
        self._sides = members["side"].to_numpy()
        self._groups = np.arange(len(lines))
        self._min_similarity = min_similarity

        tile_offsets = [*tile_starts(members), len(lines)]
        tile_ids = offsets_to_segment_ids(np.array(tile_offsets))
        length_order = np.lexsort((self._lengths, tile_ids))
        pairs = np.stack([length_order[:-1], length_order[1:]])
        self._prove(pairs[:, (tile_ids[:-1] == tile_ids[1:]) & self._may_link(*pairs)])
        for pairs in self._open_pairs(length_order, tile_offsets):
            self._settle(np.random.default_rng(0).permutation(pairs, axis=1))

    def candidates(self, rows: slice) -> np.ndarray:
        return self._groups[rows, None] == self._groups[rows]

    def confirm(self, row: int, other: int) -> bool:
        return True

    def _open_pairs(
        self, length_order: np.ndarray, tile_offsets: list[int]
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate (shorter, longer) row pairs that earlier batches have not already connected."""
        has_multiple_groups = np.minimum.reduceat(
            self._groups, tile_offsets[:-1]
        ) != np.maximum.reduceat(self._groups, tile_offsets[:-1])
        pending = []
        n_pending = 0
        tiles = np.flatnonzero(has_multiple_groups)
        for tile in tiles:
            rows = length_order[tile_offsets[tile] : tile_offsets[tile + 1]]
            indices = np.array(self._may_link(rows[:, None], rows).nonzero())
            pending.append(rows[indices[:, indices[0] < indices[1]]])
            if (
                n_pending := n_pending + pending[-1].shape[1]
            ) >= _PAIRS_LISTED or tile == tiles[-1]:
                yield np.hstack(pending)
                pending, n_pending = [], 0

    def _settle(self, pairs: np.ndarray) -> None:
        """Verify `pairs` and merge the matches. For any two groups, one pair is tested before the rest between them."""
        untested, making_progress = pairs, True
        while making_progress and untested.size:
            groups, first_indices = np.unique(
                self._groups[untested].T, return_index=True
            )
            representatives = np.unique(
                first_indices[np.bincount(self._groups)[groups] > 1] // 2
            )
            making_progress = (
                self._prove(untested[:, representatives]) > len(representatives) // 4
            )
            untested = self._apart(np.delete(untested, representatives, axis=1))

        pairs = self._apart(pairs)
        low, high = np.sort(self._groups[pairs], axis=0)
        representatives = np.unique(low * len(self._groups) + high, return_index=True)[
            1
        ]
        for subset in (
            pairs[:, representatives],
            np.delete(pairs, representatives, axis=1),
        ):
            for batch in map(
                self._apart,
                np.array_split(subset, subset.shape[1] // _PAIRS_AT_ONCE + 1, axis=1),
            ):
                self._merge(
                    batch[
                        :, are_similar_batch(self._lines, batch, self._min_similarity)
                    ]
                )

    def _prove(self, pairs: np.ndarray) -> int:
        """Merge the pairs that pass the word alignment check and return how many passed."""
        lines = self._lines
        threshold = self._min_similarity
        is_similar = [
            are_similar_by_word_alignment(lines[row], lines[other], threshold)
            for row, other in pairs.T.tolist()
        ]
        self._merge(pairs[:, is_similar])
        return sum(is_similar)

    def _apart(self, pairs: np.ndarray) -> np.ndarray:
        return pairs[:, np.not_equal(*self._groups[pairs])]

    def _may_link(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        return (
            (self._groups[shorter] != self._groups[longer])
            & (self._tables[shorter] & self._tables[longer] != 0)
            & (
                (self._sides[shorter] != self._sides[longer])
                | (self._sides[longer] == ANY_SIDE)
            )
            & (self._lengths[shorter] >= self._least_lengths[longer])
        )

    def _merge(self, pairs: np.ndarray) -> None:
        while np.not_equal(*(roots := self._groups[pairs])).any():
            np.minimum.at(self._groups, roots.max(axis=0), roots.min(axis=0))
            while ((grandparents := self._groups[self._groups]) != self._groups).any():
                self._groups = grandparents
