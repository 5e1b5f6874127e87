"""Find connected components within buckets without enumerating a bucket's pairs or sending it to a single task.

Each task compares the members of a tile (a size-bounded subset of one bucket) and emits only a spanning forest of
the matches. Most buckets fit in one tile. An oversized bucket is first hashed into overlapping tiles, which connects
a large cluster of near-duplicates at linear cost. Only members outside that cluster are then compared with all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.connectivity import find_component_roots
from footfall.plans.lineage import materialize_with_count
from footfall.plans.skew import join_aggregate
from footfall.plans.spreading import get_parallelism

TILE_ROWS = 1024
_TILE_COLUMNS = ["bucket", "low", "high"]
ANY_SIDE = -1


class PairMatcher(Protocol):
    """Decides which pairs of rows in a table of bucket members match."""

    def candidates(self, rows: slice) -> np.ndarray:
        """Return a symmetric boolean matrix of the candidate pairs among `rows`."""

    def confirm(self, row: int, other: int) -> bool:
        """Return whether a candidate pair is a true match."""


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop rows that are the only member of their `bucket` (bigint) and add a `bucket_size` column."""
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return join_aggregate(members, bucket_sizes, "bucket")


def find_linked_components(
    members: DataFrame,
    matcher_factory: Callable[[pa.Table], PairMatcher],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (node, root) for every matched node. Nodes in the same connected component share a root.

    `members` must have `node`, `bucket`, `bucket_size` and any columns the matcher reads. It is scanned several times.
    `tile_rows` only affects how the work is partitioned, never the resulting components.
    """
    n_tiles = F.ceil(F.col("bucket_size") / tile_rows)
    tiled = members.withColumn(
        "low",
        F.explode(
            F.array_distinct(F.array(_chunk_id(n_tiles, 0), _chunk_id(n_tiles, 1)))
        ),
    )
    roots = find_component_roots(
        _link_tiles(
            tiled.withColumns({"high": F.col("low"), "side": F.lit(ANY_SIDE)}),
            matcher_factory,
        )
    )

    oversized = members.filter(n_tiles > 1)
    if oversized.isEmpty():
        return roots
    oversized = oversized.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    extra_edges, n_extra_edges = materialize_with_count(
        _link_tiles(_build_residual_tiles(oversized, tile_rows), matcher_factory)
    )
    return find_component_roots(extra_edges.union(roots)) if n_extra_edges else roots


def _chunk_id(n_chunks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "bucket", "node"), n_chunks)


def _build_residual_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles that pair each member outside its bucket's largest component with every other member."""
    size = F.col("n_members")
    largest_components = (
        members.groupBy("bucket", "root")
        .agg(F.count("*").alias("n_members"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct(size, "root"))["root"].alias("mass"),
            F.ceil(F.max(size) / tile_rows).alias("inner_chunks"),
            F.ceil((F.sum(size) - F.max(size)) / tile_rows).alias("outer_chunks"),
        )
        .filter("outer_chunks > 0")
    )
    in_largest = F.col("root") == F.col("mass")
    n_inner = F.col("inner_chunks")
    n_outer = F.col("outer_chunks")
    chunk, partner = F.col("chunk"), F.col("partner")
    return (
        join_aggregate(members, largest_components, "bucket")
        .withColumn(
            "chunk",
            F.when(in_largest, n_outer + _chunk_id(n_inner, 2)).otherwise(
                _chunk_id(n_outer, 2)
            ),
        )
        .repartition(get_parallelism(members.sparkSession), "bucket", "chunk")
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1,
                )
            ),
        )
        .withColumns(
            {
                "low": F.least(chunk, partner),
                "high": F.greatest(chunk, partner),
                "side": F.when(chunk != partner, chunk).otherwise(ANY_SIDE),
            }
        )
        .drop("root", "mass", "inner_chunks", "outer_chunks", "chunk", "partner")
    )


def _link_tiles(
    tiled: DataFrame, matcher_factory: Callable[[pa.Table], PairMatcher]
) -> DataFrame:
    """Return (src, dst) edges spanning each tile's components. Same-`side` pairs are covered by another tile."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _iter_complete_tiles(batches):
            matcher = matcher_factory(table)
            sides = table["side"].to_numpy()
            edges = []
            for start, stop in pairwise(bounds):
                candidates = matcher.candidates(slice(start, stop))
                if sides[start] != ANY_SIDE:
                    candidates &= sides[start:stop, None] != sides[start:stop]
                edges += _spanning_edges(candidates, matcher.confirm, start)
            src, dst = np.array(edges, np.int64).reshape(-1, 2).T
            yield from pa.table(
                {"src": table["node"].take(src), "dst": table["node"].take(dst)}
            ).to_batches()

    schema = tiled.selectExpr("node AS src", "node AS dst").schema
    partitioned = tiled.drop("bucket_size").repartition(
        get_parallelism(tiled.sparkSession), *_TILE_COLUMNS
    )
    return partitioned.sortWithinPartitions(*_TILE_COLUMNS).mapInArrow(
        link_partition, schema
    )


def tile_starts(members: pa.Table) -> list[int]:
    """Return the index of each tile's first row in a table used to build a `PairMatcher`."""
    keys = np.stack([members[name].to_numpy() for name in _TILE_COLUMNS])
    return [
        0,
        *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
    ]


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Regroup sorted batches into tables of complete tiles, yielding each table with its tile boundaries."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        bounds = tile_starts(table)
        pending = table[bounds[-1] :].to_batches()
        if bounds[-1]:
            yield table[: bounds[-1]], bounds
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, [0, len(table)]


def _spanning_edges(
    candidates: np.ndarray, confirm: Callable[[int, int], bool], offset: int
) -> Iterator[tuple[int, int]]:
    """Yield a star graph per component. Each pair is confirmed at most once, and skipped if already connected."""
    unvisited = np.ones(len(candidates), bool)
    n_unvisited = len(candidates)
    for root in range(len(candidates)):
        if not unvisited[root]:
            continue
        unvisited[root], frontier = False, [root]
        n_unvisited -= 1
        while frontier and n_unvisited:
            node = frontier.pop()
            for neighbor in (candidates[node] & unvisited).nonzero()[0].tolist():
                if confirm(offset + node, offset + neighbor):
                    unvisited[neighbor] = False
                    n_unvisited -= 1
                    frontier.append(neighbor)
                    yield offset + root, offset + neighbor
