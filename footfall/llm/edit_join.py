"""Exact connected components of lines under an edit-similarity threshold.

Lines are split into chunks by length, and each pair of chunks with compatible lengths is compared in a tile. Within a
tile, candidate pairs are pruned by shared segment count and then by common subsequence, and the rest are verified by
edit distance. Segments are too short to use as shuffle keys: almost any two lines in the same language share some.
Total work is therefore quadratic in the number of similar-length lines, although task size stays bounded.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.edit_filters import EditFilters
from footfall.llm.edits import max_edit_distance, are_similar
from footfall.operators.connectivity import find_component_roots
from footfall.plans.lineage import release_materialized, materialize
from footfall.plans.spreading import get_parallelism

# Lines longer than this count as more than one row when sizing chunks.
_ROW_CHARS = 512
# The filters are most selective when line lengths differ by at most this factor.
_MAX_LENGTH_RATIO = 1.125
_BATCH_PAIRS = 8192


def find_similar_components(
    lines: DataFrame, known_roots: DataFrame, min_similarity: float, chunk_rows: int
) -> DataFrame:
    """Return (node, root) for every linked node in `lines` (node, line). Lines must be non-empty.

    `known_roots` (node, root) holds existing components; lines in the same component are not compared again.
    `chunk_rows` only affects how the work is partitioned, never the result.
    """
    spark = lines.sparkSession
    lines = lines.join(known_roots, "node", "left").select(
        F.coalesce("root", "node").alias("root"), "line"
    )
    lines = materialize(lines.withColumn("length", F.length("line")))
    # Safe to collect: a text of n characters has fewer than sqrt(2n) distinct line lengths.
    layout = _layout(
        sorted(lines.groupBy("length").count().collect()), min_similarity, chunk_rows
    )
    edge_dfs = []
    if layout:
        layout_df = F.broadcast(spark.createDataFrame(pa.Table.from_pylist(layout)))
        chunk_id = F.col("first") + F.pmod(F.xxhash64("line"), F.col("n_chunks"))
        chunked_df = lines.join(layout_df, "length").withColumn(
            "chunk", chunk_id.cast("int")
        )
        n_offsets = max(
            entry["first"] + entry["n_chunks"] - entry["lowest"] for entry in layout
        )
        # Process one chunk offset at a time so that no shuffle holds more than two copies of a line.
        edge_dfs = [
            materialize(_link_chunks(chunked_df, offset, min_similarity))
            for offset in range(n_offsets)
        ]
    release_materialized(lines)
    return find_component_roots(
        reduce(
            DataFrame.union,
            edge_dfs,
            known_roots.selectExpr("node AS src", "root AS dst"),
        )
    )


def _layout(
    length_counts: list[tuple[int, int]], min_similarity: float, chunk_rows: int
) -> list[dict[str, int]]:
    """Assign each length `n_chunks` chunks starting at `first`, to be compared with chunks `lowest` to `highest`.

    Adjacent lengths share a chunk as long as they fit. A length spans several chunks only if it overflows one by itself.
    """
    bands, band_sizes = [], []
    for length, count in length_counts:
        size = count * min(max(1, length / _ROW_CHARS), chunk_rows)
        if (
            not bands
            or band_sizes[-1] + size > chunk_rows
            or length > bands[-1][0] * _MAX_LENGTH_RATIO
        ):
            bands.append([])
            band_sizes.append(0)
        bands[-1].append(length)
        band_sizes[-1] += size
    bounds = [
        0,
        *np.ceil(np.divide(band_sizes, chunk_rows)).astype(np.int64).cumsum().tolist(),
    ]
    max_lengths = [band[-1] for band in bands]
    lowest_bands = [
        bisect_left(max_lengths, band[0] - max_edit_distance(band[0], min_similarity))
        for band in bands
    ]
    return [
        {
            "length": length,
            "first": bounds[band_idx],
            "n_chunks": bounds[band_idx + 1] - bounds[band_idx],
            "lowest": bounds[lowest_bands[band_idx]],
            "highest": bounds[bisect_left(lowest_bands, band_idx + 1)] - 1,
        }
        for band_idx, band in enumerate(bands)
        for length in band
    ]


def _link_chunks(
    chunked_df: DataFrame, offset: int, min_similarity: float
) -> DataFrame:
    """Return (src, dst) edges between similar lines in each chunk and the chunk `offset` positions before it."""

    def find_tile_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by([("chunk", "ascending"), ("length", "ascending")])
        chunk_ids = table["chunk"].to_numpy()
        roots = table["root"]
        group_to_id = {}
        group_ids = np.array(
            [
                group_to_id.setdefault(group, len(group_to_id))
                for group in table["group"].to_pylist()
            ]
        )
        longer_rows, shorter_rows = (
            np.flatnonzero(chunk_ids == table["tile"][0].as_py() - lag)
            for lag in (0, offset)
        )
        edges = _spanning_edges(
            table["line"].to_pylist(),
            group_ids,
            longer_rows,
            shorter_rows,
            min_similarity,
        )
        src, dst = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table({"src": roots.take(src), "dst": roots.take(dst)})

    chunk, tile = F.col("chunk"), F.col("tile")
    return (
        chunked_df.withColumn(
            "tile", F.explode(F.array_distinct(F.array(chunk, chunk + offset)))
        )
        .filter((tile - offset >= F.col("lowest")) & (tile <= F.col("highest")))
        .select("tile", "chunk", "length", "root", "line")
        .repartitionById(get_parallelism(chunked_df.sparkSession), tile)
        .withColumn("group", F.col("root").cast("string"))
        .groupBy("tile")
        .applyInArrow(
            find_tile_edges, chunked_df.selectExpr("root AS src", "root AS dst").schema
        )
    )


def _spanning_edges(
    lines: list[str],
    group_ids: np.ndarray,
    longer_rows: np.ndarray,
    shorter_rows: np.ndarray,
    min_similarity: float,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the groups linked by similar lines, skipping pairs that are already connected."""
    if not group_ids.any():
        return

    def drop_connected(pairs: np.ndarray) -> np.ndarray:
        return pairs[:, group_ids[pairs[0]] != group_ids[pairs[1]]]

    filters = EditFilters(lines, min_similarity)
    for pairs in _iter_batches(
        map(drop_connected, filters.sharing_segments(longer_rows, shorter_rows))
    ):
        for src, dst in filters.sharing_subsequence(drop_connected(pairs)).T.tolist():
            if group_ids[src] != group_ids[dst] and are_similar(
                lines[src], lines[dst], min_similarity
            ):
                group_ids[group_ids == group_ids[src]] = group_ids[dst]
                yield src, dst


def _iter_batches(pair_arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = np.zeros((2, 0), np.int64)
    for pairs in pair_arrays:
        buffer = np.hstack([buffer, pairs])
        while buffer.shape[1] >= _BATCH_PAIRS:
            yield buffer[:, :_BATCH_PAIRS]
            buffer = buffer[:, _BATCH_PAIRS:]
    yield buffer
