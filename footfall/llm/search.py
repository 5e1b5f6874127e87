"""Exact top-k vector search that prunes candidates using per-segment means and standard deviations.

If two vectors are split into segments of n components, their squared distance is at least n times the sum of squared
differences between the segment means and standard deviations. Shorter segments give a tighter bound (Hwang, Han
and Ahn, 2012). Since x.y = (|x|^2 + |y|^2 - |x - y|^2) / 2, this also gives an upper bound on the inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from footfall.plans.lineage import materialize_with_count
from footfall.plans.shapes import require_columns
from footfall.plans.skew import top_n_per_group
from footfall.plans.spreading import get_parallelism

METRICS = ("inner_product", "squared_distance")
# Up to this squared norm, the intermediate sums of an integer score cannot overflow 64 bits.
_MAX_SAFE_SQUARED_NORM = 2.0**60
_QUERIES_PER_BATCH = 16
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any floating-point rounding error.
_TOLERANCE = 1e-10


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(`scale` * x), or null if x is not finite. Fails the job on 64-bit overflow."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    overflow = F.raise_error(F.lit("a scaled component overflows 64 bits"))
    return F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)).when(
            F.abs(x) < math.inf, overflow
        ),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_self: bool = True,
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` candidates, breaking ties by smallest id.

    Both inputs need a bigint `vec_id` and a numeric array `vector`; other columns are ignored. Candidates are ranked by
    highest inner product or lowest squared distance. The score is an exact bigint if both inputs hold integers. With
    `exclude_self`, a query never matches its own id. Each task holds one block of queries and one of candidates.

    Rows are dropped if the id, vector or any component is null or not finite. Shorter vectors are zero-padded.
    Duplicate ids are resolved by keeping the greatest vector. A query with fewer than `k` candidates returns all of
    them, and an empty input returns no rows. The job fails if any of a block's top scores overflows its type.
    """
    if metric not in METRICS or min(k, query_block, candidate_block) < 1:
        raise ValueError(
            f"k and the block sizes must be positive, and metric one of {', '.join(METRICS)}"
        )
    for df in (queries, candidates):
        require_columns(df, "vec_id", "vector")
    is_integer = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "bigint" if is_integer else "double"
    queries, n_queries = materialize_with_count(
        _select_valid_vectors(queries, element_type)
    )
    candidates, n_candidates = materialize_with_count(
        _select_valid_vectors(candidates, element_type)
    )
    grid = {
        "row": math.ceil(n_queries / query_block) or 1,
        "column": math.ceil(n_candidates / candidate_block) or 1,
    }

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(
            query_table, candidate_table, k, metric == "squared_distance", exclude_self
        )

    tiles = _group_by_tile(queries, grid, "row", "column").cogroup(
        _group_by_tile(candidates, grid, "column", "row")
    )
    tile_results = tiles.applyInArrow(
        search, f"query_id bigint, vec_id bigint, score {element_type}"
    )
    sort_order = [
        F.desc("score") if metric == "inner_product" else F.asc("score"),
        F.asc("vec_id"),
    ]
    return top_n_per_group(tile_results, "query_id", sort_order, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast(f"array<{element_type}>")
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x * 1.0) < math.inf)
    )
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _group_by_tile(
    df: DataFrame, grid: dict[str, int], hash_axis: str, replica_axis: str
):
    """Group `df` by tile, hashing each row to one block of `hash_axis` and replicating it along `replica_axis`."""
    bucketed = df.withColumn(
        hash_axis, F.pmod(F.xxhash64("vec_id"), F.lit(grid[hash_axis])).cast("int")
    )
    replicated = bucketed.withColumn(
        replica_axis, F.explode(F.sequence(F.lit(0), F.lit(grid[replica_axis] - 1)))
    )
    return replicated.repartition(get_parallelism(df.sparkSession), *grid).groupBy(
        *grid
    )


class _VectorBlock:
    """Vectors and their coarse-to-fine segment statistics, scaled so that distances at each level are lower bounds."""

    def __init__(self, table: pa.Table, width: int, segment_lengths: list[int]):
        values = pc.list_flatten(table["vector"]).to_numpy()
        self.ids = table["vec_id"].to_numpy()
        self.vectors = np.zeros((len(table), width), values.dtype)
        self.vectors[
            np.arange(width) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        ] = values
        floats = self.vectors.astype(float)
        self.squares = (floats * floats).sum(axis=1)
        segmented = [
            floats.reshape(len(table), -1, length) for length in segment_lengths
        ]
        self.levels = [
            math.sqrt(seg.shape[2]) * np.hstack([seg.mean(2), seg.std(2)])
            for seg in segmented
        ] + [floats]


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    by_distance: bool,
    exclude_self: bool,
) -> pa.Table:
    score_type = queries.schema.field("vector").type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not len(queries) or not len(candidates):
        return schema.empty_table()
    max_dim = max(
        4,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        ),
    )
    segment_lengths = [
        4**power for power in range((max_dim.bit_length() - 1) // 2, 0, -1)
    ]
    width = math.ceil(max_dim / segment_lengths[0]) * segment_lengths[0]
    q_block = _VectorBlock(queries, width, segment_lengths)
    c_block = _VectorBlock(candidates.sort_by("vec_id"), width, segment_lengths)
    if math.isinf(
        max_squared_norm := max(q_block.squares.max(), c_block.squares.max())
    ):
        raise OverflowError("the squared length of a vector overflows a double")
    if max_squared_norm > _MAX_SAFE_SQUARED_NORM and pa.types.is_integer(score_type):
        q_block.vectors, c_block.vectors = q_block.vectors.astype(
            object
        ), c_block.vectors.astype(object)

    results = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        candidate_idx, keep_mask = _prune_candidates(
            q_block, batch, c_block, k, by_distance, exclude_self
        )
        for query_id, vector, query_mask in zip(
            q_block.ids[batch], q_block.vectors[batch], keep_mask
        ):
            remaining_idx = candidate_idx[query_mask]
            signed_scores = _signed_scores(
                vector, c_block.vectors[remaining_idx], by_distance
            )
            top_idx = np.argsort(-signed_scores, kind="stable")[:k]
            results.append(
                (
                    np.full(len(top_idx), query_id),
                    c_block.ids[remaining_idx[top_idx]],
                    signed_scores[top_idx],
                )
            )
    query_ids, vec_ids, signed_scores = map(np.concatenate, zip(*results))
    scores = (-signed_scores if by_distance else signed_scores).astype(
        score_type.to_pandas_dtype()
    )
    return pa.table([query_ids, vec_ids, scores], schema=schema)


def _signed_scores(
    queries: np.ndarray, candidates: np.ndarray, by_distance: bool
) -> np.ndarray:
    """Compute exact scores along the last axis, negating distances so that higher is always better."""
    return (
        -np.square(queries - candidates).sum(axis=-1)
        if by_distance
        else (queries * candidates).sum(axis=-1)
    )


def _prune_candidates(
    q_block: _VectorBlock,
    batch: slice,
    c_block: _VectorBlock,
    k: int,
    by_distance: bool,
    exclude_self: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of candidates still viable for any query in `batch`, and a per-query mask over them.

    At each level, the k candidates with the highest bounds are scored exactly. The lowest of these scores is a lower
    bound on the final k-th score, so any candidate whose upper bound falls below this threshold is pruned.
    """
    candidate_idx = np.arange(len(c_block.ids))
    threshold = -np.inf
    keep_mask = (q_block.ids[batch, None] != c_block.ids) | (not exclude_self)
    tolerance = _TOLERANCE * (q_block.squares[batch] + c_block.squares.max())
    for query_level, candidate_level in zip(q_block.levels, c_block.levels):
        if len(candidate_idx) <= k:
            break
        bounds = query_level[batch] @ candidate_level[candidate_idx].T
        if by_distance:
            bounds = (
                2 * bounds
                - q_block.squares[batch, None]
                - c_block.squares[candidate_idx]
            )
        bounds = np.where(keep_mask, bounds, -np.inf)
        top_idx = np.argpartition(bounds, -k, axis=1)[:, -k:]
        scores = _signed_scores(
            q_block.vectors[batch, None],
            c_block.vectors[candidate_idx[top_idx]],
            by_distance,
        ).astype(float)
        threshold = np.maximum(
            threshold,
            np.where(
                np.take_along_axis(keep_mask, top_idx, axis=1), scores, -np.inf
            ).min(axis=1),
        )
        keep_mask &= bounds >= (threshold - tolerance)[:, None]
        is_viable = keep_mask.any(axis=0)
        candidate_idx = candidate_idx[is_viable]
        keep_mask = keep_mask.compress(is_viable, axis=1)
    return candidate_idx, keep_mask
