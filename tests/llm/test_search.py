"""Tests that the pruned top-k search returns exactly the same results as brute-force k-NN."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries, search
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted

VECTORS_SCHEMA = "vec_id bigint, vector array<double>, score string, row string"
METRIC = "inner_product"


def brute_force_knn(query_rows, candidates, k, metric):
    sign = -1 if metric == "inner_product" else 1
    for query_id, query in query_rows:
        scores = [
            (
                (
                    np.dot(query, x)
                    if sign < 0
                    else np.square(np.subtract(query, x)).sum()
                ),
                i,
            )
            for i, x in candidates
        ]
        neighbors = sorted(
            (sign * score.item(), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, sign * score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        )


def test_stored_embedding_neighbors_match_sql(spark, tables):
    assert_matches_sql(
        queries.quantized_neighbors(spark, tables).toArrow(),
        queries.QUANTIZED_NEIGHBORS_SQL,
        tables,
    )


@pytest.mark.parametrize("metric", search.METRICS)
@pytest.mark.parametrize("number", ["bigint", "double"])
def test_matches_brute_force_across_tiles_with_ties_and_duplicates(
    frame, metric, number
):
    random_walks = np.random.default_rng(1).normal(size=(300, 37)).cumsum(axis=1)
    random_walks[::3] = random_walks[0]
    candidates = list(
        enumerate(
            (
                random_walks.round().astype(int) if number == "bigint" else random_walks
            ).tolist()
        )
    )
    df = frame(f"vec_id bigint, vector array<{number}>", candidates)
    neighbors_df = search.top_k(
        df.filter("vec_id % 7 = 0"), df, 5, metric, query_block=20, candidate_block=70
    )
    assert_same_rows(
        neighbors_df, brute_force_knn(candidates[::7], candidates, 5, metric)
    )


def test_scores_are_exact_beyond_double_precision(frame):
    large_value = 2**29
    candidates = [(0, [large_value, 1])] + [(i, [large_value, i]) for i in range(1, 9)]
    df = frame("vec_id bigint, vector array<bigint>", candidates)
    assert collect_sorted(search.top_k(df.filter("vec_id = 0"), df, 2)) == [
        (0, 1, 8, large_value**2 + 8),
        (0, 2, 7, large_value**2 + 7),
    ]


def test_supports_large_norm_vectors_unless_score_overflows(frame):
    candidates = [
        (0, [64, 0]),
        (1, [1, 1]),
        (2, [64 * 2 * 10**7, 0]),
        (3, [2**40, 2**40]),
        (4, [2**40, 1 - 2**40]),
    ]
    df = frame("vec_id bigint, vector array<bigint>", candidates)
    assert_same_rows(
        search.top_k(df.filter("vec_id < 2"), df, 9),
        brute_force_knn(candidates[:2], candidates, 9, METRIC),
    )
    assert collect_sorted(
        search.top_k(df.filter("vec_id = 3"), df.filter("vec_id = 4"), 1)
    ) == [(3, 1, 4, 2**40)]
    with pytest.raises(Exception, match="OverflowError"):
        search.top_k(df, df, 1).collect()
    with pytest.raises(Exception, match="overflows 64 bits"):
        df.select(search.quantize(F.array(F.lit(1e30)), 64)).collect()


def test_bounds_tighten_and_segment_statistics_alone_prune_most_smooth_vectors():
    random_walks = np.random.default_rng(2).normal(size=(2000, 64)).cumsum(axis=1)
    block = search._VectorBlock(
        pa.table({"vec_id": np.arange(2000), "vector": random_walks.tolist()}),
        64,
        [64, 16, 4],
    )
    distances = [np.square(level - level[0]).sum(axis=1) for level in block.levels]
    assert (np.diff(distances, axis=0) > -1e-8).all()
    block.levels.pop()
    assert (
        search._prune_candidates(block, slice(0, 1), block, 10, True, True)[1].sum()
        < 100
    )


def test_handles_edge_case_vectors(frame):
    edge_cases = [
        [1.0, -0.01],
        [0.5],
        [],
        None,
        [None, 1.0],
        [float("nan")],
        [float("inf")],
        [-np.inf],
        [0.0, 0.0, 3.0],
    ]
    df = frame(
        VECTORS_SCHEMA,
        [
            (*row, "x", "x")
            for row in [*enumerate(edge_cases), (1, [0.5]), (None, [9.0])]
        ],
    )
    df = df.withColumn("vector", search.quantize(F.col("vector"), 64))
    neighbors_df = search.top_k(df.filter("vec_id IN (0, 3, 5)"), df, 20)
    assert collect_sorted(neighbors_df) == [(0, 1, 1, 2048), (0, 2, 2, 0), (0, 3, 8, 0)]
    assert collect_sorted(
        search.top_k(df.filter("vec_id = 0"), df, 1, exclude_self=False)
    ) == [(0, 1, 0, 4097)]
    assert (
        search.top_k(df, frame(VECTORS_SCHEMA, []), 3).isEmpty()
        and search.top_k(frame(VECTORS_SCHEMA, []), df, 3).isEmpty()
    )
