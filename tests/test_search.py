"""Tests for vector clustering, nearest-neighbor search and lookups."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from footfall.kernels import arrays
from footfall.queries.tables import Tables
from footfall.sources.vectors import VECTORS_SCHEMA

CENTROID_SCHEMA = "cell int, centroid array<double>"


@pytest.fixture
def five(frame):
    return frame(
        VECTORS_SCHEMA, zip("abcde", [[1, 0], [4, 3], [3, 4], [0, 2], [-1, 0]])
    )


@pytest.fixture(scope="module")
def stored(spark, shop_dir):
    return dict(Tables(spark, shop_dir).vectors().collect())


def make_clustered_vectors(n_rows: int, n_clusters: int, seed: int = 0) -> np.ndarray:
    """Generate tightly clustered vectors with a few exact duplicates."""
    rng = np.random.default_rng(seed)
    points = rng.standard_normal((n_clusters, 24))[
        rng.integers(n_clusters, size=n_rows)
    ]
    points = (points + 0.12 * rng.standard_normal(points.shape)).astype(np.float32)
    points[::50] = points[1::50]
    return points


def top_k_by_cosine(
    queries: np.ndarray, candidates: np.ndarray, k: int, allowed=True
) -> np.ndarray:
    queries, candidates = (
        rows / np.linalg.norm(rows.astype(float), axis=1)[:, None]
        for rows in (queries, candidates)
    )
    return np.argsort(
        np.where(allowed, np.rint(queries @ candidates.T * -1e9), np.inf),
        axis=1,
        kind="stable",
    )[:, :k]


def make_unclustered_vectors(n_rows: int) -> np.ndarray:
    """Generate unclustered vectors, including exact duplicates and near-duplicates too close to rank in float32."""
    rng = np.random.default_rng(5)
    points = rng.standard_normal((n_rows, 48))
    points[::11] = points[0]
    points[1::13] = points[1] + 1e-4 * rng.standard_normal(points[1::13].shape)
    return points.astype(np.float32)


def assert_converged(centroids: np.ndarray, vectors) -> np.ndarray:
    """Assert that another k-means update improves the objective by less than 1%, and return each vector's cell."""
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = (unit_vectors @ centroids.T).round(9)
    assignments = scores.argmax(axis=1)
    assert np.linalg.norm(centroids, axis=1) == pytest.approx(1)
    updated_objective = sum(
        np.linalg.norm(unit_vectors[assignments == cell].sum(axis=0))
        for cell in set(assignments)
    )
    assert updated_objective < 1.01 * scores.max(axis=1).sum()
    return assignments


@pytest.mark.parametrize("share", [0, 0.01, 1])
@pytest.mark.parametrize("shape", [(1, 1), (7, 93), (16, 64)])
def test_sparse_nonzero_matches_numpy_for_any_density_and_shape(shape, share):
    mask = np.random.default_rng(7).random(shape) < share
    assert arrays.sparse_nonzero(mask).tolist() == np.flatnonzero(mask).tolist()


def get_shuffle_schemas(df) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle exchange in the physical plan of `df`."""
    stack = [df._jdf.queryExecution().executedPlan()]
    schemas = []
    while stack:
        node = stack.pop()
        node = node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        if node.nodeName() == "Exchange":
            schemas.append(
                {
                    field.name(): field.dataType().simpleString()
                    for field in node.schema().fields()
                }
            )
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return schemas
