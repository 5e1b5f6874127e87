"""Ball covers of unit vectors. Each ball has a center and an angular radius that bounds its members.

Angular distance satisfies the triangle inequality, so a query's distance to the center minus the radius is a lower
bound on its distance to any member.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Angular margin added to each radius, well above any floating-point rounding error.
_TOLERANCE = 1e-6
_SAMPLES_PER_BALL = 12
_SCORES_PER_BATCH = 1 << 21


class BallCover(NamedTuple):
    """Unit-length `centers`, angular `radii`, and the row indices of each ball's `members`.

    If computed, `gaps[ball, row]` is a lower bound on the angle between that row and any member of the ball.
    """

    centers: np.ndarray
    radii: np.ndarray
    members: list[np.ndarray]
    gaps: np.ndarray | None = None


def build_ball_cover(unit_vectors: np.ndarray, n_balls: int) -> BallCover:
    """Cover all rows of `unit_vectors` with at most `n_balls` tight balls."""
    members = [np.arange(len(unit_vectors))]
    if n_balls > 1:
        vectors_f32 = unit_vectors.astype(np.float32)
        sample = vectors_f32[
            np.random.default_rng(0).permutation(len(unit_vectors))[
                : _SAMPLES_PER_BALL * n_balls
            ]
        ]
        members = list(
            indices_by_value(
                nearest_centers(
                    vectors_f32,
                    refine_centers(
                        vectors_f32, _farthest_point_sample(sample, n_balls), 1
                    ),
                )
            ).values()
        )
    centers = np.array(
        [
            _normalize_or_default(unit_vectors[rows].sum(axis=0), unit_vectors[rows[0]])
            for rows in members
        ]
    )
    min_cosines = np.array(
        [(unit_vectors[rows] @ center).min() for rows, center in zip(members, centers)]
    )
    return BallCover(centers, cosines_to_angles(min_cosines) + _TOLERANCE, members)


def with_angle_bounds(cover: BallCover, unit_vectors: np.ndarray) -> BallCover:
    """Return the cover with `gaps` populated, rounded down to float16. Requires one all-pairs comparison."""
    lower_bounds = np.empty((len(cover.members), len(unit_vectors)), np.float16)
    for ball, rows in enumerate(cover.members):
        batches = np.array_split(
            unit_vectors[rows], len(rows) * len(unit_vectors) // _SCORES_PER_BATCH + 1
        )
        max_cosines = np.max(
            [(batch @ unit_vectors.T).max(axis=0) for batch in batches], axis=0
        )
        lower_bounds[ball] = np.nextafter(
            (cosines_to_angles(max_cosines) - _TOLERANCE).astype(np.float16),
            np.float16(-1),
        )
    return cover._replace(gaps=lower_bounds)


def refine_centers(
    points: np.ndarray, centers: np.ndarray, n_iterations: int
) -> np.ndarray:
    """Run `n_iterations` of spherical k-means and return the new centers. Points are weighted by their norm."""
    for _ in range(n_iterations):
        non_empty, sums = sum_by_label(nearest_centers(points, centers), points)
        centers = centers.copy()
        centers[non_empty] = _normalize_or_default(sums, centers[non_empty])
    return centers


def nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of the center with the highest cosine similarity to each point."""
    batch_size = max(1, _SCORES_PER_BATCH // len(centers))
    return np.concatenate(
        [
            (points[i : i + batch_size] @ centers.T).argmax(axis=1)
            for i in range(0, len(points), batch_size)
        ]
    )


def sum_by_label(
    labels: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct labels and the sum of the points for each label."""
    distinct, counts = np.unique(labels, return_counts=True)
    return distinct, np.add.reduceat(
        points[np.argsort(labels, kind="stable")], counts.cumsum() - counts
    )


def indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs."""
    distinct, counts = np.unique(values, return_counts=True)
    return dict(
        zip(
            distinct.tolist(),
            np.split(np.argsort(values, kind="stable"), np.cumsum(counts)),
        )
    )


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles in radians, clipping the input to [-1, 1]."""
    return np.arccos(np.clip(cosines, -1, 1))


def _farthest_point_sample(unit_vectors: np.ndarray, n: int) -> np.ndarray:
    """Select up to `n` rows by farthest-first traversal, which keeps the maximum radius small (Gonzalez, 1985)."""
    selected = [0]
    max_cosines = unit_vectors @ unit_vectors[0]
    while len(selected) < min(n, len(unit_vectors)):
        selected.append(max_cosines.argmin())
        np.maximum(
            max_cosines, unit_vectors @ unit_vectors[selected[-1]], out=max_cosines
        )
    return unit_vectors[selected]


def _normalize_or_default(vectors: np.ndarray, default: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, norms, out=default.copy(), where=norms > 0)
