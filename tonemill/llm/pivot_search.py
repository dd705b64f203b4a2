"""Exact nearest-neighbour search over a codebook using LAESA (Micó, Oncina and Vidal, 1994). Runs inside a task.

By the triangle inequality, the difference between a point's and an entry's distances to any pivot is a lower bound on
their distance. Entries are evaluated in order of this bound, stopping once it exceeds the point's best distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Bounds are floats. Lower them by this fraction of the distances involved so that rounding cannot prune a tie.
_ROUNDING_TOLERANCE = 1e-12


class NearestResult(NamedTuple):
    """Each point's nearest entry and squared distance, plus the total number of exact distance evaluations."""

    entries: np.ndarray
    errors: np.ndarray
    evaluations: int


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact squared Euclidean distances between integer points along the last axis."""
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def choose_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots farthest-first, each maximising its distance from the first point and all earlier pivots."""
    pivots = []
    min_sq_dists = squared_distances(points, points[0])
    for _ in range(num_pivots):
        pivots.append(points[min_sq_dists.argmax()])
        min_sq_dists = np.minimum(min_sq_dists, squared_distances(points, pivots[-1]))
    return np.array(pivots)


def nearest_entries(
    points: np.ndarray,
    to_pivots: np.ndarray,
    entries: np.ndarray,
    from_pivots: np.ndarray,
) -> NearestResult:
    """Find the nearest entries using squared (point, pivot) and (pivot, entry) distances. Ties go to the lower index."""
    point_dists = np.sqrt(to_pivots)
    entry_dists = np.sqrt(from_pivots)
    lower_bounds = np.zeros((len(points), len(entries)))
    for pivot_to_points, pivot_to_entries in zip(point_dists.T, entry_dists):
        np.maximum(
            lower_bounds,
            np.abs(pivot_to_points[:, None] - pivot_to_entries),
            out=lower_bounds,
        )
    lower_bounds -= _ROUNDING_TOLERANCE * (
        point_dists.max(axis=1, keepdims=True) + entry_dists.max()
    )

    best_ids = np.zeros(len(points), np.int64)
    best_sq_dists = np.full(len(points), np.iinfo(np.int64).max)
    active, evaluations = np.arange(len(points)), 0
    for candidates in lower_bounds.argsort(axis=1).T:
        active = active[
            lower_bounds[active, candidates[active]] <= np.sqrt(best_sq_dists[active])
        ]
        if not len(active):
            break
        entry_ids = candidates[active]
        sq_dists = squared_distances(points[active], entries[entry_ids])
        is_better = (sq_dists < best_sq_dists[active]) | (
            (sq_dists == best_sq_dists[active]) & (entry_ids < best_ids[active])
        )
        best_ids[active[is_better]], best_sq_dists[active[is_better]] = (
            entry_ids[is_better],
            sq_dists[is_better],
        )
        evaluations += len(active)
    return NearestResult(best_ids, best_sq_dists, evaluations)
