"""NumPy routines for inner-product search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a bit string, one bit per random hyperplane, and is stored as a sorted array of hashes.
Rows that share a prefix form a contiguous range of that array. A prefix's `level` is its length in bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

HASH_BITS = 48

_ROWS_PER_BATCH = 1024
_SCORES_PER_BATCH = 1 << 20


def hyperplanes(dimensions: int, num_trees: int, seed: int) -> np.ndarray:
    """Generate hyperplane normals of size `dimensions + 1`, orthogonal within a tree as far as that size allows."""
    rng = np.random.default_rng([seed, dimensions])
    normal_dim = dimensions + 1
    basis_size = min(normal_dim, HASH_BITS)
    bases = np.linalg.qr(
        rng.normal(
            size=(num_trees, math.ceil(HASH_BITS / basis_size), normal_dim, basis_size)
        )
    ).Q
    return (
        bases.transpose(2, 0, 1, 3)
        .reshape(normal_dim, num_trees, -1)[:, :, :HASH_BITS]
        .reshape(normal_dim, -1)
    )


def _hash_points(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))
    hash_bytes = np.vstack(
        [np.packbits(batch @ planes > 0, axis=1) for batch in batches]
    )
    return hash_bytes.reshape(len(points), -1, HASH_BITS // 8) @ (
        1 << np.arange(HASH_BITS - 8, -1, -8)
    )


def row_strings(
    vectors: np.ndarray, planes: np.ndarray, largest_norm: float
) -> np.ndarray:
    """Return one hash per row and tree.

    An extra coordinate equalizes the norms, so a larger inner product corresponds to a smaller angle.
    """
    scaled = vectors / largest_norm
    extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return _hash_points(np.column_stack([scaled, extra_coord]), planes)


def query_strings(queries: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return one hash per query and tree, treating the extra coordinate as 0."""
    return _hash_points(queries, planes[:-1])


def prefix_ranges(
    hashes: np.ndarray, query_hashes: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and stop indices of the sorted hashes that share at least `levels` leading bits with each query."""
    suffix_bits = HASH_BITS - levels.astype(np.int64)
    lower_bounds = query_hashes >> suffix_bits << suffix_bits
    return hashes.searchsorted(lower_bounds), hashes.searchsorted(
        lower_bounds + (1 << suffix_bits)
    )


def count_prefix_matches(
    hashes: np.ndarray, query_hashes: np.ndarray, min_level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query, level, count of hashes sharing exactly `level` leading bits), from `min_level` to longest match."""
    starts, stops = prefix_ranges(
        hashes, query_hashes[:, None], np.arange(min_level, HASH_BITS + 1)
    )
    counts = -np.diff(stops - starts, axis=1, append=0)
    query_idx, level_offsets = np.nonzero(counts)
    return query_idx, min_level + level_offsets, counts[query_idx, level_offsets]


def _top_k(
    ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return (query, id, inner product) for each query's `k` nearest rows, breaking ties by smallest id.

    Rounding in a matrix product depends on row position, so it is only used to select candidates. Final scores are
    summed from left to right, which makes them identical in every tree.
    """
    approx = queries @ vectors.T
    kth = max(len(ids) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, rows = np.nonzero(
        ~(approx < (np.partition(approx, kth, axis=1)[:, kth] - tolerance)[:, None])
    )
    scores = np.empty(len(rows))
    batch_size = max(_SCORES_PER_BATCH // vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            vectors[rows[batch]] * queries[query_idx[batch]], axis=1
        )[:, -1]
    top_idx = np.lexsort((ids[rows], -scores, query_idx))[
        np.arange(len(rows)) - query_idx.searchsorted(query_idx) < k
    ]
    return query_idx[top_idx], ids[rows[top_idx]], scores[top_idx]


def top_k_in_ranges(
    ids: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score all rows in each query's range and yield the top `k`. Queries sharing a range are scored as a matrix."""
    range_keys, range_idx, counts = np.unique(
        starts * (len(ids) + 1) + stops, return_inverse=True, return_counts=True
    )
    for range_key, query_group in zip(
        range_keys.tolist(), np.split(range_idx.argsort(), counts.cumsum()[:-1])
    ):
        start, stop = divmod(range_key, len(ids) + 1)
        if start < stop:
            num_batches = min(
                math.ceil(len(query_group) * (stop - start) / _SCORES_PER_BATCH),
                len(query_group),
            )
            for batch in np.array_split(query_group, num_batches):
                query_idx, neighbour_ids, scores = _top_k(
                    ids[start:stop], vectors[start:stop], queries[batch], k
                )
                yield batch[query_idx], neighbour_ids, scores
