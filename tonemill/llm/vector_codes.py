"""Compress embeddings to one byte per subvector with product quantization, using exact integer arithmetic.

Each subspace has a codebook trained with k-means on all rows. Distances from the subvectors to a few fixed pivots are
computed and stored once. Each iteration recomputes only the pivot-to-centroid distances, and `pivot_search` uses both
sets of distances to assign the subvectors. Each task emits one partial sum per centroid, so vectors are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    size,
    struct,
    transform,
    zeroifnull,
)

from tonemill.errors import DataError
from tonemill.llm.batches import Columns, with_batch_columns
from tonemill.llm.columns import wrap_input_row, unwrap_input_row
from tonemill.llm.pivot_search import (
    NearestResult,
    choose_pivots,
    nearest_entries,
    squared_distances,
)
from tonemill.operators.joins import skew_join
from tonemill.runtime import materialize, temporary_tables


@dataclass(frozen=True)
class QuantizationSettings:
    """Components are quantized as floor(`scale` * x). `pivots` trades storage for speed without affecting the codes."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256
    pivots: int = 4

    def __post_init__(self):
        if (
            min(self.parts, self.scale, self.pivots) < 1
            or self.rounds < 0
            or not 0 < self.entries <= 256
        ):
            raise ValueError(
                "parts, scale and pivots must be positive, and a codebook has 1 to 256 entries"
            )


class CompressedVectors(NamedTuple):
    """Rows with `code` and `error` columns, and integer `codebooks` of shape (subspace, centroid, component)."""

    rows: DataFrame
    codebooks: np.ndarray


def _split_subvectors(vectors: pa.Array, num_subvectors: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors), num_subvectors, -1)
        .swapaxes(0, 1)
    )


class _Codebooks:
    """The centroids of one k-means iteration and their squared distances from the pivots."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries = entries
        self.from_pivots = squared_distances(pivots[:, :, None], entries[:, None])

    def assign(
        self, batch: pa.StructArray
    ) -> Iterator[tuple[np.ndarray, NearestResult]]:
        """Yield the subvectors and their nearest centroids for each subspace."""
        points, to_pivots = (
            _split_subvectors(column, len(self.entries)) for column in batch.flatten()
        )
        return zip(
            points,
            map(nearest_entries, points, to_pivots, self.entries, self.from_pivots),
        )


def _get_subvector_dim(vectors: DataFrame, settings: QuantizationSettings) -> int:
    """Return the subvector dimension. Raise DataError if squared distances could overflow."""
    magnitude = array_max(transform("vector", lambda x: F.abs(x)))
    max_dim, max_abs = vectors.agg(
        zeroifnull(F.max(size("vector"))), zeroifnull(F.max(magnitude))
    ).first()
    if 2 * (settings.scale * max_abs + 1) > math.sqrt(2**63 / max(max_dim, 1)):
        raise DataError(
            f"components as large as {max_abs} overflow exact distances; normalise the vectors"
        )
    return max(math.ceil(max_dim / settings.parts), 1)


def _quantize_components(padded_dim: int, scale: int) -> Column:
    scaled = transform("vector", lambda x: floor(x * scale))
    return concat(
        scaled, array_repeat(lit(0).cast("bigint"), padded_dim - size("vector"))
    )


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(batch: pa.Array) -> Columns:
        distances = squared_distances(
            _split_subvectors(batch, len(pivots))[:, :, None], pivots[:, None]
        ).swapaxes(0, 1)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * distances[0].size
        return {"to_pivots": pa.ListArray.from_arrays(offsets, distances.ravel())}

    return with_batch_columns(
        vectors, col("vector"), compute_distances, "to_pivots array<bigint>"
    )


def _update_centroids(vectors: DataFrame, codebooks: _Codebooks) -> np.ndarray:
    """Recompute each centroid as the floored mean of its subvectors. Empty clusters keep their centroid."""
    num_subvectors, num_centroids, dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_subvectors, num_centroids, dim + 1), np.int64)
        for batch in batches:
            for subspace_sums, (points, nearest) in zip(
                sums, codebooks.assign(batch.to_struct_array())
            ):
                np.add.at(
                    subspace_sums, nearest.entries, np.insert(points, dim, 1, axis=1)
                )
        yield pa.record_batch({"place": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums = vectors.select("vector", "to_pivots").mapInArrow(
        compute_partial_sums, "place bigint, total bigint"
    )
    merged_sums = (
        partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros((num_subvectors, num_centroids, dim + 1), np.int64)
    totals.put(merged_sums["place"].to_numpy(), merged_sums["total"].to_numpy())
    counts = totals[:, :, dim:]
    return np.where(
        counts > 0, totals[:, :, :dim] // np.maximum(counts, 1), codebooks.entries
    )


def _encode_vectors(vectors: DataFrame, codebooks: _Codebooks) -> DataFrame:
    def encode(batch: pa.StructArray) -> Columns:
        centroid_ids, errors, _ = zip(
            *(nearest for _, nearest in codebooks.assign(batch))
        )
        return {
            "code": list(map(bytes, np.column_stack(centroid_ids).astype(np.uint8))),
            "error": sum(errors),
        }

    return with_batch_columns(
        vectors, struct("vector", "to_pivots"), encode, "code binary, error bigint"
    )


def compress(
    embeddings: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> CompressedVectors:
    """Replace `embedding` with its `code` (one centroid index per subvector) and squared `error` in integer units.

    Rows whose vector is null or has a null or non-finite component are dropped. Vectors are zero-padded to the maximum
    length, rounded up to a multiple of `settings.parts`. Codebooks are seeded from the rows with the smallest `vec_id`,
    or from all rows if there are too few; null ids sort last, and equal ids sort by vector. Duplicate rows each count
    in training and are preserved in the output. Ties between centroids resolve to the lower index.
    """
    vectors = wrap_input_row(embeddings, vector=col("embedding").cast("array<double>"))
    vectors = vectors.withColumn("row", col("row").dropFields("embedding"))
    vectors = vectors.filter(forall("vector", lambda x: F.abs(x) < math.inf))
    subvector_dim = _get_subvector_dim(vectors, settings)
    vectors = vectors.withColumn(
        "vector", _quantize_components(settings.parts * subvector_dim, settings.scale)
    )
    seeds = (
        vectors.orderBy(col("row.vec_id").asc_nulls_last(), "vector")
        .select("vector")
        .take(settings.entries)
    )
    centroids = (
        np.array(seeds, np.int64)
        .reshape(len(seeds), settings.parts, subvector_dim)
        .swapaxes(0, 1)
    )
    if not seeds:
        empty_df = vectors.withColumns(
            {"code": lit(b""), "error": lit(0).cast("bigint")}
        )
        return CompressedVectors(unwrap_input_row(empty_df, "code", "error"), centroids)

    pivots = np.array([choose_pivots(points, settings.pivots) for points in centroids])
    with temporary_tables(embeddings.sparkSession, "pivot-distances") as store:
        with_distances = store(_with_pivot_distances(vectors, pivots))
        for _ in range(settings.rounds):
            centroids = _update_centroids(with_distances, _Codebooks(centroids, pivots))
        encoded = unwrap_input_row(
            _encode_vectors(with_distances, _Codebooks(centroids, pivots)),
            "code",
            "error",
        )
        return CompressedVectors(materialize(encoded, "vector-codes"), centroids)


def decompress(
    compressed: CompressedVectors,
    settings: QuantizationSettings = QuantizationSettings(),
) -> DataFrame:
    """Reconstruct `embedding` from the centroids, using the midpoint of each component's quantization interval."""
    centroids = ((compressed.codebooks + 0.5) / settings.scale).astype(np.float32)

    def decode(codes: pa.Array) -> Columns:
        centroid_ids = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            len(codes), -1
        )
        return {
            "embedding": list(
                centroids[np.arange(len(centroids)), centroid_ids].reshape(
                    len(codes), -1
                )
            )
        }

    return with_batch_columns(
        compressed.rows, col("code"), decode, "embedding array<float>"
    )


def with_label_errors(encoded: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of `error` per `label`. Null labels form a single group."""
    rows = wrap_input_row(encoded, key=struct("label"))
    aggregates = count("*").alias("rows"), F.sum("row.error").alias("label_error")
    per_label = materialize(rows.groupBy("key").agg(*aggregates), "label-errors")
    return unwrap_input_row(skew_join(rows, per_label, "key", "rows"), "label_error")
