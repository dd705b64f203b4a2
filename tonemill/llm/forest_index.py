"""Build a distributed LSH forest index and look up rows by hash prefix.

Each tree is range-sorted by hash string and stored in bounded-size pages that hold both the hashes and the vectors.
A skewed prefix simply spans more pages. Duplicate vectors are indexed once, under their smallest id.

A row is excluded, both as a query and as a neighbour, if its id is null or its vector is null, empty, zero, or has a
null or non-finite component. Rows are deduplicated by id, keeping the smallest vector. Vectors are only compared with
vectors of the same length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    hypot,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from tonemill.llm.batches import with_batch_columns, byte_view, slice_batch
from tonemill.llm.hash_forest import HASH_BITS, hyperplanes, row_strings
from tonemill.operators.numbering import number_by_sort
from tonemill.runtime import materialize, observe_metrics, temporary_tables

_PAGE_BYTES_PER_TASK = 32 << 20
_ENTRY_COLUMNS = ("string", "id", "vector")


@dataclass(frozen=True)
class ForestSettings:
    """The number of trees and the maximum bytes of vector data per page or query block.

    Each tree stores one copy of the vectors. With more trees, fewer candidates are needed for the same recall.
    """

    trees: int = 8
    page_bytes: int = 4 << 20
    seed: int = 42

    def __post_init__(self):
        if self.trees < 1 or self.page_bytes < 1:
            raise ValueError(
                "a forest needs at least one tree, and a page at least one byte"
            )


@dataclass(frozen=True)
class ForestIndex:
    """The three materialized index tables and `page_level`, the prefix length that covers about one page per prefix.

    `pages` holds the `first` and `last` hash of each `page`, and its rows as arrays of `string`, `id` and `vector`.
    `branches` holds the `size` of every `prefix` down to `page_level`. `members` maps `id` to its vector's `digest`.
    """

    settings: ForestSettings
    page_level: int
    pages: DataFrame
    branches: DataFrame
    members: DataFrame


def hash_prefix(hash_col: Column | str, level: Column) -> Column:
    """Return the leading `level` bits of a hash string."""
    return call_function("shiftright", hash_col, HASH_BITS - level)


def as_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Decode binary float32 or float64 vectors into a float64 matrix with one row per vector."""
    data, _ = byte_view(vectors)
    return (
        data.view(f"<f{len(data) // len(vectors) // length}")
        .reshape(-1, length)
        .astype(np.float64)
    )


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return valid (`vec_id`, `embedding`) rows as (`id`, `vector`), deduplicated by id. Float32 is not upcast."""
    is_float32 = df.select("embedding").schema[0].dataType.elementType == FloatType()
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid.groupBy(col("vec_id").cast("bigint").alias("id")).agg(
        F.min(vector).alias("vector")
    )


def hash_vectors(
    vectors: DataFrame, settings: ForestSettings, hash_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Add each vector's `length` and its hash `strings`, one per tree, and serialize `vector` to bytes."""
    num_trees, seed = settings.trees, settings.seed

    def hash_batch(batch: pa.Array) -> dict:
        lengths = pc.list_value_length(batch).to_numpy()
        hashes = np.empty((len(batch), num_trees), np.int64)
        serialized = np.empty(len(batch), object)
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            matrix = batch.take(indices).flatten().to_numpy().reshape(-1, length)
            hashes[indices] = hash_fn(
                matrix.astype(np.float64), hyperplanes(length, num_trees, seed)
            )
            serialized[indices] = [vector.tobytes() for vector in matrix]
        return {"strings": list(hashes), "vector": serialized}

    with_length = vectors.withColumn("length", size("vector"))
    return with_batch_columns(
        with_length, col("vector"), hash_batch, "strings array<bigint>, vector binary"
    )


def explode_by_tree(vectors: DataFrame) -> DataFrame:
    """Return one row per vector and `tree`, with the vector's hash `string` for that tree."""
    return vectors.select("*", posexplode("strings").alias("tree", "string")).drop(
        "strings"
    )


def _build_pages(vectors: DataFrame, page_bytes: int, num_partitions: int) -> DataFrame:
    """Rank the hashes without their vectors and paginate by rank, so that pages do not depend on partitioning."""
    ranked = number_by_sort(
        explode_by_tree(vectors.drop("vector")),
        ["length", "tree", "string", "id"],
        "rank",
    )
    entries = ranked.join(vectors.select("id", "vector"), "id")
    rows_per_page = greatest(floor(page_bytes / F.length("vector")), lit(1))
    paginated = entries.withColumn("run", floor((col("rank") - 1) / rows_per_page))
    grouped = paginated.repartition(num_partitions, "length", "tree", "run").groupBy(
        "length", "tree", "run"
    )
    page_stats = (
        F.min("rank").alias("page"),
        F.min("string").alias("first"),
        F.max("string").alias("last"),
    )
    pages = grouped.agg(
        *page_stats, sort_array(collect_list(struct(*_ENTRY_COLUMNS))).alias("entries")
    )
    return pages.withColumns(
        {name: col("entries")[name] for name in _ENTRY_COLUMNS}
    ).drop("run", "entries")


def _branch_sizes(entries: DataFrame, page_level: int) -> DataFrame:
    by_prefix = entries.groupBy(
        "length", "tree", hash_prefix("string", lit(page_level))
    )
    prefix_counts = by_prefix.agg(
        F.min("string").alias("string"), count("*").alias("size")
    )
    levels = prefix_counts.withColumn(
        "level", explode(sequence(lit(0), lit(page_level)))
    )
    branches = levels.groupBy(
        "length", "tree", "level", hash_prefix("string", col("level")).alias("prefix")
    )
    return branches.agg(F.sum("size").alias("size"))


def build_index(
    df: DataFrame, settings: ForestSettings = ForestSettings()
) -> ForestIndex:
    """Index every valid (`vec_id`, `embedding`) row. Empty input produces an index that returns no matches."""
    spark = df.sparkSession
    norm = aggregate("vector", lit(0.0), lambda acc, value: hypot(acc, value))
    with temporary_tables(spark, "forest-rows") as materialize_temp:
        valid, metrics = observe_metrics(select_valid_vectors(df), norm=F.max(norm))
        valid = materialize_temp(valid)
        hashed = materialize_temp(
            hash_vectors(
                valid, settings, partial(row_strings, largest_norm=metrics.get["norm"])
            )
        )
        members = materialize(
            hashed.select("id", unhex(sha2("vector", 256)).alias("digest")),
            "forest-members",
        )
        canonical = hashed.groupBy("length", "vector").agg(
            F.min(struct("id", "strings")).alias("first")
        )
        tree_bytes = zeroifnull(F.sum(F.length("vector")))
        deduped, metrics = observe_metrics(
            canonical.select("length", "vector", "first.*"), bytes=tree_bytes
        )
        deduped = materialize_temp(deduped)
        page_level = min(
            (metrics.get["bytes"] // settings.page_bytes).bit_length(), HASH_BITS
        )
        num_partitions = math.ceil(
            metrics.get["bytes"] * settings.trees / _PAGE_BYTES_PER_TASK
        )
        pages = _build_pages(
            deduped,
            settings.page_bytes,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )
        branches = materialize(
            _branch_sizes(explode_by_tree(deduped), page_level), "forest-branches"
        )
        return ForestIndex(
            settings, page_level, materialize(pages, "forest-pages"), branches, members
        )


def _batch_page_queries(page_queries: DataFrame, max_bytes: int) -> DataFrame:
    """Group each `page`'s queries into arrays limited to one Arrow batch and about `max_bytes` of `vector` data."""
    array_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in page_queries.drop("page").schema
    ]

    def group_by_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts = [
                0,
                *(np.flatnonzero(np.diff(batch["page"].to_numpy())) + 1).tolist(),
            ]
            if "vector" in batch.schema.names:
                bounds = pairwise([*starts, len(batch)])
                starts = [
                    lo + part.start
                    for lo, hi in bounds
                    for part in slice_batch(batch["vector"][lo:hi], max_bytes)
                ]
            offsets = pa.array([*starts, len(batch)], pa.int32())
            arrays = {
                field.name: pa.ListArray.from_arrays(offsets, batch[field.name])
                for field in array_fields
            }
            yield pa.record_batch({"page": batch["page"].take(starts), **arrays})

    sorted_queries = page_queries.repartitionByRange("page", "id").sortWithinPartitions(
        "page"
    )
    return sorted_queries.mapInArrow(
        group_by_page, StructType([page_queries.schema["page"], *array_fields])
    )


def join_matching_pages(
    index: ForestIndex, prefixes: DataFrame, *columns: str
) -> DataFrame:
    """Join each (`length`, `tree`, `string`, `level`) query to only the pages that contain hashes with its prefix.

    Each output row has a `length`, the requested array columns of one page as `held`, and a bounded block of that
    page's queries as `asking`. Prefixes and pages are equi-joined on the `page_level` bins they span. Queries are
    range-sorted by page and id, so the load of a hot page is spread across tasks.
    """
    level = lit(index.page_level)
    suffix_bits = HASH_BITS - col("level")
    low = call_function("shiftleft", hash_prefix("string", col("level")), suffix_bits)
    high = low + call_function("shiftleft", lit(1).cast("bigint"), suffix_bits) - 1

    def explode_bins(
        ranges: DataFrame, start: Column | str, end: Column | str
    ) -> DataFrame:
        return ranges.withColumn(
            "bin", explode(sequence(hash_prefix(start, level), hash_prefix(end, level)))
        )

    page_bins = explode_bins(
        index.pages.select("length", "tree", "page", "first", "last"), "first", "last"
    )
    overlaps = (col("first") <= high) & (col("last") >= low)
    is_first_bin = col("bin") == hash_prefix(greatest("first", low), level)
    matches = (
        explode_bins(prefixes, low, high)
        .join(page_bins, ["length", "tree", "bin"])
        .filter(overlaps & is_first_bin)
    )
    query_columns = [
        name for name in prefixes.columns if name not in ("length", "tree")
    ]
    query_blocks = _batch_page_queries(
        matches.select("page", *query_columns), index.settings.page_bytes
    )
    page_data = index.pages.select("page", "length", struct(*columns).alias("held"))
    return page_data.join(
        query_blocks.select("page", struct(*query_columns).alias("asking")), "page"
    )
