"""Approximate nearest neighbour search by inner product over the LSH forest from `forest_index`.

Each query descends every tree to its longest prefix match, counting the rows that diverge at each level. The prefixes
are then shortened in all trees together until they cover enough candidates. The query vector is sent only to the pages
under those prefixes. Each page scores its candidates exactly, and the per-page top-k results are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    ltrim,
    sequence,
    size,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tonemill.llm.forest_index import (
    ForestIndex,
    as_matrix,
    explode_by_tree,
    hash_vectors,
    hash_prefix,
    select_valid_vectors,
    join_matching_pages,
)
from tonemill.llm.hash_forest import (
    HASH_BITS,
    top_k_in_ranges,
    count_prefix_matches,
    prefix_ranges,
    query_strings,
)
from tonemill.runtime import materialize, temporary_tables

Arrays = dict[str, pa.Array]


def _map_pages(
    matched_pages: DataFrame,
    page_fn: Callable[[int, Arrays, Arrays], Iterator[dict]],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, *sides in zip(
                batch["length"].to_pylist(), batch["held"], batch["asking"]
            ):
                if parts := list(
                    page_fn(
                        dim,
                        *({name: side[name].values for name in side} for side in sides),
                    )
                ):
                    yield pa.record_batch(
                        {
                            name: np.concatenate([part[name] for part in parts])
                            for name in parts[0]
                        }
                    )

    return matched_pages.mapInArrow(process_batches, schema)


def _ranking_window() -> Window:
    return Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")


def _count_candidates_by_level(index: ForestIndex, queries: DataFrame) -> DataFrame:
    """Count candidate entries across all trees for each query `id` and `level`.

    `size` counts entries that share exactly `level` prefix bits with the query, and `closer` those that share more.
    Above the page level, `size` comes from the row counts of the sibling branches along the query's path.
    """
    page_level = index.page_level
    query_hashes = explode_by_tree(queries.drop("vector"))

    def count_in_page(_: int, page: Arrays, page_queries: Arrays) -> Iterator[dict]:
        query_idx, levels, sizes = count_prefix_matches(
            page["string"].to_numpy(), page_queries["string"].to_numpy(), page_level
        )
        yield {
            "id": page_queries["id"].to_numpy()[query_idx],
            "level": levels.astype(np.int32),
            "size": sizes,
        }

    matched_pages = join_matching_pages(
        index, query_hashes.withColumn("level", lit(page_level)), "string"
    )
    page_counts = _map_pages(
        matched_pages, count_in_page, "id bigint, level int, size bigint"
    )
    query_levels = query_hashes.withColumn(
        "level", explode(sequence(lit(0), lit(page_level)))
    )
    sibling_prefixes = query_levels.withColumn(
        "prefix", hash_prefix("string", col("level")).bitwiseXOR(1)
    )
    sibling_branches = sibling_prefixes.join(
        index.branches, ["length", "tree", "level", "prefix"]
    )
    sizes = page_counts.union(
        sibling_branches.select("id", col("level") - 1, "size")
    ).repartition("id")
    deeper_levels = (
        Window.partitionBy("id")
        .orderBy(desc("level"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    level_counts = sizes.groupBy("id", "level").agg(F.sum("size").alias("size"))
    return level_counts.withColumn(
        "closer", zeroifnull(F.sum("size").over(deeper_levels))
    )


def _top_k_under_prefixes(index: ForestIndex, prefixes: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` nearest distinct vectors among those matching its prefixes."""

    def score_page(dim: int, page: Arrays, page_queries: Arrays) -> Iterator[dict]:
        ranges = prefix_ranges(
            page["string"].to_numpy(),
            page_queries["string"].to_numpy(),
            page_queries["level"].to_numpy(),
        )
        matrices = [as_matrix(side["vector"], dim) for side in (page, page_queries)]
        query_ids = page_queries["id"].to_numpy()
        for query_idx, neighbour_ids, scores in top_k_in_ranges(
            page["id"].to_numpy(), *matrices, *ranges, k
        ):
            yield {
                "query_id": query_ids[query_idx],
                "vec_id": neighbour_ids,
                "score": scores,
            }

    matched_pages = join_matching_pages(index, prefixes, "string", "id", "vector")
    pairs = _map_pages(
        matched_pages, score_page, "query_id bigint, vec_id bigint, score double"
    )
    ranked = pairs.withColumn("rank", dense_rank().over(_ranking_window()))
    return ranked.filter(col("rank") <= k).drop("rank").distinct()


def _brute_force_top_k(index: ForestIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the exact top `k` by searching a single tree with the empty prefix, which matches every row."""
    root_prefixes = (
        explode_by_tree(queries).filter("tree = 0").withColumn("level", lit(0))
    )
    return _top_k_under_prefixes(
        replace(index, pages=index.pages.filter("tree = 0")), root_prefixes, k
    )


def _estimate_candidate_budget(
    index: ForestIndex,
    probes: DataFrame,
    ground_truth: DataFrame,
    level_counts: DataFrame,
    recall: float,
) -> int:
    """Estimate how many candidate entries a query needs to reach the target `recall` on the probes' true neighbours."""
    query_hashes = explode_by_tree(probes).select(
        col("id").alias("query_id"), "tree", col("string").alias("asked")
    )
    targets = ground_truth.withColumnRenamed("vec_id", "id").join(
        query_hashes, "query_id"
    )
    entries = index.pages.select("tree", inline(arrays_zip("id", "string")))
    suffix_bits = length(ltrim(F.bin(col("string").bitwiseXOR(col("asked"))), lit("0")))
    # Safe to broadcast: `targets` has at most probes * k * trees rows, regardless of the index size.
    by_pair = entries.join(broadcast(targets), ["tree", "id"]).groupBy("query_id", "id")
    match_levels = by_pair.agg((HASH_BITS - F.min(suffix_bits)).alias("level")).select(
        col("query_id").alias("id"), "level"
    )
    quantile = expr(f"percentile_disc({recall}) WITHIN GROUP (ORDER BY closer)")
    return (
        int(
            level_counts.join(broadcast(match_levels), ["id", "level"])
            .agg(zeroifnull(quantile))
            .first()[0]
        )
        + 1
    )


def _expand_duplicates(index: ForestIndex, top_k: DataFrame, k: int) -> DataFrame:
    """Expand each deduplicated vector to its `k` smallest ids. Larger ids lose ties, so they never reach the top k."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    by_digest = (
        index.members.withColumn("place", row_number)
        .filter(col("place") <= k)
        .groupBy("digest")
    )
    duplicates = by_digest.agg(
        F.min("id").alias("vec_id"), collect_list("id").alias("ids")
    ).filter(size("ids") > 1)
    return top_k.join(duplicates, "vec_id", "left").withColumn(
        "vec_id", explode(coalesce("ids", array("vec_id")))
    )


def nearest_neighbours(
    index: ForestIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    probes: int = 256,
    exclude_self: bool = True,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each (`vec_id`, `embedding`) query.

    Returns `query_id`, a one-based `rank`, `vec_id`, `score` and `n_scored`, the number of entries scored for the
    query across all trees. Scores are exact inner products, and ties are broken by the smaller id.

    The number of candidates is not capped. A brute-force search for `probes` queries, sampled by hash, calibrates how
    far to shorten the prefixes to reach the target `recall`. A recall of 1 scores every row. With `exclude_self`, the
    row with the query's own id is excluded. Queries without candidates produce no rows.
    """
    if k < 1 or probes < 1 or not 0 < recall <= 1:
        raise ValueError(
            "the count and the probes must be at least 1, and the recall above 0 and at most 1"
        )
    fetch_k = k + exclude_self
    with temporary_tables(queries.sparkSession, "forest-search") as store:
        hashed_queries = store(
            hash_vectors(select_valid_vectors(queries), index.settings, query_strings)
        )
        if recall == 1:
            roots = index.branches.filter("tree = 0 AND level = 0").select(
                "length", col("size").alias("n_scored")
            )
            search_scope, top_k = hashed_queries.join(
                roots, "length"
            ), _brute_force_top_k(index, hashed_queries, fetch_k)
        else:
            level_counts = store(_count_candidates_by_level(index, hashed_queries))
            probe_queries = hashed_queries.orderBy(
                xxhash64("id", lit(index.settings.seed)), "id"
            ).limit(probes)
            exact_top_k = store(_brute_force_top_k(index, probe_queries, fetch_k))
            ground_truth = (
                exact_top_k.filter(col("query_id") != col("vec_id"))
                if exclude_self
                else exact_top_k
            )
            # With at least trees * fetch_k entries, some tree must contribute fetch_k distinct rows.
            budget = max(
                _estimate_candidate_budget(
                    index, probe_queries, ground_truth, level_counts, recall
                ),
                index.settings.trees * fetch_k,
            )
            searched_levels = level_counts.filter(col("closer") < budget).groupBy("id")
            search_scope = searched_levels.agg(
                F.min("level").alias("level"), F.sum("size").alias("n_scored")
            )
            top_k = _top_k_under_prefixes(
                index,
                explode_by_tree(
                    hashed_queries.join(search_scope.drop("n_scored"), "id")
                ),
                fetch_k,
            )
        pairs = _expand_duplicates(index, top_k, fetch_k)
        if exclude_self:
            pairs = pairs.filter(col("query_id") != col("vec_id"))
        ranked = pairs.withColumn(
            "rank", F.row_number().over(_ranking_window())
        ).filter(col("rank") <= k)
        neighbours = ranked.join(
            search_scope.select(col("id").alias("query_id"), "n_scored"), "query_id"
        )
        return materialize(
            neighbours.select("query_id", "rank", "vec_id", "score", "n_scored"),
            "neighbours",
        )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (`query_id`, `vec_id`) pairs retrieved, or 1 if the ground truth is empty."""
    joined = ground_truth.select("query_id", "vec_id").join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        coalesce(try_divide(count("rank"), count("*")), lit(1.0))
    ).first()[0]
