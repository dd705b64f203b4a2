import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from tests.llm.support import with_conflicting_columns
from tests.support import make_dataframe, rows
from tonemill.llm import queries
from tonemill.llm.forest_index import (
    ForestSettings,
    build_index,
    explode_by_tree,
    hash_vectors,
    select_valid_vectors,
    join_matching_pages,
)
from tonemill.llm.hash_forest import (
    HASH_BITS,
    count_prefix_matches,
    hyperplanes,
    query_strings,
    row_strings,
)
from tonemill.llm.neighbours import compute_recall, nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1].tolist()
        top_k = sorted(
            (-score, vec_id) for vec_id, score in zip(ids, scores) if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return neighbours


def generate_clustered_vectors(n_clusters: int, noise_std: float) -> np.ndarray:
    """Generate unit vectors in clusters of 40."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n_clusters, 32)).repeat(
        40, axis=0
    ) + noise_std * rng.normal(size=(40 * n_clusters, 32))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def common_prefix_lengths(hashes: np.ndarray, query_hashes: np.ndarray) -> np.ndarray:
    return HASH_BITS - np.vectorize(lambda difference: int(difference).bit_length())(
        hashes ^ query_hashes
    )


def test_counts_hashes_by_common_prefix_length():
    hashes = query_strings(
        np.random.default_rng(0).normal(size=(300, 5)), hyperplanes(5, 1, 1)
    )[:, 0]
    index_hashes = np.sort(hashes[5:])
    query_hashes = hashes[:10]
    for min_level in (0, 3):
        matches = [
            (query_id, bits)
            for query_id, h in enumerate(query_hashes)
            for bits in common_prefix_lengths(index_hashes, h)
            if bits >= min_level
        ]
        assert {
            (query_id, level): size
            for query_id, level, size in zip(
                *count_prefix_matches(index_hashes, query_hashes, min_level)
            )
        } == Counter(matches)


def test_selects_candidates_from_longest_prefix_with_enough_matches(spark):
    matrix = np.random.default_rng(0).normal(size=(300, 12))
    planes = hyperplanes(12, 4, 1)
    vectors_df = make_dataframe(
        spark, "vec_id bigint, embedding array<double>", enumerate(matrix.tolist())
    )
    hashes = row_strings(matrix, planes, np.linalg.norm(matrix, axis=1).max())
    expected = []
    for query_id, query_hashes in enumerate(query_strings(matrix[:40], planes)):
        prefix_lengths = common_prefix_lengths(hashes, query_hashes)
        is_candidate = prefix_lengths >= np.sort(prefix_lengths, axis=None)[-4 * 7]
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        top_k = sorted(
            np.flatnonzero(is_candidate.any(axis=1)), key=lambda row: -scores[row]
        )[:7]
        expected += [
            (query_id, rank, row, scores[row], is_candidate.sum())
            for rank, row in enumerate(top_k, 1)
        ]
    index = build_index(vectors_df, ForestSettings(trees=4, page_bytes=1_000, seed=1))
    assert (
        rows(
            nearest_neighbours(
                index,
                vectors_df.filter("vec_id < 40"),
                7,
                recall=0.01,
                exclude_self=False,
            )
        )
        == expected
    )

    query_hashes_df = explode_by_tree(
        hash_vectors(
            select_valid_vectors(vectors_df.filter("vec_id < 40")),
            index.settings,
            query_strings,
        )
    )
    prefixes_df = query_hashes_df.withColumn("level", (col("id") % 12).cast("int"))
    pages = rows(index.pages, "tree", "page", "first", "last")
    expected_matches = [
        (page, query_id)
        for query_id, query_tree, query_hash, level in rows(
            prefixes_df, "id", "tree", "string", "level"
        )
        for tree, page, first, last in pages
        if tree == query_tree
        and first >> HASH_BITS - level
        <= query_hash >> HASH_BITS - level
        <= last >> HASH_BITS - level
    ]
    assert rows(
        join_matching_pages(index, prefixes_df, "id").select(
            "page", explode("asking.id")
        )
    ) == sorted(expected_matches)


def test_candidate_count_scales_subquadratically_on_clustered_vectors(spark):
    candidate_counts = []
    for n_clusters in (100, 400):
        vectors = dict(enumerate(generate_clustered_vectors(n_clusters, 0.1).tolist()))
        vectors_df = make_dataframe(spark, VECTORS_SCHEMA, vectors.items())
        index = build_index(vectors_df, ForestSettings(page_bytes=16_000))
        actual = rows(
            nearest_neighbours(index, vectors_df.filter("vec_id % 50 = 0"), 10)
        )
        exact = brute_force(vectors, list(range(0, len(vectors), 50)), 10)
        assert len(
            {row[:3:2] for row in actual} & {row[::2] for row in exact}
        ) >= 0.9 * len(exact)
        candidate_counts.append(
            sum(n_scored for _, rank, _, _, n_scored in actual if rank == 1)
        )
    assert candidate_counts[1] < 6 * candidate_counts[0]


def test_clustered_unit_vectors_need_few_candidates(spark):
    vectors_df = make_dataframe(
        spark, VECTORS_SCHEMA, enumerate(generate_clustered_vectors(100, 0.3).tolist())
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, ForestSettings(trees=32, seed=1)),
        vectors_df.filter("vec_id % 50 = 0"),
        10,
    )
    assert neighbours_df.agg(F.min("n_scored")).first()[0] < 400


def test_recall_across_pages_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1_500, 16)) * rng.lognormal(0, 0.5, (1_500, 1))).astype(
        np.float32
    )
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_dataframe(spark, VECTORS_SCHEMA, vectors.items())
    index = build_index(vectors_df, ForestSettings(trees=16, page_bytes=12_800))
    page_sizes = [size for (size,) in rows(index.pages.select(F.size("id")))]
    assert max(page_sizes) <= 200 and sum(page_sizes) == 16 * 1_001
    queries_df = vectors_df.filter("vec_id % 4 = 0")
    exact_df = nearest_neighbours(index, queries_df, 5, recall=1)
    assert rows(exact_df, *RESULT_COLUMNS) == brute_force(
        vectors, list(range(0, 1_500, 4)), 5
    )
    assert compute_recall(nearest_neighbours(index, queries_df, 5), exact_df) >= 0.9


def test_pages_are_full_regardless_of_partition_count(spark):
    vectors_df = make_dataframe(
        spark, VECTORS_SCHEMA, enumerate(generate_clustered_vectors(5, 0.3).tolist())
    )
    index = build_index(
        vectors_df.repartition(13), ForestSettings(trees=2, page_bytes=100 * 32 * 4)
    )
    assert rows(index.pages.select("tree", F.size("id"))) == [
        (0, 100),
        (0, 100),
        (1, 100),
        (1, 100),
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_records = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [2.0, 1.0]),
        (11, [2.0, -1.0]),
        (13, [-1.0, 0.0]),
        (14, [1.0]),
    ]
    records = [*enumerate(invalid_vectors), *valid_records, (None, [9.0, 9.0])]
    vectors_df = with_conflicting_columns(
        make_dataframe(spark, VECTORS_SCHEMA, records),
        ["id", "vector", "length", "shard", "score"],
    )
    index = build_index(vectors_df)
    empty_df = make_dataframe(spark, VECTORS_SCHEMA, [])
    queries_df = make_dataframe(
        spark,
        VECTORS_SCHEMA,
        [
            *enumerate(invalid_vectors),
            *valid_records[:2],
            valid_records[-1],
            (20, [1.0, 1.0, 1.0]),
        ],
    )
    actual = rows(nearest_neighbours(index, queries_df, 20), *RESULT_COLUMNS)
    assert actual == [(10, 1, 11, 2.0), (10, 2, 12, 2.0), (10, 3, 13, -1.0)]
    assert nearest_neighbours(index, empty_df, 3).collect() == []
    assert nearest_neighbours(build_index(empty_df), queries_df, 3).collect() == []


def test_recall_on_exported_embeddings(spark, data_dir):
    vectors = dict(
        rows(queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    )
    exact = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
    actual = rows(queries.nearest_embeddings(spark, data_dir), *RESULT_COLUMNS)
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )
    assert [row[3] for row in actual] == pytest.approx(
        [np.dot(vectors[row[0]], vectors[row[2]]) for row in actual]
    )
