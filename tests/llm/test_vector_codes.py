import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import assert_columns_preserved, with_conflicting_columns
from tests.support import make_dataframe, rows
from tonemill.errors import DataError
from tonemill.llm import queries
from tonemill.llm.pivot_search import NearestResult, choose_pivots, nearest_entries
from tonemill.llm.vector_codes import (
    QuantizationSettings,
    compress,
    decompress,
    with_label_errors,
)

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def pairwise_squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a[:, None] - b) ** 2).sum(axis=2)


def search(
    points: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> NearestResult:
    return nearest_entries(
        points,
        pairwise_squared_distances(points, pivots),
        entries,
        pairwise_squared_distances(pivots, entries),
    )


def reference_codes(
    vectors: list, config: QuantizationSettings = QuantizationSettings()
) -> tuple[list[bytes], list[int], np.ndarray]:
    """Compute codes, errors and codebooks by brute-force search. The vectors must be sorted by ID."""
    codes, errors, codebooks = [], 0, []
    for points in np.split(
        np.floor(np.array(vectors, np.float64) * config.scale).astype(np.int64),
        config.parts,
        axis=1,
    ):
        codebook = points[: config.entries].copy()
        for _ in range(config.rounds):
            nearest = pairwise_squared_distances(points, codebook).argmin(axis=1)
            for entry in set(nearest):
                codebook[entry] = points[nearest == entry].sum(
                    axis=0
                ) // np.count_nonzero(nearest == entry)
        codes.append(
            pairwise_squared_distances(points, codebook).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(points, codebook).min(axis=1)
        codebooks.append(codebook)
    return [bytes(code) for code in zip(*codes)], errors.tolist(), np.array(codebooks)


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10_000),
    st.sampled_from([1, 3, 100, 2**28]),
    st.integers(1, 6),
    st.integers(1, 40),
)
def test_pruning_preserves_nearest_entry_and_tie_breaking(
    seed, bound, dimensions, num_entries
):
    rng = np.random.default_rng(seed)
    points, entries, pivots = (
        rng.integers(-bound, bound, (size, dimensions))
        for size in (200, num_entries, 1 + seed % 5)
    )
    result = search(points, entries, pivots)
    distances = pairwise_squared_distances(points, entries)
    assert result.entries.tolist() == distances.argmin(axis=1).tolist()
    assert result.errors.tolist() == distances.min(axis=1).tolist()


def test_pivot_pruning_skips_most_distance_evaluations():
    points = np.random.default_rng(0).normal(0, 32, (5_000, 4)).astype(np.int64)
    assert (
        search(points, points[:64], choose_pivots(points[:64], 4)).evaluations
        < 5_000 * 64 / 8
    )


def test_compress_matches_brute_force_on_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    config = QuantizationSettings(parts=2, entries=5, rounds=3, scale=4, pivots=2)
    vectors = [[0.0] * 6, [0.0] * 6, *(rng.integers(-8, 8, (1_200, 6)) / 8).tolist()]
    records = [
        (key, vector, None if key % 10 else key % 3)
        for key, vector in enumerate(vectors)
    ]
    records += [records[-1], (2_000, [-0.125], 1), (2_001, [], 1), (None, [0.5] * 6, 2)]
    invalid_records = [
        (-1, None, 1),
        *(
            (-2, [0.0] * 8 + [value], 1)
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    df = with_conflicting_columns(
        make_dataframe(spark, SCHEMA, [*invalid_records, *reversed(records)]),
        ["vector", "to_pivots", "key", "code"],
    )
    compressed = compress(df, config)

    codes, errors, codebooks = reference_codes(
        [vector + [0.0] * (6 - len(vector)) for _, vector, _ in records], config
    )
    label_errors = Counter()
    for (_, _, label), error in zip(records, errors):
        label_errors[label] += error
    result_df = with_label_errors(compressed.rows)
    expected = [
        (key, code, error, label_errors[label])
        for (key, _, label), code, error in zip(records, codes, errors)
    ]
    assert rows(result_df, "vec_id", "code", "error", "label_error") == expected
    assert np.array_equal(compressed.codebooks, codebooks)
    assert_columns_preserved(result_df, ["vector", "to_pivots", "key"])


def test_fewer_vectors_than_entries_round_trip_within_scale_precision(spark):
    vectors = np.random.default_rng(2).normal(0, 0.2, (7, 32)).astype(np.float32)
    compressed = compress(
        make_dataframe(
            spark,
            SCHEMA,
            [(key, vector, 0) for key, vector in enumerate(vectors.tolist())],
        )
    )
    _, errors, restored = zip(
        *rows(decompress(compressed), "vec_id", "error", "embedding")
    )
    assert compressed.codebooks.shape == (16, 7, 2) and not any(errors)
    assert np.abs(np.array(restored) - vectors).max() <= 0.5 / 256


@pytest.mark.parametrize("records", [[], [(1, None, None)]])
def test_input_without_vectors_produces_empty_result(spark, records):
    compressed = compress(make_dataframe(spark, SCHEMA, records))
    assert (
        not compressed.codebooks.size
        and with_label_errors(decompress(compressed)).count() == 0
    )


def test_compress_rejects_components_that_would_overflow(spark):
    with pytest.raises(DataError, match="overflow"):
        compress(make_dataframe(spark, SCHEMA, [(1, [1e30] * 16, 0)]))


def test_embedding_codes_query_matches_reference(spark, data_dir):
    embeddings_df = queries.read_table(spark, data_dir, "embeddings")
    keys, labels, vectors = zip(*rows(embeddings_df, "vec_id", "label", "embedding"))
    codes, errors, codebooks = reference_codes(vectors)
    checksum = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    label_errors = {
        label: sum(
            error for row_label, error in zip(labels, errors) if row_label == label
        )
        for label in set(labels)
    }
    expected = [
        (k, code.hex(), e, label_errors[label], checksum)
        for k, code, e, label in zip(keys, codes, errors, labels)
    ]
    assert rows(queries.embedding_codes(spark, data_dir)) == expected
