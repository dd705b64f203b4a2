import random
from functools import partial

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    reference_component_labels,
    with_conflicting_columns,
    words,
)
from tests.support import make_dataframe, physical_plan, rows
from tonemill.llm import queries
from tonemill.llm.components import _large_star, connected_components
from tonemill.llm.hamming_trie import label_components, spanning_edges
from tonemill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tonemill.runtime import materialize
from tonemill.session import preferring


def fingerprint(text: str | None) -> int:
    tokens = words(text, lower=True)
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def hamming_adjacency_matrix(keys, max_distance: int) -> np.ndarray:
    keys = np.array(keys, np.uint64)
    return np.bitwise_count(keys[:, None] ^ keys) <= max_distance


def generate_nearby_keys(seed: int, count: int) -> list[int]:
    """Generate keys by flipping a few bits of earlier keys, so many pairs lie near the Hamming distance threshold."""
    rng, keys = random.Random(seed), [0, 2**64 - 1]
    while len(keys) < count:
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return sorted(set(keys))


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 10_000), st.integers(2, 200), st.integers(0, 6), st.integers(1, 200)
)
def test_trie_components_match_all_pairs_comparison(
    seed, count, max_distance, cell_size
):
    keys = np.array(generate_nearby_keys(seed, count), np.uint64)
    cells = np.arange(len(keys)) // cell_size
    expected = reference_component_labels(
        hamming_adjacency_matrix(keys, max_distance) & (cells[:, None] == cells)
    )
    assert (
        label_components(keys, cells[1:] == cells[:-1], max_distance).tolist()
        == expected
    )


def test_dense_cluster_avoids_all_pairs_comparison():
    keys = np.arange(1 << 17, dtype=np.uint64) << 20
    assert not label_components(keys, np.ones(len(keys) - 1, bool), 4).any()


@pytest.mark.parametrize("root_blocks, subtrie_keys", [(2, 1_000), (1, 8)])
def test_preserves_connectivity_across_subtries_and_oversized_subtrie_splits(
    spark, root_blocks, subtrie_keys
):
    keys = generate_nearby_keys(1, 400)
    nodes_df = make_dataframe(
        spark,
        "id bigint, key bigint",
        enumerate(np.array(keys, np.uint64).view(np.int64).tolist()),
    )
    adjacency = np.zeros((len(keys), len(keys)), bool)
    for a, b in spanning_edges(nodes_df, 4, root_blocks, subtrie_keys).collect():
        adjacency[a, b] = adjacency[b, a] = True
    assert reference_component_labels(adjacency) == reference_component_labels(
        hamming_adjacency_matrix(keys, 4)
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((200, n) for n in range(100, 200)),
        (7, 7),
        (300, 300),
        (200, 100),
    ]
    expected = [(n, 0) for n in range(1, 20)] + [(n, 100) for n in range(101, 201)]
    assert (
        rows(connected_components(make_dataframe(spark, "a bigint, b bigint", edges)))
        == expected
    )


def test_large_star_uses_skew_join_for_high_degree_node(spark):
    materialize_fn = partial(materialize, purpose="star")
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with preferring(spark, spark_conf):
        result_df = _large_star(
            materialize_fn(
                spark.range(1, 1_000_001).selectExpr("id AS node", "0L AS root")
            ),
            materialize_fn,
        )
        assert len(result_df.toArrow()) == 1_000_000 and "skew=true" in physical_plan(
            result_df
        )


def test_handles_edge_case_texts_and_large_duplicate_group(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1].upper() + " more",
        *["TWO words"] * 1_100,
    ]
    fingerprints = [fingerprint(text) for text in texts]
    actual = rows(
        near_duplicate_groups(
            with_conflicting_columns(
                documents(spark, texts), ["fingerprint", "component_id", "node"]
            )
        )
    )
    assert [value % 2**64 for _, value, _ in actual] == fingerprints
    components = [component for _, _, component in actual]
    assert components == reference_component_labels(
        hamming_adjacency_matrix(fingerprints, 4)
    )
    assert components[:3] == [0, 0, 0] and components[12] == 11 and components[-1] == 4


def test_keeps_one_document_per_duplicate_group(spark):
    long_text = prose(5, 3_000)
    records = [
        (7, long_text),
        (7, long_text),
        (9, long_text + " end"),
        (8, prose(6)),
        (None, prose(7)),
        (None, prose(8)),
        (1, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_dataframe(spark, "doc_id bigint, text string", records),
            ["component_id"],
        )
    )
    assert (
        set(rows(deduplicated_df, "doc_id", "text"))
        == set(records) - {(9, long_text + " end")}
        and deduplicated_df.count() == 5
    )
    assert_columns_preserved(deduplicated_df, ["component_id"])
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_deduplicates_texts_with_same_doc_id_independently(spark):
    long_text = prose(5, 3_000)
    expected = [(1, long_text), (2, prose(6)), (3, prose(7))]
    docs_df = make_dataframe(
        spark,
        "doc_id bigint, text string",
        [*expected, (2, long_text), (3, long_text + " end"), (4, prose(7))],
    )
    assert rows(drop_near_duplicates(docs_df)) == expected


def test_near_duplicate_groups_on_exported_documents(spark, data_dir):
    ids, texts = zip(
        *rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    fingerprints = [fingerprint(text) for text in texts]
    expected = [
        (doc_id, f"{fp:016x}", ids[n])
        for doc_id, fp, n in zip(
            ids,
            fingerprints,
            reference_component_labels(hamming_adjacency_matrix(fingerprints, 4)),
        )
    ]
    assert rows(queries.near_duplicates(spark, data_dir)) == expected
