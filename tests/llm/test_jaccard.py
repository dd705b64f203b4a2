import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    documents,
    prose,
    reference_component_labels,
    with_conflicting_columns,
    words,
)
from tests.support import make_dataframe, rows
from tonemill.llm import jaccard, queries
from tonemill.llm.batches import sizes_to_offsets
from tonemill.llm.jaccard import JaccardSettings, similar_pairs, similarity_groups
from tonemill.llm.set_trie import (
    CellSets,
    SetTrie,
    label_connected_components,
    find_similar_pairs,
)


def shingles(text: str | None, length: int = 5) -> frozenset:
    tokens = words(text, lower=True)
    return frozenset(
        tuple(tokens[i : i + length])
        for i in range(max(len(tokens) - length + 1, bool(tokens)))
    )


def brute_force_similar_pairs(
    sets, percent: int = 80, cells=None
) -> list[tuple[int, int, int]]:
    pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if cells is None or cells[a] == cells[b]
    )
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n and 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)
    ]


def components(node_count: int, edges) -> list[int]:
    adjacency = np.zeros((node_count, node_count), bool)
    for a, b, *_ in edges:
        adjacency[a, b] = adjacency[b, a] = True
    return reference_component_labels(adjacency)


def make_cell_sets(sets, cells=None) -> CellSets:
    sizes = np.array([len(elements) for elements in sets])
    elements = np.array(
        [element for members in sets for element in sorted(members)], np.int64
    )
    return CellSets(
        np.array(cells or [0] * len(sets)), sizes, elements, sizes_to_offsets(sizes)
    )


def generate_similar_sets(seed: int, count: int, universe_size: int) -> list[set[int]]:
    """Generate sets by slightly mutating earlier ones, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    sets = [set(rng.sample(range(universe_size), universe_size // 2))]
    while len(sets) < count:
        mutated = rng.choice(sets) ^ set(
            rng.sample(range(universe_size), rng.randint(0, universe_size // 8 + 1))
        )
        sets.append(mutated or {0})
    return sets


def generate_near_duplicate_texts(seed: int, count: int) -> list[str]:
    """Generate synthetic near-duplicates by word substitution, deletion and truncation. Many share boilerplate text."""
    rng = random.Random(seed)
    boilerplate = words(prose(99, 40))
    texts = [
        words(prose(seed + n, rng.choice([8, 45, 70, 150]))) + boilerplate * (n % 2)
        for n in range(8)
    ]
    while len(texts) < count:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            i = rng.randint(0, len(variant))
            variant[i : i + 1] = rng.choice([[], [f"new{rng.randrange(4)}"]])
        texts.append(variant[: len(variant) - rng.choice([0, 0, 1, 9])] or ["left"])
    return [" ".join(text) for text in texts]


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10_000),
    st.integers(1, 60),
    st.integers(2, 400),
    st.integers(1, 100),
    st.integers(1, 4),
)
def test_trie_matches_brute_force(seed, count, universe_size, percent, cell_count):
    sets = generate_similar_sets(seed, count, universe_size)
    cells = random.Random(seed).choices(range(cell_count), k=count)
    expected = brute_force_similar_pairs(sets, percent, cells)
    a, b, overlap = find_similar_pairs(make_cell_sets(sets, cells), percent)
    assert sorted(zip(np.minimum(a, b), np.maximum(a, b), overlap)) == expected
    assert label_connected_components(
        make_cell_sets(sets, cells), np.arange(count), percent
    ).tolist() == components(count, expected)


@pytest.mark.parametrize(
    ("own", "group_count"), [(2, 1), (40, 3_000)], ids=["all linked", "none linked"]
)
def test_whole_subtrees_are_pruned(own, group_count):
    sets = [{*range(100), *range(-own * (n + 1), -own * n)} for n in range(3_000)]
    with patch.object(
        SetTrie, "_may_link", autospec=True, side_effect=SetTrie._may_link
    ) as may_link_spy:
        assert (
            len(
                set(
                    label_connected_components(
                        make_cell_sets(sets), np.arange(3_000), 80
                    )
                )
            )
            == group_count
        )
    assert (
        sum(len(call.args[1]) for call in may_link_spy.call_args_list) < 3_000**2 / 20
    )


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 300), st.integers(0, 80), st.integers(0, 80), st.integers(1, 100))
def test_prefix_filter_keeps_similar_sets_when_shared_shingles_sort_last(
    shared, left_only, right_only, percent
):
    if 100 * shared >= percent * (shared + left_only + right_only):
        prefix = set(
            jaccard._extended_prefix(np.r_[-1000 : -1000 + left_only, :shared], percent)
        )
        unmatched = prefix - set(
            jaccard._extended_prefix(np.r_[-right_only:shared], percent)
        )
        assert 100 * (shared + left_only - len(unmatched)) >= percent * (
            shared + left_only
        )


def test_splitting_skewed_leaders_preserves_connected_components(spark):
    texts = generate_near_duplicate_texts(1, 300)
    sets = [shingles(text) for text in texts]
    expected = list(
        zip(
            range(300), map(len, sets), components(300, brute_force_similar_pairs(sets))
        )
    )
    assert (
        rows(similarity_groups(documents(spark, texts), JaccardSettings(part_sets=3)))
        == expected
    )


def test_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = [*generate_near_duplicate_texts(2, 150), None, ""]
    sets = [shingles(text, 3) for text in texts]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    expected_pairs = [
        (a, b, n, n / len(sets[a] | sets[b]))
        for a, b, n in brute_force_similar_pairs(sets, 60)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    result = similar_pairs(
        documents(spark, texts),
        JaccardSettings(shingle_words=3, percent=60, part_sets=5),
    )
    assert rows(result.pairs) == expected_pairs
    assert rows(result.members) == list(zip(range(152), map(len, sets), canonical_ids))


def test_handles_edge_case_rows_threshold_ties_and_large_duplicate_group(spark):
    tokens = [f"w{n}" for n in range(104)]
    at_threshold = " ".join(tokens[:84])
    below_threshold = " ".join(tokens[21:])
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1].upper() + " more",
        " ".join(tokens),
        at_threshold,
        below_threshold,
        "AGAIN " * 7,
    ]
    sets = [shingles(text) for text in texts]
    expected = list(
        zip(
            range(len(texts)),
            map(len, sets),
            components(len(texts), brute_force_similar_pairs(sets)),
        )
    )
    assert [component for *_, component in expected[:3] + expected[12:]] == [
        0,
        1,
        2,
        11,
        13,
        13,
        15,
        9,
    ]

    duplicates = [(n, "TWO words") for n in range(1_000, 2_100)]
    id_edge_cases = [
        (14, at_threshold),
        (None, at_threshold),
        (None, "alone"),
        (None, None),
        (50, "other"),
        (50, below_threshold + " end"),
    ]
    docs = make_dataframe(
        spark,
        "doc_id bigint, text string",
        [*enumerate(texts), *duplicates, *id_edge_cases],
    )
    expected += [(n, 1, 4) for n, _ in duplicates]
    expected += [
        (14, 80, 13),
        (None, 80, 13),
        (None, 1, None),
        (None, 0, None),
        (50, 1, 15),
        (50, 80, 15),
    ]
    result = similarity_groups(
        with_conflicting_columns(
            docs, ["size", "digest", "shingles", "label", "component_id"]
        )
    )
    assert sorted(rows(result), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    result = similarity_groups(documents(spark, []))
    assert (
        result.columns == ["doc_id", "n_shingles", "component_id"]
        and result.count() == 0
    )


def test_jaccard_groups_match_sql_on_exported_documents(spark, data_dir):
    assert_columns_match_sql(
        queries.jaccard_groups(spark, data_dir), data_dir, queries.JACCARD_GROUPS_SQL
    )
