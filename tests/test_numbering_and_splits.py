import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from tests.support import make_dataframe, physical_plan, rows
from tonemill.errors import DataError
from tonemill.operators import numbering, splits
from tonemill.operators.datasets import filter_valid_examples
from tonemill.queries import datasets as queries
from tonemill.queries.inputs import Export

KEYS = [-(2**63), -7, 0, 2**53, 2**53 + 1, 2**63 - 1, *range(100, 4000, 13)]


def test_number_by_key_numbers_sparse_keys_consecutively(spark):
    df = make_dataframe(spark, "key bigint", zip(KEYS)).repartition(5)
    assert rows(numbering.number_by_key(df, "key", "n"), "n", "key") == list(
        enumerate(sorted(KEYS), 1)
    )
    assert rows(numbering.number_by_key(df.limit(0), "key", "n")) == []


def test_number_by_key_restarts_per_group_and_subpartitions_window(spark):
    groups = {"large": sorted(KEYS), "small": [3, 5000]}
    df = make_dataframe(
        spark,
        "name string, key bigint",
        ((name, key) for name in groups for key in groups[name]),
    )
    numbered_df = numbering.number_by_key(df, "key", "n", within=["name"])
    expected = [(name, *pair) for name in groups for pair in enumerate(groups[name], 1)]
    assert rows(numbered_df, "name", "n", "key") == expected
    assert re.search(
        r"row_number\(\) windowspecdefinition\(name#\d+, _piece",
        physical_plan(numbered_df),
    )


def test_number_by_sort_follows_sort_order(spark):
    words = [f"{n * 7919 % 1000}é" for n in range(300)]
    numbered_df = numbering.number_by_sort(
        make_dataframe(spark, "word string", zip(words)), ["word"], "n"
    )
    assert rows(numbered_df, "n", "word") == list(enumerate(sorted(words), 1))


def test_surrogate_keys_start_at_one_in_empty_table(spark):
    incoming = make_dataframe(spark, "seq bigint", [(9,), (4,), (9,)])
    existing = make_dataframe(spark, "id bigint", [])
    assert rows(numbering.assign_surrogate_keys(incoming, "seq", existing, "id")) == [
        (4, 1),
        (9, 2),
    ]


@pytest.fixture
def labelled(spark):
    label = when(col("id") % 7 > 1, "common").otherwise("other")
    return spark.range(3003).select(
        "id", when(col("id") < 2, "rare").otherwise(label).alias("label")
    )


def test_stratified_quotas_use_largest_remainder_method():
    assert splits.stratified_quotas({"a": 7, "b": 5, "c": 3}, 0.2) == {
        "a": 6,
        "b": 4,
        "c": 2,
    }
    assert [splits.train_size(n, 0.2) for n in (0, 1, 5, 6, 15)] == [0, 0, 4, 4, 12]


@pytest.mark.parametrize("sizes", [{}, {"a": 1, "b": 50}, {"a": 3, "b": 3, "c": 3}])
def test_stratified_quotas_reject_insufficient_data(sizes):
    with pytest.raises(DataError):
        splits.stratified_quotas(sizes, 0.2)


@pytest.mark.parametrize("bits", [(8, 16), (1, 3)], ids=["two passes", "many passes"])
def test_stratified_split_matches_full_sort(labelled, monkeypatch, bits):
    monkeypatch.setattr(splits, "FIRST_PASS_BITS", bits[0])
    monkeypatch.setattr(splits, "LATER_PASS_BITS", bits[1])
    split_df = splits.split_stratified(labelled, "id", "label")
    actual = rows(split_df.select("label", splits.draw("id", 42), "dataset"))
    label_counts = Counter(label for label, _, _ in actual)
    for stratum, quota in splits.stratified_quotas(label_counts, 0.2).items():
        assignments = [dataset for label, _, dataset in actual if label == stratum]
        assert assignments == ["train"] * quota + ["test"] * (
            label_counts[stratum] - quota
        )
    assert "Exchange" not in physical_plan(split_df)


def test_random_split_depends_on_seed_not_row_order(labelled):
    def get_test_ids(df, seed):
        return [
            key
            for (key,) in rows(
                splits.split_random(df, "id", seed=seed).filter("dataset = 'test'"),
                "id",
            )
        ]

    test_ids = get_test_ids(labelled, 42)
    assert len(test_ids) == 601
    assert 1300 < sum(test_ids) / len(test_ids) < 1700
    assert get_test_ids(labelled.orderBy(desc("id")).repartition(3), 42) == test_ids
    assert len(set(get_test_ids(labelled, 43)) & set(test_ids)) < 200


def test_random_split_handles_tiny_inputs_and_rejects_identical_keys(spark):
    assert rows(splits.split_random(spark.range(0), "id")) == []
    assert rows(splits.split_random(spark.range(1), "id")) == [(0, "test")]
    with pytest.raises(DataError, match="same key"):
        splits.split_random(spark.range(10).select(lit(1).alias("id")), "id")


def test_split_summary_detects_train_test_leakage(spark):
    records = [(1, "a", "train"), (2, "a", "train"), (1, "a", "test")]
    split_df = make_dataframe(spark, "id int, label string, dataset string", records)
    assert rows(splits.split_summary(split_df, "id", "label")) == [
        ("test", "a", 1, 1),
        ("train", "a", 2, 1),
    ]


def test_each_epoch_is_reshuffled_into_consecutive_batches(spark, data_dir):
    actual = rows(
        queries.shuffled_batches(spark, data_dir),
        "epoch",
        "order_no",
        "batch_no",
        "example_id",
    )
    valid_ids = [
        key
        for (key,) in rows(
            filter_valid_examples(Export(spark, data_dir).labeled(), "train"),
            "example_id",
        )
    ]
    assert [row[:3] for row in actual] == [
        (epoch, n, n // 16) for epoch in (1, 2, 3) for n in range(len(valid_ids))
    ]
    permutations = np.array([row[3] for row in actual]).reshape(3, -1)
    assert all(sorted(permutation) == valid_ids for permutation in permutations)
    assert np.abs(np.corrcoef([valid_ids, *permutations]) - np.eye(4)).max() < 0.1
