"""Tests that scoring looks up staging posts and their product rows without shuffling either full table."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.support import (
    NOW,
    assert_matches_sql,
    day,
    make_dataframe,
    make_registry,
    make_warehouse,
    post,
    product_row,
    rows,
    written_plans,
)
from tonemill.operators import keys, moves
from tonemill.plans import scoring
from tonemill.queries import scoring as queries
from tonemill.runtime import materialize
from tonemill.session import preferring

UPDATED_KEYS = range(0, 6_000, 2)
LOST_ROW = 1_000
STALE_FLAG = 1_001
ORPHAN = 1_003
OTHER_DAY = 2_000
NEW_KEYS = [3, 7_000, 7_001]


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins shuffle as they would on large tables."""
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def warehouse(spark, folder):
    staging_rows = [
        *(post(key, moved=True) for key in UPDATED_KEYS),
        *(post(key, "bad") for key in [*NEW_KEYS, STALE_FLAG]),
    ]
    scored_keys = [
        *(key for key in UPDATED_KEYS if key != LOST_ROW),
        STALE_FLAG,
        ORPHAN,
    ]
    product_rows = [
        product_row(key, created_at=day(29 if key == OTHER_DAY else 30))
        for key in scored_keys
    ]
    return make_warehouse(spark, folder, staging_rows, product_rows)


def get_pre_shuffle_operators(plans: list[str], table: str) -> list[str]:
    """For each scan of the table, return the plan lines from the nearest Exchange down to that scan."""
    plan_prefixes = (
        plan[: scan.end()]
        for plan in plans
        for scan in re.finditer(rf"FileScan .*/{table}/data/", plan)
    )
    operator_chains = []
    for plan_prefix in plan_prefixes:
        operators, indent = [], len(plan_prefix)
        for line in reversed(plan_prefix.splitlines()):
            if (line_indent := len(line) - len(line.lstrip(" :+-"))) < indent:
                operators = [*operators, line]
                indent = line_indent
                if "Exchange" in line:
                    break
        operator_chains.append("\n".join(operators))
    return operator_chains


def test_daily_scoring_shuffles_only_checksums_and_filtered_product_rows(
    spark, folder, warehouse
):
    initial_rows = rows(warehouse.product.read())
    registry = make_registry(spark, folder)
    expected = rows(
        moves.unscored(warehouse.staging.read(), warehouse.product.read()), "tweet_id"
    )
    with written_plans() as plans:
        scoring.daily_scoring(warehouse, registry, "m", NOW)
    inserted_rows = set(rows(warehouse.product.read())) - set(initial_rows)
    assert (
        sorted(row[:1] for row in inserted_rows)
        == expected
        == [(key,) for key in sorted([*NEW_KEYS, LOST_ROW])]
    )

    # Skip the last write, which updates the staging flags using only the new product rows.
    checksum_plan, lookup_plan = get_pre_shuffle_operators(plans[:-1], "product")
    assert "partial_bit_xor" in checksum_plan and "might_contain" in lookup_plan


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_checksum_based_daily_scoring_matches_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(
        queries.daily_scoring(spark, folder), folder, queries.DAILY_SCORING_SQL
    )


def test_candidate_search_is_limited_to_mismatched_buckets(warehouse):
    materialize_fn = partial(materialize, purpose="test")
    candidate_ids = {
        key
        for (key,) in rows(
            moves.find_candidate_ids(
                warehouse.staging.read(), warehouse.product.read(), materialize_fn
            )
        )
    }
    assert {*NEW_KEYS, STALE_FLAG, LOST_ROW} <= candidate_ids and len(
        candidate_ids
    ) < 20


def test_orphan_row_does_not_mask_missing_row_in_same_bucket(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(moves, "CELLS_PER_DAY", 1)
    staging_rows = [post(1, moved=True), post(2, moved=True)]
    product_rows = [product_row(1), product_row(3)]
    warehouse = make_warehouse(spark, folder, staging_rows, product_rows)
    assert (
        moves.find_mismatched_buckets(
            warehouse.staging.read(), warehouse.product.read()
        ).count()
        == 1
    )


def test_upsert_filters_product_before_shuffle(spark, folder, warehouse):
    model = make_registry(spark, folder).champion("m")
    with written_plans() as plans:
        scoring.rescore(warehouse, model, NOW)
    (lookup_plan,) = get_pre_shuffle_operators(plans[:1], "product")
    assert "might_contain" in lookup_plan
    assert rows(
        warehouse.product.read().filter(col("predicted_sentiment") == 1),
        "staging_tweet_id",
    ) == [(ORPHAN,)]


@pytest.mark.parametrize(("most_bits", "filtered"), [(1 << 20, True), (4, False)])
def test_key_lookup_is_exact_with_and_without_bloom_filter(
    spark, monkeypatch, most_bits, filtered
):
    monkeypatch.setattr(keys, "MAX_FILTER_BITS", most_bits)
    table_df = materialize(spark.range(1_000), "table")
    keys_df = materialize(
        make_dataframe(spark, "id bigint", [(5,), (5,), (None,), (999,), (2_000,)]),
        "keys",
    )
    with written_plans() as plans, keys.key_lookup(keys_df) as filter_by_keys:
        assert rows(materialize(filter_by_keys(table_df), "found")) == [(5,), (999,)]
    assert (
        "might_contain" in plans[0]
    ) == filtered and "GreaterThanOrEqual(id,5)" in plans[0]
