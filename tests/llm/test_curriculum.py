from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    assert_native_plan,
    assert_columns_preserved,
    with_conflicting_columns,
    words,
)
from tests.support import make_dataframe, physical_plan, rows
from tonemill.errors import DataError
from tonemill.llm import queries
from tonemill.llm.curriculum import (
    plan_curriculum,
    round_robin_schedule,
    training_order,
)

DOCS_SCHEMA = "doc_id bigint, source string, tokens bigint"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values())) * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return {**shares, **capped}
        capped |= newly_capped


def test_positions_follow_inverse_cdf_of_weights(spark):
    curves = {"rising": [0.0, 4.0], "falling": [2.0, 2.0, 0.0, 0.0], "steady": [1.0]}
    docs = make_dataframe(
        spark, DOCS_SCHEMA, [(n, list(curves)[n % 3], 10) for n in range(600)]
    )
    ordered_df = training_order(
        plan_curriculum(
            docs,
            make_dataframe(spark, SCHEDULE_SCHEMA, curves.items()),
            size=col("tokens"),
        )
    )
    assert_native_plan(ordered_df)
    assert "rangepartitioning" in physical_plan(ordered_df)
    samples = ordered_df.collect()
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert Counter(row.source for row in samples) == {
        "rising": 300,
        "falling": 150,
        "steady": 150,
    }
    times = np.linspace(0, 1, 100_001)
    for source, curve in curves.items():
        cum_weights = np.cumsum(np.interp(times, np.linspace(0, 1, len(curve)), curve))
        source_rows = [row for row in samples if row.source == source]
        expected = times[
            np.searchsorted(
                cum_weights / cum_weights[-1],
                (np.arange(len(source_rows)) + 0.5) / len(source_rows),
            )
        ]
        assert [row.position for row in source_rows] == pytest.approx(
            expected, abs=1e-4
        )
        assert [row.epoch for row in source_rows] == [
            n // 200 for n in range(len(source_rows))
        ]


def test_excess_budget_is_redistributed_until_targets_are_within_caps(spark):
    docs = make_dataframe(
        spark,
        DOCS_SCHEMA,
        [(0, "tiny", 1), (1, "small", 9), *((n, None, 1) for n in range(2, 92))],
    )
    schedule = make_dataframe(
        spark,
        SCHEDULE_SCHEMA,
        [("tiny", [5.0]), ("small", [2.0]), (None, [1.0]), ("absent", [9.0])],
    )
    plan = plan_curriculum(docs, schedule, size=col("tokens"))
    actual = rows(plan, "doc_id", "source", "target", "positions")
    assert {source: target for _, source, target, _ in actual} == {
        "tiny": 3.0,
        "small": 27.0,
        None: 70.0,
    }
    assert (
        sum(len(positions) for _, source, _, positions in actual if source is None)
        == 70
    )
    repartitioned_plan = plan_curriculum(
        docs.repartition(5), schedule, size=col("tokens")
    )
    assert rows(repartitioned_plan, "doc_id", "source", "target", "positions") == actual


def test_edge_case_rows_with_budget_exceeding_all_caps(spark):
    records = [(n, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    records += [(3, "a", "one"), (None, "a", "x y"), (99, "b", "z")]
    conflicting_cols = ["key", "draw", "bucket", "weights"]
    docs = with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, source string, text string", records),
        [*conflicting_cols, "size", "epoch"],
    )
    ordered_df = training_order(
        plan_curriculum(
            docs, make_dataframe(spark, SCHEDULE_SCHEMA, [("a", [1.0])]), budget=1e9
        )
    )
    expected = [
        (doc_id, len(words(text)))
        for doc_id, source, text in records
        if source == "a" and words(text)
    ]
    assert Counter(rows(ordered_df, "doc_id", "size")) == Counter(expected * 3)
    assert_columns_preserved(ordered_df, conflicting_cols)


def test_handles_empty_input_and_rejects_invalid_schedules(spark):
    empty_df = make_dataframe(spark, DOCS_SCHEMA, [])
    assert (
        training_order(
            plan_curriculum(
                empty_df, round_robin_schedule(empty_df, [[1]]), size=col("tokens")
            )
        ).count()
        == 0
    )
    for invalid_schedule in (
        [("a", [1.0, -1.0])],
        [("a", [])],
        [("a", [1.0]), ("a", [2.0])],
    ):
        with pytest.raises(DataError):
            plan_curriculum(
                make_dataframe(spark, DOCS_SCHEMA, [(0, "a", 1)]),
                make_dataframe(spark, SCHEDULE_SCHEMA, invalid_schedule),
                size=col("tokens"),
            )


def test_round_robin_assigns_curves_in_code_point_order_with_nulls_last(spark):
    docs = make_dataframe(
        spark, "source string", [("😀",), (None,), ("b",), ("B",), ("￮",), ("b",)]
    )
    curves_by_source = dict(round_robin_schedule(docs, [[5], [2], [1]]).collect())
    assert curves_by_source == {
        "B": [5.0],
        "b": [2.0],
        "￮": [1.0],
        "😀": [5.0],
        None: [2.0],
    }


def test_source_mix_matches_reference_on_exported_documents(spark, data_dir):
    mix = queries.source_mix(spark, data_dir)
    assert_columns_match_sql(mix, data_dir, queries.SOURCE_SIZES_SQL)
    actual = mix.collect()
    sizes = {row.source: row.source_size for row in actual}
    targets = reference_budget_allocation(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))},
        sum(sizes.values()),
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert source_rows[0].target == pytest.approx(target, rel=1e-12)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(
        row.taken <= 3 * row.size and (row.taken > 0) == (row.first_step is not None)
        for row in actual
    )
