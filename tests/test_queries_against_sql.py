"""Compare every SQL-expressible query with its reference SQL in DuckDB, on both regular and edge-case tables."""

import importlib
import math
import pkgutil
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_matches_sql,
    physical_plan,
    rows,
    run_sql,
    written_plans,
)
from tonemill import queries
from tonemill.queries import datasets, ingest, service, streams

MODULES = [
    importlib.import_module(f"{queries.__name__}.{m.name}")
    for m in pkgutil.iter_modules(queries.__path__)
]

UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|BatchEvalPython"

QUERY_SQL_CASES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in MODULES
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
]


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Run the selected comparisons and return their futures, keyed by test name.

    They run concurrently because small queries spend most of their time in single-threaded query planning.
    """

    def compare(query, statement, export):
        input_dir = {"ordinary": data_dir, "odd": odd_dir}[export]
        result_df = query(spark.newSession(), input_dir)
        assert_matches_sql(result_df, input_dir, statement)
        assert not re.search(UNSCALABLE_OPERATORS, physical_plan(result_df))

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with written_plans() as plans, ThreadPoolExecutor(6) as pool:
        futures = {
            item.name: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
    assert [plan for plan in plans if re.search(UNSCALABLE_OPERATORS, plan)] == []
    return futures


@pytest.mark.parametrize("export", ["ordinary", "odd"])
@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(request, comparisons, query, statement, export):
    comparisons[request.node.name].result()


def test_hourly_ingest_loads_expected_posts_with_new_keys(spark, tables):
    inserted_df = ingest.hourly_ingest(spark, tables)
    assert_matches_sql(inserted_df.drop("tweet_id"), tables, ingest.INGESTED_POSTS_SQL)
    keys = rows(inserted_df, "tweet_id")
    assert len(set(keys)) == len(keys)
    assert keys[0] > run_sql(tables, "SELECT max(tweet_id) FROM staging_posts")[1][0]


def test_stream_ingest_loads_expected_posts_with_unique_keys(spark, tables):
    staging_df = streams.stream_ingest(spark, tables)
    assert_matches_sql(staging_df.drop("tweet_id"), tables, streams.STREAMED_POSTS_SQL)
    assert len(set(rows(staging_df, "tweet_id"))) == staging_df.count()


def test_training_set_contains_labeled_pending_posts(spark, tables):
    examples_df = datasets.training_set_build(spark, tables)
    assert_matches_sql(
        examples_df.drop("dataset"), tables, datasets.LABELED_PENDING_SQL
    )
    split_sizes = Counter(name for (name,) in rows(examples_df, "dataset"))
    assert split_sizes["test"] == math.ceil(split_sizes.total() / 5)


def test_distinct_text_estimates_are_close_to_exact_counts(spark, tables):
    exact = sorted(run_sql(tables, ingest.EXACT_DISTINCT_TEXTS_SQL)[1])
    for estimate, expected in zip(
        rows(ingest.approx_distinct_texts(spark, tables)), exact, strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_latency_quantiles_are_within_rank_error_tolerance(spark, tables):
    exact = sorted(run_sql(tables, service.SORTED_DURATIONS_SQL)[1])
    for estimate, (*group, durations) in zip(
        rows(service.latency_quantiles(spark, tables)), exact, strict=True
    ):
        assert estimate[:4] == (*group, len(durations), durations[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[4:]):
            ranks = [
                rank for rank, duration in enumerate(durations, 1) if duration == value
            ]
            assert (
                min(abs(rank - quantile * len(durations)) for rank in ranks)
                <= 1 + len(durations) / 1000
            )
