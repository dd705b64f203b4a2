"""Verify streaming results with late data, incremental delivery and crash recovery."""

import json
import os
import random
import re
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    NOW,
    WEIGHTS,
    Stopped,
    assert_matches_sql,
    day,
    make_dataframe,
    hit,
    make_registry,
    make_warehouse,
    post,
    rows,
    write_parquet,
    written_plans,
)
from tonemill.operators.constraints import validate_table
from tonemill.operators.dedupe import fold_slots, assign_time_buckets
from tonemill.plans.ingest import LoadRules, clean_and_validate, rejected
from tonemill.queries import streams as stated
from tonemill.queries.inputs import SERVED_MODEL, TABLES, Export
from tonemill.session import preferring
from tonemill.sources.schemas import RAW_POSTS, REGISTRY_EVENTS, SERVICE_EVENTS, STAGING
from tonemill.sources.versioned import VersionedFolder
from tonemill.streaming import counters, ingest, posts
from tonemill.streaming.live_table import LiveTable
from tonemill.streaming.runner import StreamOptions, read_file_stream


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.fixture
def options(folder):
    return StreamOptions(f"{folder}/checkpoint")


@pytest.fixture
def run_roughly(spark, folder, monkeypatch):
    """Return a runner that streams the edge-case tables in two parts, with rows in random order.

    The first run crashes after committing to the sink, so its micro-batch is replayed on restart.
    """

    def run_with_crash(start_query, sink, *sources):
        tables = {
            name: random.Random(1).sample(records, len(records))
            for name, records in generate_edge_case_tables().items()
        }

        def write_and_run(part):
            for name in sources:
                write_parquet(
                    f"{folder}/{name}/{part}.parquet",
                    TABLES[name],
                    tables[name][part::2],
                )
            start_query(
                *(
                    read_file_stream(spark, f"{folder}/{name}", TABLES[name])
                    for name in sources
                )
            ).awaitTermination()

        def commit_and_crash(*args, **kwargs):
            VersionedFolder.commit(sink.folder, *args, **kwargs)
            raise Stopped

        with monkeypatch.context() as patches, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patches.setattr(sink.folder, "commit", commit_and_crash)
            write_and_run(0)
        write_and_run(1)

    return run_with_crash


def test_ingest(spark, folder, odd_dir, options, run_roughly):
    warehouse = make_warehouse(spark, folder)
    rules = Export(spark, odd_dir).load_rules()
    start_query = partial(
        ingest.stream_ingest, warehouse, rules=rules, clock=lambda: NOW, options=options
    )
    run_roughly(start_query, warehouse.staging, "raw_posts")
    staging_df = warehouse.staging.read(lineage=True)
    loaded_df = staging_df.select("seq", "topic", "content", "created_at", "crawl_at")
    assert_matches_sql(loaded_df, odd_dir, stated.STREAMED_POSTS_SQL)
    validate_table(staging_df, STAGING)
    expected_rejects = rejected(
        clean_and_validate(Export(spark, odd_dir).read("raw_posts").distinct(), rules)
    )
    assert rows(warehouse.rejects.read(), "seq", "reason") == rows(
        expected_rejects, "seq", "reason"
    )


def make_raw_record(text):
    return dict(zip(RAW_POSTS.columns[2:], hit(0, text)[2:]))


def test_ingest_keeps_all_records_without_seq_and_scores_inline(spark, folder, options):
    warehouse = make_warehouse(spark, folder)
    registry = make_registry(spark, folder)
    Path(folder, "hits").mkdir()
    records = [
        make_raw_record("good"),
        make_raw_record("good"),
        {"seq": 1, **make_raw_record("bad")},
        {"seq": 1, **make_raw_record("bad")},
    ]
    Path(folder, "hits/0.json").write_text("\n".join(map(json.dumps, records)))
    stream_df = read_file_stream(spark, f"{folder}/hits", RAW_POSTS, "json")
    scoring_step = ingest.make_scoring_step(warehouse, registry, "m", lambda: NOW)
    ingest.stream_ingest(
        warehouse, stream_df, LoadRules(), lambda: NOW, options, scoring_step
    ).awaitTermination()
    assert rows(warehouse.product.read(), "predicted_sentiment") == [(0,), (2,), (2,)]


def test_landing_files_are_processed_exactly_once_despite_commit_failures(
    spark, folder, options, caplog
):
    warehouse = make_warehouse(spark, folder)
    registry = make_registry(spark, folder)
    landing = Path(folder, "landing")

    def run_stream():
        query = ingest.stream_landing(
            warehouse, registry, str(landing), LoadRules(), "m", lambda: NOW, options
        )
        query.awaitTermination()

    landing.mkdir()
    (landing / "raw_2.json").write_text(
        json.dumps(
            [make_raw_record("good"), make_raw_record("good"), {"text": "no topic"}],
            indent=2,
        )
    )
    (landing / "raw_broken.json").write_text(
        json.dumps([make_raw_record("lost"), make_raw_record("lost")])[:-9]
    )
    for table in (warehouse.staging, warehouse.product, warehouse.staging):
        expect_failure = pytest.raises((StreamingQueryException, Stopped))
        with patch.object(table.folder, "commit", side_effect=Stopped), expect_failure:
            run_stream()
    (landing / "raw_1.json").write_text(json.dumps([make_raw_record("bad")]))
    os.utime(landing / "raw_1.json", (1e9, 1e9))
    run_stream()
    staged_posts = rows(warehouse.staging.read(), "content", "moved_to_product")
    assert staged_posts == [("bad", True), ("good", True), ("good", True)]
    assert rows(warehouse.product.read(), "predicted_sentiment") == [(0,), (2,), (2,)]
    assert (
        rows(warehouse.rejects.read(), "text") == [("no topic",)]
        and "raw_broken.json" in caplog.text
    )


def test_partially_written_files_load_exactly_once_when_complete(
    spark, folder, options, caplog
):
    warehouse = make_warehouse(spark, folder)
    registry = make_registry(spark, folder)
    landing = Path(folder, "landing")

    def write_and_run(**files):
        for name, content in files.items():
            (landing / f"{name} é+%.json").write_text(content)
        # Compact the file source metadata log every two micro-batches.
        with preferring(
            spark, {"spark.sql.streaming.fileSource.log.compactInterval": 2}
        ):
            query = ingest.stream_landing(
                warehouse,
                registry,
                str(landing),
                LoadRules(),
                "m",
                lambda: NOW,
                options,
            )
            query.awaitTermination()
        return [
            content
            for (content,) in rows(
                warehouse.staging.read().filter("moved_to_product"), "content"
            )
        ]

    def to_json(*texts):
        return json.dumps([make_raw_record(text) for text in texts])

    landing.mkdir()
    assert (
        write_and_run(
            half=to_json("a", "b")[:-9], empty="", twice=to_json("c") * 2, none="[]"
        )
        == []
    )
    assert "empty é+%.json, half é+%.json, twice é+%.json" in caplog.text
    assert write_and_run(half=to_json("a", "b")) == ["a", "b"]
    assert write_and_run(empty=to_json("d"), later=to_json("e")) == ["a", "b", "d", "e"]
    assert warehouse.product.read().count() == 4


@pytest.mark.parametrize(
    ("job", "spec", "sources", "result", "statement"),
    [
        (
            ingest.stream_dedupe,
            ingest.DEDUP_SLOTS,
            ["raw_posts"],
            ingest.kept_posts,
            stated.STREAM_DEDUPE_SQL,
        ),
        (
            counters.stream_hourly_counts,
            counters.HOURLY_COUNTS,
            ["raw_posts"],
            LiveTable.read,
            stated.STREAM_HOURLY_COUNTS_SQL,
        ),
        (
            counters.stream_telemetry,
            counters.TELEMETRY_WINDOWS,
            ["service_events"],
            lambda table: table.read().drop("duration_buckets"),
            stated.STREAM_TELEMETRY_SQL,
        ),
        (
            counters.stream_sentiment,
            counters.SENTIMENT_WINDOWS,
            ["product_posts"],
            LiveTable.read,
            stated.STREAM_SENTIMENT_DASHBOARD_SQL,
        ),
        (
            posts.stream_labeled_examples,
            posts.LABELED_EXAMPLES,
            ["staging_posts", "labeler_answers"],
            posts.labeled_examples,
            stated.STREAM_LABELED_EXAMPLES_SQL,
        ),
    ],
    ids=["dedupe", "hourly counts", "telemetry", "sentiment", "labelled examples"],
)
def test_live_tables(
    spark, folder, odd_dir, options, run_roughly, job, spec, sources, result, statement
):
    live_table = LiveTable(spark, f"{folder}/live", spec, batches_per_day=2)
    run_roughly(
        lambda *streams: job(live_table, *streams, options), live_table.table, *sources
    )
    assert_matches_sql(result(live_table), odd_dir, statement)
    assert max(map(len, live_table.table.snapshot().partitions().values())) <= 2


def test_scoring(spark, odd_dir, options, run_roughly):
    export = Export(spark, odd_dir)
    product = export.warehouse("product").product
    score = partial(posts.stream_scoring, product, export.registry())
    run_roughly(
        lambda stream_df: score(stream_df, SERVED_MODEL, lambda: NOW, options),
        product,
        "staging_posts",
    )
    assert_matches_sql(product.read(), odd_dir, stated.STREAM_SCORING_SQL)


def test_running_stream_picks_up_new_champion(spark, folder, options):
    registry = make_registry(
        spark, folder, weights={("m", "1"): WEIGHTS, ("m", "2"): {"good": (0, 1, 0)}}
    )
    product = make_warehouse(spark, folder).product

    def write_post(key):
        Path(write_parquet(f"{folder}/posts/.draft", STAGING, [post(key)])).rename(
            f"{folder}/posts/{key}.parquet"
        )

    write_post(1)
    stream_df = read_file_stream(spark, f"{folder}/posts", STAGING)
    trigger_options = replace(options, every="100 milliseconds")
    query = posts.stream_scoring(
        product, registry, stream_df, "m", lambda: NOW, trigger_options
    )
    try:
        query.processAllAvailable()
        registry.events.upsert(
            make_dataframe(
                spark,
                REGISTRY_EVENTS,
                [(9, NOW, "m", "set_alias", "2", None, "champion")],
            )
        )
        write_post(2)
        while product.snapshot().version < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(product.read(), "staging_tweet_id", "predicted_sentiment") == [
        (1, 2),
        (2, 1),
    ]


def test_deduplication_handles_late_data_without_state_store(spark, folder, options):
    dedup_table = LiveTable(spark, f"{folder}/live", ingest.DEDUP_SLOTS)

    def write_and_run(*records):
        write_parquet(f"{folder}/hits/{records[0][0]}.parquet", RAW_POSTS, records)
        query = ingest.stream_dedupe(
            dedup_table, read_file_stream(spark, f"{folder}/hits", RAW_POSTS), options
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
        return [seq for (seq,) in rows(ingest.kept_posts(dedup_table), "seq")]

    far_future = day(20) + timedelta(days=400)
    assert write_and_run(
        hit(1, "x", day(20, 10)), hit(2, "x", day(20, 14)), hit(3, "x", far_future)
    ) == [1, 2, 3]
    assert write_and_run(hit(4, "x ", day(20, 12))) == [1, 3]
    assert write_and_run(hit(5, "x", day(20, 9))) == [3, 5]


def test_micro_batch_prunes_partitions_and_writes_only_changes(spark, folder):
    dedup_table = LiveTable(spark, folder, ingest.DEDUP_SLOTS)

    def merge_batch(*records):
        dedup_table.settle(
            assign_time_buckets(make_dataframe(spark, RAW_POSTS, records)), fold_slots
        )
        return dedup_table.table.snapshot()

    before = merge_batch(*(hit(n, "x", day(n, 10)) for n in range(1, 21)))
    with written_plans() as plans:
        assert merge_batch(hit(7, "x", day(7, 10)), hit(99, "x", day(7, 10))) == before
        after = merge_batch(hit(0, "x", day(7, 10)))
    assert set(re.findall(r"part=([\d-]+)", "".join(plans))) == {"2024-01-07"}
    assert {
        segment.partition for segment in set(after.segments) ^ set(before.segments)
    } == {"2024-01-07"}


def test_watermark_evicts_closed_window_state_and_preserves_counts(
    spark, folder, options
):
    table = LiveTable(spark, f"{folder}/live", counters.TELEMETRY_WINDOWS)
    watermark_options = replace(options, max_delay="1 day")
    for name, calls in (
        ("a", [(1, day(20))]),
        ("b", [(1, day(20)), (2, day(20)), (3, day(25))]),
    ):
        events = [
            (key, event_time, "replica", "predict", "7", "success", 0.5, 2, None)
            for key, event_time in calls
        ]
        write_parquet(f"{folder}/events/{name}.parquet", SERVICE_EVENTS, events)
        query = counters.stream_telemetry(
            table,
            read_file_stream(spark, f"{folder}/events", SERVICE_EVENTS),
            watermark_options,
        )
        query.awaitTermination()
    assert rows(table.read(), "window_start", "requests") == [
        (day(20), 2),
        (day(25), 1),
    ]
    assert rows(table.read(), "duration_buckets") == [
        ([0] * 7 + [requests] * 7,) for requests in (1, 2)
    ]
    assert sorted(
        state.numRowsRemoved for state in query.lastProgress.stateOperators
    ) == [1, 2]


def test_hourly_counts_with_watermark_ignore_duplicates(spark, folder, options):
    table = LiveTable(spark, f"{folder}/live", counters.HOURLY_COUNTS)
    watermark_options = replace(options, max_delay="1 day")
    for name, records in (
        ("a", [hit(1, "x"), hit(2, "x", day(21, 1))]),
        ("b", [hit(1, "x"), hit(3, "x")]),
    ):
        write_parquet(f"{folder}/hits/{name}.parquet", RAW_POSTS, records)
    stream_df = read_file_stream(spark, f"{folder}/hits", RAW_POSTS, files_per_batch=1)
    counters.stream_hourly_counts(
        table, stream_df, watermark_options
    ).awaitTermination()
    assert rows(table.read()) == [("Derby", day(20, 17), 3)]
