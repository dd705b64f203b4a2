import json
import re
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    NOW,
    count_jobs,
    day,
    make_dataframe,
    hit,
    make_registry,
    make_warehouse,
    rows,
    stopped_at_commit,
    write_parquet,
    written_plans,
)
from tonemill.errors import DataError
from tonemill.operators.constraints import RAW_TO_STAGING, validate_table, map_columns
from tonemill.operators.dashboard import COUNT_COLUMNS
from tonemill.operators.moves import reconcile
from tonemill.plans import crawl, ingest
from tonemill.plans.backfill import backfill
from tonemill.queries.inputs import Export
from tonemill.sources.lake import RawLake
from tonemill.sources.raw_files import (
    hour_of_name,
    hourly_file_name,
    hourly_file_names,
    read_column_map,
)
from tonemill.sources.schemas import FEED_POSTS, RAW_POSTS, STAGING, TOPIC_TAGS
from tonemill.sources.storage import Storage

RULES = ingest.LoadRules(["Derby"])
HITS = [
    hit(2, " Good DERBY! "),
    hit(5, "Good DERBY!", topic="Other"),
    hit(6, "Good DERBY!", day(20, 19)),
    hit(7, "bad", created="2024-02-30 00:00:00", topic=None),
    hit(8, "bad"),
    hit(9, "😀", topic=None),
    hit(10, None),
]


@pytest.fixture
def warehouse(spark, folder):
    return make_warehouse(spark, folder)


@pytest.fixture
def lake(spark, folder):
    return RawLake(spark, f"{folder}/raw")


def staged(warehouse):
    return rows(warehouse.staging.read(lineage=True), "seq", "content")


def test_hourly_ingest_is_idempotent_across_restarts_and_reruns(spark, warehouse, lake):
    run = partial(
        ingest.hourly_ingest,
        warehouse,
        lake,
        make_dataframe(spark, RAW_POSTS, HITS),
        RULES,
        NOW,
    )
    with stopped_at_commit(lake.folder):
        run()
    with stopped_at_commit(warehouse.staging.folder):
        run()
    assert staged(warehouse) == []
    assert rows(run(), "seq", "updated_at", "moved_to_product", "moved_at") == [
        (n, NOW, False, None) for n in (2, 6)
    ]
    assert rows(run()) == []
    assert staged(warehouse) == [(2, "good"), (6, "good")]
    assert rows(warehouse.rejects.read(), "seq", "text", "reason") == [
        (7, "bad", "bad_date_created,topic_null")
    ]


def test_late_arriving_hits_are_deduplicated_by_text(spark, warehouse, lake):
    ingest.hourly_ingest(
        warehouse, lake, make_dataframe(spark, RAW_POSTS, HITS), RULES, NOW
    )
    unaffected_partition = lake.snapshot().partitions()["raw_20240121_02"]
    late_df = make_dataframe(spark, RAW_POSTS, [hit(1, "Good DERBY!"), hit(20, "meh")])
    assert rows(ingest.hourly_ingest(warehouse, lake, late_df, RULES, NOW), "seq") == [
        (20,)
    ]
    assert rows(lake.read(), "seq") == [(2,), (6,), (7,), (9,), (20,)]
    assert lake.snapshot().partitions()["raw_20240121_02"] == unaffected_partition


def test_hourly_ingest_loads_only_requested_hours_and_rejects_empty_hours(
    spark, warehouse, lake
):
    run = partial(
        ingest.hourly_ingest,
        warehouse,
        lake,
        make_dataframe(spark, RAW_POSTS, HITS),
        RULES,
        NOW,
    )
    assert rows(run([day(20, 19)]), "seq") == [(6,)]
    with pytest.raises(DataError, match="no posts"):
        run([day(21)])


def test_hourly_jobs_push_down_time_predicates(spark, warehouse, lake, folder):
    hits_df = spark.read.parquet(
        write_parquet(f"{folder}/hits.parquet", RAW_POSTS, HITS)
    )
    feed_df = spark.read.parquet(
        write_parquet(
            f"{folder}/feed.parquet", FEED_POSTS, [(1, day(20, 18, 5), "x #a")]
        )
    )
    hours = [day(20, 19, 30), day(20, 18)]
    with written_plans() as plans:
        ingest.hourly_ingest(warehouse, lake, hits_df, RULES, NOW, hours)
        crawl.run_hourly_crawl(
            lake,
            feed_df,
            make_dataframe(spark, TOPIC_TAGS, [("A", 1, ["#a"])]),
            NOW,
            hours,
        )
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", " ".join(plans)))
    for column in ("run_at", "created_at"):
        assert (
            f"GreaterThanOrEqual({column},2024-01-20T18:00), LessThan({column},2024-01-20T20:00)"
            in pushed_filters
        )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|_salt", " ".join(plans)
    )


def test_column_map_is_configurable_and_validated(spark, folder):
    swapped_map = {
        "text": "content",
        "topic": "topic",
        "date_created": "crawl_at",
        "date_scrape": "created_at",
    }
    Path(folder, "map.json").write_text(json.dumps(swapped_map))
    raw_df = make_dataframe(spark, RAW_POSTS, HITS[:1])
    rules = ingest.LoadRules(column_map=read_column_map(spark, f"{folder}/map.json"))
    assert rows(
        ingest.get_accepted_records(ingest.clean_and_validate(raw_df, rules), rules),
        "crawl_at",
    ) == [(day(20, 17, 30),)]
    for column_map in (
        {"body": "content"},
        {"text": "body"},
        {"text": "content", "topic": "content"},
    ):
        with pytest.raises(DataError):
            map_columns(raw_df, column_map)


def test_invalid_record_rolls_back_only_its_own_run(spark, warehouse):
    raw_df = make_dataframe(spark, RAW_POSTS, [*HITS, HITS[2]])
    for _ in range(2):
        report = ingest.insert_runs(warehouse.staging, raw_df, RAW_TO_STAGING, NOW)
    assert rows(report) == [
        (day(20, 18), 6, 3, "rolled_back", 0),
        (day(20, 19), 2, 0, "committed", 2),
    ]
    assert (
        rows(warehouse.staging.read(), "content", "processed_done")
        == [("Good DERBY!", False)] * 2
    )
    validate_table(warehouse.staging.read(), STAGING)


def test_redelivered_run_with_different_records_is_rejected(spark, warehouse):
    def insert_hits(*hits):
        report = ingest.insert_runs(
            warehouse.staging,
            make_dataframe(spark, RAW_POSTS, hits),
            RAW_TO_STAGING,
            NOW,
        )
        return rows(report, "records", "status", "inserted_rows")

    assert insert_hits(hit(1, "a"), hit(9, "z", day(21))) == [(1, "committed", 1)] * 2
    assert insert_hits(hit(1, "a"), hit(2, "b"), hit(9, "y", day(21))) == [
        (1, "refused", 1),
        (2, "refused", 1),
    ]
    assert insert_hits() == []


def test_new_files_load_once_and_truncated_files_are_retried(warehouse, tmp_path):
    def write_raw_file(name, text, cut=None):
        record = dict(zip(RAW_POSTS.columns[2:], hit(0, text)[2:]))
        Path(tmp_path, name).write_text(json.dumps([record, {"text": text}])[:cut])

    load = partial(ingest.load_new_files, warehouse, str(tmp_path), RULES, NOW)
    write_raw_file("raw_1.json", "one")
    write_raw_file("raw_2.json", "two", cut=30)
    write_raw_file("raw_3.json", "three")
    assert rows(load(), "content") == [("one",), ("three",)]
    write_raw_file("raw_2.json", "two")
    assert rows(load(), "content") == [("two",)]
    assert rows(load()) == []
    assert rows(warehouse.rejects.read(), "text") == [("one",), ("three",), ("two",)]


def write_hourly_files(folder: Path, *hours: int, cut: int | None = None) -> None:
    """Write a file for each given hour of 20 January, containing one post with the text `h<hour>`."""
    for hour in hours:
        record = dict(zip(RAW_POSTS.columns[2:], hit(0, f"h{hour}")[2:]))
        Path(folder, hourly_file_name(day(20, hour))).write_text(
            json.dumps([record])[:cut]
        )


def test_hourly_file_names_use_lake_time_zone():
    assert hourly_file_names(day(20, 15, 59), day(20, 17, 1)) == [
        "raw_20240120_23.json",
        "raw_20240121_00.json",
    ]
    assert (
        hourly_file_names(day(20, 15), day(20, 15, 59))
        == hourly_file_names(day(21), day(20))
        == []
    )
    assert hour_of_name("raw_20240121_01.json") == day(20, 18)
    assert {
        hour_of_name(name)
        for name in ("raw_20240230_01.json", "raw_00010101_00.json", "raw_1.json")
    } == {None}


def test_late_and_incomplete_files_load_once_within_grace_period(
    warehouse, tmp_path, caplog
):
    def load(hour):
        inserted_df = ingest.load_hourly_files(
            warehouse, str(tmp_path), RULES, day(20, hour), wait_hours=6
        )
        return [content for (content,) in rows(inserted_df, "content")]

    write_hourly_files(tmp_path, 1, 5, 9)
    Path(tmp_path, "summary.json").write_text("[{}]")
    assert load(5) == ["h1", "h5"]
    write_hourly_files(tmp_path, 3, 6)
    write_hourly_files(tmp_path, 4, cut=20)
    with stopped_at_commit(warehouse.staging.folder):
        load(6)
    assert load(6) == ["h3", "h6"]
    write_hourly_files(tmp_path, 4)
    assert load(9) == ["h4", "h9"]
    assert f"no longer waiting for: {hourly_file_name(day(20, 2))}" in caplog.text
    write_hourly_files(tmp_path, 2, 7)
    assert load(9) == ["h7"]
    assert load(10) == []


def test_hourly_load_checks_only_pending_hours(warehouse, tmp_path):
    write_hourly_files(tmp_path, *range(20))
    assert (
        ingest.load_new_files(warehouse, str(tmp_path), RULES, day(20, 19)).count()
        == 20
    )
    write_hourly_files(tmp_path, 21)
    with (
        patch.object(
            Storage, "names_after", side_effect=AssertionError("the folder was listed")
        ),
        patch.object(
            Storage, "exists", autospec=True, side_effect=Storage.exists
        ) as mock_exists,
    ):
        assert rows(
            ingest.load_hourly_files(warehouse, str(tmp_path), RULES, day(20, 22)),
            "content",
        ) == [("h21",)]
    checked_names = (Path(call.args[1]).name for call in mock_exists.call_args_list)
    assert sorted(filter(hour_of_name, checked_names)) == hourly_file_names(
        day(20, 19), day(20, 22)
    )


def test_crawl_reports_metrics_and_is_idempotent(spark, warehouse, lake):
    topic_tags_df = make_dataframe(
        spark, TOPIC_TAGS, [("B", 2, ["#a", "#b"]), ("A", 1, ["#A"])]
    )
    feed_df = make_dataframe(
        spark,
        FEED_POSTS,
        [
            (1, day(20, 3, 5), "x #a"),
            (2, day(20, 3, 9), "x #a "),
            (3, day(20, 4), "y #b"),
        ],
    )
    for _ in range(2):
        report = crawl.run_hourly_crawl(lake, feed_df, topic_tags_df, NOW)
    assert rows(report.posts, "post_id", "topic") == [(2, "A"), (3, "B")]
    assert (report.hits_per_topic, report.posts_per_run) == (
        {"A": 2, "B": 3},
        {day(20, 3): 1, day(20, 4): 1},
    )
    assert rows(ingest.load_from_lake(warehouse, lake, RULES, NOW), "content") == [
        ("x a",),
        ("y b",),
    ]
    with pytest.raises(DataError, match="no tags"):
        crawl.run_hourly_crawl(
            lake, feed_df, make_dataframe(spark, TOPIC_TAGS, [("A", 1, [])]), NOW
        )
    with pytest.raises(ValueError, match="location"):
        RawLake(spark, "")


def test_crawl_metrics_trigger_no_extra_spark_jobs(spark, data_dir, lake):
    export, reports = Export(spark, data_dir), []
    sources = export.read("feed_posts"), export.read("topic_tags")
    assert (
        count_jobs(
            spark, lambda: reports.append(crawl.run_hourly_crawl(lake, *sources, NOW))
        )
        <= 12
    )
    assert reports[0].posts_per_run == dict(
        rows(reports[0].posts.groupBy("run_at").count())
    )


def test_load_metrics_are_stored_in_snapshot(spark, warehouse):
    ingest.load_records(warehouse, make_dataframe(spark, RAW_POSTS, HITS), RULES, NOW)
    expected_metrics = {"records": 7, "loaded": 4, "rejected": 1, "chars_removed": 24}
    assert warehouse.staging.snapshot().notes[ingest.LAST_LOAD] == expected_metrics


def test_backfill_recovers_from_failure_at_each_stage(spark, warehouse, folder):
    run = partial(
        backfill,
        warehouse,
        make_registry(spark, folder),
        make_dataframe(spark, RAW_POSTS, HITS),
        RULES,
        "m",
        NOW,
    )
    for table in (warehouse.staging, warehouse.product, warehouse.dashboard):
        with stopped_at_commit(table.folder):
            run()
    run()
    assert rows(
        warehouse.dashboard.read().filter("level = 'total'"), *COUNT_COLUMNS
    ) == [(2, 0, 0, 2)]
    reconciliation_df = reconcile(warehouse.staging.read(), warehouse.product.read())
    assert rows(reconciliation_df, "state", "fields_differ") == [("in_step", False)] * 2
    assert warehouse.rejects.read().count() == 1
