import json
from pathlib import Path

import pytest

from tests.support import (
    NOW,
    WEIGHTS,
    assert_matches_sql,
    day,
    hit,
    make_registry,
    make_warehouse,
    post,
    rows,
    write_parquet,
)
from tonemill import cli
from tonemill.functions.labels import CLASS_NAMES
from tonemill.operators.dashboard import COUNT_COLUMNS
from tonemill.plans.datasets import SUBWORD_EXAMPLES
from tonemill.plans.warehouse import Warehouse
from tonemill.queries.registry import CURRENT_ALIASES_SQL
from tonemill.queries.transformers import ENCODE_SUBWORDS_SQL
from tonemill.sources.chat import Reply
from tonemill.sources.schemas import FEED_POSTS, LABELER_ANSWERS, RAW_POSTS, TOPIC_TAGS
from tonemill.sources.table import Table


def run(command, **options):
    flags = (
        part
        for name, value in options.items()
        for part in (f"--{name.replace('_', '-')}", str(value))
    )
    return cli.main([command, "--now", NOW.isoformat(), *flags])


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--now" in capsys.readouterr().out


def test_hourly_files_load_by_name(spark, folder):
    record = dict(zip(RAW_POSTS.columns[2:], hit(0, "Good")[2:]))
    Path(folder, "raw_20240131_07.json").write_text(json.dumps([record]))
    tags_path = write_parquet(
        f"{folder}/tags.parquet", TOPIC_TAGS, [("Derby", 1, ["#derby"])]
    )
    assert (
        run(
            "load-hours",
            warehouse=f"{folder}/warehouse",
            topic_tags=tags_path,
            folder=folder,
            wait_hours=2,
        )
        == 0
    )
    assert rows(Warehouse(spark, f"{folder}/warehouse").staging.read(), "content") == [
        ("good",)
    ]


def test_pipeline_runs_end_to_end(spark, folder, capsys):
    words = list(WEIGHTS)
    hits = [
        hit(n, f"{words[n % 3]} post {n}", day(30), created="2024-01-29 12:00:00")
        for n in range(30)
    ]
    warehouse_options = {"warehouse": f"{folder}/warehouse"}
    lake_options = {"lake": f"{folder}/lake"}
    model_options = {"registry": f"{folder}/registry", "model": "m"}
    input_options = {
        "hits": write_parquet(f"{folder}/hits.parquet", RAW_POSTS, hits),
        "topic_tags": write_parquet(
            f"{folder}/tags.parquet", TOPIC_TAGS, [("Derby", 1, ["#derby"])]
        ),
    }
    warehouse = Warehouse(spark, warehouse_options["warehouse"])
    assert (
        run("setup", **warehouse_options, **lake_options)
        == run(
            "ingest",
            **warehouse_options,
            **lake_options,
            **input_options,
            run_hours="2024-01-30T00",
        )
        == 0
    )

    # The labeler responses are synthetic.
    responses = [
        (seq, tweet_id, NOW, json.dumps({"sentiment": CLASS_NAMES[seq % 3]}))
        for seq, tweet_id in rows(
            warehouse.staging.read(lineage=True), "seq", "tweet_id"
        )
    ]
    run(
        "adopt",
        table=f"{folder}/answers",
        files=write_parquet(f"{folder}/replies.parquet", LABELER_ANSWERS, responses),
    )
    run("build-sets", **warehouse_options, **lake_options, answers=f"{folder}/answers")
    assert (
        run("retrain", **model_options, labeled=f"{folder}/lake/dataset", epochs=1) == 0
    )
    run("score", **warehouse_options, **model_options)
    run("dashboard", **warehouse_options)
    capsys.readouterr()
    run("current", table=warehouse.dashboard.folder.root)
    dashboard_df = spark.read.parquet(*capsys.readouterr().out.splitlines())
    assert rows(dashboard_df.filter("level = 'total'"), *COUNT_COLUMNS) == [
        (30, 10, 10, 10)
    ]
    run("retention", **warehouse_options, days=1)
    assert warehouse.posts().count() == 0


def test_search_reads_phrases_from_text_file(spark, folder):
    feed_path = write_parquet(
        f"{folder}/feed.parquet",
        FEED_POSTS,
        [(n, day(n), "A fine day") for n in (1, 2, 3)],
    )
    Path(folder, "phrases.txt").write_text("fine day\n\nnight\n")
    limits = {"until": "2024-01-03", "max_results": 1}
    assert (
        run(
            "search",
            feed=feed_path,
            phrases=f"{folder}/phrases.txt",
            output=f"{folder}/found",
            **limits,
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{folder}/found")) == [("fine day", 2, day(2), 1)]


def test_texts_are_encoded_with_a_registered_tokenizer(spark, folder, odd_dir):
    run(
        "adopt",
        table=f"{folder}/registry/files",
        files=f"{odd_dir}/transformer_files.parquet",
    )
    model_options = {
        "registry": f"{folder}/registry",
        "model": "tone_encoder",
        "version": 1,
    }
    assert (
        run(
            "encode-subwords",
            **model_options,
            labeled=f"{odd_dir}/labeled_posts.parquet",
            output=f"{folder}/ids",
        )
        == 0
    )
    assert_matches_sql(
        Table(spark, f"{folder}/ids", SUBWORD_EXAMPLES).read(),
        odd_dir,
        ENCODE_SUBWORDS_SQL,
    )


def test_labels_posts_using_system_clock(spark, folder, monkeypatch):
    # Stub the endpoint with a synthetic response.
    monkeypatch.setattr(
        cli,
        "ChatLabeler",
        lambda *_: lambda text: Reply(200, '{"sentiment": "NEUTRAL"}'),
    )
    make_warehouse(spark, folder, [post(1), post(2)])
    paths = {name: f"{folder}/{name}" for name in ("warehouse", "answers", "calls")}
    assert (
        run(
            "label",
            **paths,
            url="https://labeler.invalid",
            model="m",
            pause_seconds=0.05,
        )
        == 0
    )
    assert rows(Table(spark, paths["answers"], LABELER_ANSWERS).read(), "tweet_id") == [
        (1,),
        (2,),
    ]


def test_named_query_writes_result_to_parquet(spark, folder, odd_dir):
    assert (
        run(
            "query",
            name="registry.current_aliases",
            export=odd_dir,
            output=f"{folder}/aliases",
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{folder}/aliases"), odd_dir, CURRENT_ALIASES_SQL
    )


@pytest.mark.parametrize(
    ("label", "status", "stage"),
    [("positive", 0, "Production"), ("NEUTRAL", 1, "Staging")],
)
def test_validate_csv_exit_status_reflects_result(spark, folder, label, status, stage):
    registry = make_registry(spark, folder)
    Path(folder, "x.csv").write_text("text\nbad\ngood\n")
    Path(folder, "y.csv").write_text(f"sentiment\nNEGATIVE\n{label}\n")
    files = {"texts": f"{folder}/x.csv", "labels": f"{folder}/y.csv"}
    assert (
        run("validate-csv", registry=registry.root, model="m", version=1, **files)
        == status
    )
    assert registry.latest_in_stage("m", stage) == "2"
    assert rows(registry.load("m", "2").weights) == rows(
        registry.load("m", "1").weights
    )
