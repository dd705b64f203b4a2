"""Operator behaviour not covered by the query tests: parameters, input validation and large-input code paths."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit, timestamp_add

from tests.support import (
    NOW,
    accuracy,
    assert_matches_sql,
    day,
    make_dataframe,
    physical_plan,
    rows,
    weighted_f1,
)
from tonemill import parallelism
from tonemill.errors import DataError
from tonemill.functions.times import time_literal
from tonemill.operators import datasets, gates, joins
from tonemill.operators.dashboard import sentiment_rollup
from tonemill.operators.dedupe import estimate_distinct_texts, deduplicate_by_session
from tonemill.operators.metrics import overall_metrics
from tonemill.operators.requests import score_requests
from tonemill.operators.rows import select_rows
from tonemill.operators.scoring import BatchModel
from tonemill.parallelism import repartition_if_small
from tonemill.queries import (
    cleaning,
    evaluation,
    feed,
    labeling,
    registry,
    scoring,
    service,
    streams,
)
from tonemill.queries import datasets as dataset_queries
from tonemill.queries.inputs import Export
from tonemill.runtime import scratch_folder
from tonemill.session import preferring
from tonemill.sources.schemas import LABELED_POSTS, PREDICT_REQUESTS, PRODUCT


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (scoring.score_ranked, scoring.SCORE_RANKED_SQL),
        (feed.post_tag_matches, feed.POST_TAG_MATCHES_SQL),
        (cleaning.clean_posts_own_tags, cleaning.CLEAN_POSTS_OWN_TAGS_SQL),
        (service.stale_model_traffic, service.STALE_MODEL_TRAFFIC_SQL),
        (dataset_queries.encode_labels, dataset_queries.ENCODE_LABELS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_salted_join_fallback_matches_reference_sql(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(datasets, "FEW_LABELS", 0)
    result_df = query(spark, odd_dir)
    assert "_salt" in physical_plan(result_df)
    assert_matches_sql(result_df, odd_dir, statement)


def test_broadcast_threshold_accounts_for_row_width(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    for label, is_salted in (("narrow", False), ("w" * 5 * joins.ROW_BYTES, True)):
        labeled_df = make_dataframe(
            spark,
            LABELED_POSTS,
            [(1, "train", "text", label), (2, "train", "text", "another")],
        )
        joined_df = joins.lookup_join(
            labeled_df,
            labeled_df.select("sentiment"),
            "sentiment",
            spread_by="example_id",
        )
        encoded_df = datasets.encode_labels(labeled_df, "example_id")
        assert ["_salt" in physical_plan(df) for df in (joined_df, encoded_df)] == [
            is_salted,
            is_salted,
        ]
        assert rows(encoded_df, "example_id", "class_index") == [(1, 1), (2, 0)]


def test_skew_join_with_hot_keys_matches_reference_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    assert_matches_sql(
        labeling.label_distinct_texts(spark, odd_dir),
        odd_dir,
        labeling.LABEL_DISTINCT_TEXTS_SQL,
    )


def test_leaderboard_evaluates_all_versions_across_multiple_passes(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(gates, "MODELS_PER_PASS", 2)
    assert_matches_sql(
        registry.model_leaderboard(spark, odd_dir),
        odd_dir,
        registry.MODEL_LEADERBOARD_SQL,
    )


def test_hourly_crawl_large_input_path_matches_reference_sql(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(parallelism, "TASK_BYTES", 0)
    assert_matches_sql(
        feed.hourly_crawl(spark, odd_dir), odd_dir, feed.HOURLY_CRAWL_SQL
    )


def test_batch_session_deduplication_matches_streaming_reference_sql(spark, odd_dir):
    assert_matches_sql(
        deduplicate_by_session(Export(spark, odd_dir).read("raw_posts")),
        odd_dir,
        streams.STREAM_DEDUPE_SQL,
    )


def test_distinct_estimates_are_within_tolerance_and_ignore_order_and_duplicates(spark):
    run_at = timestamp_add("DAY", col("id") % 2, time_literal(day(1)))
    df = spark.range(200_000).withColumns(
        {"topic": lit("t"), "run_at": run_at, "text": expr("string(id div 3)")}
    )
    estimates = rows(estimate_distinct_texts(df.coalesce(1)), "day_texts", "week_texts")
    assert np.array(estimates) == pytest.approx(66_667, rel=0.05)
    assert (
        rows(
            estimate_distinct_texts(df.union(df).repartition(5)),
            "day_texts",
            "week_texts",
        )
        == estimates
    )


def test_select_rows(spark):
    df = make_dataframe(
        spark, "id int, name string", [(3, "a"), (1, "a"), (2, None), (4, "b")]
    )
    assert rows(select_rows(df)) == rows(df)
    assert rows(select_rows(df, conditions={"name": None})) == []
    assert rows(select_rows(df, ["id"], {"name": "a"}, "id = 3 OR id = 4")) == [(3,)]
    assert rows(select_rows(df, ["name"], limit=2, order_by=["id"])) == [
        ("a",),
        (None,),
    ]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Export(spark, "/no/such/export").read("staging_posts")


def test_select_rows_pushes_down_filters_and_prunes_columns(spark, data_dir):
    selected_df = select_rows(
        Export(spark, data_dir).read("staging_posts"), ["tweet_id"], {"topic": "x"}
    )
    assert "EqualTo(topic,x)" in physical_plan(selected_df)
    assert "struct<tweet_id:bigint,topic:string>" in physical_plan(selected_df)


@pytest.mark.parametrize("max_results", [0, 21])
def test_search_rejects_out_of_range_max_results(spark, odd_dir, max_results):
    with pytest.raises(ValueError, match="1 to 20"):
        feed.search_latest_posts(spark, odd_dir, max_results=max_results)


def test_search_applies_per_tag_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        physical_plan(feed.search_latest_posts(spark, data_dir)),
    )


def test_unlimited_labeling_batch_includes_all_unsubmitted_posts(spark, data_dir):
    unsubmitted_count = sum(
        count
        for (count,) in rows(labeling.labeling_backlog(spark, data_dir), "never_asked")
    )
    assert (
        labeling.next_labeling_batch(spark, data_dir, limit=0).count()
        == unsubmitted_count
        > 30
    )


def test_encode_labels_uses_standard_or_custom_mapping(spark, caplog):
    labeled_df = make_dataframe(
        spark,
        "id int, sentiment string",
        [(1, "positive"), (2, "NEGATIVE"), (3, " "), (4, None)],
    )
    with caplog.at_level("INFO", "tonemill"):
        standard_df = datasets.encode_labels(labeled_df, "id")
    assert rows(standard_df) == [
        (1, "positive", 2, "standard"),
        (2, "NEGATIVE", 0, "standard"),
    ]
    assert "dropped 2 rows" in caplog.text
    custom_df = datasets.encode_labels(labeled_df, "id", {"positive": 7, "NEGATIVE": 5})
    assert rows(custom_df) == [(1, "positive", 7, "given"), (2, "NEGATIVE", 5, "given")]
    with pytest.raises(DataError, match="NEGATIVE"):
        datasets.encode_labels(labeled_df, "id", {"positive": 7})


def test_validate_splits_reports_empty_split_and_missing_columns(spark):
    labeled_df = make_dataframe(
        spark, LABELED_POSTS, [(1, "train", "good", "positive")]
    )
    expected = [
        ("test", 0, 0, 0, 0, 0, 0, 0, False),
        ("train", 1, 0, 0, 0, 1, 1, 1, True),
    ]
    assert rows(datasets.validate_splits(labeled_df)) == expected
    with pytest.raises(DataError, match="text, sentiment"):
        datasets.validate_splits(labeled_df.drop("text", "sentiment"))


def test_rollup_of_empty_input_returns_zero_total(spark):
    assert rows(sentiment_rollup(make_dataframe(spark, PRODUCT, []))) == [
        ("total", None, None, 0, 0, 0, 0)
    ]


def test_model_metrics_include_custom_metrics(spark, odd_dir):
    custom_metrics = {
        "error_rate": lambda y_true, y_pred: avg((y_true != y_pred).cast("int"))
    }
    for acc, error_rate in rows(
        evaluation.model_metrics(spark, odd_dir, custom_metrics),
        "accuracy",
        "error_rate",
    ):
        assert acc + error_rate == pytest.approx(1)


def test_overall_metrics_support_additional_classes(spark):
    pairs = [(n % 5, n * n % 4) for n in range(50)]
    metrics = overall_metrics(
        make_dataframe(spark, "true_class int, predicted_class int", pairs),
        classes=range(5),
    ).first()
    assert (metrics.accuracy, metrics.f1) == pytest.approx(
        (accuracy(pairs), weighted_f1(pairs))
    )


def test_promotion_decision_supports_accuracy_metric(spark, data_dir):
    accuracies = {
        row[:2]: row[3] for row in rows(registry.model_leaderboard(spark, data_dir))
    }
    decision = (
        registry.promotion_decision(spark, data_dir, "accuracy")
        .filter("model_name = 'tone_base'")
        .first()
    )
    assert (
        decision.challenger_accuracy
        == accuracies["tone_base", decision.challenger_version]
    )
    assert decision.promote == (
        decision.challenger_accuracy
        > accuracies["tone_base", decision.champion_version]
    )


def test_score_ranked_accepts_custom_batch_model(spark, odd_dir):
    model = BatchModel(
        lambda: lambda texts: [[0, 5, len(text)] for text in texts], batch_size=7
    )
    actual = dict(
        rows(
            scoring.score_ranked(spark, odd_dir, model).filter("class_rank = 1"),
            "tweet_id",
            "sentiment",
        )
    )
    contents = rows(Export(spark, odd_dir).read("staging_posts"), "tweet_id", "content")
    assert actual == {
        key: "POSITIVE" if len(content) >= 5 else "NEUTRAL" for key, content in contents
    }
    with pytest.raises(Exception, match="shape"):
        scoring.score_ranked(
            spark, odd_dir, BatchModel(lambda: lambda texts: [[0, 1]] * len(texts))
        ).collect()


def test_valid_requests_return_503_without_model(spark):
    requests_df = make_dataframe(
        spark, PREDICT_REQUESTS, [(1, NOW, "good", None), (2, NOW, None, [])]
    )
    assert rows(score_requests(requests_df, None)) == [(1, 503, None), (2, 422, None)]


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in physical_plan(repartition_if_small(spark.range(10**5)))
    assert "Exchange" not in physical_plan(repartition_if_small(spark.range(10**12)))


def test_temporary_config_defaults_respect_session_config_and_are_reverted(spark):
    with preferring(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.files.openCostInBytes": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1"
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
