"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from tests.support import day, make_dataframe, hit, product_row, registry_events, rows
from tonemill.operators.dashboard import sentiment_trend
from tonemill.operators.dedupe import deduplicate_with_counts
from tonemill.operators.registry import champion_history
from tonemill.operators.telemetry import current_gauges, prediction_drift
from tonemill.sources.schemas import PRODUCT, RAW_POSTS, REGISTRY_EVENTS, SERVICE_EVENTS


def event(
    event_id,
    timestamp,
    replica,
    event_type,
    version=None,
    outcome="success",
    predictions=None,
):
    return (
        event_id,
        timestamp,
        replica,
        event_type,
        version,
        outcome,
        None,
        None,
        predictions,
    )


def test_deduplication_counts_distinct_sequence_numbers_per_trimmed_text(spark):
    raw_posts = [hit(3, "a"), hit(3, "a"), hit(3, "a ", topic="Other"), hit(2, " a\n")]
    raw_posts += [hit(4, "A"), hit(5, " "), hit(1, None)]
    deduplicated = deduplicate_with_counts(make_dataframe(spark, RAW_POSTS, raw_posts))
    assert rows(deduplicated, "seq", "text", "copies") == [
        (2, "a", 2),
        (4, "A", 1),
        (5, "", 1),
    ]


def test_sentiment_trend_has_null_change_after_gap_and_seven_day_rolling_window(spark):
    classes_by_day = {1: [2, 2, 0, 1], 2: [0, 7], 7: [2], 8: [1]}
    posts = [
        (sentiment, day(day_number))
        for day_number, classes in classes_by_day.items()
        for sentiment in classes
    ]
    product = make_dataframe(
        spark, PRODUCT, [product_row(key, *values) for key, values in enumerate(posts)]
    )
    assert [row[1:] for row in rows(sentiment_trend(product))] == [
        (date(2024, 1, 1), 4, 0.25, None, 0.25),
        (date(2024, 1, 2), 1, -1.0, -1.25, 0.0),
        (date(2024, 1, 7), 1, 1.0, None, 1 / 6),
        (date(2024, 1, 8), 1, 0.0, -1.0, 0.0),
    ]


def test_champion_interval_ignores_repeated_set_alias_and_ends_on_delete(spark):
    versions = ["1", "1", "2", None, "2"]
    changes = [
        ("m", "set_alias" if version else "delete_alias", version, "champion")
        for version in versions
    ]
    history = champion_history(
        make_dataframe(spark, REGISTRY_EVENTS, registry_events(*changes))
    )
    assert rows(history) == [
        (1, "m", "1", day(1, 1), day(1, 3), None),
        (3, "m", "2", day(1, 3), day(1, 4), "1"),
        (5, "m", "2", day(1, 5), None, "2"),
    ]


def test_gauges_reflect_latest_health_check_or_failed_reload(spark):
    events = [
        event(1, day(1), "a", "health", "7"),
        event(2, day(2), "a", "reload", "8", "error"),
        event(3, day(3), "a", "reload", "8"),
        event(5, day(1), "b", "health"),
        event(4, day(1), "b", "health", "7", "error"),
        event(6, day(1), "c", "predict", "7"),
    ]
    gauges = current_gauges(make_dataframe(spark, SERVICE_EVENTS, events))
    assert rows(gauges) == [
        ("a", 0, day(2), "7"),
        ("b", 1, day(1), None),
        ("c", None, None, None),
    ]


def test_drift_is_total_variation_distance_between_class_distributions(spark):
    predict_event = event(1, day(1), "a", "predict", predictions=[0, 0, 0, 2, 9, None])
    events = make_dataframe(
        spark,
        SERVICE_EVENTS,
        [
            predict_event,
            predict_event,
            event(2, day(1), "a", "predict", None, "error", [1]),
        ],
    )
    ((_, *metrics),) = rows(
        prediction_drift(
            events, make_dataframe(spark, "true_class int", [(0,), (1,), (1,), (2,)])
        )
    )
    assert metrics == pytest.approx([4, 0.75, 0, 0.25, 0.5])
