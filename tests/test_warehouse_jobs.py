from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    NOW,
    day,
    make_dataframe,
    make_registry,
    make_warehouse,
    post,
    product_row,
    rows,
    stopped_at_commit,
)
from tonemill.errors import DataError
from tonemill.plans import scoring
from tonemill.plans import warehouse as jobs
from tonemill.plans.serving import ServiceOutput, serve_batch_requests
from tonemill.sources.schemas import PREDICT_REQUESTS, PRODUCT, STAGING


def test_setup_resumes_interrupted_load_and_is_idempotent(spark, folder):
    warehouse = make_warehouse(spark, folder)
    staging = make_dataframe(spark, STAGING, [post(1)])
    product = make_dataframe(spark, PRODUCT, [product_row(9)])
    with stopped_at_commit(warehouse.product.folder):
        jobs.set_up(warehouse, folder, staging, product)
    jobs.set_up(warehouse, folder, staging, product)
    jobs.set_up(warehouse, folder)
    assert rows(warehouse.posts(), "table_name", "tweet_id") == [
        ("product", 9),
        ("staging", 1),
    ]
    assert all(Path(folder, name).is_dir() for name in ("raw", "clean", "dataset"))


@pytest.mark.parametrize(
    ("product", "problem"),
    [
        ([product_row(1)] * 2, "is repeated"),
        ([product_row(1, topic=None)], "null topic"),
    ],
)
def test_setup_rejects_invalid_rows_before_writing(spark, folder, product, problem):
    warehouse = make_warehouse(spark, folder)
    with pytest.raises(DataError, match=problem):
        jobs.set_up(
            warehouse,
            folder,
            make_dataframe(spark, STAGING, [post(1)]),
            make_dataframe(spark, PRODUCT, product),
        )
    assert not warehouse.staging.exists()


@pytest.mark.parametrize(
    ("conditions", "values"),
    [({}, {}), ({"topic": "x"}, {"tweet_id": 1}), ({"topic": "x"}, {"topic": None})],
)
def test_unsafe_updates_are_rejected(spark, folder, conditions, values):
    with pytest.raises(ValueError):
        jobs.update_where(
            make_warehouse(spark, folder).staging, conditions, values, NOW
        )


def test_product_correction_recovers_from_interruptions_and_is_idempotent(
    spark, folder
):
    warehouse = make_warehouse(
        spark,
        folder,
        [post(1), post(2)],
        [product_row(1), product_row(2, 2), product_row(3)],
    )
    apply_correction = partial(
        jobs.correct_product_where, warehouse, {"predicted_sentiment": 1}
    )
    with pytest.raises(ValueError):
        apply_correction({"topic": None}, NOW)
    for table in (warehouse.staging, warehouse.product):
        with stopped_at_commit(table.folder):
            apply_correction({"predicted_sentiment": 0}, NOW)
    for now in (NOW, day(31, 5)):
        apply_correction({"predicted_sentiment": 0}, now)
    product = rows(
        warehouse.product.read(),
        "staging_tweet_id",
        "predicted_sentiment",
        "updated_at",
    )
    assert product == [(1, 0, NOW), (2, 2, day(30, 12)), (3, 0, NOW)]
    staging_status = rows(
        warehouse.staging.read(), "tweet_id", "processed_done", "moved_at", "updated_at"
    )
    assert staging_status == [(1, True, day(30, 12), NOW), (2, False, None, day(30))]


def test_update_with_null_condition_is_noop(spark, folder):
    staging = make_warehouse(spark, folder, [post(1)]).staging
    jobs.update_where(staging, {"moved_at": None}, {"topic": "changed"}, NOW)
    assert staging.snapshot().version == 1


@pytest.mark.parametrize(
    "delete",
    [
        partial(jobs.apply_retention, now=NOW),
        partial(jobs.delete_staging_where, conditions={"topic": "Old"}),
    ],
    ids=["retention", "conditions"],
)
def test_interrupted_delete_leaves_no_orphans_and_completes_on_retry(
    spark, folder, delete
):
    staging = [
        post(1, created_at=day(23, 23), topic="Old"),
        post(2, created_at=day(24)),
    ]
    warehouse = make_warehouse(
        spark, folder, staging, [product_row(1), product_row(2), product_row(3)]
    )
    with stopped_at_commit(warehouse.staging.folder):
        delete(warehouse)
    assert rows(warehouse.product.read(), "staging_tweet_id") == [(2,), (3,)]
    delete(warehouse)
    assert rows(warehouse.posts(), "table_name", "tweet_id") == [
        ("product", 2),
        ("product", 3),
        ("staging", 2),
    ]


def test_retention_with_custom_date_column_on_single_table(spark, folder):
    warehouse = make_warehouse(
        spark,
        folder,
        [post(1, created_at=day(1))],
        [product_row(1, created_at=day(31))],
    )
    jobs.apply_retention(warehouse, NOW, 0, "processed_at", ["product"])
    assert rows(warehouse.posts(), "table_name") == [("staging",)]
    with pytest.raises(DataError, match="crawl_at"):
        jobs.apply_retention(warehouse, NOW, date_column="crawl_at")


def test_scoring_retry_after_partial_commit_updates_staging_status(spark, folder):
    staging = [post(1, "bad"), post(2, "so good", moved=True), post(3)]
    warehouse = make_warehouse(spark, folder, staging, [product_row(3)])
    registry = make_registry(spark, folder)
    retry_time = day(31, 5)
    with stopped_at_commit(warehouse.staging.folder):
        scoring.daily_scoring(warehouse, registry, "m", NOW)
    assert scoring.daily_scoring(warehouse, registry, "m", retry_time) == 0
    assert rows(
        warehouse.product.read(), "staging_tweet_id", "predicted_sentiment"
    ) == [(1, 0), (2, 2), (3, 1)]
    staging_status = rows(
        warehouse.staging.read(),
        "tweet_id",
        "moved_to_product",
        "moved_at",
        "updated_at",
    )
    assert staging_status == [
        (1, True, NOW, retry_time),
        (2, True, NOW, retry_time),
        (3, False, None, day(30)),
    ]


def test_scoring_pending_post_does_not_rewrite_moved_rows_from_same_day(spark, folder):
    warehouse = make_warehouse(
        spark, folder, [post(1, moved=True), post(2)], [product_row(1)]
    )
    original_segments = warehouse.staging.snapshot().segments
    assert scoring.daily_scoring(warehouse, make_registry(spark, folder), "m", NOW) == 1
    rewritten = [
        segment
        for segment in warehouse.staging.snapshot().segments
        if segment not in original_segments
    ]
    assert rows(warehouse.staging.read(rewritten), "tweet_id", "moved_to_product") == [
        (2, True)
    ]
    assert warehouse.staging.read_open().inputFiles() == []


def test_rescoring_recovers_from_interruption_and_preserves_existing_fields(
    spark, folder
):
    staging = [post(1, "bad"), post(2, "good"), post(3, "good", day(2))]
    product = [product_row(1, topic="Kept", created_at=day(3)), product_row(3)]
    warehouse = make_warehouse(spark, folder, staging, product)
    rescore = partial(
        scoring.rescore, warehouse, make_registry(spark, folder).champion("m"), NOW
    )
    with stopped_at_commit(warehouse.staging.folder):
        rescore()
    rescore()
    expected = [
        (1, "Kept", 0, NOW, day(3), NOW),
        (2, "Derby", 2, NOW, day(30), NOW),
        product_row(3),
    ]
    assert rows(warehouse.product.read()) == expected
    assert rows(warehouse.staging.read(), "tweet_id", "processed_at") == [
        (1, NOW),
        (2, NOW),
        (3, None),
    ]


@pytest.mark.parametrize(
    "last",
    [("m", "delete_alias", None, "champion"), ("m", "set_alias", "2", "champion")],
)
def test_scoring_is_skipped_when_champion_is_missing_or_has_no_weights(
    spark, folder, last
):
    warehouse = make_warehouse(spark, folder, [post(1)])
    registry = make_registry(spark, folder, [("m", "set_alias", "1", "champion"), last])
    assert scoring.daily_scoring(warehouse, registry, "m", NOW) == 0
    assert not warehouse.product.exists()


def test_scoring_fails_without_writing_when_model_drops_rows(spark, folder):
    class RowDroppingModel:
        def with_logits(self, posts, text_column):
            return (
                posts.limit(1)
                .withColumn("logits", lit([0.0, 1.0, 0.0]))
                .drop(text_column)
            )

    warehouse = make_warehouse(spark, folder, [post(1), post(2)])
    with pytest.raises(DataError, match="one to one"):
        scoring.score_unscored(warehouse, RowDroppingModel(), NOW)
    assert not warehouse.product.exists()


def test_serving_batch_requests_is_idempotent(spark, folder):
    requests = [
        (1, NOW, "good", None),
        (2, NOW, None, ["good", "", "meh"]),
        (3, NOW, "a", ["b"]),
    ]
    output = ServiceOutput(spark, folder)
    registry = make_registry(spark, folder)
    for _ in range(2):
        serve_batch_requests(
            output, registry, make_dataframe(spark, PREDICT_REQUESTS, requests), "m"
        )
    assert rows(output.answers.read()) == [
        (1, 200, [2], "1"),
        (2, 200, [2, 0, 1], "1"),
        (3, 422, None, None),
    ]
    assert rows(output.counters.read()) == [
        *(
            ("predictions", "1", "success", *count)
            for count in [("NEGATIVE", 1), ("NEUTRAL", 1), ("POSITIVE", 2)]
        ),
        ("texts_scored", None, None, None, 4),
    ]


def test_counters_update_incrementally_without_rescanning_old_responses(spark, folder):
    registry = make_registry(spark, f"{folder}/registry")
    output = ServiceOutput(spark, f"{folder}/service")

    def serve_and_read_counters(*requests):
        request_rows = [(request_id, NOW, text, None) for request_id, text in requests]
        serve_batch_requests(
            output, registry, make_dataframe(spark, PREDICT_REQUESTS, request_rows), "m"
        )
        return dict(rows(output.counters.read(), "predicted_label", "value"))

    assert serve_and_read_counters((1, "good"), (2, "bad")) == {
        "POSITIVE": 1,
        "NEGATIVE": 1,
        None: 2,
    }
    (first_segment,) = output.answers.snapshot().segments
    with patch.object(
        output.counters, "overwrite", wraps=output.counters.overwrite
    ) as overwrite:
        assert serve_and_read_counters((3, "good")) == {
            "POSITIVE": 2,
            "NEGATIVE": 1,
            None: 3,
        }
    assert not any(
        first_segment.path in path for path in overwrite.call_args.args[0].inputFiles()
    )
    assert serve_and_read_counters((2, "meh")) == {"POSITIVE": 2, "NEUTRAL": 1, None: 3}
    with stopped_at_commit(output.counters.folder):
        serve_and_read_counters((4, "bad"))
    assert serve_and_read_counters((5, "meh")) == {
        "POSITIVE": 2,
        "NEUTRAL": 2,
        "NEGATIVE": 1,
        None: 5,
    }
