"""Labeling recent posts with a remote language model."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tonemill.errors import DataError
from tonemill.functions.times import as_utc
from tonemill.operators.labeling import (
    CALL_FIELDS,
    WINDOW_DAYS,
    RemoteLabeler,
    call_labeler,
    get_pending_posts,
    get_valid_answers,
)
from tonemill.operators.pacing import CallPolicy, Clock, WallClock
from tonemill.runtime import materialize, observe_metrics
from tonemill.sources.journal import Journal
from tonemill.sources.table import Table

log = logging.getLogger(__name__)

# One call every 4.05 seconds stays within a rate limit of 15 requests per minute.
REMOTE_POLICY = CallPolicy(pause_seconds=4.05)


class LabelingRun(NamedTuple):
    """A run's calls, including those made before a restart, and the IDs of posts that remain unlabeled."""

    calls: DataFrame
    unlabeled: DataFrame


def _validate_calls_complete(
    posts: DataFrame, calls: DataFrame, max_attempts: int
) -> None:
    """Raise DataError unless every post has exactly one valid reply or has exhausted its attempts without one."""
    call_counts = calls.groupBy("tweet_id").agg(
        count("*").alias("calls"), count("sentiment").alias("labels")
    )
    completed_df = call_counts.filter(
        (col("labels") == 1) | ((col("labels") == 0) & (col("calls") >= max_attempts))
    )
    if incomplete_count := posts.join(completed_df, "tweet_id", "left_anti").count():
        raise DataError(
            f"{incomplete_count} posts have neither one label nor {max_attempts} calls"
        )


def label_remotely(
    answers: Table,
    calls_folder: str,
    staging: DataFrame,
    labeler: RemoteLabeler,
    now: datetime,
    policy: CallPolicy = REMOTE_POLICY,
    window_days: int = WINDOW_DAYS,
    clock: Clock = WallClock(),
) -> LabelingRun:
    """Request a label for each recent unmoved post without a valid answer, making up to `policy.attempts` attempts.

    All first attempts run before any retry, which gives a degraded service time to recover. Tasks commit their calls
    in batches to the run's journal under `calls_folder`, and valid replies are appended to `answers` after each
    round. Restarting with the same `now` neither repeats committed calls nor duplicates answers. A later run retries
    the remaining posts with a fresh attempt count.
    """
    journal = Journal(
        answers.spark, f"{calls_folder}/{as_utc(now):%Y%m%dT%H%M%S}", CALL_FIELDS
    )
    pending_df = get_pending_posts(staging, now, window_days).select(
        "tweet_id", "content"
    )
    answered_ids = get_valid_answers(answers.read()).select("tweet_id").distinct()
    posts_to_label = remaining_df = materialize(
        pending_df.join(answered_ids, "tweet_id", "left_anti"), "unanswered"
    )
    for attempt in range(1, policy.attempts + 1):
        requests = remaining_df.withColumn("attempt_no", lit(attempt).cast("bigint"))
        calls = materialize(
            call_labeler(requests, labeler, journal, policy, clock), "calls"
        )
        successful_calls = calls.filter(col("status") == "ok").join(
            remaining_df, "tweet_id", "left_semi"
        )
        answers.insert(
            successful_calls.selectExpr(
                "tweet_id", "called_at AS answered_at", "reply AS answer"
            ),
            now,
        )
        remaining_df, metrics = observe_metrics(
            remaining_df.join(successful_calls, "tweet_id", "left_anti"),
            posts=count("*"),
        )
        remaining_df = materialize(remaining_df, "unanswered")
        if not (remaining_count := metrics.get["posts"]):
            break
    _validate_calls_complete(posts_to_label, calls, policy.attempts)
    if remaining_count:
        log.warning(
            "%d posts have no label after %d calls each",
            remaining_count,
            policy.attempts,
        )
    return LabelingRun(calls, remaining_df.select("tweet_id"))
