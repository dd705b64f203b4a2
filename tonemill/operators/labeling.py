"""Select posts for labeling, call the labeler and parse its answers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    struct,
    try_divide,
    when,
)

from tonemill.functions.labels import CLASS_NAMES, class_name
from tonemill.functions.replies import parse_reply
from tonemill.functions.text import digest
from tonemill.functions.times import time_literal
from tonemill.operators.joins import skew_join
from tonemill.operators.pacing import (
    TIME_FIELDS,
    CallPolicy,
    Clock,
    RateLimitedCaller,
    call_with_journal,
)
from tonemill.operators.rows import select_rows, with_column_no_pushdown
from tonemill.operators.scoring import Model, classify
from tonemill.parallelism import repartition_if_small
from tonemill.runtime import materialize, scratch_folder
from tonemill.sources.chat import HTTP_OK, Reply
from tonemill.sources.journal import Journal

WINDOW_DAYS = 7
BATCH_LIMIT = 30

CALL_FIELDS = (
    f"tweet_id bigint, attempt_no bigint, status_code int, reply string, {TIME_FIELDS}"
)

_CALL_KEY = ["tweet_id", "attempt_no"]
_LABEL_FIELDS = f"digest binary, sentiment string, {TIME_FIELDS}"

Labeler = Callable[[list[str]], Sequence[str]]

# Replaces a DataFrame's `content` column with the labeler's output.
LabelStep = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RemoteLabeler:
    """A labeler whose `ask` runs on executors for each request's `content`. `prepare` may replace that column first."""

    ask: Callable[..., Reply]
    prepare: Callable[[DataFrame], DataFrame] | None = None


def get_pending_posts(
    staging: DataFrame, now: datetime, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return posts not yet moved to product from the last `window_days` days, including future-dated ones."""
    since = time_literal(now - timedelta(days=window_days))
    return select_rows(
        staging,
        conditions={"moved_to_product": False},
        predicate=col("created_at") >= since,
    )


def _distinct_answered_posts(answers: DataFrame) -> DataFrame:
    """Aggregate to one row per answered post, so that posts with many answers do not skew a join."""
    return answers.groupBy("tweet_id").agg(count("*").alias("answers"))


def labeling_backlog(pending: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each topic's pending post count, the number never sent to the labeler, and the oldest creation time."""
    return (
        pending.join(_distinct_answered_posts(answers), "tweet_id", "left")
        .groupBy("topic")
        .agg(
            count("*").alias("pending"),
            count_if(isnull("answers")).alias("never_asked"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def get_next_batch(
    pending: DataFrame, answers: DataFrame, limit: int = BATCH_LIMIT
) -> DataFrame:
    """Return the oldest pending posts that were never sent to the labeler. A `limit` of 0 returns all of them."""
    return select_rows(
        pending.join(_distinct_answered_posts(answers), "tweet_id", "left"),
        ["tweet_id", "content", "created_at"],
        predicate=isnull("answers"),
        limit=limit,
        order_by=["created_at", "tweet_id"],
    )


def parse_answers(answers: DataFrame) -> DataFrame:
    """Replace each raw `answer` with its `status` and, if the status is 'ok', its `class_index`."""
    parsed = with_column_no_pushdown(
        repartition_if_small(answers), "_reply", parse_reply(col("answer"))
    )
    return parsed.select("*", "_reply.*").drop("_reply", "answer")


def get_valid_answers(answers: DataFrame) -> DataFrame:
    """Return `tweet_id` and a `label` struct, sortable by recency, for each answer that parses to a class."""
    label = struct("answered_at", "answer_id", "class_index").alias("label")
    return (
        parse_answers(answers).filter(col("status") == "ok").select("tweet_id", label)
    )


def get_latest_labels(answers: DataFrame) -> DataFrame:
    """Return the `class_index` of each post's latest valid answer."""
    return (
        get_valid_answers(answers)
        .groupBy("tweet_id")
        .agg(F.max("label")["class_index"].alias("class_index"))
    )


def model_agreement(product: DataFrame, answers: DataFrame) -> DataFrame:
    """Count, per topic, how many stored predictions have a label and how many of those match it."""
    return (
        product.withColumnRenamed("staging_tweet_id", "tweet_id")
        .join(get_latest_labels(answers), "tweet_id", "left")
        .groupBy("topic")
        .agg(
            count("*").alias("posts"),
            count("class_index").alias("labeled"),
            count_if(col("class_index") == col("predicted_sentiment")).alias("agreed"),
        )
        .withColumn("accuracy", try_divide("agreed", "labeled"))
    )


def make_replay_labeler(replies: DataFrame) -> RemoteLabeler:
    """Build a labeler that replays (`tweet_id`, `attempt_no`, `status_code`, `reply`) rows. Unmatched calls time out."""
    recorded = replies.select(
        *_CALL_KEY, struct("status_code", "reply").alias("content")
    ).distinct()
    return RemoteLabeler(
        ask=lambda record: Reply(**record) if record else Reply(None),
        prepare=lambda requests: requests.drop("content").join(
            recorded, _CALL_KEY, "left"
        ),
    )


def call_labeler(
    requests: DataFrame,
    labeler: RemoteLabeler,
    journal: Journal,
    policy: CallPolicy,
    clock: Clock,
) -> DataFrame:
    """Send each request (`tweet_id`, `attempt_no`, `content`) not yet in the journal, and return all journaled calls.

    The journal's schema is CALL_FIELDS. `status` is 'timeout', 'error' or the parsed reply's status, and only 'ok'
    calls have a `sentiment`.
    """
    ask = labeler.ask

    def process_batch(caller: RateLimitedCaller, batch: list[dict]) -> Iterator[dict]:
        for request in batch:
            caller.wait_turn()
            reply = ask(request["content"])
            caller.note_outcome(reply.shows_trouble(), reply.retry_after)
            yield reply._asdict()

    prepared = labeler.prepare(requests) if labeler.prepare else requests
    calls = call_with_journal(
        prepared, _CALL_KEY, process_batch, journal, policy, clock
    )
    code = col("status_code")
    status = coalesce(
        "parsed.status", when(code.isNull(), "timeout").otherwise("error")
    )
    parsed = with_column_no_pushdown(
        calls, "parsed", when(code == HTTP_OK, parse_reply(col("reply")))
    )
    return parsed.withColumns(
        {"status": status, "sentiment": class_name(col("parsed.class_index"))}
    ).drop("parsed")


def asking(
    labeler: Labeler,
    policy: CallPolicy = CallPolicy(),
    batch_size: int = 1000,
    journal_folder: str | None = None,
) -> LabelStep:
    """Build a step that gets `sentiment` from a batch labeler. The job fails unless it returns one class name per text.

    Labels are journaled by text digest as they arrive, so task retries do not request them again. With a
    `journal_folder` dedicated to this labeler, later jobs reuse them too.
    """

    def process_batch(caller: RateLimitedCaller, batch: list[dict]) -> list[dict]:
        labels = [
            str(label).upper()
            for label in caller(labeler, [request["content"] for request in batch])
        ]
        if len(labels) != len(batch):
            raise ValueError(
                f"the labeller gave {len(labels)} labels for {len(batch)} texts"
            )
        if unknown := set(labels).difference(CLASS_NAMES):
            raise ValueError(
                f"the labeller gave labels outside the classes: {sorted(unknown)}"
            )
        return [{"sentiment": label} for label in labels]

    def label_texts(texts: DataFrame) -> DataFrame:
        spark = texts.sparkSession
        journal = Journal(
            spark, journal_folder or scratch_folder(spark, "journal"), _LABEL_FIELDS
        )
        texts = materialize(texts.withColumn("digest", digest("content")), "texts")
        labels = call_with_journal(
            texts.select("digest", "content"),
            ["digest"],
            process_batch,
            journal,
            policy,
            batch_size=batch_size,
        )
        return texts.join(labels.select("digest", "sentiment"), "digest").drop(
            "digest", "content"
        )

    return label_texts


def make_model_label_step(model: Model) -> LabelStep:
    """Build a step that predicts `sentiment` with a model instead of calling the labeler."""
    label_name = class_name(col("sentiment"))
    return lambda texts: classify(texts, "content", model, "sentiment").withColumn(
        "sentiment", label_name
    )


def label_distinct(posts: DataFrame, label_step: LabelStep) -> DataFrame:
    """Replace `content` with its label and occurrence count (`copies`), labeling each distinct text once.

    Labels are materialized before they are joined back, so reusing the result does not call the labeler again.
    """
    texts = (
        posts.groupBy("content")
        .agg(count("*").alias("copies"))
        .withColumn("_text", digest("content"))
    )
    labels = materialize(label_step(texts), "labels")
    keyed_posts = posts.withColumn("_text", digest("content")).drop("content")
    return skew_join(keyed_posts, labels, "_text", "copies").drop("_text")
