"""Streaming jobs that score staging posts into product and join them with the labeller's answers."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tonemill.functions.labels import class_name
from tonemill.operators.labeling import get_valid_answers
from tonemill.plans.registry import Registry
from tonemill.plans.scoring import product_rows
from tonemill.sources.schemas import TableSpec, fields
from tonemill.sources.table import Table
from tonemill.streaming.live_table import LiveTable
from tonemill.streaming.runner import MicroBatch, StreamOptions, start

log = logging.getLogger(__name__)

LABELED_EXAMPLES = TableSpec(
    fields(
        tweet_id="bigint",
        text="string",
        sentiment="string",
        answer_id="bigint",
        answered_at="timestamp_ntz",
        created_at="timestamp_ntz",
    ),
    key=("tweet_id",),
    day_column="created_at",
)


def stream_scoring(
    product: Table,
    registry: Registry,
    posts: DataFrame,
    model_name: str,
    clock: Callable[[], datetime],
    options: StreamOptions,
) -> StreamingQuery:
    """Score and upsert posts not yet moved to product, using the champion model as of the start of each batch.

    Posts that arrive while there is no champion are skipped; the daily scoring job picks them up.
    """

    def score_batch(batch: MicroBatch) -> None:
        model = registry.champion(model_name)
        if model is None:
            log.warning(
                "batch %d is not scored: %s has no champion with weights",
                batch.number,
                model_name,
            )
            return
        staged = product.stage(product_rows(batch.rows.distinct(), model), clock())
        product.merge(product.snapshot(), staged)

    pending_df = posts.filter(~col("moved_to_product")).select(
        "tweet_id", "topic", "created_at", "content"
    )
    return start(pending_df, options, "append", score_batch)


def _merge_examples(entries: DataFrame) -> DataFrame:
    post_aggs = F.max("text").alias("text"), F.max("created_at").alias("created_at")
    latest_label = F.max(struct("answered_at", "answer_id", "sentiment")).alias("label")
    return (
        entries.groupBy("tweet_id")
        .agg(*post_aggs, latest_label)
        .select("tweet_id", "text", "created_at", "label.*")
    )


def stream_labeled_examples(
    examples: LiveTable, posts: DataFrame, answers: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Merge each post with its latest valid answer in a LABELED_EXAMPLES table, regardless of arrival order.

    A stream-stream join would keep every text in state indefinitely, so unmatched rows are stored in the table instead.
    """
    answers_df = get_valid_answers(answers).select("tweet_id", "label.*")
    labels_df = answers_df.select(
        "tweet_id",
        "answered_at",
        "answer_id",
        class_name(col("class_index")).alias("sentiment"),
    )
    texts_df = posts.select("tweet_id", "created_at", col("content").alias("text"))
    return examples.accumulate(
        texts_df.unionByName(labels_df, allowMissingColumns=True),
        _merge_examples,
        options,
    )


def labeled_examples(examples: LiveTable) -> DataFrame:
    """Return the posts that `stream_labeled_examples` has matched with a valid answer."""
    return examples.read().dropna(subset=["text", "sentiment"]).drop("created_at")
