"""Scoring staging posts into the product table.

Scoring writes to product first, then marks the staging rows as moved. The product commit records the segments still
pending that update, and every job here processes those first, so a failure between the two writes loses no data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
)

from tonemill.errors import DataError
from tonemill.functions.labels import CLASSES
from tonemill.functions.times import as_utc
from tonemill.operators import moves
from tonemill.operators.keys import key_lookup
from tonemill.operators.scoring import Model, classify
from tonemill.plans.registry import Registry
from tonemill.plans.warehouse import Warehouse, propagate_to_staging
from tonemill.runtime import temporary_tables
from tonemill.sources.versioned import Segment

log = logging.getLogger(__name__)

RESCORE_DAYS = 7

_PENDING_SEGMENTS_KEY = "unmarked"


def product_rows(posts: DataFrame, model: Model) -> DataFrame:
    """Convert staging posts to product rows with predicted sentiment. Table defaults fill the remaining timestamps."""
    projected_df = posts.select(
        col("tweet_id").alias("staging_tweet_id"), "topic", "created_at", "content"
    )
    return classify(projected_df, "content", model, "predicted_sentiment")


def _pending_segments_metadata(segments: Sequence[Segment]) -> dict:
    return {_PENDING_SEGMENTS_KEY: [asdict(segment) for segment in segments]}


def propagate_pending_to_staging(warehouse: Warehouse, now: datetime) -> None:
    """Mark the staging rows for the most recent product write as moved, if that update is still pending."""
    base = warehouse.product.snapshot()
    if pending_segments := [
        Segment(**segment) for segment in base.notes.get(_PENDING_SEGMENTS_KEY, [])
    ]:
        propagate_to_staging(warehouse, now, warehouse.product.read(pending_segments))
        warehouse.product.folder.commit(base, notes=_pending_segments_metadata([]))


def _validate_scored_ids(post_ids: DataFrame, scored_df: DataFrame) -> int:
    """Return the post count, raising DataError unless input and classified IDs match by count and checksum."""
    classified_ids = scored_df.filter(col("predicted_sentiment").isin(*CLASSES)).select(
        "staging_tweet_id", lit(False)
    )
    combined_ids = post_ids.select("tweet_id", lit(True).alias("asked")).union(
        classified_ids
    )
    post_count, total_count, checksum_diff = combined_ids.agg(
        count_if("asked"), count("*"), bit_xor(xxhash64("tweet_id"))
    ).first()
    if total_count != 2 * post_count or checksum_diff:
        raise DataError(
            f"the {total_count - post_count} predictions do not match the {post_count} posts one to one"
        )
    return post_count


def score_unscored(
    warehouse: Warehouse, model: Model | None, now: datetime, unmoved_only: bool = False
) -> int:
    """Score staging posts missing from product and return the number of rows added (0 if there is no model).

    Avoids a full shuffle of either table: checksums verify that moved posts have product rows, and only the rest are
    looked up in product. With `unmoved_only`, the moved flags are trusted and moved posts are not read.
    """
    propagate_pending_to_staging(warehouse, now)
    if model is None:
        log.warning("there is no model to score with")
        return 0
    staging = warehouse.staging
    product = warehouse.product
    base = product.snapshot()
    posts = post_ids = staging.read_open() if unmoved_only else staging.read()
    with temporary_tables(warehouse.spark, "unscored") as materialize_temp:
        if base.segments:
            post_ids = moves.find_unscored_ids(
                posts, product.read(base.segments), materialize_temp, unmoved_only
            )
            with key_lookup(post_ids) as filter_by_keys:
                posts = (
                    filter_by_keys(posts)
                    if unmoved_only
                    else staging.read_found(filter_by_keys)
                )
                staged_segments = product.stage(product_rows(posts, model), now)
        else:
            staged_segments = product.stage(product_rows(posts, model), now)
        scored_count = _validate_scored_ids(post_ids, product.read(staged_segments))
    if scored_count:
        product.folder.commit(
            base, add=staged_segments, notes=_pending_segments_metadata(staged_segments)
        )
        propagate_pending_to_staging(warehouse, now)
    log.info("scored %d posts", scored_count)
    return scored_count


def daily_scoring(
    warehouse: Warehouse, registry: Registry, model_name: str, now: datetime
) -> int:
    """Score posts missing from the product table using the model's current champion."""
    return score_unscored(warehouse, registry.champion(model_name), now)


def rescore(
    warehouse: Warehouse,
    model: Model | None,
    now: datetime,
    days: int | None = RESCORE_DAYS,
) -> None:
    """Rescore posts from the last `days` days (all if None). Existing product rows keep `topic` and `created_at`."""
    propagate_pending_to_staging(warehouse, now)
    if model is None:
        log.warning("there is no model to score with")
        return
    staging = warehouse.staging
    posts = (
        staging.read()
        if days is None
        else staging.read_since(as_utc(now) - timedelta(days=days))
    )
    product = warehouse.product
    base = product.snapshot()
    preserved_columns = ("topic", "created_at")
    with key_lookup(
        posts.select(col("tweet_id").alias("staging_tweet_id"))
    ) as filter_by_keys:
        existing_df = filter_by_keys(product.read(base.segments)).select(
            "staging_tweet_id", struct(*preserved_columns).alias("stored")
        )
        merged_df = product_rows(posts, model).join(
            existing_df, "staging_tweet_id", "left"
        )
        staged_segments = product.stage(
            merged_df.withColumns(
                {name: coalesce(f"stored.{name}", name) for name in preserved_columns}
            ),
            now,
        )
    _validate_scored_ids(posts, product.read(staged_segments))
    product.merge(
        base, staged_segments, notes=_pending_segments_metadata(staged_segments)
    )
    propagate_pending_to_staging(warehouse, now)
