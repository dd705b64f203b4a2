"""Text deduplication. Texts are compared after stripping leading and trailing whitespace.

All aggregations use map-side partial aggregation, so a heavily duplicated text shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    min_by,
    struct,
    timestamp_add,
    unix_date,
    when,
    xxhash64,
)

from tonemill.functions.text import digest, strip
from tonemill.functions.times import period_start

QUIET_PERIOD = timedelta(hours=2)

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _strip_texts(posts: DataFrame) -> DataFrame:
    return posts.filter(col("text").isNotNull()).withColumn("text", strip("text"))


def deduplicate_by_text(
    posts: DataFrame, order_by: Column | str = "seq", within: Sequence[str] = ()
) -> DataFrame:
    """Return the first post per text in each `within` group, with its text stripped."""
    value_columns = [name for name in posts.columns if name not in ("text", *within)]
    first_posts = (
        _strip_texts(posts)
        .groupBy("text", *within)
        .agg(min_by(struct(*value_columns), order_by).alias("_first"))
    )
    return first_posts.select(
        *(
            col("_first")[name].alias(name) if name in value_columns else name
            for name in posts.columns
        )
    )


def deduplicate_with_counts(hits: DataFrame) -> DataFrame:
    """Return the lowest-`seq` hit per text, with its text stripped and the distinct `seq` count as `copies`.

    Counting uses digests instead of texts, and both join sides are partitioned by digest, so texts are shuffled once.
    """
    keyed = _strip_texts(hits).select(
        digest("text").alias("digest"), "seq", struct(*hits.columns).alias("hit")
    )
    first_hits = keyed.groupBy("digest").agg(min_by("hit", "seq").alias("hit"))
    copy_counts = keyed.groupBy("digest").agg(count_distinct("seq").alias("copies"))
    return first_hits.join(copy_counts, "digest").select("hit.*", "copies")


def crawl_counts(hits: DataFrame) -> DataFrame:
    """Count hits, distinct texts and posts remaining after per-run deduplication, by run and topic."""
    per_text = (
        hits.select("seq", "run_at", "topic", digest(strip("text")).alias("digest"))
        .distinct()
        .groupBy("run_at", "topic", "digest")
        .agg(count("*").alias("hits"), F.min("seq").alias("seq"))
    )
    is_first_in_run = col("seq") == F.min("seq").over(
        Window.partitionBy("digest", "run_at")
    )
    return (
        per_text.withColumn("kept", is_first_in_run & col("digest").isNotNull())
        .groupBy("run_at", "topic")
        .agg(
            F.sum("hits").alias("hits"),
            count("digest").alias("distinct_texts"),
            count_if("kept").alias("kept_posts"),
        )
    )


def assign_time_buckets(hits: DataFrame, quiet: timedelta = QUIET_PERIOD) -> DataFrame:
    """Emit each hit, keyed by text `digest`, to its time bucket (`slot`) and as `seen_before` to the next bucket.

    Bucket width equals the session gap `quiet`. Only a bucket's first hit can start a session, and only the previous
    bucket's last hit can prevent that, so each bucket can be evaluated independently, regardless of arrival order.
    """
    gap_seconds = int(quiet.total_seconds())
    is_current_bucket = col("ahead") == 0
    exploded = (
        _strip_texts(hits)
        .withColumn("digest", digest("text"))
        .withColumn("ahead", explode(lit([0, gap_seconds])))
    )
    bucket = timestamp_add(
        "SECOND", col("ahead"), period_start(col("run_at"), gap_seconds)
    ).alias("slot")
    hit_columns = (
        when(is_current_bucket, col(name)).alias(name)
        for name in ("run_at", "seq", "text")
    )
    return exploded.select(
        bucket,
        "digest",
        *hit_columns,
        when(~is_current_bucket, col("run_at")).alias("seen_before"),
    )


def fold_slots(entries: DataFrame, quiet: timedelta = QUIET_PERIOD) -> DataFrame:
    """Reduce to the first hit per bucket and text, setting `opens_burst` if it starts a session (gap > `quiet`)."""
    first_hit = F.min(when(isnotnull("text"), struct("run_at", "seq", "text"))).alias(
        "first"
    )
    buckets = entries.groupBy("slot", "digest").agg(
        first_hit, F.max("seen_before").alias("seen_before")
    )
    within_gap = col("first.run_at") <= timestamp_add(
        "SECOND", lit(int(quiet.total_seconds())), "seen_before"
    )
    starts_session = isnotnull("first") & ~within_gap.eqNullSafe(True)
    return buckets.select(
        "slot", "digest", "first.*", "seen_before", starts_session.alias("opens_burst")
    )


def deduplicate_by_session(
    hits: DataFrame, quiet: timedelta = QUIET_PERIOD
) -> DataFrame:
    """Return the first hit per text and session. A gap longer than `quiet` starts a new session for that text."""
    return (
        fold_slots(assign_time_buckets(hits, quiet), quiet)
        .filter("opens_burst")
        .select("seq", "text", "run_at")
    )


def _estimate_cardinality(sketch: str) -> Column:
    """Estimate the distinct count. The self-union makes it depend only on the sketch's registers, not input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_distinct_texts(hits: DataFrame, days: int = 7) -> DataFrame:
    """Count hits per topic and day, with HyperLogLog estimates of distinct texts for that day and the trailing `days`.

    The trailing estimate merges the daily sketches, so the hits are read once and only sketches are shuffled.
    """
    daily = (
        hits.filter(col("topic").isNotNull() & col("text").isNotNull())
        .groupBy("topic", col("run_at").cast("date").alias("run_day"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64(strip("text")), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    trailing_window = (
        Window.partitionBy("topic")
        .orderBy(unix_date("run_day"))
        .rangeBetween(1 - days, 0)
    )
    weekly = daily.withColumn("merged", hll_union_agg("sketch").over(trailing_window))
    estimates = _estimate_cardinality("sketch").alias(
        "day_texts"
    ), _estimate_cardinality("merged").alias("week_texts")
    return weekly.select("topic", "run_day", "records", *estimates)
