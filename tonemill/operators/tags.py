"""Hashtag search over the feed. Each post's hashtags are extracted once and equi-joined to the configured tags."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bitwise_not,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tonemill.functions.text import hashtags
from tonemill.functions.times import format_time, hour_start
from tonemill.operators.dedupe import deduplicate_by_text
from tonemill.operators.joins import BROADCAST_ROWS, lookup_join, weighted_row_count
from tonemill.operators.rows import filter_time_range

MAX_RESULTS = 20


def configured_tags(topic_tags: DataFrame) -> DataFrame:
    """Return one row per topic and distinct lowercase `tag`."""
    tags = array_distinct(transform(array_compact("tags"), lambda tag: lower(tag)))
    return topic_tags.select("topic", "topic_rank", explode(tags).alias("tag"))


def weighted_tag_count(tags: DataFrame) -> int:
    """Return the `weighted_row_count` of the `configured_tags` output."""
    return tags.agg(weighted_row_count(concat("topic", "tag"))).first()[0]


def _match_tags(
    feed: DataFrame, tags: DataFrame, tag_rows: int | None = None
) -> DataFrame:
    post_tags = feed.filter(col("text").contains("#")).withColumn(
        "tag", explode(hashtags("text"))
    )
    return lookup_join(
        post_tags, tags, "tag", spread_by="post_id", lookup_rows=tag_rows
    )


def _latest_n_per_group(
    matches: DataFrame, group_cols: Sequence[str], max_results: int
) -> DataFrame:
    """Return the latest posts per group. Spark also applies the rank limit before the shuffle, limiting hot-tag skew."""
    if not 1 <= max_results <= MAX_RESULTS:
        raise ValueError(
            f"a search returns 1 to {MAX_RESULTS} posts, not {max_results}"
        )
    newest_first = Window.partitionBy(*group_cols).orderBy(
        desc("created_at"), desc("post_id")
    )
    ranked = matches.distinct().withColumn("result_no", row_number().over(newest_first))
    return ranked.filter(col("result_no") <= max_results)


def _with_texts(results: DataFrame, feed: DataFrame) -> DataFrame:
    """Join the text back onto the few result rows, which is cheaper than shuffling it for every candidate."""
    return feed.select("post_id", "text").join(results, "post_id").distinct()


def _filter_by_created_at(
    feed: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    return filter_time_range(
        feed.filter(col("created_at").isNotNull()), "created_at", since, until
    )


def search_latest(
    feed: DataFrame,
    topic_tags: DataFrame,
    since: datetime | None = None,
    until: datetime | None = None,
    max_results: int = MAX_RESULTS,
) -> DataFrame:
    """Return the latest posts for each configured tag, from `since` (inclusive) to `until` (exclusive)."""
    tags = configured_tags(topic_tags)
    feed = _filter_by_created_at(feed, since, until)
    tag_rows = weighted_tag_count(tags)
    latest = _latest_n_per_group(
        _match_tags(feed, tags.select("tag"), tag_rows).drop("text"),
        ["tag"],
        max_results,
    )
    results = _with_texts(
        broadcast(latest) if tag_rows * max_results <= BROADCAST_ROWS else latest, feed
    )
    return results.select("tag", "result_no", "post_id", "created_at", "text")


def join_topics(results: DataFrame, topic_tags: DataFrame) -> DataFrame:
    """Join `search_latest` results to every topic configured with their tag."""
    joined = lookup_join(
        results, configured_tags(topic_tags), "tag", spread_by="post_id"
    )
    return joined.select("topic", *results.columns)


def hourly_hits(
    feed: DataFrame, tags: DataFrame, tag_rows: int, max_results: int = MAX_RESULTS
) -> DataFrame:
    """Return the latest posts, without text, per configured tag and clock hour (`run_at`). Each tag is ranked once."""
    hourly = _filter_by_created_at(feed).withColumn(
        "run_at", hour_start(col("created_at"))
    )
    latest = _latest_n_per_group(
        _match_tags(hourly, tags.select("tag"), tag_rows).drop("text"),
        ["run_at", "tag"],
        max_results,
    )
    return lookup_join(
        latest, tags, "tag", spread_by="post_id", lookup_rows=tag_rows
    ).drop("tag", "result_no")


def build_crawl_records(hits: DataFrame, feed: DataFrame) -> DataFrame:
    """Deduplicate `hourly_hits` by run and text, preferring the first configured topic, then the latest post."""
    latest_first = (col("run_at") - col("created_at")).alias("age"), bitwise_not(
        "post_id"
    ).alias("id_from_top")
    sort_key = struct("topic_rank", *latest_first, "topic")
    deduped = deduplicate_by_text(
        feed.select("post_id", "text").join(hits, "post_id"),
        sort_key,
        within=["run_at"],
    )
    return deduped.select(
        "post_id",
        "run_at",
        "topic",
        "text",
        format_time(col("created_at")).alias("date_created"),
    )


def topic_matches(feed: DataFrame, topic_tags: DataFrame) -> DataFrame:
    """Return one row per post and matching topic, with `matched_tags` sorted by code point."""
    matches = _match_tags(feed, configured_tags(topic_tags))
    return matches.groupBy("post_id", "topic").agg(
        sort_array(collect_set("tag")).alias("matched_tags")
    )


def tag_coverage(feed: DataFrame, topic_tags: DataFrame) -> DataFrame:
    """Count the `posts` each configured tag matches and the `sole_posts` that no other tag in its topic matches."""
    matched = topic_matches(feed, topic_tags).select(
        "topic",
        explode("matched_tags").alias("tag"),
        (size("matched_tags") == 1).alias("sole"),
    )
    all_tags = configured_tags(topic_tags).select(
        "topic", "tag", lit(None).cast("boolean").alias("sole")
    )
    return (
        matched.unionByName(all_tags)
        .groupBy("topic", "tag")
        .agg(count("sole").alias("posts"), count_if("sole").alias("sole_posts"))
    )


def frequent_hashtags(
    hits: DataFrame, topic_tags: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Return exact counts of the hashtags that appear in at least `min_share` of a configured topic's posts."""
    lower_tags = transform(array_compact("tags"), lambda tag: lower(tag))
    topics = topic_tags.select("topic", lower_tags.alias("tags"))
    post_tags = when(col("text").contains("#"), hashtags("text")).alias("hashtags")
    posts = (
        hits.filter(col("text").isNotNull())
        .select("seq", "topic", post_tags)
        .distinct()
    )
    totals = (
        posts.groupBy("topic")
        .agg(count("*").alias("topic_posts"))
        .join(topics, "topic")
    )
    counts = (
        posts.select("topic", explode_outer("hashtags").alias("hashtag"))
        .groupBy("topic", "hashtag")
        .agg(count("hashtag").alias("posts"))
    )
    (topic_rows,) = topics.agg(weighted_row_count(struct("*").cast("string"))).first()
    return (
        lookup_join(
            counts, totals, "topic", spread_by="hashtag", lookup_rows=topic_rows
        )
        .filter(
            col("hashtag").isNotNull()
            & (col("posts") / col("topic_posts") >= min_share)
        )
        .select(
            "topic",
            "hashtag",
            "posts",
            "topic_posts",
            expr("array_contains(tags, hashtag) AS configured"),
        )
    )
