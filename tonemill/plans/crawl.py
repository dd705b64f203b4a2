"""Hourly crawl from the feed into the raw lake."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonemill.errors import DataError
from tonemill.functions.times import format_time, time_literal
from tonemill.operators.tags import (
    MAX_RESULTS,
    configured_tags,
    build_crawl_records,
    hourly_hits,
    weighted_tag_count,
)
from tonemill.plans.ingest import filter_by_hours
from tonemill.runtime import materialize, observe_metrics, value_counts
from tonemill.sources.lake import RawLake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrawlResult:
    """A crawl's deduplicated posts and summary counts."""

    posts: DataFrame
    hits_per_topic: dict[str, int]
    posts_per_run: dict[datetime, int]


def run_hourly_crawl(
    lake: RawLake,
    feed: DataFrame,
    topic_tags: DataFrame,
    now: datetime,
    run_hours: Sequence[datetime] = (),
    max_results: int = MAX_RESULTS,
) -> CrawlResult:
    """Search each topic's tags in `run_hours` (default: all hours) and publish posts deduplicated by run and text.

    Summary counts are collected as observed metrics while the hits and posts are materialized.
    """
    feed = filter_by_hours(feed, "created_at", run_hours)
    tags = configured_tags(topic_tags)
    if not (tag_count := weighted_tag_count(tags)):
        raise DataError("no tags are configured")
    hits, hit_metrics = observe_metrics(
        hourly_hits(feed, tags, tag_count, max_results), topics=value_counts("topic")
    )
    # Materializing the hits gives Spark their size, so it can broadcast them in the join with the feed if they are small.
    posts, post_metrics = observe_metrics(
        build_crawl_records(materialize(hits, "hits"), feed),
        runs=value_counts(format_time(col("run_at"))),
    )
    posts = materialize(posts, "crawl")
    hits_per_topic = dict(sorted(hit_metrics.get["topics"]))
    posts_per_run = {
        datetime.fromisoformat(run): count
        for run, count in sorted(post_metrics.get["runs"])
    }
    lake.add_unique(posts.withColumn("date_scrape", format_time(time_literal(now))))
    log.info("hits per topic: %s", hits_per_topic)
    log.info(
        "unique posts per run: %s",
        {run.isoformat(): count for run, count in posts_per_run.items()},
    )
    return CrawlResult(posts, hits_per_topic, posts_per_run)
