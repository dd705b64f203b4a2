"""Streaming event-time counts, using the same aggregations as the batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tonemill.functions.times import hour_start, parse_time, period_start
from tonemill.operators.dashboard import COUNT_COLUMNS, sliding_window_counts
from tonemill.operators.rows import with_column_no_pushdown
from tonemill.operators.telemetry import WINDOW_SECONDS, window_counters
from tonemill.sources.schemas import TableSpec, fields
from tonemill.streaming.live_table import LiveTable
from tonemill.streaming.runner import EVENT_TIME, StreamOptions, deduplicate_stream

HOURLY_COUNTS = TableSpec(
    fields(topic="string", hour_start="timestamp_ntz", posts="bigint"),
    key=("topic", "hour_start"),
    day_column="hour_start",
    key_fixes_day=True,
)

TELEMETRY_WINDOWS = TableSpec(
    fields(
        window_start="timestamp_ntz",
        model_version="string",
        requests="bigint",
        errors="bigint",
        item_total="bigint",
        timed_requests="bigint",
        total_seconds="double",
        duration_buckets="array<bigint>",
    ),
    key=("window_start", "model_version"),
    day_column="window_start",
    key_fixes_day=True,
)

SENTIMENT_WINDOWS = TableSpec(
    fields(
        topic="string",
        window_start="timestamp_ntz",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    ),
    key=("topic", "window_start"),
    day_column="window_start",
    key_fixes_day=True,
)


def stream_hourly_counts(
    counts: LiveTable, hits: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Count hits by topic and post creation hour, which may be weeks before the crawl run."""
    parsed_df = with_column_no_pushdown(
        hits.filter(isnotnull("topic")), "created_at", parse_time(col("date_created"))
    )
    posts_df = parsed_df.filter(isnotnull("created_at")).select(
        "seq", "run_at", "topic", "created_at"
    )
    deduped_df = deduplicate_stream(posts_df, "seq", col("run_at"), options.max_delay)
    hourly_groups = deduped_df.groupBy(
        "topic", hour_start(col("created_at")).alias("hour_start")
    )
    return counts.follow(hourly_groups.agg(count("*").alias("posts")), options)


def stream_telemetry(
    counters: LiveTable, events: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Aggregate the service's request, error, item and latency metrics by model version and 30-second window."""
    requests_df = events.filter(col("event_type") == "predict").drop(
        "replica_name", "event_type", "predictions"
    )
    # Event time is truncated to the window start, up to one window earlier, so extend the watermark delay to match.
    max_delay = options.max_delay and f"{options.max_delay} {WINDOW_SECONDS} seconds"
    deduped_df = deduplicate_stream(
        requests_df,
        "event_id",
        period_start(col("event_at"), WINDOW_SECONDS),
        max_delay,
    )
    return counters.follow(
        window_counters(deduped_df, by=[EVENT_TIME] if max_delay else []), options
    )


def stream_sentiment(
    windows: LiveTable, product: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Count posts by topic and sentiment class over 24-hour windows that slide every six hours."""
    return windows.follow(sliding_window_counts(product), options)
