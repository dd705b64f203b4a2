"""Streaming queries. Each runs over the exported table files until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.telemetry import DURATION_BUCKETS, period_histogram
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import EXPORT_TIME, SERVED_MODEL, Export
from tonemill.queries.scoring import product_after_scoring_sql
from tonemill.sources.schemas import TableSpec
from tonemill.streaming import counters, ingest, posts
from tonemill.streaming.live_table import LiveTable
from tonemill.streaming.runner import StreamOptions


def _stream_options(export: Export) -> StreamOptions:
    return StreamOptions(export.sandbox("checkpoint"))


def _live_table(export: Export, spec: TableSpec) -> LiveTable:
    return LiveTable(export.spark, export.sandbox("live"), spec)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw posts exactly once into an empty staging table and return the table."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    raw_posts = export.stream("raw_posts")
    ingest.stream_ingest(
        warehouse,
        raw_posts,
        export.load_rules(),
        lambda: EXPORT_TIME,
        _stream_options(export),
    ).awaitTermination()
    return warehouse.staging.read(lineage=True).select(
        "seq", "tweet_id", "topic", "content", "created_at", "crawl_at"
    )


# Generated keys are omitted because only their uniqueness is guaranteed, not their values.
STREAMED_POSTS_SQL = f"FROM {sql.loaded(sql.DISTINCT_RAW_POSTS)}"


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts deduplicated by text across crawls. A text is accepted again after a gap of over two hours."""
    export = Export(spark, data_dir)
    state_table = _live_table(export, ingest.DEDUP_SLOTS)
    ingest.stream_dedupe(
        state_table, export.stream("raw_posts"), _stream_options(export)
    ).awaitTermination()
    return ingest.kept_posts(state_table)


STREAM_DEDUPE_SQL = f"""
    FROM (SELECT seq, {sql.strip("text")} AS text, run_at FROM {sql.DISTINCT_RAW_POSTS} WHERE text IS NOT NULL)
    QUALIFY coalesce(run_at > lag(run_at) OVER (PARTITION BY text ORDER BY run_at, seq) + INTERVAL 2 HOUR, true)
"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return running counts of crawled posts per topic and creation hour."""
    export = Export(spark, data_dir)
    table = _live_table(export, counters.HOURLY_COUNTS)
    counters.stream_hourly_counts(
        table, export.stream("raw_posts"), _stream_options(export)
    ).awaitTermination()
    return table.read()


STREAM_HOURLY_COUNTS_SQL = f"""
    SELECT topic, date_trunc('hour', {sql.parse_time("date_created")}) AS hour_start, count(*) AS posts
    FROM {sql.DISTINCT_RAW_POSTS} WHERE topic IS NOT NULL AND hour_start IS NOT NULL GROUP BY ALL
"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unmoved staging posts as they arrive, upsert them into the product table and return the table."""
    export = Export(spark, data_dir)
    product = export.warehouse("product").product
    posts.stream_scoring(
        product,
        export.registry(),
        export.stream("staging_posts"),
        SERVED_MODEL,
        lambda: EXPORT_TIME,
        _stream_options(export),
    ).awaitTermination()
    return product.read()


STREAM_SCORING_SQL = product_after_scoring_sql(
    "FROM staging_posts WHERE NOT moved_to_product"
)


def stream_labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the post and answer streams and return the posts labelled with their latest valid answer."""
    export = Export(spark, data_dir)
    table = _live_table(export, posts.LABELED_EXAMPLES)
    staging = export.stream("staging_posts")
    answers = export.stream("labeler_answers")
    posts.stream_labeled_examples(
        table, staging, answers, _stream_options(export)
    ).awaitTermination()
    return posts.labeled_examples(table)


STREAM_LABELED_EXAMPLES_SQL = f"""
    SELECT tweet_id, content AS text, {sql.CLASS_NAMES}[class_index + 1] AS sentiment, answer_id, answered_at
    FROM staging_posts JOIN {sql.LATEST_LABELS} USING (tweet_id)
"""


def _telemetry_windows(export: Export) -> DataFrame:
    table = _live_table(export, counters.TELEMETRY_WINDOWS)
    counters.stream_telemetry(
        table, export.stream("service_events"), _stream_options(export)
    ).awaitTermination()
    return table.read()


def stream_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return service counters per model version in 30-second tumbling windows."""
    return _telemetry_windows(Export(spark, data_dir)).drop("duration_buckets")


STREAM_TELEMETRY_SQL = f"""
    SELECT time_bucket(INTERVAL 30 SECOND, event_at) AS window_start, coalesce(model_version, 'None') AS model_version,
           count(*) AS requests, {sql.count("outcome IS DISTINCT FROM 'success'")} AS errors,
           coalesce(sum(item_count) FILTER (item_count > 0), 0)::BIGINT AS item_total,
           {sql.count("isfinite(duration_seconds)")} AS timed_requests,
           coalesce(sum(duration_seconds) FILTER (isfinite(duration_seconds)), 0) AS total_seconds
    FROM {sql.DISTINCT_EVENTS} WHERE event_type = 'predict' GROUP BY 1, 2
"""


def stream_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update request duration buckets as events arrive and return the histogram per model version and hour."""
    return period_histogram(_telemetry_windows(Export(spark, data_dir)))


STREAM_DURATION_HISTOGRAM_SQL = f"""
    SELECT date_trunc('hour', event_at) AS period_start, coalesce(model_version, 'None') AS model_version, le,
           {sql.count("duration_seconds <= le::DOUBLE")} AS bucket_count
    FROM {sql.DISTINCT_EVENTS}, unnest({[*map(str, DURATION_BUCKETS), "+Inf"]}) AS bounds(le)
    WHERE event_type = 'predict' AND isfinite(duration_seconds) GROUP BY 1, 2, 3
"""


def stream_sentiment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return sentiment class counts per topic over 24-hour sliding windows."""
    export = Export(spark, data_dir)
    table = _live_table(export, counters.SENTIMENT_WINDOWS)
    counters.stream_sentiment(
        table, export.stream("product_posts"), _stream_options(export)
    ).awaitTermination()
    return table.read()


STREAM_SENTIMENT_DASHBOARD_SQL = f"""
    SELECT topic, time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(back) AS window_start,
           {sql.class_counts("predicted_sentiment")}
    FROM product_posts, range(0, 24, 6) AS steps(back) GROUP BY 1, 2
"""
