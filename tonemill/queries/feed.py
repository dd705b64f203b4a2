"""Tag and phrase searches on the public feed, and the hourly crawl built on them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import phrases, tags
from tonemill.plans import crawl
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import EXPORT_TIME, Export
from tonemill.sources.lake import RawLake

_TAGS = """(
    SELECT DISTINCT topic, topic_rank, lower(tag) AS tag FROM (SELECT *, unnest(tags) AS tag FROM topic_tags)
    WHERE tag IS NOT NULL)"""
_POST_HASHTAGS = (
    f"(SELECT DISTINCT *, unnest({sql.hashtags('text')}) AS tag FROM feed_posts)"
)


def search_latest_posts(
    spark: SparkSession,
    data_dir: str,
    since: datetime = EXPORT_TIME - timedelta(days=7),
    until: datetime = EXPORT_TIME - timedelta(days=1),
    max_results: int = tags.MAX_RESULTS,
) -> DataFrame:
    """Return the latest posts for each configured tag within the time range [since, until)."""
    export = Export(spark, data_dir)
    return tags.search_latest(
        export.read("feed_posts"), export.read("topic_tags"), since, until, max_results
    )


SEARCH_LATEST_POSTS_SQL = f"""
    SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY created_at DESC, post_id DESC))::INT AS result_no,
           post_id, created_at, text
    FROM {_POST_HASHTAGS} SEMI JOIN {_TAGS} USING (tag)
    WHERE created_at >= '2024-01-24' AND created_at < '2024-01-30'
    QUALIFY result_no <= 20
"""


def search_phrases(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
    max_results: int | None = None,
) -> DataFrame:
    """Return posts that contain a topic name or tag (without the '#') as a substring, ranked newest first."""
    export = Export(spark, data_dir)
    search_terms = phrases.topic_phrases(export.read("topic_tags"))
    return phrases.search_phrases(
        export.read("feed_posts"), search_terms, since, until, max_results
    )


SEARCH_PHRASES_SQL = """
    WITH phrases AS (
        SELECT DISTINCT lower(unnest([topic] || [regexp_replace(tag, '^#', '') FOR tag IN tags])) AS phrase
        FROM topic_tags)
    SELECT phrase, post_id, created_at,
           row_number() OVER (PARTITION BY phrase ORDER BY created_at DESC NULLS LAST, post_id DESC) AS result_no
    FROM (SELECT DISTINCT * FROM feed_posts) JOIN phrases ON phrase <> '' AND contains(lower(text), phrase)
"""


def collect_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest posts per topic and tag from a single crawl of the whole feed."""
    export = Export(spark, data_dir)
    topic_tags = export.read("topic_tags")
    return tags.join_topics(
        tags.search_latest(export.read("feed_posts"), topic_tags), topic_tags
    )


COLLECT_BY_TOPIC_SQL = f"""
    SELECT topic, tag,
           (row_number() OVER (PARTITION BY topic, tag ORDER BY created_at DESC, post_id DESC))::INT AS result_no,
           post_id, created_at, text
    FROM {_POST_HASHTAGS} JOIN {_TAGS} USING (tag) WHERE created_at IS NOT NULL
    QUALIFY result_no <= 20
"""


def post_tag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed post and matching topic, with the matched tags."""
    export = Export(spark, data_dir)
    return tags.topic_matches(export.read("feed_posts"), export.read("topic_tags"))


POST_TAG_MATCHES_SQL = f"""
    SELECT post_id, topic, list(tag ORDER BY tag) AS matched_tags FROM {_POST_HASHTAGS} JOIN {_TAGS} USING (tag) GROUP BY ALL
"""


def tag_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts each configured tag matches, and how many of them match no other tag in its topic."""
    export = Export(spark, data_dir)
    return tags.tag_coverage(export.read("feed_posts"), export.read("topic_tags"))


TAG_YIELD_SQL = f"""
    SELECT topic, tag, count(post_id) AS posts, {sql.count("finders = 1")} AS sole_posts
    FROM (SELECT *, count(post_id) OVER (PARTITION BY topic, post_id) AS finders
          FROM {_TAGS} LEFT JOIN {_POST_HASHTAGS} USING (tag))
    GROUP BY ALL
"""


def hourly_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each hour of the feed into the raw data lake and return the posts written."""
    export = Export(spark, data_dir)
    lake = RawLake(spark, export.sandbox("raw"))
    return crawl.run_hourly_crawl(
        lake, export.read("feed_posts"), export.read("topic_tags"), EXPORT_TIME
    ).posts


HOURLY_CRAWL_SQL = f"""
    WITH hits AS (
        SELECT post_id, date_trunc('hour', created_at) AS run_at, topic, topic_rank, {sql.strip("text")} AS text,
               created_at
        FROM {_POST_HASHTAGS} JOIN {_TAGS} USING (tag) WHERE created_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_at, topic, tag ORDER BY created_at DESC, post_id DESC) <= 20)
    SELECT post_id, run_at, topic, text, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS date_created FROM hits
    QUALIFY row_number() OVER (PARTITION BY run_at, text ORDER BY topic_rank, created_at DESC, post_id DESC) = 1
"""


def frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtags found in at least 2% of a topic's raw posts; those not yet `configured` are crawl candidates."""
    export = Export(spark, data_dir)
    return tags.frequent_hashtags(export.read("raw_posts"), export.read("topic_tags"))


FREQUENT_HASHTAGS_SQL = f"""
    SELECT topic, hashtag, count(*) AS posts, topic_posts,
           bool_or(list_contains([lower(tag) FOR tag IN tags], hashtag)) AS configured
    FROM (SELECT *, unnest({sql.hashtags("text")}) AS hashtag
          FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS topic_posts
                FROM {sql.DISTINCT_RAW_POSTS} JOIN topic_tags USING (topic) WHERE text IS NOT NULL))
    GROUP BY topic, hashtag, topic_posts HAVING 50 * count(*) >= topic_posts
"""
