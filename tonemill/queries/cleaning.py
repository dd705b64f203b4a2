"""Queries that apply each text cleaning mode to the raw posts. Redelivered records are deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.functions.cleaning import clean_light, clean_standard, clean_strict
from tonemill.operators import cleaning
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import Export

STOP_WORDS = ("the", "a", "and", "of", "to")


def _read_distinct_raw_posts(export: Export, *columns: str) -> DataFrame:
    return export.read("raw_posts").select("seq", "text", *columns).distinct()


def _resolve_literals(export: Export, literals: Sequence[str] | None) -> Sequence[str]:
    return (
        cleaning.topic_names(export.read("topic_tags"))
        if literals is None
        else literals
    )


def clean_posts(
    spark: SparkSession, data_dir: str, literals: Sequence[str] | None = None
) -> DataFrame:
    """Apply the standard cleaning used for staging: lowercase and remove emoji, topic names, URLs and punctuation."""
    export = Export(spark, data_dir)
    content = clean_standard(col("text"), _resolve_literals(export, literals))
    return cleaning.with_content(_read_distinct_raw_posts(export), content).select(
        "seq", "content"
    )


CLEAN_POSTS_SQL = f"SELECT seq, content FROM {sql.with_clean_content(sql.DISTINCT_RAW_POSTS)} WHERE content <> ''"


def clean_posts_light(
    spark: SparkSession, data_dir: str, literals: Sequence[str] | None = None
) -> DataFrame:
    """Remove emoji, topic names, line breaks and short URLs from raw posts, preserving case and punctuation."""
    export = Export(spark, data_dir)
    content = clean_light(col("text"), _resolve_literals(export, literals))
    return cleaning.with_content(_read_distinct_raw_posts(export), content).select(
        "seq", "content"
    )


_ONE_LINE = sql.regexp_replace_all(
    sql.remove_literals(sql.regexp_replace_all("text", sql.EMOJI), "names"),
    r"[\n\r]",
    " ",
)

CLEAN_POSTS_LIGHT_SQL = f"""
    SELECT seq, {sql.strip(sql.regexp_replace_all(_ONE_LINE, f"https://t.co/[{sql.WORD}]+"))} AS content
    FROM (SELECT *, (SELECT list(topic ORDER BY topic_rank) FROM topic_tags) AS names FROM {sql.DISTINCT_RAW_POSTS})
    WHERE content <> ''
"""


def clean_posts_strict(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Normalize raw posts to plain words for training. Rows with null or empty content are kept."""
    return _read_distinct_raw_posts(Export(spark, data_dir)).select(
        "seq", clean_strict(col("text"), stop_words).alias("content")
    )


CLEAN_POSTS_STRICT_SQL = rf"""
    SELECT seq, lower(text)
        .regexp_replace('[\x{{2600}}-\x{{27BF}}\x{{1F1E6}}-\x{{1F1FF}}\x{{1F300}}-\x{{1F64F}}\x{{1F680}}-\x{{1FAFF}}]',
                        '', 'g')
        .regexp_replace('(https?://|www\.)[^{sql.SPACE}]+', '', 'g')
        .regexp_replace('[\x{{FE0E}}\x{{FE0F}}\x{{200D}}]', '', 'g')
        .regexp_replace('#[{sql.WORD}]+', '', 'g')
        .regexp_replace('@[{sql.WORD}]+', '', 'g')
        .regexp_extract_all('[{sql.WORD}]+|[^{sql.WORD}]+')
        .list_filter(lambda run: NOT regexp_full_match(run, '\p{{Nd}}+'))
        .array_to_string('')
        .regexp_replace('[{sql.SPACE}]+', ' ', 'g')
        .regexp_replace('[[:punct:]]', '', 'g')
        .string_split(' ')
        .list_filter(lambda word: word NOT IN ('', 'the', 'a', 'and', 'of', 'to'))
        .array_to_string(' ')
        .regexp_replace('[^\p{{L}}\p{{M}}\p{{N}}\p{{Z}}]', '', 'g')
        .trim(' ') AS content
    FROM {sql.DISTINCT_RAW_POSTS}
"""


def clean_posts_own_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw posts like `clean_posts`, but remove the hashtags used to crawl each post's topic instead of topic names."""
    export = Export(spark, data_dir)
    cleaned = cleaning.clean_and_remove_topic_tags(
        _read_distinct_raw_posts(export, "topic"), export.read("topic_tags"), "seq"
    )
    return cleaned.select("seq", "content")


CLEAN_POSTS_OWN_TAGS_SQL = f"""
    SELECT seq, {sql.clean_standard("text", "[lower(tag) FOR tag IN tags IF tag IS NOT NULL]")} AS content
    FROM {sql.DISTINCT_RAW_POSTS} LEFT JOIN topic_tags USING (topic)
    WHERE content <> ''
"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows and characters removed by standard cleaning for each topic."""
    export = Export(spark, data_dir)
    return cleaning.cleaning_report(
        _read_distinct_raw_posts(export, "topic"), _resolve_literals(export, None)
    )


CLEANING_REPORT_SQL = f"""
    SELECT topic, count(*) AS rows_in, {sql.count("coalesce(content, '') = ''")} AS rows_dropped,
           coalesce(sum(length(text)), 0)::BIGINT AS chars_in,
           coalesce(sum(length(text) - length(content)), 0)::BIGINT AS chars_removed
    FROM {sql.with_clean_content(sql.DISTINCT_RAW_POSTS)} GROUP BY topic
"""
