"""Text cleaning transformations for DataFrames of posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit

from tonemill.functions.cleaning import clean_standard
from tonemill.operators.joins import lookup_join
from tonemill.operators.rows import with_column_no_pushdown
from tonemill.runtime import collect_metadata


def topic_names(topic_tags: DataFrame) -> list[str]:
    """Return the configured topics in rank order. Cleaning removes these names because they leak a post's topic."""
    return [
        topic
        for _, topic in sorted(
            collect_metadata(topic_tags.select("topic_rank", "topic"), "topics")
        )
    ]


def with_content(posts: DataFrame, cleaned_text: Column) -> DataFrame:
    """Add the cleaned text as `content` and drop posts where it is null or empty."""
    return with_column_no_pushdown(posts, "content", cleaned_text).filter(
        col("content") != ""
    )


def clean_and_remove_topic_tags(
    posts: DataFrame, topic_tags: DataFrame, key: str
) -> DataFrame:
    """Apply standard cleaning and remove each post's own topic tags, so models do not learn the search terms."""
    tagged = lookup_join(
        posts, topic_tags.select("topic", "tags"), "topic", "left", spread_by=key
    )
    return with_content(tagged, clean_standard(col("text"), col("tags"))).drop("tags")


def cleaning_report(posts: DataFrame, literals: Sequence[str]) -> DataFrame:
    """Count the input rows and characters per topic, and how many of each standard cleaning removes."""
    lengths = posts.select(
        "topic",
        coalesce(length("text"), lit(0)).alias("before"),
        coalesce(length(clean_standard(col("text"), literals)), lit(0)).alias("after"),
    )
    return lengths.groupBy("topic").agg(
        count("*").alias("rows_in"),
        count_if(col("after") == 0).alias("rows_dropped"),
        F.sum("before").alias("chars_in"),
        F.sum(col("before") - col("after")).alias("chars_removed"),
    )
