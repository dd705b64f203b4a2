"""Aggregate the product table's sentiment by topic and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    first,
    grouping,
    lit,
    timestamp_add,
    unix_date,
    when,
)

from tonemill.functions.labels import CLASSES, class_counts
from tonemill.functions.times import period_start

COUNT_COLUMNS = ("posts", "negative", "neutral", "positive")


def _count_aggregates() -> list[Column]:
    return [count("*").alias("posts"), *class_counts(col("predicted_sentiment"))]


def daily_counts(product: DataFrame) -> DataFrame:
    """Count total and per-class posts by topic and `created_day`. Unknown classes count only towards `posts`."""
    return product.groupBy(
        "topic", col("created_at").cast("date").alias("created_day")
    ).agg(*_count_aggregates())


def sentiment_rollup(product: DataFrame) -> DataFrame:
    """Roll up `daily_counts` to each `level`: 'topic_day', 'topic' and 'total'. Empty input still yields a total."""
    zero_row = product.sparkSession.range(0, 1, 1, 1).select(
        *(lit(0).cast("bigint").alias(name) for name in COUNT_COLUMNS)
    )
    level = when(grouping("topic") == 1, "total").when(
        grouping("created_day") == 1, "topic"
    )
    return (
        daily_counts(product)
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup("topic", "created_day")
        .agg(
            level.otherwise("topic_day").alias("level"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
        .filter((col("posts") > 0) | (col("level") == "total"))
        .select("level", "topic", "created_day", *COUNT_COLUMNS)
    )


def sentiment_trend(product: DataFrame) -> DataFrame:
    """Compute net sentiment (positive minus negative share) per topic: daily, day-over-day change and rolling 7-day."""
    daily = daily_counts(product.filter(col("predicted_sentiment").isin(*CLASSES)))
    topic_window = Window.partitionBy("topic").orderBy(unix_date("created_day"))
    week_window = topic_window.rangeBetween(-6, 0)
    net_count = col("positive") - col("negative")
    net_sentiment = net_count / col("posts")
    return daily.select(
        "topic",
        "created_day",
        "posts",
        net_sentiment.alias("net_sentiment"),
        (
            net_sentiment - first(net_sentiment).over(topic_window.rangeBetween(-1, -1))
        ).alias("net_change"),
        (F.sum(net_count).over(week_window) / F.sum("posts").over(week_window)).alias(
            "net_7_days"
        ),
    )


def sliding_window_counts(
    product: DataFrame, window_hours: int = 24, slide_hours: int = 6
) -> DataFrame:
    """Count total and per-class posts by topic and sliding window. Supports batch and streaming input."""
    if window_hours % slide_hours:
        raise ValueError("the window must last a whole number of steps")
    latest_start = period_start(col("created_at"), slide_hours * 3600)
    starts = array(
        *(
            timestamp_add("HOUR", lit(-offset), latest_start)
            for offset in range(0, window_hours, slide_hours)
        )
    )
    return (
        product.withColumn("window_start", explode(starts))
        .groupBy("topic", "window_start")
        .agg(*_count_aggregates())
    )
