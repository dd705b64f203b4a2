"""Dashboard queries that aggregate sentiment by topic and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.operators import dashboard
from tonemill.plans.backfill import backfill
from tonemill.plans.warehouse import refresh_dashboard
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import EXPORT_TIME, SERVED_MODEL, Export


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the dashboard table: class counts by topic and day, with topic subtotals and a grand total."""
    warehouse = Export(spark, data_dir).warehouse("product")
    refresh_dashboard(warehouse)
    return warehouse.dashboard.read()


SENTIMENT_ROLLUP_SQL = f"""
    SELECT CASE grouping(topic, created_day) WHEN 0 THEN 'topic_day' WHEN 1 THEN 'topic' ELSE 'total' END AS level,
           topic, created_day, {sql.class_counts("predicted_sentiment")}
    FROM (SELECT *, created_at::DATE AS created_day FROM product_posts) GROUP BY ROLLUP (topic, created_day)
"""


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net sentiment per topic, with its day-over-day change and rolling seven-day value."""
    return dashboard.sentiment_trend(Export(spark, data_dir).read("product_posts"))


SENTIMENT_TREND_SQL = """
    WITH daily AS (
        SELECT topic, created_at::DATE AS created_day, count(*) AS posts, sum(predicted_sentiment - 1) AS balance
        FROM product_posts WHERE predicted_sentiment IN (0, 1, 2) GROUP BY ALL)
    SELECT topic, created_day, posts, balance / posts AS net_sentiment,
           balance / posts - (SELECT balance / posts FROM daily
                              WHERE topic = today.topic AND created_day = today.created_day - 1) AS net_change,
           (SELECT sum(balance) / sum(posts) FROM daily
            WHERE topic = today.topic AND created_day BETWEEN today.created_day - 6 AND today.created_day) AS net_7_days
    FROM daily AS today
"""


def raw_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from the raw posts and return the dashboard counts by topic and day."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    backfill(
        warehouse,
        export.registry(),
        export.read("raw_posts"),
        export.load_rules(),
        SERVED_MODEL,
        EXPORT_TIME,
    )
    return warehouse.dashboard.read().filter(col("level") == "topic_day").drop("level")


RAW_TO_DASHBOARD_SQL = f"""
    SELECT topic, created_at::DATE AS created_day, {sql.class_counts("predicted")}
    FROM {sql.scored(sql.loaded(sql.FIRST_IN_RUN), "content")} GROUP BY ALL
"""
