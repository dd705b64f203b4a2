"""Queries that read, reconcile and modify the staging and product tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonemill.operators import moves
from tonemill.operators.rows import select_rows
from tonemill.plans import warehouse as jobs
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import EXPORT_TIME, TABLES, Export

TOPIC = "Zorvane Derby"
UNMOVED_OF_TOPIC = {"topic": TOPIC, "moved_to_product": False}
MOVED_OF_TOPIC = {"topic": TOPIC, "moved_to_product": True}
REQUEUE_VALUES = {"moved_to_product": False, "moved_at": None}
NEUTRAL_OF_TOPIC = {"topic": TOPIC, "predicted_sentiment": 1}
RETIRED_TOPIC = "Retired Plovane Poll"
RETENTION_TIME = EXPORT_TIME - timedelta(minutes=1)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables and lake folders, load the exported data and return row counts per table and day."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse()
    jobs.set_up(
        warehouse,
        export.sandbox("lake"),
        export.read("staging_posts"),
        export.read("product_posts"),
    )
    return warehouse.describe()


def _union_tables_sql(staging: str, product: str) -> str:
    return f"""(
        SELECT 'staging' AS table_name, tweet_id, topic, created_at FROM {staging}
        UNION ALL SELECT 'product', staging_tweet_id, topic, created_at FROM {product})"""


WAREHOUSE_SETUP_SQL = f"""
    SELECT table_name, created_at::DATE AS created_day, count(*) AS row_count, min(tweet_id) AS min_id,
           max(tweet_id) AS max_id
    FROM {_union_tables_sql("staging_posts", "product_posts")} GROUP BY ALL
"""


def read_staging_filtered(
    spark: SparkSession,
    data_dir: str,
    table: str = "staging_posts",
    columns: Sequence[str] = ("tweet_id", "content", "created_at"),
    conditions: Mapping[str, object] = UNMOVED_OF_TOPIC,
    predicate: (
        str | None
    ) = "created_at >= TIMESTAMP_NTZ '2024-01-24 00:00:00' OR length(content) > 280",
    limit: int = 0,
) -> DataFrame:
    """Read a table with a projection and filters. Defaults to one topic's unmoved posts that are recent or long."""
    return select_rows(
        Export(spark, data_dir).read(table),
        columns,
        conditions,
        predicate,
        limit,
        TABLES[table].key,
    )


READ_STAGING_FILTERED_SQL = f"""
    SELECT tweet_id, content, created_at FROM staging_posts
    WHERE topic = '{TOPIC}' AND NOT moved_to_product AND (created_at >= '2024-01-24' OR length(content) > 280)
"""


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staging and product tables by id to find unscored posts, incomplete moves and orphaned rows."""
    export = Export(spark, data_dir)
    return moves.reconcile(export.read("staging_posts"), export.read("product_posts"))


WAREHOUSE_RECONCILIATION_SQL = """
    SELECT coalesce(tweet_id, staging_tweet_id) AS tweet_id,
           CASE WHEN tweet_id IS NULL THEN 'orphan'
                WHEN staging_tweet_id IS NULL THEN if(moved_to_product, 'product_missing', 'unscored')
                ELSE if(moved_to_product, 'in_step', 'flag_missing') END AS state,
           s.topic <> p.topic OR s.created_at <> p.created_at AS fields_differ
    FROM staging_posts AS s FULL JOIN product_posts AS p ON tweet_id = staging_tweet_id
"""


def propagate_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark staging rows with a matching product row as processed and moved, and return the staging table."""
    warehouse = Export(spark, data_dir).warehouse("staging", "product")
    jobs.propagate_to_staging(warehouse, EXPORT_TIME)
    return warehouse.staging.read()


PROPAGATE_TO_STAGING_SQL = f"""
    SELECT s.* REPLACE (true AS processed_done, true AS moved_to_product, p.processed_at AS processed_at,
                        p.processed_at AS moved_at, {sql.NOW} AS updated_at)
    FROM staging_posts AS s JOIN product_posts AS p ON tweet_id = staging_tweet_id
    UNION ALL FROM staging_posts ANTI JOIN product_posts ON tweet_id = staging_tweet_id
"""


def update_staging_where(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, object] = MOVED_OF_TOPIC,
    values: Mapping[str, object] = REQUEUE_VALUES,
) -> DataFrame:
    """Update matching staging rows and return the table. By default, requeue one topic's moved posts."""
    staging = Export(spark, data_dir).warehouse("staging").staging
    jobs.update_where(staging, conditions, values, EXPORT_TIME)
    return staging.read()


_SELECTED = f"(topic = '{TOPIC}' AND moved_to_product)"

UPDATE_STAGING_WHERE_SQL = f"""
    FROM staging_posts WHERE NOT {_SELECTED}
    UNION ALL SELECT * REPLACE (false AS moved_to_product, NULL AS moved_at, {sql.NOW} AS updated_at)
              FROM staging_posts WHERE {_SELECTED}
"""


def delete_staging_where(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, object] = MOVED_OF_TOPIC,
) -> DataFrame:
    """Cascade-delete staging rows (by default one topic's moved posts) and return both tables' remaining rows."""
    warehouse = Export(spark, data_dir).warehouse("staging", "product")
    jobs.delete_staging_where(warehouse, conditions)
    return warehouse.posts().drop("created_at")


def _remaining_rows_sql(delete_condition: str, product_filter: str = "true") -> str:
    deleted_ids = f"(SELECT tweet_id FROM staging_posts WHERE {delete_condition})"
    return _union_tables_sql(
        f"staging_posts WHERE NOT {delete_condition}",
        f"product_posts WHERE {product_filter} AND staging_tweet_id NOT IN {deleted_ids}",
    )


DELETE_STAGING_WHERE_SQL = (
    f"SELECT table_name, tweet_id, topic FROM {_remaining_rows_sql(_SELECTED)}"
)


def correct_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel one topic's neutral product rows as negative, delete those of a retired topic and return both tables."""
    warehouse = Export(spark, data_dir).warehouse("staging", "product")
    jobs.correct_product_where(
        warehouse, NEUTRAL_OF_TOPIC, {"predicted_sentiment": 0}, EXPORT_TIME
    )
    jobs.delete_product_where(warehouse, {"topic": RETIRED_TOPIC})
    common_columns = [
        "tweet_id",
        "topic",
        "predicted_sentiment",
        "created_at",
        "updated_at",
        "processed_at",
    ]
    status_columns = ["processed_done", "moved_to_product", "moved_at"]
    staging = warehouse.staging.read().select(
        lit("staging").alias("table_name"), *common_columns, *status_columns
    )
    product = warehouse.product.read().withColumnRenamed("staging_tweet_id", "tweet_id")
    return staging.unionByName(
        product.withColumn("table_name", lit("product")), allowMissingColumns=True
    )


CORRECT_PRODUCT_ROWS_SQL = f"""
    WITH judged AS (SELECT *, topic = '{TOPIC}' AND predicted_sentiment = 1 AS corrected FROM product_posts)
    SELECT 'staging' AS table_name, tweet_id, s.topic, s.predicted_sentiment, s.created_at,
           if(corrected, {sql.NOW}, s.updated_at) AS updated_at,
           coalesce(p.processed_at, s.processed_at) AS processed_at,
           coalesce(corrected, s.processed_done) AS processed_done,
           coalesce(corrected, s.moved_to_product) AS moved_to_product, coalesce(p.processed_at, s.moved_at) AS moved_at
    FROM staging_posts AS s LEFT JOIN (FROM judged WHERE corrected) AS p ON tweet_id = staging_tweet_id
    UNION ALL
    SELECT 'product', staging_tweet_id, topic, if(corrected, 0, predicted_sentiment), created_at,
           if(corrected, {sql.NOW}, updated_at), processed_at, NULL, NULL, NULL
    FROM judged WHERE topic <> '{RETIRED_TOPIC}'
"""


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seven-day retention policy as of one minute before the export and return the remaining rows."""
    warehouse = Export(spark, data_dir).warehouse("staging", "product")
    jobs.apply_retention(warehouse, RETENTION_TIME)
    return warehouse.posts()


_EXPIRED = "(created_at < '2024-01-23')"

DAILY_RETENTION_SQL = f"FROM {_remaining_rows_sql(_EXPIRED, f'NOT {_EXPIRED}')}"
