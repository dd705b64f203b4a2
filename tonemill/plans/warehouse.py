"""Warehouse tables and their maintenance jobs: setup, updates, deletes, retention and dashboard refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tonemill.functions.times import as_utc
from tonemill.operators import moves
from tonemill.operators.constraints import validate_table
from tonemill.operators.dashboard import COUNT_COLUMNS, sentiment_rollup
from tonemill.operators.keys import key_lookup
from tonemill.operators.rows import all_equal, update_rows
from tonemill.sources.schemas import (
    PRODUCT,
    RAW_POSTS,
    STAGING,
    TableSpec,
    fields,
    require_columns,
)
from tonemill.sources.storage import Storage
from tonemill.sources.table import Table

log = logging.getLogger(__name__)

RETENTION_DAYS = 7
LAKE_FOLDERS = ("raw", "clean", "dataset")

REJECTS = TableSpec(
    RAW_POSTS.fields + fields(reason="string", reject_id="binary"),
    key=("reject_id",),
    day_column="run_at",
    key_fixes_day=True,
)

DASHBOARD = TableSpec(
    fields(
        level="string",
        topic="string",
        created_day="date",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    ),
    key=("level", "topic", "created_day"),
)


class Warehouse:
    """Tables for cleaned posts (staging), predictions (product), records that failed to load (rejects) and the dashboard."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.staging = Table(spark, f"{root}/staging", STAGING)
        self.product = Table(spark, f"{root}/product", PRODUCT)
        self.rejects = Table(spark, f"{root}/rejects", REJECTS)
        self.dashboard = Table(spark, f"{root}/dashboard", DASHBOARD)

    def posts(self) -> DataFrame:
        """Return the ID, topic, creation time and source `table_name` of every staging and product row."""
        staging = self.staging.read().select(
            lit("staging").alias("table_name"), "tweet_id", "topic", "created_at"
        )
        return staging.union(
            self.product.read().select(
                lit("product"), "staging_tweet_id", "topic", "created_at"
            )
        )

    def describe(self) -> DataFrame:
        """Return the row count and the minimum and maximum ID per table and day."""
        return (
            self.posts()
            .groupBy("table_name", col("created_at").cast("date").alias("created_day"))
            .agg(
                count("*").alias("row_count"),
                F.min("tweet_id").alias("min_id"),
                F.max("tweet_id").alias("max_id"),
            )
        )


def set_up(
    warehouse: Warehouse,
    lake_root: str,
    staging_rows: DataFrame | None = None,
    product_rows: DataFrame | None = None,
) -> None:
    """Create the data lake folders and any missing tables, seeded with the given rows. Existing tables are unchanged."""
    initial_loads = [
        (warehouse.staging, staging_rows),
        (warehouse.product, product_rows),
    ]
    initial_loads = [
        (table, table.read() if df is None else df)
        for table, df in initial_loads
        if not table.exists()
    ]
    for table, df in initial_loads:
        validate_table(df, table.spec)
    for table, df in initial_loads:
        table.overwrite(df)
        log.info("created %s", table.folder.root)
    storage = Storage(warehouse.spark)
    for name in LAKE_FOLDERS:
        storage.make_folder(f"{lake_root}/{name}")


def propagate_to_staging(
    warehouse: Warehouse, now: datetime, product_rows: DataFrame | None = None
) -> None:
    """Mark the staging rows referenced by `product_rows` (default: all product rows) as processed and moved."""
    product = warehouse.product.read() if product_rows is None else product_rows
    with key_lookup(moves.staging_keys(product)) as find_scored:
        warehouse.staging.rewrite(
            find=find_scored, change=lambda df: moves.mark_moved(df, product, now)
        )


def _build_predicate(conditions: Mapping[str, object]) -> Column:
    if not conditions:
        raise ValueError(
            "refusing to change a whole table: give at least one condition"
        )
    return all_equal(conditions)


def _validate_update_values(table: Table, values: Mapping[str, object]) -> None:
    for field in table.spec.fields:
        if field.name in values and (
            field.name in table.spec.key
            or (field.required and values[field.name] is None)
        ):
            raise ValueError(f"{field.name} cannot be set to {values[field.name]!r}")


def update_where(
    table: Table,
    conditions: Mapping[str, object],
    values: Mapping[str, object],
    now: datetime,
) -> None:
    """Set `values` and `updated_at` on the rows that match all equality conditions."""
    _validate_update_values(table, values)
    predicate = _build_predicate(conditions)
    table.rewrite(
        find=lambda df: df.filter(predicate),
        change=lambda df: update_rows(df, predicate, values, now),
    )


def correct_product_where(
    warehouse: Warehouse,
    conditions: Mapping[str, object],
    values: Mapping[str, object],
    now: datetime,
) -> None:
    """Update the product rows that match all equality conditions and mark their staging rows as moved.

    Staging is updated first: updated product rows may no longer match the conditions, so a retry would miss them.
    """
    _validate_update_values(warehouse.product, values)
    corrected = update_rows(
        warehouse.product.read().filter(_build_predicate(conditions)),
        lit(True),
        values,
        now,
    )
    propagate_to_staging(warehouse, now, corrected)
    update_where(warehouse.product, conditions, values, now)


def delete_product_where(
    warehouse: Warehouse, conditions: Mapping[str, object]
) -> None:
    """Delete the product rows that match all equality conditions, leaving staging unchanged."""
    warehouse.product.delete_where(_build_predicate(conditions))


def delete_staging_where(
    warehouse: Warehouse, conditions: Mapping[str, object]
) -> None:
    """Delete the staging rows that match all equality conditions, cascading to product first to avoid orphaned rows."""
    predicate = _build_predicate(conditions)
    rows_to_delete = warehouse.staging.read().filter(predicate)
    warehouse.product.delete_keys(
        rows_to_delete.select(col("tweet_id").alias("staging_tweet_id"))
    )
    warehouse.staging.delete_where(predicate)


def apply_retention(
    warehouse: Warehouse,
    now: datetime,
    days_to_keep: int = RETENTION_DAYS,
    date_column: str = "created_at",
    tables: Sequence[str] = ("product", "staging"),
) -> None:
    """Delete rows dated before midnight `days_to_keep` days ago, cascading staging deletes to product.

    Product rows are deleted first, so an interrupted run leaves no orphans and a retry still finds the expired
    staging rows. Daily partitions fragmented by hourly loads are compacted afterwards.
    """
    if days_to_keep < 0 or not tables or not set(tables) <= {"product", "staging"}:
        raise ValueError(
            "retention applies to 'product' and 'staging' and keeps zero or more days"
        )
    for name in tables:
        require_columns(getattr(warehouse, name).read([]), date_column)
    cutoff = as_utc(now).date() - timedelta(days=days_to_keep)
    expired_staging_keys = None
    if "staging" in tables:
        expired_staging_keys = warehouse.staging.read_before(
            date_column, cutoff
        ).select(col("tweet_id").alias("staging_tweet_id"))
    if "product" in tables:
        warehouse.product.delete_before(date_column, cutoff, expired_staging_keys)
    else:
        warehouse.product.delete_keys(expired_staging_keys)
    if "staging" in tables:
        warehouse.staging.delete_before(date_column, cutoff)
    for name in (*tables, "rejects"):
        getattr(warehouse, name).compact()
    log.info(
        "deleted the rows of %s with %s before %s",
        " and ".join(tables),
        date_column,
        cutoff,
    )


def refresh_dashboard(warehouse: Warehouse) -> None:
    """Overwrite the dashboard table with the rollup of the product table."""
    warehouse.dashboard.overwrite(sentiment_rollup(warehouse.product.read()))
