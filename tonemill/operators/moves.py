"""Reconcile the staging and product tables. Both join keys are unique, so all joins here are one-to-one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tonemill.operators.keys import key_lookup
from tonemill.operators.rows import update_rows
from tonemill.parallelism import is_broadcastable
from tonemill.runtime import Materializer

# Number of hash buckets per day. Staging and product are compared by each bucket's row count and id checksum.
CELLS_PER_DAY = 4096


def staging_keys(product: DataFrame) -> DataFrame:
    return product.select(col("staging_tweet_id").alias("tweet_id"))


def unscored(staging: DataFrame, product: DataFrame) -> DataFrame:
    """Return the staging rows that have no product row, regardless of their status flags."""
    return staging.join(staging_keys(product), "tweet_id", "left_anti")


def _bucket_id() -> Column:
    day = unix_date(col("created_at").cast("date")).cast("bigint")
    return (day * CELLS_PER_DAY + pmod(F.hash("tweet_id"), lit(CELLS_PER_DAY))).alias(
        "cell"
    )


def find_mismatched_buckets(staging: DataFrame, product: DataFrame) -> DataFrame:
    """Return buckets whose moved posts do not match their product rows. Each task emits at most one row per bucket."""
    moved = staging.filter("moved_to_product").select(
        "tweet_id", "created_at", lit(True).alias("staged")
    )
    combined = moved.union(product.select("staging_tweet_id", "created_at", lit(False)))
    staged_count = count_if("staged")
    checksum = bit_xor(xxhash64("tweet_id"))
    is_mismatched = (staged_count > 0) & (
        (count("*") != 2 * staged_count) | (checksum != 0)
    )
    return (
        combined.groupBy(_bucket_id())
        .agg(is_mismatched.alias("differs"))
        .filter("differs")
        .select("cell")
    )


def find_candidate_ids(
    staging: DataFrame, product: DataFrame, materialize: Materializer
) -> DataFrame:
    """Materialize the ids of posts that may lack a product row: unmoved posts and those in mismatched buckets."""
    with key_lookup(
        materialize(find_mismatched_buckets(staging, product))
    ) as filter_by_bucket:
        moved = filter_by_bucket(
            staging.filter("moved_to_product").select("tweet_id", _bucket_id())
        ).select("tweet_id")
        return materialize(
            staging.filter(~col("moved_to_product")).select("tweet_id").union(moved)
        )


def find_unscored_ids(
    staging: DataFrame,
    product: DataFrame,
    materialize: Materializer,
    all_unmoved: bool = False,
) -> DataFrame:
    """Materialize the ids of the `unscored` posts without a full shuffle of either table.

    If the product ids are too large to broadcast, only the ids from `find_candidate_ids` are looked up. Set
    `all_unmoved` to skip the checksums when it is known that none of the posts have moved.
    """
    ids = staging.select("tweet_id")
    if is_broadcastable(staging_keys(product)):
        return materialize(unscored(ids, product))
    ids = ids if all_unmoved else find_candidate_ids(staging, product, materialize)
    with key_lookup(ids.toDF("staging_tweet_id")) as filter_by_id:
        return materialize(unscored(ids, filter_by_id(product)))


def find_orphaned_rows(product: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the product rows that have no matching staging row."""
    return product.join(
        staging.select(col("tweet_id").alias("staging_tweet_id")),
        "staging_tweet_id",
        "left_anti",
    )


def mark_moved(staging: DataFrame, product: DataFrame, now: datetime) -> DataFrame:
    """Return all staging rows, marking those with a product row as processed and moved at that row's `processed_at`."""
    scored = product.select(
        col("staging_tweet_id").alias("tweet_id"),
        col("processed_at").alias("_scored_at"),
    )
    scored_at = col("_scored_at")
    values = {
        "processed_done": True,
        "processed_at": scored_at,
        "moved_to_product": True,
        "moved_at": scored_at,
    }
    return update_rows(
        staging.join(scored, "tweet_id", "left"), scored_at.isNotNull(), values, now
    ).drop("_scored_at")


def reconcile(staging: DataFrame, product: DataFrame) -> DataFrame:
    """Return the `state` of every id in either table and, for ids in both, whether topic or creation time differs."""
    fields = struct("topic", "created_at")
    joined = staging.select(
        "tweet_id", "moved_to_product", fields.alias("staged")
    ).join(
        product.select(
            col("staging_tweet_id").alias("tweet_id"), fields.alias("produced")
        ),
        "tweet_id",
        "full",
    )
    is_moved = col("moved_to_product")
    state = (
        when(isnull("staged"), "orphan")
        .when(
            isnull("produced"), when(is_moved, "product_missing").otherwise("unscored")
        )
        .otherwise(when(is_moved, "in_step").otherwise("flag_missing"))
    )
    return joined.select(
        "tweet_id",
        state.alias("state"),
        (col("staged") != col("produced")).alias("fields_differ"),
    )
