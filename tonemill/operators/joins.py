"""Joins for naturally skewed keys, such as tokens, tags, labels and viral texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

BROADCAST_ROWS = 500_000
ROW_BYTES = 256
SALTS = 64
HOT_KEYS = 10_000
HOT_KEY_ROWS = 1_000


def weighted_row_count(text: Column | str) -> Column:
    """Count non-null texts, weighted by size: each counts as one row, plus one for every full ROW_BYTES."""
    return zeroifnull(F.sum(floor(octet_length(text) / ROW_BYTES) + 1))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: Column | str,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join rows to a lookup table, using a broadcast or salted join to avoid skew.

    The lookup is broadcast if its `weighted_row_count` is at most BROADCAST_ROWS, which also bounds its size in bytes.
    Pass a known upper bound as `lookup_rows` to skip the count. A larger lookup is replicated SALTS times, and each
    input row is salted with the hash of `spread_by`.
    """
    if lookup_rows is None:
        lookup_rows = lookup.agg(
            weighted_row_count(struct("*").cast("string"))
        ).first()[0]
    if lookup_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), on, how)
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(SALTS)))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(SALTS - 1))))
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")


def skew_join(rows: DataFrame, lookup: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join rows to a lookup table that has one row per key, with the key's row count in the `size` column.

    Up to HOT_KEYS of the most frequent keys use a broadcast join. Only the remaining keys are shuffled, and none of
    them can have more than HOT_KEY_ROWS rows or 1/HOT_KEYS of the table, whichever is larger.
    """
    hot_keys = (
        lookup.filter(col(size) > HOT_KEY_ROWS).orderBy(desc(size), key).limit(HOT_KEYS)
    )
    non_skewed = rows.join(broadcast(hot_keys.select(key)), key, "left_anti").join(
        lookup, key
    )
    return non_skewed.unionByName(rows.join(broadcast(hot_keys), key))
