"""Consecutive row numbering that avoids sorting a whole table or group in a single task.

Rows are divided into ordered buckets. A row's number is its position within its bucket plus the total size of the
preceding buckets. Only the bucket sizes, one row per bucket, are ever gathered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from tonemill.parallelism import task_slots
from tonemill.runtime import materialize

_BUCKETS_PER_TASK = 8
_MAX_BUCKETS = 1 << 15


def _bucket_count(df: DataFrame) -> int:
    return min(_BUCKETS_PER_TASK * task_slots(df.sparkSession), _MAX_BUCKETS)


def _with_offsets(
    bucket_sizes: DataFrame, within: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `_offset`, the cumulative `_size` of the preceding buckets in the group."""
    if not order_by:
        return bucket_sizes.withColumn("_offset", lit(0))
    running_total = F.sum("_size").over(Window.partitionBy(*within).orderBy(*order_by))
    return bucket_sizes.withColumn("_offset", running_total - col("_size"))


def _number_bucketed_rows(
    df: DataFrame, order_by: Sequence[str], name: str, within: Sequence[str]
) -> DataFrame:
    bucket_cols = [*within, "_piece"]
    offsets = _with_offsets(
        df.groupBy(*bucket_cols).agg(count("*").alias("_size")), within, ["_piece"]
    )
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(*order_by))
    )
    numbered = ranked.join(offsets.drop("_size"), bucket_cols).withColumn(
        name, col("_offset") + col(name)
    )
    return numbered.drop("_piece", "_offset")


def number_by_key(
    df: DataFrame,
    key: str,
    name: str,
    within: Sequence[str] = (),
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 1 by a numeric key. Key and group columns must be non-null and jointly unique.

    Buckets are quantile ranges of the key, so gaps and outliers do not cause skew. `key_source` is an optional
    cheaper DataFrame to compute the quantiles from; it affects only the bucket sizes, never the row numbers.
    """
    num_buckets = _bucket_count(df)
    source = df if key_source is None else key_source
    quantiles = source.approxQuantile(
        key, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=key, outputCol="_piece").transform(df)
    return _number_bucketed_rows(
        bucketed.withColumn("_piece", zeroifnull("_piece").cast("int")),
        [key],
        name,
        within,
    )


def number_by_hash(
    df: DataFrame, row_hash: Column, key: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1 by a 64-bit hash, then by `key`. The hash's top bits give uniform buckets."""
    shift = 64 - _bucket_count(df).bit_length()
    bucketed = df.withColumn("_draw", row_hash).withColumn(
        "_piece", shiftright("_draw", shift)
    )
    return _number_bucketed_rows(bucketed, ["_draw", key], name, within).drop("_draw")


def materialize_positions(df: DataFrame) -> DataFrame:
    """Add `_position`, consecutive within each partition, and materialize it so retries and replanning preserve it."""
    return materialize(
        df.withColumn("_position", monotonically_increasing_id()), "positions"
    )


def number_by_position(
    df: DataFrame, bucket_cols: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1 in read order. `df` must come from `materialize_positions`.

    `bucket_cols` identify and order the contiguous blocks of rows read by a single task, such as files.
    """
    join_keys = [*within, *bucket_cols]
    sizes = df.groupBy(*join_keys).agg(
        count("*").alias("_size"), F.min("_position").alias("_first")
    )
    shift = (col("_offset") - col("_first") + 1).alias("_shift")
    # Materializing the shifts gives Spark the size statistics it needs to broadcast them.
    joined = df.join(
        materialize(
            _with_offsets(sizes, within, bucket_cols).select(*join_keys, shift),
            "shifts",
        ),
        join_keys,
    )
    return joined.withColumn(name, col("_position") + col("_shift")).drop(
        "_position", "_shift"
    )


def number_by_sort(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number each non-null group's rows from 1 in any total order, at the cost of materializing them once."""
    sorted_df = materialize_positions(
        df.orderBy(*within, *order_by).withColumn("_task", spark_partition_id())
    )
    return number_by_position(sorted_df, ["_task"], name, within).drop("_task")


def batch_number(row_number: Column, batch_size: int) -> Column:
    """Return the 0-based batch index for a 1-based row number."""
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    return call_function("div", row_number - 1, lit(batch_size))


def assign_surrogate_keys(
    incoming: DataFrame, order_col: str, existing: DataFrame, key: str
) -> DataFrame:
    """Assign sequential keys to the distinct incoming `order_col` values, starting after the maximum in `existing`."""
    max_key = existing.agg(coalesce(F.max(key), lit(0))).scalar()
    numbered = number_by_key(
        incoming.select(order_col).distinct(), order_col, key, key_source=incoming
    )
    return numbered.select(order_col, (col(key) + max_key).alias(key))
