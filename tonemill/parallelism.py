"""Parallelism tuning for inputs that are small relative to the cluster.

Spark sizes tasks by bytes, but text processing and file creation are expensive per byte, so an hourly batch would use
only a few cores of a large cluster. Inputs of at least TASK_BYTES per core keep Spark's default partitioning.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tonemill.session import preferring

TASK_BYTES = 64 << 20

_TINY_INPUT_BYTES = 256 << 10
_SMALLEST_TASK_BYTES = 16 << 10
_SMALLEST_SPLIT_BYTES = 1 << 20


def task_slots(spark: SparkSession) -> int:
    """Return the minimum target parallelism for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _small_input_bytes(rows: DataFrame) -> int | None:
    """Return Spark's estimate of the plan's input size, or None if it is unknown or at least TASK_BYTES per core."""
    if rows.isStreaming:
        return None
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    )
    return (
        size
        if size < TASK_BYTES * rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within Spark's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores, by `keys` if given, since a scan cannot split a row group."""
    size = _small_input_bytes(rows) or 0
    if size < _TINY_INPUT_BYTES:
        return rows
    return rows.repartition(
        min(
            rows.sparkSession.sparkContext.defaultParallelism,
            size // _SMALLEST_TASK_BYTES,
        ),
        *keys,
    )


def fine_grained_partitioning(rows: DataFrame) -> AbstractContextManager:
    """Return a context manager in which actions split files and skewed partitions more finely if `rows` is small."""
    spark = rows.sparkSession
    size = _small_input_bytes(rows)
    if size is None:
        return preferring(spark, {})
    partition_bytes = max(
        size // spark.sparkContext.defaultParallelism, _SMALLEST_SPLIT_BYTES
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": _SMALLEST_TASK_BYTES,
        "spark.sql.files.openCostInBytes": _SMALLEST_TASK_BYTES,
    }
    return preferring(spark, settings)


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which new readers discover partitions with one task per core, not per directory."""
    cores = spark.sparkContext.defaultParallelism
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )
