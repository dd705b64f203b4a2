"""Helpers for shared scratch storage and for moving data between the driver and executors."""

from __future__ import annotations

import itertools
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import call_function, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.errors import DataError
from tonemill.parallelism import fine_grained_partitioning
from tonemill.session import preferring
from tonemill.sources.storage import Storage

MAX_METADATA_ROWS = 1_000_000

# Evaluates a DataFrame once and returns a DataFrame that reads the stored result.
Materializer = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="tonemill-")).as_uri()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under `spark.checkpoint.dir`, which all executors share and which outlives any of them.

    Only a session without separate executors may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{(root or _local_scratch_root()).rstrip('/')}/tonemill/{purpose}-{uuid.uuid4().hex}"


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with fine_grained_partitioning(rows), preferring(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, truncating lineage to avoid recomputation."""
    return _materialize_to_parquet(rows, scratch_folder(rows.sparkSession, purpose))


class MaterializedData(NamedTuple):
    """A materialized DataFrame and the URI of its Parquet folder."""

    rows: DataFrame
    location: str


def share(rows: DataFrame, purpose: str) -> MaterializedData:
    """Materialize data that each task loads directly from storage, such as a model."""
    folder = scratch_folder(rows.sparkSession, purpose)
    return MaterializedData(
        _materialize_to_parquet(rows, folder),
        Storage(rows.sparkSession).arrow_uri(folder),
    )


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer for an iterative job's intermediate results. Its scratch folder is deleted on exit."""
    folder = scratch_folder(spark, purpose)
    counter = itertools.count()
    try:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{next(counter)}")
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return `rows` with an observation that collects `metrics` during the first action, without an extra job.

    Call this after the last shuffle, where Spark counts only one attempt of each task.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def compute_aggregates(rows: DataFrame, **metrics: Column) -> dict:
    """Compute small aggregates in one pass and one job, using observed metrics to avoid a shuffle."""
    observed, observation = observe_metrics(rows, **metrics)
    observed.select(lit(True)).write.format("noop").mode("append").save()
    return observation.get


def value_counts(column: Column | str) -> Column:
    """Aggregate (value, count) pairs for observations, which cannot group.

    Counts are exact for up to MAX_METADATA_ROWS distinct values.
    """
    return call_function(
        "approx_top_k", column, lit(MAX_METADATA_ROWS), lit(MAX_METADATA_ROWS)
    )


def collect_metadata(
    rows: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect configuration or summary rows, raising `DataError` above `limit` rows to protect driver memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise DataError(f"expected at most {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker. Missing fields are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
