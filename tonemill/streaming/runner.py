"""Helpers for reading file streams, deduplicating rows and starting streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tonemill.runtime import collect_metadata
from tonemill.session import preferring
from tonemill.sources.schemas import TableSpec
from tonemill.sources.storage import Storage, escape_glob

BATCH_BYTES_PER_CORE = 1 << 30
EVENT_TIME = "event_time"

# Keep state on executor disks rather than the heap, and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Streaming query settings. The query resumes from `checkpoint`, a dedicated folder on shared storage.

    `every` is the trigger interval, such as '1 minute'; if unset, the query processes the available data and stops.
    By default, late rows are never dropped. `max_delay`, such as '4 days', sets the watermark delay: an upper bound
    on lateness that lets a stateful query evict older state.
    """

    checkpoint: str
    every: str | None = None
    max_delay: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, the last batch may be replayed with the same `number`."""

    rows: DataFrame
    stream_id: str
    number: int


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits batch size and accepts every new file, regardless of modification time."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def read_file_stream(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder or a single file as a stream, processing each file once."""
    storage = Storage(spark)
    if storage.exists(path) and not storage.is_folder(path):
        folder, _, name = storage.qualified(path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    return create_file_stream_reader(spark, files_per_batch).load(
        path, file_format, spec.ddl(), mode="FAILFAST"
    )


def get_batch_files(batch: MicroBatch, options: StreamOptions) -> list[str]:
    """Return a batch's file names from the checkpoint's source log. Assumes the query has a single source.

    The names cannot be derived from the rows: the source marks an empty file as processed and never rereads it.
    """
    path = f"{escape_glob(options.checkpoint)}/sources/0/{{{batch.number},{batch.number}.compact}}"
    log_df = batch.rows.sparkSession.read.json(
        path, "path string, batchId bigint"
    ).filter(f"batchId = {batch.number}")
    return [
        unquote(entry.path.rpartition("/")[2])
        for entry in collect_metadata(log_df, "files in a batch")
    ]


def deduplicate_stream(
    df: DataFrame, key: str, event_time: Column, max_delay: str | None = None
) -> DataFrame:
    """Deduplicate a stream by `key` across micro-batches. Only the keys are stored in state.

    If `max_delay` is set, the output includes the watermarked EVENT_TIME column, which downstream aggregations can
    also use to evict state.
    """
    if not max_delay:
        return df.dropDuplicates([key])
    watermarked_df = df.withColumn(
        EVENT_TIME, event_time.cast("timestamp")
    ).withWatermark(EVENT_TIME, max_delay)
    return watermarked_df.dropDuplicates([key, EVENT_TIME])


def start(
    df: DataFrame,
    options: StreamOptions,
    mode: str,
    handler: Callable[[MicroBatch], None],
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch. The handler must tolerate a replay of the last batch.

    Stateful queries run in a cloned session with adaptive query execution disabled. Batches are passed back to the
    original session through a global temp view, so writes can still split skewed partitions and coalesce small ones.
    """
    spark = df.sparkSession
    view_name = f"batch_{uuid.uuid4().hex}"
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.createOrReplaceGlobalTempView(view_name)
        try:
            stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(
                MicroBatch(
                    spark.table(f"{global_temp_db}.{view_name}"), stream_id, batch_id
                )
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(mode).foreachBatch(process_batch).trigger(**trigger)
    )
    with preferring(spark, STATE_STORE_CONFIG):
        return writer.option("checkpointLocation", options.checkpoint).start()
