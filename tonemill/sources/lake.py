"""The raw data lake: crawl records stored as JSON Lines, partitioned by run hour."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    length,
    lit,
    substring_index,
    when,
)

from tonemill.errors import DataError
from tonemill.functions.times import hour_key, hour_of_key, hour_start
from tonemill.parallelism import batched_listing
from tonemill.runtime import collect_metadata, create_local_df, materialize
from tonemill.sources.schemas import RAW_RECORD
from tonemill.sources.storage import for_each_path
from tonemill.sources.versioned import Segment, Snapshot, VersionedFolder

POST_DEDUP_KEY = ["run_at", "text"]

_PREFIX = "raw_"
_FIELDS = [field.name for field in RAW_RECORD]
_SCHEMA = ", ".join(
    [*(f"{name} string" for name in _FIELDS), "seq bigint", "run_at string"]
)


class RawLake:
    """Stores text, date_created, date_scrape and topic in partitions named raw_yyyyMMdd_HH (Bangkok time).

    `seq` is also stored when present, and `run_at` when it differs from the start of the partition's hour.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def snapshot(self) -> Snapshot:
        return self.folder.snapshot()

    def land(self, df: DataFrame) -> list[Segment]:
        """Stage records in hourly partitions without publishing them. Skewed partitions are split across files."""
        run_at = col("run_at")
        hourly_df = df.select(
            *_FIELDS,
            *({"seq"} & set(df.columns)),
            when(run_at != hour_start(run_at), run_at.cast("string")).alias("run_at"),
            concat(lit(_PREFIX), hour_key(run_at)).alias("part"),
        )
        return self.folder.stage(
            hourly_df.hint("rebalance", "part"), "json", col("part")
        )

    def append(self, df: DataFrame) -> None:
        """Append records to their hourly partitions without deduplicating."""
        self.folder.commit(self.snapshot(), add=self.land(df))

    def publish(self, snapshot: Snapshot, staged: Sequence[Segment]) -> None:
        """Overwrite hourly partitions with staged segments. Fail without committing if any is missing or empty."""
        paths = self.folder.locations(staged)
        if empty_paths := [
            path
            for path, size in zip(paths, for_each_path(self.folder.storage.size, paths))
            if not size
        ]:
            raise DataError(
                f"refusing to publish missing or empty output: {', '.join(empty_paths)}"
            )
        if staged:
            partitions = {segment.partition for segment in staged}
            replaced = [
                segment
                for segment in snapshot.segments
                if segment.partition in partitions
            ]
            self.folder.commit(snapshot, add=staged, drop=replaced)

    def add_unique(self, posts_df: DataFrame) -> None:
        """Insert posts that are not already in the lake. The input must be unique by `run_at` and `text`."""
        snapshot = self.snapshot()
        if snapshot.segments:
            posts_df = materialize(posts_df, "posts")
            new_df = posts_df.join(
                self._hours_of(posts_df, snapshot), POST_DEDUP_KEY, "left_anti"
            )
            posts_df = new_df.unionByName(
                self._hours_of(new_df, snapshot), allowMissingColumns=True
            )
        self.publish(snapshot, self.land(posts_df))

    def _hours_of(self, posts_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        hour_keys = collect_metadata(
            posts_df.select(hour_key(col("run_at"))).distinct(), "run hours"
        )
        partitions = {_PREFIX + key for (key,) in hour_keys}
        return self.read(
            segment for segment in snapshot.segments if segment.partition in partitions
        )

    def read(self, segments: Iterable[Segment] | None = None) -> DataFrame:
        """Read the given segments, or all published ones by default, including `seq`, `run_at` and `hour_key`."""
        paths = self.folder.locations(
            self.snapshot().segments if segments is None else segments
        )
        if paths:
            with batched_listing(self.spark):
                df = self.spark.read.json(paths, schema=_SCHEMA, mode="FAILFAST")
            path_suffix = substring_index("_metadata.file_path", f"={_PREFIX}", -1)
            df = df.withColumn("hour_key", substring_index(path_suffix, "/", 1))
        else:
            df = create_local_df(self.spark, [], f"{_SCHEMA}, hour_key string")
        run_at = coalesce(
            col("run_at").cast("timestamp_ntz"), hour_of_key(col("hour_key"))
        )
        return df.withColumn("run_at", run_at)

    def summary(self) -> DataFrame:
        """Return the record count, null text count and total text length for each hour."""
        return (
            self.read()
            .groupBy("hour_key")
            .agg(
                count("*").alias("records"),
                count_if(isnull("text")).alias("null_texts"),
                coalesce(F.sum(length("text")), lit(0)).alias("text_chars"),
            )
        )
