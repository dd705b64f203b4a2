"""Upsert sink for streams that update previously emitted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from tonemill.operators.keys import key_lookup
from tonemill.runtime import observe_metrics, temporary_tables
from tonemill.sources.schemas import TableSpec
from tonemill.sources.table import SEGMENTS_PER_DAY, Table, Transform
from tonemill.streaming.runner import StreamOptions, start


class LiveTable:
    """A table with one current row per key. Batches are upserted, so writes are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        batches_per_day: int = SEGMENTS_PER_DAY,
    ):
        self.table = Table(spark, root, spec)
        self._batches_per_day = batches_per_day

    def follow(self, updates_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Keep the table in sync with a streaming aggregation backed by Spark's state store."""
        return start(
            updates_df, options, "update", lambda batch: self.apply(batch.rows)
        )

    def accumulate(
        self, stream_df: DataFrame, aggregate: Transform, options: StreamOptions
    ) -> StreamingQuery:
        """Merge each micro-batch using `settle`. The table holds all state, so late rows are never dropped."""
        return start(
            stream_df,
            options,
            "append",
            lambda batch: self.settle(batch.rows, aggregate),
        )

    def settle(self, batch_df: DataFrame, aggregate: Transform) -> None:
        """Aggregate a batch with the existing rows for its keys, and upsert the rows that changed.

        `aggregate` must reduce both input rows and its own output to one row per key. Like `min`, it must be
        insensitive to order and duplicates, so that replaying a batch is a no-op. If the key determines the partition
        date, only the batch's partitions are scanned.
        """
        spec = self.table.spec
        segments = self.table.snapshot().segments
        if not segments:
            self.apply(aggregate(batch_df))
            return
        with temporary_tables(self.table.spark, "settling") as materialize:
            incoming_df, observation = observe_metrics(
                aggregate(batch_df), days=collect_set(self.table.day().cast("string"))
            )
            incoming_df = materialize(incoming_df)
            partitions = {None, *observation.get["days"]}
            candidates_df = self.table.read(
                s
                for s in segments
                if s.partition in partitions or not spec.key_fixes_day
            )
            with key_lookup(incoming_df.select(*spec.key)) as filter_by_keys:
                existing_df = materialize(
                    filter_by_keys(candidates_df).select(*incoming_df.columns)
                )
            self.apply(aggregate(incoming_df.union(existing_df)).subtract(existing_df))

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert the updated rows and compact fragmented partitions."""
        self.table.upsert(updates_df)
        self.table.compact(self._batches_per_day)

    def read(self) -> DataFrame:
        return self.table.read()
