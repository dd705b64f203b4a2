"""Date-partitioned Parquet tables with atomic commits that rewrite only the affected segments."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tonemill.errors import DataError
from tonemill.functions.text import bind
from tonemill.functions.times import as_utc, time_literal
from tonemill.operators.keys import key_lookup
from tonemill.parallelism import batched_listing
from tonemill.runtime import create_local_df, compute_aggregates
from tonemill.sources.schemas import CURRENT_TIME, TableSpec
from tonemill.sources.versioned import (
    Segment,
    Snapshot,
    VersionedFolder,
    segment_path_column,
)

Transform = Callable[[DataFrame], DataFrame]

SEGMENTS_PER_DAY = 16

_HIGHEST_KEY = "highest_key"
_OPEN_SUFFIX = "-open"


def with_defaults(
    rows: DataFrame, spec: TableSpec, now: datetime | None = None
) -> DataFrame:
    """Conform rows to the table schema, filling missing columns with their default, or null if optional."""
    input_columns = set(rows.columns)
    columns = []
    for field in spec.fields + spec.lineage:
        if field.name in input_columns:
            value = col(field.name)
        elif field.default is CURRENT_TIME and now is not None:
            value = time_literal(now)
        elif field.default is CURRENT_TIME or (
            field.required and field.default is None
        ):
            raise DataError(f"no value for the required column {field.name}")
        else:
            value = lit(field.default)
        columns.append(value.cast(field.type).alias(field.name))
    return rows.select(*columns)


def _is_before(column: str, cutoff_date: date) -> Column:
    return col(column) < time_literal(
        datetime(cutoff_date.year, cutoff_date.month, cutoff_date.day)
    )


def _unique_row_id() -> Column:
    """Return a row ID that is unique across tasks and less than max(task count, rows in the largest task) squared."""
    partition_id = spark_partition_id().cast("bigint")

    def pair_with_partition_id(row: Column) -> Column:
        return when(row < partition_id, partition_id * partition_id + row).otherwise(
            row * row + row + partition_id
        )

    return bind(monotonically_increasing_id() % 2**33, pair_with_partition_id)


class Table:
    """A table stored in a versioned folder. Readers always see a consistent snapshot, never a partial write."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = VersionedFolder(spark, root)

    def snapshot(self) -> Snapshot:
        return self.folder.snapshot()

    def exists(self) -> bool:
        return self.snapshot().version > 0

    def adopt(self, path: str) -> Table:
        """Initialize a new table from existing Parquet files, which are never copied or modified."""
        self.folder.adopt(path)
        return self

    def read(
        self, segments: Iterable[Segment] | None = None, lineage: bool = False
    ) -> DataFrame:
        """Read the given segments, or the latest snapshot by default."""
        paths = self.folder.locations(
            self.snapshot().segments if segments is None else segments
        )
        if not paths:
            return create_local_df(self.spark, [], self.spec.ddl(lineage))
        with batched_listing(self.spark):
            return self.spark.read.schema(self.spec.ddl(lineage)).parquet(*paths)

    def read_since(self, start: datetime) -> DataFrame:
        """Read rows whose day column is at or after `start`, pruning earlier partitions."""
        start_date = as_utc(start).date().isoformat()
        segments = [
            s
            for s in self.snapshot().segments
            if s.partition is None or s.partition >= start_date
        ]
        return self.read(segments).filter(
            col(self.spec.day_column) >= time_literal(start)
        )

    def read_before(self, column: str, cutoff_date: date) -> DataFrame:
        """Read rows where `column` is before `cutoff_date`, pruning later partitions if it is the day column."""
        expired, candidates = self._by_age(self.snapshot(), column, cutoff_date)
        return self.read([*expired, *candidates]).filter(
            _is_before(column, cutoff_date)
        )

    def read_open(self) -> DataFrame:
        """Read rows that are not marked done, pruning the partitions of completed rows."""
        segments = [
            s
            for s in self.snapshot().segments
            if s.partition is None or s.partition.endswith(_OPEN_SUFFIX)
        ]
        return self.read(segments).filter(~col(self.spec.done_column))

    def read_found(self, find: Transform) -> DataFrame:
        """Read rows matching the `find` filter. An initial scan of only the filter columns prunes most segments."""
        return find(self.read(self._holding(self.snapshot().segments, find)))

    def day(self) -> Column:
        """Return the expression for a row's partition date."""
        return least(
            col(self.spec.day_column).cast("date"),
            lit(date.max.isoformat()).cast("date"),
        )

    def stage(
        self,
        rows: DataFrame,
        now: datetime | None = None,
        finalize: Transform | None = None,
    ) -> list[Segment]:
        """Write rows without committing them. `finalize` runs in the write tasks, after the last shuffle.

        The rebalance coalesces small date partitions and splits large ones across tasks.
        """
        rows = with_defaults(rows, self.spec, now)
        day = None
        if self.spec.day_column:
            day = self.day()
            rows = rows.withColumn("_day", day).hint("rebalance", "_day").drop("_day")
            if self.spec.done_column:
                day = concat(
                    day.cast("string"),
                    when(col(self.spec.done_column), "").otherwise(_OPEN_SUFFIX),
                )
        return self.folder.stage(finalize(rows) if finalize else rows, "parquet", day)

    def overwrite(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Replace all rows and record `notes` in the same commit."""
        base = self.snapshot()
        staged = self.stage(rows)
        notes = {**(notes or {}), **self._key_note(base, staged)}
        self.folder.commit(base, add=staged, drop=base.segments, notes=notes)

    def insert(
        self,
        rows: DataFrame,
        now: datetime,
        base: Snapshot | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Append rows with surrogate keys greater than any previously assigned, and return the written rows.

        Keys are not consecutive. Each write task numbers its own rows after the last shuffle, and only one attempt per
        task is committed, so keys stay unique across task retries. The key space allows 900 million inserts of up to
        100,000 tasks with 100,000 rows each.
        """
        base = base or self.snapshot()
        (key,) = self.spec.key
        max_key = base.notes.get(_HIGHEST_KEY) or self.highest_key(base.segments)
        observation = Observation()

        def assign_keys(rows: DataFrame) -> DataFrame:
            return rows.withColumn(key, _unique_row_id() + (max_key + 1)).observe(
                observation, F.max(key).alias(key)
            )

        staged = self.stage(rows.withColumn(key, lit(None)), now, assign_keys)
        notes = {**(notes or {}), _HIGHEST_KEY: observation.get[key] or max_key}
        self.folder.commit(base, add=staged, notes=notes)
        return self.read(staged, lineage=True)

    def highest_key(self, segments: Sequence[Segment], lower_bound: int = 0) -> int:
        """Return the maximum integer key in the segments, or `lower_bound` if that is greater."""
        max_key = (
            compute_aggregates(self.read(segments), key=F.max(self.spec.key[0]))["key"]
            if segments
            else None
        )
        return max(max_key or 0, lower_bound)

    def upsert(self, rows: DataFrame, on: Sequence[str] | None = None) -> None:
        """Insert rows, replacing existing rows that match on the `on` columns (the table key by default)."""
        self.merge(self.snapshot(), self.stage(rows), on)

    def merge(
        self,
        base: Snapshot,
        staged: Sequence[Segment],
        on: Sequence[str] | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Commit staged rows, replacing rows in `base` that match on the `on` columns (the table key by default)."""
        if not staged:
            return
        on = list(on or self.spec.key)
        keys = self.read(staged).select(*on)
        partitions = {None, *(segment.partition for segment in staged)}
        affected = [
            s
            for s in base.segments
            if s.partition in partitions or not self.spec.key_fixes_day
        ]
        if not all(segment.adopted for segment in affected):
            with key_lookup(keys) as filter_by_keys:
                affected = self._holding(affected, filter_by_keys)
        retained = self._restage(
            affected, lambda rows: rows.join(keys, on, "left_anti")
        )
        notes = {**(notes or {}), **self._key_note(base, staged)}
        self.folder.commit(base, add=[*retained, *staged], drop=affected, notes=notes)

    def rewrite(self, find: Transform, change: Transform) -> None:
        """Apply the `change` transform to all segments that contain a row matching `find`."""
        base = self.snapshot()
        affected = self._holding(base.segments, find)
        if affected:
            self.folder.commit(base, add=self._restage(affected, change), drop=affected)

    def delete_where(self, condition: Column) -> None:
        """Delete rows where the condition is true. Rows where it is null are retained."""
        self.rewrite(
            lambda rows: rows.filter(condition),
            lambda rows: rows.filter(~condition.eqNullSafe(True)),
        )

    def delete_keys(self, keys: DataFrame) -> None:
        """Delete rows whose key is in `keys`."""
        on = list(self.spec.key)
        self.rewrite(
            lambda rows: rows.join(keys, on, "left_semi"),
            lambda rows: rows.join(keys, on, "left_anti"),
        )

    def delete_before(
        self, column: str, cutoff_date: date, keys: DataFrame | None = None
    ) -> None:
        """Delete rows where `column` is before `cutoff_date` or whose key is in `keys`.

        If `column` is the table's day column, expired partitions are dropped without being scanned.
        """
        base = self.snapshot()
        on = list(self.spec.key)
        is_expired = _is_before(column, cutoff_date)
        expired, candidates = self._by_age(base, column, cutoff_date)

        def select_deleted(rows: DataFrame) -> DataFrame:
            return (
                rows.filter(is_expired)
                if keys is None
                else rows.filter(is_expired).unionByName(
                    rows.join(keys, on, "left_semi")
                )
            )

        def select_retained(rows: DataFrame) -> DataFrame:
            unexpired_df = rows.filter(~is_expired.eqNullSafe(True))
            return (
                unexpired_df
                if keys is None
                else unexpired_df.join(keys, on, "left_anti")
            )

        affected = self._holding(
            (
                candidates
                if keys is None
                else [s for s in base.segments if s not in expired]
            ),
            select_deleted,
        )
        if expired or affected:
            self.folder.commit(
                base,
                add=self._restage(affected, select_retained),
                drop=[*expired, *affected],
            )

    def compact(self, max_segments: int = SEGMENTS_PER_DAY) -> None:
        """Compact each partition with more than `max_segments` segments into a single segment."""
        base = self.snapshot()
        fragmented = [
            segment
            for group in base.partitions().values()
            if len(group) > max_segments
            for segment in group
        ]
        if fragmented:
            self.folder.commit(
                base, add=self._restage(fragmented, lambda rows: rows), drop=fragmented
            )

    def _by_age(
        self, base: Snapshot, column: str, cutoff_date: date
    ) -> tuple[set[Segment], list[Segment]]:
        """Return the segments entirely before `cutoff_date` and the segments that need row-level filtering."""
        prunable = {
            s
            for s in base.segments
            if s.partition is not None and column == self.spec.day_column
        }
        return {s for s in prunable if s.partition < cutoff_date.isoformat()}, [
            s for s in base.segments if s not in prunable
        ]

    def _key_note(self, base: Snapshot, staged: Sequence[Segment]) -> dict:
        """Return the updated key high-water mark, if tracked, so `insert` does not reuse keys from other writes."""
        return (
            {_HIGHEST_KEY: self.highest_key(staged, base.notes[_HIGHEST_KEY])}
            if _HIGHEST_KEY in base.notes
            else {}
        )

    def _restage(self, segments: Sequence[Segment], change: Transform) -> list[Segment]:
        return self.stage(change(self.read(segments, lineage=True))) if segments else []

    def _holding(self, segments: Sequence[Segment], find: Transform) -> list[Segment]:
        """Return the segments that contain a row matching `find`.

        Adopted segments are always included, so the first rewrite converts them to the table's partition layout.
        """
        managed_segments = [segment for segment in segments if not segment.adopted]
        matched_paths = set()
        if managed_segments:
            df = self.read(managed_segments).withColumn(
                "_segment", segment_path_column()
            )
            matched_paths = {
                row[0] for row in find(df).select("_segment").distinct().collect()
            }
        return [
            segment
            for segment in segments
            if segment.adopted or segment.path in matched_paths
        ]
