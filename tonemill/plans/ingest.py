"""Ingestion of crawl hits into the staging table."""

from __future__ import annotations

import logging
import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tonemill.errors import DataError
from tonemill.functions.cleaning import clean_standard
from tonemill.functions.text import digest
from tonemill.functions.times import as_utc, time_literal
from tonemill.operators.constraints import (
    RAW_TO_STAGING,
    ColumnMap,
    violated_rules,
    map_columns,
    mapped_column_exprs,
)
from tonemill.operators.dedupe import deduplicate_by_text
from tonemill.operators.joins import lookup_join
from tonemill.operators.rows import literal, with_column_no_pushdown
from tonemill.plans.warehouse import Warehouse
from tonemill.runtime import materialize, observe_metrics, temporary_tables
from tonemill.sources.lake import POST_DEDUP_KEY, RawLake
from tonemill.sources.raw_files import (
    RawFiles,
    hour_of_name,
    hourly_file_name,
    hourly_file_names,
    filter_existing_files,
    list_new_files,
    read_named_files,
)
from tonemill.sources.schemas import require_columns
from tonemill.sources.table import Table
from tonemill.sources.versioned import Snapshot

log = logging.getLogger(__name__)

LAST_LOAD = "last_load"
WAIT_HOURS = 72

_PENDING_KEY = "awaited"
_LAKE_VERSION_KEY = "lake_version"
_LAST_FILE_KEY = "last_file"
_QUARANTINED_KEY = "set_aside"


@dataclass(frozen=True)
class LoadRules:
    """Literals to remove during cleaning (usually topic names) and the mapping of record fields to staging columns."""

    literals: Sequence[str] = ()
    column_map: ColumnMap = field(default_factory=lambda: dict(RAW_TO_STAGING))


def clean_and_validate(records: DataFrame, rules: LoadRules) -> DataFrame:
    """Add the cleaned text as `content` and any rule violations as `reason` (empty for valid records)."""
    require_columns(records, *rules.column_map)
    content = coalesce(clean_standard(col("text"), rules.literals), lit(""))
    return with_column_no_pushdown(
        records.withColumn("reason", violated_rules(rules.column_map)),
        "content",
        content,
    )


def _is_accepted() -> Column:
    return (col("reason") == "") & (col("content") != "")


def _is_rejected() -> Column:
    return (col("reason") != "") & (col("content") != "")


def get_accepted_records(records: DataFrame, rules: LoadRules) -> DataFrame:
    """Return valid, non-empty records from `clean_and_validate`, with cleaned text and staging column names."""
    return map_columns(
        records.filter(_is_accepted()).withColumn("text", col("content")),
        rules.column_map,
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return invalid records from `clean_and_validate` that have non-empty content, keeping their raw values."""
    return records.filter(_is_rejected()).drop("content")


def load_records(
    warehouse: Warehouse,
    records: DataFrame,
    rules: LoadRules,
    now: datetime,
    base: Snapshot | None = None,
    notes: Mapping | None = None,
) -> DataFrame:
    """Clean raw records and append them to staging in one commit, together with `notes`. Returns the new rows.

    Rejected records are upserted first, so a restart neither loses nor duplicates them. Load metrics are collected
    during cleaning, logged, and stored in the commit metadata under LAST_LOAD.
    """
    reject_id = digest(to_json(struct(*sorted(records.columns))))
    validated_df, metrics = observe_metrics(
        clean_and_validate(records, rules),
        records=count("*"),
        loaded=count_if(_is_accepted()),
        rejected=count_if(_is_rejected()),
        chars_removed=zeroifnull(F.sum(length("text") - length("content"))),
    )
    with temporary_tables(warehouse.spark, "load") as materialize_temp:
        validated_df = materialize_temp(
            validated_df.withColumn("text", when(_is_rejected(), col("text")))
        )
        report = metrics.get
        log.info(
            "of %(records)d records, %(loaded)d load and %(rejected)d are rejected",
            report,
        )
        if report["rejected"]:
            warehouse.rejects.upsert(
                rejected(validated_df).withColumn("reject_id", reject_id)
            )
        return warehouse.staging.insert(
            get_accepted_records(validated_df, rules),
            now,
            base,
            {**(notes or {}), LAST_LOAD: report},
        )


def load_from_lake(
    warehouse: Warehouse, lake: RawLake, rules: LoadRules, now: datetime
) -> DataFrame:
    """Incrementally load new lake files into staging and return the new rows.

    The lake version is committed with the rows as a bookmark. If an hourly partition has been republished since,
    posts already in its previously loaded files are skipped.
    """
    base = warehouse.staging.snapshot()
    lake_snapshot = lake.snapshot()
    bookmark_key = (
        f"{_LAKE_VERSION_KEY} {lake.folder.storage.qualified(lake.folder.root)}"
    )
    loaded_segments = set(
        lake.folder.snapshot(base.notes.get(bookmark_key, 0)).segments
    )
    new_segments = [
        segment for segment in lake_snapshot.segments if segment not in loaded_segments
    ]
    if not new_segments:
        return warehouse.staging.read([], lineage=True)
    hours = {segment.partition for segment in new_segments}
    records = lake.read(new_segments).drop("hour_key")
    if overlapping_segments := [
        segment for segment in loaded_segments if segment.partition in hours
    ]:
        records = records.join(
            lake.read(overlapping_segments), POST_DEDUP_KEY, "left_anti"
        )
    log.info("loading %d hours, %s to %s", len(hours), min(hours), max(hours))
    return load_records(
        warehouse, records, rules, now, base, {bookmark_key: lake_snapshot.version}
    )


def read_landed_files(
    warehouse: Warehouse,
    base: Snapshot,
    reader_id: str,
    folder: str,
    file_names: Collection[str],
) -> tuple[RawFiles, dict]:
    """Read the named files and retry those quarantined for `reader_id`, which may have been partially written.

    Also returns commit metadata listing the files that are still unreadable. It must be committed with the records.
    """
    quarantine_key = f"{_QUARANTINED_KEY} {reader_id}"
    storage = warehouse.staging.folder.storage
    retry_files = (
        name
        for name in base.notes.get(quarantine_key, ())
        if storage.exists(f"{folder}/{name}")
    )
    raw_files = read_named_files(warehouse.spark, folder, {*file_names, *retry_files})
    return raw_files, {quarantine_key: raw_files.unreadable}


def load_new_files(
    warehouse: Warehouse, folder: str, rules: LoadRules, now: datetime
) -> DataFrame:
    """Load a crawler's JSON array files whose names sort after the last loaded file. Returns the new rows.

    The last file name is committed with the rows as a bookmark. Unreadable files are retried on every run, even after
    the bookmark has advanced past them.
    """
    base = warehouse.staging.snapshot()
    location = warehouse.staging.folder.storage.qualified(folder)
    bookmark_key = f"{_LAST_FILE_KEY} {location}"
    last_file = base.notes.get(bookmark_key, "")
    raw_files, notes = read_landed_files(
        warehouse,
        base,
        location,
        folder,
        list_new_files(warehouse.spark, folder, last_file),
    )
    if not raw_files.intact:
        return warehouse.staging.read([], lineage=True)
    return load_records(
        warehouse,
        raw_files.records,
        rules,
        now,
        base,
        {**notes, bookmark_key: max(last_file, *raw_files.intact)},
    )


def load_hourly_files(
    warehouse: Warehouse,
    folder: str,
    rules: LoadRules,
    now: datetime,
    wait_hours: int = WAIT_HOURS,
) -> DataFrame:
    """Incrementally load a crawler's raw_yyyyMMdd_HH.json files, including late arrivals. Returns the new rows.

    Only the first run lists the folder, when every file is new. Later runs look up files by name for the hours from
    the last loaded file to `now`, plus any earlier missing hours, so their cost does not grow with the folder. Missing
    hours are committed with the rows; any still missing after `wait_hours` are logged and no longer tracked.
    Files with other names are ignored. Unreadable files are retried as in `load_new_files`, which uses the same
    bookmark.
    """
    spark = warehouse.spark
    base = warehouse.staging.snapshot()
    location = warehouse.staging.folder.storage.qualified(folder)
    bookmark_key = f"{_LAST_FILE_KEY} {location}"
    pending_key = f"{_PENDING_KEY} {location}"
    last_file, cutoff_time = base.notes.get(bookmark_key, ""), now - timedelta(
        hours=wait_hours
    )
    if not last_file:
        expected_files = hourly_file_names(cutoff_time, now)
        landed_files = [
            name
            for name in list_new_files(spark, folder)
            if hour_of_name(name) and name <= hourly_file_name(now)
        ]
    elif last_hour := hour_of_name(last_file):
        expected_files = [
            *base.notes.get(pending_key, ()),
            *hourly_file_names(last_hour, now),
        ]
        landed_files = filter_existing_files(spark, folder, expected_files)
    else:
        raise DataError(f"the last loaded file, {last_file}, is not named by its hour")
    raw_files, notes = read_landed_files(
        warehouse, base, location, folder, landed_files
    )
    if not raw_files.intact:
        return warehouse.staging.read([], lineage=True)
    last_file, cutoff_file = max(last_file, *raw_files.intact), hourly_file_name(
        cutoff_time
    )
    missing_files = sorted(
        name for name in set(expected_files) - set(landed_files) if name < last_file
    )
    if expired_files := [name for name in missing_files if name <= cutoff_file]:
        log.warning("no longer waiting for: %s", ", ".join(expired_files))
    notes |= {bookmark_key: last_file, pending_key: missing_files[len(expired_files) :]}
    return load_records(warehouse, raw_files.records, rules, now, base, notes)


def filter_by_hours(df: DataFrame, column: str, hours: Sequence[datetime]) -> DataFrame:
    """Filter `column` to the given clock hours (all rows if empty), using range predicates to allow data skipping."""
    hour_starts = {
        as_utc(hour).replace(minute=0, second=0, microsecond=0) for hour in hours
    }
    boundaries = [
        time_literal(boundary)
        for boundary in sorted(
            hour_starts ^ {start + timedelta(hours=1) for start in hour_starts}
        )
    ]
    predicates = [
        (col(column) >= start) & (col(column) < end)
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return df.filter(reduce(operator.or_, predicates)) if predicates else df


def hourly_ingest(
    warehouse: Warehouse,
    lake: RawLake,
    hits: DataFrame,
    rules: LoadRules,
    now: datetime,
    run_hours: Sequence[datetime] = (),
) -> DataFrame:
    """Publish the first post per run and text to the lake, then incrementally load staging. Returns the new rows.

    Processes all runs if `run_hours` is empty. Raises DataError if none of the requested hours has any posts.
    """
    hits = filter_by_hours(hits, "run_at", run_hours)
    if run_hours and hits.filter(isnotnull("text")).isEmpty():
        raise DataError("refusing to publish: the runs have no posts")
    lake.add_unique(deduplicate_by_text(hits, within=["run_at"]))
    return load_from_lake(warehouse, lake, rules, now)


def _checksum(columns: Sequence[Column | str]) -> Column:
    return F.sum(xxhash64(*columns).cast("decimal(20, 0)"))


def insert_runs(
    staging: Table, records: DataFrame, column_map: ColumnMap, now: datetime
) -> DataFrame:
    """Insert each run's records without cleaning, skipping any run with an invalid record. Returns a report per run.

    Runs already in the table are skipped, so a corrected input can be resubmitted in full. A run whose records differ
    from the stored rows has status 'refused'. `inserted_rows` is the run's row count in the table after the insert.
    """
    require_columns(records, "run_at", *column_map)
    invalid_count = count_if(violated_rules(column_map) != "").alias("bad_records")
    source_aggs = (
        count("*").alias("records"),
        invalid_count,
        _checksum(mapped_column_exprs(column_map)).alias("delivered"),
    )
    run_stats = materialize(records.groupBy("run_at").agg(*source_aggs), "runs")
    run_count, min_run_at, max_run_at = run_stats.agg(
        count("*"), F.min("run_at"), F.max("run_at")
    ).first()

    def join_staging_stats() -> DataFrame:
        staging_df = staging.read(lineage=True).filter(
            col("run_at").between(literal(min_run_at), literal(max_run_at))
        )
        staging_aggs = count("*").alias("inserted_rows"), _checksum(
            list(column_map.values())
        ).alias("held")
        return run_stats.join(
            staging_df.groupBy("run_at").agg(*staging_aggs), "run_at", "left"
        )

    base = staging.snapshot()
    is_valid_run = col("bad_records") == 0
    runs_to_insert = (
        join_staging_stats().filter(is_valid_run & isnull("held")).select("run_at")
    )
    valid_df = lookup_join(
        records,
        runs_to_insert,
        "run_at",
        spread_by=struct(*column_map),
        lookup_rows=run_count,
    )
    staging.insert(
        map_columns(valid_df.select("run_at", *column_map), column_map), now, base
    )
    status = (
        when(~is_valid_run, "rolled_back")
        .when(col("held") == col("delivered"), "committed")
        .otherwise("refused")
    )
    report = join_staging_stats().withColumns(
        {"status": status, "inserted_rows": zeroifnull("inserted_rows")}
    )
    return report.select("run_at", "records", "bad_records", "status", "inserted_rows")
