"""Read the crawler's landing folder: one JSON array file per hour, with names that sort chronologically."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tonemill.errors import DataError
from tonemill.functions.times import LAKE_UTC_OFFSET_HOURS, as_utc, parse_time
from tonemill.operators.numbering import materialize_positions
from tonemill.runtime import create_local_df
from tonemill.sources.json_arrays import inspect_files, scan_json_arrays
from tonemill.sources.schemas import RAW_RECORD
from tonemill.sources.storage import Storage, for_each_path

log = logging.getLogger(__name__)

RECORD_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in RAW_RECORD)

_HOUR = timedelta(hours=1)
_HOURLY_NAME = re.compile(r"raw_(\d{4})(\d\d)(\d\d)_(\d\d)\.json", re.ASCII)


@dataclass(frozen=True)
class RawFiles:
    """Records from valid files, with `file_name` and a 1-based `record_no`, plus valid and unreadable file names."""

    records: DataFrame
    intact: list[str]
    unreadable: list[str]

    def posts(self) -> DataFrame:
        """Return the records with parsed timestamps. Missing or malformed timestamps become null."""
        return self.records.select(
            "file_name",
            "record_no",
            "text",
            "topic",
            parse_time(col("date_created")).alias("created_at"),
            parse_time(col("date_scrape")).alias("crawl_at"),
        )


def _require_folder(storage: Storage, folder: str) -> None:
    if not storage.exists(folder):
        raise DataError(f"{folder} does not exist")


def list_new_files(
    spark: SparkSession, folder: str, after: str | None = None
) -> list[str]:
    """List the .json file names greater than `after` in code point order, or all of them by default."""
    storage = Storage(spark)
    _require_folder(storage, folder)
    return [
        name
        for name in storage.names_after(folder, after or "")
        if name.endswith(".json")
    ]


def hourly_file_name(timestamp: datetime) -> str:
    """Return the file name for a timestamp's hour: raw_yyyyMMdd_HH.json, in the lake's time zone."""
    return f"raw_{as_utc(timestamp) + LAKE_UTC_OFFSET_HOURS * _HOUR:%Y%m%d_%H}.json"


def hour_of_name(name: str) -> datetime | None:
    """Parse an `hourly_file_name` into the start of its hour in UTC. Return None for any other name."""
    match = _HOURLY_NAME.fullmatch(name)
    try:
        return (
            match
            and datetime(*map(int, match.groups())) - LAKE_UTC_OFFSET_HOURS * _HOUR
        )
    except (ValueError, OverflowError):
        return None


def hourly_file_names(after: datetime, until: datetime) -> list[str]:
    """Return the file names from the hour of `after` (exclusive) to the hour of `until` (inclusive)."""
    start = as_utc(after).replace(minute=0, second=0, microsecond=0)
    return [
        hourly_file_name(start + hours * _HOUR)
        for hours in range(1, (as_utc(until) - start) // _HOUR + 1)
    ]


def filter_existing_files(
    spark: SparkSession, folder: str, file_names: Collection[str]
) -> list[str]:
    """Return the file names that exist. Each path is checked directly to avoid listing the whole folder."""
    exists_flags = for_each_path(
        Storage(spark).exists, [f"{folder}/{name}" for name in file_names]
    )
    if not any(exists_flags):
        _require_folder(Storage(spark), folder)
    return [name for name, exists in zip(file_names, exists_flags) if exists]


def count_new_records(
    spark: SparkSession, folder: str, after: str | None = None
) -> DataFrame:
    """Count the `records` in each new file, returning null for unreadable files. Older files are not opened."""
    return inspect_files(spark, folder, list_new_files(spark, folder, after)).drop(
        "opening"
    )


def read_named_files(
    spark: SparkSession, folder: str, file_names: Collection[str]
) -> RawFiles:
    """Materialize and number the files' records. Skip and report any file that is not a single valid JSON array.

    The same applies to a file whose record count changed because it was modified between validation and reading.
    """
    expected_counts = {
        row.file_name: row.records
        for row in inspect_files(spark, folder, file_names).dropna().collect()
    }
    raw_df = materialize_positions(
        scan_json_arrays(spark, folder, expected_counts, RECORD_SCHEMA)
    )
    file_stats = (
        raw_df.groupBy("file_name")
        .agg(F.count("*").alias("records"), F.min("_position").alias("_first"))
        .collect()
    )
    actual_counts = {row.file_name: row.records for row in file_stats}
    valid_files = {
        name
        for name, count in expected_counts.items()
        if actual_counts.get(name, 0) == count
    }
    if unreadable := sorted(set(file_names) - valid_files):
        log.warning("skipping unreadable files: %s", ", ".join(unreadable))
    offsets = [row.asDict() for row in file_stats if row.file_name in valid_files]
    valid_df = raw_df.join(
        create_local_df(spark, offsets, "file_name string, _first bigint"), "file_name"
    )
    numbered_df = valid_df.withColumn(
        "record_no", col("_position") - col("_first") + 1
    ).drop("_position", "_first")
    return RawFiles(numbered_df, sorted(valid_files), unreadable)


def read_raw_files(
    spark: SparkSession, folder: str, after: str | None = None
) -> RawFiles:
    """Read the files returned by `list_new_files`, skipping unreadable ones."""
    return read_named_files(spark, folder, list_new_files(spark, folder, after))


def read_column_map(spark: SparkSession, path: str) -> dict[str, str]:
    """Load a JSON object that maps record fields to table columns."""
    column_map = json.loads(Storage(spark).read(path))
    if not (
        isinstance(column_map, dict)
        and column_map
        and all(isinstance(v, str) for v in column_map.values())
    ):
        raise DataError(f"{path} does not map field names to column names")
    return column_map
