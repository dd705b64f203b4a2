"""Timestamp helpers. All timestamps are timezone-naive UTC; nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    lit,
    lpad,
    make_date,
    minute,
    second,
    substring,
    substring_index,
    timestamp_add,
    when,
)

# Lake hour keys use Asia/Bangkok time, which has no DST. A fixed offset avoids a slow per-row time zone lookup.
LAKE_UTC_OFFSET_HOURS = 7


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def time_literal(moment: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC."""
    return lit(as_utc(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse a timestamp formatted exactly as yyyy-MM-dd HH:mm:ss. Return null for malformed or invalid values."""
    matches_format = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(matches_format, text.try_cast("timestamp_ntz"))


def format_time(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, dropping fractional seconds."""
    return substring_index(moment.cast("string"), ".", 1)


def period_start(moment: Column, seconds: int) -> Column:
    """Truncate a timestamp to its period start. Periods align to midnight, so `seconds` must divide a day evenly."""
    if seconds <= 0 or 86_400 % seconds:
        raise ValueError(f"periods of {seconds} seconds do not divide a day")
    midnight = moment.cast("date").cast("timestamp_ntz")
    second_of_day = F.hour(moment) * 3600 + minute(moment) * 60 + second(moment)
    return timestamp_add("SECOND", second_of_day - second_of_day % seconds, midnight)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return period_start(moment, 3600)


def hour_key(moment: Column) -> Column:
    """Format a timestamp as a yyyyMMdd_HH key in the lake's time zone."""
    local_time = timestamp_add("HOUR", lit(LAKE_UTC_OFFSET_HOURS), moment)
    date_key = (
        F.year(local_time) * 10_000 + F.month(local_time) * 100 + dayofmonth(local_time)
    )
    return concat(
        lpad(date_key.cast("string"), 8, "0"),
        lit("_"),
        lpad(F.hour(local_time).cast("string"), 2, "0"),
    )


def hour_of_key(key: Column) -> Column:
    """Parse an `hour_key` into the UTC timestamp at the start of that hour."""
    year, month, day, hour = (
        substring(key, *span).cast("int") for span in ((1, 4), (5, 2), (7, 2), (10, 2))
    )
    return timestamp_add(
        "HOUR",
        hour - LAKE_UTC_OFFSET_HOURS,
        make_date(year, month, day).cast("timestamp_ntz"),
    )
