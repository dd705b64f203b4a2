"""Generic, parameterized helpers for filtering, selecting and updating rows."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from tonemill.functions.times import time_literal
from tonemill.sources.schemas import require_columns


def literal(value: object) -> Column:
    """Convert a Python value to a literal column. Datetimes become timestamps without a time zone."""
    return time_literal(value) if isinstance(value, datetime) else lit(value)


def all_equal(conditions: Mapping[str, object]) -> Column:
    """Build a predicate that every named column equals its value. As in SQL, a null on either side never matches."""
    return reduce(
        operator.and_,
        (col(name) == literal(value) for name, value in conditions.items()),
        lit(True),
    )


def filter_time_range(
    df: DataFrame, time_col: str, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter to rows with `time_col` in [`since`, `until`). A bound of None is ignored."""
    if since:
        df = df.filter(col(time_col) >= time_literal(since))
    return df.filter(col(time_col) < time_literal(until)) if until else df


def select_rows(
    df: DataFrame,
    columns: Sequence[str] = (),
    conditions: Mapping[str, object] | None = None,
    predicate: Column | str | None = None,
    limit: int = 0,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Select rows matching all equality conditions and the predicate, which must be trusted SQL or a Column.

    Empty `columns` selects all columns, and a `limit` of 0 means no limit. Pass `order_by` for a deterministic limit.
    """
    if limit < 0:
        raise ValueError("the limit cannot be negative")
    df = df.filter(all_equal(conditions or {}))
    if predicate is not None:
        df = df.filter(predicate)
    if limit:
        df = (df.orderBy(*order_by) if order_by else df).limit(limit)
    return df.select(*columns) if columns else df


def update_rows(
    df: DataFrame, condition: Column, updates: Mapping[str, object], now: datetime
) -> DataFrame:
    """Apply `updates` and set `updated_at` on rows matching `condition`, evaluated against the original values."""
    updates = {**updates, "updated_at": now}
    require_columns(df, *updates)
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: when(condition, literal(value).cast(dtypes[name])).otherwise(
                col(name)
            )
            for name, value in updates.items()
        }
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown on it. Use for expensive expressions that are filtered on later.

    The optimizer pushes a filter below a projection by inlining the expression, which evaluates it twice. It cannot
    do this with the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))
