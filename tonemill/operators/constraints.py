"""Map raw records to a table's schema and validate rows against its constraints."""

from __future__ import annotations

import json
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    length,
    lit,
    nullif,
    split,
    when,
)

from tonemill.errors import DataError
from tonemill.functions.times import parse_time
from tonemill.sources.schemas import STAGING, Field, TableSpec, require_columns

ColumnMap = Mapping[str, str]

# Maps raw record fields to staging columns.
RAW_TO_STAGING: ColumnMap = json.loads(
    (files("tonemill.sources") / "raw_to_staging.json").read_text()
)


def _get_target_fields(column_map: ColumnMap, spec: TableSpec) -> dict[str, Field]:
    fields_by_name = {field.name: field for field in spec.fields}
    if unknown_columns := [
        target for target in column_map.values() if target not in fields_by_name
    ]:
        raise DataError(f"the table has no columns {', '.join(unknown_columns)}")
    if len(set(column_map.values())) < len(column_map):
        raise DataError("the column map fills a column twice")
    return {source: fields_by_name[target] for source, target in column_map.items()}


def _cast_to_field_type(source: str, field: Field) -> Column:
    return (
        parse_time(col(source))
        if field.type == "timestamp_ntz"
        else col(source).try_cast(field.type)
    )


def _build_rules(column_map: ColumnMap, spec: TableSpec) -> dict[str, Column]:
    rules = {}
    for source, field in _get_target_fields(column_map, spec).items():
        if field.type != "string":
            rules[f"bad_{source}"] = _cast_to_field_type(source, field).isNull() & (
                col(source).isNotNull() | field.required
            )
        elif field.required:
            rules[f"{source}_null"] = col(source).isNull()
        if field.max_length:
            rules[f"{source}_too_long"] = length(source) > field.max_length
    return rules


def violated_rules(
    column_map: ColumnMap = RAW_TO_STAGING, spec: TableSpec = STAGING
) -> Column:
    """Return the comma-separated rules a raw record violates, e.g. 'topic_null,bad_date_created', or '' if none."""
    return concat_ws(
        ",",
        *(
            when(is_violated, name)
            for name, is_violated in _build_rules(column_map, spec).items()
        ),
    )


def mapped_column_exprs(
    column_map: ColumnMap = RAW_TO_STAGING, spec: TableSpec = STAGING
) -> list[Column]:
    """Return expressions that cast and rename the mapped fields to match the target schema."""
    return [
        _cast_to_field_type(source, field).alias(field.name)
        for source, field in _get_target_fields(column_map, spec).items()
    ]


def map_columns(
    records: DataFrame,
    column_map: ColumnMap = RAW_TO_STAGING,
    spec: TableSpec = STAGING,
) -> DataFrame:
    """Select the mapped fields, cast and renamed to match the target schema, plus any lineage columns present."""
    require_columns(records, *column_map)
    mapped_columns = mapped_column_exprs(column_map, spec)
    return records.select(
        *mapped_columns,
        *(field.name for field in spec.lineage if field.name in records.columns),
    )


def find_raw_violations(hits: DataFrame) -> DataFrame:
    """Return one row per `rule` a crawl hit violates, with its `seq` as `row_key` and its number of `occurrences`."""
    per_key = hits.groupBy(
        col("seq").alias("row_key"), violated_rules().alias("rules")
    ).count()
    rules = concat_ws(
        ",", nullif("rules", lit("")), when(col("count") > 1, "duplicate_key")
    )
    return per_key.filter(rules != "").select(
        explode(split(rules, ",")).alias("rule"),
        "row_key",
        col("count").alias("occurrences"),
    )


def validate_table(df: DataFrame, spec: TableSpec) -> None:
    """Raise an error, citing an example, on a missing column, a null in a required column or a duplicate key."""
    require_columns(df, *spec.columns)
    required = [field.name for field in spec.fields if field.required]
    first_null_index = coalesce(
        *(when(isnull(name), index) for index, name in enumerate(required)), lit(None)
    )
    violation = (
        df.groupBy(*spec.key)
        .agg(count("*").alias("_rows"), F.min(first_null_index).alias("_null"))
        .filter((col("_rows") > 1) | col("_null").isNotNull())
        .first()
    )
    if violation:
        key = ", ".join(f"{name}={violation[name]}" for name in spec.key)
        reason = (
            "is repeated"
            if violation["_null"] is None
            else f"has a null {required[violation['_null']]}"
        )
        raise DataError(f"the row with {key} {reason}")
