"""Derive the model registry's state from its event log. Events are ordered by `event_id`."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tonemill.runtime import collect_metadata

CHAMPION = "champion"
CHALLENGER = "challenger"


class ModelRoles(NamedTuple):
    """A model's champion, challenger and highest registered versions. Each is None if absent."""

    champion: str | None = None
    challenger: str | None = None
    latest: str | None = None

    @property
    def next_version(self) -> str:
        return str(int(self.latest or 0) + 1)


def _version_number() -> Column:
    version = col("model_version")
    return when(version.rlike(r"\A[1-9][0-9]{0,8}\z"), version.try_cast("int"))


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def alias_changes(events: DataFrame) -> DataFrame:
    """Return the events that set or delete an alias, with its new target version in `holder` (null if deleted)."""
    changes = events.filter(
        (_is_event_type("set_alias") | _is_event_type("delete_alias"))
        & col("alias_name").isNotNull()
    )
    return changes.withColumn(
        "holder", when(_is_event_type("set_alias"), col("model_version"))
    )


def version_numbers(events: DataFrame) -> DataFrame:
    """Return each model's count of registered `versions`, numerically highest `latest_version` and `next_version`."""
    registered_version = when(_is_event_type("register"), _version_number())
    return events.groupBy("model_name").agg(
        count_distinct(registered_version).alias("versions"),
        F.max(registered_version).alias("latest_version"),
        (coalesce(F.max(registered_version), lit(0)) + 1).alias("next_version"),
    )


def version_stages(events: DataFrame) -> DataFrame:
    """Return the current stage of each registered version, defaulting to the string 'None'."""
    latest_stage = max_by(
        "stage_name", when(_is_event_type("set_stage"), col("event_id"))
    )
    return (
        events.filter(_version_number().isNotNull())
        .groupBy("model_name", "model_version")
        .agg(
            coalesce(latest_stage, lit("None")).alias("stage_name"),
            bool_or(_is_event_type("register")).alias("registered"),
        )
        .filter("registered")
        .drop("registered")
    )


def latest_in_stage(events: DataFrame) -> DataFrame:
    """Return the highest version and the number of `versions` currently in each stage of each model."""
    return (
        version_stages(events)
        .groupBy("model_name", "stage_name")
        .agg(
            F.max(_version_number()).cast("string").alias("model_version"),
            count("*").alias("versions"),
        )
    )


def current_aliases(events: DataFrame) -> DataFrame:
    """Return the version each model alias currently points to and when the alias was set."""
    latest = max_by(
        struct(col("holder").alias("model_version"), col("event_at").alias("set_at")),
        "event_id",
    )
    return (
        alias_changes(events)
        .groupBy("model_name", "alias_name")
        .agg(latest.alias("latest"))
        .select("model_name", "alias_name", "latest.*")
        .filter(col("model_version").isNotNull())
    )


def model_roles(events: DataFrame) -> DataFrame:
    """Return each model's `champion`, `challenger` and `latest` registered version as nullable strings."""

    def resolve_alias(alias: str) -> Column:
        is_alias_event = (
            _is_event_type("set_alias") | _is_event_type("delete_alias")
        ) & (col("alias_name") == alias)
        version = when(_is_event_type("set_alias"), col("model_version"))
        return max_by(version, when(is_alias_event, col("event_id"))).alias(alias)

    latest = F.max(when(_is_event_type("register"), _version_number())).cast("string")
    return events.groupBy("model_name").agg(
        resolve_alias(CHAMPION), resolve_alias(CHALLENGER), latest.alias("latest")
    )


def roles_by_model(events: DataFrame) -> dict[str, ModelRoles]:
    """Collect `model_roles` into a dict keyed by model name, in code point order.

    The log has only a few rows per run, so it is coalesced to one partition to avoid a shuffle.
    """
    rows = sorted(
        collect_metadata(model_roles(events.coalesce(1)), "models"),
        key=lambda row: row.model_name,
    )
    return {name: ModelRoles(*versions) for name, *versions in rows}


def champion_history(events: DataFrame) -> DataFrame:
    """Return one row per continuous period a version was champion, with its start, end and the previous champion."""
    event_window = Window.partitionBy("model_name").orderBy("event_id")
    return (
        alias_changes(events)
        .filter(col("alias_name") == CHAMPION)
        .withColumn(
            "changes_hands", ~col("holder").eqNullSafe(lag("holder").over(event_window))
        )
        .filter("changes_hands")
        .withColumn("ended_at", lead("event_at").over(event_window))
        .filter(col("holder").isNotNull())
        .select(
            "event_id",
            "model_name",
            "model_version",
            col("event_at").alias("started_at"),
            "ended_at",
            lag("holder").over(event_window).alias("replaced_version"),
        )
    )


def champion_periods(events: DataFrame) -> DataFrame:
    """Return each model's `champion` (or null) per [`valid_from`, `valid_to`) interval. The last `valid_to` is null.

    Timestamps may be out of order relative to ids, so an event is in effect from its own timestamp until the earliest
    timestamp of any event with a higher id.
    """
    later_events = (
        Window.partitionBy("model_name")
        .orderBy(desc("event_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        alias_changes(events)
        .filter(col("alias_name") == CHAMPION)
        .select(
            "model_name",
            col("holder").alias(CHAMPION),
            col("event_at").alias("valid_from"),
            F.min("event_at").over(later_events).alias("valid_to"),
        )
        .filter(col("valid_to").isNull() | (col("valid_from") < col("valid_to")))
    )
