"""Backfill pipeline from historical crawl hits to the dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tonemill.operators.dedupe import deduplicate_by_text
from tonemill.plans.ingest import LoadRules, load_records
from tonemill.plans.registry import Registry
from tonemill.plans.scoring import daily_scoring
from tonemill.plans.warehouse import Warehouse, refresh_dashboard


def backfill(
    warehouse: Warehouse,
    registry: Registry,
    hits: DataFrame,
    rules: LoadRules,
    model_name: str,
    now: datetime,
) -> None:
    """Load the same posts as the hourly ingest, bypassing the lake, then score them and refresh the dashboard.

    Each stage is idempotent (the load skips hits by `seq`), so a restart does not double-count posts.
    """
    base = warehouse.staging.snapshot()
    loaded_df = warehouse.staging.read(base.segments, lineage=True).filter(
        isnotnull("seq")
    )
    load_records(
        warehouse,
        deduplicate_by_text(hits, within=["run_at"]).join(
            loaded_df, "seq", "left_anti"
        ),
        rules,
        now,
        base,
    )
    daily_scoring(warehouse, registry, model_name, now)
    refresh_dashboard(warehouse)
