"""Streaming jobs that load crawl hits into staging, score them into product, and deduplicate recurring texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from tonemill.operators.dedupe import QUIET_PERIOD, fold_slots, assign_time_buckets
from tonemill.plans.ingest import LoadRules, load_records, read_landed_files
from tonemill.plans.registry import Registry
from tonemill.plans.scoring import score_unscored
from tonemill.plans.warehouse import Warehouse
from tonemill.sources.schemas import TableSpec, fields
from tonemill.sources.versioned import Snapshot
from tonemill.streaming.live_table import LiveTable
from tonemill.streaming.runner import (
    EVENT_TIME,
    MicroBatch,
    StreamOptions,
    get_batch_files,
    deduplicate_stream,
    create_file_stream_reader,
    start,
)

Clock = Callable[[], datetime]

DEDUP_SLOTS = TableSpec(
    fields(
        slot="timestamp_ntz",
        digest="binary",
        text="string",
        seq="bigint",
        run_at="timestamp_ntz",
        seen_before="timestamp_ntz",
        opens_burst="boolean",
    ),
    key=("slot", "digest"),
    day_column="slot",
    key_fixes_day=True,
)


def _load_batch_idempotently(
    warehouse: Warehouse, batch: MicroBatch, load: Callable[[Snapshot, dict], object]
) -> bool:
    """Call `load` to commit to staging with the batch ID as a bookmark. Return False if already committed."""
    base = warehouse.staging.snapshot()
    bookmark_key = f"stream_{batch.stream_id}"
    if base.notes.get(bookmark_key, -1) >= batch.number:
        return False
    load(base, {bookmark_key: batch.number})
    return True


def stream_ingest(
    warehouse: Warehouse,
    hits: DataFrame,
    rules: LoadRules,
    clock: Clock,
    options: StreamOptions,
    then: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Clean, validate and append each hit exactly once, calling `then` after every commit.

    Hits with a null `seq` are not deduplicated.
    """

    def load_batch(batch: MicroBatch) -> None:
        if not _load_batch_idempotently(
            warehouse,
            batch,
            partial(load_records, warehouse, batch.rows, rules, clock()),
        ):
            # Deduplication state is only committed if the batch is fully consumed.
            batch.rows.count()
        then()

    deduped_df = deduplicate_stream(
        hits.filter(isnotnull("seq")), "seq", col("run_at"), options.max_delay
    ).drop(EVENT_TIME)
    return start(
        deduped_df.unionByName(hits.filter(isnull("seq"))),
        options,
        "append",
        load_batch,
    )


def make_scoring_step(
    warehouse: Warehouse, registry: Registry, model_name: str, clock: Clock
) -> Callable[[], int]:
    """Return an idempotent step that scores committed posts not yet moved to product with the current champion."""
    return lambda: score_unscored(
        warehouse, registry.champion(model_name), clock(), unmoved_only=True
    )


def stream_landing(
    warehouse: Warehouse,
    registry: Registry,
    landing_dir: str,
    rules: LoadRules,
    model_name: str,
    clock: Clock,
    options: StreamOptions,
) -> StreamingQuery:
    """Load each JSON array file arriving in `landing_dir` into staging exactly once, and score its posts into product.

    Files may arrive in any order. Empty, partially written or otherwise unreadable files are reported and skipped.
    They are retried on every later batch and at stream startup, and loaded once complete. If there is no champion
    model, posts remain in staging until the first batch that has one scores them.
    """
    score_pending = make_scoring_step(warehouse, registry, model_name, clock)
    reader_id = warehouse.staging.folder.storage.qualified(options.checkpoint)

    def load_files(file_names: Sequence[str], base: Snapshot, bookmark: dict) -> None:
        read_result, notes = read_landed_files(
            warehouse, base, reader_id, landing_dir, file_names
        )
        if file_names or read_result.intact:
            load_records(
                warehouse,
                read_result.records,
                rules,
                clock(),
                base,
                {**notes, **bookmark},
            )

    def load_and_score(batch: MicroBatch) -> None:
        _load_batch_idempotently(
            warehouse, batch, partial(load_files, get_batch_files(batch, options))
        )
        score_pending()

    if warehouse.staging.exists():
        load_files([], warehouse.staging.snapshot(), {})
        score_pending()
    landing_df = create_file_stream_reader(warehouse.spark).text(
        landing_dir, pathGlobFilter="*.json"
    )
    return start(landing_df, options, "append", load_and_score)


def stream_dedupe(
    slots: LiveTable,
    hits: DataFrame,
    options: StreamOptions,
    quiet: timedelta = QUIET_PERIOD,
) -> StreamingQuery:
    """Track the first hit in each burst of duplicate texts. A late hit may become the first, or merge two bursts.

    No streaming state is kept between batches. Each batch is merged only with the stored rows for its own texts and
    time buckets, so its cost does not grow with the stream's history and late hits are never dropped.
    """
    return slots.accumulate(
        assign_time_buckets(hits, quiet), partial(fold_slots, quiet=quiet), options
    )


def kept_posts(slots: LiveTable) -> DataFrame:
    """Return the posts retained by `stream_dedupe`: the first in each burst of duplicate texts."""
    return slots.read().filter("opens_burst").select("seq", "text", "run_at")
