"""Batch inference for a backlog of scoring requests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id, isnotnull, lit, when

from tonemill.operators.requests import score_requests
from tonemill.operators.telemetry import count_predictions
from tonemill.plans.registry import Registry
from tonemill.sources.schemas import TableSpec, fields
from tonemill.sources.table import Table
from tonemill.sources.versioned import Segment, Snapshot

ANSWERS = TableSpec(
    fields(
        request_id="bigint",
        status="int",
        predictions="array<int>",
        model_version="string",
    ),
    key=("request_id",),
)

COUNTERS = TableSpec(
    fields(
        counter="string",
        model_version="string",
        outcome="string",
        predicted_label="string",
        value="bigint",
    ),
    key=("counter", "model_version", "outcome", "predicted_label"),
)

_LABELS = ["model_version", "outcome", "predicted_label"]
_ANSWERS_VERSION = "answers_version"


class ServiceOutput:
    """Output tables for responses and their aggregate 'texts_scored' and 'predictions' counters."""

    def __init__(self, spark: SparkSession, root: str):
        self.answers = Table(spark, f"{root}/answers", ANSWERS)
        self.counters = Table(spark, f"{root}/counters", COUNTERS)


def _update_counters_incrementally(
    output: ServiceOutput, previous_snapshot: Snapshot
) -> None:
    """Update the counters, reading only the response segments added or removed since `previous_snapshot`.

    Falls back to a full recount if an interrupted run left the counters out of sync with `previous_snapshot`.
    """

    def compute_signed_counts(segments: Iterable[Segment], sign: int) -> DataFrame:
        responses = output.answers.read(segments).withColumn("outcome", lit("success"))
        return count_predictions(responses).select(
            *_LABELS, (sign * col("predictions")).alias("value")
        )

    current_snapshot = output.answers.snapshot()
    if (
        output.counters.snapshot().notes.get(_ANSWERS_VERSION)
        == previous_snapshot.version
    ):
        previous_segments = set(previous_snapshot.segments)
        current_segments = set(current_snapshot.segments)
        existing_counts = (
            output.counters.read()
            .filter(col("counter") == "predictions")
            .drop("counter")
        )
        partial_counts = existing_counts.unionByName(
            compute_signed_counts(current_segments - previous_segments, 1)
        ).unionByName(compute_signed_counts(previous_segments - current_segments, -1))
    else:
        partial_counts = compute_signed_counts(current_snapshot.segments, 1)
    counter_name = when(grouping_id() == 0, "predictions").otherwise("texts_scored")
    totals = partial_counts.groupingSets([_LABELS, []], *_LABELS).agg(
        counter_name.alias("counter"), F.sum("value").alias("total")
    )
    updated_counters = totals.filter(col("total") > 0).withColumnRenamed(
        "total", "value"
    )
    output.counters.overwrite(
        updated_counters, {_ANSWERS_VERSION: current_snapshot.version}
    )


def serve_batch_requests(
    output: ServiceOutput, registry: Registry, requests: DataFrame, model_name: str
) -> None:
    """Score all requests with the champion as of the start of the run and upsert the responses by request ID."""
    version = registry.roles(model_name).champion
    previous_snapshot = output.answers.snapshot()
    responses = score_requests(requests, registry.load(model_name, version))
    output.answers.upsert(
        responses.withColumn(
            "model_version", when(isnotnull("predictions"), lit(version))
        )
    )
    _update_counters_incrementally(output, previous_snapshot)
