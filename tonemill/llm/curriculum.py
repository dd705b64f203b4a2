"""Curriculum scheduling: mix data sources using weights that vary during training.

A source's weight is a piecewise linear function of training time, which runs from 0 to 1. Its integral determines the
source's share of the token budget, and its cumulative integral gives the source's token demand up to each point in
time. A document's position is the time at which that demand reaches the document's midpoint. Sorting by position
interleaves the sources so that every training interval has its scheduled mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tonemill.errors import DataError
from tonemill.llm.columns import wrap_input_row, let, unwrap_input_row, word_count
from tonemill.operators.numbering import number_by_sort
from tonemill.parallelism import task_slots
from tonemill.runtime import materialize

TRAINING_ORDER = ("position", "source", "doc_id")

# Per-source cumulative sums are computed in hash-range buckets, several per task. Bucketing does not affect the result.
_MIN_BUCKET_BITS = 10
_BUCKETS_PER_TASK = 4


def round_robin_schedule(docs: DataFrame, curves: list[list[float]]) -> DataFrame:
    """Build a schedule that assigns weight curves to sources round-robin, in code point order with nulls last."""
    sources = number_by_sort(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    curve_array = array(*(lit([float(weight) for weight in curve]) for curve in curves))
    return sources.select(
        "source",
        curve_array[((col("number") - 1) % len(curves)).cast("int")].alias("weights"),
    )


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's `weights`, their cumulative integral `demand` at each knot, and their mean `weight`."""
    raw = col("weights").cast("array<double>")
    knots = when(F.size(raw) == 1, concat(raw, raw)).when(F.size(raw) > 1, raw)
    weights = col("weights")
    demand = aggregate(
        sequence(lit(1), F.size(weights) - 1),
        array(lit(0.0)),
        lambda acc, knot: array_append(
            acc, acc[knot - 1] + (weights[knot - 1] + weights[knot]) / 2
        ),
    )
    is_valid = coalesce(
        forall(weights, lambda weight: (weight >= 0) & (weight < math.inf)), lit(False)
    )
    return (
        schedule.groupBy(array("source").alias("key"))
        .agg(F.min(knots).alias("weights"), count("*").alias("entries"))
        .withColumns({"demand": demand, "faulty": (col("entries") > 1) | ~is_valid})
        .withColumn("weight", element_at("demand", -1) / (F.size(weights) - 1))
    )


def _tokens_per_weight(sources: DataFrame, budget: float | None, cap: Column) -> float:
    """Use water-filling to find the scale at which the allocations `min(scale * weight, cap)` sum to the budget."""
    scale, weight = 0.0, col("weight")
    while True:
        is_capped = cap <= scale * weight
        invalid_count, total, capped_tokens, active_weight = sources.agg(
            count_if("faulty"),
            zeroifnull(F.sum("source_size")),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if invalid_count:
            raise DataError(
                "a schedule needs one row per source, with one or more finite weights of at least 0"
            )
        next_scale = (
            ((total if budget is None else budget) - capped_tokens) / active_weight
            if active_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return scale
        scale = next_scale


def _inverse_demand_cdf(fraction: Column) -> Column:
    """Return the time at which a source's cumulative demand reaches `fraction` of its total, for 0 < fraction < 1."""
    weights = col("weights")
    demand = col("demand")
    target_demand = fraction * element_at(demand, -1)

    def solve_segment(knot: Column) -> Column:
        remaining = target_demand - demand[knot]
        start_weight = weights[knot]
        slope = weights[knot + 1] - weights[knot]
        weight_at_target = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remaining, lit(0.0))
        )
        return (knot + 2 * remaining / (start_weight + weight_at_target)) / (
            F.size(weights) - 1
        )

    return let(
        F.size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1,
        solve_segment,
    )


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    *,
    size: Column | None = None,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Add `size`, `source_size`, the source's token `target`, and `positions` (the document's training times).

    `schedule` has columns `source` and `weights`, the weights at evenly spaced times from 0 to 1; a single weight is
    treated as constant. `size` defaults to the word count of `text`, and `budget` to the sum of all sizes. Each target
    is capped at `max_epochs` times the source's size, and the excess is redistributed to the other sources by weight.
    Each source is read in the same seeded order for as many epochs as needed. Documents are never split, so a source
    deviates from its target by at most half a document.

    A null source is treated as a regular source. Sources missing from the schedule, and documents of size 0 or null,
    get no positions. Duplicate rows count as separate documents, and rows with the same source, id and size are
    interchangeable.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    bucket_bits = max(
        _MIN_BUCKET_BITS,
        (_BUCKETS_PER_TASK * task_slots(docs.sparkSession)).bit_length(),
    )
    keyed = (
        wrap_input_row(docs, key=array("source"), doc_id=col("doc_id"), size=size)
        .withColumn("draw", xxhash64("doc_id", "size", lit(seed)))
        .withColumn("bucket", shiftright("draw", 64 - bucket_bits))
    )
    buckets = materialize(
        keyed.groupBy("key", "bucket").agg(F.sum("size").alias("bucket_size")),
        "mix-buckets",
    )
    sizes = buckets.groupBy("key").agg(F.sum("bucket_size").alias("source_size"))
    sources = materialize(
        sizes.join(_integrate_schedule(schedule), "key", "left").fillna(
            {"weight": 0.0}
        ),
        "mix-sources",
    )
    cap = col("source_size") * float(max_epochs)
    targets = sources.withColumn(
        "target", least(_tokens_per_weight(sources, budget, cap) * col("weight"), cap)
    )

    preceding = (Window.unboundedPreceding, -1)
    bucket_offset = F.sum("bucket_size").over(
        Window.partitionBy("key").orderBy("bucket").rowsBetween(*preceding)
    )
    bucket_window = (
        Window.partitionBy("key", "bucket")
        .orderBy("draw", "doc_id", "size")
        .rowsBetween(*preceding)
    )
    offsets = buckets.withColumn("bucket_start", zeroifnull(bucket_offset)).join(
        targets, "key"
    )
    joined = keyed.withColumn(
        "start", zeroifnull(F.sum("size").over(bucket_window))
    ).join(offsets, ["key", "bucket"])

    midpoint = col("bucket_start") + col("start") + col("size") / 2
    epoch_midpoints = array(
        *(midpoint + epoch * col("source_size") for epoch in range(max_epochs))
    )
    scheduled_midpoints = F.filter(
        epoch_midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        scheduled_midpoints, lambda offset: _inverse_demand_cdf(offset / col("target"))
    )
    return unwrap_input_row(
        joined.withColumn("positions", positions),
        "size",
        "source_size",
        "target",
        "positions",
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per document and `epoch`, range-sorted by `position`."""
    wrapped = wrap_input_row(plan, positions=col("positions"))
    exploded = wrapped.select("row", posexplode("positions").alias("epoch", "position"))
    return (
        unwrap_input_row(exploded, "epoch", "position")
        .drop("positions")
        .orderBy(*TRAINING_ORDER)
    )
