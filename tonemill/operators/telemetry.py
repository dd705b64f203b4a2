"""Counters, histograms and gauges from the scoring service's event log. Duplicate events are counted once."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    unix_date,
    when,
)

from tonemill.functions.labels import CLASS_NAMES, CLASSES, class_counts, class_name
from tonemill.functions.logits import is_finite
from tonemill.functions.times import period_start
from tonemill.operators.joins import lookup_join
from tonemill.operators.registry import CHAMPION, champion_periods

# Upper bounds of the duration buckets, in seconds.
DURATION_BUCKETS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

WINDOW_SECONDS = 30

# Accuracy for percentile_approx: the rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def _is_success() -> Column:
    return col("outcome").eqNullSafe("success")


def _version_label() -> Column:
    return coalesce("model_version", lit("None")).alias("model_version")


def _item_count() -> Column:
    return greatest("item_count", lit(0))


def _day() -> Column:
    return col("event_at").cast("date").alias("event_day")


def _deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event. Duplicates are identical in every column, so only the required columns are shuffled."""
    return events.select("event_id", *columns).distinct()


def count_predictions(requests: DataFrame) -> DataFrame:
    """Count the elements of `predictions` by model version, outcome and label. Failed requests get the label 'error'."""
    exploded = requests.select(
        _version_label(),
        _is_success().alias("ok"),
        explode("predictions").alias("member"),
    )
    label = when(
        col("ok"), coalesce(class_name(col("member")), lit("unknown"))
    ).otherwise("error")
    outcome = when(col("ok"), "success").otherwise("error")
    return exploded.groupBy(
        "model_version", outcome.alias("outcome"), label.alias("predicted_label")
    ).agg(count("*").alias("predictions"))


def prediction_counts(events: DataFrame) -> DataFrame:
    """Apply `count_predictions` to the deduplicated predict events."""
    return count_predictions(
        _deduplicate_events(
            events.filter(_is_event_type("predict")),
            "model_version",
            "outcome",
            "predictions",
        )
    )


def duration_histogram(
    events: DataFrame, bounds: tuple[float, ...] = DURATION_BUCKETS
) -> DataFrame:
    """Compute cumulative duration buckets, count and sum: one series per version for predictions, one for all reloads."""
    seconds = col("duration_seconds")
    series = (
        when(_is_event_type("reload"), "all")
        .otherwise(_version_label())
        .alias("model_version")
    )
    durations = _deduplicate_events(
        events.filter(
            (_is_event_type("predict") | _is_event_type("reload")) & is_finite(seconds)
        ),
        "event_type",
        series,
        seconds,
    )
    cumulative_counts = array(
        *(count_if(seconds <= bound) for bound in bounds), count("*")
    )
    buckets = map_from_arrays(lit([*map(str, bounds), "+Inf"]), cumulative_counts)
    return (
        durations.groupBy("event_type", "model_version")
        .agg(
            buckets.alias("buckets"),
            count("*").alias("total_count"),
            F.sum(seconds).alias("total_seconds"),
        )
        .select(
            "event_type",
            "model_version",
            explode("buckets").alias("le", "bucket_count"),
            "total_count",
            "total_seconds",
        )
    )


def latency_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute the timed request count, max latency and approximate quantiles (mergeable sketch) per version and day."""
    seconds = col("duration_seconds")
    quantiles = percentile_approx(
        seconds, [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        _deduplicate_events(
            events.filter(_is_event_type("predict") & is_finite(seconds)),
            _version_label(),
            _day(),
            seconds,
        )
        .groupBy("model_version", "event_day")
        .agg(
            count("*").alias("requests"),
            F.max(seconds).alias("max_seconds"),
            *(
                quantiles[i].alias(f"p{percent}")
                for i, percent in enumerate(percentiles)
            ),
        )
    )


def service_counters(events: DataFrame) -> DataFrame:
    """Count requests, scored texts and reloads by outcome per replica and day, with a running total of texts."""
    items = when(_is_event_type("predict"), _item_count()).otherwise(0).alias("items")
    daily = (
        _deduplicate_events(
            events,
            "replica_name",
            _day(),
            "event_type",
            _is_success().alias("ok"),
            items,
        )
        .groupBy("replica_name", "event_day")
        .agg(
            count_if(_is_event_type("predict")).alias("requests"),
            F.sum("items").alias("item_total"),
            count_if(_is_event_type("reload") & col("ok")).alias("reloads_ok"),
            count_if(_is_event_type("reload") & ~col("ok")).alias("reloads_failed"),
        )
    )
    cumulative_window = Window.partitionBy("replica_name").orderBy("event_day")
    return daily.withColumn(
        "items_to_date", F.sum("item_total").over(cumulative_window)
    )


def window_counters(
    requests: DataFrame, seconds: int = WINDOW_SECONDS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate deduplicated predict events (batch or streaming) into request, error, item and duration counters.

    Counters are per version and window. `duration_buckets` holds the cumulative request counts for DURATION_BUCKETS.
    """
    duration = when(is_finite(col("duration_seconds")), col("duration_seconds"))
    return requests.groupBy(
        period_start(col("event_at"), seconds).alias("window_start"),
        _version_label(),
        *by,
    ).agg(
        count("*").alias("requests"),
        count_if(~_is_success()).alias("errors"),
        F.sum(_item_count()).alias("item_total"),
        count(duration).alias("timed_requests"),
        coalesce(F.sum(duration), lit(0.0)).alias("total_seconds"),
        array(*(count_if(duration <= bound) for bound in DURATION_BUCKETS)).alias(
            "duration_buckets"
        ),
    )


def period_histogram(counters: DataFrame, seconds: int = 3600) -> DataFrame:
    """Roll up the cumulative duration buckets from `window_counters` to one row per period, version and bound."""
    bounds = lit([*map(str, DURATION_BUCKETS), "+Inf"])
    buckets = explode(
        map_from_arrays(bounds, array_append("duration_buckets", col("timed_requests")))
    )
    period = period_start(col("window_start"), seconds).alias("period_start")
    exploded = counters.filter(col("timed_requests") > 0).select(
        period, "model_version", buckets.alias("le", "n")
    )
    return exploded.groupBy("period_start", "model_version", "le").agg(
        F.sum("n").alias("bucket_count")
    )


def current_gauges(events: DataFrame) -> DataFrame:
    """Return each replica's last reported version and health (1 or 0) from its latest health check or failed reload."""

    def get_latest(condition: Column, value: Column) -> Column:
        return F.max(
            when(condition, struct("event_at", "event_id", value.alias("value")))
        )

    status = get_latest(
        _is_event_type("health")
        | (_is_event_type("reload") & (col("outcome") == "error")),
        _is_success().cast("int"),
    )
    return events.groupBy("replica_name").agg(
        status["value"].alias("health_status"),
        status["event_at"].alias("status_at"),
        get_latest(_is_event_type("health"), col("model_version"))["value"].alias(
            "serving_version"
        ),
    )


def with_champion_at(
    requests: DataFrame, registry_events: DataFrame, model_name: str
) -> DataFrame:
    """As-of join: add the model's `champion` at each request's `event_at`, or null if there was none.

    Champion periods are exploded by calendar day, turning the range join into an equi-join that avoids
    shuffling the requests. Requests after the last change use the day of that change as their join key.
    """
    periods = champion_periods(registry_events.filter(col("model_name") == model_name))
    first_day = unix_date(col("valid_from").cast("date"))
    last_day = coalesce(unix_date(col("valid_to").cast("date")), first_day)
    min_day, max_day = periods.agg(F.min(first_day), F.max(first_day)).first()
    if min_day is None:
        return requests.withColumn(CHAMPION, lit(None).cast("string"))
    periods_by_day = (
        periods.withColumn("_day", explode(sequence(first_day, last_day)))
        .groupBy("_day")
        .agg(collect_list(struct("valid_from", CHAMPION)).alias("_periods"))
    )
    keyed = requests.withColumn(
        "_day", least(unix_date(col("event_at").cast("date")), lit(max_day))
    )
    joined = lookup_join(
        keyed,
        periods_by_day,
        "_day",
        "left",
        spread_by="event_id",
        lookup_rows=max_day - min_day + 1,
    )
    started_periods = F.filter(
        "_periods", lambda period: period["valid_from"] <= col("event_at")
    )
    return joined.withColumn(CHAMPION, array_max(started_periods)[CHAMPION]).drop(
        "_day", "_periods"
    )


def stale_traffic(
    events: DataFrame, registry_events: DataFrame, model_name: str
) -> DataFrame:
    """Count the requests served while a different version was champion, per replica and served version."""
    served = events.filter(_is_event_type("predict") & col("model_version").isNotNull())
    requests = with_champion_at(
        _deduplicate_events(served, "event_at", "replica_name", "model_version"),
        registry_events,
        model_name,
    )
    return (
        requests.withColumn(
            "stale_at", when(col(CHAMPION) != col("model_version"), col("event_at"))
        )
        .groupBy("replica_name", "model_version")
        .agg(
            count("*").alias("requests"),
            count("stale_at").alias("stale_requests"),
            F.min("stale_at").alias("first_stale_at"),
            F.max("stale_at").alias("last_stale_at"),
        )
    )


def prediction_drift(events: DataFrame, train_examples: DataFrame) -> DataFrame:
    """Compute the daily predicted class distribution and its total variation distance from the training labels."""
    baseline = train_examples.agg(
        array(*(avg((col("true_class") == c).cast("int")) for c in CLASSES))
    )
    daily = (
        _deduplicate_events(
            events.filter(_is_event_type("predict") & _is_success()),
            _day(),
            "predictions",
        )
        .select("event_day", explode("predictions").alias("member"))
        .filter(col("member").isin(*CLASSES))
        .groupBy("event_day")
        .agg(count("*").alias("predictions"), *class_counts(col("member")))
        .withColumn("baseline", baseline.scalar())
    )
    shares = [
        (col(name.lower()) / col("predictions")).alias(f"{name.lower()}_share")
        for name in CLASS_NAMES
    ]
    distance = (
        reduce(operator.add, (F.abs(shares[c] - col("baseline")[c]) for c in CLASSES))
        / 2
    )
    return daily.select("event_day", "predictions", *shares, distance.alias("drift"))
