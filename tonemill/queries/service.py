"""Queries for the scoring service's pending requests and telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import requests, telemetry
from tonemill.operators.datasets import filter_valid_examples
from tonemill.plans.serving import ServiceOutput, serve_batch_requests
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import SERVED_MODEL, Export


def request_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate prediction requests and explode them into one row per text."""
    return requests.explode_request_texts(
        Export(spark, data_dir).read("predict_requests")
    )


REQUEST_TEXTS_SQL = """
    WITH checked AS (
        SELECT DISTINCT request_id, if(text <> '', [text], texts) AS members,
               CASE WHEN text <> '' AND len(texts) > 0 THEN 'both'
                    WHEN coalesce(text, '') = '' AND coalesce(len(texts), 0) = 0 THEN 'neither'
                    WHEN list_count(texts) < len(texts) THEN 'null_member' END AS error
        FROM predict_requests)
    SELECT request_id, generate_subscripts(members, 1)::INT AS text_no, unnest(members) AS text, error
    FROM checked WHERE error IS NULL
    UNION ALL SELECT request_id, 0, NULL, error FROM checked WHERE error IS NOT NULL
"""


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every request as the service would and write the service counters; return the responses."""
    export = Export(spark, data_dir)
    output = ServiceOutput(spark, export.sandbox("service"))
    serve_batch_requests(
        output, export.registry(), export.read("predict_requests"), SERVED_MODEL
    )
    return output.answers.read().drop("model_version")


ANSWER_REQUESTS_SQL = f"""
    WITH texts AS ({REQUEST_TEXTS_SQL})
    SELECT request_id, CASE WHEN count(error) > 0 THEN 422 WHEN count(predicted) = 0 THEN 503 ELSE 200 END AS status,
           CASE WHEN status = 200 THEN list(predicted ORDER BY text_no) END AS predictions
    FROM texts LEFT JOIN {sql.scored("(SELECT request_id, text_no, text FROM texts)", "text")}
        USING (request_id, text_no)
    GROUP BY request_id
"""


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served predictions by model version, outcome and label."""
    return telemetry.prediction_counts(Export(spark, data_dir).read("service_events"))


_EXPLODED_PREDICTIONS = f"(SELECT *, unnest(predictions) AS member FROM {sql.DISTINCT_EVENTS} WHERE event_type = 'predict')"

PREDICTION_COUNTS_SQL = f"""
    SELECT coalesce(model_version, 'None') AS model_version, if(outcome = 'success', 'success', 'error') AS outcome,
           CASE WHEN outcome IS DISTINCT FROM 'success' THEN 'error'
                WHEN member IN (0, 1, 2) THEN {sql.CLASS_NAMES}[member + 1] ELSE 'unknown' END AS predicted_label,
           count(*) AS predictions
    FROM {_EXPLODED_PREDICTIONS} GROUP BY 1, 2, 3
"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative histograms of prediction latency per model version, and of reload duration."""
    return telemetry.duration_histogram(Export(spark, data_dir).read("service_events"))


DURATION_HISTOGRAM_SQL = f"""
    SELECT event_type, if(event_type = 'reload', 'all', coalesce(model_version, 'None')) AS model_version, le,
           {sql.count("duration_seconds <= ltrim(le, '+')::DOUBLE")} AS bucket_count, count(*) AS total_count,
           sum(duration_seconds) AS total_seconds
    FROM {sql.DISTINCT_EVENTS},
         unnest(split('0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf', ' ')) AS bounds(le)
    WHERE event_type IN ('predict', 'reload') AND isfinite(duration_seconds) GROUP BY 1, 2, 3
"""


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail prediction latency per model version and day."""
    return telemetry.latency_quantiles(Export(spark, data_dir).read("service_events"))


SORTED_DURATIONS_SQL = f"""
    SELECT coalesce(model_version, 'None') AS model_version, event_at::DATE AS event_day,
           list(duration_seconds ORDER BY duration_seconds) AS durations
    FROM {sql.DISTINCT_EVENTS} WHERE event_type = 'predict' AND isfinite(duration_seconds) GROUP BY 1, 2
"""


def service_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests, scored texts and model reloads per replica, with a running total of scored texts."""
    return telemetry.service_counters(Export(spark, data_dir).read("service_events"))


SERVICE_COUNTERS_SQL = f"""
    SELECT *, (sum(item_total) OVER (PARTITION BY replica_name ORDER BY event_day))::BIGINT AS items_to_date FROM (
        SELECT replica_name, event_at::DATE AS event_day, {sql.count("event_type = 'predict'")} AS requests,
               coalesce(sum(item_count) FILTER (event_type = 'predict' AND item_count > 0), 0)::BIGINT AS item_total,
               {sql.count("event_type = 'reload' AND outcome = 'success'")} AS reloads_ok,
               {sql.count("event_type = 'reload' AND outcome IS DISTINCT FROM 'success'")} AS reloads_failed
        FROM {sql.DISTINCT_EVENTS} GROUP BY ALL)
"""


def current_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest health status and served model version for each replica."""
    return telemetry.current_gauges(Export(spark, data_dir).read("service_events"))


def _latest_event_sql(condition: str) -> str:
    return f"""(
        SELECT DISTINCT ON (replica_name) * FROM service_events WHERE {condition}
        ORDER BY replica_name, event_at DESC, event_id DESC)"""


CURRENT_GAUGES_SQL = f"""
    SELECT replica_name, health_status, status_at, serving_version
    FROM (SELECT DISTINCT replica_name FROM service_events)
    LEFT JOIN (SELECT replica_name, if(outcome = 'success', 1, 0) AS health_status, event_at AS status_at
               FROM {_latest_event_sql("event_type = 'health' OR (event_type = 'reload' AND outcome = 'error')")})
        USING (replica_name)
    LEFT JOIN (SELECT replica_name, model_version AS serving_version FROM {_latest_event_sql("event_type = 'health'")})
        USING (replica_name)
"""


def stale_model_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests served by a model version that was not the champion at request time."""
    export = Export(spark, data_dir)
    return telemetry.stale_traffic(
        export.read("service_events"), export.read("registry_events"), SERVED_MODEL
    )


STALE_MODEL_TRAFFIC_SQL = f"""
    SELECT replica_name, model_version, count(*) AS requests, {sql.count("stale")} AS stale_requests,
           min(event_at) FILTER (stale) AS first_stale_at, max(event_at) FILTER (stale) AS last_stale_at
    FROM (SELECT *, model_version <> (
              SELECT if(r.event_type = 'set_alias', r.model_version, NULL) FROM registry_events AS r
              WHERE r.model_name = 'tone_base' AND r.alias_name = 'champion' AND r.event_at <= request.event_at
                AND r.event_type IN ('set_alias', 'delete_alias')
              ORDER BY r.event_id DESC LIMIT 1) AS stale
          FROM {sql.DISTINCT_EVENTS} AS request WHERE event_type = 'predict' AND model_version IS NOT NULL)
    GROUP BY ALL
"""


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift as the total variation distance between the predicted and training class distributions."""
    export = Export(spark, data_dir)
    train_set = filter_valid_examples(export.read("labeled_posts"), "train")
    return telemetry.prediction_drift(export.read("service_events"), train_set)


PREDICTION_DRIFT_SQL = f"""
    SELECT daily.*, (abs(negative_share - base[1]) + abs(neutral_share - base[2]) + abs(positive_share - base[3])) / 2
               AS drift
    FROM (SELECT event_at::DATE AS event_day, count(*) AS predictions, avg((member = 0)::INT) AS negative_share,
                 avg((member = 1)::INT) AS neutral_share, avg((member = 2)::INT) AS positive_share
          FROM {_EXPLODED_PREDICTIONS} WHERE outcome = 'success' AND member IN (0, 1, 2) GROUP BY 1) AS daily,
         (SELECT [avg((true_class = 0)::INT), avg((true_class = 1)::INT), avg((true_class = 2)::INT)] AS base
          FROM {sql.examples("train")})
"""
