"""Validate and score requests that contain either a single `text` or a list of `texts`."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from tonemill.operators.scoring import Model, classify


def _has_text() -> Column:
    return coalesce(col("text") != "", lit(False))


def request_error() -> Column:
    """Return the request's validation error ('both', 'neither' or 'null_member'), or null if it is valid."""
    has_texts = coalesce(size("texts") > 0, lit(False))
    return (
        when(_has_text() & has_texts, "both")
        .when(~_has_text() & ~has_texts, "neither")
        .when(exists("texts", lambda text: text.isNull()), "null_member")
    )


def explode_request_texts(requests: DataFrame) -> DataFrame:
    """Explode valid requests into one row per text, with a 1-based `text_no`.

    An invalid request produces a single row with `text_no` 0 and an `error`.
    """
    texts = when(
        isnull("error"), when(_has_text(), array("text")).otherwise(col("texts"))
    )
    return (
        requests.select("request_id", "text", "texts")
        .distinct()
        .withColumn("error", request_error())
        .select("request_id", "error", posexplode_outer(texts).alias("place", "text"))
        .select(
            "request_id",
            coalesce(col("place") + 1, lit(0)).alias("text_no"),
            "text",
            "error",
        )
    )


def score_requests(requests: DataFrame, model: Model | None) -> DataFrame:
    """Return each request's HTTP `status` and, for status 200, its `predictions` in input order."""
    status_if_valid = HTTPStatus.OK if model else HTTPStatus.SERVICE_UNAVAILABLE
    status = (
        when(isnull("error"), status_if_valid.value)
        .otherwise(HTTPStatus.UNPROCESSABLE_ENTITY.value)
        .alias("status")
    )
    texts = explode_request_texts(requests).select(
        "request_id", "text_no", status, coalesce("text", lit("")).alias("text")
    )
    scored = (
        classify(texts, "text", model)
        if model
        else texts.withColumn("predicted_class", lit(None).cast("int"))
    )
    ordered_classes = sort_array(collect_list(struct("text_no", "predicted_class")))[
        "predicted_class"
    ]
    predictions = when(col("status") == HTTPStatus.OK.value, ordered_classes)
    return scored.groupBy("request_id", "status").agg(predictions.alias("predictions"))
