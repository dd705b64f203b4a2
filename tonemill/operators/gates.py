"""Evaluate stored model versions on a test set and apply the validation, retraining and promotion gates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, posexplode, rank, when

from tonemill.operators.metrics import overall_metrics
from tonemill.operators.registry import CHALLENGER, CHAMPION, model_roles
from tonemill.operators.scoring import (
    VERSION,
    ModelStore,
    ModelVersion,
    classify_per_model,
)
from tonemill.runtime import collect_metadata, create_local_df

MIN_ACCURACY = 0.8
RETRAIN_BELOW = 0.85

MODELS_PER_PASS = 16


def predict_by_version(
    examples: DataFrame, store: ModelStore, versions: Iterable[ModelVersion]
) -> DataFrame:
    """Return the true and predicted class per example and model version, skipping versions without weights."""
    stored_versions = sorted(store.sizes.keys() & set(versions))
    examples = examples.select("example_id", "true_class", "text")

    def score_chunk(chunk: list[ModelVersion]) -> DataFrame:
        scored = classify_per_model(
            examples,
            "text",
            {f"class_{n}": store.load(*v) for n, v in enumerate(chunk)},
        )
        model_names, model_versions = (lit(list(values)) for values in zip(*chunk))
        classes = array(*(f"class_{n}" for n in range(len(chunk))))
        return scored.select(
            "true_class", posexplode(classes).alias("slot", "predicted_class")
        ).select(
            get(model_names, "slot").alias("model_name"),
            get(model_versions, "slot").alias("model_version"),
            "true_class",
            "predicted_class",
        )

    if not stored_versions:
        schema = "model_name string, model_version string, true_class int, predicted_class int"
        return create_local_df(examples.sparkSession, [], schema)
    chunks = (
        stored_versions[i : i + MODELS_PER_PASS]
        for i in range(0, len(stored_versions), MODELS_PER_PASS)
    )
    return reduce(DataFrame.unionByName, map(score_chunk, chunks))


def evaluate_versions(
    examples: DataFrame, store: ModelStore, versions: Iterable[ModelVersion]
) -> DataFrame:
    """Compute `overall_metrics` for each version that has weights. The result is empty if there are no examples."""
    return overall_metrics(predict_by_version(examples, store, versions), VERSION)


def _with_metrics(
    candidates: DataFrame, examples: DataFrame, store: ModelStore
) -> DataFrame:
    """Add the metrics for each row's model version, or nulls if it cannot be evaluated."""
    rows = collect_metadata(candidates, "model versions")
    metrics = evaluate_versions(
        examples, store, ((row.model_name, row.model_version) for row in rows)
    )
    local_candidates = create_local_df(
        candidates.sparkSession, [row.asDict() for row in rows], candidates.schema
    )
    return local_candidates.join(metrics, VERSION, "left")


def build_leaderboard(
    examples: DataFrame, store: ModelStore, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Rank all stored versions by F1, then accuracy, and add their validation status."""
    rank_window = Window.orderBy(F.round("f1", 9).desc(), F.round("accuracy", 9).desc())
    return evaluate_versions(examples, store, store.sizes).select(
        *VERSION,
        col("samples").alias("examples"),
        "accuracy",
        "f1",
        when(col("accuracy") >= min_accuracy, "approved")
        .otherwise("rejected")
        .alias("validation_status"),
        rank().over(rank_window).alias("place"),
    )


def evaluate_retrain_gate(
    examples: DataFrame,
    events: DataFrame,
    store: ModelStore,
    threshold: float = RETRAIN_BELOW,
) -> DataFrame:
    """Flag models whose champion (or else latest version) has accuracy below `threshold`. Missing versions score 0."""
    serving = model_roles(events).select(
        "model_name", coalesce(CHAMPION, "latest").alias("model_version")
    )
    accuracy = coalesce("accuracy", lit(0.0))
    return _with_metrics(serving, examples, store).select(
        *VERSION,
        accuracy.alias("accuracy"),
        (accuracy < threshold).alias("should_train"),
    )


def decide_promotion(
    examples: DataFrame, events: DataFrame, store: ModelStore, metric: str = "f1"
) -> DataFrame:
    """Decide whether each model's challenger beats its champion on `metric` ('f1' or 'accuracy'). Ties don't count."""
    if metric not in ("f1", "accuracy"):
        raise ValueError(f"promotion goes by 'f1' or 'accuracy', not {metric!r}")
    roles = (CHALLENGER, CHAMPION)
    candidates = model_roles(events).filter(col(CHALLENGER).isNotNull())
    evaluated = _with_metrics(
        candidates.unpivot("model_name", list(roles), "role", "model_version"),
        examples,
        store,
    )
    pivoted = evaluated.groupBy("model_name").agg(
        *(
            F.max(when(col("role") == role, col("model_version"))).alias(
                f"{role}_version"
            )
            for role in roles
        ),
        *(
            F.max(when(col("role") == role, col(metric))).alias(f"{role}_{metric}")
            for role in roles
        ),
    )
    challenger, champion = (col(f"{role}_{metric}") for role in roles)
    return pivoted.withColumn(
        "promote",
        challenger.isNotNull() & (champion.isNull() | (challenger > champion)),
    )
