"""Training queries. Each returns predictions saved in the registry or computed from the registered models."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonemill.functions.logits import argmax, softmax
from tonemill.operators.datasets import filter_valid_examples
from tonemill.operators.registry import CHALLENGER, CHAMPION
from tonemill.operators.scoring import classify_per_model
from tonemill.plans import training
from tonemill.plans.registry import Registry, RunRecord
from tonemill.queries.inputs import EXPORT_TIME, SERVED_MODEL, Export

FIRST_MODEL = "tone_first"

_SAVED_PREDICTIONS_SCHEMA = "example_id bigint, true_class int, predicted_class int"


def _select_test_set(labeled: DataFrame) -> DataFrame:
    return filter_valid_examples(labeled, "test").select(
        "example_id", "true_class", "text"
    )


def _score_champion_and_challenger(
    export: Export, registry: Registry, run: RunRecord
) -> DataFrame:
    store = registry.store()
    models = {
        "new_class": store.load(run.model_name, run.model_version),
        "champion_class": store.load(run.model_name, run.champion_version),
    }
    return classify_per_model(
        _select_test_set(export.read("labeled_posts")), "text", models
    )


def _read_saved_predictions(registry: Registry, run: RunRecord) -> DataFrame:
    """Read `champion_class` and `challenger_class` per test example, null for a model the run did not evaluate."""
    join_keys = ["example_id", "true_class"]
    roles = (CHAMPION, CHALLENGER)
    prediction_dfs = [
        registry.artifact(run, role, _SAVED_PREDICTIONS_SCHEMA).withColumnRenamed(
            "predicted_class", f"{role}_class"
        )
        for role in roles
        if role in run.artifacts
    ]
    missing_columns = {
        f"{role}_class": lit(None).cast("int")
        for role in roles
        if role not in run.artifacts
    }
    return reduce(
        lambda left, right: left.join(right, join_keys), prediction_dfs
    ).withColumns(missing_columns)


def predict_test_set(
    registry: Registry, labeled: DataFrame, run: RunRecord
) -> DataFrame:
    """Predict test set classes and probabilities with the model version registered by `run`."""
    scored = registry.load(run.model_name, run.model_version).with_logits(
        _select_test_set(labeled), "text"
    )
    return scored.select(
        "example_id",
        "true_class",
        argmax(col("logits")).alias("predicted_class"),
        softmax(col("logits")).alias("probabilities"),
        lit(run.model_version).alias("model_version"),
    )


def baseline_training(
    spark: SparkSession, data_dir: str, model_name: str = FIRST_MODEL
) -> DataFrame:
    """Train and register a baseline classifier, and return its test set predictions and probabilities."""
    export = Export(spark, data_dir)
    registry = export.registry(weights=False)
    labeled = export.labeled()
    return predict_test_set(
        registry,
        labeled,
        training.train_baseline(registry, labeled, model_name, EXPORT_TIME),
    )


def weekly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the served model if its champion underperforms, and return both versions' test set predictions."""
    export = Export(spark, data_dir)
    registry = export.registry()
    run = training.weekly_retrain(registry, export.labeled(), SERVED_MODEL, EXPORT_TIME)
    return _read_saved_predictions(registry, run).select(
        "example_id",
        "true_class",
        lit(run.champion_version).cast("string").alias("champion_version"),
        "champion_class",
        lit(run.model_version is not None).alias("retrained"),
        lit(run.model_version).cast("string").alias("challenger_version"),
        "challenger_class",
        lit(run.promoted).alias("promoted"),
    )


def continue_training_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue training the latest version, evaluate it against the champion and return their test set predictions."""
    export = Export(spark, data_dir)
    registry = export.registry()
    run = training.continue_training(
        registry, export.labeled(), SERVED_MODEL, EXPORT_TIME
    )
    run_columns = lit(run.model_version).alias("new_version"), lit(run.status).alias(
        "status"
    )
    predictions = _score_champion_and_challenger(export, registry, run)
    return predictions.select(
        "example_id", "true_class", "new_class", "champion_class", *run_columns
    )


def epoch_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for three epochs and return each example's predicted class and loss per epoch."""
    export = Export(spark, data_dir)
    registry = export.registry(events=False, weights=False)
    run = training.train_with_curve(
        registry, export.labeled(), FIRST_MODEL, EXPORT_TIME
    )
    return registry.artifact(run, training.PREDICTIONS)


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the learning rate by cross-validation, refit, and return the out-of-fold and test set predictions."""
    export = Export(spark, data_dir)
    registry = export.registry(events=False, weights=False)
    run = training.tune(registry, export.labeled(), FIRST_MODEL, EXPORT_TIME)
    return registry.artifact(run, training.PREDICTIONS)


def train_and_score_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labeller's answers, holding out the last day's posts, and return a prediction for every post."""
    export = Export(spark, data_dir)
    registry = export.registry(events=False, weights=False)
    staging = export.read("staging_posts")
    answers = export.read("labeler_answers")
    holdout_start = EXPORT_TIME - timedelta(days=1)
    run = training.train_on_answers(
        registry, staging, answers, FIRST_MODEL, EXPORT_TIME, holdout_start
    )
    return registry.artifact(run, training.PREDICTIONS)
