"""Training jobs. Each saves its model to the registry in the format used by the scoring jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, isnull, lit, posexplode, when

from tonemill.errors import DataError
from tonemill.functions.times import time_literal
from tonemill.operators.datasets import SETS, compute_split_sizes, filter_valid_examples
from tonemill.operators.encoding import SEQUENCE_LENGTH
from tonemill.operators.gates import MIN_ACCURACY, RETRAIN_BELOW
from tonemill.operators.labeling import get_latest_labels
from tonemill.operators.metrics import (
    batch_mean_loss,
    overall_metrics,
    with_prediction_and_loss,
)
from tonemill.operators.registry import CHALLENGER, CHAMPION
from tonemill.operators.scoring import TokenModel, classify, compute_logits_per_model
from tonemill.operators.training import (
    TrainingSettings,
    DataVolume,
    train,
    volume_aggregates,
)
from tonemill.operators.transformer import FINE_TUNING, Transformer, fine_tune
from tonemill.operators.tuning import FOLDS, LEARNING_RATES, cross_validate
from tonemill.plans.registry import Registry, Run, RunRecord
from tonemill.plans.validation import (
    validate_and_promote_version,
    evaluate,
    measure,
    evaluate_and_save,
    promote,
)
from tonemill.runtime import materialize, observe_metrics

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"

_DEFAULTS = TrainingSettings()


def _load_train_test_sets(
    run: Run, labeled: DataFrame, needed: Sequence[str] = SETS
) -> tuple[DataFrame, DataFrame, DataVolume]:
    """Return the valid train and test examples and the training data volume.

    Records the split sizes on the run and raises if any split in `needed` is empty.
    """
    sizes = compute_split_sizes(
        filter_valid_examples(labeled, *SETS),
        needed,
        **volume_aggregates(col("dataset") == "train"),
    )
    run.record.parameters |= {
        "train_size": sizes.pop("train"),
        "test_size": sizes.pop("test"),
    }
    return (
        filter_valid_examples(labeled, "train"),
        filter_valid_examples(labeled, "test"),
        DataVolume(**sizes),
    )


def _loss_metrics(epoch_losses: list[float]) -> dict:
    return {"epoch_losses": epoch_losses, "final_train_loss": epoch_losses[-1]}


def _register_next_version(run: Run, model: TokenModel | Transformer) -> None:
    run.register(run.registry.roles(run.record.model_name).next_version, model)


def train_baseline(
    registry: Registry,
    labeled: DataFrame,
    model_name: str,
    now: datetime,
    settings: TrainingSettings = _DEFAULTS,
) -> RunRecord:
    """Train a model from scratch, evaluate it on the test set and register it."""
    run = Run(registry, "baseline", model_name, now, asdict(settings))
    if run.finished:
        return run.record
    train_set, test_set, volume = _load_train_test_sets(run, labeled)
    fit_result = train(train_set, "example_id", settings, volume=volume)
    model = fit_result.model()
    run.record.metrics = measure(test_set, {"new": model}, settings.batch_size)["new"]
    run.record.metrics |= _loss_metrics(fit_result.epoch_losses())
    _register_next_version(run, model)
    return run.finish("registered")


def train_transformer(
    registry: Registry,
    labeled: DataFrame,
    model_name: str,
    now: datetime,
    base_version: str,
    settings: TrainingSettings = FINE_TUNING,
    sequence_length: int = SEQUENCE_LENGTH,
) -> RunRecord:
    """Fine-tune a registered transformer, evaluate it after each epoch and register the result.

    Texts are truncated to `sequence_length` token IDs.
    """
    parameters = {
        **asdict(settings),
        "base_version": base_version,
        "length": sequence_length,
    }
    run = Run(registry, "transformer", model_name, now, parameters)
    if run.finished:
        return run.record
    train_set, test_set, volume = _load_train_test_sets(run, labeled)
    base_model = registry.load(model_name, base_version)
    losses = []
    epoch_metrics = []
    if not isinstance(base_model, Transformer):
        raise DataError(
            f"version {base_version} of {model_name} is no stored transformer"
        )
    for model, loss in fine_tune(
        train_set, "example_id", base_model, settings, sequence_length, volume
    ):
        losses.append(loss)
        epoch_metrics.append(
            evaluate(test_set, "example_id", model, settings.batch_size)
        )
        log.info(
            "epoch %d: mean training loss %.4f, test metrics %s",
            len(epoch_metrics),
            loss,
            epoch_metrics[-1],
        )
    run.record.metrics = {
        **epoch_metrics[-1],
        **_loss_metrics(losses),
        "curve": epoch_metrics,
    }
    _register_next_version(run, model)
    return run.finish("registered")


def weekly_retrain(
    registry: Registry,
    labeled: DataFrame,
    model_name: str,
    now: datetime,
    threshold: float = RETRAIN_BELOW,
    settings: TrainingSettings = _DEFAULTS,
) -> RunRecord:
    """If the champion's accuracy is below the threshold, train a challenger and promote it if it is more accurate.

    Falls back to the latest version if there is no champion. A model that cannot be loaded counts as accuracy 0.
    Each model scores the test set once, and its predictions are saved with the run as `champion` or `challenger`.
    """
    run = Run(
        registry,
        "retrain",
        model_name,
        now,
        {**asdict(settings), "threshold": threshold},
    )
    if run.finished:
        return run.record
    record = run.record
    roles = registry.roles(model_name)
    train_set, test_set, volume = _load_train_test_sets(run, labeled)
    record.champion_model = None if roles.champion is None else model_name
    record.champion_version = roles.latest if roles.champion is None else roles.champion
    champion = registry.load(model_name, record.champion_version)
    record.champion_metrics = evaluate_and_save(
        run, CHAMPION, test_set, champion, settings.batch_size
    )
    champion_accuracy = record.champion_metrics.get("accuracy", 0.0)
    if champion_accuracy >= threshold:
        return run.finish("champion_passed")
    fit_result = train(train_set, "example_id", settings, volume=volume)
    challenger = fit_result.model()
    record.metrics = evaluate_and_save(
        run, CHALLENGER, test_set, challenger, settings.batch_size
    )
    record.metrics |= _loss_metrics(fit_result.epoch_losses())
    run.register(roles.next_version, challenger)
    if record.metrics["accuracy"] <= champion_accuracy:
        return run.finish("champion_kept")
    promote(run)
    run.set_stage("Production")
    return run.finish("champion_promoted")


def continue_training(
    registry: Registry,
    labeled: DataFrame,
    model_name: str,
    now: datetime,
    min_accuracy: float = MIN_ACCURACY,
    settings: TrainingSettings = _DEFAULTS,
) -> RunRecord:
    """Continue training the latest version, register and validate the result, and promote it if it has the best F1."""
    run = Run(
        registry,
        "continue",
        model_name,
        now,
        {**asdict(settings), "min_accuracy": min_accuracy},
    )
    if run.finished:
        return run.record
    record = run.record
    roles = registry.roles(model_name)
    store = registry.store()
    train_set, test_set, volume = _load_train_test_sets(run, labeled)
    base_model = store.load(model_name, roles.latest)
    record.parameters["base_version"] = roles.latest if base_model else None
    fit_result = train(train_set, "example_id", settings, base_model, volume=volume)
    models = {
        CHALLENGER: fit_result.model(),
        CHAMPION: registry.load(model_name, roles.champion, store),
    }
    record.champion_model = None if roles.champion is None else model_name
    record.champion_version = roles.champion
    record.metrics, record.champion_metrics = measure(
        test_set, models, settings.batch_size
    ).values()
    record.metrics |= _loss_metrics(fit_result.epoch_losses())
    run.register(roles.next_version, models[CHALLENGER])
    if (
        validate_and_promote_version(
            run, roles, min_accuracy, unopposed=models[CHAMPION] is None
        )
        != "approved"
    ):
        return run.finish("validation_failed")
    return run.finish("champion_promoted" if record.promoted else "challenger_only")


def train_with_curve(
    registry: Registry,
    labeled: DataFrame,
    model_name: str,
    now: datetime,
    settings: TrainingSettings = _DEFAULTS,
) -> RunRecord:
    """Train and register a model, saving each example's predicted class and loss per epoch as `predictions`."""
    run = Run(registry, "curve", model_name, now, asdict(settings))
    if run.finished:
        return run.record
    train_set, _, volume = _load_train_test_sets(run, labeled, needed=["train"])
    fit_result = train(
        train_set, "example_id", settings, keep_epochs=True, volume=volume
    )
    models = {
        f"epoch_{epoch}": fit_result.model(epoch=epoch)
        for epoch in range(1, settings.epochs + 1)
    }
    passthrough_columns = ["example_id", "dataset", "true_class"]
    epoch_logits = (
        compute_logits_per_model(
            filter_valid_examples(labeled, *SETS).select(*passthrough_columns, "text"),
            "text",
            models,
        )
        .select(
            posexplode(array(*models)).alias("epoch", "logits"), *passthrough_columns
        )
        .withColumn("epoch", col("epoch") + 1)
    )
    predictions = run.save_table(PREDICTIONS, with_prediction_and_loss(epoch_logits))
    group_columns = ["epoch", "dataset"]
    losses = batch_mean_loss(
        predictions, "example_id", group_columns, settings.batch_size
    ).select(*group_columns, "loss")
    learning_curve = overall_metrics(
        predictions, group_columns, {"mean_loss": lambda *_: avg("loss")}
    ).join(losses, group_columns)
    epoch_metrics = [row.asDict() for row in sorted(learning_curve.collect())]
    run.record.metrics = {
        "curve": epoch_metrics,
        **_loss_metrics(fit_result.epoch_losses()),
    }
    for metrics in epoch_metrics:
        log.info(
            "epoch %(epoch)d, %(dataset)s: loss %(mean_loss).4f, accuracy %(accuracy).4f, F1 %(f1).4f",
            metrics,
        )
    _register_next_version(run, fit_result.model())
    return run.finish("registered")


def tune(
    registry: Registry,
    labeled: DataFrame,
    model_name: str,
    now: datetime,
    learning_rates: Sequence[float] = LEARNING_RATES,
    num_folds: int = FOLDS,
    settings: TrainingSettings = _DEFAULTS,
) -> RunRecord:
    """Select the learning rate with the best cross-validated F1 and register the model refitted with it.

    `predictions` contains out-of-fold predictions for the train set and the refitted model's predictions for
    the test set.
    """
    run = Run(
        registry,
        "tune",
        model_name,
        now,
        {**asdict(settings), "folds": num_folds, "rates": list(learning_rates)},
    )
    if run.finished:
        return run.record
    train_set, test_set, _ = _load_train_test_sets(run, labeled, needed=["train"])
    columns = "example_id", "dataset", "true_class", "text"
    cv_result = cross_validate(
        train_set.select(*columns), "example_id", settings, learning_rates, num_folds
    )
    test_predictions = classify(test_set.select(*columns), "text", cv_result.model)
    settings_label = "learning_rate={learning_rate}, epochs={epochs}, batch_size={batch_size}".format(
        **asdict(cv_result.settings)
    )
    predictions = cv_result.out_of_fold.unionByName(
        test_predictions, allowMissingColumns=True
    ).withColumn("setting", lit(settings_label))
    run.save_table(PREDICTIONS, predictions)
    run.record.parameters |= asdict(cv_result.settings)
    run.record.metrics = {
        **evaluate(test_set, "example_id", cv_result.model, settings.batch_size),
        **_loss_metrics(cv_result.epoch_losses),
        "settings": [
            {"learning_rate": rate, "validation_f1": f1}
            for rate, f1 in cv_result.f1_by_rate.items()
        ],
    }
    _register_next_version(run, cv_result.model)
    return run.finish("registered")


def train_on_answers(
    registry: Registry,
    staging: DataFrame,
    answers: DataFrame,
    model_name: str,
    now: datetime,
    holdout_start: datetime,
    settings: TrainingSettings = _DEFAULTS,
) -> RunRecord:
    """Train on labeled posts created before `holdout_start`, evaluate on the held-out ones, and classify all posts.

    `predictions` contains each post's `role` ('train', 'held_out' or 'unlabeled'), label and predicted class.
    """
    run = Run(
        registry,
        "answers",
        model_name,
        now,
        {**asdict(settings), "held_out_from": holdout_start.isoformat()},
    )
    if run.finished:
        return run.record
    labels = materialize(
        get_latest_labels(answers).withColumnRenamed("class_index", "true_class"),
        "labels",
    )
    role = (
        when(isnull("true_class"), "unlabeled")
        .when(col("created_at") < time_literal(holdout_start), "train")
        .otherwise("held_out")
    )
    posts = staging.select("tweet_id", "created_at", col("content").alias("text"))
    examples, observation = observe_metrics(
        posts.join(labels, "tweet_id").filter(role == "train"), **volume_aggregates()
    )
    examples = materialize(examples, "examples")
    fit_result = train(
        examples, "tweet_id", settings, volume=DataVolume(**observation.get)
    )
    model = fit_result.model()
    classified = classify(posts, "text", model).join(labels, "tweet_id", "left")
    label = col("true_class").alias("labeled_class")
    predictions = classified.select(
        "tweet_id", role.alias("role"), label, "predicted_class"
    )
    run.save_table(PREDICTIONS, predictions)
    holdout_set = posts.join(labels, "tweet_id").filter(role == "held_out")
    run.record.metrics = evaluate(
        holdout_set, "tweet_id", model, settings.batch_size
    ) | _loss_metrics(fit_result.epoch_losses())
    _register_next_version(run, model)
    return run.finish("registered")
