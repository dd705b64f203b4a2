"""Tests for model registry writes made by the training and validation jobs."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col

from tests.support import (
    NOW,
    WEIGHTS,
    make_dataframe,
    make_registry,
    rows,
    stopped_at_commit,
)
from tonemill.errors import CommitConflict, DataError
from tonemill.functions.times import time_literal
from tonemill.operators.constraints import validate_table
from tonemill.operators.datasets import SETS, filter_valid_examples
from tonemill.operators.registry import CHALLENGER, CHAMPION, ModelRoles
from tonemill.operators.training import TrainingSettings
from tonemill.plans import training, validation
from tonemill.plans.registry import Registry, Run
from tonemill.sources.schemas import LABELED_POSTS, REGISTRY_EVENTS

WORDS = {"bad": "NEGATIVE", "meh": "NEUTRAL", "good": "POSITIVE"}
WEAK_WEIGHTS = {"good": WEIGHTS["good"]}
ONE_EPOCH = TrainingSettings(epochs=1)


@pytest.fixture
def labeled(spark):
    pairs = list(WORDS.items()) * 4
    return make_dataframe(
        spark,
        LABELED_POSTS,
        [(n, SETS[n < 3], text, label) for n, (text, label) in enumerate(pairs)],
    )


def new_events(registry):
    events_df = registry.events.read().filter(col("event_at") == time_literal(NOW))
    named_df = events_df.withColumn("name", coalesce("stage_name", "alias_name"))
    return [
        event[1:]
        for event in rows(
            named_df, "event_id", "model_name", "event_type", "model_version", "name"
        )
    ]


def registration_events(version):
    aliases = [
        ("m", "set_alias", version, alias) for alias in (f"v{version}", "20240131")
    ]
    return [
        ("m", "register", version, None),
        ("m", "set_stage", version, "Staging"),
        *aliases,
    ]


def test_retraining_promotes_exactly_once_across_restarts(spark, folder, labeled):
    registry = make_registry(
        spark,
        folder,
        weights={("m", "1"): WEAK_WEIGHTS, ("m", "2"): {"left over": (1, 2, 3)}},
    )
    run_job = partial(
        training.weekly_retrain, registry, labeled, "m", NOW, settings=ONE_EPOCH
    )
    with stopped_at_commit(registry.events.folder):
        run_job()
    assert (registry.roles("m"), registry.runs()) == (ModelRoles("1", None, "1"), [])
    record = run_job()
    assert run_job() == record
    assert new_events(registry) == [
        *registration_events("2"),
        ("m", "delete_alias", None, "champion"),
        ("m", "set_alias", "2", "champion"),
        ("m", "set_stage", "2", "Production"),
    ]
    validate_table(registry.events.read(), REGISTRY_EVENTS)
    assert (record.parameters["train_size"], record.metrics["confusion"]) == (
        9,
        np.eye(3).tolist(),
    )
    champion = registry.champion("m")
    assert rows(champion.weights, "token") == sorted(zip(WORDS))
    assert (
        validation.measure(filter_valid_examples(labeled, "test"), {"m": champion})[
            "m"
        ].items()
        <= record.metrics.items()
    )
    predictions = (
        rows(registry.artifact(record, role), "example_id", "predicted_class")
        for role in (CHAMPION, CHALLENGER)
    )
    assert list(predictions) == [[(0, 0), (1, 0), (2, 2)], [(0, 0), (1, 1), (2, 2)]]


def test_retraining_is_skipped_when_champion_passes(spark, folder, labeled):
    registry = make_registry(spark, folder)
    record = training.weekly_retrain(registry, labeled, "m", NOW)
    assert (record.status, record.model_version, new_events(registry)) == (
        "champion_passed",
        None,
        [],
    )
    assert list(record.artifacts) == [CHAMPION]


@pytest.mark.parametrize(
    "job",
    [training.train_baseline, training.weekly_retrain, training.continue_training],
)
def test_training_rejects_empty_split_or_missing_columns(spark, folder, labeled, job):
    with pytest.raises(DataError, match="no usable rows in: test"):
        job(Registry(spark, folder), labeled.filter("dataset = 'train'"), "m", NOW)
    with pytest.raises(DataError, match="missing columns: sentiment"):
        job(Registry(spark, folder), labeled.drop("sentiment"), "m", NOW)


@pytest.mark.parametrize(
    ("min_accuracy", "status", "verdict", "aliases"),
    [
        (0.8, "challenger_only", "approved", [("m", "set_alias", "2", "challenger")]),
        (1.1, "validation_failed", "rejected", []),
    ],
)
def test_continued_training_without_improvement(
    spark, folder, labeled, min_accuracy, status, verdict, aliases
):
    registry = make_registry(spark, folder)
    assert (
        training.continue_training(
            registry, labeled, "m", NOW, min_accuracy, ONE_EPOCH
        ).status
        == status
    )
    assert new_events(registry) == [*registration_events("2"), *aliases]
    assert registry.tags("m", "2")["validation_status"] == verdict


def make_registry_with_challenger(spark, folder, champion_weights):
    events = [
        *registration_events("1")[:2],
        ("m", "set_alias", "7", "challenger"),
        ("a", "set_alias", "5", "champion"),
    ]
    return make_registry(
        spark, folder, events, {("m", "1"): WEIGHTS, ("a", "5"): champion_weights}
    )


def test_promotion_atomically_moves_champion_alias_between_models(
    spark, folder, labeled
):
    registry = make_registry_with_challenger(spark, folder, WEAK_WEIGHTS)
    run_job = partial(validation.validate_and_promote, registry, labeled, "m", NOW)
    with stopped_at_commit(registry.events.folder):
        run_job()
    assert registry.roles("a").champion == "5"
    assert run_job().promoted and run_job().promoted
    assert new_events(registry) == [
        ("m", "delete_alias", None, "challenger"),
        ("m", "set_alias", "1", "challenger"),
        ("a", "delete_alias", None, "champion"),
        ("m", "set_alias", "1", "champion"),
    ]
    assert registry.tags("m", "1") == {
        "validation_date": "2024-01-31T00:00:00",
        "validation_accuracy": 1.0,
        "validation_f1": 1.0,
        "validation_status": "approved",
        "replaced_model": "a",
        "replaced_version": "5",
    }


@pytest.mark.parametrize(
    "champion_weights", [WEIGHTS, {}], ids=["equal", "without weights"]
)
def test_champion_is_retained_unless_outperformed(
    spark, folder, labeled, champion_weights
):
    record = validation.validate_and_promote(
        make_registry_with_challenger(spark, folder, champion_weights),
        labeled,
        "m",
        NOW,
    )
    assert (record.status, record.promoted) == ("approved", False)


def test_each_validation_config_gets_its_own_result(spark, folder, labeled):
    registry = make_registry(
        spark, folder, registration_events("1")[:2], {("m", "1"): WEAK_WEIGHTS}
    )
    run_job = partial(
        validation.validate_and_promote, registry, labeled, "m", NOW, None
    )
    configs = (
        validation.ValidationConfig(min_accuracy=threshold, to_champion=False)
        for threshold in (0.4, 0.99, 0.4)
    )
    assert [run_job(config).status for config in configs] == [
        "approved",
        "rejected",
        "approved",
    ]
    assert new_events(registry) == [("m", "set_alias", "1", "challenger")]


def test_validate_models_can_skip_champion_promotion(spark, folder, labeled):
    events = [
        *registration_events("2")[:2],
        ("m", "set_alias", "1", "champion"),
        ("a.b", "register", "1", None),
    ]
    weights = {("m", "1"): WEAK_WEIGHTS, ("m", "2"): WEIGHTS}
    registry = make_registry(
        spark, folder, [*events, ("a.b", "set_stage", "1", "Staging")], weights
    )
    run_job = partial(validation.validate_models, registry, labeled, NOW)
    config = validation.ValidationConfig(batch_size=2, to_champion=False)
    unloadable, candidate = run_job(config)
    assert (unloadable.status, candidate.status, run_job(config)) == (
        "failed",
        "approved",
        [unloadable, candidate],
    )
    low_loss = np.log(1 + np.exp(-2) + np.exp(-3))
    high_loss = np.log(1 + 2 * np.exp(-1))
    assert candidate.metrics["loss"] == pytest.approx(
        ((low_loss + high_loss) / 2 + low_loss) / 2
    )
    assert new_events(registry) == [("m", "set_alias", "2", "challenger")]
    assert [
        record.promoted for record in run_job(validation.ValidationConfig(), ["m"])
    ] == [True]
    assert registry.roles("m").champion == "2"


def test_learning_curve_and_tuning_losses_match_validation_loss(spark, folder, labeled):
    registry = Registry(spark, folder)
    settings = TrainingSettings(epochs=1, batch_size=2)
    curve_run = training.train_with_curve(registry, labeled, "m", NOW, settings)
    tuning_run = training.tune(registry, labeled, "m", NOW, [0.2], 2, settings)
    (test_point,) = (
        point for point in curve_run.metrics["curve"] if point["dataset"] == "test"
    )
    models = {
        record.model_version: registry.load("m", record.model_version)
        for record in (curve_run, tuning_run)
    }
    results = validation.measure(
        filter_valid_examples(labeled, "test"), models, settings.batch_size
    )
    assert [test_point["loss"], tuning_run.metrics["loss"]] == pytest.approx(
        [metrics["loss"] for metrics in results.values()]
    )


def test_validation_fails_without_candidate_version(spark, folder, labeled):
    registry = make_registry(spark, folder)
    assert (
        validation.validate_and_promote(registry, labeled, "m", NOW).status == "failed"
    )
    assert new_events(registry) == []


def test_concurrent_runs_cannot_register_same_version(spark, folder):
    registry = make_registry(spark, folder)
    first_run = Run(registry, "one", "m", NOW)
    second_run = Run(registry, "two", "m", NOW)
    first_run.register("2")
    first_run.finish("registered")
    with pytest.raises(CommitConflict):
        second_run.register("2")
