"""Tests for the trainer, and for the training queries based on their accuracy on held-out data."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array_join, concat_ws, desc, lit, sequence, transform

from tests.support import (
    NOW,
    WEIGHTS,
    accuracy,
    assert_matches_sql,
    count_jobs,
    make_dataframe,
    make_registry,
    rows,
    weighted_f1,
)
from tonemill.errors import DataError
from tonemill.operators import training
from tonemill.operators.datasets import SETS, filter_valid_examples
from tonemill.operators.descent import Shard, TokenState, run_gradient_descent
from tonemill.plans.registry import Registry
from tonemill.plans.training import PREDICTIONS, tune
from tonemill.plans.validation import measure
from tonemill.queries import sql_parts
from tonemill.queries import registry as registry_queries
from tonemill.queries import training as queries
from tonemill.queries.inputs import Export
from tonemill.sources.schemas import LABELED_POSTS


@pytest.fixture(scope="module")
def usable(spark, data_dir):
    return filter_valid_examples(Export(spark, data_dir).labeled(), *SETS)


def assert_covers_the_test_set(result, valid_examples):
    columns = "example_id", "true_class"
    assert rows(result, *columns) == rows(
        valid_examples.filter("dataset = 'test'"), *columns
    )


def test_gradient_descent_step_matches_analytic_gradient():
    counts = np.array([[2, 1, 0], [0, 0, 0], [0, 1, 1]])
    classes = np.array([0, 1, 2])
    shard = Shard(
        np.array([0, 1, 0, 2, 1]), counts.sum(axis=1), classes, np.array([1, 1, 2])
    )
    initial_weights = np.random.default_rng(0).normal(size=(3, 2, 3))
    idf = np.array([[1.0], [0.5], [0.8]])
    shard_counts = np.array([[1], [4], [2]])
    state = TokenState(
        initial_weights.copy(), np.full((3, 2, 1), 0.3), idf[:, 0], shard_counts[:, 0]
    )
    shuffled = Shard.from_bytes(shard.to_bytes()).shuffled(np.random.default_rng(3))
    losses = run_gradient_descent(
        shuffled,
        state,
        np.full((2, 2), 0.1),
        skipped_folds=np.array([0, 2]),
        size=3,
        weight_decay=0.5,
    )
    for model, train_rows in enumerate(([0, 1, 2], [0, 1])):
        scores = np.exp(counts[train_rows] @ initial_weights[:, model])
        probabilities = scores / scores.sum(axis=1, keepdims=True)
        gradient = (
            idf
            * counts[train_rows].T
            @ (probabilities - np.eye(3)[classes[train_rows]])
        )
        squared_grad_sum = 0.3 + shard_counts * (gradient**2).sum(axis=1, keepdims=True)
        step = (
            counts[train_rows].any(axis=0)[:, None]
            * 0.1
            * shard_counts
            / np.sqrt(1 + squared_grad_sum)
        )
        assert losses[model] == pytest.approx(
            -np.log(probabilities[train_rows, classes[train_rows]]).sum()
        )
        assert state.squares[:, model] == pytest.approx(squared_grad_sum)
        assert state.weights[:, model] == pytest.approx(
            (initial_weights[:, model] - step * idf * gradient) / (1 + 0.5 * step)
        )


def test_training_matches_reference_tf_idf_optimiser_across_epochs(spark):
    texts = ["a b a", "b c", "b", "d c"]
    classes = np.array([0, 1, 2, 1])
    vocabulary = "abcd"
    counts = np.array([[text.count(token) for token in vocabulary] for text in texts])
    idf = (1 + np.log(5 / (np.count_nonzero(counts, axis=0) + 1))) / (1 + np.log(5 / 2))
    features = counts * idf
    weights = np.zeros((4, 3))
    squared_grad_sum = 1.0
    losses = []
    for epoch in range(6):
        probabilities = np.exp(features @ weights) / np.exp(features @ weights).sum(
            axis=1, keepdims=True
        )
        losses.append(-np.log(probabilities[range(4), classes]).mean())
        gradient = features.T @ (probabilities - np.eye(3)[classes])
        squared_grad_sum += (gradient**2).sum(axis=1, keepdims=True)
        step = (1 - epoch / 6) / np.sqrt(squared_grad_sum)
        weights = (weights - step * gradient) / (1 + 0.1 * step)

    examples = make_dataframe(
        spark,
        "id bigint, text string, true_class int",
        zip(range(4), texts, classes.tolist()),
    )
    fit = training.train(
        examples,
        "id",
        training.TrainingSettings(epochs=6, learning_rate=1.0, weight_decay=0.1),
    )
    actual = np.array(
        [class_weights for _, *class_weights in rows(fit.model().weights)]
    )
    assert actual / 1000 == pytest.approx(weights * idf[:, None], abs=1e-3)
    assert fit.epoch_losses() == pytest.approx(losses, abs=1e-4)


def test_accuracy_with_32_shards_is_within_one_point_of_single_shard(spark, data_dir):
    labeled = Export(spark, Path(data_dir).with_name("sf0.1")).labeled()
    examples = filter_valid_examples(labeled, "train")
    settings = training.TrainingSettings
    models = {
        f"{n}": training.train(examples, "example_id", settings(shards=n)).model()
        for n in (1, 32)
    }
    single_shard, multi_shard = (
        metrics["accuracy"]
        for metrics in measure(filter_valid_examples(labeled, "test"), models).values()
    )
    assert multi_shard >= single_shard - 0.01 and single_shard >= 0.9


def test_sharded_training_is_accurate_and_independent_of_input_partitioning(
    usable, monkeypatch
):
    monkeypatch.setattr(training, "SHARD_EXAMPLES", 150)
    examples = usable.filter("dataset = 'train'")
    model = training.train(examples, "example_id").model()
    repartitioned_model = training.train(
        examples.orderBy(desc("text")).repartition(5), "example_id"
    ).model()
    assert rows(model.weights) == rows(repartitioned_model.weights)
    assert (
        measure(usable.filter("dataset = 'test'"), {"m": model})["m"]["accuracy"] >= 0.8
    )


def test_training_warm_starts_from_stored_weights_and_handles_edge_cases(spark, folder):
    initial_model = make_registry(spark, folder).champion("m")
    schema = "id bigint, text string, true_class int"
    edge_cases = make_dataframe(
        spark,
        schema,
        [(1, "", 0), (2, "!!!", 1), (3, "good new", 2), (4, "spam " * 20_000, 1)],
    )
    weights = {
        token: tuple(values)
        for token, *values in rows(
            training.train(edge_cases, "id", start=initial_model).model().weights
        )
    }
    assert weights["bad"] == WEIGHTS["bad"]
    assert weights["good"][2] > WEIGHTS["good"][2]
    assert (np.argmax(weights["new"]), np.argmax(weights["spam"])) == (2, 1)
    assert training.train(edge_cases.limit(2), "id").losses[-1] == pytest.approx(
        [math.log(3)], abs=1e-5
    )
    with pytest.raises(DataError, match="no examples"):
        training.train(edge_cases.limit(0), "id")


def test_vocabulary_includes_rare_tokens(spark):
    filler = array_join(
        transform(sequence(lit(0), lit(99)), lambda n: concat_ws("x", "id", n)), " "
    )
    common = spark.range(2_100).withColumns(
        {"text": concat_ws(" ", filler, filler), "true_class": lit(0)}
    )
    rare = make_dataframe(
        spark, "id bigint, text string, true_class int", [(-1, "zzrare", 2)]
    )
    model = training.train(
        common.union(rare), "id", training.TrainingSettings(epochs=1)
    ).model()
    assert model.size == model.weights.count() == 210_001
    assert np.argmax(model.weights.filter("token = 'zzrare'").first()[1:]) == 2


def test_schedules_scale_learning_rate():
    multipliers = {
        name: training.TrainingSettings(epochs=3, schedule=name).rate_shares(2)
        for name in training.SCHEDULES
    }
    endpoints = {
        name: [round(values[0], 3), round(values[-1], 3)]
        for name, values in multipliers.items()
    }
    assert endpoints == {
        "linear": [0.667, 0.333],
        "cosine": [0.75, 0.25],
        "constant": [1, 1],
    }
    with pytest.raises(ValueError, match="schedule"):
        training.TrainingSettings(schedule="steps")


def test_baseline(spark, data_dir, usable):
    result = queries.baseline_training(spark, data_dir)
    assert_covers_the_test_set(result, usable)
    predictions = rows(
        result, "true_class", "predicted_class", "probabilities", "model_version"
    )
    assert accuracy([row[:2] for row in predictions]) >= 0.8
    for _, predicted, probabilities, version in predictions:
        assert (sum(probabilities), np.argmax(probabilities), version) == (
            pytest.approx(1),
            predicted,
            "1",
        )


def test_weekly_retrain(spark, data_dir, usable):
    result = queries.weekly_retrain(spark, data_dir)
    assert_covers_the_test_set(result, usable)
    gate = (
        registry_queries.retrain_gate(spark, data_dir)
        .filter("model_name = 'tone_base'")
        .first()
    )
    assert (
        accuracy(rows(result, "true_class", "champion_class")) == gate.accuracy < 0.85
    )
    assert accuracy(rows(result, "true_class", "challenger_class")) >= 0.8
    outcomes = set(
        rows(result, "champion_version", "retrained", "challenger_version", "promoted")
    )
    assert outcomes == {
        (
            gate.model_version,
            True,
            Export(spark, data_dir).roles("tone_base").next_version,
            True,
        )
    }


def test_weekly_retrain_spark_job_count_is_bounded(spark, data_dir):
    assert count_jobs(spark, lambda: queries.weekly_retrain(spark, data_dir)) < 30


def test_known_data_volume_saves_one_job_without_changing_weights(spark):
    records = [(n, list(WEIGHTS)[n % 3], n % 3) for n in range(30)]
    examples = make_dataframe(
        spark, "example_id bigint, text string, true_class int", records
    )
    fits = []

    def count_training_jobs(volume):
        return count_jobs(
            spark,
            lambda: fits.append(training.train(examples, "example_id", volume=volume)),
        )

    assert (
        count_training_jobs(training.DataVolume(examples=30, text_bytes=100))
        == count_training_jobs(None) - 1
    )
    assert rows(fits[0].table) == rows(fits[1].table)


def test_continued_training(spark, data_dir, usable):
    result = queries.continue_training_and_promote(spark, data_dir)
    assert_covers_the_test_set(result, usable)
    challenger = rows(result, "true_class", "new_class")
    champion = rows(result, "true_class", "champion_class")
    assert accuracy(challenger) >= 0.8 and weighted_f1(challenger) > weighted_f1(
        champion
    )
    assert set(rows(result, "status")) == {("champion_promoted",)}


def test_loss_decreases_each_epoch(spark, data_dir, usable):
    curve = queries.epoch_training_curve(spark, data_dir)
    keys = rows(usable, "example_id")
    assert rows(curve, "epoch", "example_id") == [
        (epoch, *key) for epoch in (1, 2, 3) for key in keys
    ]
    first, second, third = (
        loss
        for _, loss in rows(
            curve.filter("dataset = 'train'").groupBy("epoch").avg("loss")
        )
    )
    assert math.log(3) > first > second > third > 0
    assert (
        accuracy(
            rows(
                curve.filter("dataset = 'test' AND epoch = 3"),
                "true_class",
                "predicted_class",
            )
        )
        >= 0.7
    )


def test_tuning(spark, data_dir, usable):
    result = queries.tune_classifier(spark, data_dir)
    assert rows(result, "example_id", "dataset") == rows(
        usable, "example_id", "dataset"
    )
    folds = Counter(rows(result, "dataset", "fold"))
    assert set(folds) == {("test", None), ("train", 1), ("train", 2), ("train", 3)}
    assert [folds["train", 2], folds["train", 3]] == pytest.approx(
        [folds["train", 1]] * 2, rel=0.2
    )
    assert len(set(rows(result, "setting"))) == 1
    assert (
        accuracy(
            rows(result.filter("dataset = 'test'"), "true_class", "predicted_class")
        )
        >= 0.8
    )


def test_cross_validation_has_no_data_leakage(spark, folder):
    """Each text is a unique token, so only a model trained on that row can predict a class other than 0."""
    labeled = make_dataframe(
        spark,
        LABELED_POSTS,
        [(n, SETS[n % 5 == 0], f"word{n}", "POSITIVE") for n in range(60)],
    )
    registry = Registry(spark, folder)
    record = tune(registry, labeled, "m", NOW)
    assert set(rows(registry.artifact(record, PREDICTIONS), "predicted_class")) == {
        (0,)
    }
    assert len(record.metrics["settings"]) == 3
    refit = registry.load("m", record.model_version)
    assert (
        measure(filter_valid_examples(labeled, "train"), {"refit": refit})["refit"][
            "accuracy"
        ]
        == 1
    )


def test_train_and_score_backlog(spark, data_dir):
    result = queries.train_and_score_backlog(spark, data_dir)
    expected = f"""
        SELECT tweet_id, CASE WHEN class_index IS NULL THEN 'unlabeled' WHEN created_at < '2024-01-30' THEN 'train'
                              ELSE 'held_out' END AS role, class_index AS labeled_class
        FROM staging_posts LEFT JOIN {sql_parts.LATEST_LABELS} USING (tweet_id)"""
    assert_matches_sql(result.drop("predicted_class"), data_dir, expected)
    assert set(rows(result, "predicted_class")) == {(0,), (1,), (2,)}
    assert (
        accuracy(
            rows(result.filter("role = 'held_out'"), "labeled_class", "predicted_class")
        )
        >= 0.7
    )
