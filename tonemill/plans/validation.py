"""Validation and promotion of registered model versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit, sort_array, struct, when

from tonemill.operators.datasets import filter_valid_examples
from tonemill.operators.gates import MIN_ACCURACY
from tonemill.operators.metrics import (
    EVALUATION_BATCH,
    confusion_aggregates,
    metrics_from_counts,
    overall_metrics,
    with_prediction_and_loss,
)
from tonemill.operators.registry import (
    CHALLENGER,
    CHAMPION,
    ModelRoles,
    latest_in_stage,
)
from tonemill.operators.scoring import Model, TokenModel, compute_logits_per_model
from tonemill.plans.registry import Registry, Run, RunRecord
from tonemill.runtime import collect_metadata, create_local_df, observe_metrics
from tonemill.sources.csv_files import zip_csv_columns

CSV_MIN_ACCURACY = 0.7

_MODELS_PER_PASS = 16


@dataclass(frozen=True)
class ValidationConfig:
    """The stage to validate, the evaluation settings, and whether an approved challenger can be promoted to champion."""

    stage: str = "Staging"
    min_accuracy: float = MIN_ACCURACY
    batch_size: int = EVALUATION_BATCH
    to_champion: bool = True


def _score_examples(examples: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return the predicted class and loss per example and `model`. Token models are batched to share input scans."""
    passthrough_columns = examples.drop("text").columns
    token_model_names = [
        name for name, model in models.items() if isinstance(model, TokenModel)
    ]
    scored_dfs = [
        model.with_logits(examples, "text").withColumn("model", lit(name))
        for name, model in models.items()
        if name not in token_model_names
    ]
    for start in range(0, len(token_model_names), _MODELS_PER_PASS):
        model_batch = {
            name: models[name]
            for name in token_model_names[start : start + _MODELS_PER_PASS]
        }
        scored_dfs.append(
            compute_logits_per_model(examples, "text", model_batch).unpivot(
                passthrough_columns, list(model_batch), "model", "logits"
            )
        )
    return with_prediction_and_loss(reduce(DataFrame.unionByName, scored_dfs))


def _decimal_loss() -> Column:
    return col("loss").try_cast("decimal(28, 15)").alias("loss")


def _mean_batch_loss(
    num_samples: int,
    total_loss: Decimal | None,
    tail_losses: list[Decimal | None],
    batch_size: int,
) -> float:
    """Return the average of the per-batch mean losses over consecutive batches.

    Only the last batch can be partial, so the result can be derived from the total loss and the trailing losses
    without assigning row numbers.
    """
    full_batches, remainder = divmod(num_samples - 1, batch_size)
    last_batch_sum = sum(filter(None, tail_losses[-remainder - 1 :]))
    return (
        float((total_loss or 0) - last_batch_sum) / batch_size
        + float(last_batch_sum) / (remainder + 1)
    ) / (full_batches + 1)


def _summarize_by_model(
    predictions: DataFrame, sort_keys: DataFrame, batch_size: int
) -> dict[str, dict]:
    """Return the metrics, confusion matrix and loss for each `model`.

    Assumes that each model has a prediction for every row in `sort_keys`.
    """
    tail_keys = [key for (key,) in sort_keys.orderBy(desc("place")).take(batch_size)]
    tail_losses = collect_list(
        when(
            col("place") >= min(tail_keys, default=0), struct("place", _decimal_loss())
        )
    )
    loss_aggregates = {
        "total": lambda *_: F.sum(_decimal_loss()),
        "ending": lambda *_: sort_array(tail_losses)["loss"],
    }
    summaries = {}
    for row in overall_metrics(predictions, ["model"], loss_aggregates).collect():
        metrics = row.asDict()
        metrics["loss"] = _mean_batch_loss(
            row.samples, metrics.pop("total"), metrics.pop("ending"), batch_size
        )
        summaries[metrics.pop("model")] = metrics
    return summaries


def measure(
    examples: DataFrame,
    models: Mapping[str, Model | None],
    batch_size: int = EVALUATION_BATCH,
    order_column: str = "example_id",
) -> dict[str, dict]:
    """Return each model's metrics, confusion matrix and mean loss over consecutive batches.

    A model's result is empty if the model is None or there are no examples.
    """
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    metrics_by_model: dict[str, dict] = {name: {} for name in models}
    names_by_column = {
        f"model_{index}": name for index, name in enumerate(models) if models[name]
    }
    if not names_by_column:
        return metrics_by_model
    examples = examples.select(col(order_column).alias("place"), "true_class", "text")
    predictions = _score_examples(
        examples, {column: models[name] for column, name in names_by_column.items()}
    )
    summaries = _summarize_by_model(predictions, examples.select("place"), batch_size)
    return metrics_by_model | {
        names_by_column[column]: metrics for column, metrics in summaries.items()
    }


def evaluate_and_save(
    run: Run, table_name: str, examples: DataFrame, model: Model | None, batch_size: int
) -> dict:
    """Save each example's predicted class and loss with the run as `table_name`.

    Returns the same metrics as `measure`, using aggregates observed during the write.
    """
    if model is None:
        return {}
    predictions = with_prediction_and_loss(
        model.with_logits(examples.select("example_id", "true_class", "text"), "text")
    )
    predictions, observation = observe_metrics(
        predictions, total=F.sum(_decimal_loss()), **confusion_aggregates()
    )
    tail_rows = (
        run.save_table(table_name, predictions)
        .orderBy(desc("example_id"))
        .select(_decimal_loss())
        .take(batch_size)
    )
    if not tail_rows:
        return {}
    confusion_counts = create_local_df(
        examples.sparkSession,
        [observation.get],
        ", ".join(f"{column} bigint" for column in confusion_aggregates()),
    )
    metrics = metrics_from_counts(confusion_counts).first().asDict()
    loss = _mean_batch_loss(
        metrics["samples"],
        observation.get["total"],
        [loss for (loss,) in reversed(tail_rows)],
        batch_size,
    )
    return metrics | {"loss": loss}


def evaluate(
    examples: DataFrame,
    order_column: str,
    model: Model,
    batch_size: int = EVALUATION_BATCH,
) -> dict:
    """Return the metrics from `measure` for a single model."""
    return measure(examples, {"only": model}, batch_size, order_column)["only"]


def validate_and_promote_version(
    run: Run,
    roles: ModelRoles,
    min_accuracy: float,
    unopposed: bool,
    allow_promotion: bool = True,
) -> str:
    """Validate the run's model version, compare it with the run's champion and return the validation status.

    An approved version gets the challenger alias. If `allow_promotion` is set, it is also promoted when there is no
    champion to compare with (`unopposed`) or its F1 is higher than the champion's.
    """
    record = run.record
    accuracy = record.metrics.get("accuracy")
    f1 = record.metrics.get("f1")
    champion_f1 = record.champion_metrics.get("f1")
    status = (
        "failed"
        if accuracy is None
        else "approved" if accuracy >= min_accuracy else "rejected"
    )
    record.tags |= {
        "validation_date": run.now.isoformat(),
        "validation_accuracy": accuracy,
        "validation_f1": f1,
        "validation_status": status,
    }
    if status == "approved":
        run.set_alias(
            CHALLENGER,
            taken_from=record.model_name if roles.challenger is not None else None,
        )
        if allow_promotion and (
            unopposed or (champion_f1 is not None and f1 > champion_f1)
        ):
            promote(run)
    return status


def promote(run: Run) -> None:
    """Reassign the champion alias from the model that currently holds it to the run's version."""
    record = run.record
    run.set_alias(CHAMPION, taken_from=record.champion_model)
    record.promoted = True
    if record.champion_model:
        record.tags |= {
            "replaced_model": record.champion_model,
            "replaced_version": record.champion_version,
        }


def validate_and_promote(
    registry: Registry,
    labeled: DataFrame,
    model_name: str,
    now: datetime,
    version: str | None = None,
    rules: ValidationConfig = ValidationConfig(),
) -> RunRecord:
    """Validate a version (default: the latest in the stage) against the first champion found across all models."""
    run = Run(
        registry, "validate", model_name, now, {**asdict(rules), "version": version}
    )
    if run.finished:
        return run.record
    record = run.record
    store = registry.store()
    roles_by_model = registry.all_roles()
    record.model_version = version or registry.latest_in_stage(model_name, rules.stage)
    champions = (
        (name, roles.champion)
        for name, roles in roles_by_model.items()
        if roles.champion is not None
    )
    record.champion_model, record.champion_version = next(champions, (None, None))
    models = {
        CHALLENGER: registry.load(model_name, record.model_version, store),
        CHAMPION: registry.load(record.champion_model, record.champion_version, store),
    }
    metrics_by_model = measure(
        filter_valid_examples(labeled, "test"), models, rules.batch_size
    )
    record.metrics, record.champion_metrics = metrics_by_model.values()
    model_roles = roles_by_model.get(model_name, ModelRoles())
    no_champion = record.champion_model is None
    return run.finish(
        validate_and_promote_version(
            run, model_roles, rules.min_accuracy, no_champion, rules.to_champion
        )
    )


def validate_models(
    registry: Registry,
    labeled: DataFrame,
    now: datetime,
    rules: ValidationConfig,
    model_names: Sequence[str] = (),
) -> list[RunRecord]:
    """Validate the latest version in the stage for each named model (default: all) in one pass over the test set.

    Each model gets a separate run. A version eligible for promotion is compared with its own model's champion.
    """
    staged = latest_in_stage(registry.events.read()).filter(
        col("stage_name") == rules.stage
    )
    staged_versions = sorted(
        collect_metadata(staged.select("model_name", "model_version"), "models")
    )
    candidates = {
        name: version
        for name, version in staged_versions
        if not model_names or name in model_names
    }
    store = registry.store()
    roles_by_model = registry.all_roles()
    models = {}
    for name, version in candidates.items():
        champion_version = (
            roles_by_model.get(name, ModelRoles()).champion
            if rules.to_champion
            else None
        )
        models[f"{CHALLENGER} {name}"] = registry.load(name, version, store)
        models[f"{CHAMPION} {name}"] = registry.load(name, champion_version, store)
    metrics_by_model = measure(
        filter_valid_examples(labeled, "test"), models, rules.batch_size
    )

    def validate_candidate(name: str, version: str) -> RunRecord:
        run = Run(
            registry,
            "validate-models",
            name,
            now,
            {**asdict(rules), "version": version},
        )
        if run.finished:
            return run.record
        record = run.record
        model_roles = roles_by_model.get(name, ModelRoles())
        record.model_version, record.champion_version = version, model_roles.champion
        record.champion_model = None if model_roles.champion is None else name
        record.metrics, record.champion_metrics = (
            metrics_by_model[f"{CHALLENGER} {name}"],
            metrics_by_model[f"{CHAMPION} {name}"],
        )
        return run.finish(
            validate_and_promote_version(
                run,
                model_roles,
                rules.min_accuracy,
                model_roles.champion is None,
                rules.to_champion,
            )
        )

    return [validate_candidate(name, version) for name, version in candidates.items()]


def validate_from_csv(
    registry: Registry,
    texts_path: str,
    labels_path: str,
    model_name: str,
    now: datetime,
    version: str | None = None,
    stage: str = "Staging",
    min_accuracy: float = CSV_MIN_ACCURACY,
) -> RunRecord:
    """Evaluate a version on text and label CSV files and register it as a new version, in Production if it passes.

    The status is 'approved' or 'rejected', or 'failed' if the version or its weights are missing or there are no
    valid text-label pairs.
    """
    parameters = {"version": version, "stage": stage, "min_accuracy": min_accuracy}
    run = Run(
        registry,
        "validate-csv",
        model_name,
        now,
        {"texts": texts_path, "labels": labels_path, **parameters},
    )
    if run.finished:
        return run.record
    record = run.record
    examples = zip_csv_columns(
        registry.spark, {"text": texts_path, "sentiment": labels_path}
    )
    version = version or registry.latest_in_stage(model_name, stage)
    model = registry.load(model_name, version)
    record.parameters["version"] = version
    record.metrics = (
        evaluate(filter_valid_examples(examples), "record_no", model) if model else {}
    )
    if not record.metrics:
        return run.finish("failed")
    run.register(registry.roles(model_name).next_version, model)
    if record.metrics["accuracy"] < min_accuracy:
        return run.finish("rejected")
    run.set_stage("Production")
    return run.finish("approved")
