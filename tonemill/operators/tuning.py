"""Learning-rate tuning with k-fold cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, element_at, lit, pmod, posexplode

from tonemill.functions.logits import argmax
from tonemill.operators.metrics import overall_metrics
from tonemill.operators.scoring import TokenModel, compute_logits_per_model
from tonemill.operators.splits import draw
from tonemill.operators.training import TrainingSettings, Trial, train
from tonemill.runtime import materialize

FOLDS = 3
LEARNING_RATES = (0.05, 0.2, 0.8)


@dataclass(frozen=True)
class TuningResult:
    """The best settings and their model, refitted on all examples, with the weighted F1 of each learning rate.

    `out_of_fold` holds the examples without their text, with their `fold` and the `predicted_class` from the model
    trained with the best settings and that fold held out.
    """

    settings: TrainingSettings
    model: TokenModel
    epoch_losses: list[float]
    f1_by_rate: dict[float, float]
    out_of_fold: DataFrame


def _predict_out_of_fold(
    examples: DataFrame, models: Sequence[Sequence[TokenModel]]
) -> DataFrame:
    """Return one out-of-fold prediction per example and `rate`, where `rate` is an index into `models`."""
    logit_cols = [
        [f"rate{rate}_fold{fold}" for fold in range(len(fold_models))]
        for rate, fold_models in enumerate(models)
    ]
    scored = compute_logits_per_model(
        examples, "text", dict(zip(chain(*logit_cols), chain(*models)))
    )
    classes = array(
        *(
            argmax(element_at(array(*fold_cols), col("fold")))
            for fold_cols in logit_cols
        )
    )
    return scored.select(
        *examples.drop("text").columns,
        posexplode(classes).alias("rate", "predicted_class"),
    )


def cross_validate(
    examples: DataFrame,
    key: str,
    settings: TrainingSettings = TrainingSettings(),
    learning_rates: Sequence[float] = LEARNING_RATES,
    folds: int = FOLDS,
) -> TuningResult:
    """Cross-validate learning rates on seeded folds. All rates, folds and refits are trained in the same passes."""
    rates = list(dict.fromkeys(learning_rates))
    fold_ids = range(1, folds + 1)
    if folds < 2 or not rates:
        raise ValueError("tuning needs at least two folds and one learning rate")
    with_folds = examples.withColumn(
        "fold", pmod(draw(key, settings.seed, lit("fold")), lit(folds)).cast("int") + 1
    )
    trials = [
        *(Trial(rate, fold) for rate in rates for fold in fold_ids),
        *map(Trial, rates),
    ]
    fit = train(with_folds, key, settings, trials=trials)
    models = [
        [fit.model(trials.index(Trial(rate, fold))) for fold in fold_ids]
        for rate in rates
    ]
    predictions = materialize(_predict_out_of_fold(with_folds, models), "folds")
    f1 = {
        rates[rate]: f1
        for rate, f1 in sorted(
            overall_metrics(predictions, ["rate"]).select("rate", "f1").collect()
        )
    }
    best_rate = max(f1, key=f1.get)
    refit = trials.index(Trial(best_rate))
    out_of_fold = predictions.filter(col("rate") == rates.index(best_rate)).drop("rate")
    return TuningResult(
        replace(settings, learning_rate=best_rate),
        fit.model(refit),
        fit.epoch_losses(refit),
        f1,
        out_of_fold,
    )
