"""Classification metrics over rows with `true_class` and `predicted_class`, for any grouping.

A single aggregation computes each group's confusion matrix, and all metrics are derived from those integer counts
in a fixed order. Identical predictions therefore give identical metrics, which promotion decisions rely on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tonemill.functions.labels import CLASSES
from tonemill.functions.logits import are_valid, argmax, cross_entropy
from tonemill.operators.numbering import batch_number, number_by_key

EVALUATION_BATCH = 32

CustomMetric = Callable[[Column, Column], Column]


def with_prediction_and_loss(outputs: DataFrame) -> DataFrame:
    """Replace `logits` with `predicted_class` and the cross-entropy `loss` against `true_class`."""
    logits = col("logits")
    new_columns = {
        "predicted_class": argmax(logits),
        "loss": cross_entropy(logits, col("true_class")),
    }
    return outputs.withColumns(new_columns).drop("logits")


def filter_valid_outputs(outputs: DataFrame) -> DataFrame:
    """Keep the logged outputs that have a known true class and one finite logit per class."""
    return outputs.filter(col("true_class").isin(*CLASSES) & are_valid(col("logits")))


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def confusion_aggregates(classes: range = CLASSES) -> dict[str, Column]:
    """Return the aggregates all metrics derive from: `samples` and the confusion counts `n_<true>_<predicted>`."""
    cells = {
        f"n_{t}_{p}": f"count_if(true_class = {t} AND predicted_class = {p})"
        for t in classes
        for p in classes
    }
    return {name: F.expr(sql) for name, sql in {"samples": "count(*)", **cells}.items()}


def _aggregate_confusion_counts(
    predictions: DataFrame, by: Sequence[str], classes: range, *extra: Column
) -> DataFrame:
    return predictions.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in confusion_aggregates(classes).items()),
        *extra,
    )


def _with_class_metrics(counts: DataFrame, classes: range) -> DataFrame:
    """Add per-class metric columns (`support_<c>`, `f1_<c>`, etc.) to rows of `confusion_aggregates`."""
    metric_exprs = []
    for c in classes:
        support = _sum_sql(f"n_{c}_{p}" for p in classes)
        predicted = _sum_sql(f"n_{t}_{c}" for t in classes)
        metric_exprs += [
            f"{support} AS support_{c}",
            f"{predicted} AS predicted_{c}",
            f"n_{c}_{c} AS true_positives_{c}",
            f"{_safe_divide_sql(f'n_{c}_{c}', predicted)} AS precision_{c}",
            f"{_safe_divide_sql(f'n_{c}_{c}', support)} AS recall_{c}",
            f"{_safe_divide_sql(f'2 * n_{c}_{c}', f'{support} + {predicted}')} AS f1_{c}",
        ]
    return counts.filter("samples > 0").selectExpr("*", *metric_exprs)


def overall_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    custom: Mapping[str, CustomMetric] | None = None,
    classes: range = CLASSES,
) -> DataFrame:
    """Compute each group's sample count, accuracy, weighted and macro precision, recall and F1, and `confusion` matrix.

    Averages cover the classes present in `true_class`; macro averages are null if there is only one. A custom
    metric takes the true and predicted class columns and returns an aggregate expression.
    """
    custom = custom or {}
    extra = [
        metric(col("true_class"), col("predicted_class")).alias(name)
        for name, metric in custom.items()
    ]
    return metrics_from_counts(
        _aggregate_confusion_counts(predictions, by, classes, *extra),
        by,
        list(custom),
        classes,
    )


def metrics_from_counts(
    counts: DataFrame,
    by: Sequence[str] = (),
    custom: Sequence[str] = (),
    classes: range = CLASSES,
) -> DataFrame:
    """Compute `overall_metrics` from rows of `confusion_aggregates` that also have the `by` and `custom` columns."""
    accuracy = f"{_sum_sql(f'n_{c}_{c}' for c in classes)} / samples"
    num_present = _sum_sql(f"int(support_{c} > 0)" for c in classes)
    matrix = ", ".join(
        f"array({', '.join(f'n_{t}_{p}' for p in classes)})" for t in classes
    )

    def weighted_avg_sql(metric: str) -> str:
        return f"{_sum_sql(f'support_{c} * {metric}_{c}' for c in classes)} / samples AS {metric}"

    def macro_avg_sql(metric: str) -> str:
        return f"if({num_present} > 1, {_sum_sql(f'{metric}_{c}' for c in classes)} / {num_present}, null) AS {metric}_macro"

    return _with_class_metrics(counts, classes).selectExpr(
        *by,
        "samples",
        f"{accuracy} AS accuracy",
        weighted_avg_sql("precision"),
        f"{accuracy} AS recall",
        weighted_avg_sql("f1"),
        *map(macro_avg_sql, ("precision", "recall", "f1")),
        f"array({matrix}) AS confusion",
        *custom,
    )


def class_metrics(
    predictions: DataFrame, by: Sequence[str] = (), classes: range = CLASSES
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each group and class with non-zero support."""
    names = ("support", "predicted", "true_positives", "precision", "recall", "f1")
    structs = (
        f"struct({c} AS class_index, {', '.join(f'{name}_{c} AS {name}' for name in names)})"
        for c in classes
    )
    metrics = _with_class_metrics(
        _aggregate_confusion_counts(predictions, by, classes), classes
    )
    per_class = metrics.selectExpr(*by, f"inline(array({', '.join(structs)}))")
    return per_class.filter("support > 0")


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = (), classes: range = CLASSES
) -> DataFrame:
    """Return each group's square confusion matrix over its observed true or predicted classes, including zero counts."""
    structs = (
        f"struct({t} AS true_class, {p} AS predicted_class, n_{t}_{p} AS samples, "
        f"least(support_{t} + predicted_{t}, support_{p} + predicted_{p}) > 0 AS occurs)"
        for t, p in product(classes, classes)
    )
    metrics = _with_class_metrics(
        _aggregate_confusion_counts(predictions, by, classes), classes
    )
    cells = metrics.selectExpr(*by, f"inline(array({', '.join(structs)}))")
    return cells.filter("occurs").drop("occurs")


def batch_mean_loss(
    losses: DataFrame,
    order_by: str,
    by: Sequence[str] = (),
    batch_size: int = EVALUATION_BATCH,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's `loss` (the mean of consecutive batch means) and `sample_loss` (the mean over all samples).

    `loss` is what a training loop reports; the two differ because the last batch may be smaller. `key_source` is
    passed to `number_by_key`.
    """
    numbered = number_by_key(losses, order_by, "row_no", by, key_source)
    batches = numbered.groupBy(*by, batch_number(col("row_no"), batch_size)).agg(
        count("*").alias("rows"), F.sum("loss").alias("total")
    )
    return (
        batches.groupBy(*by)
        .agg(
            F.sum("rows").alias("samples"),
            count("*").alias("batches"),
            avg(col("total") / col("rows")).alias("loss"),
            (F.sum("total") / F.sum("rows")).alias("sample_loss"),
        )
        .filter("batches > 0")
    )
