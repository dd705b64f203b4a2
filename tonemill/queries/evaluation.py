"""Evaluation metrics computed from logged model outputs, deduplicated by model version and sample."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import metrics
from tonemill.operators.scoring import VERSION
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import Export

_EVAL_PREDICTIONS = """(
    SELECT DISTINCT *, list_position(logits, list_max(logits)) - 1 AS predicted FROM eval_outputs
    WHERE true_class IN (0, 1, 2) AND len(logits) = 3 AND len([x FOR x IN logits IF isfinite(x)]) = 3)"""


def _prepare_predictions(outputs: DataFrame, *columns: str) -> DataFrame:
    predictions = metrics.with_prediction_and_loss(
        metrics.filter_valid_outputs(outputs)
    )
    return predictions.select(*VERSION, "sample_id", *columns).dropDuplicates(
        [*VERSION, "sample_id"]
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepare_predictions(
        Export(spark, data_dir).read("eval_outputs"), "true_class", "predicted_class"
    )


def model_metrics(
    spark: SparkSession,
    data_dir: str,
    custom_metrics: Mapping[str, metrics.CustomMetric] | None = None,
) -> DataFrame:
    """Compute accuracy, weighted and macro precision, recall and F1, and any custom metrics per model version."""
    return metrics.overall_metrics(
        _read_predictions(spark, data_dir), VERSION, custom_metrics
    ).drop("confusion")


MODEL_METRICS_SQL = f"FROM {sql.version_metrics(_EVAL_PREDICTIONS)}"


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, precision, recall and F1 per model version and class."""
    return metrics.class_metrics(_read_predictions(spark, data_dir), VERSION)


CLASS_METRICS_SQL = f"FROM {sql.per_class_metrics(_EVAL_PREDICTIONS)}"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model version, including zero-count cells."""
    return metrics.confusion_matrix(_read_predictions(spark, data_dir), VERSION)


CONFUSION_MATRIX_SQL = f"""
    WITH outcomes AS (SELECT *, predicted AS predicted_class FROM {_EVAL_PREDICTIONS}),
    classes AS (SELECT DISTINCT model_name, model_version, unnest([true_class, predicted]) AS class FROM outcomes)
    SELECT model_name, model_version, true_class, predicted_class, count(sample_id) AS samples
    FROM (SELECT * RENAME (class AS true_class) FROM classes)
    JOIN (SELECT * RENAME (class AS predicted_class) FROM classes) USING (model_name, model_version)
    LEFT JOIN outcomes USING (model_name, model_version, true_class, predicted_class)
    GROUP BY ALL
"""


def eval_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy loss per model version, as both the mean of batch means and the per-sample mean."""
    outputs = Export(spark, data_dir).read("eval_outputs")
    return metrics.batch_mean_loss(
        _prepare_predictions(outputs, "loss"), "sample_id", VERSION, key_source=outputs
    )


EVAL_LOSS_SQL = f"FROM {sql.batch_losses(_EVAL_PREDICTIONS, 'sample_id')}"
