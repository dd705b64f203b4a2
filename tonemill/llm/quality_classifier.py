"""Quality classifier: a byte-level convolutional network, trained on a bounded sample and used to score all texts."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonemill.llm.batches import with_batch_columns
from tonemill.llm.byte_network import ByteNetwork, NetworkShape, sigmoid
from tonemill.llm.columns import wrap_input_row, unwrap_input_row, sanitize_text
from tonemill.llm.sampling import SampleBounds, sample_by_label

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training with Adam, linear learning rate decay and class-balanced batches."""

    steps: int = 300
    texts_per_label: int = 8
    learning_rate: float = 0.02
    shape: NetworkShape = NetworkShape()
    bounds: SampleBounds = SampleBounds()
    seed: int = 42


def train_network(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> ByteNetwork:
    """Train a network on balanced classes. If either class is missing, it stays untrained and always outputs logit 0."""
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork(config.shape, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return network
    index_shape = config.steps, config.texts_per_label
    batches = np.hstack(
        [np.resize(rng.permutation(indices), index_shape) for indices in class_indices]
    )
    first_moments = dict.fromkeys(network.weights, 0.0)
    second_moments = dict.fromkeys(network.weights, 0.0)
    for step, batch in enumerate(batches, 1):
        step_size = (
            config.learning_rate
            * (1 - (step - 1) / config.steps)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(
            texts.take(batch), labels[batch]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
        network.move(
            {
                name: -step_size
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-6)
                for name in first_moments
            }
        )
    return network


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Fit a binary classifier to (`doc_id`, `quality`) labels, using a sample of texts limited by `config.bounds`.

    Values other than 0 and 1, nulls and labels with no matching document are ignored. After training, the output bias
    is adjusted to the class prior of all labelled rows. Unless both classes are sampled, every text scores the smoothed
    prior, or 0.5 if there are no labels. Duplicate label rows count towards the prior but are sampled only once.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int").alias("label")
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = sample_by_label(docs, matched_labels, config.bounds, config.seed).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("rank", "ascending")])
    network = train_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), config
    )
    label_counts = dict(matched_labels.groupBy("label").count().collect())
    if unsampled_labels := sorted(
        label_counts.keys() - set(sample["label"].to_pylist())
    ):
        log.warning(
            "nothing is learned, for no text with the labels %s fits the sample's bounds",
            unsampled_labels,
        )
    network.move(
        {
            "output_bias": np.log(
                (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
            )
        }
    )
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `quality_score`, the predicted probability of label 1 for the full `text`.

    Null or empty text is scored as a single chunk of padding. Duplicate rows get the same score.
    """
    schema = "quality_score double"
    return with_batch_columns(
        docs,
        sanitize_text(),
        lambda texts: {"quality_score": sigmoid(network.logits(texts))},
        schema,
    )


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `min_score`, with their columns unchanged."""
    scored_df = score_quality(wrap_input_row(docs, text=col("text")), network)
    return unwrap_input_row(scored_df.filter(col("quality_score") >= min_score))
