"""Language identification by lowest character-model cross-entropy, subject to a rejection threshold."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, struct

from tonemill.llm.batches import Columns, with_batch_columns
from tonemill.llm.columns import sanitize_text
from tonemill.llm.kneser_ney import CharacterModel, extract_ngrams
from tonemill.llm.sampling import SampleBounds, sample_by_label
from tonemill.runtime import collect_metadata, materialize, share

UNDETERMINED = "und"

# Per-task model cache size in bytes. Models that do not fit are reloaded for each batch of texts.
RESIDENT_BYTES = 192 << 20

_CALIBRATION_STRIDE = 5
_TEMPERATURES = 2.0 ** np.arange(0, 8, 0.5)
# Beyond roughly this many characters, a text's cross-entropy varies more with topic than with sampling noise.
_STEADY_LENGTH = 256


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    likelihood_ratios = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * lengths[:, None]
        / temperature
    )
    return likelihood_ratios / likelihood_ratios.sum(axis=1, keepdims=True)


def _entropy_error_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 / np.maximum(lengths, 1) + 1 / _STEADY_LENGTH)


@dataclass
class StoredModels:
    """Models for the sorted `languages` in shared storage. Tasks load them one at a time to bound memory use."""

    location: str
    languages: list[str]
    resident_bytes: int = RESIDENT_BYTES
    _resident: list[tuple[str, CharacterModel]] = field(
        default_factory=list, init=False
    )
    _others: list[ds.Fragment] | None = field(default=None, init=False)

    def __iter__(self) -> Iterator[tuple[str, CharacterModel]]:
        yield from self._resident
        fragments, self._others = (
            ds.dataset(self.location).get_fragments()
            if self._others is None
            else self._others
        ), []
        for fragment in fragments:
            table = fragment.to_table()
            models = list(
                zip(
                    table["label"].to_pylist(),
                    map(CharacterModel.from_packet, table["model"]),
                )
            )
            if table.nbytes <= self.resident_bytes:
                self.resident_bytes -= table.nbytes
                self._resident += models
            else:
                self._others.append(fragment)
            yield from models


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their median held-out cross-entropies (`usual`) and a rejection threshold (`max_excess`)."""

    order: int
    models: StoredModels
    usual: np.ndarray
    max_excess: float = math.inf
    temperature: float = 1.0

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy under each model, and its length in characters (0 if it has no letters)."""
        ngrams = extract_ngrams(texts, self.order)
        entropies_by_language = {
            language: model.cross_entropies(ngrams) for language, model in self.models
        }
        entropies = [
            entropies_by_language[language] for language in self.models.languages
        ] or [np.zeros(len(texts))]
        return np.column_stack(entropies), np.diff(ngrams.bounds) * ngrams.has_letter

    def decide(self, texts: pa.Array) -> Columns:
        entropies, lengths = self.measure(texts)
        is_scorable = (lengths > 0) & bool(self.models.languages)
        best_indices = np.where(is_scorable, entropies.argmin(axis=1), -1)
        min_entropies = entropies.min(axis=1)
        is_rejected = is_scorable & (
            (min_entropies - np.append(self.usual, 0)[best_indices])
            / _entropy_error_scale(lengths)
            > self.max_excess
        )
        labels = np.array([*self.models.languages, UNDETERMINED], object)
        return {
            "language": labels[np.where(is_rejected, -1, best_indices)],
            "nearest_language": labels[best_indices],
            "confidence": is_scorable
            * _posteriors(entropies, lengths, self.temperature).max(axis=1),
            "cross_entropy": pa.array(min_entropies, mask=~is_scorable),
            "rejected": is_rejected,
        }


def _fit_models(examples: DataFrame, order: int) -> StoredModels:
    """Fit each language's model in a separate task from a bounded sample, and store it as a single file."""
    languages = sorted(
        label
        for (label,) in collect_metadata(
            examples.select("label").distinct(), "languages"
        )
    )

    def fit_model(group: pa.Table) -> pa.Table:
        ngrams = extract_ngrams(group["text"], order)
        model = CharacterModel.fit(ngrams.distinct, np.bincount(ngrams.slots))
        return pa.table({"label": group["label"][:1], "model": [model.to_packet()]})

    partition_id = (
        array_position(lit(languages).cast("array<string>"), col("label")).cast("int")
        - 1
    )
    partitioned = examples.select(
        partition_id.alias("number"), "label", "text"
    ).repartitionById(len(languages) or 1, "number")
    models = partitioned.groupBy("number").applyInArrow(
        fit_model, "label string, model binary"
    )
    return StoredModels(share(models, "language-models").location, languages)


def _calibrate(
    identifier: LanguageIdentifier, examples: DataFrame, false_rejections: float
) -> LanguageIdentifier:
    languages = identifier.models.languages

    def score_texts(texts: pa.Array) -> Columns:
        entropies, lengths = identifier.measure(texts)
        return {"entropies": list(entropies), "length": lengths}

    def compute_losses(batch: pa.StructArray) -> Columns:
        labels, entropies, lengths = (
            np.array(column.to_pylist()) for column in batch.flatten()
        )
        true_label_indices = np.arange(len(labels)), np.searchsorted(languages, labels)
        losses = np.array(
            [
                -np.log(_posteriors(entropies, lengths, t)[true_label_indices] + 1e-6)
                for t in _TEMPERATURES
            ]
        )
        return {
            "truth": true_label_indices[1],
            "entropy": entropies[true_label_indices],
            "losses": list(losses.T),
        }

    known_examples = examples.filter(col("label").isin(languages))
    scored = with_batch_columns(
        known_examples,
        col("text"),
        score_texts,
        "entropies array<double>, length bigint",
    )
    loss_inputs = struct("label", "entropies", "length")
    with_losses = with_batch_columns(
        scored,
        loss_inputs,
        compute_losses,
        "truth bigint, entropy double, losses array<double>",
    )
    if not (
        rows := with_losses.select("truth", "entropy", "length", "losses").collect()
    ):
        return identifier
    true_labels, entropies, lengths, losses = map(np.array, zip(*sorted(rows)))
    median_entropies = identifier.usual.copy()
    for language in np.unique(true_labels):
        median_entropies[language] = np.median(entropies[true_labels == language])
    # Use the split conformal quantile. The threshold is infinite if there are too few rows for the target rate.
    excesses = np.append(
        np.sort(
            (entropies - median_entropies[true_labels]) / _entropy_error_scale(lengths)
        ),
        math.inf,
    )
    max_excess = excesses[math.ceil(len(excesses) * (1 - false_rejections)) - 1]
    temperature = _TEMPERATURES[losses.sum(axis=0).argmin()]
    return replace(
        identifier,
        usual=median_entropies,
        max_excess=max_excess,
        temperature=temperature,
    )


def fit_language_identifier(
    docs: DataFrame,
    *,
    order: int = 4,
    bounds: SampleBounds = SampleBounds(),
    false_rejections: float = 0.01,
    seed: int = 42,
) -> LanguageIdentifier:
    """Fit on the `text` and non-null `lang` of a sample limited by `bounds`. `doc_id` is used only for sampling.

    Every fifth sampled text is held out to calibrate the confidence temperature and the rejection threshold.
    `false_rejections` is the target fraction of texts in the trained languages that are rejected.
    """
    if order < 1 or not 0 <= false_rejections < 1:
        raise ValueError(
            "the order must be at least 1, and the share of false rejections from 0 to below 1"
        )
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = materialize(
        sample_by_label(docs, labels, bounds, seed).filter(col("text").rlike(r"\p{L}")),
        "languages",
    )
    is_holdout = col("rank") % _CALIBRATION_STRIDE == 0
    models = _fit_models(sample.filter(~is_holdout), order)
    identifier = LanguageIdentifier(
        order, models, np.full(len(models.languages), math.inf)
    )
    return _calibrate(identifier, sample.filter(is_holdout), false_rejections)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `language`, `nearest_language`, `confidence`, `cross_entropy` and `rejected`, based on the full `text`.

    `nearest_language` has the lowest cross-entropy, with ties broken by name. `confidence` is its posterior probability
    among the trained languages. `language` equals `nearest_language`, or 'und' if the text is rejected as a poor fit.
    If the text has no letters or no models were trained, both are 'und' with confidence 0. Duplicate rows each get
    the same result.
    """
    schema = "language string, nearest_language string, confidence double, cross_entropy double, rejected boolean"
    return with_batch_columns(docs, sanitize_text(), identifier.decide, schema)
