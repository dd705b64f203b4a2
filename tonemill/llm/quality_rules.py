"""Quality rules: two fixed thresholds, plus isolation forests that detect documents with anomalous text statistics.

Each feature group has its own forest and threshold. A single forest isolates a harmless outlier, such as a document
with a few digits and a repeated line, as quickly as junk; with separate forests, the labels can tell them apart.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count_if, lit, struct, xxhash64

from tonemill.llm.batches import Columns, with_batch_columns
from tonemill.llm.columns import wrap_input_row, unwrap_input_row, sanitize_text
from tonemill.llm.isolation_forest import IsolationForest
from tonemill.llm.text_statistics import STATISTICS, text_statistics

# Ratio features for each forest. Length is excluded because a long document is not necessarily low quality.
FEATURE_GROUPS = {
    "wording": [
        ("word_chars", "n_words"),
        ("n_top_word", "n_words"),
        ("n_symbols", "n_words"),
        ("n_punctuation", "word_chars"),
    ],
    "characters": [
        ("n_capitals", "word_chars"),
        ("n_digits", "word_chars"),
        ("n_punctuation", "word_chars"),
    ],
    "repetition": [
        ("n_repeat_words", "n_words"),
        ("n_dup_lines", "n_lines"),
        ("n_top_word", "n_words"),
    ],
}

_SCORE_COLUMNS = [f"{group}_anomaly" for group in FEATURE_GROUPS]
_RESULT_SCHEMA = ", ".join(
    [
        "base_failed boolean",
        "kept boolean",
        *(f"{name} double" for name in _SCORE_COLUMNS),
    ]
)
_SCORE_STEPS = 100


@dataclass(frozen=True)
class RuleSettings:
    """Fixed thresholds, forest size, and the maximum false rejection rate across all forests.

    Trees use small subsamples because junk documents form clusters and mask one another in a large sample.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    rows_per_tree: int = 64
    max_false_rejections: float = 0.01
    seed: int = 42

    def failed(
        self, stats: Mapping[str, np.ndarray] | DataFrame
    ) -> np.ndarray | Column:
        """Return whether each text has too few words, or too high a percentage of words in repeated sequences."""
        num_words = stats["n_words"]
        return (num_words < self.min_words) | (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * num_words
        )


def _compute_ratio_features(stats: Mapping[str, np.ndarray], group: str) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator in FEATURE_GROUPS[group]
        ]
    )


@dataclass(frozen=True)
class QualityRules:
    """Fitted rules that keep a document if it passes the fixed thresholds and every group's anomaly score threshold."""

    settings: RuleSettings
    forests: dict[str, IsolationForest]
    max_scores: np.ndarray

    def verdicts(self, stats: Mapping[str, np.ndarray]) -> Columns:
        scores = [
            forest.scores(_compute_ratio_features(stats, group))
            for group, forest in self.forests.items()
        ]
        base_failed = self.settings.failed(stats)
        is_inlier = (np.column_stack(scores) <= self.max_scores).all(axis=1)
        return {
            "base_failed": base_failed,
            "kept": ~base_failed & is_inlier,
            **dict(zip(_SCORE_COLUMNS, scores)),
        }


def measure(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full `text`. All are 0 for null or empty text."""
    return with_batch_columns(
        docs,
        sanitize_text(),
        text_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )


def apply_quality_rules(stats_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add `base_failed`, `kept` and per-group anomaly scores to `measure` output. Equal texts get equal results."""

    def evaluate_batch(rows: pa.StructArray) -> Columns:
        return rules.verdicts(
            {name: rows.field(name).to_numpy() for name in STATISTICS}
        )

    return with_batch_columns(
        stats_df, struct(*STATISTICS), evaluate_batch, _RESULT_SCHEMA
    )


def drop_rejected(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the documents that pass the rules, with their columns unchanged. Runs in one pass without a shuffle."""
    wrapped_df = wrap_input_row(docs, text=col("text"))
    scored_df = with_batch_columns(
        wrapped_df,
        sanitize_text(),
        lambda batch: rules.verdicts(text_statistics(batch)),
        _RESULT_SCHEMA,
    )
    return unwrap_input_row(scored_df.filter("kept"))


def calibrate_thresholds(
    score_bins: np.ndarray,
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
    max_false_rejections: float,
) -> np.ndarray:
    """Return the highest score bin to keep per feature group, given good and bad counts for each row of `score_bins`.

    Greedily lower the threshold that removes the most errors, until no gain is possible within the false rejection
    budget. Ties between threshold values go to the middle one. If there are no good rows, nothing is rejected.
    """
    thresholds = np.full(score_bins.shape[1], _SCORE_STEPS)
    rejection_budget = max_false_rejections * good_counts.sum()

    def count_above_thresholds(counts: np.ndarray) -> np.ndarray:
        return counts.sum() - np.cumsum(
            [
                np.bincount(group_bins, counts, _SCORE_STEPS + 1)
                for group_bins in score_bins.T
            ],
            axis=1,
        )

    while good_counts.any():
        is_kept = (score_bins <= thresholds).all(axis=1)
        false_rejections = count_above_thresholds(good_counts * is_kept)
        gains = np.where(
            false_rejections + good_counts[~is_kept].sum() <= rejection_budget,
            count_above_thresholds(bad_counts * is_kept) - false_rejections,
            0,
        )
        if gains.max() <= 0:
            break
        best_group = gains.max(axis=1).argmax()
        best_bins = np.flatnonzero(gains[best_group] == gains.max())
        thresholds[best_group] = best_bins[len(best_bins) // 2]
    return thresholds


def fit_quality_rules(
    stats_df: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> QualityRules:
    """Fit the forests on materialized `measure` output and calibrate thresholds on all (`doc_id`, `quality`) labels.

    Only documents that pass the fixed thresholds are used. As is standard for isolation forests, each tree is fitted
    on `rows_per_tree` documents sampled from the whole corpus. Labels other than 0 and 1 are ignored, and duplicate
    labels count once. Unless both classes are present, the forests reject nothing.
    """
    eligible_df = stats_df.filter(~settings.failed(stats_df)).select(
        "doc_id", *STATISTICS
    )
    sample_hash = xxhash64("doc_id", *STATISTICS, lit(settings.seed))
    sample_size = settings.trees * settings.rows_per_tree
    sample_fraction = 2 * sample_size / max(eligible_df.count(), 1)
    sample = (
        eligible_df.filter(sample_hash / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy(sample_hash)
        .limit(sample_size)
        .toArrow()
    )
    sample_stats = {name: sample[name].to_numpy() for name in STATISTICS}
    forest_params = settings.trees, settings.rows_per_tree, settings.seed
    forests = {
        group: IsolationForest(
            _compute_ratio_features(sample_stats, group), *forest_params
        )
        for group in FEATURE_GROUPS
    }
    rules = QualityRules(settings, forests, np.ones(len(forests)))

    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", (col("quality") == 1).alias("good"))
        .distinct()
    )
    grouped_by_bin = apply_quality_rules(
        eligible_df.join(valid_labels, "doc_id"), rules
    ).groupBy(*(ceil(col(name) * _SCORE_STEPS) for name in _SCORE_COLUMNS))
    histogram = grouped_by_bin.agg(count_if("good"), count_if(~col("good"))).toArrow()
    *score_bins, good_counts, bad_counts = (
        column.to_numpy() for column in histogram.columns
    )
    thresholds = calibrate_thresholds(
        np.column_stack(score_bins),
        good_counts,
        bad_counts,
        settings.max_false_rejections,
    )
    return replace(rules, max_scores=thresholds / _SCORE_STEPS)
