"""Select documents that resemble a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

Features of both corpora are counted in hash buckets. A document's weight is the mean log ratio of its features'
frequencies in the two corpora. Taking the highest weights after adding Gumbel noise samples without replacement in
proportion to those ratios. Logarithms are stored as integer thousandths, so results do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    floor,
    isnotnull,
    lit,
    ln,
    sha2,
    when,
)

from tonemill.llm.batches import Columns, with_batch_columns, segment_sums, slice_batch
from tonemill.llm.columns import sanitize_text
from tonemill.llm.prefix_crc import ScannedTexts, CrcShiftTables
from tonemill.operators.numbering import number_by_sort
from tonemill.runtime import collect_metadata, materialize

MAX_BUCKETS = 1 << 22

_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for importance resampling.

    Features are n-grams of up to `gram_words` words. The sample is `percent` percent of the documents that have at
    least `min_words` words.
    """

    gram_words: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024

    def __post_init__(self):
        if (
            self.gram_words < 1
            or not 0 < self.buckets <= MAX_BUCKETS
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                f"give at least one word, 1 to {MAX_BUCKETS} buckets, and 0 to 100 percent"
            )


def bucket_counts(
    docs: DataFrame, settings: ResamplingSettings = ResamplingSettings()
) -> np.ndarray:
    """Count the features in each hash bucket across all texts. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.buckets, np.int64)
        shift_tables = CrcShiftTables()
        for batch in batches:
            for part in slice_batch(batch["text"]):
                for crcs, _ in ScannedTexts(batch["text"][part]).gram_crcs(
                    settings.gram_words, shift_tables
                ):
                    counts += np.bincount(
                        crcs % settings.buckets, minlength=settings.buckets
                    )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    aggregated = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(settings.buckets, np.int64)
    totals[aggregated["bucket"].to_numpy()] = aggregated["n"].to_numpy()
    return totals


def bucket_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in `target` to that in `docs`, add-one smoothed."""
    raw_counts, target_counts = (
        bucket_counts(corpus, settings) + 1 for corpus in (docs, target)
    )
    ratios = (
        target_counts
        * float(raw_counts.sum())
        / (raw_counts * float(target_counts.sum()))
    )
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int32
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))


def with_importance(
    docs: DataFrame,
    log_ratios: np.ndarray,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Add `n_words`, `n_features`, `weight` (floored mean log ratio) and `score` (weight plus per-id Gumbel noise).

    A text that is null or has no words gets weight 0, and a row with a null id gets a null score. Even a very long text
    is scanned in one piece, which needs about 25 times its size in task memory.
    """
    shift_tables = CrcShiftTables()

    def compute_weights(texts: pa.Array) -> Columns:
        scanned = ScannedTexts(texts)
        feature_counts = 0
        log_ratio_sums = 0
        for crcs, offsets in scanned.gram_crcs(settings.gram_words, shift_tables):
            feature_counts += np.diff(offsets)
            log_ratio_sums += segment_sums(
                log_ratios.take(crcs % len(log_ratios)), offsets
            )
        weights = log_ratio_sums // np.maximum(feature_counts, 1)
        return {
            "n_words": np.diff(scanned.word_bounds),
            "n_features": feature_counts,
            "weight": weights,
        }

    weighted = with_batch_columns(
        docs,
        sanitize_text(),
        compute_weights,
        "n_words bigint, n_features bigint, weight bigint",
    )
    return weighted.withColumn("score", col("weight") + _gumbel_noise(settings.seed))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, the `with_importance` columns, and its 1-based `rank` (null if not sampled).

    The highest scores are sampled, breaking ties by smallest id. Rows with a null id are ineligible, and duplicate rows
    count separately. Scores are low-cardinality integers, so the cutoff score is found from their histogram and only
    the rows at or above it are range-sorted.
    """
    weighted = with_importance(
        docs.select("doc_id", "text"),
        bucket_log_ratios(docs, target, settings),
        settings,
    )
    scored = materialize(weighted.drop("text"), "importance")
    is_eligible = (col("n_words") >= settings.min_words) & isnotnull("score")
    histogram = sorted(
        collect_metadata(scored.filter(is_eligible).groupBy("score").count(), "scores"),
        reverse=True,
    )
    cumulative_counts = np.cumsum([0, *(count for _, count in histogram)])
    sample_size = int(cumulative_counts[-1]) * settings.percent // 100
    if not sample_size:
        return scored.withColumn("rank", lit(None).cast("bigint"))
    is_candidate = is_eligible & (
        col("score") >= histogram[cumulative_counts.searchsorted(sample_size) - 1].score
    )
    ranked = number_by_sort(
        scored.filter(is_candidate), [desc("score"), "doc_id", "n_features"], "rank"
    )
    ranked = ranked.withColumn("rank", when(col("rank") <= sample_size, col("rank")))
    return ranked.unionByName(scored.filter(~is_candidate), allowMissingColumns=True)


def resample(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the documents whose ids are sampled by `importance_ranks`, preserving the input schema."""
    sampled_ids = (
        importance_ranks(docs, target, settings)
        .filter(isnotnull("rank"))
        .select("doc_id")
    )
    return docs.join(sampled_ids, "doc_id", "left_semi").to(docs.schema)
