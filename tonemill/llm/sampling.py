"""Bounded stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, row_number, xxhash64

from tonemill.llm.columns import sanitize_text
from tonemill.operators.joins import lookup_join, weighted_row_count
from tonemill.runtime import materialize, observe_metrics

# A text counts as long if it exceeds this fraction of the per-label byte budget.
_LONG_TEXT_FRACTION = 1 / 8


@dataclass(frozen=True)
class SampleBounds:
    """Maximum number of documents and bytes of text to sample per label."""

    rows_per_label: int = 2_000
    bytes_per_label: int = 4 << 20


def sample_by_label(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds, seed: int
) -> DataFrame:
    """Sample full texts per label, returning `label`, `label_rows`, a 1-based `rank` and `text`.

    `labels` holds (`doc_id`, `label`) rows, and `label_rows` is a label's row count before sampling. Documents are
    ranked by a seeded hash of their id, so the sample does not depend on partitioning. Null ids and labels are dropped,
    and duplicate rows are sampled once. Only ids are ranked, after a hash prefilter that oversamples, so only sampled
    texts are shuffled. Long texts count against the byte budget last, so one cannot displace the rest of its label.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    counts = valid_labels.groupBy("label").agg(count("*").alias("label_rows"))
    counts, observation = observe_metrics(
        counts, labels=weighted_row_count(col("label").cast("string"))
    )
    counts = materialize(counts, "label-counts")
    label_count = observation.get["labels"]
    sample_key = xxhash64("doc_id", lit(seed)) / 2.0**64 + 0.5
    sampled_ids = (
        lookup_join(
            valid_labels, counts, "label", spread_by="doc_id", lookup_rows=label_count
        )
        .filter(sample_key * col("label_rows") <= 2 * bounds.rows_per_label + 50)
        .distinct()
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("label").orderBy(sample_key, "doc_id")
            ),
        )
        .filter(col("rank") <= bounds.rows_per_label)
    )
    text_bytes = octet_length("text")
    window = Window.partitionBy("label").orderBy(
        text_bytes > _LONG_TEXT_FRACTION * bounds.bytes_per_label, "rank"
    )
    max_rows = label_count * bounds.rows_per_label
    return (
        lookup_join(
            docs.select("doc_id", "text"),
            sampled_ids,
            "doc_id",
            spread_by="doc_id",
            lookup_rows=max_rows,
        )
        .groupBy("label", "label_rows", "rank")
        .agg(sanitize_text(F.min("text")).alias("text"))
        .filter(text_bytes <= bounds.bytes_per_label)
        .withColumn("bytes", F.sum(text_bytes).over(window))
        .filter(col("bytes") <= bounds.bytes_per_label)
        .drop("bytes")
    )
