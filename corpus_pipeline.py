"""Pipeline from raw documents to token ids in training order: two quality filters, deduplication, mixing, tokenization.

Each stage takes the session, the previous stage's output, and the directory of exported tables, from which the filters
read their labels. All stages but the last preserve the input schema and return no rows for empty input.
This module is part of `tonemill.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.llm import bpe, curriculum, quality_classifier, quality_rules, simhash
from tonemill.llm.columns import word_count
from tonemill.llm.queries import WEIGHT_CURVES, held_out, read_table, read_vocabulary
from tonemill.llm.stored_order import with_step_numbers
from tonemill.runtime import materialize, temporary_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents, including those with null or empty text.

    Duplicate rows are either all kept or all dropped. Text statistics are recomputed when filtering, which avoids
    shuffling the texts to join them with the materialized statistics.
    """
    text_stats = materialize(
        quality_rules.measure(docs.select("doc_id", "text")).drop("text"),
        "text-statistics",
    )
    rules = quality_rules.fit_quality_rules(
        text_stats, read_table(spark, sf_dir, "labels")
    )
    return quality_rules.drop_rejected(docs, rules)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a quality score below 0.5.

    The classifier is trained on the exported documents, since rule-based filtering leaves few negative examples in
    `docs`. Null text is scored as an empty string, and duplicate rows are either all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(3))
    classifier = quality_classifier.fit_quality_classifier(
        read_table(spark, sf_dir, "documents"), labels
    )
    return quality_classifier.drop_low_quality(docs, classifier)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the smallest id.

    Texts with no words form a single group. Different texts that share an id are evaluated independently.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero to three times according to the curriculum.

    A null source is treated as a regular source, and documents with no words are never sampled. Duplicate rows count
    as separate documents. Ties in position are broken by source and id.
    """
    packed = docs.selectExpr("doc_id", "source", "struct(*) AS document")
    schedule = curriculum.round_robin_schedule(docs, WEIGHT_CURVES)
    plan = curriculum.plan_curriculum(
        packed, schedule, size=word_count("document.text")
    )
    return curriculum.training_order(plan).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing `text` with `n_tokens` and `token_ids` (0 and empty for null or empty text).

    `step` is the 1-based row number in the order written by the mixing stage; trainers read rows in `step` order.
    Duplicate rows each get their own step. Input columns named like any of the three new columns are overwritten.
    """
    return bpe.encode(with_step_numbers(docs), read_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the exported documents. Each output is written as Parquet; intermediate outputs are deleted."""
    docs, (last_name, last_stage) = read_table(spark, sf_dir, "documents"), STAGES[-1]
    with temporary_tables(spark, "stages") as store:
        for _, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
