"""Building and publishing train and test sets."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, isnotnull, when

from tonemill.errors import DataError
from tonemill.functions.cleaning import clean_strict
from tonemill.functions.labels import class_index, class_name
from tonemill.operators.datasets import SETS
from tonemill.operators.encoding import (
    SEQUENCE_LENGTH,
    VOCABULARY_SIZE,
    build_vocabulary,
    encode_texts,
)
from tonemill.operators.labeling import (
    WINDOW_DAYS,
    get_latest_labels,
    get_pending_posts,
)
from tonemill.operators.splits import (
    SEED,
    TEST_SHARE,
    split_random,
    split_stratified,
    split_summary,
)
from tonemill.operators.subwords import (
    encode_subwords,
    read_word_pieces,
    subword_coverage,
)
from tonemill.parallelism import repartition_if_small
from tonemill.plans.registry import Registry
from tonemill.runtime import collect_metadata, materialize, observe_metrics
from tonemill.sources.csv_files import CsvExport
from tonemill.sources.dataset_files import EXAMPLE_SCHEMA, PublishedDatasets
from tonemill.sources.schemas import TableSpec, fields, require_columns
from tonemill.sources.table import Table

log = logging.getLogger(__name__)

VOCABULARY = TableSpec(
    fields(token="string", token_id="int", occurrences="bigint"), key=("token",)
)

SUBWORD_EXAMPLES = TableSpec(
    fields(
        example_id="bigint",
        dataset="string",
        input_ids="array<int>",
        attention_mask="array<int>",
        pieces="bigint",
        unknown_pieces="bigint",
    ),
    key=("example_id",),
)

ENCODED_EXAMPLES = TableSpec(
    fields(
        tweet_id="bigint",
        dataset="string",
        class_index="int",
        input_ids="array<int>",
        attention_mask="array<int>",
    ),
    key=("tweet_id",),
)


@dataclass(frozen=True)
class TrainingSet:
    """Published examples with `tweet_id` and `dataset`, label counts per split, and the unlabeled post count."""

    examples: DataFrame
    label_counts: dict[str, dict[str, int]]
    unlabeled_posts: int


def _get_labeled_pending_posts(
    staging: DataFrame, answers: DataFrame, now: datetime, window_days: int
) -> tuple[DataFrame, int, int]:
    """Return the pending posts with a valid label, the labeled count, and the unlabeled count."""
    posts = get_pending_posts(staging, now, window_days).join(
        get_latest_labels(answers), "tweet_id", "left"
    )
    text = when(isnotnull("class_index"), col("content"))
    examples = posts.select(
        "tweet_id",
        text.alias("text"),
        class_name(col("class_index")).alias("sentiment"),
    )
    examples, metrics = observe_metrics(
        examples, total=count("*"), labeled=count("sentiment")
    )
    materialized_df = materialize(examples, "examples")
    total_count, labeled_count = metrics.get.values()
    log.info(
        "%d pending posts have a valid label and %d have none",
        labeled_count,
        total_count - labeled_count,
    )
    if not labeled_count:
        raise DataError("no pending post has a valid label")
    return (
        materialized_df.filter(isnotnull("sentiment")),
        labeled_count,
        total_count - labeled_count,
    )


def build_training_set(
    datasets: PublishedDatasets,
    staging: DataFrame,
    answers: DataFrame,
    now: datetime,
    window_days: int = WINDOW_DAYS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> TrainingSet:
    """Label recent unmoved posts from `answers` and publish a train/test split stratified by sentiment."""
    posts, labeled_count, unlabeled_count = _get_labeled_pending_posts(
        staging, answers, now, window_days
    )
    examples = split_stratified(
        posts, "tweet_id", "sentiment", test_share=test_share, seed=seed
    )
    summary = sorted(split_summary(examples, "tweet_id", "sentiment").collect())
    if (
        any(row.repeated_keys for row in summary)
        or sum(row.row_count for row in summary) != labeled_count
    ):
        raise DataError("the sets do not hold every labelled post exactly once")
    label_counts = {
        name: {row.sentiment: row.row_count for row in summary if row.dataset == name}
        for name in SETS
    }
    log.info("label counts: %s", label_counts)
    datasets.publish(
        examples,
        report={"label_counts": label_counts, "unlabeled_posts": unlabeled_count},
    )
    return TrainingSet(examples, label_counts, unlabeled_count)


def encode_sets(
    vocabulary: Table,
    examples: DataFrame,
    length: int = SEQUENCE_LENGTH,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Build and publish a vocabulary from the train split, then use it to encode all non-null texts."""
    examples = examples.filter(isnotnull("text"))
    vocabulary.overwrite(
        build_vocabulary(
            examples.filter(col("dataset") == "train"), "text", vocabulary_size
        )
    )
    return encode_texts(examples, "text", vocabulary.read(), length)


def build_encoded_set(
    datasets: PublishedDatasets,
    vocabulary: Table,
    staging: DataFrame,
    answers: DataFrame,
    now: datetime,
    length: int = SEQUENCE_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Publish a random split of recent labeled posts and return the published rows encoded as model input."""
    posts, _, unlabeled_count = _get_labeled_pending_posts(
        staging, answers, now, WINDOW_DAYS
    )
    split_sizes = datasets.publish(
        split_random(posts, "tweet_id", seed=seed),
        ["tweet_id"],
        {"unlabeled_posts": unlabeled_count},
    )
    log.info("set sizes: %s", split_sizes)
    published_df = datasets.read(f"tweet_id bigint, {EXAMPLE_SCHEMA}")
    indexed_df = published_df.select(
        "tweet_id", "dataset", class_index("sentiment").alias("class_index"), "text"
    )
    return encode_sets(vocabulary, indexed_df, length)


def encode_for_model(
    target: Table,
    registry: Registry,
    labeled_df: DataFrame,
    model_name: str,
    version: str,
    length: int = SEQUENCE_LENGTH,
) -> list[Row]:
    """Encode labeled texts with a model version's tokenizer and overwrite the SUBWORD_EXAMPLES table `target`.

    Rows with null text are dropped regardless of label. Logs and returns the `subword_coverage` of each split.
    """
    require_columns(labeled_df, "example_id", "dataset", "text")
    word_pieces = read_word_pieces(registry.tokenizer(model_name, version))
    texts = labeled_df.select("example_id", "dataset", "text").filter(isnotnull("text"))
    target.overwrite(encode_subwords(texts, "text", word_pieces, length))
    report = sorted(
        collect_metadata(subword_coverage(target.read(), ["dataset"], length), "sets")
    )
    for row in report:
        log.info(
            "%(dataset)s: unknown pieces %(unknown_share).4f, texts cut off %(cut_off_share).4f",
            row.asDict(),
        )
    return report


def export_csv_sets(
    export: CsvExport,
    labeled_df: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Apply strict cleaning to a corpus, split it randomly, and export X_train, y_train, X_test and y_test.

    Returns the exported rows with their split in `new_dataset`. Texts and labels both include `example_id` as a
    join key, so matching them does not depend on row order.
    """
    require_columns(labeled_df, "example_id", "text", "sentiment")
    non_null_df = repartition_if_small(
        labeled_df.select("example_id", "text", "sentiment").dropna(), "example_id"
    )
    cleaned_df = materialize(
        non_null_df.withColumn("text", clean_strict(col("text"))), "corpus"
    )
    examples = split_random(cleaned_df, "example_id", "new_dataset", test_share, seed)
    export.publish(
        {
            f"{prefix}_{name}": examples.filter(col("new_dataset") == name).select(
                "example_id", column
            )
            for name in SETS
            for prefix, column in (("X", "text"), ("y", "sentiment"))
        }
    )
    return examples
