"""Queries that validate, split, encode and publish the train and test sets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.functions.labels import class_name
from tonemill.operators import datasets, splits
from tonemill.plans import datasets as jobs
from tonemill.queries import sql_parts as sql
from tonemill.queries.inputs import EXPORT_TIME, Export
from tonemill.sources.csv_files import CsvExport
from tonemill.sources.dataset_files import PublishedDatasets
from tonemill.sources.table import Table

_BLANK = f"coalesce({sql.strip('sentiment')} = '', true)"
_INDEX = sql.class_index("sentiment")


def invalid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label values that match none of the three classes, with their row counts."""
    return datasets.find_invalid_labels(Export(spark, data_dir).read("labeled_posts"))


INVALID_LABELS_SQL = f"""
    SELECT min(example_id) AS first_example_id, sentiment,
           CASE WHEN sentiment IS NULL THEN 'missing' WHEN {_BLANK} THEN 'blank' ELSE 'unknown' END AS reason,
           count(*) AS row_count
    FROM labeled_posts WHERE {_INDEX} IS NULL GROUP BY sentiment
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each class in the train set, the test set and both combined."""
    return datasets.label_distribution(Export(spark, data_dir).read("labeled_posts"))


LABEL_DISTRIBUTION_SQL = f"""
    SELECT *, floor(10000 * row_count / sum(row_count) OVER (PARTITION BY dataset) + 0.5) / 100 AS percentage FROM (
        SELECT coalesce(dataset, 'all') AS dataset, label AS sentiment, count(*) AS row_count
        FROM (SELECT dataset, upper(sentiment) AS label FROM labeled_posts
              WHERE dataset IN ('train', 'test') AND {_INDEX} IS NOT NULL)
        GROUP BY GROUPING SETS ((dataset, label), (label)))
"""


def dataset_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and label statistics for the train and test sets."""
    return datasets.validate_splits(Export(spark, data_dir).labeled())


DATASET_VALIDATION_SQL = f"""
    SELECT dataset, count(example_id) AS total_rows, count(example_id) - count(text) AS null_texts,
           {sql.count("blank")} AS blank_labels, {sql.count("NOT blank AND known IS NULL")} AS unknown_labels,
           count(DISTINCT sentiment) FILTER (NOT blank) AS distinct_labels,
           count(known) FILTER (text IS NOT NULL) AS usable_rows,
           count(DISTINCT known) FILTER (text IS NOT NULL) AS classes, usable_rows > 0 AND unknown_labels = 0 AS passed
    FROM (VALUES ('train'), ('test')) AS sets(dataset)
    LEFT JOIN (SELECT *, {_BLANK} AS blank, {_INDEX} AS known FROM labeled_posts) USING (dataset)
    GROUP BY dataset
"""


def encode_labels(
    spark: SparkSession, data_dir: str, label_map: Mapping[str, int] | None = None
) -> DataFrame:
    """Return labeled rows with a class index from `label_map`, the standard mapping or one inferred from the data."""
    labeled = (
        Export(spark, data_dir).read("labeled_posts").select("example_id", "sentiment")
    )
    return datasets.encode_labels(labeled, "example_id", label_map)


ENCODE_LABELS_SQL = f"""
    SELECT example_id, sentiment, if(standard, {_INDEX}, place - 1)::INT AS class_index,
           if(standard, 'standard', 'generated') AS mapping
    FROM (SELECT *, bool_and({_INDEX} IS NOT NULL) OVER () AS standard, dense_rank() OVER (ORDER BY sentiment) AS place
          FROM labeled_posts WHERE NOT {_BLANK})
"""


def _read_labels(export: Export) -> DataFrame:
    examples = datasets.filter_valid_examples(export.read("labeled_posts"))
    return examples.select(
        "example_id", class_name(col("true_class")).alias("sentiment")
    )


def split_stratified(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Create a new stratified 80/20 split of all valid examples, with exact class proportions."""
    labels = _read_labels(Export(spark, data_dir))
    return splits.split_stratified(
        labels, "example_id", "sentiment", "new_dataset", seed=seed
    )


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label counts for each split from `split_stratified` and the duplicate ID count, which should be zero."""
    return splits.split_summary(
        split_stratified(spark, data_dir), "example_id", "sentiment", "new_dataset"
    )


SPLIT_REPORT_SQL = f"""
    WITH classes AS (
        SELECT upper(sentiment) AS label, count(*) AS size, sum(count(*)) OVER () AS total,
               total - (total + 4) // 5 AS train
        FROM labeled_posts WHERE text IS NOT NULL AND {_INDEX} IS NOT NULL GROUP BY 1),
    quotas AS (
        SELECT *, size * train // total + (row_number() OVER (ORDER BY size * train % total DESC, label)
                                           <= train - sum(size * train // total) OVER ())::INT AS quota
        FROM classes)
    FROM (SELECT unnest(['train', 'test']) AS new_dataset, label AS sentiment,
                 unnest([quota, size - quota])::BIGINT AS row_count, 0::BIGINT AS repeated_keys FROM quotas)
    WHERE row_count > 0
"""


def split_random(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Create a new random split of all valid examples, exactly 80/20, without stratification."""
    return splits.split_random(
        _read_labels(Export(spark, data_dir)), "example_id", "new_dataset", seed=seed
    )


def shuffled_batches(
    spark: SparkSession, data_dir: str, epochs: int = 3, batch_size: int = 16
) -> DataFrame:
    """Shuffle the train set for each epoch and split it into consecutive batches."""
    train_set = datasets.filter_valid_examples(
        Export(spark, data_dir).read("labeled_posts"), "train"
    )
    indexed = train_set.select("example_id", col("true_class").alias("class_index"))
    batches = splits.shuffled_batches(indexed, "example_id", epochs, batch_size)
    return batches.select("epoch", "example_id", "class_index", "order_no", "batch_no")


def _vocabulary_table(export: Export) -> Table:
    return Table(export.spark, export.sandbox("vocabulary"), jobs.VOCABULARY)


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the train set's vocabulary and return every text as 128 token IDs with an attention mask."""
    export = Export(spark, data_dir)
    encoded = jobs.encode_sets(_vocabulary_table(export), export.read("labeled_posts"))
    return encoded.select("example_id", "input_ids", "attention_mask")


ENCODE_TOKENS_SQL = f"""
    WITH words AS (
        SELECT example_id, dataset, unnest(found) AS token, generate_subscripts(found, 1) AS place
        FROM (SELECT *, {sql.tokens("text")} AS found FROM labeled_posts)),
    vocabulary AS (
        SELECT token, (3 + row_number() OVER (ORDER BY count(*) DESC, token))::INT AS id
        FROM words WHERE dataset = 'train' GROUP BY token QUALIFY id < 30004),
    bodies AS (
        SELECT example_id, list(coalesce(id, 1) ORDER BY place) AS ids
        FROM words LEFT JOIN vocabulary USING (token) WHERE place <= 126 GROUP BY example_id)
    SELECT *, [(id <> 0)::INT FOR id IN input_ids] AS attention_mask FROM (
        SELECT example_id, list_resize(list_concat([2], ids, [3]), 128, 0) AS input_ids
        FROM labeled_posts LEFT JOIN bodies USING (example_id) WHERE text IS NOT NULL)
"""


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish train and test sets from recent pending posts and their labeler answers, and return the examples."""
    export = Export(spark, data_dir)
    dataset_store = PublishedDatasets(spark, export.sandbox("dataset"))
    result = jobs.build_training_set(
        dataset_store,
        export.read("staging_posts"),
        export.read("labeler_answers"),
        EXPORT_TIME,
    )
    return result.examples


# Omits `dataset` because only the split proportions are guaranteed, not each post's assignment.
LABELED_PENDING_SQL = f"""
    SELECT tweet_id, content AS text, {sql.CLASS_NAMES}[class_index + 1] AS sentiment
    FROM {sql.PENDING} JOIN {sql.LATEST_LABELS} USING (tweet_id)
"""


def encoded_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a random split of the recent labeled posts, read it back and return it encoded as model input."""
    export = Export(spark, data_dir)
    dataset_store = PublishedDatasets(spark, export.sandbox("dataset"))
    staging = export.read("staging_posts")
    answers = export.read("labeler_answers")
    return jobs.build_encoded_set(
        dataset_store, _vocabulary_table(export), staging, answers, EXPORT_TIME
    )


def csv_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply strict cleaning to the labeled corpus, re-split it, export it as four CSV outputs and return its rows."""
    export = Export(spark, data_dir)
    return jobs.export_csv_sets(
        CsvExport(spark, export.sandbox("csv")), export.read("labeled_posts")
    )
