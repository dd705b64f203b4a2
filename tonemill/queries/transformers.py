"""Tokenization, fine-tuning and inference queries for the exported transformer."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tonemill.errors import DataError
from tonemill.operators import subwords
from tonemill.operators.encoding import SEQUENCE_LENGTH
from tonemill.operators.labeling import asking, label_distinct
from tonemill.operators.scoring import BATCH_SIZE
from tonemill.plans.datasets import SUBWORD_EXAMPLES, encode_for_model
from tonemill.plans.scoring import rescore
from tonemill.plans.training import train_transformer
from tonemill.queries.inputs import EXPORT_TIME, Export
from tonemill.queries.training import predict_test_set
from tonemill.sources.table import Table

TRANSFORMER = "tone_encoder"
PRETRAINED_VERSION = "1"


def encode_subwords(
    spark: SparkSession,
    data_dir: str,
    model_name: str = TRANSFORMER,
    version: str = PRETRAINED_VERSION,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize labelled texts for the pretrained model, returning subword ids, attention masks and token counts."""
    export = Export(spark, data_dir)
    target = Table(spark, export.sandbox("subwords"), SUBWORD_EXAMPLES)
    encode_for_model(
        target,
        export.transformer_registry("files"),
        export.labeled(),
        model_name,
        version,
        length,
    )
    return target.read()


ENCODE_SUBWORDS_SQL = rf"""
    WITH RECURSIVE listed AS (
        SELECT key AS piece, value::INT AS id
        FROM json_each((SELECT decode(file_bytes) FROM transformer_files
                        WHERE (model_name, model_version, file_name)
                            = ('{TRANSFORMER}', '{PRETRAINED_VERSION}', 'tokenizer.json')), '$.model.vocab')
    ), texts AS (
        SELECT example_id, dataset, regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}]+') AS words
        FROM labeled_posts WHERE text IS NOT NULL
    ), placed AS (
        SELECT example_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
    ), starts AS (
        SELECT DISTINCT word, unnest(range(length(word))) AS done FROM placed WHERE length(word) <= 100
    ), longest AS (
        SELECT word, done, max(stop) AS stop, arg_max(id, stop) AS id
        FROM (SELECT *, unnest(generate_series(done + 1, length(word))) AS stop FROM starts)
        JOIN listed ON piece = if(done > 0, '##', '') || word[done + 1:stop] GROUP BY ALL
    ), cut AS (
        SELECT word, done, []::INT[] AS ids FROM starts WHERE done = 0
        UNION ALL SELECT word, stop, list_append(ids, id) FROM cut JOIN longest USING (word, done)
    ), encoded AS (
        SELECT example_id, flatten(list(coalesce(ids, [1]) ORDER BY place)) AS found
        FROM placed LEFT JOIN (FROM cut WHERE done = length(word)) USING (word) GROUP BY ALL
    )
    SELECT example_id, dataset, input_ids, [(id <> 0)::INT FOR id IN input_ids] AS attention_mask,
           len(ids) AS pieces, len([id FOR id IN ids IF id = 1]) AS unknown_pieces
    FROM (SELECT *, coalesce(found, []) AS ids, list_resize([2] || ids[:126] || [3], 128, 0) AS input_ids
          FROM texts LEFT JOIN encoded USING (example_id))
"""


def subword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained tokenizer's out-of-vocabulary and truncation rates per labelled dataset."""
    return subwords.subword_coverage(encode_subwords(spark, data_dir), ["dataset"])


SUBWORD_COVERAGE_SQL = f"""
    SELECT dataset, count(*) AS texts, sum(pieces)::BIGINT AS pieces,
           coalesce(sum(unknown_pieces) / nullif(sum(pieces), 0), 0) AS unknown_share,
           avg((pieces > 126)::INT) AS cut_off_share
    FROM ({ENCODE_SUBWORDS_SQL}) GROUP BY dataset
"""


def transformer_finetune(
    spark: SparkSession, data_dir: str, base_version: str = PRETRAINED_VERSION
) -> DataFrame:
    """Fine-tune the pretrained version, register the result and return the reloaded model's test set predictions."""
    export = Export(spark, data_dir)
    registry = export.transformer_registry("events", "files", "tensors")
    labeled = export.labeled()
    run = train_transformer(registry, labeled, TRANSFORMER, EXPORT_TIME, base_version)
    return predict_test_set(registry, labeled, run)


def transformer_batch_scoring(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Score all staging posts with the champion transformer's exported graph and return the product table."""
    export = Export(spark, data_dir)
    warehouse = export.warehouse("staging", "product")
    champion = export.transformer_registry("events", "files").champion(TRANSFORMER)
    rescore(
        warehouse,
        champion and replace(champion, batch_size=batch_size),
        EXPORT_TIME,
        days=None,
    )
    return warehouse.product.read()


def teacher_labels(
    spark: SparkSession, data_dir: str, journal_folder: str | None = None
) -> DataFrame:
    """Label all staging posts with the champion transformer, for distillation into a cheaper model.

    Each distinct text is labelled once. Later runs with the same `journal_folder` send only new texts to the model.
    """
    export = Export(spark, data_dir)
    teacher = export.transformer_registry("events", "files").champion(TRANSFORMER)
    if teacher is None:
        raise DataError(f"{TRANSFORMER} has no champion to label with")
    posts = export.read("staging_posts").select("tweet_id", "content")
    labeled = label_distinct(
        posts, asking(teacher.labeler(), journal_folder=journal_folder)
    )
    return labeled.select("tweet_id", "sentiment", "copies")
