"""Reports over a directory of exported corpus tables. Each report applies one operator to a full table.

Where a report has a matching DuckDB query, the tests use it as the reference for the columns expressible in SQL.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    format_string,
    get,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)

from tonemill.llm import (
    bpe,
    curriculum,
    importance,
    jaccard,
    language_id,
    neighbours,
    quality_classifier,
    quality_rules,
    simhash,
    vector_codes,
)
from tonemill.llm.columns import word_count
from tonemill.llm.forest_index import build_index
from tonemill.llm.license_signatures import BASE_SIGNATURES, SIGNATURES
from tonemill.llm.licenses import scan_licenses
from tonemill.llm.lm_scoring import score_texts
from tonemill.llm.pitman_yor import fit_language_model
from tonemill.llm.token_blocks import tokenize
from tonemill.operators.numbering import number_by_sort
from tonemill.runtime import materialize

# Weights at the start, middle and end of training, with means 5, 2 and 1. The source mix starts broad and narrows.
WEIGHT_CURVES = [[3.5, 5.25, 6.0], [2.0, 2.0, 2.0], [1.75, 0.875, 0.5]]
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Read VOCABULARY_FILE from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def held_out(num_folds: int) -> Column:
    """Flag the documents in the one fold out of `num_folds` that is held out from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds == 1).alias("held_out")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first training step under the WEIGHT_CURVES curriculum."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "document-sizes"
    )
    schedule = curriculum.round_robin_schedule(sizes, WEIGHT_CURVES)
    plan = materialize(
        curriculum.plan_curriculum(sizes, schedule, size=col("size")), "curriculum"
    )
    steps = number_by_sort(
        curriculum.training_order(plan), curriculum.TRAINING_ORDER, "first_step"
    )
    first_steps = steps.groupBy("doc_id").agg(F.min("first_step").alias("first_step"))
    n_sampled = (col("size") * size("positions")).alias("taken")
    report = plan.join(first_steps, "doc_id", "left").withColumn(
        "first_position", get("positions", 0)
    )
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled,
        "source",
        "first_position",
        "first_step",
    )


SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with checksums of its token ids and decoded bytes."""
    encoded = bpe.encode(
        _read_texts(spark, data_dir),
        read_vocabulary(tokenizer_dir),
        packed=True,
        decoded=True,
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag unreliable predictions, training on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    identifier = language_id.fit_language_identifier(docs.filter(~held_out(3)))
    predictions = language_id.identify_languages(
        docs.select("doc_id", "text"), identifier
    )
    prediction_cols = col("nearest_language").alias("lang_pred"), col(
        "confidence"
    ).alias("score")
    return predictions.select(
        "doc_id", held_out(3), *prediction_cols, "cross_entropy", "rejected"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Pitman-Yor log10 probability and unigram baseline, training on 80% of the documents."""
    blocks = tokenize(_read_texts(spark, data_dir), training=~held_out(5))
    model = fit_language_model(blocks)
    count_cols = (
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
    )
    score_cols = col("unigram_score").alias("base_score"), "score", "perplexity"
    return score_texts(blocks, model).select(
        "doc_id", held_out(5), *count_cols, *score_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on two thirds of the labels."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = quality_classifier.fit_quality_classifier(docs, labels.filter(~held_out(3)))
    score = col("quality_score")
    prediction_cols = score.alias("score"), (score >= 0.5).cast("int").alias(
        "predicted"
    )
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out(3), *prediction_cols
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it fails the fixed thresholds, and whether the forests accept it."""
    stats = materialize(
        quality_rules.measure(_read_texts(spark, data_dir)).drop("text"),
        "text-statistics",
    )
    rules = quality_rules.fit_quality_rules(
        stats, read_table(spark, data_dir, "labels")
    )
    report = quality_rules.apply_quality_rules(stats, rules)
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(
        *base_cols, *(name for name in report.columns if name not in base_cols)
    )


RULE_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), runs AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, a, b, c) AS times
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS place,
            unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
        FROM split
    ) WHERE c IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM runs WHERE times > 1) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, excluding self-matches, for each `vec_id` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(
        build_index(embeddings), queries, NUM_NEIGHBOURS
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, with match counts and positions for the three most common phrases."""
    base_rule_ids = [SIGNATURES.index(signature) for signature in BASE_SIGNATURES]
    scanned = scan_licenses(_read_texts(spark, data_dir))
    base_matches = col("base")
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["rule"].isin(base_rule_ids))
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).cast("bigint").alias("first_word"),
        array_max(base_matches["first_word"]).cast("bigint").alias("last_word"),
        _join_distinct_labels(base_matches["label"]).alias("base_labels"),
        _join_distinct_labels(concat(base_matches["label"], "licenses")).alias(
            "labels"
        ),
        col("license_score").alias("score"),
    )


LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place, CASE
        WHEN a = 'cc' AND b = 'by' THEN 'cc-by'
        WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl'
        WHEN a = 'all' AND b = 'rights' AND c = 'reserved' THEN 'reserved' END AS label
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) - 1 AS place,
            unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
        FROM split
    ) WHERE label IS NOT NULL
)
SELECT doc_id, max(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the minimum id in its component at 80% Jaccard similarity."""
    return jaccard.similarity_groups(_read_texts(spark, data_dir))


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c, d, e) AS shingle
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS a, unnest(words[2:]) AS b,
            unnest(words[3:]) AS c, unnest(words[4:]) AS d, unnest(words[5:]) AS e
        FROM split
    ) WHERE e IS NOT NULL OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's lexical similarity to the benchmark and its rank in a 10% importance sample."""
    ranks = importance.importance_ranks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex code, the per-vector and per-label errors, and a checksum of the codebooks."""
    encoded, codebooks = vector_codes.compress(
        read_table(spark, data_dir, "embeddings")
    )
    checksum = hashlib.sha256(
        ",".join(map(str, codebooks.ravel())).encode()
    ).hexdigest()
    report = vector_codes.with_label_errors(encoded).select(
        "vec_id", "code", "error", "label_error"
    )
    return report.withColumns(
        {"code": lower(F.hex("code")), "codebooks_sha256": lit(checksum)}
    )
