"""Tests for tokenization, scoring and fine-tuning with the exported transformer."""

import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, udf

from tests.odd_tables import TOKENIZER, WORD_PIECES
from tests.support import (
    NOW,
    accuracy,
    assert_matches_sql,
    make_dataframe,
    rows,
    run_sql,
)
from tonemill.errors import DataError
from tonemill.functions.labels import CLASS_NAMES
from tonemill.operators import transformer
from tonemill.operators.encoder_network import (
    AdamW,
    EncoderPass,
    bucket_by_length,
    train_epoch,
)
from tonemill.operators.subwords import encode_subwords, read_word_pieces
from tonemill.operators.training import DataVolume
from tonemill.plans.training import train_transformer
from tonemill.queries import sql_parts as sql
from tonemill.queries import transformers as queries
from tonemill.queries.inputs import Export

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def registry(spark, data_dir):
    return Export(spark, data_dir).transformer_registry("events", "files", "tensors")


@pytest.fixture(scope="module")
def champion(registry):
    return registry.champion(queries.TRANSFORMER)


@pytest.fixture(scope="module")
def tokenizer(champion):
    return tokenizers.Tokenizer.from_buffer(
        transformer.read_tokenizer_file(champion.files.rows)
    )


def collect_tensors(model, column="weights"):
    tensor_rows = model.tensors.rows.select("tensor_name", "dims", column).collect()
    return {
        name: np.reshape(values, dims) for name, dims, values in sorted(tensor_rows)
    }


@pytest.fixture(scope="module")
def assert_plain_classes(data_dir, champion, tokenizer):
    """Return a check of staging post classes against the champion's tensors, run without Spark or the ONNX graph."""
    keys, texts = zip(
        *run_sql(data_dir, "SELECT tweet_id, content FROM staging_posts")[1]
    )
    tensors, expected = collect_tensors(champion), {}
    for indices, ids, mask in bucket_by_length(
        [tokenizer.encode(text).ids for text in texts]
    ):
        expected |= {
            keys[index]: logits
            for index, logits in zip(indices, EncoderPass(tensors, ids, mask).logits)
        }

    def check(classes):
        assert [
            key
            for key, logits in expected.items()
            if logits[classes[key]] < logits.max() - 1e-4
        ] == []

    return check


def test_wordpiece_uses_longest_match_or_maps_whole_word_to_unk(spark):
    expected = {
        "GOOD goo, bad!": "good go ##o b ##ad",
        "derbyfinal derby": "[UNK] der ##by",
        "a" * 101 + " naïve 日本語": "[UNK] na ##ïve 日 ##本語",
        "a" * 100 + " zzz": "a" + " ##a" * 99 + " [UNK]",
        "": "",
        None: "",
    }
    texts = make_dataframe(spark, "n int, text string", enumerate(expected))
    actual = rows(encode_subwords(texts, "text", read_word_pieces(TOKENIZER), length=8))
    for (_, ids, mask, count, unk_count), pieces in zip(
        actual, map(str.split, expected.values()), strict=True
    ):
        assert [WORD_PIECES.split()[n] for n in ids] == [
            "[CLS]",
            *pieces[:6],
            "[SEP]",
            *["[PAD]"] * 6,
        ][:8]
        assert (mask, count, unk_count) == (
            [int(n > 0) for n in ids],
            len(pieces),
            pieces.count("[UNK]"),
        )


def test_subword_ids_match_model_tokenizer(spark, data_dir, tokenizer):
    texts = dict(
        run_sql(
            data_dir,
            "SELECT example_id, text FROM labeled_posts WHERE text IS NOT NULL",
        )[1]
    )
    actual = dict(
        rows(
            queries.encode_subwords(spark, data_dir, length=512),
            "example_id",
            "input_ids",
        )
    )
    assert actual == {
        key: (tokenizer.encode(text).ids + [0] * 512)[:512]
        for key, text in texts.items()
    }


def test_missing_or_unsupported_tokenizer_raises(spark, odd_dir):
    with pytest.raises(DataError, match="no tokenizer.json"):
        queries.encode_subwords(spark, odd_dir, version="2")
    with pytest.raises(DataError, match="no WordPiece"):
        read_word_pieces(b'{"model": {"type": "Unigram", "vocab": []}}')


def test_tensor_logits_match_exported_graph_regardless_of_batch_size(spark, champion):
    long_text = "a bad day " * 400
    texts = make_dataframe(
        spark,
        "n int, text string",
        enumerate(["", "!!!", "so good", long_text, long_text + "so good " * 900]),
    )
    without_graph = champion.files.rows.filter(f"file_name <> '{transformer.GRAPH}'")
    tensor_model = replace(
        transformer.load_transformer(without_graph, champion.tensors.rows), batch_size=1
    )
    exported, computed = (
        [row[1] for row in rows(m.with_logits(texts.coalesce(1), "text"))]
        for m in (champion, tensor_model)
    )
    assert np.array(computed) == pytest.approx(np.array(exported), abs=1e-4)
    assert exported[3] == pytest.approx(exported[4]) and exported[0] != pytest.approx(
        exported[2], abs=1e-2
    )
    assert (
        transformer.load_transformer(without_graph, champion.tensors.rows.limit(0))
        is None
    )


def test_gradients_match_finite_differences(champion):
    rng = np.random.default_rng(0)
    tensors = collect_tensors(champion)
    ((_, ids, mask),) = bucket_by_length([[2, 40, 41, 40, 3], [2, 3], [2, 900, 3]])
    grad_logits = rng.normal(size=(3, 3))
    gradients = EncoderPass(tensors, ids, mask).gradients(grad_logits)
    for name, tensor in tensors.items():
        delta = 1e-7 * rng.normal(size=tensor.shape)
        plus, minus = (
            EncoderPass({**tensors, name: tensor + sign * delta}, ids, mask).logits
            for sign in (1, -1)
        )
        assert ((plus - minus) * grad_logits).sum() / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


def test_batching_short_sequences_with_long_sequence_has_bounded_memory_overhead(
    champion,
):
    tensors = collect_tensors(champion)
    long_sequence = [2, *range(100, 188), 3]

    def measure_peak_bytes(sequences):
        ((_, ids, mask),) = bucket_by_length(sequences)
        tracemalloc.start()
        try:
            EncoderPass(tensors, ids, mask).gradients(np.ones((len(sequences), 3)))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(
        [long_sequence] + [[2, 40, 3]] * 15
    ) < 3 * measure_peak_bytes([long_sequence])


def test_batched_logits_and_gradients_match_unbatched(champion):
    rng = np.random.default_rng(0)
    tensors = collect_tensors(champion)
    sequences = [rng.integers(0, 30, length) for length in (131, 17, 16, 9, 8, 7, 1)]
    groups = [sequences, *([ids] for ids in sequences)]
    batched, *unbatched = (
        EncoderPass(tensors, ids, mask)
        for group in groups
        for _, ids, mask in bucket_by_length(group)
    )
    assert batched.logits == pytest.approx(
        np.concatenate([output.logits for output in unbatched]), abs=1e-10
    )
    grad_logits = rng.normal(size=batched.logits.shape)
    batch_grads = batched.gradients(grad_logits)
    sequence_grads = [
        output.gradients(grad[None]) for output, grad in zip(unbatched, grad_logits)
    ]
    for name in tensors:
        np.testing.assert_allclose(
            batch_grads[name], sum(grads[name] for grads in sequence_grads), atol=1e-10
        )


def test_texts_are_read_once_across_epochs(spark, champion):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def read_text(key):
        read_count.add(1)
        return f"so good a day {key}"

    examples = spark.range(12).withColumns(
        {"text": read_text("id"), "true_class": lit(1)}
    )
    epochs = list(
        transformer.fine_tune(
            examples, "id", champion, volume=DataVolume(examples=12, text_bytes=182)
        )
    )
    assert (len(epochs), read_count.value) == (3, 12)


def test_weight_decay_applies_with_zero_gradient():
    optimiser = AdamW(
        {"w": np.ones(2)},
        {"w": np.zeros(2)},
        {"w": np.zeros(2)},
        steps=0,
        weight_decay=0.01,
    )
    optimiser.step({"w": np.array([0.0, 3.0])}, rate=0.5)
    assert optimiser.tensors["w"] == pytest.approx([0.995, 0.495])


def test_shards_with_identical_examples_match_single_optimiser(
    spark, champion, tokenizer, monkeypatch
):
    monkeypatch.setattr(transformer, "FAN_IN", 2)
    monkeypatch.setattr(transformer, "BLOCK_WEIGHTS", 10_000)
    settings = replace(transformer.FINE_TUNING, shards=3, learning_rate=1e-4)
    text = "so good a day"
    examples = make_dataframe(
        spark, "id int, text string, true_class int", [(n, text, 1) for n in range(12)]
    )
    *_, (model, loss) = transformer.fine_tune(examples, "id", champion, settings)

    tensors = collect_tensors(champion)
    optimiser = AdamW(
        tensors,
        dict.fromkeys(tensors, 0.0),
        dict.fromkeys(tensors, 0.0),
        0,
        settings.weight_decay,
    )
    for rate in (3, 2, 1):
        expected = train_epoch(
            optimiser,
            [tokenizer.encode(text).ids],
            np.array([1]),
            np.full(2, 1e-4 * rate / 3),
            1,
        )
    assert loss == pytest.approx(expected, rel=1e-3)
    for column, state in (("weights", optimiser.tensors), ("means", optimiser.means)):
        assert collect_tensors(model, column)["pieces"] == pytest.approx(
            state["pieces"], rel=1e-3, abs=1e-5
        )


def test_sharded_fine_tuning_evaluates_after_each_epoch(spark, data_dir, registry):
    settings = replace(transformer.FINE_TUNING, shards=2)
    record = train_transformer(
        registry,
        Export(spark, data_dir).labeled(),
        queries.TRANSFORMER,
        NOW,
        "1",
        settings,
    )
    first, second, third = record.metrics["epoch_losses"]
    assert first > second > third and len(record.metrics["curve"]) == 3
    assert record.metrics["accuracy"] >= 0.8


def test_fine_tuned_version_reloads_and_meets_accuracy_threshold(spark, data_dir):
    result = queries.transformer_finetune(spark, data_dir)
    expected = f"SELECT example_id, true_class, '4' AS model_version FROM {sql.examples('test')}"
    assert_matches_sql(
        result.select("example_id", "true_class", "model_version"), data_dir, expected
    )
    assert accuracy(rows(result, "true_class", "predicted_class")) >= 0.8


def test_batch_scoring_upserts_all_staging_posts_into_product(
    spark, data_dir, assert_plain_classes
):
    product = queries.transformer_batch_scoring(spark, data_dir)
    expected = f"""
        SELECT coalesce(staging_tweet_id, tweet_id) AS staging_tweet_id, coalesce(p.topic, s.topic) AS topic,
               if(tweet_id IS NULL, p.updated_at, {sql.NOW}) AS updated_at,
               coalesce(p.created_at, s.created_at) AS created_at,
               if(tweet_id IS NULL, p.processed_at, {sql.NOW}) AS processed_at
        FROM product_posts p FULL JOIN staging_posts s ON staging_tweet_id = tweet_id"""
    assert_matches_sql(product.drop("predicted_sentiment"), data_dir, expected)
    assert_plain_classes(dict(rows(product, "staging_tweet_id", "predicted_sentiment")))


def test_teacher_labels_all_posts_and_rerun_reuses_stored_labels(
    spark, data_dir, folder, assert_plain_classes
):
    labeled = rows(queries.teacher_labels(spark, data_dir, folder))
    assert_plain_classes(
        {key: CLASS_NAMES.index(sentiment) for key, sentiment, _ in labeled}
    )
    parquet_files = sorted(Path(folder).rglob("*.parquet"))
    assert rows(queries.teacher_labels(spark, data_dir, folder)) == labeled
    assert sorted(Path(folder).rglob("*.parquet")) == parquet_files
