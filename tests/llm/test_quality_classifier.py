import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import accuracy, make_dataframe, physical_plan, rows
from tonemill.llm import queries
from tonemill.llm.byte_network import ByteNetwork, NetworkShape
from tonemill.llm.quality_classifier import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)
from tonemill.llm.sampling import SampleBounds

LABELS_SCHEMA = "doc_id bigint, quality int"
TINY_SHAPE = NetworkShape(
    chunk_bytes=8, overlap_bytes=2, embedding=2, filter_width=3, filters=4, hidden=3
)


def junk(seed: int, length: int = 60) -> str:
    """Generate low-quality text by inserting symbols into prose."""
    return prose(seed, length).replace(" ", "$$$ ")


def test_overlapping_chunks_cover_the_whole_text():
    symbols, bounds = ByteNetwork(TINY_SHAPE, np.random.default_rng(0)).chunks(
        pa.array(["", "ab", "abcdefghijklmnop"])
    )
    decoded = [
        bytes(np.where(chunk == 256, ord("_"), chunk).tolist()).decode()
        for chunk in symbols
    ]
    assert (decoded, bounds.tolist()) == (
        ["________", "ab______", "abcdefgh", "ghijklmn", "ijklmnop"],
        [0, 1, 2, 5],
    )


def test_batched_logits_match_reference_implementation():
    rng = np.random.default_rng(2)
    network = ByteNetwork(TINY_SHAPE, rng)
    texts = ["", "é", "12345678", "123456789", prose(1, 30)]
    weights = network.weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in network.weights.items()
    }

    def compute_logit(text: str) -> float:
        symbols = [*text.encode(), *[256] * (8 - len(text.encode()))]
        hidden = []
        for start in sorted({*range(0, len(symbols) - 8, 6), len(symbols) - 8}):
            windows = [
                weights["embedding"][symbols[i : i + 3]].ravel()
                for i in range(start, start + 6)
            ]
            pooled = (
                np.max([window @ weights["filters"] for window in windows], axis=0)
                + weights["filter_bias"]
            )
            hidden.append(
                np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
            )
        return (
            np.r_[np.mean(hidden, axis=0), np.max(hidden, axis=0)] @ weights["output"]
            + weights["output_bias"][0]
        )

    assert network.logits(pa.array(texts)) == pytest.approx(
        [compute_logit(text) for text in texts], abs=1e-5
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(TINY_SHAPE, rng)
    texts = pa.array(["", "short é", prose(1, 9)])
    labels = np.array([1, 0, 1])
    network.weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in network.weights.items()
    }

    def compute_perturbed_loss(name: str, delta: np.ndarray) -> float:
        network.weights[name] += delta
        logits = network.logits(texts)
        network.weights[name] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(texts, labels).items():
        delta = 1e-4 * rng.normal(size=gradient.shape)
        finite_difference = (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2
        assert gradient.any() and finite_difference == pytest.approx(
            (gradient * delta).sum(), rel=0.02, abs=1e-7
        )


def test_fitted_classifier_scores_full_texts_and_edge_cases(spark):
    train_df = documents(
        spark, [(junk if n % 4 == 0 else prose)(n, 60) for n in range(120)] + [None]
    )
    labels = [(n, int(n % 4 > 0)) for n in range(121)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
        (999, 0),
    ]
    network = fit_quality_classifier(
        with_conflicting_columns(train_df, ["label"]),
        make_dataframe(spark, LABELS_SCHEMA, labels),
        TrainingConfig(steps=80),
    )
    texts = [
        prose(500),
        junk(501),
        prose(502, 300) + junk(503, 5_000),
        *EDGE_CASE_TEXTS,
        prose(500),
    ]
    test_df = with_conflicting_columns(documents(spark, texts), ["quality_score"])
    scores = [
        score
        for _, score in rows(score_quality(test_df, network), "doc_id", "quality_score")
    ]
    assert (
        scores[0] > 0.9
        and max(scores[1:3]) < 0.1
        and all(0 <= score <= 1 for score in scores)
    )
    assert scores[3] == pytest.approx(scores[4]) and scores[-1] == pytest.approx(
        scores[0]
    )
    filtered_df = drop_low_quality(test_df, network)
    assert "Exchange" not in physical_plan(filtered_df)
    assert rows(filtered_df, "doc_id") == [
        (n,) for n, score in enumerate(scores) if score >= 0.5
    ]
    assert_columns_preserved(filtered_df, ["quality_score"])
    assert score_quality(documents(spark, []), network).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, ["a", None])
    scored_df = score_quality(
        docs_df,
        fit_quality_classifier(docs_df, make_dataframe(spark, LABELS_SCHEMA, labels)),
    )
    assert rows(scored_df, "quality_score") == [(pytest.approx(score),)] * 2


def test_unsampled_class_contributes_to_prior_and_is_logged(spark, caplog):
    docs_df = documents(spark, ["a", "b", junk(0), junk(1)])
    labels_df = make_dataframe(spark, LABELS_SCHEMA, [(0, 1), (1, 1), (2, 0), (3, 0)])
    network = fit_quality_classifier(
        docs_df, labels_df, TrainingConfig(bounds=SampleBounds(bytes_per_label=100))
    )
    assert (
        rows(score_quality(docs_df, network), "quality_score") == [(0.5,)] * 4
        and "labels [0]" in caplog.text
    )


def test_held_out_accuracy_on_exported_documents(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    pairs = rows(
        scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert (
        accuracy(pairs) >= 0.96
        and accuracy([pair for pair in pairs if pair[0] == 0]) >= 0.8
    )
