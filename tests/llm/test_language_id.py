import math
import sys
from collections import Counter
from dataclasses import replace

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
from tests.support import accuracy, make_dataframe, rows
from tonemill.llm import queries
from tonemill.llm.kneser_ney import CharacterModel, extract_ngrams
from tonemill.llm.language_id import fit_language_identifier, identify_languages
from tonemill.llm.sampling import SampleBounds, sample_by_label

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def trigrams(text: str) -> list[str]:
    padded = "  " + "".join(
        word + " "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_hashed_model_matches_interpolated_kneser_ney():
    train_texts = [prose(1, 60), "A", "", prose(2, 60)]
    test_texts = ["", prose(3, 8), "Zoë 12 th", "!"]
    ngrams = extract_ngrams(pa.array(train_texts), 3)
    model = CharacterModel.fit(ngrams.distinct, np.bincount(ngrams.slots))
    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    bits = [
        [-math.log2(reference_probability(ngram, counts)) for ngram in trigrams(text)]
        or [0]
        for text in test_texts
    ]
    assert model.cross_entropies(
        extract_ngrams(pa.array(test_texts), 3)
    ) == pytest.approx([np.mean(text_bits) for text_bits in bits])
    th_trigrams = np.array(
        np.broadcast_arrays(np.arange(sys.maxunicode + 1), ord("h"), ord("t")),
        np.uint32,
    )
    assert model.probabilities(th_trigrams).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def identifier(spark):
    examples = [
        (n, prose(n, 10 + n % 90, lang), lang)
        for n, lang in enumerate(["north", "south"] * 400)
    ]
    edge_cases = [
        (900, None, "north"),
        (901, prose(1, 99, "east"), None),
        (None, "th", "north"),
        (902, "123", "digits"),
    ]
    return fit_language_identifier(
        make_dataframe(spark, LABELLED_SCHEMA, [*examples, *edge_cases, examples[0]])
    )


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    languages = ["north", "south", "east"] * 50
    texts = [prose(5_000 + n, 40, language) for n, language in enumerate(languages)]
    predicted = [
        name
        for _, name in rows(
            identify_languages(documents(spark, texts), identifier),
            "doc_id",
            "language",
        )
    ]
    assert identifier.models.languages == ["north", "south"]
    assert set(predicted[2::3]) == {"und"}
    assert (
        accuracy([pair for pair in zip(languages, predicted) if pair[0] != "east"])
        >= 0.95
    )


def test_predictions_and_rejections_match_reference_models(spark):
    train_texts = {
        "east": prose(1, 40, "east"),
        "north": prose(2, 40),
        "south": prose(3, 40, "south"),
    }
    fitted = fit_language_identifier(
        make_dataframe(
            spark, LABELLED_SCHEMA, zip(range(3), train_texts.values(), train_texts)
        ),
        order=3,
    )
    texts = [prose(n, 6, language) for n, language in enumerate(train_texts)] * 2 + [
        "ξένη γλώσσα"
    ]
    strict_identifier = replace(fitted, usual=np.full(3, 3.0), max_excess=20)
    result = identify_languages(documents(spark, texts), strict_identifier)
    for text, (_, *row) in zip(
        texts, rows(result, "doc_id", "nearest_language", "cross_entropy", "rejected")
    ):
        counts = {
            language: Counter(trigrams(train_text))
            for language, train_text in train_texts.items()
        }
        cross_entropies = {
            n: np.mean(
                [-math.log2(reference_probability(g, c)) for g in trigrams(text)]
            )
            for n, c in counts.items()
        }
        nearest = min(cross_entropies, key=cross_entropies.get)
        rejected = (cross_entropies[nearest] - 3) / math.sqrt(
            1 / len(trigrams(text)) + 1 / 256
        ) > 20
        assert row == [
            nearest,
            pytest.approx(cross_entropies[nearest]),
            rejected,
        ] and rejected == (text == texts[-1])


def test_large_alphabet_models_are_not_all_held_in_memory(spark):
    def generate_text(language: int, seed: int, length: int) -> str:
        code_points = (
            0x4E00
            + 500 * language
            + np.random.default_rng([language, seed]).integers(0, 3_000, length)
        )
        return code_points.astype("<u4").tobytes().decode("utf-32-le")

    examples = [
        (2 * n + seed, generate_text(n, seed, 140_000), f"l{n}")
        for n in range(20)
        for seed in range(2)
    ]
    fitted = fit_language_identifier(make_dataframe(spark, LABELLED_SCHEMA, examples))
    result = identify_languages(
        documents(spark, [generate_text(n, 9, 200) for n in range(20)]), fitted
    )
    assert rows(result, "doc_id", "language") == [(n, f"l{n}") for n in range(20)]
    sizes = [
        [len(model.levels[-1].grams) for _, model in fitted.models] for _ in range(2)
    ]
    assert (
        sorted(sizes[0]) == sorted(sizes[1])
        and sum(sizes[0]) > 5_000_000
        and len(fitted.models._resident) < 10
    )


def test_handles_edge_case_texts_and_does_not_truncate_long_text(spark, identifier):
    texts = [
        *EDGE_CASE_TEXTS,
        "123 !? ́",
        prose(1, 500) + " " + prose(2, 5_000, "south"),
    ]
    result = identify_languages(
        with_conflicting_columns(documents(spark, texts), ["language", "confidence"]),
        identifier,
    )
    actual = rows(result, "doc_id", "nearest_language", "confidence")
    for text, (_, language, confidence) in zip(texts, actual):
        assert (
            (language == "und")
            == (confidence == 0)
            == (not any(map(str.isalpha, text or "")))
        )
        assert 0 <= confidence <= 1
    assert actual[-1][1] == "south"
    assert_columns_preserved(result, [])
    assert identify_languages(documents(spark, []), identifier).collect() == []


@pytest.mark.parametrize(
    "examples, named", [([], "und"), ([(0, "tie", "b"), (1, "tie", "a")], "a")]
)
def test_handles_empty_training_set_and_tied_languages(spark, examples, named):
    fitted = fit_language_identifier(make_dataframe(spark, LABELLED_SCHEMA, examples))
    assert rows(identify_languages(documents(spark, ["tie"]), fitted), "language") == [
        (named,)
    ]


def test_sample_respects_bounds_and_is_independent_of_partitioning(spark):
    records = [(n, "x" * 10, "common") for n in range(500)] + [
        (n, "y" * 100, "long") for n in range(500, 520)
    ]
    docs = make_dataframe(
        spark,
        "doc_id bigint, text string, label string",
        [*records, *[(600, "z", "rare")] * 3],
    )
    samples = [
        rows(sample_by_label(df, df, SampleBounds(8, 350), 1))
        for df in (docs, docs.repartition(3))
    ]
    assert samples[0] == samples[1]
    assert Counter(row[:2] for row in samples[0]) == {
        ("common", 500): 8,
        ("long", 20): 3,
        ("rare", 3): 1,
    }


def test_held_out_accuracy_on_exported_documents(spark, data_dir):
    predicted = queries.predicted_languages(spark, data_dir).filter("held_out")
    labelled = predicted.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert accuracy(rows(labelled, "lang", "lang_pred")) >= 0.98
