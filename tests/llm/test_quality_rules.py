from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import accuracy, make_dataframe, rows
from tonemill.llm import queries
from tonemill.llm.isolation_forest import IsolationForest
from tonemill.llm.quality_rules import (
    calibrate_thresholds,
    drop_rejected,
    fit_quality_rules,
    apply_quality_rules,
    measure,
)
from tonemill.llm.text_statistics import text_statistics
from tonemill.runtime import materialize

LABELS_SCHEMA = "doc_id bigint, quality int"


def counted(text: str) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_top_word": max(Counter(tokens).values(), default=0),
    }


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab   \n\n\r#é ", max_size=40), min_size=1, max_size=6))
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_text_statistics_match_reference_implementation(texts):
    actual = text_statistics(pa.array(["cut off", *texts])[1:])
    for i, text in enumerate(texts):
        expected = counted(text)
        assert {name: actual[name][i] for name in expected} == expected


def test_isolation_forest_scores_outliers_high_and_constant_data_neutral():
    points = np.random.default_rng(0).normal(size=(500, 3))
    centre_score, edge_score, outlier_score = IsolationForest(
        points, 100, 64, 1
    ).scores(np.array([[0, 0, 0], [2, 0, 0], [6, -6, 6]]))
    assert (
        centre_score < 0.45
        and centre_score < edge_score < outlier_score
        and outlier_score > 0.65
    )
    assert IsolationForest(np.ones((100, 3)), 5, 64, 1).scores(
        points[:2]
    ) == pytest.approx([0.5, 0.5])


def test_thresholds_separate_classes_and_limit_false_rejections():
    bins = np.array([[40, 40], [50, 90], [70, 60]])
    good_counts = np.array([990, 10, 0])
    bad_counts = np.array([0, 0, 50])
    assert calibrate_thresholds(bins, good_counts, bad_counts, 0.01).tolist() == [
        60,
        100,
    ]
    assert calibrate_thresholds(
        bins[:, 1:], good_counts, bad_counts, 0.01
    ).tolist() == [50]
    assert calibrate_thresholds(
        bins[:, 1:], good_counts, bad_counts, 0.005
    ).tolist() == [100]
    assert calibrate_thresholds(bins, 0 * good_counts, bad_counts, 0.01).tolist() == [
        100,
        100,
    ]


def test_calibrated_rules_reject_corrupted_text_and_keep_prose(spark):
    # Low-quality texts are deliberately corrupted prose.
    texts = [
        prose(n).replace(" ", "### ") if n % 12 == 0 else prose(n) for n in range(360)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(1, 49), prose(1, 50)]
    docs_df = with_conflicting_columns(
        documents(spark, texts), ["kept", "n_words", "good"]
    )
    stats_df = materialize(measure(docs_df), "statistics")
    labels = [(n, int(n % 12 > 0)) for n in range(240)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (999, 0),
    ]
    rules = fit_quality_rules(stats_df, make_dataframe(spark, LABELS_SCHEMA, labels))
    results = rows(
        apply_quality_rules(stats_df, rules), "doc_id", "base_failed", "kept"
    )
    assert [is_kept for _, _, is_kept in results[:360]] == [
        n % 12 > 0 for n in range(360)
    ]
    assert [base_failed for _, base_failed, _ in results[360:]] == [True] * 11 + [
        False,
        True,
        False,
    ]
    assert not any(base_failed and is_kept for _, base_failed, is_kept in results)
    filtered_df = drop_rejected(docs_df, rules)
    assert rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, is_kept in results if is_kept
    ]
    assert_columns_preserved(filtered_df, ["kept", "n_words", "good"])
    uncalibrated_rules = fit_quality_rules(
        stats_df, make_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert set(
        rows(apply_quality_rules(stats_df, uncalibrated_rules), "base_failed", "kept")
    ) == {(True, False), (False, True)}


def test_anomaly_scores_match_recursive_reference_implementation():
    sample = np.random.default_rng(0).integers(0, 6, (50, 3)) / 2
    rng = np.random.default_rng(7)

    def average_path_length(count: int) -> float:
        return (
            2 * (np.log(count - 1) + np.euler_gamma - (count - 1) / count)
            if count > 2
            else count - 1
        )

    def build_tree(points: np.ndarray, depth: int):
        varying_columns = [
            column for column in range(3) if len(set(points[:, column])) > 1
        ]
        if depth == 4 or not varying_columns:
            return lambda row: depth + average_path_length(len(points))
        column = varying_columns[rng.integers(len(varying_columns))]
        threshold = rng.uniform(points[:, column].min(), points[:, column].max())
        right, left = (
            build_tree(points[(points[:, column] > threshold) == side], depth + 1)
            for side in (True, False)
        )
        return lambda row: (right if row[column] > threshold else left)(row)

    trees = [
        build_tree(sample[rng.choice(50, 16, replace=False)], 0) for _ in range(20)
    ]
    test_points = np.vstack([sample, [[9, 9, 9], [-1, 1, 1]]])
    expected = [
        2 ** (-np.mean([tree(row) for tree in trees]) / average_path_length(16))
        for row in test_points
    ]
    assert IsolationForest(sample, 20, 16, seed=7).scores(test_points) == pytest.approx(
        expected
    )


def test_rules_fitted_on_empty_corpus_apply_only_fixed_thresholds(spark):
    empty_df = documents(spark, [])
    rules = fit_quality_rules(
        measure(empty_df), make_dataframe(spark, LABELS_SCHEMA, [(1, 0)])
    )
    assert drop_rejected(empty_df, rules).collect() == []
    assert rows(
        drop_rejected(documents(spark, ["short", prose(1)]), rules), "doc_id"
    ) == [(1,)]


def test_rule_verdicts_on_exported_documents(spark, data_dir):
    verdicts_df = queries.rule_verdicts(spark, data_dir)
    assert_columns_match_sql(verdicts_df, data_dir, queries.RULE_STATISTICS_SQL)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert accuracy(rows(labelled_df, "quality", "kept")) >= 0.99


def test_thresholds_generalize_to_held_out_labels(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    stats_df = materialize(
        measure(queries.read_table(spark, data_dir, "documents")), "statistics"
    )
    verdicts_df = apply_quality_rules(
        stats_df, fit_quality_rules(stats_df, labels_df.filter(~queries.held_out(3)))
    ).filter("NOT base_failed")
    assert (
        accuracy(
            rows(
                verdicts_df.join(labels_df.filter(queries.held_out(3)), "doc_id"),
                "quality",
                "kept",
            )
        )
        >= 0.97
    )
