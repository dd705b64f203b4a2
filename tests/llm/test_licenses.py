import random
import re

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    assert_native_plan,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows
from tonemill.llm import queries
from tonemill.llm.license_signatures import SIGNATURES, parse_signatures
from tonemill.llm.licenses import scan_licenses

# Synthetic notices mapped to their expected license labels.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Photo: CC-BY. Text: all\nrights   RESERVED!": ["cc-by", "reserved"],
    "See https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, "
    "or (at your option) any later version.": ["gpl-3.0-or-later"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
    "GPLv2, or the 3-clause BSD licence": ["bsd-3-clause", "gpl-2.0"],
    "Mozilla Public License, v. 2.0": ["mpl-2.0"],
    "Tous droits réservés. Alle Rechte vorbehalten.": ["reserved"],
    "No part of this book may be reproduced.": ["no-copying"],
    "Er kam mit dem Apache. A public license in general; acc by, cc byé, cc by, all rights reserved2": [],
}


def test_has_at_least_200_signatures_with_unique_patterns():
    assert (
        len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) >= 200
    )


def test_keyword_prefilter_has_no_false_negatives():
    for signature in SIGNATURES:

        @settings(
            max_examples=12,
            deadline=None,
            database=None,
            phases=[Phase.generate],
            derandomize=True,
        )
        @given(
            st.from_regex(re.sub(r"\(\?=", "(?:", signature.pattern), fullmatch=True)
        )
        def assert_contains_keyword(keywords, text):
            assert set(text.split(" ")) & set(keywords)

        assert_contains_keyword(signature.keywords)


def test_assigns_most_specific_license_labels(spark):
    result_df = scan_licenses(documents(spark, NOTICES))
    assert_native_plan(result_df)
    assert "Exchange" not in physical_plan(result_df)
    assert [labels for _, labels in rows(result_df, "doc_id", "licenses")] == list(
        NOTICES.values()
    )


def test_containment_and_priority_resolve_overlaps(spark):
    signature_table = """
    x-short  b  b
    x-first  a  a b c
    x-same   a  a b c
    x-later  d  c d
    y-other  e  c d e
    x-tail   f  c f
    """
    result_df = scan_licenses(
        documents(spark, ["a b c", "b, a b c d e", "a b c f c f"]),
        parse_signatures(signature_table, 0.5),
    )
    spans = [
        [(d.label, d.first_word, d.last_word) for d in detections]
        for _, detections in rows(result_df, "doc_id", "detections")
    ]
    assert spans == [
        [("x-first", 0, 2)],
        [("x-short", 0, 0), ("x-first", 1, 3), ("y-other", 3, 5)],
        [("x-first", 0, 2), ("x-tail", 4, 5)],
    ]


def test_handles_edge_case_texts_and_large_match_counts(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " CC BY-SA" * 10_000]
    conflicting_columns = ["normal", "words", "present"]
    result_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, texts), [*conflicting_columns, "licenses"]
        )
    )
    actual = rows(
        result_df.selectExpr(
            "doc_id", "n_words", "size(matches)", "size(detections)", "license_score"
        )
    )
    word_counts = [
        len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")) for text in texts
    ]
    assert [row[1] for row in actual] == word_counts
    assert [row[2:] for row in actual] == [(0, 0, 0.0)] * len(EDGE_CASE_TEXTS) + [
        (20_000, 10_000, pytest.approx(0.95))
    ]
    assert_columns_preserved(result_df, conflicting_columns)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_report_on_exported_documents(spark, data_dir):
    report_df = queries.license_report(spark, data_dir)
    assert_columns_match_sql(report_df, data_dir, queries.LICENSE_PHRASES_SQL)
    actual = set(rows(report_df, "base_labels", "labels"))
    assert {
        ("", ""),
        ("", "mit"),
        ("", "apache-2.0"),
        ("cc-by", "cc-by,cc-by-nc"),
        ("gpl", "gpl,gpl-3.0"),
    } <= actual


def reference_detections(text: str) -> list[tuple[int, int, int]]:
    """Match every signature against the full text without the keyword prefilter, then resolve overlaps pairwise."""
    normalized = " ".join(re.findall("[a-z0-9]+", text.lower()))
    spans = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_id,
            signature.label.split("-")[0],
        )
        for rule_id, signature in enumerate(SIGNATURES)
        for match in re.finditer(signature.whole_words(), normalized)
    )

    def contains(outer: tuple, inner: tuple) -> bool:
        return (
            outer[0] <= inner[0]
            and inner[1] <= outer[1]
            and (outer[:2] != inner[:2] or outer[2] < inner[2])
        )

    def outranks(span: tuple, other: tuple) -> bool:
        return (
            span[0] <= other[1]
            and other[0] <= span[1]
            and span[3] == other[3]
            and span[2] < other[2]
        )

    for suppresses in (contains, outranks):
        spans = [
            span
            for span in spans
            if not any(suppresses(other, span) for other in spans)
        ]
    return [span[:3] for span in spans]


def test_detections_in_mixed_notices_match_brute_force_scan(spark):
    rng = random.Random(4)
    notices = [notice.split() for notice in dict(NOTICES) if notice.isascii()]
    mixes = [
        [notice[rng.randint(0, 2) :] for notice in rng.choices(notices, k=6)]
        for _ in range(60)
    ]
    texts = [" ".join(word for notice in mix for word in notice) for mix in mixes] * 2
    actual = rows(scan_licenses(documents(spark, texts)), "doc_id", "detections")
    assert [[d[:3] for d in detections] for _, detections in actual] == [
        reference_detections(text) for text in texts
    ]
