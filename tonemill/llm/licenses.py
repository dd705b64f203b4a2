"""Detect licenses and usage restrictions in text and report their word offsets.

Each text is normalized and split into words. A single intersection with the full keyword set prefilters the signatures,
so only the candidates' regular expressions run. Overlapping detections are resolved within each row, without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from tonemill.llm.columns import (
    ascii_lower,
    wrap_input_row,
    let,
    unwrap_input_row,
    sanitize_text,
)
from tonemill.llm.license_signatures import SIGNATURES, Signature

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "rule int, label string, family string, confidence double, keywords array<string>, pattern string"


def _normalize_text(text: Column) -> Column:
    """Lowercase ASCII letters, replace each run of non-alphanumeric ASCII characters with a space, and trim."""
    return trim(regexp_replace(ascii_lower(text), _SEPARATORS, " "))


def _rules_literal(signatures: Sequence[Signature]) -> Column:
    rows = [
        {
            **sig._asdict(),
            "rule": rule_id,
            "family": sig.label.split("-")[0],
            "pattern": sig.whole_words(),
        }
        for rule_id, sig in enumerate(signatures)
    ]
    return from_json(lit(json.dumps(rows)), f"array<struct<{_RULE_SCHEMA}>>")


def _places(normalized: Column, rule: Column) -> Column:
    """Return a rule's matches with their first and last word offsets.

    Matches are delimited with `<` and `>`, which cannot occur in normalized text.
    """

    def extract_matches(words: Column) -> Column:
        def find_offsets(predicate: Callable[[Column], Column]) -> Column:
            return array_compact(
                transform(words, lambda word, offset: when(predicate(word), offset))
            )

        rule_fields = [
            rule[name].alias(name) for name in ("rule", "label", "family", "confidence")
        ]
        return zip_with(
            find_offsets(lambda word: word.startswith("<")),
            find_offsets(lambda word: word.endswith(">")),
            lambda first, last: struct(
                first.alias("first_word"), last.alias("last_word"), *rule_fields
            ),
        )

    return let(
        split(regexp_replace(normalized, rule["pattern"], lit("<$0>")), " "),
        extract_matches,
    )


def _suppress_overlaps(
    detections: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop detections that are suppressed by an overlapping one. The input must be sorted by `first_word`.

    Each detection is compared only within a window wide enough to cover every overlap. This avoids quadratic cost on
    texts with many detections.
    """

    def drop_suppressed(spans: Column) -> Column:
        def has_no_overlap_at(gap: Column) -> Column:
            overlapping = F.filter(
                spans,
                lambda span, i: get(spans, i + gap)["first_word"] <= span["last_word"],
            )
            return size(overlapping) == 0

        def should_keep(span: Column, i: Column, radius: Column) -> Column:
            window = F.slice(spans, greatest(i - radius, lit(0)) + 1, 2 * radius + 1)
            return ~exists(window, lambda other: suppresses(other, span))

        safe_radii = F.filter(lit([4**power for power in range(15)]), has_no_overlap_at)
        return let(
            safe_radii[0],
            lambda radius: F.filter(
                spans, lambda span, i: should_keep(span, i, radius)
            ),
        )

    return let(
        detections,
        lambda spans: when(size(spans) > 1, drop_suppressed(spans)).otherwise(spans),
    )


def _contains(outer: Column, inner: Column) -> Column:
    n_before = inner["first_word"] - outer["first_word"]
    n_after = outer["last_word"] - inner["last_word"]
    return (
        (n_before >= 0)
        & (n_after >= 0)
        & ((n_before + n_after > 0) | (outer["rule"] < inner["rule"]))
    )


def _outranks(strong: Column, weak: Column) -> Column:
    overlaps = (strong["first_word"] <= weak["last_word"]) & (
        weak["first_word"] <= strong["last_word"]
    )
    return (
        overlaps
        & (strong["family"] == weak["family"])
        & (strong["rule"] < weak["rule"])
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan documents for licenses, adding `n_words`, `matches`, `detections`, `licenses` and `license_score`.

    Each match has zero-based `first_word` and `last_word` offsets, a `rule` (its index in `signatures`), and the
    signature's `label`, `family` and `confidence`. `detections` holds the matches left after overlap resolution: a
    match inside a longer one is suppressed, and the earlier rule takes priority when two matches have the same span
    or overlap within a family. `licenses` holds the sorted, distinct labels and `license_score` the highest
    confidence. Texts without matches, including null and empty ones, get empty arrays and a score of 0.
    """
    normalized, words, keyword_hits, detections = (
        col(name) for name in ("normal", "words", "present", "detections")
    )
    keywords = split(
        lit(" ".join(sorted({word for sig in signatures for word in sig.keywords}))),
        " ",
    )
    candidate_rules = F.filter(
        _rules_literal(signatures),
        lambda rule: arrays_overlap(rule["keywords"], keyword_hits),
    )
    matching_rules = F.filter(
        candidate_rules, lambda rule: regexp_like(normalized, rule["pattern"])
    )
    matches = sort_array(
        flatten(transform(matching_rules, lambda rule: _places(normalized, rule)))
    )
    n_words = when(normalized != "", size(words)).otherwise(0).cast("bigint")
    scanned = (
        wrap_input_row(docs, normal=_normalize_text(sanitize_text()))
        .withColumn("words", split(normalized, " "))
        .select(
            "row",
            normalized,
            n_words.alias("n_words"),
            array_intersect(words, keywords).alias("present"),
        )
        .withColumn("matches", when(size(keyword_hits) > 0, matches).otherwise(array()))
        .withColumn(
            "detections",
            _suppress_overlaps(
                _suppress_overlaps(col("matches"), _contains), _outranks
            ),
        )
        .withColumn("licenses", sort_array(array_distinct(detections["label"])))
        .withColumn(
            "license_score", coalesce(array_max(detections["confidence"]), lit(0.0))
        )
    )
    return unwrap_input_row(
        scanned, "n_words", "matches", "detections", "licenses", "license_score"
    )
