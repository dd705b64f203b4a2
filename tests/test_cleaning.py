"""Test text cleaning against examples and character-level reference implementations. All texts are synthetic."""

import string
import unicodedata
from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from tests.odd_tables import SEPARATORS, TEXT_FRAGMENTS
from tests.support import evaluate_column_function, physical_plan
from tonemill.functions.cleaning import clean_light, clean_standard, clean_strict
from tonemill.functions.text import strip, tokens
from tonemill.operators.cleaning import with_content
from tonemill.queries.inputs import Export

LITERALS = ["xy", "Zorvane Derby", "ab", "Fête (β)+", "", "Zorvane Derby Final"]

_KNOWN_CHARACTERS = st.characters(codec="utf-8").filter(
    lambda c: unicodedata.ucd_3_2_0.category(c) == unicodedata.category(c) != "Cn"
)
TEXTS = st.lists(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, *SEPARATORS, "İ", "ΟΔΟΣ", "\x00"])
        | _KNOWN_CHARACTERS,
        max_size=12,
    ).map("".join),
    min_size=30,
    max_size=30,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def is_word(character):
    return character == "_" or unicodedata.category(character)[0] in "LN"


def drop(text, predicate):
    return "".join(character for character in text if not predicate(character))


def drop_ranges(text, *ranges):
    return drop(
        text,
        lambda character: any(low <= ord(character) <= high for low, high in ranges),
    )


def drop_prefixed_runs(text, prefixes, predicate):
    """Remove each prefix and the following run of characters matching `predicate`, unless the run is empty."""
    output_chars, pos = [], 0
    while pos < len(text):
        start = end = next(
            (pos + len(prefix) for prefix in prefixes if text.startswith(prefix, pos)),
            len(text),
        )
        while end < len(text) and predicate(text[end]):
            end += 1
        if end == start:
            output_chars.append(text[pos])
        pos = end if end > start else pos + 1
    return "".join(output_chars)


def collapse_spaces_and_remove_punctuation(text):
    collapsed = "".join(
        " " if is_space else "".join(run)
        for is_space, run in groupby(text, str.isspace)
    )
    return drop(collapsed, lambda character: character in string.punctuation)


def reference_clean_standard(text):
    emoji_ranges = (
        (0x25A0, 0x27BF),
        (0x1F1E0, 0x1F1FF),
        (0x1F300, 0x1F64F),
        (0x1F680, 0x1F6FF),
        (0x1F900, 0x1F9FF),
    )
    text = drop_ranges(text.lower(), *emoji_ranges)
    for literal in filter(None, LITERALS):
        text = "".join(text.split(literal.lower()))
    return collapse_spaces_and_remove_punctuation(
        drop_prefixed_runs(text, ["http://", "https://"], lambda c: not c.isspace())
    ).strip(" ")


def reference_clean_strict(text):
    text = drop_ranges(
        text.lower(),
        (0x2600, 0x27BF),
        (0x1F1E6, 0x1F1FF),
        (0x1F300, 0x1F64F),
        (0x1F680, 0x1FAFF),
    )
    text = drop_prefixed_runs(
        text, ["http://", "https://", "www."], lambda c: not c.isspace()
    )
    text = drop_prefixed_runs(
        drop_prefixed_runs(
            drop(text, lambda c: c in "\ufe0e\ufe0f\u200d"), "#", is_word
        ),
        "@",
        is_word,
    )
    runs = ("".join(run) for _, run in groupby(text, is_word))
    words = collapse_spaces_and_remove_punctuation(
        "".join(run for run in runs if not run.isdecimal())
    ).split(" ")
    text = " ".join(word for word in words if word not in ("", "the", "a"))
    return drop(text, lambda c: unicodedata.category(c)[0] in "CPS").strip(" ")


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_cleaning_matches_reference_implementations(spark, texts):
    def apply_text_functions(text):
        return struct(
            clean_standard(text, LITERALS),
            clean_strict(text, ["THE", "a"]),
            strip(text),
            tokens(text),
        )

    for text, (standard, strict, stripped, tokenized) in zip(
        texts, evaluate_column_function(spark, "string", texts, apply_text_functions)
    ):
        assert standard == reference_clean_standard(text)
        assert strict == reference_clean_strict(text)
        assert stripped == text.strip()
        assert tokenized == [
            "".join(run)
            for is_token, run in groupby(
                text.lower(), lambda c: is_word(c) and c != "_"
            )
            if is_token
        ]


@pytest.mark.parametrize(
    ("recipe", "examples"),
    [
        (
            lambda text: clean_standard(text, LITERALS),
            {
                "Hi 😀 World! https://t.co/a1 #Tag": "hi world tag",
                "a - b": "a  b",
                "go ZORVANE DERBY Final ❤\ufe0f": "go final \ufe0f",
                "axyb and aabb": "and ab",
                "http:// x": "http x",
                "ΟΔΟΣ": "οδος",
                "  !!! ": "",
                None: None,
            },
        ),
        (
            lambda text: clean_light(text, LITERALS),
            {
                " Hi 😀, zorvane derby!\r\nZorvane Derby\u3000": "Hi , zorvane derby!",
                "see https://t\u2028co/é_1. and https://other.example/x": "see . and https://other.example/x",
                "one\n\ntwo\tthree": "one  two\tthree",
            },
        ),
        (
            clean_strict,
            {
                "#été x @ngườidùng y 12 a12 ١٢ z": "x y a12 z",
                "€5 ™ ab\u200bc «q» 1": "abc q",
                "#a_b-c @x.y 3.14 7%": "c y",
                "x² ½ 5 𝐚12": "x² ½ 𝐚12",
                "www.a.b/c 👨\u200d👩\u200d👧 ❤\ufe0f ok": "ok",
                "the - end": "the  end",
                "  - 5 -  ": "",
                None: None,
            },
        ),
    ],
    ids=["standard", "light", "strict"],
)
def test_cleaning_matches_examples(spark, recipe, examples):
    assert evaluate_column_function(spark, "string", list(examples), recipe) == list(
        examples.values()
    )


def test_handles_thousands_of_literals_and_long_text(spark):
    literals = [f"topic {n:04d}" for n in range(2000)]
    text = "word " * 50_000 + "Topic 1999 end"
    (cleaned,) = evaluate_column_function(
        spark, "string", [text], lambda column: clean_standard(column, literals)
    )
    assert cleaned == "word " * 50_000 + "end"


def test_cleaning_is_not_repeated_in_the_filter(spark, data_dir):
    cleaned_df = with_content(
        Export(spark, data_dir).read("raw_posts"), clean_standard(col("text"))
    )
    assert physical_plan(cleaned_df).count("Punct") == 1
