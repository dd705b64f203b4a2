"""Library-wide definitions of whitespace, tokens and hashtags."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    split,
    transform,
    unhex,
)

# Regex character classes without the brackets. Whitespace is Unicode White_Space plus the separators U+001C to U+001F.
WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"
WORD_CHARACTER = r"\p{L}\p{N}_"

_WHITE_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(_WHITE_SPACE_CHARACTERS))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace. The result is never null."""
    return coalesce(strip(text) == "", lit(True))


def tokens(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order and duplicates."""
    return array_remove(split(lower(text), r"[^\p{L}\p{N}]"), "")


def hashtags(text: Column | str) -> Column:
    """Extract distinct lowercased hashtags, defined as '#' followed by one or more word characters."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(f"#[{WORD_CHARACTER}]+"), 0)
    )


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 hash of the text, a compact key for shuffles that only compare texts for equality."""
    return unhex(sha2(text, 256))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if multiple branches of `func` reference it."""
    return transform(array(value), func)[0]
