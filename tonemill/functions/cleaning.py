"""Text cleaning steps and the light, standard and strict pipelines built from them. Step order affects the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    exists,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from tonemill.functions.text import WHITE_SPACE, WORD_CHARACTER, bind, strip

# Emoji code point ranges: EMOJI for light and standard cleaning, STRICT_EMOJI for strict cleaning.
EMOJI = r"[\x{25A0}-\x{27BF}\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F900}-\x{1F9FF}]"
STRICT_EMOJI = (
    r"[\x{2600}-\x{27BF}\x{1F1E6}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]"
)

# URL patterns for light, standard and strict cleaning, respectively.
SHORT_LINK = rf"(?s)https://t.co/[{WORD_CHARACTER}]+"
LINK = rf"https?://[^{WHITE_SPACE}]+"
STRICT_LINK = rf"(?:https?://|www\.)[^{WHITE_SPACE}]+"

Literals = Sequence[str] | Column


def _delete(text: Column, pattern: str) -> Column:
    return regexp_replace(text, pattern, "")


def remove_emoji(text: Column, emoji_class: str = EMOJI) -> Column:
    """Remove code points in an emoji character class. Excluding ASCII first short-circuits most range checks."""
    return _delete(text, rf"[\x{{80}}-\x{{10FFFF}}&&{emoji_class}]")


def remove_emoji_joiners(text: Column) -> Column:
    """Remove the variation selectors and zero-width joiners left over after emoji removal."""
    return _delete(text, r"[\x{FE0E}\x{FE0F}\x{200D}]")


def remove_links(text: Column, pattern: str = LINK) -> Column:
    """Remove URLs that match the pattern."""
    return _delete(text, pattern)


def remove_marked_words(text: Column, prefixes: str = "#@") -> Column:
    """Remove each prefix character and the word that follows it: '#' for hashtags, '@' for mentions."""
    return _delete(text, rf"[\Q{prefixes}\E][{WORD_CHARACTER}]+")


def remove_numbers(text: Column) -> Column:
    """Remove sequences of decimal digits that are not adjacent to another word character."""
    # Capture the preceding character because a JVM lookbehind sees only half of a surrogate pair.
    return regexp_replace(
        text, rf"(\A|[^{WORD_CHARACTER}])\p{{Nd}}++(?![{WORD_CHARACTER}])", "$1"
    )


def remove_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters."""
    return _delete(text, r"\p{Punct}")


def remove_symbols(text: Column) -> Column:
    """Remove characters in the Unicode categories C (control and other), P (punctuation) and S (symbols)."""
    return _delete(text, r"[\p{C}\p{P}\p{S}]")


def remove_stop_words(text: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words (given in any case) from lowercase text and join the remaining words with single spaces."""
    excluded_words = sorted({"", *(word.lower() for word in stop_words)})
    return array_join(
        F.filter(split(text, " "), lambda word: ~word.isin(excluded_words)), " "
    )


def collapse_white_space(text: Column) -> Column:
    """Collapse consecutive whitespace into one space. Single spaces, by far the most common case, are not rewritten."""
    return regexp_replace(text, rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))", " ")


def remove_literals(text: Column, literals: Literals) -> Column:
    """Remove each literal substring in order, even inside words. Pass an array column for per-row literals.

    Removing one literal can create a match for a later one, so they cannot be merged into a single regex. For a fixed
    list, texts are first checked against the smaller set of the literals' last words, so most skip the full pass.
    """
    if isinstance(literals, Column):
        return aggregate(
            coalesce(literals, array()),
            text,
            lambda acc, literal: when(
                acc.contains(literal), replace(acc, literal)
            ).otherwise(acc),
        )
    non_empty_literals = [literal for literal in literals if literal]
    if not non_empty_literals:
        return text
    suffixes = lit(
        sorted(
            {literal[max(literal.rfind(" "), 0) :] for literal in non_empty_literals}
        )
    )

    def remove_if_present(value: Column) -> Column:
        may_match = exists(suffixes, lambda suffix: value.contains(suffix))
        return when(
            may_match, remove_literals(value, lit(non_empty_literals))
        ).otherwise(value)

    return bind(text, remove_if_present)


def clean_light(text: Column, literals: Literals = ()) -> Column:
    """Clean text for display: remove emoji, literals, line breaks and short URLs, but keep case and punctuation."""
    text = remove_literals(remove_emoji(text), literals)
    return strip(remove_links(regexp_replace(text, r"[\n\r]", " "), SHORT_LINK))


def clean_standard(text: Column, literals: Literals = ()) -> Column:
    """Clean text for staging: lowercase it and remove emoji, literals (case-insensitive), URLs and punctuation."""
    if isinstance(literals, Column):
        literals = transform(literals, lambda literal: lower(literal))
    else:
        literals = [literal.lower() for literal in literals]
    text = remove_links(remove_literals(remove_emoji(lower(text)), literals))
    return trim(remove_punctuation(collapse_white_space(text)))


def clean_strict(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Clean text for training: lowercase words only, without hashtags, mentions, numbers, symbols or stop words."""
    text = remove_emoji_joiners(
        remove_links(remove_emoji(lower(text), STRICT_EMOJI), STRICT_LINK)
    )
    text = remove_punctuation(
        collapse_white_space(remove_numbers(remove_marked_words(text)))
    )
    if stop_words:
        text = remove_stop_words(text, stop_words)
    return trim(remove_symbols(text))
