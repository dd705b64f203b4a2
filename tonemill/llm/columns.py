"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    transform,
    translate,
)

WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(sanitize_text(text), lit(WORD)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark otherwise recomputes it inside array functions."""
    return transform(array(value), body)[0]


def wrap_input_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Select the working columns and nest the input columns in a `row` struct to avoid name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unwrap_input_row(wrapped_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns nested by `wrap_input_row`, followed by `result_cols`."""
    passthrough_cols = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return wrapped_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
