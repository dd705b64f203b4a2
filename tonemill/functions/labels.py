"""Names and indexes of the three sentiment classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    count_if,
    get,
    lit,
    map_from_arrays,
    try_element_at,
    upper,
)

# Class names in index order.
CLASS_NAMES = ("NEGATIVE", "NEUTRAL", "POSITIVE")
CLASSES = range(len(CLASS_NAMES))


def class_index(label: Column | str) -> Column:
    """Return the index of a class name (case-insensitive), or null if unrecognized. Whitespace is not trimmed."""
    name_to_index = map_from_arrays(lit(list(CLASS_NAMES)), lit(list(CLASSES)))
    return try_element_at(name_to_index, upper(label))


def class_name(index: Column) -> Column:
    """Return the uppercase name for a class index, or null if the index is invalid."""
    return get(lit(list(CLASS_NAMES)), index)


def class_counts(index: Column) -> list[Column]:
    """Return per-class count aggregates named `negative`, `neutral` and `positive`."""
    return [
        count_if(index == i).alias(name.lower()) for i, name in enumerate(CLASS_NAMES)
    ]
