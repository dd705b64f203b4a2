"""Compute predicted classes, probabilities and losses from arrays of logits.

The maximum logit is subtracted before exponentiation, so results stay finite for logits of any magnitude. The
expressions are unrolled per class instead of using lambdas, which keeps them in whole-stage code generation.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    exp,
    get,
    lit,
    log,
    size,
    sort_array,
    struct,
)

from tonemill.functions.labels import CLASSES


def is_finite(value: Column) -> Column:
    """Return whether the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def are_valid(logits: Column) -> Column:
    """Return whether the array contains exactly one finite logit per class."""
    return reduce(
        operator.and_,
        (is_finite(get(logits, c)) for c in CLASSES),
        size(logits) == len(CLASSES),
    )


def argmax(scores: Column) -> Column:
    """Return the index of the highest-scoring class, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _shifted_logit(logits: Column, index: Column | int) -> Column:
    return get(logits, index).cast("double") - array_max(logits).cast("double")


def _normalizer(logits: Column) -> Column:
    return reduce(operator.add, (exp(_shifted_logit(logits, c)) for c in CLASSES))


def softmax(logits: Column) -> Column:
    """Convert logits to class probabilities."""
    normalizer = _normalizer(logits)
    return array(*(exp(_shifted_logit(logits, c)) / normalizer for c in CLASSES))


def cross_entropy(logits: Column, true_class: Column) -> Column:
    """Return the negative natural log of the true class's probability."""
    return log(_normalizer(logits)) - _shifted_logit(logits, true_class)


def ranked_classes(logits: Column, decimals: int = 4) -> Column:
    """Return an array of (logit, class_index, probability) sorted by logit, then class index, both descending."""
    probabilities = softmax(logits)
    entries = (
        struct(
            logits[c].alias("logit"),
            lit(c).alias("class_index"),
            F.round(probabilities[c], decimals).alias("probability"),
        )
        for c in CLASSES
    )
    return sort_array(array(*entries), asc=False)
