"""Filtering, validation, label statistics and label encoding for labelled datasets."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    when,
)

from tonemill.errors import DataError
from tonemill.functions.labels import class_index, class_name
from tonemill.functions.text import is_blank
from tonemill.operators.joins import lookup_join, weighted_row_count
from tonemill.operators.numbering import number_by_sort
from tonemill.runtime import create_local_df, compute_aggregates
from tonemill.sources.schemas import require_columns

log = logging.getLogger(__name__)

SETS = ("train", "test")

FEW_LABELS = 10_000


def filter_valid_examples(labeled: DataFrame, *splits: str) -> DataFrame:
    """Keep rows of the given splits (default: all) with non-null text and a known label, encoded as `true_class`."""
    require_columns(labeled, "text", "sentiment")
    if splits:
        labeled = labeled.filter(col("dataset").isin(*splits))
    examples = labeled.withColumn("true_class", class_index("sentiment"))
    return examples.filter(
        col("text").isNotNull() & col("true_class").isNotNull()
    ).drop("sentiment")


def compute_split_sizes(
    examples: DataFrame, /, needed: Sequence[str] = SETS, **extra_aggs: Column
) -> dict[str, int]:
    """Compute train and test sizes and `extra_aggs` in one pass. Raise DataError if a split in `needed` is empty."""
    sizes = compute_aggregates(
        examples,
        **{name: count_if(col("dataset") == name) for name in SETS},
        **extra_aggs,
    )
    if empty_splits := [name for name in needed if not sizes[name]]:
        raise DataError(f"no usable rows in: {', '.join(empty_splits)}")
    return sizes


def find_invalid_labels(labeled: DataFrame) -> DataFrame:
    """Return each label that is not a class name, with the reason, its row count and its first example id."""
    label = col("sentiment")
    reason = (
        when(label.isNull(), "missing")
        .when(is_blank(label), "blank")
        .otherwise("unknown")
    )
    return (
        labeled.filter(class_index(label).isNull())
        .groupBy(label)
        .agg(
            F.min("example_id").alias("first_example_id"), count("*").alias("row_count")
        )
        .select("first_example_id", label, reason.alias("reason"), "row_count")
    )


def label_distribution(labeled: DataFrame) -> DataFrame:
    """Return each class's row count and percentage for the train split, the test split and both combined ('all')."""
    counts = (
        labeled.select(
            "dataset", class_name(class_index("sentiment")).alias("sentiment")
        )
        .filter(col("dataset").isin(*SETS) & col("sentiment").isNotNull())
        .withColumn("dataset", explode(array("dataset", lit("all"))))
        .groupBy("dataset", "sentiment")
        .agg(count("*").alias("row_count"))
        .withColumn("total", F.sum("row_count").over(Window.partitionBy("dataset")))
    )
    # Round half up with integer arithmetic, because a double can fall just below an exact half.
    basis_points = expr("(20000 * row_count + total) div (2 * total)")
    return counts.select(
        "dataset", "sentiment", "row_count", (basis_points / 100).alias("percentage")
    )


def validate_splits(labeled: DataFrame) -> DataFrame:
    """Return a row of data quality metrics and a `passed` flag for each of the train and test splits, even if empty."""
    require_columns(labeled, "dataset", "text", "sentiment")
    per_label = (
        labeled.filter(col("dataset").isin(*SETS))
        .groupBy("dataset", "sentiment")
        .agg(count("*").alias("rows"), count("text").alias("texts"))
    )
    zero_rows = [{"dataset": name, "rows": 0, "texts": 0} for name in SETS]
    row_count = col("rows")
    text_count = col("texts")
    blank = is_blank("sentiment")
    index = class_index("sentiment")
    class_bit = when(text_count > 0, call_function("shiftleft", lit(1), index))
    return (
        per_label.unionByName(
            create_local_df(labeled.sparkSession, zero_rows, per_label.schema)
        )
        .groupBy("dataset")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(row_count - text_count).alias("null_texts"),
            F.sum(when(blank, row_count).otherwise(0)).alias("blank_labels"),
            F.sum(when(~blank & index.isNull(), row_count).otherwise(0)).alias(
                "unknown_labels"
            ),
            count_if(~blank).alias("distinct_labels"),
            F.sum(when(index.isNotNull(), text_count).otherwise(0)).alias(
                "usable_rows"
            ),
            bit_count(coalesce(bit_or(class_bit), lit(0)))
            .cast("bigint")
            .alias("classes"),
        )
        .withColumn("passed", (col("usable_rows") > 0) & (col("unknown_labels") == 0))
    )


def _indexes_from_label_map(
    labels: DataFrame, label_map: Mapping[str, int]
) -> DataFrame:
    records = [
        {"sentiment": label, "class_index": index} for label, index in label_map.items()
    ]
    indexes = create_local_df(
        labels.sparkSession, records, "sentiment string, class_index int"
    )
    if unmapped := labels.join(indexes, "sentiment", "left_anti").take(10):
        raise DataError(
            f"the label map lacks {sorted(row.sentiment for row in unmapped)}"
        )
    return indexes


def _generate_label_indexes(labels: DataFrame, label_count: int) -> DataFrame:
    if label_count <= FEW_LABELS:
        sorted_labels = labels.agg(
            sort_array(collect_list("sentiment")).alias("labels")
        )
        return sorted_labels.select(
            posexplode("labels").alias("class_index", "sentiment")
        )
    numbered = number_by_sort(labels, ["sentiment"], "place")
    return numbered.select(
        "sentiment", (col("place") - 1).cast("int").alias("class_index")
    )


def encode_labels(
    labeled: DataFrame, key: str, label_map: Mapping[str, int] | None = None
) -> DataFrame:
    """Drop unlabelled rows and add `class_index`, plus a `mapping` column recording which mapping was used.

    The mapping is 'given' if `label_map` is provided, 'standard' if all labels are class names, and otherwise
    'generated' by sorting the raw labels in code point order.
    """
    blank = is_blank("sentiment")
    unknown = ~blank & class_index("sentiment").isNull()
    weighted_count_expr = weighted_row_count(when(~blank, col("sentiment")))
    dropped_count, distinct_count, unknown_count, weighted_count = (
        labeled.groupBy("sentiment")
        .count()
        .agg(
            F.sum(when(blank, col("count"))),
            count_if(~blank),
            count_if(unknown),
            weighted_count_expr,
        )
        .first()
    )
    log.info(
        "dropped %d rows without a label; %d different labels remain",
        dropped_count or 0,
        distinct_count,
    )
    non_blank_df = labeled.filter(~blank)
    labels = non_blank_df.select("sentiment").distinct()
    if label_map is not None:
        mapping = "given"
        indexes = _indexes_from_label_map(labels, label_map)
        lookup_rows = len(label_map)
    elif unknown_count:
        mapping = "generated"
        indexes = _generate_label_indexes(labels, weighted_count)
        lookup_rows = weighted_count
    else:
        return non_blank_df.withColumns(
            {"class_index": class_index("sentiment"), "mapping": lit("standard")}
        )
    encoded = lookup_join(
        non_blank_df, indexes, "sentiment", spread_by=key, lookup_rows=lookup_rows
    )
    return encoded.select(
        *labeled.columns, "class_index", lit(mapping).alias("mapping")
    )
