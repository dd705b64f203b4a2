"""Seeded train/test splits of exact size, and seeded shuffles.

Each row gets a 64-bit hash of the seed and its key, and the lowest hashes go to the train set. The cutoff hash for
each quota is found with histograms over progressively narrower ranges, so the rows themselves are never shuffled or
sorted, however large a class is. xxhash64 maps distinct bigint keys to distinct hashes, so there are no ties.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tonemill.errors import DataError
from tonemill.operators.numbering import batch_number, number_by_hash
from tonemill.runtime import collect_metadata

SEED = 42
TEST_SHARE = 0.2

FIRST_PASS_BITS = 8
LATER_PASS_BITS = 16

StratumSizes = Mapping[object, int]


def draw(key: str, seed: int, *context: Column) -> Column:
    """Return a deterministic pseudo-random 64-bit hash of the seed, the context and the row's integer key."""
    return xxhash64(lit(seed).cast("bigint"), *context, col(key).cast("bigint"))


def train_size(rows: int, test_share: float) -> int:
    """Return the number of training rows, rounding the test set size up."""
    if not 0 < test_share < 1:
        raise ValueError("the test share must lie between 0 and 1")
    return rows - math.ceil(rows * Fraction(str(test_share)))


def stratified_quotas(sizes: StratumSizes, test_share: float) -> dict[object, int]:
    """Allocate training rows to classes in proportion to their size, using the largest remainder method."""
    total = sum(sizes.values())
    num_train = train_size(total, test_share)
    if not sizes:
        raise DataError("there are no rows to split")
    if undersized_classes := sorted(
        str(label) for label, size in sizes.items() if size < 2
    ):
        raise DataError(
            f"classes with fewer than two rows: {', '.join(undersized_classes)}"
        )
    if min(num_train, total - num_train) < len(sizes):
        raise DataError(
            f"{num_train} train and {total - num_train} test rows cannot each hold {len(sizes)} classes"
        )
    quotas = {label: size * num_train // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * num_train % total), str(label))
    )
    for label in by_remainder[: num_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _build_hash_histograms(
    hashes: DataFrame, shift: int
) -> dict[object, list[tuple[int, int]]]:
    """Return sorted (bucket, row count) pairs per stratum, where a bucket is the hash shifted right by `shift` bits."""
    counts = hashes.groupBy("stratum", shiftright("draw", shift)).count()
    histograms: dict[object, list[tuple[int, int]]] = {}
    for stratum, bucket, size in collect_metadata(counts, "draw ranges"):
        histograms.setdefault(stratum, []).append((bucket, size))
    return {stratum: sorted(histogram) for stratum, histogram in histograms.items()}


def _find_bucket_for_rank(
    histogram: list[tuple[int, int]], place: int
) -> tuple[int, int, int]:
    """Return (bucket, bucket size, rank within the bucket) for the hash with 1-based rank `place`."""
    for bucket, size in histogram:
        if place <= size:
            return bucket, size, place
        place -= size
    raise DataError("the rows changed while they were being split")


def _find_train_cutoffs(
    hashes: DataFrame, quota_fn: Callable[[StratumSizes], StratumSizes]
) -> dict[object, int]:
    """Find the highest hash in the train set for each stratum that has training rows."""
    shift = 64 - FIRST_PASS_BITS
    histograms = _build_hash_histograms(hashes, shift)
    quotas = quota_fn(
        {
            stratum: sum(size for _, size in histogram)
            for stratum, histogram in histograms.items()
        }
    )
    cutoffs = {
        stratum: _find_bucket_for_rank(histograms[stratum], quota)
        for stratum, quota in quotas.items()
        if quota
    }
    while cutoffs and shift:
        bucket_filters = (
            col("stratum").eqNullSafe(stratum) & (shiftright("draw", shift) == bucket)
            for stratum, (bucket, _, _) in cutoffs.items()
        )
        candidates = hashes.filter(reduce(operator.or_, bucket_filters))
        can_collect = all(
            size <= 1 << LATER_PASS_BITS for _, size, _ in cutoffs.values()
        )
        shift = 0 if can_collect else max(shift - LATER_PASS_BITS, 0)
        histograms = _build_hash_histograms(candidates, shift)
        cutoffs = {
            s: _find_bucket_for_rank(histograms.get(s, []), rank)
            for s, (_, _, rank) in cutoffs.items()
        }
    if any(rank != size for _, size, rank in cutoffs.values()):
        raise DataError("rows with the same key cannot be split exactly")
    return {stratum: cutoff for stratum, (cutoff, _, _) in cutoffs.items()}


def _split(
    rows: DataFrame,
    key: str,
    stratum: Column,
    name: str,
    seed: int,
    quota_fn: Callable[[StratumSizes], StratumSizes],
) -> DataFrame:
    row_hash = draw(key, seed)
    cutoffs = _find_train_cutoffs(
        rows.select(stratum.alias("stratum"), row_hash.alias("draw")), quota_fn
    )
    train_filters = (
        stratum.eqNullSafe(value) & (row_hash <= cutoff)
        for value, cutoff in cutoffs.items()
    )
    return rows.withColumn(
        name,
        when(reduce(operator.or_, train_filters, lit(False)), "train").otherwise(
            "test"
        ),
    )


def split_random(
    rows: DataFrame,
    key: str,
    name: str = "dataset",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add the column `name`, marking exactly `test_share` of the rows (rounded up) 'test' and the rest 'train'."""
    return _split(
        rows,
        key,
        lit(0),
        name,
        seed,
        lambda sizes: {0: train_size(sizes.get(0, 0), test_share)},
    )


def split_stratified(
    rows: DataFrame,
    key: str,
    label: str,
    name: str = "dataset",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split like `split_random`, preserving class proportions. Raises DataError if a class or split is too small."""
    return _split(
        rows,
        key,
        col(label),
        name,
        seed,
        lambda sizes: stratified_quotas(sizes, test_share),
    )


def split_summary(
    split_df: DataFrame, key: str, label: str, name: str = "dataset"
) -> DataFrame:
    """Count rows and duplicate keys per split and label. Duplicates are detected both within and across splits."""
    key_counts = split_df.groupBy(key, name, label).agg(count("*").alias("rows"))
    is_duplicate = F.sum("rows").over(Window.partitionBy(key)) > 1
    return (
        key_counts.withColumn("repeated", is_duplicate)
        .groupBy(name, label)
        .agg(
            F.sum("rows").alias("row_count"),
            count_if("repeated").alias("repeated_keys"),
        )
    )


def shuffled_batches(
    rows: DataFrame, key: str, epochs: int, batch_size: int, seed: int = SEED
) -> DataFrame:
    """Repeat and reshuffle the rows for each 1-based `epoch`, adding 0-based `order_no` and `batch_no` columns."""
    if epochs < 1:
        raise ValueError("there must be at least one epoch")
    repeated = rows.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    numbered = number_by_hash(
        repeated, draw(key, seed, col("epoch")), key, "order_no", within=["epoch"]
    )
    row_number = col("order_no")
    return numbered.withColumns(
        {"order_no": row_number - 1, "batch_no": batch_number(row_number, batch_size)}
    )
