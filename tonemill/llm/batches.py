"""Utilities for running vectorized code on a task's Arrow batches in size-bounded slices."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

Columns = Mapping[str, np.ndarray | pa.Array]


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices of similar total size, each up to roughly `limit`."""
    offsets = sizes_to_offsets(sizes)
    targets = np.linspace(0, offsets[-1], math.ceil(offsets[-1] / limit) + 1)[1:-1]
    for start, stop in pairwise(
        sorted(
            {0, *np.searchsorted(offsets[1:], targets, "right").tolist(), len(sizes)}
        )
    ):
        yield slice(start, stop)
    # Workers are reused, so release the memory Arrow would otherwise retain while later stages need it.
    pa.default_memory_pool().release_unused()


def slice_batch(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into `balanced_slices` by byte length or list length. Struct batches are not split."""
    if pa.types.is_struct(values.type):
        return balanced_slices(np.zeros(len(values), np.int64), limit)
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return balanced_slices(sizes.to_numpy(), limit)


def with_batch_columns(
    df: DataFrame,
    values: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each `slice_batch` slice of `values`.

    `values` must be non-null. The other columns never leave the JVM, and no shuffle is needed.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(batch, limit):
                columns = compute(batch[batch_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic, or the optimizer may duplicate it in every filter and projection that uses it.
    udf = arrow_udf(process_batches, result_type).asNondeterministic()
    tmp_col = result_type.names[0]
    return df.withColumn(tmp_col, udf(values)).withColumns(
        {name: col(tmp_col)[name] for name in result_type.names}
    )


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of each string."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the offsets of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 if it is empty. The segments must cover all values."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float = 0
) -> np.ndarray:
    """Look up `queries` in the sorted `keys` by binary search. `values` is indexed along its last axis."""
    if not len(keys):
        return np.full((*values.shape[:-1], len(queries)), default, values.dtype)
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[..., indices], default)


def representative_indices(group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the index of one arbitrary element from each group."""
    indices = np.empty(num_groups, np.int64)
    indices[group_ids] = np.arange(len(group_ids))
    return indices


def union_groups(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair (`a[i]`, `b[i]`) with union-find and return the updated labels."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
