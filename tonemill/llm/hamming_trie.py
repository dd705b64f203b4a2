"""Self-join 64-bit keys on Hamming distance by traversing pairs of nodes in a binary trie.

The bits are split into `max_distance + root_blocks` blocks. Matching keys must agree on at least `root_blocks` of them,
so there is one trie per combination of that many blocks, with those blocks as its top levels. The top levels require
an exact match and are handled by the shuffle; each task traverses the subtries below with the full distance budget.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tonemill.llm.batches import sizes_to_offsets, union_groups
from tonemill.operators.joins import lookup_join
from tonemill.parallelism import task_slots
from tonemill.runtime import materialize

SUBTRIE_KEYS = 50_000

_KEYS_PER_TASK = 100_000
_PAIRS_PER_STEP = 1 << 16


class _Trie:
    """Path-compressed binary tries over keys that are sorted within their cells, one trie per cell.

    Node i is the leaf for key i, and node n + i is the branch between keys i and i + 1. A node spans the keys from
    `first` to `last`, and `varying` is a mask of the bits that differ among them.
    """

    def __init__(self, keys: np.ndarray, same_cell: np.ndarray):
        num_keys = len(keys)
        self.first, self.last, self.left, self.right = (
            np.arange(2 * num_keys) for _ in range(4)
        )
        self.varying = np.zeros(2 * num_keys, np.uint64)
        splits = np.flatnonzero(same_cell)
        heights = np.searchsorted(
            1 << np.arange(64, dtype=np.uint64),
            keys[splits] ^ keys[splits + 1],
            "right",
        )
        self.branches = num_keys + splits[np.argsort(heights)]
        node_by_start = np.arange(num_keys)
        node_by_end = np.arange(num_keys)
        for height in np.unique(heights):
            idx = splits[heights == height]
            node = num_keys + idx
            left = node_by_end[idx]
            right = node_by_start[idx + 1]
            self.left[node], self.right[node] = left, right
            self.first[node], self.last[node] = self.first[left], self.last[right]
            self.varying[node] = (
                self.varying[left] | self.varying[right] | keys[idx] ^ keys[idx + 1]
            )
            node_by_start[self.first[node]] = node_by_end[self.last[node]] = node


def label_components(
    keys: np.ndarray, same_cell: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each key with the smallest index in its connected component, computed per cell.

    Keys must be distinct and ascending within a cell; `same_cell[i]` is true if keys i and i + 1 share a cell. A node
    pair is pruned when its fixed bits differ by more than `max_distance`, or when its keys are already connected, which
    avoids an all-pairs comparison in dense clusters.
    """
    trie = _Trie(keys, same_cell)
    labels = np.arange(len(keys))
    run_ids = labels.copy()
    stack = [(trie.left[trie.branches], trie.right[trie.branches])]
    while stack:
        a, b = stack.pop()
        if len(a) > _PAIRS_PER_STEP:
            mid = len(a) // 2
            stack += [(a[mid:], b[mid:]), (a[:mid], b[:mid])]
            continue
        diff_bits = keys[trie.first[a]] ^ keys[trie.first[b]]
        varying_bits = trie.varying[a] | trie.varying[b]
        may_match = np.bitwise_count(diff_bits & ~varying_bits) <= max_distance
        all_match = (np.bitwise_count(diff_bits | varying_bits) <= max_distance)[
            may_match
        ]
        a, b = a[may_match], b[may_match]
        first_a, first_b = trie.first[a], trie.first[b]
        has_mixed_labels = (run_ids[first_a] != run_ids[trie.last[a]]) | (
            run_ids[first_b] != run_ids[trie.last[b]]
        )
        labels_differ = labels[first_a] != labels[first_b]
        if (to_merge := all_match & labels_differ).any():
            labels = union_groups(labels, first_a[to_merge], first_b[to_merge])
            run_ids = sizes_to_offsets(labels[1:] != labels[:-1])
        if (to_expand := ~all_match & (has_mixed_labels | labels_differ)).any():
            a, b = a[to_expand], b[to_expand]
            parent = np.where(trie.varying[a] >= trie.varying[b], a, b)
            stack.append(
                (
                    np.concatenate([trie.left[parent], trie.right[parent]]),
                    np.tile(a + b - parent, 2),
                )
            )
    return labels


def _root_masks(max_distance: int, root_blocks: int) -> list[int]:
    num_blocks = max_distance + root_blocks
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, root_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _split_oversized_subtries(entries: DataFrame, subtrie_keys: int) -> DataFrame:
    """Add `cell`. Oversized subtries are hash-partitioned into parts, and each pair of parts gets its own cell."""
    num_parts = ceil(2 * count("*") / subtrie_keys).alias("parts")
    oversized = materialize(
        entries.groupBy("subtrie").agg(num_parts).filter(col("parts") > 2),
        "crowded-subtries",
    )
    part = pmod(xxhash64("key"), col("parts"))
    other_parts = array_remove(sequence(lit(0), col("parts") - 1), part)
    cells = transform(
        other_parts,
        lambda other: least(part, other) * col("parts") + greatest(part, other),
    )
    joined = lookup_join(entries, oversized, "subtrie", "left", spread_by="key")
    return joined.withColumn("cell", explode(coalesce(cells, array(lit(0)))))


def spanning_edges(
    nodes: DataFrame,
    max_distance: int,
    root_blocks: int = 2,
    subtrie_keys: int = SUBTRIE_KEYS,
) -> DataFrame:
    """Return edges (`a`, `b`) between ids, with the same connected components as all pairs within `max_distance`.

    `nodes` has columns `id` and `key`, and keys must be distinct. A subtrie yields fewer edges than it has keys.
    `root_blocks` and `subtrie_keys` trade shuffle volume against task size and never change the components; increase
    `root_blocks` to 3 for more than a few billion keys.
    """
    if not (
        max_distance >= 0 and root_blocks >= 1 and max_distance + root_blocks <= 64
    ):
        raise ValueError(
            "the distance must be at least 0, and leave room for at least one block of equal bits"
        )

    def find_edges(entries: pa.Table) -> pa.Table:
        mask, root, cell, key, ids = (
            entries[name].to_numpy() for name in ("mask", "root", "cell", "key", "id")
        )
        order = np.lexsort((key.view(np.uint64), cell, root, mask))
        cells = np.stack([mask, root, cell])[:, order]
        ids = ids[order]
        labels = label_components(
            key[order].view(np.uint64),
            (cells[:, 1:] == cells[:, :-1]).all(axis=0),
            max_distance,
        )
        min_ids = ids.copy()
        np.minimum.at(min_ids, labels, ids)
        needs_edge = min_ids[labels] != ids
        return pa.table({"a": ids[needs_edge], "b": min_ids[labels][needs_edge]})

    masks = _root_masks(max_distance, root_blocks)
    num_tasks = max(
        8 * task_slots(nodes.sparkSession),
        math.ceil(len(masks) * nodes.count() / _KEYS_PER_TASK),
    )
    subtrie = struct("mask", col("key").bitwiseAND(col("mask")).alias("root"))
    entries = nodes.withColumn("mask", explode(lit(masks).cast("array<bigint>")))
    cells = _split_oversized_subtries(
        entries.select("id", "key", subtrie.alias("subtrie")), subtrie_keys
    )
    task = pmod(xxhash64("subtrie", "cell"), lit(num_tasks)).alias("task")
    return (
        cells.select(task, "subtrie.*", "cell", "key", "id")
        .groupBy("task")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )
