"""Jaccard self-join of ordered sets by traversing pairs of trie nodes. This module runs within a single task.

Each set is encoded as a sequence of symbols in global element order. A symbol is a block of 64 consecutive elements
plus a bitmask of those in the set. Sets with a common prefix share a path, so the overlap of two paths is computed once
for all pairs of sets below them.

Two sets match at threshold `percent` when (100 + percent) * overlap >= percent * (sum of their sizes). Elements
consumed on one path without a match on the other cannot add to the overlap, so a pair of subtrees is pruned as soon as
the best remaining suffix in one cannot reach the overlap required by the smallest set in the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tonemill.llm.batches import sizes_to_offsets, segment_ids, ranges, union_groups

_END_SENTINEL = np.iinfo(np.int64).max
_PAIRS_PER_STEP = 1 << 14


class CellSets(NamedTuple):
    """Sets to compare within their `cells`. Set i contains `elements[bounds[i]:bounds[i + 1]]`, in ascending order.

    `sizes[i]` may exceed the length of that slice, since elements unique to one set can be omitted.
    """

    cells: np.ndarray
    sizes: np.ndarray
    elements: np.ndarray
    bounds: np.ndarray


def _run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def _encode_sets(sets: CellSets) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's sentinel-terminated (block, mask) symbols and their offsets, omitting unshared elements."""
    set_ids = segment_ids(sets.bounds)
    order = np.lexsort((sets.elements, sets.cells[set_ids]))
    is_first = _run_start_mask(sets.elements[order], sets.cells[set_ids[order]])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rank = np.full(len(set_ids), -1)
    rank[order[is_shared]] = np.cumsum(is_first[is_shared])
    set_ids = set_ids[rank >= 0]
    rank = rank[rank >= 0]
    block_starts = np.flatnonzero(_run_start_mask(set_ids, rank >> 6))
    symbols = np.column_stack(
        [
            rank[block_starts] >> 6,
            np.bitwise_or.reduceat(1 << (rank & 63), block_starts),
        ]
    )
    lengths = np.bincount(set_ids[block_starts], minlength=len(sets.sizes))
    return np.insert(
        symbols, np.cumsum(lengths), [_END_SENTINEL, 0], axis=0
    ), sizes_to_offsets(lengths + 1)


class SetTrie:
    """One trie per cell, with each multiway branch stored as a balanced binary tree.

    Node i is the leaf for set `order[i]`, and node n + i is the internal node that separates leaves i and i + 1. Each
    node spans the leaves from `first` to `last`, which share a prefix of `depth` symbols.
    """

    def __init__(self, sets: CellSets, percent: int):
        symbols, bounds = _encode_sets(sets)
        sort_keys = list(
            zip(
                sets.cells.tolist(),
                map(np.ndarray.tobytes, np.split(symbols, bounds[1:-1])),
            )
        )
        self.order = np.array(
            sorted(range(len(sort_keys)), key=sort_keys.__getitem__), np.int64
        )
        self.percent = percent
        self.blocks = symbols[:, 0].copy()
        self.masks = symbols[:, 1].astype(np.uint64)
        element_offsets = sizes_to_offsets(np.bitwise_count(self.masks))
        self.passed = (
            element_offsets[:-1] - element_offsets[bounds[segment_ids(bounds)]]
        )

        starts = bounds[self.order]
        ends = bounds[self.order + 1] - 1
        sizes = sets.sizes[self.order]
        splits = np.flatnonzero(~_run_start_mask(sets.cells[self.order])[1:])
        min_lengths = (
            np.minimum(
                ends[splits] - starts[splits], ends[splits + 1] - starts[splits + 1]
            )
            + 1
        )
        idx_a = ranges(starts[splits], min_lengths)
        idx_b = ranges(starts[splits + 1], min_lengths)
        stops = np.flatnonzero(
            (symbols[idx_a] != symbols[idx_b]).any(axis=1)
            | (self.blocks[idx_a] == _END_SENTINEL)
        )
        pair_offsets = sizes_to_offsets(min_lengths)[:-1]
        budget = (100 + percent) * self.passed[ends] - percent * sizes
        self._grow(
            splits,
            stops[stops.searchsorted(pair_offsets)] - pair_offsets,
            budget,
            percent * sizes,
        )
        self.start = starts[self.first]

    def _grow(
        self,
        splits: np.ndarray,
        prefix_lengths: np.ndarray,
        budget: np.ndarray,
        cost: np.ndarray,
    ) -> None:
        """Merge adjacent subtrees, longest common prefix first, tracking the maximum `budget` and minimum `cost`."""
        num_leaves = len(budget)
        leaves = np.arange(len(budget))
        merge_order = splits[np.lexsort(((splits + 1) & ~splits, -prefix_lengths))]
        self.forks, self.depth = num_leaves + merge_order, np.full(2 * num_leaves, -1)
        self.depth[num_leaves + splits] = prefix_lengths
        first, last, left, right, budget, cost = (
            2 * column.tolist() for column in (*[leaves] * 4, budget, cost)
        )
        root_by_first = leaves.tolist()
        root_by_last = leaves.tolist()
        for split in merge_order.tolist():
            node = num_leaves + split
            a = root_by_last[split]
            b = root_by_first[split + 1]
            left[node], right[node], first[node], last[node] = a, b, first[a], last[b]
            budget[node], cost[node] = max(budget[a], budget[b]), min(cost[a], cost[b])
            root_by_first[first[a]] = root_by_last[last[b]] = node
        self.first, self.last, self.left, self.right = np.array(
            [first, last, left, right], np.int64
        )
        self.room, self.need = np.array([budget, cost], np.int64)

    def _may_link(
        self, a: np.ndarray, b: np.ndarray, depth_a: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        num_unmatched = self.passed[self.start[a] + depth_a] - overlap
        return (100 + self.percent) * num_unmatched <= self.room[a] - self.need[b]

    def _children(self, pairs: np.ndarray) -> list[np.ndarray]:
        return [
            np.vstack([child[pairs[0]], pairs[1:]]) for child in (self.left, self.right)
        ]

    def _below_forks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        depths = self.depth[self.forks]
        return np.stack(
            [a, b, depths, depths, self.passed[self.start[self.forks] + depths]]
        )

    def siblings(self) -> np.ndarray:
        """Return sibling pairs as (node, node, depth, depth, overlap), covering each leaf pair in a cell once."""
        return self._below_forks(self.left[self.forks], self.right[self.forks])

    def neighbours(self) -> np.ndarray:
        """Return the two adjacent leaves that each internal node separates, in the same format as `siblings`."""
        return self._below_forks(
            self.last[self.left[self.forks]], self.first[self.right[self.forks]]
        )

    def links(
        self, roots: np.ndarray, predicate: Callable[..., np.ndarray] | None = None
    ) -> Iterator[np.ndarray]:
        """Yield batches of (leaf, leaf, overlap) matches below `roots`, pruning node pairs that fail `predicate`."""
        stack = [roots]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_STEP:
                stack += reversed(np.array_split(pairs, 2, axis=1))
                continue
            a, b, depth_a, depth_b, overlap = pairs
            is_candidate = self._may_link(a, b, depth_a, overlap) & self._may_link(
                b, a, depth_b, overlap
            )
            pairs = pairs.compress(
                is_candidate & predicate(a, b) if predicate else is_candidate, axis=1
            )
            a_branches, b_branches = self.depth[pairs[:2]] == pairs[2:4]
            swapped = pairs.compress(b_branches & ~a_branches, axis=1)[[1, 0, 3, 2, 4]]
            child_pairs = self._children(
                pairs.compress(a_branches, axis=1)
            ) + self._children(swapped)

            pairs = pairs.compress(~(a_branches | b_branches), axis=1)
            positions = self.start[pairs[:2]] + pairs[2:4]
            (block_a, block_b), (mask_a, mask_b) = (
                self.blocks[positions],
                self.masks[positions],
            )
            pairs[2:4] += [block_a <= block_b, block_b <= block_a]
            pairs[4] += np.bitwise_count(mask_a & mask_b) * (block_a == block_b)
            if (at_end := np.minimum(block_a, block_b) == _END_SENTINEL).any():
                yield pairs.compress(at_end, axis=1)[[0, 1, 4]]
            if (
                next_pairs := np.hstack([pairs.compress(~at_end, axis=1), *child_pairs])
            ).size:
                stack.append(next_pairs)


def find_similar_pairs(
    sets: CellSets, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both set indices and the overlap for every matching pair within a cell."""
    trie = SetTrie(sets, percent)
    a, b, overlap = np.hstack(
        [np.zeros((3, 0), np.int64), *trie.links(trie.siblings())]
    )
    return trie.order[a], trie.order[b], overlap


def label_connected_components(
    sets: CellSets, labels: np.ndarray, percent: int
) -> np.ndarray:
    """Return the minimum label in each set's component, where sets are connected if they match or share a label.

    Adjacent leaves are compared first, and subtrees whose sets are all already connected are skipped. This avoids
    comparing every pair in a dense cluster.
    """
    trie = SetTrie(sets, percent)
    unique_labels, label_ids = np.unique(labels, return_inverse=True)
    components, leaf_labels = np.arange(len(unique_labels)), label_ids[trie.order]

    def get_node_roots() -> np.ndarray:
        """Return the component root shared by all leaves below each node, or -1 if they differ."""
        run_ids = np.cumsum(_run_start_mask(components[leaf_labels]))
        return np.where(
            run_ids[trie.first] == run_ids[trie.last],
            components[leaf_labels[trie.first]],
            -1,
        )

    node_roots = get_node_roots()
    for start_pairs in (trie.neighbours(), trie.siblings()):
        for a, b, _ in trie.links(
            start_pairs,
            lambda a, b: (node_roots[a] != node_roots[b]) | (node_roots[a] < 0),
        ):
            components = union_groups(components, leaf_labels[a], leaf_labels[b])
            node_roots[:] = get_node_roots()
    return unique_labels[components[label_ids]]
