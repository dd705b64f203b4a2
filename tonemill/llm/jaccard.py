"""Exact Jaccard similarity self-join of documents over their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prune sets with too many unique shingles to match any other set. Checking a set's smallest hashes is sufficient.
3. Sort the shingles of the remaining sets by global frequency, rarest first.
4. Apply prefix filtering: matching sets share a prefix shingle. Each prefix shingle has a leader, the most typical set
   containing it. Each set is sent once to each of its leaders, where `set_trie` traverses a trie of the grouped sets.

No step discards a true match. Shingles are identified by 58 bits of their hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tonemill.llm.batches import Columns, with_batch_columns, sizes_to_offsets
from tonemill.llm.columns import sanitize_text
from tonemill.llm.components import connected_components
from tonemill.llm.set_trie import (
    CellSets,
    label_connected_components,
    find_similar_pairs,
)
from tonemill.operators.joins import skew_join
from tonemill.operators.keys import key_lookup
from tonemill.runtime import (
    Materializer,
    materialize,
    observe_metrics,
    temporary_tables,
)

# A set's weight is its shingle count divided by this, rounded up, so a weight limit bounds both sets and shingles.
_SHINGLES_PER_WEIGHT_UNIT = 1_024
_HASH_BITS = 58

# Join hint for a side that grows with the corpus and must not be broadcast, even when it is currently small.
_SORT_MERGE_HINT = "merge"


@dataclass(frozen=True)
class JaccardSettings:
    """Documents match when 100 * intersection >= `percent` * union. `part_sets` affects task size, not results."""

    shingle_words: int = 5
    percent: int = 80
    part_sets: int = 256

    def __post_init__(self):
        if min(self.shingle_words, self.part_sets) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles and parts cannot be empty, and the percentage must be from 1 to 100"
            )


class SimilarPairs(NamedTuple):
    """Matching `pairs` of representatives (`a` < `b`, `overlap`, `similarity`) and each document's `representative`."""

    pairs: DataFrame
    members: DataFrame


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes after ASCII lowercasing. A text shorter than a shingle counts as one."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.sort(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(b" ".join, shingles)), np.uint64
        ).view(np.int64)
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _extended_prefix(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Return the leading shingles: as many as a matching set may lack, plus an eighth of the minimum overlap.

    For two matching sets, the first k common shingles lie in both prefixes, where k is the smaller extension.
    """
    min_overlap = -(-percent * len(shingles) // 100)
    return shingles[: len(shingles) - min_overlap + -(-min_overlap // 8)]


def _min_overlap(percent: int) -> Column:
    return expr(f"({percent} * size + 99) div 100")


def _with_shingles(
    docs: DataFrame, settings: JaccardSettings, heads_only: bool = False
) -> DataFrame:
    """Replace `text` with its set's `size`, `digest` and `shingles` (only the extended prefix if `heads_only`)."""

    def compute_shingles(texts: pa.Array) -> Columns:
        sets = [
            shingle_set(text, settings.shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        output_shingles = (
            [_extended_prefix(shingles, settings.percent) for shingles in sets]
            if heads_only
            else sets
        )
        return {
            "size": list(map(len, sets)),
            "digest": list(map(xxhash.xxh3_128_digest, sets)),
            "shingles": output_shingles,
        }

    return with_batch_columns(
        docs,
        sanitize_text(),
        compute_shingles,
        "size bigint, digest binary, shingles array<bigint>",
    ).drop("text")


def _filter_candidate_sets(
    prefixes: DataFrame, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Drop sets whose prefix has more unique shingles (found in no other prefix) than a matching set may lack."""
    distinct_prefixes = prefixes.select("set_no", "shingles").join(
        distinct_sets.hint(_SORT_MERGE_HINT), "set_no", "left_semi"
    )
    postings = distinct_prefixes.select("set_no", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.min("set_no").alias("set_no"), count("*").alias("holders")
    )
    unique_counts = (
        frequencies.filter(col("holders") == 1)
        .groupBy("set_no")
        .agg(count("*").alias("own"))
    )
    max_unique = col("size") - _min_overlap(percent)
    return distinct_sets.join(unique_counts, "set_no", "left").filter(
        (col("size") > 0) & (zeroifnull("own") <= max_unique)
    )


def _order_shingles_by_frequency(
    texts: DataFrame,
    candidates: DataFrame,
    settings: JaccardSettings,
    store: Materializer,
) -> DataFrame:
    """Return candidates with enough shared shingles to match, encoded as ascending `elements`, rarest first.

    `label` is the set's smallest document ID. Its `typical` score increases with the frequency of its shingles.
    """
    candidate_keys = candidates.select(
        "doc_id", "set_no", col("digest").alias("wanted")
    )
    with key_lookup(candidate_keys.select("doc_id")) as lookup:
        full_sets = _with_shingles(
            lookup(texts).join(candidate_keys.hint(_SORT_MERGE_HINT), "doc_id"),
            settings,
        )
        full_sets = store(
            full_sets.filter(col("digest") == col("wanted")).select(
                "set_no", "shingles"
            )
        )
    postings = full_sets.select("set_no", explode("shingles").alias("shingle"))
    shared_shingles = store(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    frequency_bucket = floor(log2("holders"))
    element = shiftleft(frequency_bucket - 32, _HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    aggregations = sort_array(collect_set(element)).alias("elements"), F.sum(
        frequency_bucket
    ).alias("levels")
    shared_postings = skew_join(
        postings, shared_shingles.hint(_SORT_MERGE_HINT), "shingle", "holders"
    )
    sets = (
        shared_postings.groupBy("set_no").agg(*aggregations).join(candidates, "set_no")
    )
    typicality = (col("levels") / col("size")).alias("typical")
    eligible_sets = sets.filter(size("elements") >= _min_overlap(settings.percent))
    return eligible_sets.select(
        "set_no", col("doc_id").alias("label"), "size", typicality, "elements"
    )


def _prepare_sets(
    docs: DataFrame, settings: JaccardSettings, store: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set digest, the distinct sets with their smallest document ID, and the candidate sets."""
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    shingled_docs = _with_shingles(texts, settings, heads_only=True)
    prefixes = store(shingled_docs.withColumn("set_no", monotonically_increasing_id()))
    min_ids = (F.min(name).alias(name) for name in ("doc_id", "set_no"))
    distinct_sets = store(
        prefixes.groupBy("digest", "size").agg(*min_ids, count("*").alias("copies"))
    )
    candidates = store(
        _filter_candidate_sets(prefixes, distinct_sets, settings.percent)
    )
    return (
        prefixes.drop("shingles"),
        distinct_sets,
        store(_order_shingles_by_frequency(texts, candidates, settings, store)),
    )


def _with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Replace `elements` with its `length` and the prefix (`firsts`) that any matching set must overlap."""
    length = size("elements").cast("bigint")
    prefix = F.slice("elements", 1, (length - _min_overlap(percent) + 1).cast("int"))
    return sets.withColumns({"length": length, "firsts": prefix}).drop("elements")


def _select_leaders(
    prefixes: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Return the `leader` of each prefix shingle that could start a match between sets with different labels.

    `reach` is the positional filter bound: the largest set size that the remaining elements could still match.
    """
    postings = prefixes.select(
        "set_no", "label", "size", "typical", "length", posexplode("firsts")
    )
    postings = postings.withColumnRenamed("col", "element").withColumns(
        {
            "reach": expr(f"({100 + percent} * (length - pos)) div {percent} - size"),
            "weight": ceil(col("length") / _SHINGLES_PER_WEIGHT_UNIT),
        }
    )
    element_stats = postings.groupBy("element").agg(
        count("*").alias("holders"),
        F.max(struct("typical", "label")).alias("leader"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
        (F.min("label") < F.max("label")).alias("open"),
    )
    candidate_elements = store(
        element_stats.filter(col("open") & (col("smallest") <= col("furthest")))
    )
    within_size_bounds = (col("smallest") <= col("reach")) & (
        col("size") <= col("furthest")
    )
    with_leaders = skew_join(postings, candidate_elements, "element", "holders").filter(
        within_size_bounds
    )
    return with_leaders.select("set_no", "label", "weight", "leader")


def _assign_to_all_leaders(leaders: DataFrame) -> DataFrame:
    return leaders.withColumn("leader", col("leader.label")).distinct()


def _assign_to_best_leader(leaders: DataFrame) -> DataFrame:
    """Assign each set to its leader with the highest `typical` score, and to itself if it is also a leader."""
    self_leader = when(col("leader.label") == col("label"), col("label"))
    leader_labels = array_distinct(
        array_compact(array(F.max("leader")["label"], F.max(self_leader)))
    )
    assignments = leaders.groupBy("set_no", "label", "weight").agg(
        leader_labels.alias("leader")
    )
    return assignments.withColumn("leader", explode("leader"))


def _assign_cells(
    assignments: DataFrame,
    settings: JaccardSettings,
    store: Materializer,
    all_parts: bool = True,
) -> DataFrame:
    """Assign each leader's sets to comparison cells of bounded weight.

    Sets with the leader's label are hashed into `settled` partitions, and the rest into `open` partitions. A cell pairs
    an open partition with a settled one or, with `all_parts`, another open one. Settled pairs need no comparison.
    """
    assignments = store(assignments)
    is_settled = col("label") == col("leader")

    def count_partitions(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) / settings.part_sets
        )

    aggregations = (
        count("*").alias("guests"),
        count_partitions(~is_settled).alias("open"),
        count_partitions(is_settled).alias("settled"),
    )
    leader_stats = store(
        assignments.groupBy("leader")
        .agg(*aggregations)
        .filter((col("open") > 0) & (col("guests") > 1))
    )
    num_open = col("open")
    num_settled = greatest("settled", lit(1))
    partition_hash = xxhash64("set_no", "leader")
    partition_id = when(
        is_settled, num_open + pmod(partition_hash, num_settled)
    ).otherwise(pmod(partition_hash, num_open))
    peer_ids_if_open = sequence(
        lit(0) if all_parts else num_open, num_open + num_settled - 1
    )
    peer_ids = when(is_settled, sequence(lit(0), num_open - 1)).otherwise(
        array_remove(peer_ids_if_open, partition_id)
    )
    cells = transform(
        peer_ids,
        lambda peer_id: xxhash64(
            "leader", least(partition_id, peer_id), greatest(partition_id, peer_id)
        ),
    )
    joined = skew_join(assignments, leader_stats, "leader", "guests")
    return joined.select("set_no", "label", "weight", explode(cells).alias("cell"))


def _group_cells_into_tasks(
    sets: DataFrame,
    cell_assignments: DataFrame,
    settings: JaccardSettings,
    store: Materializer,
) -> GroupedData:
    """Join the sets to their cells, and group the cells into tasks with a weight of about `part_sets` each."""
    cell_assignments, metrics = observe_metrics(
        cell_assignments, weight=zeroifnull(F.sum("weight"))
    )
    assigned_sets = store(cell_assignments).join(
        sets.select("set_no", "size", "elements").hint(_SORT_MERGE_HINT), "set_no"
    )
    num_tasks = 1 + metrics.get["weight"] // settings.part_sets
    return assigned_sets.withColumn("task", pmod("cell", lit(num_tasks))).groupBy(
        "task"
    )


def _to_cell_sets(table: pa.Table) -> CellSets:
    elements = pc.list_flatten(table["elements"])
    lengths = pc.list_value_length(table["elements"])
    columns = (column.to_numpy() for column in (table["cell"], table["size"], elements))
    return CellSets(*columns, sizes_to_offsets(lengths.to_numpy()))


def _spanning_edges(task_groups: GroupedData, percent: int) -> DataFrame:
    def find_edges(table: pa.Table) -> pa.Table:
        labels = table["label"].to_numpy()
        component_labels = label_connected_components(
            _to_cell_sets(table), labels, percent
        )
        return pa.table({"a": labels, "b": component_labels}).filter(
            labels != component_labels
        )

    return task_groups.applyInArrow(find_edges, "a bigint, b bigint")


def _relabel_by_component(
    sets: DataFrame, label_col: str, components: DataFrame
) -> DataFrame:
    joined = sets.join(
        components.withColumnRenamed("node", label_col), label_col, "left"
    )
    return joined.withColumn(label_col, coalesce("root", label_col)).drop("root")


def _map_to_documents(
    doc_digests: DataFrame, distinct_sets: DataFrame, output_col: str
) -> DataFrame:
    """Map each row to the ID of its distinct set. A row without shingles keeps its own ID."""
    joined = skew_join(
        doc_digests,
        distinct_sets.select("digest", "copies", col("doc_id").alias(output_col)),
        "digest",
        "copies",
    )
    representative_id = when(col("size") > 0, col(output_col)).otherwise(col("doc_id"))
    return joined.select(
        "doc_id", col("size").alias("n_shingles"), representative_id.alias(output_col)
    )


def similarity_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest ID in its connected component.

    The first pass compares each set with its best leader, connecting most of a large near-duplicate cluster in linear
    time. The second pass checks all candidate pairs that are not yet connected, so no connection is missed.

    A null, empty or blank text has no shingles and matches nothing. Long texts are not truncated and need about 30
    times their size in task memory. Duplicate rows are preserved, and different texts with the same ID share a
    component. A row with a null ID adds no edges: it gets the component of other rows with the same set, or null.
    Other columns are ignored.
    """
    percent = settings.percent
    with temporary_tables(docs.sparkSession, "jaccard") as store:
        doc_digests, distinct_sets, sets = _prepare_sets(docs, settings, store)
        prefixes = _with_prefixes(sets, percent)
        initial_cells = _assign_cells(
            _assign_to_best_leader(_select_leaders(prefixes, percent, store)),
            settings,
            store,
            all_parts=False,
        )
        initial_components = connected_components(
            _spanning_edges(
                _group_cells_into_tasks(sets, initial_cells, settings, store), percent
            )
        )
        assignments = _assign_to_all_leaders(
            _select_leaders(
                _relabel_by_component(prefixes, "label", initial_components),
                percent,
                store,
            )
        )
        remaining_edges = _spanning_edges(
            _group_cells_into_tasks(
                sets, _assign_cells(assignments, settings, store), settings, store
            ),
            percent,
        )
        labelled_sets = store(
            _relabel_by_component(
                distinct_sets,
                "doc_id",
                connected_components(remaining_edges.union(initial_components)),
            )
        )
        return materialize(
            _map_to_documents(doc_digests, labelled_sets, "component_id"),
            "similarity-groups",
        )


def similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> SimilarPairs:
    """Return all matching pairs of distinct sets, keyed by their smallest IDs. See `similarity_groups` for edge cases.

    A dense near-duplicate cluster has quadratically many pairs; `similarity_groups` connects it without listing them.
    """

    def find_pairs(table: pa.Table) -> pa.Table:
        sets = _to_cell_sets(table)
        labels = table["label"].to_numpy()
        left, right, overlap = find_similar_pairs(sets, settings.percent)
        a, b = np.sort([labels[left], labels[right]], axis=0)
        similarity = overlap / (sets.sizes[left] + sets.sizes[right] - overlap)
        return pa.table(
            {"a": a, "b": b, "overlap": overlap, "similarity": similarity}
        ).filter(a != b)

    with temporary_tables(docs.sparkSession, "jaccard") as store:
        doc_digests, distinct_sets, ordered_sets = _prepare_sets(docs, settings, store)
        assignments = _assign_to_all_leaders(
            _select_leaders(
                _with_prefixes(ordered_sets, settings.percent), settings.percent, store
            )
        )
        task_groups = _group_cells_into_tasks(
            ordered_sets, _assign_cells(assignments, settings, store), settings, store
        )
        pairs = task_groups.applyInArrow(
            find_pairs, "a bigint, b bigint, overlap bigint, similarity double"
        ).distinct()
        members = _map_to_documents(doc_digests, distinct_sets, "representative")
        return SimilarPairs(
            materialize(pairs, "similar-pairs"), materialize(members, "set-members")
        )
