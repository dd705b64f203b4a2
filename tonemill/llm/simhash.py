"""SimHash near-duplicate detection: documents match if their fingerprints are within a small Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    struct,
)

from tonemill.llm.batches import (
    Columns,
    with_batch_columns,
    sizes_to_offsets,
    byte_view,
    ranges,
    segment_sums,
    split_words,
)
from tonemill.llm.columns import wrap_input_row, unwrap_input_row, sanitize_text
from tonemill.llm.components import connected_components
from tonemill.llm.hamming_trie import SUBTRIE_KEYS, spanning_edges
from tonemill.operators.joins import skew_join
from tonemill.runtime import materialize, observe_metrics


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria. `root_blocks` and `subtrie_keys` only affect performance; see `spanning_edges`."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    root_blocks: int = 2
    subtrie_keys: int = SUBTRIE_KEYS


def _compute_fingerprints(texts: pa.Array, settings: SimHashSettings) -> Columns:
    words, bounds = split_words(pc.ascii_lower(texts))
    buffer, byte_offsets = byte_view(
        pc.binary_join_element_wise(words, *pa.array(["", " "], words.type))
    )
    word_counts = np.diff(bounds)
    n_shingles = np.maximum(word_counts - settings.shingle_words + 1, word_counts > 0)
    starts = ranges(bounds[:-1], n_shingles)
    ends = np.minimum(
        starts + settings.shingle_words, np.repeat(bounds[1:], n_shingles)
    )
    shingles = map(
        buffer.tobytes().__getitem__,
        map(slice, byte_offsets[starts].data, (byte_offsets[ends] - 1).data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)),
        np.uint64,
        len(starts),
    )
    hashes = hashes.view(np.int64)
    offsets = sizes_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * segment_sums(hashes >> bit & 1, offsets) > n_shingles
        ).astype(np.int64) << bit
    return {"fingerprint": fingerprints}


def with_fingerprints(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add a 64-bit `fingerprint` column, with the bits that are set in more than half of the XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces, and duplicates are counted. A text shorter than one
    shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return with_batch_columns(
        docs,
        sanitize_text(),
        lambda texts: _compute_fingerprints(texts, settings),
        "fingerprint bigint",
    )


def _with_component_ids(fingerprints: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each distinct fingerprint's `copies` and `component_id`, the minimum `first_id` in its component."""
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    aggregates = F.min("first_id").alias("smallest"), count("*").alias("members")
    root_stats = materialize(
        members.join(fingerprints, "fingerprint").groupBy("root").agg(*aggregates),
        "smallest-ids",
    )
    labelled = fingerprints.join(
        skew_join(members, root_stats, "root", "members"), "fingerprint", "left"
    )
    return labelled.select(
        "fingerprint", "copies", coalesce("smallest", "first_id").alias("component_id")
    )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are deduplicated before comparison, and no text is shuffled. Texts with no words are matched like any
    others. Duplicate input rows are preserved. A row with a null id adds no edges: it takes the component of the other
    rows with its fingerprint, or null if none of them has an id.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    fingerprints = materialize(
        with_fingerprints(texts, settings).drop("text"), "fingerprints"
    )
    grouped = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct = materialize(grouped, "distinct-fingerprints")
    nodes = distinct.dropna().select(
        col("fingerprint").alias("id"), col("fingerprint").alias("key")
    )
    edges = spanning_edges(
        nodes, settings.max_distance, settings.root_blocks, settings.subtrie_keys
    )
    components = _with_component_ids(distinct, connected_components(edges))
    return skew_join(fingerprints, components, "fingerprint", "copies").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one copy of the document with the minimum id in each group. Rows with a null id are deduplicated by text.

    Rows that share an id are fingerprinted again and evaluated by their own text. All other rows are filtered by id.
    """
    should_keep = isnull("doc_id") | (col("doc_id") == col("component_id"))
    groups = materialize(
        near_duplicate_groups(docs, settings).withColumn("stays", should_keep),
        "near-duplicate-groups",
    )
    id_flags = groups.groupBy("doc_id").agg(
        bool_and("stays").alias("stays"), (count("*") > 1).alias("repeated")
    )
    dup_ids, observation = observe_metrics(
        id_flags.filter(~col("stays") | col("repeated")), repeated=count_if("repeated")
    )
    dup_ids = materialize(
        dup_ids.select(struct("doc_id").alias("id"), "repeated"), "near-duplicate-ids"
    )
    wrapped = wrap_input_row(
        docs, id=struct(col("doc_id").cast("bigint").alias("doc_id"))
    )
    unique_docs = unwrap_input_row(wrapped.join(dup_ids, "id", "left_anti"))
    if not observation.get["repeated"]:
        return unique_docs
    shared_id_rows = wrapped.join(
        dup_ids.filter("repeated"), "id", "left_semi"
    ).withColumn("text", col("row.text"))
    retained_keys = (
        groups.filter("stays")
        .select(struct("doc_id").alias("id"), "fingerprint")
        .distinct()
    )
    candidates = with_fingerprints(
        shared_id_rows.dropDuplicates(["id", "text"]), settings
    )
    return unique_docs.union(
        unwrap_input_row(
            candidates.join(retained_keys, ["id", "fingerprint"], "left_semi")
        )
    )
