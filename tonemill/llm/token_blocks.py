"""Tokenize a corpus into blocks of hashed tokens and count their bigrams.

A text's tokens are its ASCII-lowercased words plus one end-of-text marker. Tokens are identified by their 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tonemill.llm.batches import (
    sizes_to_offsets,
    balanced_slices,
    representative_indices,
    split_words,
)
from tonemill.llm.columns import sanitize_text
from tonemill.llm.packets import pack
from tonemill.runtime import materialize

BLOCK_BYTES = 10 << 20

_PAIR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BigramCounts(NamedTuple):
    """Bigram counts. `contexts` (first tokens) and `dishes` (next tokens) index into the sorted hashes in `words`."""

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.words[self.contexts] * _PAIR_MULTIPLIER + self.words[self.dishes]

    def merged(self) -> BigramCounts:
        """Sum the counts of duplicate bigrams and sort the result by bigram hash."""
        hashes, inverse = np.unique(self.hashes(), return_inverse=True)
        indices = representative_indices(inverse, len(hashes))
        return BigramCounts(
            self.words,
            self.contexts[indices],
            self.dishes[indices],
            np.bincount(inverse, self.counts).astype(np.int64),
        )

    def subset(self, selection: np.ndarray | slice) -> BigramCounts:
        """Return the selected bigrams, dropping unused words from the vocabulary."""
        used_words, indices = np.unique(
            np.concatenate([self.contexts[selection], self.dishes[selection]]),
            return_inverse=True,
        )
        return BigramCounts(
            self.words[used_words],
            *np.split(indices.astype(np.int32), 2),
            self.counts[selection],
        )

    def sums_by_word(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum `values` (ones by default) by context token in row 0 and by next token in row 1."""
        sums = [
            np.bincount(word_indices, values, len(self.words))
            for word_indices in (self.contexts, self.dishes)
        ]
        return np.array(sums, np.int64)


def merge_bigram_counts(parts: Sequence[BigramCounts]) -> BigramCounts:
    """Merge partial bigram counts over a combined vocabulary."""
    words, contexts, next_tokens, counts = map(np.concatenate, zip(*parts))
    vocabulary, indices = np.unique(words, return_inverse=True)
    offsets = np.repeat(
        sizes_to_offsets([len(part.words) for part in parts])[:-1],
        [len(part.counts) for part in parts],
    )
    return BigramCounts(
        vocabulary, indices[contexts + offsets], indices[next_tokens + offsets], counts
    ).merged()


class TokenBlock(NamedTuple):
    """Tokenized texts. `tokens` indexes into the sorted hashes in `words`; `bounds` holds each text's token offsets."""

    words: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    def pairs(self) -> BigramCounts:
        """Return one bigram per token. A text's first token has the end-of-text marker as its context."""
        return BigramCounts(
            self.words,
            np.roll(self.tokens, 1),
            self.tokens,
            np.ones(len(self.tokens), np.int8),
        )


def _build_block(texts: pa.Array) -> TokenBlock:
    encoded, offsets = split_words(pc.ascii_lower(texts))
    encoded = encoded.dictionary_encode()
    pa.default_memory_pool().release_unused()
    vocabulary = [
        *encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        b"",
    ]
    hashes, indices = np.unique(
        np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64),
        return_inverse=True,
    )
    tokens = np.insert(encoded.indices.to_numpy(), offsets[1:], len(vocabulary) - 1)
    return TokenBlock(
        hashes, indices.astype(np.int32)[tokens], offsets + np.arange(len(offsets))
    )


def tokenize(
    docs: DataFrame, training: Column | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Materialize blocks of whole texts: `block`, `training`, `doc_ids`, `n_tokens` and `packet` (a packed TokenBlock).

    `training` flags the training documents. It defaults to all of them, and null counts as false. Each row is treated
    as a separate document, regardless of its `doc_id`.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for flag in (False, True):
                indices = np.flatnonzero(
                    batch["training"].to_numpy(zero_copy_only=False) == flag
                )
                for chunk in balanced_slices(sizes[indices], block_bytes):
                    block = _build_block(batch["text"].take(indices[chunk]))
                    ids = batch["doc_id"].take(indices[chunk])
                    doc_ids = pa.ListArray.from_arrays([0, len(ids)], ids)
                    columns = [[flag], doc_ids, [len(block.tokens)], [pack(*block)]]
                    yield pa.record_batch(
                        columns, names=["training", "doc_ids", "n_tokens", "packet"]
                    )

    is_training = lit(True) if training is None else coalesce(training, lit(False))
    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        is_training.alias("training"),
    )
    blocks = texts.mapInArrow(
        tokenize_batches,
        "training boolean, doc_ids array<bigint>, n_tokens bigint, packet binary",
    )
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )
