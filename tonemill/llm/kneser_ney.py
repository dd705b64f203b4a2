"""Character n-gram models with interpolated Kneser-Ney smoothing, stored as sorted arrays of hashes.

Each n-gram is a column of code points in reverse order, so its first k rows are the k-gram that it backs off to.
"""

from __future__ import annotations

import io
import sys
import unicodedata
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tonemill.llm.batches import (
    sizes_to_offsets,
    lookup_sorted,
    representative_indices,
    segment_sums,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(ngrams.shape[1], np.uint64)
    for code_points in ngrams:
        hashes += code_points
        hashes *= _HASH_MULTIPLIER
    return hashes


def _normalize_code_point(code_point: int) -> int:
    return (
        ord(chr(code_point).lower()[0])
        if unicodedata.category(chr(code_point))[0] in "LM"
        else _SPACE
    )


class NGrams(NamedTuple):
    """A batch's distinct n-grams, the index of the n-gram ending at each character, and each text's offsets."""

    distinct: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray


def extract_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract n-grams after lowercasing and collapsing each run of non-letter, non-mark characters to one space."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
    raw_offsets = sizes_to_offsets([len(text) + 1 for text in strings])
    alphabet = np.flatnonzero(np.bincount(code_points)).tolist()
    normalization_table = np.zeros(alphabet[-1] + 1, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    normalization_table[alphabet], is_letter[alphabet] = [
        _normalize_code_point(c) for c in alphabet
    ], [chr(c).isalpha() for c in alphabet]
    normalized = normalization_table.take(code_points)
    in_word = normalized != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    offsets = sizes_to_offsets(segment_sums(keep_mask, raw_offsets))

    ngrams = np.empty((order, offsets[-1]), np.uint32)
    ngrams[0] = normalized[keep_mask]
    for lag in range(1, order):
        ngrams[lag, 1:] = ngrams[lag - 1, :-1]
        ngrams[lag, offsets[offsets < offsets[-1]]] = _SPACE
    encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy().astype(np.int64)
    distinct = ngrams[:, representative_indices(ngram_indices, len(encoded.dictionary))]
    return NGrams(
        distinct,
        ngram_indices,
        offsets,
        np.logical_or.reduceat(is_letter.take(code_points), raw_offsets[:-1]),
    )


class _NGramLevel(NamedTuple):
    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    passed_on: np.ndarray


class CharacterModel(NamedTuple):
    """Character model for a single language, with one level per n-gram order."""

    levels: list[_NGramLevel]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model from the distinct highest-order n-grams and their counts.

        Lower orders use continuation counts (the number of distinct preceding characters). Each order has its own
        absolute discount, estimated from the numbers of n-grams with counts of one and two.
        """
        levels = []
        for order in range(len(ngrams), 0, -1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
            contexts, context_indices = np.unique(
                _hash_ngrams(ngrams[1:order]), return_inverse=True
            )
            context_totals = np.bincount(context_indices, counts)
            keys, sort_indices = np.unique(
                _hash_ngrams(ngrams[:order]), return_index=True
            )
            discounted_probs = ((counts - discount) / context_totals[context_indices])[
                sort_indices
            ]
            levels.insert(
                0,
                _NGramLevel(
                    keys,
                    discounted_probs,
                    contexts,
                    discount * np.bincount(context_indices) / context_totals,
                ),
            )
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams[: order - 1]), return_index=True, return_counts=True
            )
            ngrams = ngrams[:, first_indices]
        return cls(levels)

    def to_packet(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, *chain(*self.levels))
        return buffer.getvalue()

    @classmethod
    def from_packet(cls, payload: pa.Scalar) -> CharacterModel:
        arrays = list(np.load(io.BytesIO(payload.as_py())).values())
        num_fields = len(_NGramLevel._fields)
        return cls(
            [
                _NGramLevel(*arrays[start : start + num_fields])
                for start in range(0, len(arrays), num_fields)
            ]
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's final character given its context."""
        probs = np.full(ngrams.shape[1], 1 / (sys.maxunicode + 1))
        for order, level in enumerate(self.levels, 1):
            probs *= lookup_sorted(
                level.contexts, level.passed_on, _hash_ngrams(ngrams[1:order]), 1
            )
            probs += lookup_sorted(
                level.grams, level.discounted, _hash_ngrams(ngrams[:order])
            )
        return probs

    def cross_entropies(self, ngrams: NGrams) -> np.ndarray:
        """Return each text's cross-entropy in bits per character, or 0 if it is empty after normalization."""
        bits = -np.log2(self.probabilities(ngrams.distinct))
        return segment_sums(bits.take(ngrams.slots), ngrams.bounds) / np.maximum(
            np.diff(ngrams.bounds), 1
        )
