"""Text statistics used by the quality rules. Words are split on ASCII whitespace and compared exactly."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonemill.llm.batches import byte_view, segment_ids, segment_sums, split_words

SYMBOLS = "#*$%&|<>"

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": f"characters out of {SYMBOLS}",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words within a run of three that occurs twice or more, its first occurrence included",
    "n_lines": "lines that hold a word",
    "n_top_word": "occurrences of the most frequent word",
    "n_punctuation": "ASCII punctuation marks and signs",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
}

_BYTE_CLASSES = {
    "word_chars": [
        value
        for value in range(256)
        if value >> 6 != 0b10 and chr(value) not in string.whitespace
    ],
    "n_symbols": list(SYMBOLS.encode()),
    "n_punctuation": list(string.punctuation.encode()),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
}


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as dense integer codes, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _factorize(first << 32 | second)


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = byte_view(texts)
    histograms = np.bincount(
        segment_ids(bounds) << 8 | data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    return {
        name: histograms[:, byte_values].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, bounds = split_words(texts)
    text_ids = segment_ids(bounds)
    word_ids = _factorize_pairs(text_ids, _factorize(words))
    # The same word has a different id in each text, so a trigram spanning two texts is never counted as repeated.
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, text_ids, np.bincount(word_ids)[word_ids])
    return {
        "n_words": np.diff(bounds),
        "n_repeat_words": segment_sums(is_repeated, bounds),
        "n_top_word": max_counts,
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_ids = segment_ids(lines_per_text.offsets.to_numpy())[is_nonblank]
    distinct_line_text_ids = (
        np.unique(text_ids << 32 | _factorize(lines)[is_nonblank]) >> 32
    )
    counts = np.bincount(text_ids, minlength=len(texts))
    return {
        "n_lines": counts,
        "n_dup_lines": counts
        - np.bincount(distinct_line_text_ids, minlength=len(texts)),
    }


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all STATISTICS over each full text."""
    return {**_character_counts(texts), **_word_counts(texts), **_line_counts(texts)}
