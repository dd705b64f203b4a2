"""Encode texts as subword ids using a pretrained model's WordPiece vocabulary.

Texts are split into words in the JVM. Each task tokenizes the distinct words of a batch once and maps the results
back to their occurrences with Arrow, so tokenization needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    avg,
    col,
    count,
    size,
    try_divide,
    zeroifnull,
)

from tonemill.errors import DataError
from tonemill.functions.text import tokens
from tonemill.operators.encoding import (
    MAX_VOCABULARY_SIZE,
    SEQUENCE_LENGTH,
    pad_sequence,
)
from tonemill.parallelism import repartition_if_small
from tonemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# WordPiece special tokens for start of sequence, end of sequence and padding.
_MARKERS = ("[CLS]", "[SEP]", "[PAD]")
_WORD_CACHE_SIZE = 1 << 17


@dataclass(frozen=True, eq=False)
class WordPieceVocabulary:
    """A WordPiece vocabulary. `ids` maps each subword to its id; continuation subwords start with `prefix`."""

    ids: dict[str, int]
    prefix: str
    longest_word: int
    unknown: int
    markers: tuple[int, int, int]

    def cut(self, word: str) -> list[int]:
        """Tokenize a word by greedy longest-match-first. If that fails, the whole word maps to the unknown token."""
        if len(word) > self.longest_word:
            return [self.unknown]
        subword_ids, prefix = [], ""
        while word:
            match_length = next(
                (n for n in range(len(word), 0, -1) if prefix + word[:n] in self.ids), 0
            )
            if not match_length:
                return [self.unknown]
            subword_ids.append(self.ids[prefix + word[:match_length]])
            word, prefix = word[match_length:], self.prefix
        return subword_ids


def read_word_pieces(tokenizer_json: bytes) -> WordPieceVocabulary:
    """The vocabulary of a `tokenizer.json`. Its size is checked, since every task gets a copy."""
    try:
        model = json.loads(tokenizer_json)["model"]
        ids = model["vocab"]
        settings = (
            model["continuing_subword_prefix"],
            model["max_input_chars_per_word"],
        )
        vocab = WordPieceVocabulary(
            ids,
            *settings,
            ids[model["unk_token"]],
            tuple(ids[token] for token in _MARKERS),
        )
    except (KeyError, TypeError, ValueError) as error:
        raise DataError(f"the file holds no WordPiece tokenizer: {error!r}") from error
    if len(ids) > MAX_VOCABULARY_SIZE:
        raise DataError(f"a vocabulary holds at most {MAX_VOCABULARY_SIZE} pieces")
    return vocab


def encode_subwords(
    df: DataFrame,
    text_col: str,
    vocab: WordPieceVocabulary,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Replace the text column with `input_ids` and `attention_mask`, truncated or padded to `length`.

    The subwords are wrapped in start and end tokens. `pieces` and `unknown_pieces` count subwords before truncation.
    Words are the alphanumeric runs of the lowercased text. A text that is null or has no words is encoded as special
    tokens only.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vars(vocab))

    @arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = lru_cache(_WORD_CACHE_SIZE)(
            WordPieceVocabulary(**broadcast_vocab.value).cut
        )
        for batch in batches:
            words = batch.values.dictionary_encode()
            per_word = pa.array(
                map(tokenize, words.dictionary.to_pylist()), pa.list_(pa.int32())
            ).take(words.indices)
            yield pa.ListArray.from_arrays(
                per_word.offsets.take(batch.offsets), per_word.values
            )

    ids = col("_ids")
    num_subwords = size("_ids").cast("bigint")
    count_cols = {
        "pieces": num_subwords,
        "unknown_pieces": num_subwords - size(array_remove(ids, vocab.unknown)),
    }
    tokenized = repartition_if_small(df).withColumn(
        "_ids", encode_words(tokens(text_col))
    )
    return tokenized.withColumns(
        pad_sequence(ids, length, *vocab.markers) | count_cols
    ).drop("_ids", text_col)


def subword_coverage(
    encoded: DataFrame, group_cols: Sequence[str], length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each group's text count, subword count, unknown subword rate and text truncation rate."""
    return encoded.groupBy(*group_cols).agg(
        count("*").alias("texts"),
        F.sum("pieces").alias("pieces"),
        zeroifnull(try_divide(F.sum("unknown_pieces"), F.sum("pieces"))).alias(
            "unknown_share"
        ),
        avg((col("pieces") > length - 2).cast("int")).alias("cut_off_share"),
    )
