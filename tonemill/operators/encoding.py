"""Build vocabularies and encode texts as fixed-length token id sequences."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
)

from tonemill.errors import DataError
from tonemill.functions.text import tokens
from tonemill.parallelism import repartition_if_small, task_slots

PAD, UNKNOWN, START, END = range(4)
FIRST_TOKEN_ID = 4

SEQUENCE_LENGTH = 128
VOCABULARY_SIZE = 30_000
MAX_VOCABULARY_SIZE = 2_000_000
MERGED_CANDIDATES = 5_000_000


def build_vocabulary(
    rows: DataFrame, text: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the top `size` tokens of the untruncated texts, assigning `token_id` by frequency, then code point order.

    Each task emits only its top `size` tokens. With many tasks that is still too much to merge in one partition, so
    tokens are first filtered by a minimum frequency derived from a histogram of the counts.
    """
    if not 0 < size <= MAX_VOCABULARY_SIZE:
        raise ValueError(f"a vocabulary holds 1 to {MAX_VOCABULARY_SIZE} tokens")
    order = [desc("occurrences"), "token"]
    words = repartition_if_small(rows.select(text)).select(
        explode(tokens(text)).alias("token")
    )
    counts = words.groupBy("token").agg(count("*").alias("occurrences"))
    if size * task_slots(rows.sparkSession) > MERGED_CANDIDATES:
        more_frequent = F.sum("count").over(Window.orderBy(order[0])) - col("count")
        histogram = (
            counts.groupBy("occurrences")
            .count()
            .withColumn("reached", more_frequent < size)
            .filter("reached")
        )
        counts = counts.filter(
            col("occurrences") >= histogram.agg(F.min("occurrences")).scalar()
        )
    token_id = row_number().over(Window.orderBy(*order)) + (FIRST_TOKEN_ID - 1)
    return counts.orderBy(*order).limit(size).withColumn("token_id", token_id)


def pad_sequence(
    ids: Column, length: int, start: int = START, end: int = END, pad: int = PAD
) -> dict[str, Column]:
    """Return `input_ids` and `attention_mask`, truncated or padded to `length` including the start and end tokens."""
    if length < 2:
        raise ValueError("a sequence needs room for its start and end markers")
    pad_len = greatest(length - 2 - F.size(ids), lit(0))
    unpadded = concat(lit([start]), F.slice(ids, 1, length - 2), lit([end]))
    return {
        "input_ids": concat(unpadded, array_repeat(lit(pad), pad_len)),
        "attention_mask": concat(
            array_repeat(lit(1), length - pad_len), array_repeat(lit(0), pad_len)
        ),
    }


def encode_texts(
    rows: DataFrame, text: str, vocabulary: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Replace the text column with `input_ids` (START, the leading tokens, END, then PAD) and `attention_mask`.

    Ids are looked up in an Arrow hash table, which needs no shuffle. Spark map lookups are linear scans, and a join
    would have to shuffle every token to reassemble the rows.
    """
    sequence_columns = pad_sequence(col("_ids"), length)
    entries = (
        vocabulary.select("token", "token_id").limit(MAX_VOCABULARY_SIZE + 1).toArrow()
    )
    if len(entries) > MAX_VOCABULARY_SIZE:
        raise DataError(f"a vocabulary holds at most {MAX_VOCABULARY_SIZE} tokens")
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in entries.columns]
    )

    @arrow_udf("array<int>")
    def token_ids(token_lists: pa.Array) -> pa.Array:
        vocab_tokens, vocab_ids = broadcast_vocab.value
        flat_ids = vocab_ids.take(
            pc.index_in(token_lists.values, vocab_tokens)
        ).fill_null(UNKNOWN)
        return pa.ListArray.from_arrays(token_lists.offsets, flat_ids)

    encoded = repartition_if_small(rows).withColumn(
        "_ids", token_ids(F.slice(tokens(text), 1, length - 2))
    )
    return encoded.withColumns(sequence_columns).drop("_ids", text)
