"""Search posts for any number of literal phrases using Aho-Corasick automata.

An automaton finds all of its phrases, including overlapping ones, in a single pass over a text. The `pyahocorasick`
package is required only on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    desc,
    desc_nulls_last,
    explode,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    transform,
    xxhash64,
)

from tonemill.operators.numbering import number_by_sort
from tonemill.operators.rows import filter_time_range
from tonemill.parallelism import repartition_if_small
from tonemill.runtime import materialize

# Approximate bytes of phrases per automaton. The automaton itself uses about 50 times as much memory.
AUTOMATON_BYTES = 2 << 20

# Maximum rank for which Spark also applies a window group limit before the shuffle.
_WINDOW_RESULTS = 1_000


def topic_phrases(topic_tags: DataFrame) -> DataFrame:
    """Return one `phrase` row for each topic's name and for each of its tags, without the leading '#'."""
    tags = transform("tags", lambda tag: regexp_replace(tag, r"\A#", ""))
    return topic_tags.select(
        "topic", explode(array_prepend(tags, col("topic"))).alias("phrase")
    )


def _match_phrases(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Scan the posts with a single automaton. Matches are materialized so the phrase broadcast can be destroyed."""
    broadcast_phrases = posts.sparkSession.sparkContext.broadcast(
        phrases.toArrow()["phrase"]
    )

    @arrow_udf("array<string>")
    def find_phrases(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in broadcast_phrases.value.to_pylist():
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()
        for batch in batches:
            texts = batch.dictionary_encode()
            hits_per_text = (
                automaton.iter(text) if len(automaton) else ()
                for text in texts.dictionary.to_pylist()
            )
            matches = pa.array(
                [list({phrase for _, phrase in hits}) for hits in hits_per_text],
                pa.list_(pa.string()),
            )
            yield matches.take(texts.indices)

    try:
        matched = repartition_if_small(posts).withColumn(
            "phrase", explode(find_phrases(lower(make_valid_utf8("text"))))
        )
        return materialize(matched.drop("text").distinct(), "phrase-matches")
    finally:
        broadcast_phrases.destroy()


def phrase_matches(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per post and matching `phrase`, dropping `text`. Both are lowercased before matching.

    Phrases are literal and also match inside words. Null and empty ones are skipped, and a null text matches nothing.
    If the phrases exceed AUTOMATON_BYTES, they are hash-partitioned into several automata, each scanning all posts.
    """
    normalized = (
        phrases.select(lower("phrase").alias("phrase"))
        .filter(col("phrase") != "")
        .distinct()
    )
    (total_bytes,) = normalized.agg(F.sum(octet_length("phrase"))).first()
    num_buckets = math.ceil((total_bytes or 1) / AUTOMATON_BYTES)
    buckets = (
        normalized.filter(pmod(xxhash64("phrase"), lit(num_buckets)) == i)
        for i in range(num_buckets)
    )
    return reduce(
        DataFrame.union, (_match_phrases(posts, bucket) for bucket in buckets)
    )


def search_phrases(
    feed: DataFrame,
    phrases: DataFrame,
    since: datetime | None = None,
    until: datetime | None = None,
    max_results: int | None = None,
) -> DataFrame:
    """Return the posts in [`since`, `until`) that contain each phrase, with a 1-based `result_no`.

    Results are ordered by time descending, nulls last, then by id descending. With a large limit or none, they are
    numbered using a range-partitioned sort, which spreads the matches of a very common phrase over many tasks.
    """
    if max_results is not None and max_results < 1:
        raise ValueError("a search returns at least one post per phrase")
    posts = filter_time_range(feed, "created_at", since, until).select(
        "post_id", "created_at", "text"
    )
    matches = phrase_matches(posts, phrases)
    latest_first = [desc_nulls_last("created_at"), desc("post_id")]
    if max_results and max_results <= _WINDOW_RESULTS:
        phrase_window = Window.partitionBy("phrase").orderBy(latest_first)
        ranked = matches.withColumn("result_no", row_number().over(phrase_window))
    else:
        ranked = number_by_sort(matches, latest_first, "result_no", within=["phrase"])
    results = ranked.filter(col("result_no") <= max_results) if max_results else ranked
    return results.select(
        "phrase", "post_id", "created_at", col("result_no").cast("bigint")
    )
