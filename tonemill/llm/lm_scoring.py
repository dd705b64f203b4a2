"""Score texts with a sharded language model. The model grows with its corpus, so it is never broadcast.

Each block looks up each of its distinct words and bigrams once in the model's shards, then scores its texts locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tonemill.llm.batches import segment_sums
from tonemill.llm.packets import PACKET_SCHEMA, Hop, answers, look_up, unpack
from tonemill.llm.pitman_yor import LanguageModel
from tonemill.llm.token_blocks import TokenBlock
from tonemill.runtime import materialize

_SCORES_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


def _looked_up(
    blocks: DataFrame,
    get_keys: Callable[[TokenBlock], np.ndarray],
    table: DataFrame,
    hops: Sequence[Hop],
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, packet in zip(batch["block"].to_pylist(), batch["packet"]):
                yield from hops[0].deal(
                    block_id, get_keys(TokenBlock(*unpack(packet)))
                ).to_batches()

    return look_up(
        blocks.select("block", "packet").mapInArrow(build_requests, PACKET_SCHEMA),
        table,
        hops,
    )


def _distinct_pairs(block: TokenBlock) -> np.ndarray:
    hashes = np.sort(block.pairs().hashes())
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def score_texts(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `training`, `n_tokens`, `n_known` and three scores per document in the blocks from `tokenize`.

    `score` is the log10 probability of the text, with each token's probability averaged over the sampled Pitman-Yor
    seating arrangements, and `perplexity` is derived from it. `unigram_score` is the log10 probability under a
    unigram baseline with add-0.5 smoothing over the vocabulary plus one unknown word. `n_known` counts the tokens
    seen in training. A null or empty text is scored as a single end-of-text token.
    """
    prior = model.settings
    train_tokens = model.train_tokens
    vocab_size = model.vocabulary + 1
    total_customers = model.parent_customers[:, None]
    total_tables = model.parent_tables[:, None]

    def score_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = TokenBlock(*unpack(block_table["packet"][0]))
        bigrams = block.pairs()
        word_stats, weights = (
            answers(responses.filter(pc.field("about") == kind))
            for kind in ("words", "pairs")
        )
        bigram_weights = weights[np.unique(bigrams.hashes(), return_inverse=True)[1]]
        counts = word_stats[0]
        seatings = word_stats[1:].reshape(prior.samples, 3, -1)
        context_tables, customers, tables = np.bitwise_xor.accumulate(
            seatings, out=seatings
        ).swapaxes(0, 1)
        base_mass = (
            prior.parent_strength + prior.parent_discount * total_tables
        ) / vocab_size
        parent_probs = (customers - prior.parent_discount * tables + base_mass) / (
            prior.parent_strength + total_customers
        )
        backoff_mass = prior.strength + prior.discount * context_tables
        backoff = sum(
            mass[bigrams.contexts] * prob[bigrams.dishes]
            for mass, prob in zip(backoff_mass, parent_probs)
        )
        token_probs = (bigram_weights + backoff / len(parent_probs)) / (
            prior.strength + counts[bigrams.contexts]
        )
        unigram_log_probs = np.log10((counts + 0.5) / (train_tokens + 0.5 * vocab_size))
        return pa.table(
            {
                "doc_id": block_table["doc_ids"][0].values,
                "training": pa.repeat(
                    block_table["training"][0], len(block.bounds) - 1
                ),
                "n_tokens": np.diff(block.bounds),
                "n_known": segment_sums((counts > 0)[block.tokens], block.bounds),
                "unigram_score": segment_sums(
                    unigram_log_probs[block.tokens], block.bounds
                ),
                "score": segment_sums(np.log10(token_probs), block.bounds),
            }
        )

    # Bigram requests are the largest shuffle. Materialize their small responses to free it before the next shuffle.
    bigram_responses = materialize(
        _looked_up(blocks, _distinct_pairs, model.pairs, model.to_pairs), "pair-weights"
    )
    word_responses = _looked_up(
        blocks, lambda block: block.words, model.words, model.to_words
    )
    responses = bigram_responses.withColumn("about", lit("pairs")).union(
        word_responses.withColumn("about", lit("words"))
    )
    scored = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
