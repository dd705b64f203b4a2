"""Fit a hierarchical Pitman-Yor bigram model by Gibbs sampling, on a corpus of any size.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
Each table adds a customer to a shared parent restaurant, whose base distribution is uniform over the vocabulary plus
one unknown word. A Gibbs sweep samples the parent's word distribution and an auxiliary gamma variable for each
restaurant's table count. Given these, the seatings of all (context, word) pairs are independent and are resampled.

No restaurant therefore has to fit in a single task. Pairs are sharded by pair hash, which avoids skew from frequent
contexts, and word totals are sharded by word hash. Each sweep is one exchange between pair shards and word shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, zeroifnull

from tonemill.llm.packets import (
    PACKET_SCHEMA,
    Hop,
    answers,
    pack,
    packet_table,
    relay_packets,
    route_replies,
    plan_hops,
    sum_counts_by_key,
    unpack,
)
from tonemill.llm.seating import sample_table_counts, sample_unoccupied_masses
from tonemill.llm.token_blocks import TokenBlock, BigramCounts, merge_bigram_counts
from tonemill.runtime import materialize, temporary_tables

_PAIR_SHARDS_PER_WORD_SHARD = 4
_PAIRS_SCHEMA = "shard bigint, once binary, repeated binary"
_WORDS_SCHEMA = "shard bigint, size bigint, packet binary"
_SEATING_SCHEMA = f"shard bigint, packet binary, customers bigint, tables bigint, mass double, replies array<struct<{PACKET_SCHEMA}>>"


@dataclass(frozen=True)
class PitmanYorSettings:
    """Priors for both levels, the numbers of burn-in and sampling sweeps, and the shard size.

    `fan_out` caps the number of shards that a block or shard sends to. It affects execution only, never the model.
    """

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 1.0
    burn_in: int = 2
    samples: int = 3
    shard_tokens: int = 1_500_000
    fan_out: int = 4_096
    seed: int = 42

    def __post_init__(self):
        priors = (self.discount, self.strength), (
            self.parent_discount,
            self.parent_strength,
        )
        if not all(0 < discount < 1 and strength > 0 for discount, strength in priors):
            raise ValueError(
                "discounts must lie between 0 and 1, and strengths above 0"
            )
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("at least one seating must be sampled")
        if self.fan_out < 2:
            raise ValueError("the fan-out must be at least 2")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, stored as two materialized tables for `look_up`. Only the totals are held on the driver.

    `pairs` holds each pair's customer count minus the discount per table, averaged over the samples. `words` holds
    each word's count and then, per sample, its table count as a context and its customer and table counts in the
    parent. Each sample is XOR-encoded against the previous one, which gives mostly zeros and compresses well.
    """

    settings: PitmanYorSettings
    train_tokens: int
    vocabulary: int
    parent_customers: np.ndarray
    parent_tables: np.ndarray
    pairs: DataFrame
    to_pairs: list[Hop]
    words: DataFrame
    to_words: list[Hop]


@dataclass(frozen=True)
class _Sweep:
    """State after a Gibbs sweep: word shards, their replies to pair shards, and the parent totals and sampled mass."""

    number: int
    seated: DataFrame
    replies: DataFrame
    customers: int
    tables: int
    mass: float


def _cogroup_by_shard(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    return (
        left.groupBy("shard").cogroup(right.groupBy("shard")).applyInArrow(func, schema)
    )


def _apply_per_shard(
    packets: DataFrame,
    num_shards: int,
    empty_packet: bytes,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply `func` to each shard's packets. Every shard also gets an empty packet so that none is skipped."""
    placeholder_df = packets.sparkSession.range(0, num_shards, 1, 1).select(
        "id", lit(0), lit(empty_packet)
    )
    return packets.union(placeholder_df).groupBy("shard").applyInArrow(func, schema)


def _count_pairs(blocks: DataFrame, hops: Sequence[Hop]) -> DataFrame:
    """Count pairs per shard, split into singletons (`once`), which always have one table, and `repeated` pairs."""

    def partition_pairs(hop: Hop, sender: int, pairs: BigramCounts) -> pa.Table:
        partitions = hop.parts(sender, pairs.hashes())
        return packet_table(
            (shard, sender, pack(*pairs.subset(key_slice)))
            for shard, key_slice in partitions
        )

    def merge_packets(packets: pa.Table) -> BigramCounts:
        return merge_bigram_counts(
            [BigramCounts(*unpack(packet)) for packet in packets["packet"]]
        )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packet in zip(batch["block"].to_pylist(), batch["packet"]):
                yield from partition_pairs(
                    hops[0], block, TokenBlock(*unpack(packet)).pairs().merged()
                ).to_batches()

    def aggregate_shard(packets: pa.Table) -> pa.Table:
        pairs = merge_packets(packets)
        singletons = pairs.subset(pairs.counts == 1)
        repeated = pairs.subset(pairs.counts > 1)
        return pa.table(
            {
                "shard": packets["shard"][:1],
                "once": [pack(*singletons)],
                "repeated": [pack(*repeated)],
            }
        )

    first_hop_df = blocks.select("block", "packet").mapInArrow(
        partition_batches, PACKET_SCHEMA
    )
    last_hop_df = relay_packets(
        first_hop_df,
        hops,
        lambda hop, relay, packets: partition_pairs(hop, relay, merge_packets(packets)),
    )[-1]
    empty_packet = pack(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int32))
    return _apply_per_shard(
        last_hop_df, hops[-1].shards, empty_packet, aggregate_shard, _PAIRS_SCHEMA
    )


def _count_words(pairs: DataFrame, hops: Sequence[Hop]) -> DataFrame:
    """Per shard, count each word's occurrences and its distinct pairs as the context and as the next token."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packet in zip(
                2 * batch["shard"].to_pylist(), [*batch["once"], *batch["repeated"]]
            ):
                shard_pairs = BigramCounts(*unpack(packet))
                sums = np.vstack(
                    [
                        shard_pairs.sums_by_word(shard_pairs.counts)[1],
                        shard_pairs.sums_by_word(),
                    ]
                )
                yield from hops[0].deal(shard, shard_pairs.words, sums).to_batches()

    def aggregate_shard(packets: pa.Table) -> pa.Table:
        words, totals = sum_counts_by_key(packets)
        return pa.table(
            {
                "shard": packets["shard"][:1],
                "size": [len(words)],
                "packet": [pack(words, totals)],
            }
        )

    empty_packet = pack(np.zeros(0, np.uint64), np.zeros((3, 0), np.int64))
    return _apply_per_shard(
        relay_packets(pairs.mapInArrow(partition_batches, PACKET_SCHEMA), hops)[-1],
        hops[-1].shards,
        empty_packet,
        aggregate_shard,
        _WORDS_SCHEMA,
    )


def _make_pair_sampler(
    settings: PitmanYorSettings, prev_sweep: _Sweep
) -> Callable[[int, BigramCounts, pa.Table], np.ndarray]:
    """Return a deterministic function that samples a shard's table counts from the replies of `prev_sweep`."""
    sweep_number = prev_sweep.number
    mass = prev_sweep.mass

    def sample_tables(shard: int, pairs: BigramCounts, replies: pa.Table) -> np.ndarray:
        if not len(pairs.counts):
            return pairs.counts
        aux_gamma, weights = answers(
            replies.filter(pc.field("sweep") == sweep_number)
        ).astype(float)
        rates = (
            settings.discount * aux_gamma[pairs.contexts] * weights[pairs.dishes] / mass
        )
        rng = np.random.default_rng([settings.seed, sweep_number, shard, 1])
        return sample_table_counts(pairs.counts, rates, settings.discount, rng)

    return sample_tables


def _seat_pairs(
    pairs: DataFrame, settings: PitmanYorSettings, prev_sweep: _Sweep | None, hop: Hop
) -> DataFrame:
    """Sample each pair's tables beyond the first (initially none) and send the per-word sums to the word shards."""
    sampler = prev_sweep and _make_pair_sampler(settings, prev_sweep)

    def count_extra_tables(pair_shard: pa.Table, replies: pa.Table) -> pa.Table:
        shard = pair_shard["shard"][0].as_py()
        repeated = BigramCounts(*unpack(pair_shard["repeated"][0]))
        extra_tables = (
            sampler(shard, repeated, replies) - 1
            if sampler
            else np.zeros(len(repeated.counts))
        )
        return hop.deal(shard, repeated.words, repeated.sums_by_word(extra_tables))

    replies = (
        prev_sweep.replies if prev_sweep else pairs.sparkSession.range(0).toDF("shard")
    )
    return _cogroup_by_shard(
        pairs.select("shard", "repeated"), replies, count_extra_tables, PACKET_SCHEMA
    )


def _seat_parent(
    words: DataFrame,
    table_counts: DataFrame,
    settings: PitmanYorSettings,
    sweep_number: int,
    rate: float,
) -> DataFrame:
    """Sum the table counts, resample the parent's seating, and reply to each sender with the next sweep's draws."""

    def sample_shard(word_shard: pa.Table, count_packets: pa.Table) -> pa.Table:
        shard, (hashes, totals) = word_shard["shard"][0].as_py(), unpack(
            word_shard["packet"][0]
        )
        indices_by_sender = {}
        for sender, packet in zip(
            count_packets["sender"].to_pylist(), count_packets["packet"]
        ):
            sender_hashes, extra_tables = unpack(packet)
            indices_by_sender[sender] = hashes.searchsorted(sender_hashes)
            totals[1:, indices_by_sender[sender]] += extra_tables
        _, context_tables, customers = totals
        rng = np.random.default_rng([settings.seed, sweep_number, shard, 2])
        rates = np.full(len(hashes), rate)
        tables = sample_table_counts(customers, rates, settings.parent_discount, rng)
        aux_gamma = rng.gamma(settings.strength / settings.discount + context_tables)
        weights = rng.gamma(customers - settings.parent_discount * tables)
        weights += sample_unoccupied_masses(
            len(hashes), rate, settings.parent_discount, rng
        )
        draws = np.array([aux_gamma, weights], np.float32)
        replies = packet_table(
            (sender, shard, pack(draws[:, indices]))
            for sender, indices in indices_by_sender.items()
        )
        replies_column = pa.array(
            [replies.to_pylist()], pa.list_(pa.struct(replies.schema))
        )
        sums = {
            "customers": [customers.sum()],
            "tables": [tables.sum()],
            "mass": [weights.sum()],
        }
        packet = pack(np.array([context_tables, customers, tables]))
        return pa.table(
            {"shard": [shard], "packet": [packet], **sums, "replies": replies_column}
        )

    return _cogroup_by_shard(words, table_counts, sample_shard, _SEATING_SCHEMA)


def _build_pair_table(
    pairs: DataFrame, settings: PitmanYorSettings, prev_sweeps: list[_Sweep]
) -> DataFrame:
    samplers = [_make_pair_sampler(settings, sweep) for sweep in prev_sweeps]

    def average_samples(pair_shard: pa.Table, replies: pa.Table) -> pa.Table:
        shard = pair_shard["shard"][0].as_py()
        singletons, repeated = (
            BigramCounts(*unpack(pair_shard[name][0])) for name in ("once", "repeated")
        )
        tables = np.concatenate(
            [
                singletons.counts,
                np.mean(
                    [sampler(shard, repeated, replies) for sampler in samplers], axis=0
                ),
            ]
        )
        weights = (
            np.concatenate([singletons.counts, repeated.counts])
            - settings.discount * tables
        )
        hashes, order = np.unique(
            np.concatenate([singletons.hashes(), repeated.hashes()]), return_index=True
        )
        return packet_table(
            [(shard, shard, pack(hashes, weights[order].astype(np.float32)))]
        )

    return _cogroup_by_shard(
        pairs,
        reduce(DataFrame.union, [sweep.replies for sweep in prev_sweeps]),
        average_samples,
        PACKET_SCHEMA,
    )


def _build_word_table(words: DataFrame, samples: list[_Sweep]) -> DataFrame:
    def stack_samples(word_shard: pa.Table, shard_seatings: pa.Table) -> pa.Table:
        shard, (hashes, totals) = word_shard["shard"][0].as_py(), unpack(
            word_shard["packet"][0]
        )
        seatings = [
            unpack(packet)[0] for packet in shard_seatings.sort_by("sweep")["packet"]
        ]
        values = np.vstack(
            [
                totals[0],
                *(previous ^ current for previous, current in pairwise([0, *seatings])),
            ]
        )
        return packet_table([(shard, shard, pack(hashes, values))])

    seating_dfs = [
        sweep.seated.select("shard", "packet", lit(sweep.number).alias("sweep"))
        for sweep in samples
    ]
    return _cogroup_by_shard(
        words, reduce(DataFrame.union, seating_dfs), stack_samples, PACKET_SCHEMA
    )


def fit_language_model(
    blocks: DataFrame, settings: PitmanYorSettings = PitmanYorSettings()
) -> LanguageModel:
    """Fit the model on every token in the training blocks from `tokenize`, without pruning or deduplication.

    The result depends only on the texts and settings, not on the input partitioning. With no training tokens, the
    model contains only the unknown word, with probability 1.
    """
    train_df = blocks.filter("training")
    num_tokens = train_df.agg(zeroifnull(F.sum("n_tokens"))).first()[0]
    num_word_shards = max(
        math.ceil(num_tokens / settings.shard_tokens / _PAIR_SHARDS_PER_WORD_SHARD), 2
    )
    word_hops = plan_hops(num_word_shards, settings.fan_out)
    pair_hops = plan_hops(
        num_word_shards * _PAIR_SHARDS_PER_WORD_SHARD, settings.fan_out
    )
    rng = np.random.default_rng(settings.seed)
    with temporary_tables(blocks.sparkSession, "seatings") as materialize_temp:
        pairs = materialize_temp(_count_pairs(train_df, pair_hops))
        words = materialize_temp(_count_words(pairs, word_hops))
        vocab_size = words.agg(F.sum("size")).first()[0]
        sweeps, prev_sweep = [], None
        for sweep_number in range(1 + settings.burn_in + settings.samples):
            tables = prev_sweep.tables if prev_sweep else vocab_size
            aux_gamma = rng.gamma(
                settings.parent_strength / settings.parent_discount + tables
            )
            rate = settings.parent_discount * aux_gamma / (vocab_size + 1)
            table_count_dfs = relay_packets(
                _seat_pairs(pairs, settings, prev_sweep, word_hops[0]), word_hops
            )
            seating_df = materialize_temp(
                _seat_parent(words, table_count_dfs[-1], settings, sweep_number, rate)
            )
            replies = route_replies(
                table_count_dfs, seating_df.select(inline("replies"))
            ).withColumn("sweep", lit(sweep_number))
            if len(table_count_dfs) > 1:
                # Truncate the lineage: relayed replies depend on the table counts, and so on every earlier sweep.
                replies = materialize_temp(replies)
            customers, tables, mass = seating_df.agg(
                *map(F.sum, ["customers", "tables", "mass"])
            ).first()
            (unknown_word_mass,) = sample_unoccupied_masses(
                1, rate, settings.parent_discount, rng
            )
            prev_sweep = _Sweep(
                sweep_number,
                seating_df,
                replies,
                customers,
                tables,
                mass + unknown_word_mass,
            )
            sweeps.append(prev_sweep)
        samples = sweeps[-settings.samples :]
        pair_table = materialize(
            _build_pair_table(pairs, settings, sweeps[-settings.samples - 1 : -1]),
            "model-pairs",
        )
        word_table = materialize(_build_word_table(words, samples), "model-words")
    totals = np.array([(sweep.customers, sweep.tables) for sweep in samples]).T
    return LanguageModel(
        settings,
        num_tokens,
        vocab_size,
        *totals,
        pair_table,
        pair_hops,
        word_table,
        word_hops,
    )
