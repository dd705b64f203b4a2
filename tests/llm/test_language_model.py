import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import make_dataframe, rows
from tonemill.llm import queries
from tonemill.llm.lm_scoring import score_texts
from tonemill.llm.packets import Hop, pack, plan_hops, unpack
from tonemill.llm.pitman_yor import PitmanYorSettings, fit_language_model
from tonemill.llm.seating import (
    crowd_tables,
    sample_table_counts,
    sample_unoccupied_masses,
)
from tonemill.llm.stirling import log_stirling_table, log_stirling_at
from tonemill.llm.token_blocks import tokenize

FAST_SETTINGS = PitmanYorSettings(burn_in=0, samples=1)


def tokens(text: str | None) -> list[str]:
    return [*words(text, lower=True), ""]


def baseline(text: str | None, counts: Counter, total: int) -> tuple:
    token_counts = [counts[token] for token in tokens(text)]
    score = math.fsum(
        math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for count in token_counts
    )
    return (
        len(token_counts),
        sum(count > 0 for count in token_counts),
        pytest.approx(score, rel=1e-10),
    )


def test_packets_round_trip_and_shards_cover_all_keys():
    keys = np.array([0, 5, 2**63, 2**64 - 1], np.uint64)
    arrays = [
        keys,
        np.arange(12).reshape(3, 4)[:, 1:3],
        np.zeros((2, 0), np.float32),
        np.array([-1], np.int8),
    ]
    for expected, actual in zip(arrays, unpack(pa.scalar(pack(*arrays))), strict=True):
        assert actual.dtype == expected.dtype and np.array_equal(actual, expected)
    assert list(Hop(5, 5).parts(7, keys)) == [
        (0, slice(0, 2)),
        (2, slice(2, 3)),
        (4, slice(3, 4)),
    ]
    assert list(Hop(5, 2).parts(7, keys[:0])) == []


@pytest.mark.parametrize(
    "shards, fan_out, hops",
    [(1, 2, 1), (8, 8, 1), (9, 8, 2), (101, 5, 3), (1_000, 10, 3)],
)
def test_routes_keys_to_target_shards_within_fan_out_limit(shards, fan_out, hops):
    keys = np.random.default_rng(0).integers(2**64, size=(20, 500), dtype=np.uint64)
    keys_by_shard = {
        sender << 33: shard_keys.tolist() for sender, shard_keys in enumerate(keys)
    }
    assert len(plan_hops(shards, fan_out)) == hops
    for hop in plan_hops(shards, fan_out):
        keys_by_sender, keys_by_shard = keys_by_shard, defaultdict(list)
        for sender, shard_keys in keys_by_sender.items():
            sorted_keys = np.array(sorted(shard_keys), np.uint64)
            parts = list(hop.parts(sender, sorted_keys))
            assert len(parts) <= fan_out
            for shard, part in parts:
                keys_by_shard[shard] += sorted_keys[part].tolist()
    shard_by_key = {
        key: shard for shard, shard_keys in keys_by_shard.items() for key in shard_keys
    }
    assert shard_by_key == {
        key: (key >> 32) * shards >> 32 for key in keys.ravel().tolist()
    }


def test_multi_hop_routing_preserves_scores(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{word}" for word in rng.zipf(1.5, 30)) for _ in range(40)]
    blocks = tokenize(
        documents(spark, [*texts, None]),
        training=col("doc_id") % 4 > 0,
        block_bytes=500,
    )
    single_hop = PitmanYorSettings(burn_in=0, samples=1, shard_tokens=50)
    models = [
        fit_language_model(blocks, settings)
        for settings in (single_hop, replace(single_hop, fan_out=3))
    ]
    assert [(len(model.to_words), len(model.to_pairs)) for model in models] == [
        (1, 1),
        (2, 3),
    ]
    expected, actual = (
        sorted(score_texts(blocks, model).collect()) for model in models
    )
    assert actual == expected and len(actual) == 41


def test_sampled_table_counts_match_enumerated_seating_distribution():
    discount, rate, seating_weights = 0.6, 0.7, {(): 1.0}
    for _ in range(6):
        next_weights = Counter()
        for tables, weight in seating_weights.items():
            next_weights[(*tables, 1)] += weight * rate
            for i, size in enumerate(tables):
                next_weights[(*tables[:i], size + 1, *tables[i + 1 :])] += weight * (
                    size - discount
                )
        seating_weights = next_weights
    expected = np.bincount(
        [len(tables) for tables in seating_weights], list(seating_weights.values())
    )
    samples = sample_table_counts(
        np.full(100_000, 6), np.full(100_000, rate), discount, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        expected / expected.sum(), abs=0.005
    )


def max_cdf_distance(
    samples: np.ndarray, customers: int, rate: float, discount: float
) -> float:
    """Return the Kolmogorov-Smirnov distance between the empirical and exact table count distributions."""
    logits = log_stirling_table(discount, customers)[customers] + np.arange(
        customers + 1
    ) * math.log(rate)
    expected = np.exp(logits - logits.max()).cumsum()
    actual = np.bincount(samples, minlength=customers + 1).cumsum()
    return np.abs(actual / actual[-1] - expected / expected[-1]).max()


@pytest.mark.parametrize("rate", [1e-30, 0.01, 0.9, 2, 60, 400, 5_000, 1e7])
@pytest.mark.parametrize(("customers", "discount"), [(5, 0.3), (257, 0.6), (600, 0.85)])
def test_large_count_sampler_matches_exact_distribution(rate, customers, discount):
    samples = crowd_tables(
        np.full(5_000, customers),
        np.full(5_000, float(rate)),
        discount,
        np.random.default_rng(0),
    )
    # Kolmogorov-Smirnov critical value at a significance level of 0.001.
    assert max_cdf_distance(samples, customers, rate, discount) < 1.95 / math.sqrt(
        5_000
    )


@pytest.mark.parametrize("rate", [851, 1_200, 2_000, 5_000, 1e5, 1e7, 1e12])
@pytest.mark.parametrize("customers", [1_001, 2_000])
def test_large_table_counts_match_exact_distribution(rate, customers):
    samples = sample_table_counts(
        np.full(40_000, customers),
        np.full(40_000, float(rate)),
        0.85,
        np.random.default_rng(0),
    )
    assert max_cdf_distance(samples, customers, rate, 0.85) < 1.95 / math.sqrt(40_000)


@pytest.mark.parametrize("discount", [0.3, 0.6, 0.85, 0.95])
@pytest.mark.parametrize("customers", [1_001, 2_000])
def test_pointwise_stirling_numbers_match_recurrence_table(customers, discount):
    actual = log_stirling_at(np.array(customers), np.arange(1, customers + 1), discount)
    assert actual == pytest.approx(
        log_stirling_table(discount, customers)[customers, 1:], rel=0, abs=1e-6
    )


def test_stirling_numbers_satisfy_recurrence_for_100_million_customers():
    customers = np.array(10**8)
    tables = np.array([2, 10**3, 10**6, 10**7, 5 * 10**7, 10**8 - 10**3, 10**8 - 1])
    existing_table_term = np.log(customers - 0.85 * tables) + log_stirling_at(
        customers, tables, 0.85
    )
    expected = np.logaddexp(
        log_stirling_at(customers, tables - 1, 0.85), existing_table_term
    )
    assert log_stirling_at(customers + 1, tables, 0.85) == pytest.approx(
        expected, rel=0, abs=1e-5
    )


def test_extreme_rate_yields_one_table_per_customer():
    assert (
        sample_table_counts(
            np.full(5, 10**9), np.full(5, 1e23), 0.85, np.random.default_rng(0)
        ).tolist()
        == [10**9] * 5
    )


def test_table_counts_match_poisson_limit_for_one_billion_customers():
    """For very large customer counts, the table count minus one is Poisson with mean rate / discount."""
    samples = sample_table_counts(
        np.full(400, 10**9), np.full(400, 17.0), 0.85, np.random.default_rng(0)
    )
    assert (samples.mean(), samples.var()) == (
        pytest.approx(21, abs=0.8),
        pytest.approx(20, rel=0.25),
    )


@pytest.mark.parametrize("rate", [0.05, 0.6, 4.0])
def test_unoccupied_masses_match_tilted_stable_laplace_transform(rate):
    masses = sample_unoccupied_masses(100_000, rate, 0.6, np.random.default_rng(0))
    points = np.array([0.1, 0.5, 2, 10])
    expected = np.exp(-rate / 0.6 * ((1 + points) ** 0.6 - 1))
    assert np.exp(-np.outer(points, masses)).mean(axis=1) == pytest.approx(
        expected, abs=0.003
    )


def seatings(customers: Counter, discount: float, strength: float):
    """Yield every table count assignment for one Chinese restaurant process, with its probability."""
    stirling = np.exp(log_stirling_table(discount, customers.total()))
    for counts in product(*(range(1, count + 1) for count in customers.values())):
        new_table_weight = math.prod(
            strength + discount * i for i in range(sum(counts))
        )
        stirling_weight = math.prod(
            stirling[cell] for cell in zip(customers.values(), counts)
        )
        normalizer = math.prod(strength + i for i in range(customers.total()))
        yield Counter(
            dict(zip(customers, counts))
        ), new_table_weight * stirling_weight / normalizer


def test_averaged_samples_approximate_exact_posterior_predictive(spark):
    train_texts = ["a a a a", "a b", "a b"]
    discount = 0.7
    strength = 1.0
    bigram_counts = defaultdict(Counter)
    for text in train_texts:
        for context, token in pairwise(["", *tokens(text)]):
            bigram_counts[context][token] += 1

    def predict(
        token: str, customers: Counter, tables: Counter, parent_prob: float
    ) -> float:
        backoff_mass = (strength + discount * tables.total()) * parent_prob
        return (customers[token] - discount * tables[token] + backoff_mass) / (
            strength + customers.total()
        )

    test_bigrams = list(pairwise(["", *tokens("a a b a")]))
    weighted_probs = 0.0
    evidence = 0.0
    for assignment in product(
        *(
            seatings(token_counts, discount, strength)
            for token_counts in bigram_counts.values()
        )
    ):
        tables = dict(zip(bigram_counts, (counts for counts, _ in assignment)))
        parent_counts = sum(tables.values(), Counter())
        for parent_tables, weight in seatings(parent_counts, discount, strength):
            weight *= (
                math.prod(prob for _, prob in assignment) / 4 ** parent_tables.total()
            )
            probs = [
                predict(
                    w,
                    bigram_counts[u],
                    tables[u],
                    predict(w, parent_counts, parent_tables, 1 / 4),
                )
                for u, w in test_bigrams
            ]
            weighted_probs = weighted_probs + weight * np.array(probs)
            evidence = evidence + weight

    settings = PitmanYorSettings(
        discount, strength, discount, strength, burn_in=2, samples=24
    )
    model = fit_language_model(tokenize(documents(spark, train_texts)), settings)
    ((score,),) = rows(
        score_texts(tokenize(documents(spark, ["a a b a"])), model), "score"
    )
    assert score == pytest.approx(np.log10(weighted_probs / evidence).sum(), abs=0.06)


def test_scores_match_hand_computed_values(spark):
    # Each bigram and unigram occurs once, so the only possible seating has three tables at each level.
    settings = PitmanYorSettings(
        discount=0.5,
        strength=1,
        parent_discount=0.5,
        parent_strength=1,
        burn_in=0,
        samples=1,
    )
    blocks = tokenize(documents(spark, ["A b", "b new"]), training=col("doc_id") == 0)
    p_unknown = 2.5 / 4 / 4
    p_known = (0.5 + 2.5 / 4) / 4
    expected = [
        ((0.5 + 1.5 * p_known) / 2) ** 3,
        0.75 * p_known * 0.75 * p_unknown * p_known,
    ]
    actual = rows(
        score_texts(blocks, fit_language_model(blocks, settings)),
        "doc_id",
        "score",
        "perplexity",
    )
    assert [10**score for _, score, _ in actual] == pytest.approx(expected)
    assert [perplexity**-3 for _, _, perplexity in actual] == pytest.approx(expected)


def test_model_is_normalized_order_sensitive_and_partition_invariant(spark):
    train_df = documents(spark, ["a b"] * 300 + [""] * 2_000 + ["b", "a", "a a"] * 10)
    settings = PitmanYorSettings(burn_in=1, samples=2)
    texts = [
        " ".join(text)
        for length in range(8)
        for text in product(["a", "b", "unknown"], repeat=length)
    ]
    test_blocks = tokenize(documents(spark, texts), block_bytes=10_000)
    scores = dict(
        rows(
            score_texts(test_blocks, fit_language_model(tokenize(train_df), settings)),
            "doc_id",
            "score",
        )
    )
    assert math.fsum(10**score for score in scores.values()) == pytest.approx(
        1, abs=1e-3
    )
    assert scores[texts.index("a b")] > scores[texts.index("b a")] + 2
    repartitioned = tokenize(train_df.repartition(3), block_bytes=100)
    assert (
        dict(
            rows(
                score_texts(test_blocks, fit_language_model(repartitioned, settings)),
                "doc_id",
                "score",
            )
        )
        == scores
    )


def test_scores_edge_case_rows(spark):
    records = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one Two unseen")]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", records),
        ["training", "block", "packet", "score"],
    )
    blocks = tokenize(docs_df, training=col("doc_id") >= 0, block_bytes=50_000)
    counts = Counter(
        token
        for doc_id, text in records
        if doc_id is not None
        for token in tokens(text)
    )
    scored_df = score_texts(blocks, fit_language_model(blocks, FAST_SETTINGS))
    actual = rows(scored_df, "doc_id", "n_tokens", "n_known", "unigram_score")
    assert actual == [
        (doc_id, *baseline(text, counts, counts.total()))
        for doc_id, text in rows(docs_df, "doc_id", "text")
    ]


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    empty_blocks = tokenize(documents(spark, []))
    model = fit_language_model(empty_blocks, FAST_SETTINGS)
    assert score_texts(empty_blocks, model).collect() == []
    scored_df = score_texts(tokenize(documents(spark, ["a b"])), model)
    assert rows(scored_df, "n_tokens", "n_known", "unigram_score", "score") == [
        (3, 0, 0.0, 0.0)
    ]


def test_language_model_scores_on_exported_documents(spark, data_dir):
    docs = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs
    }
    counts = Counter(
        token
        for doc_id, text in docs
        if not is_held_out[doc_id]
        for token in tokens(text)
    )
    total = counts.total()
    actual = sorted(queries.language_model_scores(spark, data_dir).collect())
    assert [
        (r.doc_id, r.held_out, r.train_tokens, r.n_tokens, r.n_known, r.base_score)
        for r in actual
    ] == [
        (doc_id, is_held_out[doc_id], total, *baseline(text, counts, total))
        for doc_id, text in docs
    ]
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
