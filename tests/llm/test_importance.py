import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_dataframe, rows
from tonemill.llm import queries
from tonemill.llm.importance import ResamplingSettings, importance_ranks, resample
from tonemill.llm.prefix_crc import ScannedTexts, CrcShiftTables, compute_prefix_crcs

COLUMNS = "doc_id", "n_features", "weight", "score", "rank"
SHIFTS = CrcShiftTables()


def grams(text: str | None, length: int) -> list[int]:
    tokens = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [
        zlib.crc32(b" ".join(tokens[i : i + length]))
        for i in range(len(tokens) - length + 1)
    ]


def noise(key: int, seed: int = 2024) -> int:
    hash_value = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def reference_ranks(
    docs: list[tuple],
    target: list[str],
    config: ResamplingSettings = ResamplingSettings(),
) -> list[tuple]:
    def hash_features(text: str | None) -> list[int]:
        return [
            crc % config.buckets
            for length in range(1, config.gram_words + 1)
            for crc in grams(text, length)
        ]

    raw_counts = Counter(bucket for _, text in docs for bucket in hash_features(text))
    target_counts = Counter(bucket for text in target for bucket in hash_features(text))
    raw_total = raw_counts.total() + config.buckets
    target_total = target_counts.total() + config.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    scored_rows, eligible = [], []
    for key, text in docs:
        features = hash_features(text)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        scored_rows.append(
            [
                key,
                len(features),
                weight,
                None if key is None else weight + noise(key, config.seed),
                None,
            ]
        )
        if key is not None and len(grams(text, 1)) >= config.min_words:
            eligible.append(scored_rows[-1])
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * config.percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, scored_rows), key=str)


@settings(max_examples=30, deadline=None)
@given(st.binary(max_size=700))
def test_prefix_crcs_match_zlib(data):
    assert compute_prefix_crcs(np.frombuffer(data, np.uint8)).tolist() == [
        zlib.crc32(data[:n]) for n in range(len(data) + 1)
    ]


def test_crc_shift_cancels_prefix_at_any_distance():
    lengths = np.array([0, 1, 63, 64, 65, 4095, 4096, 300_001, 2**24 + 5])
    prefix_crc = zlib.crc32(b"prefix")
    expected = [
        zlib.crc32(b"x" * length, prefix_crc) ^ zlib.crc32(b"x" * length)
        for length in lengths
    ]
    assert (
        SHIFTS(np.full(len(lengths), prefix_crc, np.uint32), lengths).tolist()
        == expected
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("aB9 ,\n\x00_É漢😀\x7f", max_size=120), min_size=1, max_size=5))
def test_ngram_crcs_match_crcs_of_joined_words(texts):
    for length, (crcs, offsets) in enumerate(
        ScannedTexts(pa.array(texts)).gram_crcs(4, SHIFTS), 1
    ):
        assert [part.tolist() for part in np.split(crcs, offsets[1:-1])] == [
            grams(text, length) for text in texts
        ]


@pytest.mark.parametrize(
    "how",
    [
        ResamplingSettings(),
        ResamplingSettings(gram_words=3, buckets=97, min_words=0, percent=60, seed=1),
    ],
)
def test_ranks_match_reference_on_edge_case_rows(spark, how):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *(prose(n, 15 + n) for n in range(40))]),
        (None, prose(1)),
        *[(-7, prose(2))] * 3,
    ]
    target = [prose(3), None, "", prose(4, language="south")]
    input_df = with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", docs),
        ["weight", "rank", "_task"],
    )
    result = importance_ranks(input_df, documents(spark, target), how)
    assert sorted(rows(result, *COLUMNS), key=str) == reference_ranks(docs, target, how)


def test_tie_at_cutoff_is_broken_by_smallest_id(spark):
    ((most_common_noise, _),) = Counter(map(noise, range(20_000))).most_common(1)
    doc_ids = [key for key in range(20_000) if noise(key) == most_common_noise][:10]
    docs = make_dataframe(
        spark,
        "doc_id bigint, text string",
        [(key, prose(0)) for key in reversed(doc_ids)],
    )
    result = importance_ranks(
        docs, documents(spark, []), ResamplingSettings(percent=25)
    )
    assert rows(result, "doc_id", "rank") == list(zip(doc_ids, [1, 2, *[None] * 8]))


def test_resample_favors_target_distribution(spark):
    docs = documents(
        spark, [prose(n, 200, "east" if n % 5 == 0 else "north") for n in range(300)]
    )
    target = documents(spark, [prose(n, 2_000, "east") for n in range(1_000, 1_100)])
    sampled_df = resample(with_conflicting_columns(docs, ["score", "rank"]), target)
    assert_columns_preserved(sampled_df, ["score", "rank"])
    doc_ids = [key for (key,) in rows(sampled_df, "doc_id")]
    assert len(doc_ids) == 30 and sum(key % 5 == 0 for key in doc_ids) >= 24


def test_empty_input_returns_no_rows(spark):
    assert (
        importance_ranks(documents(spark, []), documents(spark, ["word"]))
        .select(*COLUMNS)
        .count()
        == 0
    )


def test_importance_sample_matches_reference_on_exported_documents(spark, data_dir):
    docs = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    target = [
        text
        for (text,) in rows(queries.read_table(spark, data_dir, "benchmark"), "text")
    ]
    assert sorted(
        rows(queries.importance_sample(spark, data_dir)), key=str
    ) == reference_ranks(docs, target)
