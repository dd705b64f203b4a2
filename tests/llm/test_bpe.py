import base64
import hashlib
import os
import struct
import sys
import unicodedata
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import make_dataframe, physical_plan, rows
from tonemill.llm import bpe, queries

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def both(name: str) -> tuple[bpe.Vocabulary, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Vocabulary.read(path), reference


@pytest.fixture(scope="module")
def tokenizers():
    return both(queries.VOCABULARY_FILE)


def encode_texts(texts: list[str], vocabulary: bpe.Vocabulary) -> list[list[int]]:
    ids, offsets = bpe.encode_shard(pa.array(texts, pa.string()), vocabulary)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("aab  \n\n'st.-=0é😀\x1c\x85 ", max_size=60), max_size=8))
def test_token_ids_match_tiktoken(tokenizers, texts):
    vocabulary, reference = tokenizers
    assert encode_texts(texts, vocabulary) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_multilingual_vocabulary_matches_tiktoken_on_assigned_code_points():
    vocabulary, reference = both("byte_bpe_multi_50k.tiktoken")
    code_points = [*range(0x3100), *range(0x3100, sys.maxunicode, 7)]
    texts = [
        f"a{chr(c)}1 {chr(c) * 2}'s"
        for c in code_points
        if unicodedata.category(chr(c)) not in ("Cn", "Cs", "Co")
    ]
    assert encode_texts(texts, vocabulary) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_overlapping_pairs_merge_left_to_right_and_known_tokens_are_not_split():
    vocabulary = bpe.Vocabulary(
        {**BYTE_RANKS, b"aa": 256, b"aaaa": 257, b"xyz": 260}, r"\S+"
    )
    assert encode_texts(["aaa", "aaaaaaa", "xyz", "xyzz"], vocabulary) == [
        [256, 97],
        [257, 256, 97],
        [260],
        [*b"xyzz"],
    ]
    for invalid_ranks in (
        {b"a": 0},
        {**BYTE_RANKS, b"ab": 0},
        {**BYTE_RANKS, b"abc": 256, b"ab": 257},
    ):
        with pytest.raises(ValueError):
            bpe.Vocabulary(invalid_ranks)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, tokenizers, packed):
    vocabulary, reference = tokenizers
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", " " * 5_000, "one"]
    tokens = bpe.encode(
        with_conflicting_columns(documents(spark, texts), ["token_ids", "decoded"]),
        vocabulary,
        packed=packed,
    )
    result = bpe.decode(tokens, vocabulary)
    for text, (_, count, ids, decoded) in zip(
        texts, rows(result, "doc_id", "n_tokens", "token_ids", "decoded")
    ):
        expected = reference.encode_ordinary(text or "")
        assert ids == (struct.pack(f"<{count}I", *expected) if packed else expected)
        assert (count, decoded) == (len(expected), (text or "").encode())
    assert_columns_preserved(result, [])
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), vocabulary, packed=packed), vocabulary
        ).collect()
        == []
    )


def test_handles_unknown_ids_and_invalid_utf8(spark, tokenizers):
    ids_df = make_dataframe(
        spark,
        "n int, token_ids array<int>",
        enumerate([None, [], [64], [64, None], [-1], [50_256]]),
    )
    decoded = [
        value for _, value in rows(bpe.decode(ids_df, tokenizers[0]), "n", "decoded")
    ]
    assert decoded == [b"", b"", b"a", None, None, None]
    # Intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert (
        bpe.encode(invalid_df, tokenizers[0], decoded=True).first().decoded
        == "a�".encode()
    )


def test_token_digests_match_tiktoken_on_exported_documents(
    spark, data_dir, tokenizers
):
    expected = []
    for doc_id, text in rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = tokenizers[1].encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    digests = queries.token_digests(spark, data_dir)
    assert physical_plan(digests).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(digests)
    assert rows(digests) == expected
