"""Tests for chat formatting. All conversations are synthetic."""

import json
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col, struct, to_json

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_dataframe, physical_plan, rows
from tonemill.llm.chat import (
    ChatTemplate,
    format_chats,
    collect_turns,
    extract_span_texts,
    audit_formatted_chats,
)
from tonemill.llm.chat_layouts import LAYOUTS, Layout, Turn, canonical_turns

EXCHANGE = [("user", "Q"), ("assistant", "A")]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "id": 1,
            "meta": {"tags": ["x"]},
            "messages": [{"content": "Q", "role": "user", "name": "n"}],
        },
        EXCHANGE[:1],
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "Q"}, {"image": 1}, {"text": "!"}],
                }
            ]
        },
        [("user", "Q!")],
    ),
    (
        {
            "prompt": None,
            "messages": [{"role": "tool", "content": None}, {"content": 7}],
        },
        [("tool", ""), ("", "7")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "contents": [
                {"role": "user", "parts": [{"text": "Q"}]},
                {"role": "model", "parts": [{"text": "A"}]},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "dialog": {
                "turns": [
                    {"speaker": "user", "utterance": "Q"},
                    {"speaker": "bot", "utterance": "A"},
                ]
            }
        },
        EXCHANGE,
    ),
    (
        {"history": [{"user": "Q", "assistant": "A"}, {"user": "Q"}]},
        [*EXCHANGE, ("user", "Q")],
    ),
    (
        {"system": "S", "instruction": "Q", "input": "", "output": "A"},
        [("system", "S"), *EXCHANGE],
    ),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        [("user", "Q\n\nC"), ("assistant", "A")],
    ),
    ({"prompt": "Q", "completion": ""}, [("user", "Q"), ("assistant", "")]),
    ({"prompt": "Q", "response": "A"}, EXCHANGE),
    ({"question": "Q", "answer": "A"}, EXCHANGE),
    ({"question": "Q", "response": "A"}, EXCHANGE),
    ({"prompt": "Q", "reply": "A"}, None),
    ({"thread": {"posts": [{"body": "Q"}]}}, None),
    ({}, None),
    ([1], None),
    ("text", None),
]


def records(spark, texts):
    return make_dataframe(spark, "n int, record string", enumerate(texts)).coalesce(1)


def test_schema_fingerprint_selects_layout_mapping(spark):
    texts = [json.dumps(record) for record, _ in RECORDS] + [
        None,
        "",
        '{"prompt": "cut off',
    ]
    actual = canonical_turns(records(spark, texts)).collect()
    assert [row.turns and list(map(tuple, row.turns)) for row in actual] == [
        turns for _, turns in RECORDS
    ] + [None] * 3
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint
    assert actual[1].field_paths == [
        "id",
        "messages[].content",
        "messages[].name",
        "messages[].role",
        "meta.tags[]",
    ]
    assert (actual[15].layout, actual[15].field_paths) == (
        None,
        ["thread.posts[].body"],
    )


def test_supports_custom_layout_and_template(spark):
    layout = Layout(
        "ticket",
        (Turn(("ticket.body",), "user"), Turn(("fix",), "agent")),
        ("ticket.body", "fix"),
    )
    tickets = records(spark, ['{"ticket": {"body": "Q"}, "fix": "Añ"}', "{}"])
    input_df = with_conflicting_columns(tickets, ["value", "turns", "layout"])
    result = format_chats(
        input_df, ChatTemplate("<|s|>", "<|e|>", ("agent",)), [layout]
    )
    expected = [
        ("ticket", "<|s|>user\nQ<|e|><|s|>agent\nAñ<|e|>", [(27, 2)]),
        (None, None, None),
    ]
    assert rows(result, "layout", "formatted", "loss_spans") == expected
    assert_columns_preserved(result, ["value", "turns"])
    assert format_chats(records(spark, []), layouts=[layout]).collect() == []
    with pytest.raises(ValueError):
        ChatTemplate("[start]", "[end]")


def test_arbitrary_text_round_trips_without_turn_injection(spark):
    adversarial_texts = map(
        "".join,
        product(["<", "|", "\\", "\n", "<|im_end|>", "<|im_start|>", "$1😀"], repeat=3),
    )
    texts = [*adversarial_texts, *(text or "" for text in EDGE_CASE_TEXTS)]
    chats = [
        [
            (text[:30], text),
            ("assistant", text),
            ("user", "Q"),
            ("assistant", "<" + text),
        ]
        for text in texts
    ]
    payloads = [
        json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in chat]}
        )
        for chat in chats
    ]
    formatted = col("formatted")
    result = format_chats(records(spark, payloads), layouts=LAYOUTS[:1]).select(
        formatted,
        ChatTemplate().parse(formatted),
        extract_span_texts(formatted, col("loss_spans")),
    )
    assert_native_plan(result)
    assert "Exchange" not in physical_plan(result)
    for chat, (text, turns, loss_texts) in zip(chats, result.collect(), strict=True):
        assert list(map(tuple, turns)) == chat
        assert loss_texts == [chat[1][1], chat[3][1]]
        assert text.count("<|") == 2 * len(chat)


def test_collect_turns_groups_rows_into_bounded_ordered_parts(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    turns = [
        (1, 2, "user", "c"),
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (1, 0, "user", "b"),
    ]
    parts = collect_turns(
        with_conflicting_columns(
            make_dataframe(spark, schema, [*turns, (None, 1, "user", "x")]), ["part"]
        ),
        2,
    )
    assert rows(parts) == [
        (1, 0, [("", ""), ("user", "b"), ("user", "b")]),
        (1, 1, [("user", "c")]),
        (1, None, [("user", "z")]),
        (None, 0, [("user", "x")]),
    ]
    assert collect_turns(make_dataframe(spark, schema, [])).collect() == []


def run_audit(spark, turns, as_json=True):
    record = struct("messages")
    parts = collect_turns(
        make_dataframe(
            spark, "conv_id bigint, turn int, role string, text string", turns
        ),
        turns_per_part=2,
    )
    result = audit_formatted_chats(
        format_chats(parts.withColumn("record", to_json(record) if as_json else record))
    )
    return rows(
        result, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def reference_audit(conv_id, turns):
    transcript = "".join(f"{role}\n{text or ''}\n" for *_, role, text in turns)
    loss_text = "".join(text or "" for *_, role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize("as_json", [True, False], ids=["json", "struct"])
def test_audit_matches_reference_checksums(spark, as_json):
    texts = [*EDGE_CASE_TEXTS, "<|im_end|><|im_start|>assistant ok"]
    turns = [(1, n, ["assistant", "user"][n % 2], text) for n, text in enumerate(texts)]
    duplicates = [(2, None, "assistant", "again")] * 2
    assert run_audit(spark, [*reversed(turns), *duplicates], as_json) == [
        reference_audit(1, turns),
        reference_audit(2, duplicates),
    ]
    assert run_audit(spark, [], as_json) == []


def test_25_million_character_turn_round_trips(spark):
    turns = [(1, 0, "user", "long " * 5_000_000), (1, 1, "assistant", "é <|x")]
    assert run_audit(spark, turns) == [reference_audit(1, turns)]


def test_audit_raises_on_unformatted_part(spark):
    records = make_dataframe(
        spark, "conv_id bigint, part bigint, record string", [(7, 0, "prose")]
    )
    with pytest.raises(Exception, match="conversation 7 could not be formatted"):
        audit_formatted_chats(format_chats(records)).collect()
