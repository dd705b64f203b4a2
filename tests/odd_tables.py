"""Generate a small export consisting mostly of edge cases. All texts, responses and errors are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

from tests.support import day, write_parquet
from tonemill.queries.inputs import TABLES

NAN, INFINITY = float("nan"), float("inf")

TOPIC_TAGS = [
    ("Zorvane Derby", 2, ["#Derby", "#derby", "#derby_24", None, "#Shared"]),
    ("Fête (β)+", 1, ["#Fête", "#shared", "no mark", ""]),
    ("Zorvane Derby Final", 3, ["#DerbyFinal", "#derby"]),
    ("ab", 5, []),
    ("xy", 4, ["#never"]),
]
TOPICS = ["Zorvane Derby"] * 4 + [
    "Fête (β)+",
    "zorvane derby",
    "Zorvane Derby ",
    "ab",
    "",
    "é" * 255,
]

TEXT_FRAGMENTS = [
    *"good GOOD bad meh the A 12 １２ a12 x² naïve 日本語 𝐚12 _7_ 3.14 - ! « € \\ \" ' , null NaN axyb".split(),
    *"#Derby #DERBY #derby_24 #derbyfinal x#shared #fête # @you www.a.b https://t.co/a1 https://tXco/é http://".split(),
    *[
        "Zorvane Derby Final",
        "FÊTE (Β)+",
        "Fête (β)+",
        "😀",
        "❤\ufe0f",
        "👨\u200d👩\u200d👧",
        "🛰🫀",
        "■",
        '{"text"',
        "\r\n",
    ],
]
SEPARATORS = [" "] * 8 + [
    "",
    "  ",
    "\n",
    "\r",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
    "\u200b",
]

INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-1-9 7:05:00",
    "2024-01-22T08:15:00",
    "2024-01-22 08:15:00\n",
]
LABELS = ["POSITIVE", "NEGATIVE", "NEUTRAL", "positive", "Neutral"] * 3 + [
    None,
    "",
    "\u3000",
    " POSITIVE",
    "1",
    "é",
]
LABELER_RESPONSES = [
    *(
        f'{{"str": "x", "sentiment": "{label}"}}'
        for label in ["POSITIVE", "negative", "Neutral"] * 4 + ["", "MIXED"]
    ),
    *[
        ' {\n"sentiment" : "NEUTR\\u0041L"} ',
        '{"str": "\\"sentiment\\": \\"POSITIVE\\""}',
        '{"Sentiment": "POSITIVE"}',
    ],
    *[
        '{"a": {"sentiment": "POSITIVE"}}',
        '{"sentiment": null}',
        '{"sentiment": 2}',
        '{"sentiment": ["POSITIVE"]}',
    ],
    *[
        '{"sentiment": "POSITIVE"} ok',
        '[{"sentiment": "POSITIVE"}]',
        '{"sentiment": "POSI',
        "{}",
        "null",
        "",
        None,
    ],
]

WORD_PIECES = "[PAD] [UNK] [CLS] [SEP] go good ##od ##o b ##ad ##a der ##by derbyf ##final 1 ##2 a ##1 na ##ïve 日 ##本語"
TOKENIZER = json.dumps(
    {
        "model": {
            "vocab": {
                piece: token_id for token_id, piece in enumerate(WORD_PIECES.split())
            },
            "unk_token": "[UNK]",
            "continuing_subword_prefix": "##",
            "max_input_chars_per_word": 100,
        }
    }
).encode()

# Boundaries of the jobs' time windows, plus a time in the DST gap of the test session's time zone.
BOUNDARY_TIMESTAMPS = [
    day(23),
    day(24),
    day(30),
    day(31),
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 45),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def generate_text() -> str:
        return choice(SEPARATORS) + "".join(
            choice(TEXT_FRAGMENTS) + choice(SEPARATORS)
            for _ in range(choice([0, 1, 2, 4, 7, 7, 200]))
        )

    recurring_texts = [generate_text() for _ in range(6)] + ["", "good"]

    def sample_text() -> str:
        return (
            choice(recurring_texts) + choice(["", " ", "\x1f"])
            if rng.random() < 0.4
            else generate_text()
        )

    def sample_timestamp() -> datetime:
        if rng.random() < 0.3:
            return choice(BOUNDARY_TIMESTAMPS) - choice(
                [timedelta(0), timedelta(microseconds=1)]
            )
        return day(
            rng.randint(20, 30), choice([0, 5, 6, 23]), choice([0, 59])
        ) + timedelta(seconds=choice([0, 29.5, 30]))

    def sample_timestamp_str() -> str | None:
        return (
            choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.06
            else f"{sample_timestamp():%Y-%m-%d %H:%M:%S}"
        )

    def sample_keys(count: int) -> list[int]:
        return [
            -5,
            0,
            2**53 + 1,
            2**53 + 2,
            *rng.sample(range(1, 3 * count), count - 4),
        ]

    def with_duplicates(records: list[tuple]) -> list[tuple]:
        records = records + rng.choices(records, k=len(records) // 8)
        return rng.sample(records, len(records))

    def sample_text_batch() -> list | None:
        return choice(
            [
                None,
                None,
                [],
                [sample_text()],
                [sample_text(), "", sample_text(), "good"],
                ["bad", None],
            ]
        )

    def sample_logits() -> list | None:
        values = [0.0, -0.0, 1.5, 1.5, -2.25, 0.1, 899.0, -900.0] * 4 + [
            None,
            NAN,
            INFINITY,
            -INFINITY,
        ]
        return maybe_null([choice(values) for _ in range(choice([3] * 12 + [0, 2, 4]))])

    def make_staging_row(key: int) -> tuple:
        state = key % 4 == 1, maybe_null(sample_timestamp()), False, None
        return (
            key,
            choice(TOPICS),
            sample_text(),
            sample_timestamp(),
            sample_timestamp(),
            maybe_null(1),
            sample_timestamp(),
            *state,
        )

    run_times = [day(27, h) for h in (10, 12, 15, 16, 17)] + [
        day(27, 17, 30),
        day(28, 1),
        day(20),
        *BOUNDARY_TIMESTAMPS[-2:],
    ]
    raw_topics = [*TOPICS * 3, None, "é" * 256]
    hits = [
        (
            seq,
            choice(run_times),
            maybe_null(sample_text()),
            sample_timestamp_str(),
            sample_timestamp_str(),
            choice(raw_topics),
        )
        for seq in sample_keys(240)
    ]
    hits.append((10_000, day(29), "", "2024-01-29 00:00:00", "2024-01-29 00:00:00", ""))
    post_ids = sample_keys(240)
    versions = [
        ("tone_base", "2"),
        ("tone_base", "9"),
        ("tone_base", "10"),
        ("mood_large", "3"),
        ("twin", "1"),
    ]
    changes = [
        (
            choice(["tone_base", "mood_large", "twin", "Tone_base"]),
            choice(
                [
                    "register",
                    "set_stage",
                    "set_alias",
                    "set_alias",
                    "delete_alias",
                    "comment",
                ]
            ),
            maybe_null(
                choice(["1", "2", "3", "9", "10", "010", "0", "x", "7\n", "1234567890"])
            ),
            maybe_null(choice(["Staging", "Production", "None"])),
            maybe_null(choice(["champion", "champion", "challenger", "Champion"])),
        )
        for _ in range(150)
    ]
    changes += [
        ("tone_base", "register", "10", None, None),
        ("tone_base", "set_stage", "10", "Staging", None),
        ("tone_base", "set_alias", "9", None, "champion"),
        ("tone_base", "set_alias", "2", None, "challenger"),
        ("unused", "delete_alias", None, None, "champion"),
    ]
    durations = [0.005, 0.0051, 0.3, 10.0, 11.0, -1.0, 0.0, None, NAN, INFINITY]
    return {
        "raw_posts": with_duplicates(hits),
        "feed_posts": with_duplicates(
            [
                (
                    key,
                    maybe_null(choice([day(25, 3, 7), sample_timestamp()])),
                    maybe_null(sample_text()),
                )
                for key in sample_keys(300)
            ]
        ),
        "topic_tags": TOPIC_TAGS,
        "staging_posts": [make_staging_row(key) for key in post_ids[:200]],
        "product_posts": [
            (
                key,
                choice(TOPICS),
                choice([0, 1, 2, 2, 3, -1]),
                sample_timestamp(),
                sample_timestamp(),
                sample_timestamp(),
            )
            for key in post_ids[::2]
        ],
        "labeler_answers": with_duplicates(
            [
                (key, choice(post_ids), sample_timestamp(), choice(LABELER_RESPONSES))
                for key in sample_keys(350)
            ]
        ),
        "labeled_posts": [
            *(
                (
                    key,
                    choice(["train", "test"] * 2 + ["Train"]),
                    maybe_null(sample_text()),
                    choice(LABELS),
                )
                for key in sample_keys(220)
            ),
            (10_000, "test", "", "NEUTRAL"),
        ],
        "registry_events": [
            (3 * n, sample_timestamp(), *change) for n, change in enumerate(changes)
        ],
        "model_weights": [
            (*version, token, *(choice([0, 500, 500, -700, 9000]) for _ in range(3)))
            for version, token in product(
                versions,
                ["good", "bad", "meh", "naïve", "１２", "x²", "derby", "GOOD", ""],
            )
        ],
        "eval_outputs": with_duplicates(
            [
                (
                    key,
                    *version,
                    maybe_null(
                        1 if version[0] == "twin" else choice([0, 1, 2, 2, 3, -1])
                    ),
                    sample_logits(),
                )
                for version in versions
                for key in sample_keys(choice([5, 130]))
            ]
        ),
        "predict_requests": with_duplicates(
            [
                (
                    key,
                    sample_timestamp(),
                    choice([None, None, "", " ", sample_text()]),
                    sample_text_batch(),
                )
                for key in sample_keys(80)
            ]
        ),
        "service_events": with_duplicates(
            [
                (
                    key,
                    sample_timestamp(),
                    f"replica {int(rng.paretovariate(0.7))}",
                    choice(["predict"] * 4 + ["health", "reload", "boot"]),
                    maybe_null(choice(["9", "2", "09", "None"])),
                    maybe_null(choice(["success", "success", "error", "SUCCESS"])),
                    choice(durations),
                    maybe_null(choice([0, 1, 5, -3, 2**31 - 1])),
                    maybe_null(
                        rng.choices([0, 1, 2, 2, 7, -1, None], k=choice([0, 1, 4]))
                    ),
                )
                for key in sample_keys(300)
            ]
        ),
        "labeler_replies": with_duplicates(
            [
                (
                    key,
                    attempt,
                    choice([200] * 4 + [None, 429, 500, 400]),
                    choice(LABELER_RESPONSES),
                )
                for key, attempt in product(post_ids, range(7))
                if rng.random() < 0.8
            ]
        ),
        "transformer_files": [
            ("tone_encoder", "1", "tokenizer.json", TOKENIZER),
            ("tone_encoder", "2", "notes", b""),
        ],
    }


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    for name, records in generate_edge_case_tables(seed).items():
        write_parquet(folder / f"{name}.parquet", TABLES[name], records)
    return str(folder)
