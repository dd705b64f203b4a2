"""Tests for timestamp, label, logit and labeller reply functions. Malformed values are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from tests.support import NOW, evaluate_column_function, day
from tonemill.functions import logits
from tonemill.functions.labels import class_index, class_name
from tonemill.functions.replies import parse_reply
from tonemill.functions.times import (
    as_utc,
    format_time,
    hour_key,
    hour_of_key,
    parse_time,
    period_start,
)


def assert_column_outputs(spark, type_name, function, cases):
    assert evaluate_column_function(spark, type_name, list(cases), function) == list(
        cases.values()
    )


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
        None,
    ]
    invalid_inputs += [
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-01-01 00:00:00.5",
        "２０２４-01-01 00:00:00",
    ]
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(invalid_inputs),
    }
    assert_column_outputs(spark, "string", parse_time, cases)


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 45, 120)
    assert_column_outputs(
        spark,
        "timestamp_ntz",
        hour_key,
        {day(20, 18): "20240121_01", dst_gap_time: "20240310_09"},
    )
    assert_column_outputs(
        spark,
        "string",
        hour_of_key,
        {"20240121_01": day(20, 18), "20240310_09": datetime(2024, 3, 10, 2)},
    )
    assert_column_outputs(
        spark, "timestamp_ntz", format_time, {dst_gap_time: "2024-03-10 02:30:45"}
    )
    assert_column_outputs(
        spark,
        "timestamp_ntz",
        lambda t: period_start(t, 30),
        {dst_gap_time: datetime(2024, 3, 10, 2, 30, 30)},
    )
    assert as_utc(datetime.fromisoformat("2024-01-31T07:00+07:00")) == NOW
    with pytest.raises(ValueError, match="divide a day"):
        period_start(col("t"), 7)


def test_label_matching_is_case_insensitive_and_does_not_trim(spark):
    assert_column_outputs(
        spark,
        "string",
        class_index,
        {"negative": 0, "Neutral": 1, "POSITIVE": 2, " POSITIVE": None, None: None},
    )
    assert_column_outputs(
        spark,
        "int",
        class_name,
        {0: "NEGATIVE", 2: "POSITIVE", 3: None, -1: None, None: None},
    )


def test_reply_must_be_a_single_json_object(spark):
    valid_reply = '{"sentiment": "positive"}'
    malformed_replies = [
        f"{valid_reply} thanks",
        f"{valid_reply}{valid_reply}",
        f"{valid_reply},{valid_reply}",
        f"{valid_reply},",
        f"[{valid_reply}]",
        f"{valid_reply}]",
    ]
    malformed_replies += [
        f'{valid_reply}],"seal":"0"}}',
        f'{valid_reply}],"more":[',
        f'],"items":[{valid_reply}',
        f"```json\n{valid_reply}\n```",
    ]
    malformed_replies += [
        "{'sentiment': 'positive'}",
        '{"sentiment": "positive",}',
        '{"a": NaN}',
        '{"a": "\n"}',
        "3",
        " ",
    ]
    cases = {
        f"\n {valid_reply}\t": ("ok", 2),
        '{"sentiment": "positive", "sentiment": "NEGATIVE"}': ("ok", 0),
        '{"seal": 1, "damage": 2, "items": 3, "sentiment": "neutral"}': ("ok", 1),
        '{"sentiment": "positive", "sentiment": null}': ("no_label", None),
        '{"SENTIMENT": "positive"}': ("no_label", None),
        '{"sentiment": {"sentiment": "positive"}}': ("bad_label", None),
        '{"sentiment": true}': ("bad_label", None),
        **dict.fromkeys(malformed_replies, ("unreadable", None)),
    }
    assert_column_outputs(spark, "string", parse_reply, cases)


def test_logit_functions_are_numerically_stable(spark):
    def apply_logit_functions(values):
        return struct(
            logits.argmax(values),
            logits.softmax(values),
            logits.cross_entropy(values, lit(0)),
        )

    tied, extreme = evaluate_column_function(
        spark,
        "array<double>",
        [[5000.0, 5000.0, -5000.0], [-900.0, 0.0, 900.0]],
        apply_logit_functions,
    )
    assert tuple(tied) == (0, [0.5, 0.5, 0.0], pytest.approx(math.log(2)))
    assert tuple(extreme) == (2, [0.0, 0.0, 1.0], 1800.0)


def test_ranking_breaks_ties_by_descending_class_index(spark):
    (ranked,) = evaluate_column_function(
        spark, "array<double>", [[0.0, 0.0, 0.0]], logits.ranked_classes
    )
    assert [(entry.class_index, entry.probability) for entry in ranked] == [
        (2, 0.3333),
        (1, 0.3333),
        (0, 0.3333),
    ]
