"""Strict parsing of the labeller's JSON replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import struct, when

from tonemill.functions.labels import class_index
from tonemill.functions.strict_json import parse_object
from tonemill.functions.text import bind


def parse_reply(reply: Column) -> Column:
    """Return a struct of `status` ('ok', 'bad_label', 'no_label' or 'unreadable') and `class_index` (null unless ok).

    A reply is 'unreadable' unless it consists of exactly one JSON object with no trailing text.
    """

    def build_result(parsed: Column) -> Column:
        index = class_index(parsed["sentiment"])
        status = (
            when(parsed.isNull(), "unreadable")
            .when(parsed["sentiment"].isNull(), "no_label")
            .when(index.isNull(), "bad_label")
            .otherwise("ok")
        )
        return struct(status.alias("status"), index.alias("class_index"))

    return bind(parse_object(reply, "sentiment string"), build_result)
