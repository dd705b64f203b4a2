"""Format conversations for training: apply a chat template, escape message text and compute loss spans."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    format_string,
    get,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

from tonemill.llm.chat_layouts import LAYOUTS, Layout, canonical_turns
from tonemill.llm.columns import wrap_input_row, let, unwrap_input_row, sanitize_text


def escape(text: Column) -> Column:
    """Escape special tokens by inserting an extra backslash into every `<|`, `<\\|` and so on."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, the URL-encoded role, a newline, escaped text and `turn_end`."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if (
            not self.turn_start[:2] == self.turn_end[:2] == "<|"
            or self.turn_start in self.turn_end
        ):
            raise ValueError(
                "the markers must differ, and begin with '<|', which is what texts are cleared of"
            )

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.turn_start), url_encode(turn["role"]), lit("\n"))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as text. The outputs for consecutive arrays can be concatenated directly."""
        end = lit(self.turn_end)
        rendered = transform(
            turns, lambda turn: concat(self._header(turn), escape(turn["text"]), end)
        )
        return array_join(rendered, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return a (`start`, `length`) span for the text of each turn whose role is in `trained_roles`.

        Spans are zero-based and measured in code points of the rendered text.
        """

        def make_span(start: Column, length: Column) -> Column:
            return struct(start.alias("start"), length.alias("length"))

        def append_span(spans: Column, turn: Column) -> Column:
            last = element_at(spans, -1)
            start = (
                last["start"]
                + last["length"]
                + len(self.turn_end)
                + F.length(self._header(turn))
            )
            return array_append(spans, make_span(start, F.length(escape(turn["text"]))))

        spans = aggregate(
            turns, array(make_span(lit(-len(self.turn_end)), lit(0))), append_span
        )
        return F.filter(
            spans,
            lambda _, index: get(turns, index - 1)["role"].isin(*self.trained_roles),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse the output of `render` back into turns."""

        def parse_turn(part: Column, role: Column) -> Column:
            text = substring(
                part,
                F.length(role) + 2,
                F.length(part) - F.length(role) - 1 - len(self.turn_end),
            )
            return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

        parts = array_remove(split(formatted, re.escape(self.turn_start)), "")
        return transform(
            parts,
            lambda part: let(
                substring_index(part, "\n", 1), lambda role: parse_turn(part, role)
            ),
        )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract the original, unescaped text of each span."""
    return transform(
        spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add `layout`, the `formatted` text and its `loss_spans` to each `record`, without a shuffle.

    All three are null for a record that `canonical_turns` cannot parse. Turns with empty text are kept, with a
    zero-length span. Records are not deduplicated.
    """
    turns = col("turns")
    turns_df = canonical_turns(wrap_input_row(records, record=col("record")), layouts)
    formatted_df = turns_df.withColumns(
        {"formatted": template.render(turns), "loss_spans": template.loss_spans(turns)}
    )
    return unwrap_input_row(formatted_df, "layout", "formatted", "loss_spans")


def audit_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of each conversation's turns and loss text from its formatted parts.

    A part that could not be formatted fails the job. Checksums require collecting each conversation into one row.
    """
    format_error = raise_error(
        format_string("a part of conversation %s could not be formatted", "conv_id")
    )
    text = coalesce("formatted", format_error)
    loss_text = array_join(extract_span_texts(text, col("loss_spans")), "").alias(
        "trained"
    )
    part = struct(
        isnull("part").alias("last"),
        "part",
        template.parse(text).alias("turns"),
        loss_text,
    )
    parts_df = formatted_df.select(
        "conv_id", part.alias("part"), F.length(text).alias("chars"), "layout"
    )
    conversations_df = parts_df.groupBy("conv_id").agg(
        sort_array(collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
        F.min("layout").alias("layout"),
    )
    turns = flatten("parts.turns")
    loss_text = array_join("parts.trained", "")
    lines = transform(
        turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return conversations_df.select(
        "conv_id",
        size(turns).cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )


def collect_turns(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Group (`conv_id`, `turn`, `role`, `text`) rows by `conv_id` and `part` into `messages` of (`role`, `content`).

    Each part covers `turns_per_part` turn numbers, so very long conversations are split across rows. Null roles and
    texts become empty strings. Rows with a null `turn` go in the null part, which comes last. Ties are broken by role,
    then text, and duplicates are kept. Rows with a null `conv_id` form a single conversation.
    """
    message = struct(
        sanitize_text("role").alias("role"), sanitize_text().alias("content")
    )
    sorted_turns = sort_array(collect_list(struct("turn", message.alias("message"))))
    part = floor(col("turn") / turns_per_part).alias("part")
    return df.groupBy("conv_id", part).agg(sorted_turns["message"].alias("messages"))
