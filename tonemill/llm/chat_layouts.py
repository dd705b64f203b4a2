"""Detect the layout of chat records and normalize them to canonical turns.

Chat data comes as JSON or structs in many layouts, often mixed in one file. A record's fingerprint is the hash of its
field paths, such as `messages[].role`. The fingerprint selects a Layout, which maps those fields to turns. To support
a new source, add a Layout; no other code needs to change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    isnotnull,
    lit,
    map_entries,
    map_from_arrays,
    octet_length,
    raise_error,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, VariantType

from tonemill.functions.strict_json import parse_object
from tonemill.llm.columns import wrap_input_row, let, unwrap_input_row

# Spark variants are limited to 128 MiB. JSON of about a quarter of that size can exceed the limit once converted.
_SAFE_VARIANT_BYTES = 32 << 20


def _get_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _get_string(value: Column, path: str) -> Column:
    """Return the scalar at `path` as a string, or null. If the path crosses an array, concatenate its values."""
    head, array_separator, rest = path.partition("[].")
    if array_separator:
        return array_join(
            transform(_get_array(value, head), lambda item: _get_string(item, rest)), ""
        )
    is_nested = schema_of_variant(try_variant_get(value, f"$.{path}", "variant")).rlike(
        "^(ARRAY|OBJECT)"
    )
    return when(~is_nested, try_variant_get(value, f"$.{path}", "string"))


def _looked_up(key: Column, mapping: Mapping[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


@dataclass(frozen=True)
class Turn:
    """A turn built by joining the non-empty values at the `texts` paths with blank lines.

    The role is `role` if set, otherwise the value at `role_path` mapped through `aliases`. A turn with a fixed role
    is omitted if all of its text fields are missing.
    """

    texts: tuple[str, ...]
    role: str | None = None
    role_path: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [*self.texts, *filter(None, [self.role_path])]

    def turns(self, value: Column) -> Column:
        def build_turn(texts: Column) -> Column:
            role = (
                lit(self.role)
                if self.role
                else coalesce(_get_string(value, self.role_path), lit(""))
            )
            if self.aliases:
                role = let(
                    role, lambda name: coalesce(_looked_up(name, self.aliases), name)
                )
            turns = array(
                struct(
                    role.alias("role"),
                    array_join(array_remove(texts, ""), "\n\n").alias("text"),
                )
            )
            return (
                F.filter(turns, lambda _: exists(texts, isnotnull))
                if self.role
                else turns
            )

        return let(
            array(*(_get_string(value, path) for path in self.texts)), build_turn
        )


@dataclass(frozen=True)
class ForEach:
    """A rule that extracts the turns in `parts` from each element of the array at `path`."""

    path: str
    parts: tuple[Turn, ...]

    def paths(self) -> list[str]:
        return [f"{self.path}[].{path}" for part in self.parts for path in part.paths()]

    def turns(self, value: Column) -> Column:
        nested = transform(
            _get_array(value, self.path),
            lambda item: concat(*(p.turns(item) for p in self.parts)),
        )
        return coalesce(flatten(nested), array())


@dataclass(frozen=True)
class Layout:
    """The ordered parts of a conversation. A record must have the `required` paths; the others are optional."""

    name: str
    parts: tuple[Turn | ForEach, ...]
    required: tuple[str, ...]

    def paths(self) -> list[str]:
        return [path for part in self.parts for path in part.paths()]

    def fingerprints(self) -> Iterator[str]:
        optional = sorted(set(self.paths()) - set(self.required))
        for count in range(len(optional) + 1):
            for subset in combinations(optional, count):
                yield hashlib.sha256(
                    "\n".join(sorted([*self.required, *subset])).encode()
                ).hexdigest()[:16]

    def turns(self, value: Column) -> Column:
        return concat(*(part.turns(value) for part in self.parts))


_SYSTEM_TURN = Turn(("system", "system_prompt"), "system")
_ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _prompt_response_layout(
    prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    parts = (
        _SYSTEM_TURN,
        Turn(prompt_paths, "user"),
        Turn((response_path,), "assistant"),
    )
    return Layout(
        f"{prompt_paths[0]}_{response_path}", parts, (prompt_paths[0], response_path)
    )


def _message_list_layout(
    path: str, role: str, texts: tuple[str, ...], aliases: Mapping[str, str]
) -> Layout:
    return Layout(
        path,
        (_SYSTEM_TURN, ForEach(path, (Turn(texts, role_path=role, aliases=aliases),))),
        (f"{path}[].{role}",),
    )


LAYOUTS = (
    _message_list_layout("messages", "role", ("content", "content[].text"), {}),
    _message_list_layout("conversations", "from", ("value",), _ROLE_ALIASES),
    _message_list_layout("contents", "role", ("parts[].text",), _ROLE_ALIASES),
    _message_list_layout("dialog.turns", "speaker", ("utterance",), _ROLE_ALIASES),
    Layout(
        "history",
        (
            _SYSTEM_TURN,
            ForEach(
                "history", (Turn(("user",), "user"), Turn(("assistant",), "assistant"))
            ),
        ),
        ("history[].user",),
    ),
    _prompt_response_layout(("instruction", "input"), "output"),
    _prompt_response_layout(("instruction", "context"), "response"),
    _prompt_response_layout(("prompt",), "completion"),
    _prompt_response_layout(("prompt",), "response"),
    _prompt_response_layout(("question", "context"), "answer"),
    _prompt_response_layout(("question",), "response"),
)


def field_paths(value: Column, max_depth: int) -> Column:
    """Return the sorted, distinct paths of a variant's non-null scalars, up to `max_depth` levels deep."""

    def make_node(path: Column, node_value: Column) -> Column:
        return struct(path.alias("path"), node_value.alias("value"))

    def expand_node(node: Column) -> Column:
        entries = map_entries(node["value"].try_cast("map<string, variant>"))
        items = node["value"].try_cast("array<variant>")
        return coalesce(
            transform(
                entries,
                lambda entry: make_node(
                    concat_ws(".", node["path"], entry["key"]), entry["value"]
                ),
            ),
            transform(
                items,
                lambda item: make_node(concat_ws("", node["path"], lit("[]")), item),
            ),
            array(node),
        )

    nodes = array(make_node(lit(None).cast("string"), value))
    for _ in range(max_depth):
        nodes = flatten(transform(nodes, expand_node))
    scalars = F.filter(
        nodes,
        lambda leaf: ~schema_of_variant(leaf["value"]).rlike("^(ARRAY|OBJECT|VOID)"),
    )
    return sort_array(array_compact(array_distinct(scalars["path"])))


def _as_variant(records: DataFrame) -> Column:
    """Convert `record` to a variant. Malformed JSON becomes null, but an oversized record fails the job."""
    record = col("record")
    data_type = records.schema["record"].dataType
    if not isinstance(data_type, StringType):
        return (
            record if isinstance(data_type, VariantType) else to_variant_object(record)
        )
    # Unlike `try_parse_json`, this accepts strings longer than 20 million characters.
    parsed = parse_object(
        concat(lit('{"values":['), record, lit("]}")), "values array<variant>"
    )["values"]
    size_check = when(
        octet_length(record) > _SAFE_VARIANT_BYTES,
        raise_error("a chat record is too large to parse"),
    )
    return coalesce(
        let(parsed, lambda values: when(size(values) == 1, values[0])), size_check
    )


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add `field_paths`, `fingerprint`, `layout` and `turns`, an array of (`role`, `text`), to each `record`.

    A record is a JSON string, struct or variant of up to 128 MiB. Larger records fail the job; `collect_turns` splits
    long conversations into parts.

    Fields that no layout references, such as ids and metadata, are excluded from the fingerprint, and null fields are
    treated as missing. If layouts share a fingerprint, the first takes precedence. A message's missing text or role
    defaults to an empty string. Null, malformed and unrecognized records are kept with null `turns`, and their
    `field_paths` show which paths a new Layout must declare.
    """
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    layout_names = {
        fingerprint: layout.name
        for layout in reversed(layouts)
        for fingerprint in layout.fingerprints()
    }
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    value = col("value")
    paths = col("field_paths")
    fingerprint = sha2(
        array_join(array_intersect(paths, lit(known_paths)), "\n"), 256
    ).substr(1, 16)
    turns_df = (
        wrap_input_row(records, value=_as_variant(records))
        .withColumn("field_paths", field_paths(value, max_depth))
        .withColumn("fingerprint", fingerprint)
        .withColumn("layout", _looked_up(col("fingerprint"), layout_names))
        .withColumn(
            "turns",
            coalesce(
                *(
                    when(col("layout") == layout.name, layout.turns(value))
                    for layout in layouts
                )
            ),
        )
    )
    return unwrap_input_row(turns_df, "field_paths", "fingerprint", "layout", "turns")
