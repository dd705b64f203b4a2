"""Strict readers for JSON array and JSON Lines files that validate the entire input.

Spark's JSON reader stops after the first value in a file or line and ignores trailing content. Lines are therefore
parsed with `parse_object`, and array files are first validated by the standard library parser, in a task that opens
them with PyArrow. Lines are read in parallel. An array is read by a single task, which needs about four times the file
size in memory, so writers should roll over to a new array file after a few hundred megabytes.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Collection, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error
from pyspark.sql.types import StructType

from tonemill.functions.strict_json import STRICT_JSON, parse_object
from tonemill.operators.rows import with_column_no_pushdown
from tonemill.parallelism import batched_listing
from tonemill.runtime import create_local_df, register_pickle_by_value
from tonemill.sources.storage import file_name, escape_glob
from tonemill.sources.task_files import Opener, map_files

register_pickle_by_value(__name__)

_CHUNK_BYTES = 1 << 20
_WHITE_SPACE = " \t\r\n"

# Raise Spark's parser limits so that it does not reject a file that has passed validation.
_JSON_PARSER_LIMITS = {"maxNestingDepth": 2**31 - 1, "maxNumLen": 2**31 - 1}


class JsonFileInfo(NamedTuple):
    """A file's first non-whitespace character, and its record count if it is a single array of objects."""

    opening: str
    records: int | None


def _inspect_stream(stream: pa.NativeFile) -> JsonFileInfo:
    """Validate JSON structure only, saving memory by using one byte per character and discarding parsed objects."""
    decoded = codecs.iterdecode(
        iter(partial(stream.read, _CHUNK_BYTES), b""), "utf-8-sig"
    )
    first_char = ""
    chunks = (chunk.encode("ascii", "replace").decode() for chunk in decoded)
    try:
        first_chunk = next(
            filter(None, (chunk.lstrip(_WHITE_SPACE) for chunk in chunks)), ""
        )
        if (first_char := first_chunk[:1]) != "[":
            return JsonFileInfo(first_char, None)
        # `parse_constant=int` rejects NaN and Infinity, which are not valid JSON.
        items = json.loads(
            "".join(chain([first_chunk], chunks)),
            object_pairs_hook=lambda _: dict,
            parse_constant=int,
        )
    except (ValueError, RecursionError):
        return JsonFileInfo(first_char, None)
    return JsonFileInfo(
        first_char, len(items) if items.count(dict) == len(items) else None
    )


def inspect_files(
    spark: SparkSession, folder: str, file_names: Collection[str]
) -> DataFrame:
    """Return the `file_name` and `JsonFileInfo` fields of each given file. Missing files are treated as empty."""

    def inspect_file(name: str, open_file: Opener) -> Iterator[pa.RecordBatch]:
        first_char, count = "", None
        with suppress(FileNotFoundError), open_file() as stream:
            first_char, count = _inspect_stream(stream)
        yield pa.record_batch(
            {
                "file_name": [name],
                "opening": [first_char],
                "records": pa.array([count], pa.int64()),
            }
        )

    return map_files(
        spark,
        folder,
        file_names,
        inspect_file,
        "file_name string, opening string, records bigint",
    )


def _escaped_paths(folder: str, file_names: Collection[str]) -> list[str]:
    return [escape_glob(f"{folder}/{name}") for name in file_names]


def scan_json_arrays(
    spark: SparkSession, folder: str, file_names: Collection[str], schema: str
) -> DataFrame:
    """Read validated JSON array files with the given `schema` plus `file_name`, preserving record order.

    A file corrupted after validation fails the action that reads it.
    """
    if not file_names:
        return create_local_df(spark, [], f"{schema}, file_name string")
    reader = spark.read.options(
        multiLine=True, mode="FAILFAST", **STRICT_JSON, **_JSON_PARSER_LIMITS
    )
    with batched_listing(spark):
        return reader.json(_escaped_paths(folder, file_names), schema).select(
            "*", file_name()
        )


def scan_json_lines(
    spark: SparkSession, folder: str, file_names: Collection[str], schema: str
) -> DataFrame:
    """Parse non-blank lines with `schema` and add `file_name`. A line that is not a single object fails the action."""
    if not file_names:
        return create_local_df(spark, [], f"{schema}, file_name string")
    with batched_listing(spark):
        lines_df = (
            spark.read.text(_escaped_paths(folder, file_names))
            .select("value", file_name())
            .filter(col("value").rlike(r"\S"))
        )
    parse_error = raise_error(
        concat(lit(f"unreadable JSON in {folder}: "), "file_name")
    )
    parsed_df = with_column_no_pushdown(
        lines_df, "record", coalesce(parse_object(col("value"), schema), parse_error)
    )
    return parsed_df.select(
        *(col("record")[name].alias(name) for name in StructType.fromDDL(schema).names),
        "file_name",
    )
