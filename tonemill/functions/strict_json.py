"""Strict JSON parsing that requires the entire input to be a single JSON value.

Spark's parser stops after the first value and ignores trailing content. To detect this, the input is wrapped in a
two-element array whose second element is a random sentinel that the input cannot forge. The sentinel is parsed as the
second element only if exactly one complete value precedes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, try_validate_utf8, when

from tonemill.functions.text import bind

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_object(text: Column, fields: str) -> Column:
    """Parse the text into a struct with the given `fields`. Return null unless it is exactly one JSON object."""
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['),
        try_validate_utf8(text),
        lit(f',{{"{_SENTINEL}":true}}]}}'),
    )

    def unwrap(envelope: Column) -> Column:
        return when(
            envelope["damage"].isNull() & get(envelope[_SENTINEL], 1)[_SENTINEL],
            get(envelope[_SENTINEL], 0),
        )

    schema = f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, damage string"
    return bind(
        from_json(
            wrapped_json, schema, {**STRICT_JSON, "columnNameOfCorruptRecord": "damage"}
        ),
        unwrap,
    )
