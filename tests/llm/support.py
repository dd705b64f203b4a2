"""Small test corpora and shared test helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe, physical_plan, rows

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

SYLLABLES = {
    "north": "th er an in ing ed ou st wh ly".split(),
    "south": "ción os as ñ que ado ra mi ez ll".split(),
    "east": "ка ло ми ну ре ст ов ий за пр".split(),
}


def prose(seed: int, length: int = 120, language: str = "north") -> str:
    rng = random.Random(f"{language} {seed}")
    random_words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(length)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 2, 1])[0]
        for word in random_words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    " three short\twords ",
    "no break spaces\x1cand\x85more \x00 İ K ß É",
    "😀 👩‍👩‍👧 漢字 123 #*$%&|<> it's we'll",
    "same line\nsame line\n\n \nsame line \nsame line",
    "again " * 60,
    "x" * 70_000,
    prose(0, 30_000),
]


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWER_TABLE) if lower else text or "",
    )


def reference_component_labels(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_dataframe(
        spark, "doc_id bigint, text string", enumerate(texts)
    ).coalesce(2)


def with_conflicting_columns(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus one with a dot in its name."""
    return docs.withColumns({name: lit("mine") for name in [*names, "row", "a.b"]})


def assert_columns_preserved(result: DataFrame, names: Sequence[str]) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert set(rows(result, *names, "row", "`a.b`")) == {("mine",) * (len(names) + 2)}


def assert_native_plan(result: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(result))


def assert_columns_match_sql(result: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "conversations"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(query)
        assert rows(result, *expected.columns) == sorted(expected.fetchall())
