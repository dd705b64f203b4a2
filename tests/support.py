"""Helpers to build small tables, compare results, and simulate interrupted jobs."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from tonemill.plans.registry import Registry
from tonemill.plans.warehouse import Warehouse
from tonemill.queries.inputs import TABLES
from tonemill.runtime import create_local_df
from tonemill.session import preferring
from tonemill.sources.schemas import MODEL_WEIGHTS, REGISTRY_EVENTS, TableSpec
from tonemill.sources.versioned import VersionedFolder

NOW = datetime(2024, 1, 31)

WEIGHTS = {"bad": (2000, 0, -1000), "meh": (0, 1000, 0), "good": (-1000, 0, 2000)}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def day(day_of_month: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day_of_month, hour, minute)


def make_dataframe(
    spark: SparkSession, schema: str | TableSpec, records: Iterable[tuple]
) -> DataFrame:
    empty_df = create_local_df(
        spark, [], schema if isinstance(schema, str) else schema.ddl()
    )
    return create_local_df(
        spark,
        [dict(zip(empty_df.columns, record, strict=True)) for record in records],
        empty_df.schema,
    )


def write_parquet(path: Path | str, spec: TableSpec, records: Iterable[tuple]) -> str:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spec.columns, r, strict=True)) for r in records], schema
        ),
        path,
    )
    return str(path)


def _sort_key(record: tuple) -> list:
    return [
        (value is None, str(value)) for value in record if not isinstance(value, float)
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        records,
        key=lambda record: [
            (value is None, 0 if value is None else value) for value in record
        ],
    )


def evaluate_column_function(
    spark: SparkSession,
    type_name: str,
    values: Sequence,
    function: Callable[[Column], Column],
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_dataframe(spark, f"n int, value {type_name}", enumerate(values)).coalesce(
        1
    )
    return [result for _, result in rows(df.select("n", function(col("value"))))]


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = connection.sql(statement)
        return relation.columns, relation.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    columns, expected = run_sql(data_dir, statement)
    actual = [tuple(row) for row in result_df.collect()]
    assert result_df.columns == columns
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the untruncated physical plan of every write within the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record(writer: DataFrameWriter, df: DataFrame) -> None:
        with preferring(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
            plans.append(physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record):
        yield plans


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs that `action` triggers, including broadcasts and shuffle stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at_commit(target: VersionedFolder) -> Iterator[None]:
    """Simulate a job killed just before committing to `target`, and assert that the block raises `Stopped`."""
    with patch.object(target, "commit", side_effect=Stopped), pytest.raises(Stopped):
        yield


def hit(
    seq: int,
    text: str | None,
    run_at: datetime = day(20, 18),
    topic: str | None = "Derby",
    **timestamps,
) -> tuple:
    timestamps = {
        "created": "2024-01-20 17:30:00",
        "scraped": "2024-01-20 18:01:00",
        **timestamps,
    }
    return seq, run_at, text, timestamps["created"], timestamps["scraped"], topic


def post(
    post_id: int,
    content: str = "good",
    created_at: datetime = day(30),
    topic: str = "Derby",
    moved=False,
) -> tuple:
    moved_at = created_at if moved else None
    return (
        post_id,
        topic,
        content,
        created_at,
        created_at,
        None,
        created_at,
        moved,
        moved_at,
        False,
        None,
    )


def product_row(
    post_id: int,
    sentiment: int = 1,
    created_at: datetime = day(30),
    topic: str = "Derby",
) -> tuple:
    return post_id, topic, sentiment, day(30, 12), created_at, day(30, 12)


def registry_events(*changes: tuple) -> list[tuple]:
    """Build registry events, in the given order, from (model, type, version, stage or alias) tuples."""
    return [
        (
            n,
            day(1) + timedelta(hours=n),
            model,
            event_type,
            version,
            *((name, None) if event_type == "set_stage" else (None, name)),
        )
        for n, (model, event_type, version, name) in enumerate(changes, 1)
    ]


def make_warehouse(
    spark: SparkSession, folder: str, staging: Iterable = (), product: Iterable = ()
) -> Warehouse:
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    for table, records in ((warehouse.staging, staging), (warehouse.product, product)):
        if records:
            table.overwrite(make_dataframe(spark, table.spec, records))
    return warehouse


def make_registry(
    spark: SparkSession,
    folder: str,
    changes: Sequence = (),
    weights: Mapping | None = None,
) -> Registry:
    """Create a model registry. By default, version 1 of model 'm' has the champion alias and uses WEIGHTS."""
    changes = changes or [
        ("m", "register", "1", None),
        ("m", "set_alias", "1", "champion"),
    ]
    weights = weights or {("m", "1"): WEIGHTS}
    weight_rows = [
        (*version, token, *values)
        for version, token_weights in weights.items()
        for token, values in token_weights.items()
    ]
    registry = Registry(spark, f"{folder}/registry")
    registry.events.adopt(
        write_parquet(
            f"{folder}/events.parquet", REGISTRY_EVENTS, registry_events(*changes)
        )
    )
    registry.weights.adopt(
        write_parquet(f"{folder}/weights.parquet", MODEL_WEIGHTS, weight_rows)
    )
    return registry


def weighted_f1(pairs: Sequence[tuple[int, int]]) -> float:
    """Compute the support-weighted F1 score of (true, predicted) label pairs."""
    true_counts = Counter(t for t, _ in pairs)
    predicted_counts = Counter(p for _, p in pairs)
    true_positives = Counter(t for t, p in pairs if t == p)
    return math.fsum(
        support * 2 * true_positives[c] / (support + predicted_counts[c])
        for c, support in true_counts.items()
    ) / len(pairs)


def accuracy(pairs: Sequence[tuple[int, int]]) -> float:
    return sum(true == predicted for true, predicted in pairs) / len(pairs)
