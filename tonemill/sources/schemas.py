"""Schema definitions for the inputs and for the tables maintained by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tonemill.errors import DataError

CURRENT_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition with constraints. A default of CURRENT_TIME resolves to the run timestamp."""

    name: str
    type: str
    required: bool = False
    default: object = None
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and primary key. Data is partitioned by the date of `day_column`.

    If `key_fixes_day` is set, rows with the same key share a date, so key lookups can prune other date partitions.
    Rows whose `done_column` is false are stored separately, so marking them done does not rewrite completed rows.
    `lineage` fields record a row's origin. They are stored with the row but read only on request.
    """

    fields: tuple[Field, ...]
    key: tuple[str, ...]
    day_column: str | None = None
    key_fixes_day: bool = False
    done_column: str | None = None
    lineage: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def ddl(self, lineage: bool = False) -> str:
        return ", ".join(
            f"`{field.name}` {field.type}"
            for field in self.fields + (self.lineage if lineage else ())
        )


def fields(**types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from column names and types."""
    return tuple(Field(name, type_name) for name, type_name in types.items())


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise a DataError listing any required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise DataError(f"missing columns: {', '.join(missing)}")


RAW_RECORD = fields(
    text="string", date_created="string", date_scrape="string", topic="string"
)

RAW_POSTS = TableSpec(
    fields(seq="bigint", run_at="timestamp_ntz") + RAW_RECORD, key=("seq",)
)

FEED_POSTS = TableSpec(
    fields(post_id="bigint", created_at="timestamp_ntz", text="string"),
    key=("post_id",),
)

TOPIC_TAGS = TableSpec(
    fields(topic="string", topic_rank="int", tags="array<string>"), key=("topic",)
)

STAGING = TableSpec(
    (
        Field("tweet_id", "bigint", required=True),
        Field("topic", "string", required=True, max_length=255),
        Field("content", "string", required=True),
        Field("crawl_at", "timestamp_ntz", required=True),
        Field("created_at", "timestamp_ntz", required=True),
        Field("predicted_sentiment", "int"),
        Field("updated_at", "timestamp_ntz", required=True, default=CURRENT_TIME),
        Field("moved_to_product", "boolean", required=True, default=False),
        Field("moved_at", "timestamp_ntz"),
        Field("processed_done", "boolean", required=True, default=False),
        Field("processed_at", "timestamp_ntz"),
    ),
    key=("tweet_id",),
    day_column="created_at",
    done_column="moved_to_product",
    lineage=fields(seq="bigint", run_at="timestamp_ntz"),
)

PRODUCT = TableSpec(
    (
        Field("staging_tweet_id", "bigint", required=True),
        Field("topic", "string", required=True, max_length=255),
        Field("predicted_sentiment", "int", required=True),
        Field("updated_at", "timestamp_ntz", required=True, default=CURRENT_TIME),
        Field("created_at", "timestamp_ntz", required=True),
        Field("processed_at", "timestamp_ntz", required=True, default=CURRENT_TIME),
    ),
    key=("staging_tweet_id",),
    day_column="created_at",
)

LABELER_ANSWERS = TableSpec(
    fields(
        answer_id="bigint",
        tweet_id="bigint",
        answered_at="timestamp_ntz",
        answer="string",
    ),
    key=("answer_id",),
    day_column="answered_at",
)

LABELED_POSTS = TableSpec(
    fields(example_id="bigint", dataset="string", text="string", sentiment="string"),
    key=("example_id",),
)

REGISTRY_EVENTS = TableSpec(
    fields(
        event_id="bigint",
        event_at="timestamp_ntz",
        model_name="string",
        event_type="string",
        model_version="string",
        stage_name="string",
        alias_name="string",
    ),
    key=("event_id",),
)

MODEL_WEIGHTS = TableSpec(
    fields(
        model_name="string",
        model_version="string",
        token="string",
        w_negative="int",
        w_neutral="int",
        w_positive="int",
    ),
    key=("model_name", "model_version", "token"),
)

EVAL_OUTPUTS = TableSpec(
    fields(
        sample_id="bigint",
        model_name="string",
        model_version="string",
        true_class="int",
        logits="array<float>",
    ),
    key=("model_name", "model_version", "sample_id"),
)

PREDICT_REQUESTS = TableSpec(
    fields(
        request_id="bigint",
        received_at="timestamp_ntz",
        text="string",
        texts="array<string>",
    ),
    key=("request_id",),
)

SERVICE_EVENTS = TableSpec(
    fields(
        event_id="bigint",
        event_at="timestamp_ntz",
        replica_name="string",
        event_type="string",
        model_version="string",
        outcome="string",
        duration_seconds="double",
        item_count="int",
        predictions="array<int>",
    ),
    key=("event_id",),
)

LABELER_REPLIES = TableSpec(
    fields(tweet_id="bigint", attempt_no="bigint", status_code="int", reply="string"),
    key=("tweet_id", "attempt_no"),
)

TRANSFORMER_FILES = TableSpec(
    fields(
        model_name="string",
        model_version="string",
        file_name="string",
        file_bytes="binary",
    ),
    key=("model_name", "model_version", "file_name"),
)

TRANSFORMER_TENSORS = TableSpec(
    fields(
        model_name="string",
        model_version="string",
        tensor_name="string",
        dims="array<int>",
        weights="array<float>",
    ),
    key=("model_name", "model_version", "tensor_name"),
)
