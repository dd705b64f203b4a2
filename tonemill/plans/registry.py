"""Model registry: event log, stored weights, and training and validation run records."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonemill.errors import CommitConflict
from tonemill.functions.times import as_utc
from tonemill.operators.registry import ModelRoles, latest_in_stage, roles_by_model
from tonemill.operators.rows import all_equal
from tonemill.operators.scoring import Model, ModelStore, TokenModel, load_version
from tonemill.operators.transformer import (
    Transformer,
    load_transformer,
    read_tokenizer_file,
)
from tonemill.runtime import create_local_df
from tonemill.sources.schemas import (
    MODEL_WEIGHTS,
    REGISTRY_EVENTS,
    TRANSFORMER_FILES,
    TRANSFORMER_TENSORS,
)
from tonemill.sources.table import Table

log = logging.getLogger(__name__)

_RUNS = "runs"


@dataclass
class RunRecord:
    """A run's metadata and results. `metrics` and `tags` refer to `model_version`."""

    run_id: str
    model_name: str
    status: str = "failed"
    model_version: str | None = None
    champion_model: str | None = None
    champion_version: str | None = None
    promoted: bool = False
    parameters: dict = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)
    champion_metrics: dict = field(default_factory=dict)
    tags: dict = field(default_factory=dict)
    artifacts: dict[str, str] = field(default_factory=dict)


class Registry:
    """A file-based model registry. Supports one writer at a time; a concurrent run fails."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.events = Table(spark, f"{root}/events", REGISTRY_EVENTS)
        self.weights = Table(spark, f"{root}/weights", MODEL_WEIGHTS)
        self.files = Table(spark, f"{root}/files", TRANSFORMER_FILES)
        self.tensors = Table(spark, f"{root}/tensors", TRANSFORMER_TENSORS)
        self.storage = self.events.folder.storage

    def store(self) -> ModelStore:
        return ModelStore(self.weights.read())

    def all_roles(self) -> dict[str, ModelRoles]:
        return roles_by_model(self.events.read()) if self.events.exists() else {}

    def roles(self, model_name: str) -> ModelRoles:
        return self.all_roles().get(model_name, ModelRoles())

    def load(
        self,
        model_name: str | None,
        version: str | None,
        store: ModelStore | None = None,
    ) -> Model | None:
        """Load a version as a token model or transformer, or return None if nothing is stored for it."""
        if version is None:
            return None
        model = (
            store.load(model_name, version)
            if store
            else load_version(self.weights.read(), (model_name, version))
        )
        if model or not self.files.exists():
            return model
        version_filter = all_equal({"model_name": model_name, "model_version": version})
        return load_transformer(
            self.files.read().filter(version_filter),
            self.tensors.read().filter(version_filter),
        )

    def tokenizer(self, model_name: str, version: str) -> bytes:
        """Read a version's tokenizer file. Raises an error if it is missing."""
        return read_tokenizer_file(
            self.files.read().filter(
                all_equal({"model_name": model_name, "model_version": version})
            )
        )

    def champion(self, model_name: str) -> Model | None:
        """Load the model's current champion, or return None if there is none or it cannot be loaded."""
        return self.load(model_name, self.roles(model_name).champion)

    def latest_in_stage(self, model_name: str, stage: str) -> str | None:
        latest_versions = latest_in_stage(
            self.events.read().filter(col("model_name") == model_name)
        )
        row = latest_versions.filter(col("stage_name") == stage).first()
        return row.model_version if row else None

    def runs(self) -> list[RunRecord]:
        """Return the finished runs, oldest first."""
        return [
            self.read_record(path)
            for path in self.events.snapshot().notes.get(_RUNS, {}).values()
        ]

    def read_record(self, path: str) -> RunRecord:
        return RunRecord(**json.loads(self.storage.read(f"{self.root}/{path}")))

    def tags(self, model_name: str, version: str) -> dict:
        """Merge a version's tags across runs, with later runs taking precedence."""
        paths = self.events.snapshot().notes.get(_RUNS, {})
        runs = (
            self.read_record(path)
            for run_id, path in paths.items()
            if f"/{model_name}/" in run_id
        )
        matching_runs = (
            run
            for run in runs
            if (run.model_name, run.model_version) == (model_name, version)
        )
        return {
            name: value for run in matching_runs for name, value in run.tags.items()
        }

    def artifact(
        self, record: RunRecord, name: str, schema: str | None = None
    ) -> DataFrame:
        """Read a run's table artifact, limited to the columns in `schema` if given."""
        return self.spark.read.load(
            f"{self.root}/{record.artifacts[name]}", "parquet", schema
        )


class Run:
    """Buffers a run's registry events and commits them atomically with the run record.

    A run is identified by its job, model, timestamp and parameters. If it has already `finished`, `record` holds the
    saved record, so a restart neither registers a second version nor duplicates events. A failure before the commit
    writes no events, so an alias is never left deleted without being reassigned.
    """

    def __init__(
        self,
        registry: Registry,
        job: str,
        model_name: str,
        now: datetime,
        parameters: Mapping | None = None,
    ):
        self.registry = registry
        self.now = as_utc(now)
        self._base = registry.events.snapshot()
        self._folder = f"{_RUNS}/{uuid.uuid4().hex}"
        self._events: list[dict] = []
        parameters = dict(parameters or {})
        digest = hashlib.sha256(
            json.dumps(parameters, sort_keys=True).encode()
        ).hexdigest()[:16]
        run_id = f"{job}/{model_name}/{self.now.isoformat()}/{digest}"
        existing_path = self._base.notes.get(_RUNS, {}).get(run_id)
        self.finished = existing_path is not None
        self.record = (
            registry.read_record(existing_path)
            if existing_path
            else RunRecord(run_id, model_name, parameters=parameters)
        )

    def _event(self, event_type: str, **values: str) -> None:
        self._events.append(
            {"event_type": event_type, "model_name": self.record.model_name, **values}
        )

    def register(
        self, version: str, model: TokenModel | Transformer | None = None
    ) -> None:
        """Register a new version in the Staging stage, set its version and date aliases, and save its weights."""
        registry = self.registry
        if registry.events.snapshot().version != self._base.version:
            raise CommitConflict("another run has changed the registry")
        key_columns = {
            "model_name": lit(self.record.model_name),
            "model_version": lit(version),
        }

        def upsert_version(table: Table, df: DataFrame) -> None:
            table.upsert(df.withColumns(key_columns), on=list(key_columns))

        if isinstance(model, Transformer):
            upsert_version(registry.tensors, model.tensors.rows)
            upsert_version(registry.files, model.files.rows)
        elif model:
            upsert_version(registry.weights, model.weights)
        self.record.model_version = version
        self._event("register", model_version=version)
        self.set_stage("Staging")
        self.set_alias(f"v{version}")
        self.set_alias(f"{self.now:%Y%m%d}")

    def set_stage(self, stage: str) -> None:
        self._event(
            "set_stage", model_version=self.record.model_version, stage_name=stage
        )

    def set_alias(self, alias: str, taken_from: str | None = None) -> None:
        """Assign the alias to the run's version, first deleting it from the model `taken_from` if given."""
        if taken_from:
            self._event("delete_alias", model_name=taken_from, alias_name=alias)
        self._event(
            "set_alias", model_version=self.record.model_version, alias_name=alias
        )

    def artifact_path(self, name: str) -> str:
        """Add an artifact to the run record and return its output path."""
        self.record.artifacts[name] = f"{self._folder}/{name}"
        return f"{self.registry.root}/{self.record.artifacts[name]}"

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as a Parquet run artifact and read it back."""
        path = self.artifact_path(name)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def finish(self, status: str) -> RunRecord:
        """Commit the buffered events and the run record."""
        events = self.registry.events
        self.record.status = status
        path = f"{self._folder}/run.json"
        record_json = json.dumps(asdict(self.record))
        self.registry.storage.create(
            f"{self.registry.root}/{path}", record_json.encode()
        )
        staged_segments = []
        if self._events:
            first_id = events.highest_key(self._base.segments) + 1
            rows = [
                {"event_id": event_id, "event_at": self.now, **event}
                for event_id, event in enumerate(self._events, first_id)
            ]
            staged_segments = events.stage(
                create_local_df(events.spark, rows, events.spec.ddl()).coalesce(1)
            )
        run_paths = {**self._base.notes.get(_RUNS, {}), self.record.run_id: path}
        events.folder.commit(self._base, add=staged_segments, notes={_RUNS: run_paths})
        log.info("finished %s", record_json)
        return self.record
