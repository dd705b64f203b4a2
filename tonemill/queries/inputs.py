"""Readers for the exported tables, and sandboxes seeded from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.cleaning import topic_names
from tonemill.operators.registry import ModelRoles, roles_by_model
from tonemill.operators.scoring import ModelStore
from tonemill.plans.ingest import LoadRules
from tonemill.plans.registry import Registry
from tonemill.plans.warehouse import Warehouse
from tonemill.runtime import scratch_folder
from tonemill.sources import schemas
from tonemill.streaming.runner import read_file_stream

# The export timestamp, which the queries use as the current time, and the name of the served model.
EXPORT_TIME = datetime(2024, 1, 31)
SERVED_MODEL = "tone_base"

TABLES = {
    "raw_posts": schemas.RAW_POSTS,
    "feed_posts": schemas.FEED_POSTS,
    "topic_tags": schemas.TOPIC_TAGS,
    "staging_posts": schemas.STAGING,
    "product_posts": schemas.PRODUCT,
    "labeler_answers": schemas.LABELER_ANSWERS,
    "labeler_replies": schemas.LABELER_REPLIES,
    "labeled_posts": schemas.LABELED_POSTS,
    "registry_events": schemas.REGISTRY_EVENTS,
    "model_weights": schemas.MODEL_WEIGHTS,
    "transformer_files": schemas.TRANSFORMER_FILES,
    "eval_outputs": schemas.EVAL_OUTPUTS,
    "predict_requests": schemas.PREDICT_REQUESTS,
    "service_events": schemas.SERVICE_EVENTS,
}


class Export:
    """An export directory containing one Parquet file or directory per table in TABLES."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(TABLES[table].ddl()).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream."""
        return read_file_stream(self.spark, self.path(table), TABLES[table])

    def labeled(self) -> DataFrame:
        """Read the labeled posts with an inferred schema so that validation can detect missing columns."""
        return self.spark.read.parquet(self.path("labeled_posts"))

    def load_rules(self) -> LoadRules:
        return LoadRules(topic_names(self.read("topic_tags")))

    def store(self) -> ModelStore:
        return ModelStore(self.read("model_weights"))

    def roles(self, model_name: str) -> ModelRoles:
        return roles_by_model(self.read("registry_events")).get(
            model_name, ModelRoles()
        )

    def sandbox(self, purpose: str) -> str:
        """Return a new scratch directory for a job's output."""
        return scratch_folder(self.spark, purpose)

    def warehouse(self, *tables: str) -> Warehouse:
        """Create a sandbox warehouse, seeding the given tables ('staging', 'product') from the export."""
        warehouse = Warehouse(self.spark, self.sandbox("warehouse"))
        for name in tables:
            getattr(warehouse, name).adopt(self.path(f"{name}_posts"))
        return warehouse

    def registry(self, events: bool = True, weights: bool = True) -> Registry:
        """Create a sandbox registry, seeded by default with the exported events and weights."""
        registry = Registry(self.spark, self.sandbox("registry"))
        if events:
            registry.events.adopt(self.path("registry_events"))
        if weights:
            registry.weights.adopt(self.path("model_weights"))
        return registry

    def transformer_registry(self, *tables: str) -> Registry:
        """Create a sandbox registry, seeding `tables` ('events', 'files', 'tensors') from the transformer export."""
        registry = Registry(self.spark, self.sandbox("registry"))
        for name in tables:
            getattr(registry, name).adopt(self.path(f"transformer_{name}"))
        return registry
