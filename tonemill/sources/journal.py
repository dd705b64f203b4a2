"""An append-only journal where running tasks checkpoint rows, so that expensive results survive task failure.

Spark commits a task's output only when the task succeeds. Here each batch is a Parquet file committed by an atomic
rename. Each task writes to its own folder, called a page, from which a retry can recover the completed work.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.runtime import register_pickle_by_value
from tonemill.sources.storage import Storage, escape_glob

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class JournalPageWriter:
    """Executor-side writer for a new set of numbered journal pages under the `root` URI."""

    root: str
    schema: pa.Schema

    def _open(self, page: int) -> tuple[fs.FileSystem, str]:
        filesystem, folder = fs.FileSystem.from_uri(f"{self.root}/{page}")
        filesystem.create_dir(folder)
        return filesystem, folder

    def read(self, page: int, columns: Sequence[str]) -> list[dict]:
        filesystem, folder = self._open(page)
        return pq.read_table(
            folder, filesystem=filesystem, schema=self.schema, columns=list(columns)
        ).to_pylist()

    def commit(self, page: int, rows: Sequence[Mapping]) -> None:
        filesystem, folder = self._open(page)
        name = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), self.schema),
            f"{folder}/.{name}",
            filesystem=filesystem,
        )
        filesystem.move(f"{folder}/.{name}", f"{folder}/{name}")


class Journal:
    """A journal with the DDL schema `fields`. Its folder must be accessible to all executors through PyArrow."""

    def __init__(self, spark: SparkSession, root: str, fields: str):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(fields)
        self._storage = Storage(spark)
        self._storage.make_folder(root)

    def read(self) -> DataFrame:
        """Read all rows committed so far."""
        return self.spark.read.schema(self.schema).parquet(
            escape_glob(self.root), recursiveFileLookup=True
        )

    def new_pages(self) -> JournalPageWriter:
        return JournalPageWriter(
            f"{self._storage.arrow_uri(self.root)}/{uuid.uuid4().hex}",
            to_arrow_schema(self.schema),
        )
