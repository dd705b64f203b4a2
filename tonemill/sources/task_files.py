"""Read files directly in Spark tasks, for cases where the built-in readers would alter or skip content."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tonemill.runtime import create_local_df
from tonemill.sources.storage import Storage

Opener = Callable[[], pa.NativeFile]
FileReader = Callable[[str, Opener], Iterator[pa.RecordBatch]]


def list_non_empty_files(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Return the containing folder and the names of the non-empty files at `path`, which may be a file or folder."""
    path_parts = [
        file_path.rpartition("/")
        for file_path, size in Storage(spark).data_files(path).items()
        if size
    ]
    return (path_parts[0][0] or ".") if path_parts else path, [
        name for *_, name in path_parts
    ]


def map_files(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    reader: FileReader,
    schema: str,
) -> DataFrame:
    """Read the named files in parallel, calling `reader` with each file's name and a function that opens it."""
    folder_uri = Storage(spark).arrow_uri(folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name in batch["name"].to_pylist():
                yield from reader(
                    name, partial(filesystem.open_input_stream, f"{root}/{name}")
                )

    return create_local_df(
        spark, [{"name": name} for name in names], "name string"
    ).mapInArrow(read_files, schema)
