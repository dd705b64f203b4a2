"""Read and publish train and test datasets stored as JSON records with text and sentiment fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit

from tonemill.errors import DataError
from tonemill.operators.numbering import materialize_positions
from tonemill.runtime import observe_metrics
from tonemill.sources.json_arrays import (
    inspect_files,
    scan_json_arrays,
    scan_json_lines,
)
from tonemill.sources.task_files import list_non_empty_files
from tonemill.sources.versioned import VersionedFolder

EXAMPLE_SCHEMA = "text string, sentiment string"

_DATASET_FOLDERS = {"train": "train_dataset", "test": "test_dataset"}


def read_dataset(
    spark: SparkSession, path: str, schema: str = EXAMPLE_SCHEMA
) -> DataFrame:
    """Read a dataset from a file or folder, where each file is either a JSON array or JSON Lines.

    Missing or malformed content is an error, including after a file's last record. A malformed line fails the
    action that reads it; all other errors are raised eagerly.
    """
    folder, file_names = list_non_empty_files(spark, path)
    if not file_names:
        raise DataError(f"there is no data set at {path}")
    file_infos = inspect_files(spark, folder, file_names).collect()
    if unreadable := sorted(
        info.file_name
        for info in file_infos
        if info.records is None and info.opening != "{"
    ):
        raise DataError(f"unreadable JSON in {folder}: {', '.join(unreadable)}")
    arrays_df = scan_json_arrays(
        spark, folder, [info.file_name for info in file_infos if info.records], schema
    )
    lines_df = scan_json_lines(
        spark,
        folder,
        [info.file_name for info in file_infos if info.opening == "{"],
        schema,
    )
    return arrays_df.union(lines_df).drop("file_name")


def read_datasets(
    spark: SparkSession, paths: Mapping[str, str], schema: str = EXAMPLE_SCHEMA
) -> DataFrame:
    """Read and union the datasets in a name-to-path mapping, adding each name as the `dataset` column."""
    dfs = (
        read_dataset(spark, path, schema).select(lit(name).alias("dataset"), "*")
        for name, path in paths.items()
    )
    return reduce(DataFrame.unionByName, dfs)


class PublishedDatasets:
    """The current train_dataset and test_dataset, replaced in a single atomic commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def publish(
        self,
        df: DataFrame,
        extra_cols: Sequence[str] = (),
        report: Mapping | None = None,
    ) -> dict[str, int]:
        """Replace both sets by the examples' text, sentiment and `extra` columns. Refuses an empty set.

        The sets' sizes are counted while they are written. They are returned, and committed with the `report`.
        """
        snapshot = self.folder.snapshot()
        df, row_counts = observe_metrics(
            df, **{name: count_if(col("dataset") == name) for name in _DATASET_FOLDERS}
        )
        output_df = df.select(
            *extra_cols,
            "text",
            "sentiment",
            concat("dataset", lit("_dataset")).alias("part"),
        )
        staged = self.folder.stage(
            output_df, "json", col("part"), ignoreNullFields=False
        )
        if {segment.partition for segment in staged} != set(_DATASET_FOLDERS.values()):
            raise DataError(
                "refusing to publish anything but a non-empty train set and a non-empty test set"
            )
        report = {**(report or {}), "sizes": row_counts.get}
        self.folder.commit(
            snapshot, add=staged, drop=snapshot.segments, notes={"report": report}
        )
        return report["sizes"]

    def paths(self) -> dict[str, str]:
        """Return the current paths of the 'train' and 'test' datasets."""
        partitions = self.folder.snapshot().partitions()
        if not partitions:
            raise DataError(f"no sets are published in {self.folder.root}")
        return {
            name: self.folder.locations(partitions[folder])[0]
            for name, folder in _DATASET_FOLDERS.items()
        }

    def read(self, schema: str = EXAMPLE_SCHEMA) -> DataFrame:
        return read_datasets(self.spark, self.paths(), schema)

    def examples(self) -> DataFrame:
        """Return both datasets as training input, with `example_id` materialized eagerly to keep it stable."""
        return materialize_positions(self.read()).withColumnRenamed(
            "_position", "example_id"
        )
