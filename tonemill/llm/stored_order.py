"""Recover the row order of a sorted table after it has been written to storage.

A sort writes its range partitions to consecutively numbered files, but a scan reads the largest files first. The order
is therefore derived from file names and row indexes, and only one row per file is moved to a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, zeroifnull

from tonemill.llm.columns import wrap_input_row, unwrap_input_row
from tonemill.runtime import materialize


def _is_parquet_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def with_step_numbers(sorted_df: DataFrame) -> DataFrame:
    """Add a 1-based `step` column that numbers the rows of a Parquet table in the order Spark wrote them.

    Any input other than a plain Parquet scan is materialized first, and so is numbered in its current order. Duplicate
    rows get distinct steps, and an existing `step` column is replaced.
    """
    parquet_df = (
        sorted_df
        if _is_parquet_scan(sorted_df)
        else materialize(sorted_df, "ordered-rows")
    )
    metadata = parquet_df.metadataColumn("_metadata")
    indexed = wrap_input_row(
        parquet_df, file=metadata["file_path"], place=metadata["row_index"] + 1
    )
    # File numbers are only padded to five digits, so longer names must sort last.
    window = Window.orderBy(length("file"), "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = indexed.groupBy("file").count()
    offsets = materialize(
        counts.select("file", zeroifnull(F.sum("count").over(window)).alias("offset")),
        "offsets",
    )
    return unwrap_input_row(
        indexed.join(offsets, "file").withColumn("step", col("offset") + col("place")),
        "step",
    )
