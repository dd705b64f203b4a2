"""Read and write RFC 4180 CSV with headers: quotes are escaped by doubling, and quoted values may span lines."""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import reduce

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tonemill.errors import DataError
from tonemill.operators.numbering import number_by_position, materialize_positions
from tonemill.runtime import register_pickle_by_value
from tonemill.sources.task_files import Opener, list_non_empty_files, map_files
from tonemill.sources.versioned import VersionedFolder

register_pickle_by_value(__name__)

# Quote every value to preserve surrounding whitespace and avoid writing a single empty field as a blank line.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Parsing starts with the smallest block size and retries with the next one if a record does not fit.
_BLOCK_SIZES = (1 << 20, 1 << 25, 1 << 30)


class _SentinelStream(io.RawIOBase):
    """Stream wrapper that appends a sentinel record. Never splits a CRLF across blocks, as Arrow would drop the LF."""

    def __init__(self, stream: pa.NativeFile, record: str):
        self._stream = stream
        self._record = record.encode()
        self._ahead = b""

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        self._ahead += self._stream.read(max(size + 1 - len(self._ahead), 0))
        if self._record and len(self._ahead) <= size:
            self._ahead += (
                self._record
                if self._ahead.endswith((b"\r", b"\n"))
                else b"\n" + self._record
            )
            self._record = b""
        size -= self._ahead.startswith(b"\r\n", size - 1)
        block, self._ahead = self._ahead[:size], self._ahead[size:]
        return block


def _iter_column_blocks(
    open_file: Opener, name: str, block_size: int
) -> Iterator[pa.Array]:
    """Yield a column's values block by block, using a trailing sentinel record to detect an unterminated quote."""
    with io.TextIOWrapper(open_file(), "utf-8-sig", newline="") as lines:
        header = next(csv.reader(lines), [])
    if name not in header:
        raise ValueError(f"missing columns: {name}")
    sentinel = uuid.uuid4().hex
    read_options = arrow_csv.ReadOptions(use_threads=False, block_size=block_size)
    parse_options = arrow_csv.ParseOptions(
        newlines_in_values=True, ignore_empty_lines=len(header) > 1
    )
    string_options = {
        "column_types": {name: pa.string()},
        "null_values": [""],
        "strings_can_be_null": True,
    }
    convert_options = arrow_csv.ConvertOptions(include_columns=[name], **string_options)
    stream = _SentinelStream(open_file(), ",".join([sentinel] * len(header)))
    for block in arrow_csv.open_csv(
        stream, read_options, parse_options, convert_options
    ):
        if block[name][-1:].to_pylist() == [sentinel]:
            yield block[name][:-1]
            return
        yield block[name]
    raise ValueError("a quoted value is cut off")


def _iter_column_values(open_file: Opener, name: str) -> Iterator[pa.Array]:
    rows_yielded = 0
    for block_size in _BLOCK_SIZES:
        try:
            rows_read = 0
            for values in _iter_column_blocks(open_file, name, block_size):
                yield values[max(rows_yielded - rows_read, 0) :]
                rows_read += len(values)
            return
        except pa.ArrowInvalid as error:
            if "block size" not in str(error) or block_size == _BLOCK_SIZES[-1]:
                raise
            rows_yielded = max(rows_yielded, rows_read)


def read_column(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one column of a CSV file or folder as `value`, preserving row order within each `file_name`.

    Empty values, and blank lines in a single-column file, become null. If a file fails to parse, its last row holds
    the error in `problem`. Spark's CSV reader skips blank lines and normalizes line endings inside values, which would
    misalign or alter records, so a task streams each file, regardless of size, through Arrow's vectorized parser.
    """

    def read_file(file_name: str, open_file: Opener) -> Iterator[pa.RecordBatch]:
        def build_batch(
            values: pa.Array, error_msg: str | None = None
        ) -> pa.RecordBatch:
            constant_cols = (
                pa.repeat(pa.scalar(text, pa.string()), len(values))
                for text in (file_name, error_msg)
            )
            return pa.record_batch(
                [values, *constant_cols], ["value", "file_name", "problem"]
            )

        try:
            yield from map(build_batch, _iter_column_values(open_file, name))
        except (ValueError, csv.Error) as error:
            yield build_batch(
                pa.nulls(1, pa.string()), f"{error} in {file_name} of {path}"
            )

    folder, file_names = list_non_empty_files(spark, path)
    if not file_names:
        raise DataError(f"missing columns: {name} in {path}")
    return map_files(
        spark,
        folder,
        file_names,
        read_file,
        "value string, file_name string, problem string",
    )


def zip_csv_columns(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Join columns by row position, keyed by a 1-based `record_no`. `sources` maps column names to CSV paths.

    Files in a folder are ordered by name. Raises DataError if a file is malformed, a column is missing or the
    record counts differ.
    """
    source_dfs = (
        read_column(spark, path, name).withColumn("source", lit(name))
        for name, path in sources.items()
    )
    values_df = materialize_positions(reduce(DataFrame.unionByName, source_dfs))
    error_msg, *counts = values_df.agg(
        F.min("problem"), *(count_if(col("source") == n) for n in sources)
    ).first()
    if error_msg or len(set(counts)) > 1:
        raise DataError(
            error_msg or f"the record counts differ: {dict(zip(sources, counts))}"
        )
    numbered_df = number_by_position(
        values_df, ["file_name"], "record_no", within=["source"]
    )
    column_dfs = (
        numbered_df.filter(col("source") == n).select(
            "record_no", col("value").alias(n)
        )
        for n in sources
    )
    return reduce(lambda left, right: left.join(right, "record_no"), column_dfs)


class CsvExport:
    """A set of named CSV outputs, replaced in a single atomic commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def publish(self, outputs: Mapping[str, DataFrame]) -> None:
        snapshot = self.folder.snapshot()
        staged = [
            replace(segment, partition=name)
            for name, df in outputs.items()
            for segment in self.folder.stage(df, "csv", **WRITE_OPTIONS)
        ]
        self.folder.commit(snapshot, add=staged, drop=snapshot.segments)

    def paths(self) -> dict[str, str]:
        """Return the current path of each output."""
        return {
            name: self.folder.locations(segments)[0]
            for name, segments in self.folder.snapshot().partitions().items()
        }

    def read(self, name: str, schema: str) -> DataFrame:
        """Read an output that was written without nulls, returning empty values as empty strings."""
        return (
            self.spark.read.schema(schema)
            .options(**READ_OPTIONS)
            .csv(self.paths()[name])
            .fillna("")
        )
