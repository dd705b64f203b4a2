"""Lightweight file operations for any file system Spark supports. None of them delete or overwrite data."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

_MAX_CONCURRENT_CALLS = 8


class Storage:
    """Access to folders and small files through the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.isDirectory(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def arrow_uri(self, path: str) -> str:
        """Convert the path to a URI that tasks can open with PyArrow."""
        fs, hadoop_path = self._open(path)
        return re.sub(
            "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
        )

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
        fs, hadoop_path = self._open(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def modified(self, path: str) -> float:
        """Return the modification time of a file or folder, in seconds since the Unix epoch."""
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).getModificationTime() / 1000

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def listing(self, folder: str) -> dict[str, int]:
        """Map each entry name in a folder to its size in bytes, in code point order."""
        fs, hadoop_path = self._open(folder)
        return dict(
            sorted(
                (entry.getPath().getName(), entry.getLen())
                for entry in fs.listStatus(hadoop_path)
            )
        )

    def data_files(self, path: str) -> dict[str, int]:
        """Return sizes by path for a single file or a folder's entries, skipping hidden entries as Spark does."""
        if not self.is_folder(path):
            return {path: self.size(path)} if self.exists(path) else {}
        return {
            f"{path.rstrip('/')}/{name}": size
            for name, size in self.listing(path).items()
            if name[0] not in "._"
        }

    def names_after(self, folder: str, after: str) -> list[str]:
        """List the non-hidden names in a folder that are greater than `after` in code point order.

        Filtering uses a glob with one alternative for each position at which a name can first exceed `after`, so
        older entries are discarded inside the file system client.
        """
        greater_prefixes = [
            f"{escape_glob(after[:i])}[!\x01-{escape_glob(char)}]"
            for i, char in enumerate(after)
        ]
        alternatives = ",".join([*greater_prefixes, f"{escape_glob(after)}?"])
        fs, pattern = self._open(
            f"{escape_glob(folder.rstrip('/'))}/{{{alternatives}}}*"
        )
        names = (entry.getPath().getName() for entry in fs.globStatus(pattern))
        return sorted(name for name in names if name[0] not in "._")

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        fs, hadoop_path = self._open(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, path: str, content: bytes) -> bool:
        """Create a file atomically. If the path already exists, leave it unchanged and return False."""
        fs, hadoop_path = self._open(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(content)
        return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)


def for_each_path(func: Callable[[str], object], paths: Iterable[str]) -> list:
    """Apply an I/O-bound file operation to each path concurrently and return the results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, paths))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally. Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{},^]", r"\\\g<0>", path)


def file_name() -> Column:
    """Return a column with each row's source file name, URL-decoded to match the name on the file system."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )
