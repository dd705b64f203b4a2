"""Atomic commits of Spark output on a plain file system.

Spark writes to a new folder under `data/`, which is not yet visible to readers. A small manifest under `commits/` then
lists the folders that make up the next version. A failure at any point leaves the previous version intact, and
changing some folders never affects the others. Only one writer is supported at a time; a concurrent writer fails
without committing. Nothing is deleted: `obsolete_folders` lists what a cleanup policy can safely remove.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from tonemill.errors import CommitConflict, DataError
from tonemill.parallelism import fine_grained_partitioning
from tonemill.sources.storage import Storage

GRACE_PERIOD = timedelta(hours=24)

_PART = "part"


@dataclass(frozen=True)
class Segment:
    """The files produced by one write to one partition, or existing files registered in place (adopted)."""

    path: str
    partition: str | None = None
    adopted: bool = False


@dataclass(frozen=True)
class Snapshot:
    """A committed version. `notes` holds job bookmarks, which are updated atomically with the data."""

    version: int = 0
    segments: tuple[Segment, ...] = ()
    notes: dict = field(default_factory=dict)

    def partitions(self) -> dict[str | None, list[Segment]]:
        segments_by_partition: dict[str | None, list[Segment]] = {}
        for segment in self.segments:
            segments_by_partition.setdefault(segment.partition, []).append(segment)
        return segments_by_partition


def segment_path_column() -> Column:
    """Return each scanned row's source `Segment.path`, for segments written by `VersionedFolder.stage`."""
    return regexp_extract(
        "_metadata.file_path", rf"/(data/[0-9a-f]{{32}}(?:/{_PART}=[^/]+)?)/[^/]+\z", 1
    )


class VersionedFolder:
    """A folder whose contents are defined by its latest commit manifest."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("a location is required")
        self.root = root.rstrip("/")
        self.storage = Storage(spark)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self.storage.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the given version, or the latest by default. Version 0 is the empty state before the first commit."""
        version = self._latest_version() if version is None else version
        if not version:
            return Snapshot()
        manifest = json.loads(self.storage.read(self._commit_path(version)))
        return Snapshot(
            version,
            tuple(Segment(**segment) for segment in manifest["segments"]),
            manifest["notes"],
        )

    def locations(self, segments: Iterable[Segment]) -> list[str]:
        """Resolve segments to full paths for a Spark reader."""
        return [
            segment.path if segment.adopted else f"{self.root}/{segment.path}"
            for segment in segments
        ]

    def stage(
        self,
        rows: DataFrame,
        file_format: str,
        partition: Column | None = None,
        **options,
    ) -> list[Segment]:
        """Write rows without committing them, creating one segment per value of `partition`."""
        folder = f"data/{uuid.uuid4().hex}"
        output_path = f"{self.root}/{folder}"
        if partition is None:
            rows.write.save(output_path, file_format, **options)
            return [Segment(folder)]
        with fine_grained_partitioning(rows):
            rows.withColumn(_PART, partition).write.save(
                output_path, file_format, partitionBy=_PART, **options
            )
        partition_dirs = [
            name
            for name in self.storage.listing(output_path)
            if name.startswith(f"{_PART}=")
        ]
        return [
            Segment(f"{folder}/{name}", name.removeprefix(f"{_PART}="))
            for name in partition_dirs
        ]

    def commit(
        self,
        base: Snapshot,
        add: Sequence[Segment] = (),
        drop: Iterable[Segment] = (),
        notes: Mapping | None = None,
    ) -> Snapshot:
        """Commit the version after `base`. Raise `CommitConflict` if another writer has already committed it."""
        dropped = set(drop)
        retained = (segment for segment in base.segments if segment not in dropped)
        new_snapshot = Snapshot(
            base.version + 1, (*retained, *add), {**base.notes, **(notes or {})}
        )
        if not self.storage.create(
            self._commit_path(new_snapshot.version),
            json.dumps(asdict(new_snapshot)).encode(),
        ):
            raise CommitConflict(f"{self.root} changed after version {base.version}")
        return new_snapshot

    def adopt(self, path: str) -> None:
        """Register existing files in place as the first version."""
        if not self.storage.exists(path):
            raise DataError(f"{path} does not exist")
        self.commit(
            Snapshot(), add=[Segment(self.storage.qualified(path), adopted=True)]
        )

    def obsolete_folders(self, grace_period: timedelta = GRACE_PERIOD) -> list[str]:
        """List data folders that were neither modified nor referenced by any version during the grace period.

        They are safe to delete while jobs run, provided no job outlasts the grace period. Adopted files are excluded.
        """
        if not self.storage.exists(f"{self.root}/data"):
            return []
        cutoff, referenced_paths, candidates = (
            time.time() - grace_period.total_seconds(),
            set(),
            [],
        )
        for version in range(self._latest_version(), 0, -1):
            referenced_paths.update(
                segment.path for segment in self.snapshot(version).segments
            )
            if self.storage.modified(self._commit_path(version)) <= cutoff:
                break
        for folder in (
            f"data/{name}" for name in self.storage.listing(f"{self.root}/data")
        ):
            if self.storage.modified(f"{self.root}/{folder}") <= cutoff:
                names = self.storage.listing(f"{self.root}/{folder}")
                candidates += [
                    f"{folder}/{name}" for name in names if name.startswith(f"{_PART}=")
                ] or [folder]
        return [
            f"{self.root}/{path}" for path in candidates if path not in referenced_paths
        ]
