"""Atomic replacement of outputs using versioned snapshots.

Overwriting a directory in place leaves readers with partial or missing data if a job fails. Each
attempt therefore writes to a unique directory, then commits it by writing a small manifest::

    root/000001-9f2c41d7/...
    root/000002-03be77a0/...
    root/_published/000001.json
    root/_published/000002.json

Readers see only the snapshot with the highest committed version. Older directories are retained so
that in-flight reads can finish. Older manifests may be expired, oldest first.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from landledger.storage.locations import Location
from landledger.storage.scratch import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """A complete version of an output, with its commit metadata in ``notes``."""

    root: str
    number: int
    name: str
    notes: dict[str, Any]

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"


class SnapshotStore:
    """Manages the snapshots under a root directory. Supports many readers but a single writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._records = Location(spark, self.root) / "_published"

    def current(self) -> Snapshot | None:
        version = self._highest_number()
        return self.numbered(version) if version else None

    def numbered(self, version: int) -> Snapshot:
        """Return the snapshot with the given version. Versions start at 1."""
        if not self._record(version).exists():
            raise FileNotFoundError(f"{self.root} has no edition {version}")
        return Snapshot(
            self.root, version, **json.loads(self._record(version).read_text())
        )

    def require_current(self) -> Snapshot:
        snapshot = self.current()
        if snapshot is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return snapshot

    @contextmanager
    def publishing(self, **notes: Any) -> Iterator[Snapshot]:
        """Yield the next snapshot and commit it if the block exits without an exception."""
        version = self._highest_number() + 1
        snapshot = Snapshot(
            self.root, version, f"{version:06d}-{uuid4().hex[:8]}", notes
        )
        yield snapshot
        self._record(version).create_text(
            json.dumps({"name": snapshot.name, "notes": snapshot.notes})
        )
        log.info("Published %s", snapshot.folder)

    def _highest_number(self) -> int:
        """Return the latest version, or 0. Only names of equal length sort in numeric order."""
        digits, pattern = "0", "*.json"
        while name := self._records.last_name(pattern):
            digits = name.removesuffix(".json")
            if digits.strip("9"):
                break
            pattern = "?" * (len(digits) + 1) + "*.json"
        return int(digits)

    def _record(self, version: int) -> Location:
        return self._records / f"{version:06d}.json"


def publish_table(frame: DataFrame, root: str, **notes: Any) -> DataFrame:
    """Commit a DataFrame as the current snapshot of a Parquet table and return the stored copy."""
    with SnapshotStore(frame.sparkSession, root).publishing(**notes) as snapshot:
        return store(frame, snapshot.folder)


def read_published(spark: SparkSession, root: str, subpath: str = "") -> DataFrame:
    """Read the current snapshot of a Parquet table, or the table at ``subpath`` within it."""
    return spark.read.parquet(
        f"{SnapshotStore(spark, root).require_current().folder}/{subpath}"
    )
