"""Versioned Parquet tables with atomic overwrites."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.workspace import run_concurrently

_SNAPSHOT_NAME_PATTERN = re.compile(r"v(\d{8,})")
_SCHEMA_FILE = "_SCHEMA"
_TAG_FILE = "_TAG"
_COMMIT_FILE = "_COMMITTED"
_POINTER_FILE = "_CURRENT"


@dataclass(frozen=True)
class VersionedTable:
    """A directory of versioned Parquet snapshots, where readers see the latest committed one.

    Each snapshot is written to a new subdirectory and committed with an empty marker file. A job
    that fails midway therefore leaves the previous snapshot current, a rerun writes no duplicates,
    and a job can overwrite the table it reads. Nothing is renamed or deleted, so these guarantees
    also hold on object stores. A pointer file hints at the latest version, so read and write costs
    don't grow with the number of snapshots. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def publish(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        tag: str | None = None,
        before_commit: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Commit ``df`` as a new snapshot and return a DataFrame that reads it.

        ``tag`` is stored with the snapshot. ``before_commit`` runs after the write and may raise to
        abort the commit, leaving the table unchanged.
        """
        with self.next_snapshot(df.schema, tag) as snapshot_dir:
            df.write.partitionBy(*partition_by).parquet(snapshot_dir)
            if before_commit:
                before_commit()
        return self.spark.read.schema(df.schema).parquet(snapshot_dir)

    @contextmanager
    def next_snapshot(
        self, schema: StructType, tag: str | None = None
    ) -> Iterator[str]:
        """Yield the path for a new snapshot and commit it if the block exits without an error."""
        version = self._last_number() + 1
        snapshot_dir = self._folder(version)
        yield snapshot_dir
        files.write_text(self.spark, f"{snapshot_dir}/{_SCHEMA_FILE}", schema.toDDL())
        if tag:
            files.write_text(self.spark, f"{snapshot_dir}/{_TAG_FILE}", tag)
        files.write_text(self.spark, f"{snapshot_dir}/{_COMMIT_FILE}")
        files.write_text(
            self.spark, f"{self.path}/{_POINTER_FILE}", f"v{version:08d}", replace=True
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        snapshot_dir = self.current_folder()
        schema = files.read_text(self.spark, f"{snapshot_dir}/{_SCHEMA_FILE}")
        return self.spark.read.schema(schema).parquet(snapshot_dir)

    def current_folder(self) -> str:
        """Return the current snapshot's directory, which any Parquet reader can open."""
        for snapshot_dir in self._committed():
            return snapshot_dir
        raise FileNotFoundError(f"no table has been published at {self.path}")

    def superseded_folders(self) -> list[str]:
        """List snapshot directories older than the current one, for use by a retention policy."""
        current_dir = self.current_folder()
        return [
            path
            for path in map(self._folder, self._listed_numbers())
            if path < current_dir
        ]

    def current_tag(self) -> str | None:
        snapshot_dir = next(self._committed(), None)
        tag_path = f"{snapshot_dir}/{_TAG_FILE}"
        has_tag = snapshot_dir and files.exists(self.spark, tag_path)
        return files.read_text(self.spark, tag_path) if has_tag else None

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def _listed_numbers(self) -> list[int]:
        matches = map(
            _SNAPSHOT_NAME_PATTERN.fullmatch, files.child_names(self.spark, self.path)
        )
        return [int(match[1]) for match in matches if match]

    def _last_number(self) -> int:
        """Return the highest version in use, committed or not.

        The pointer file may be stale or partially written.
        """
        pointer = f"{self.path}/{_POINTER_FILE}"
        text = (
            files.read_text(self.spark, pointer)
            if files.exists(self.spark, pointer)
            else ""
        )
        match = _SNAPSHOT_NAME_PATTERN.fullmatch(text)
        version = int(match[1]) if match else max(self._listed_numbers(), default=0)
        while files.exists(self.spark, self._folder(version + 1)):
            version += 1
        return version

    def _committed(self) -> Iterator[str]:
        """Yield the committed snapshot directories, newest first."""
        for snapshot_dir in map(self._folder, range(self._last_number(), 0, -1)):
            if files.exists(self.spark, f"{snapshot_dir}/{_COMMIT_FILE}"):
                yield snapshot_dir


def publish(df: DataFrame, path: str) -> DataFrame:
    """Commit ``df`` as a new snapshot of the table at ``path`` and return the stored data."""
    return VersionedTable(df.sparkSession, path).publish(df)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path).read()


def publish_all(
    spark: SparkSession, folder: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build independent reports concurrently and publish each to ``<folder>/<name>``."""
    return run_concurrently(
        spark,
        {
            name: lambda name=name: publish(reports[name](), f"{folder}/{name}")
            for name in reports
        },
    )
