"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SKEW_SPLIT_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

Name = TypeVar("Name")
Result = TypeVar("Result")
Materializer = Callable[[DataFrame, str], DataFrame]

_scratch_dirs: dict[tuple[str, str], str] = {}
_shipped_app_ids: set[str] = set()
_lock = threading.RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets the system's temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's subdirectory of the shared directory.

    The subdirectory is created on first use and deleted when the application exits.
    """
    with _lock:
        shared_dir = get_shared_dir(spark)
        cache_key = (spark.sparkContext.applicationId, shared_dir)
        if cache_key not in _scratch_dirs:
            _scratch_dirs[cache_key] = files.make_temp_dir(
                spark, shared_dir, "tallyhouse"
            )
    return f"{_scratch_dirs[cache_key]}/{label}-{uuid.uuid4().hex[:12]}"


def _write_and_reread(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike caching, this truncates the lineage and gives readers column pruning and accurate size
    statistics.
    """
    return _write_and_reread(df, scratch_path(df.sparkSession, label))


@contextmanager
def working_tables(spark: SparkSession, job: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` for temporary tables scoped to the ``with`` block.

    Tables are written to a new directory that is deleted on exit. Shuffle files are released as
    soon as their table is written, so a multi-step job needs disk for only one step at a time.
    Skewed join keys are split even if this adds a shuffle to the next step.
    """
    temp_dir = scratch_path(spark, job)
    try:
        with session_settings(
            spark, {SHUFFLE_CLEANUP_SETTING: "true", SKEW_SPLIT_SETTING: "true"}
        ):
            yield lambda df, label: _write_and_reread(
                df, f"{temp_dir}/{label}-{uuid.uuid4().hex}"
            )
    finally:
        files.remove_temp_subdir(spark, temp_dir)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application.

    Skipped if the package runs from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        archive_path = f"{scratch_path(spark, 'code')}.zip"
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        files.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_app_ids.add(sc.applicationId)


def materialize_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Run :func:`materialize` and collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    aliased_metrics = [
        metric.alias(f"m{index}") for index, metric in enumerate(metrics)
    ]
    materialized_df = materialize(df.observe(observation, *aliased_metrics), label)
    return materialized_df, list(observation.get.values())


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently so straggler tasks don't idle the cluster."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
