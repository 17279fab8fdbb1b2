"""A Parquet file stream source and helpers for writing streaming results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.cleaning import nans_to_nulls
from tallyhouse.sources.footers import fail_on_missing_columns, with_sentinel_defaults
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.workspace import session_settings

# Only the vectorized reader can identify which columns are missing from a file.
_VECTORIZED_READER_SETTINGS = {"spark.sql.parquet.enableVectorizedReader": "true"}


@dataclass(frozen=True)
class Arrivals:
    """A directory that is watched recursively for complete, immutable Parquet files.

    Without ``poll_seconds``, a job processes the available files and stops, which suits scheduled
    runs. With it, the job keeps running. ``files_per_batch`` limits the size of each micro-batch.
    """

    folder: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def read(
        self, spark: SparkSession, table: str, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Stream the given ``columns`` of a raw table, or all columns by default.

        A non-empty file that is missing one of them fails its batch whenever it arrives, with an
        error naming the file and columns. Once it is fixed in place, the job resumes at that batch.
        """
        table_schema = StructType.fromDDL(SCHEMAS[table])
        read_schema = StructType(
            [table_schema[name] for name in columns or table_schema.names]
        )
        reader = spark.readStream.schema(with_sentinel_defaults(read_schema))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default, Spark ignores files last modified more than a week before the newest one.
        df = reader.option("maxFileAge", "36500d").parquet(
            self.folder, recursiveFileLookup=True
        )
        return nans_to_nulls(fail_on_missing_columns(df))

    def start(
        self,
        writer: DataStreamWriter,
        output_dir: str,
        name: str,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the streaming query for the output ``name``, or resume it from its checkpoint."""
        trigger = (
            {"availableNow": True}
            if self.poll_seconds is None
            else {"processingTime": f"{self.poll_seconds} seconds"}
        )
        writer = writer.trigger(**trigger)
        # A streaming query copies the session configuration when it starts.
        with session_settings(
            writer._spark, {**_VECTORIZED_READER_SETTINGS, **(settings or {})}
        ):
            return writer.start(checkpointLocation=f"{output_dir}/progress/{name}")

    def append(
        self,
        df: DataFrame,
        output_dir: str,
        name: str,
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append a stream to the Parquet table ``name``, exactly once via the file sink log."""
        writer = df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
        return self.start(writer.partitionBy(*partition_by), output_dir, name)


def publish_batch(
    table: VersionedTable, batch_id: int, build_df: Callable[[], DataFrame]
) -> None:
    """Publish one snapshot per micro-batch, exactly once.

    Each snapshot is tagged with its batch ID, so a batch replayed after a restart is skipped. A
    table that is out of sync with the checkpoint raises an error instead of double counting.
    """
    tag = f"batch{batch_id}"
    last_tag = table.current_tag()
    if last_tag == tag:
        return
    if last_tag != (f"batch{batch_id - 1}" if batch_id else None):
        raise RuntimeError(
            f"{table.path} is at {last_tag}, so it can't take {tag} of this stream"
        )
    table.publish(build_df(), tag=tag)


def upsert_batch_totals(
    table: VersionedTable,
    batch_id: int,
    compute_increments: Callable[[], DataFrame],
    keys: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> None:
    """Upsert a batch into a table of running totals: insert new keys and increment existing ones.

    ``finalize`` can derive additional columns from the updated totals.
    """

    def merge_totals() -> DataFrame:
        totals = compute_increments()
        if batch_id:
            sums = [
                F.sum(name).alias(name) for name in totals.columns if name not in keys
            ]
            totals = (
                totals.union(table.read().select(totals.columns))
                .groupBy(*keys)
                .agg(*sums)
            )
        return finalize(totals)

    publish_batch(table, batch_id, merge_totals)


def await_all_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
