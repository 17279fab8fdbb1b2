"""The taxi payment summary, refreshed whenever trip files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.taxi.jobs import SUMMARY_TABLE
from tallyhouse.plans.taxi.reports import payment_summary
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.versioned import publish
from tallyhouse.streaming.arrivals import Arrivals

SUMMARY = SUMMARY_TABLE

_REQUIRED_COLUMNS = ("payment_type", "fare", "tips", "trip_total")
# The state is one row per payment type, and every state partition writes a file in every batch.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def _start_summary_stream(
    spark: SparkSession,
    trips: Arrivals,
    overwrite: Callable[[DataFrame], object],
    checkpoint_dir: str,
    name: str,
) -> StreamingQuery:
    """Pass the full summary to ``overwrite`` after each batch, so that replays are idempotent."""
    writer = (
        payment_summary(trips.read(spark, "taxi_trips", _REQUIRED_COLUMNS))
        .writeStream.outputMode("complete")
        .foreachBatch(lambda summary_df, _batch_id: overwrite(summary_df))
    )
    return trips.start(writer, checkpoint_dir, name, _SMALL_STATE_SETTINGS)


def refresh_payment_summary(
    spark: SparkSession, trips: Arrivals, output_dir: str
) -> StreamingQuery:
    """Overwrite the stored summary after each batch with totals for all trips processed so far."""
    path = f"{output_dir}/{SUMMARY}"
    return _start_summary_stream(
        spark, trips, lambda df: publish(df, path), output_dir, SUMMARY
    )


def refresh_database_summary(
    spark: SparkSession,
    trips: Arrivals,
    database: Database,
    checkpoint_dir: str,
    *,
    table: str = SUMMARY_TABLE,
    create_options: str | None = None,
) -> StreamingQuery:
    """Overwrite a database table after each batch with the summary of all trips processed so far.

    Aggregation state is stored under ``checkpoint_dir`` and never read from the database, so the
    table's previous contents don't matter. Each batch is computed before the table is modified and
    committed only after the write. An interrupted or failed batch is therefore replayed on the next
    run, while a run with no new or pending batches never opens a connection.
    """

    def overwrite_table(summary_df: DataFrame) -> None:
        database.replace_table(summary_df, table, create_options)

    return _start_summary_stream(
        spark, trips, overwrite_table, checkpoint_dir, f"{SUMMARY}_in_database"
    )
