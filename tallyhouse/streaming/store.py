"""The game store's history table and activity mart, appended to as history files arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.reshape import constant_rows
from tallyhouse.plans.store import mart
from tallyhouse.plans.store.history import acquired_year
from tallyhouse.sources.layouts import prune_buckets, publish_bucketed
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.arrivals import Arrivals, publish_batch
from tallyhouse.workspace import working_tables

HISTORY = "history_partitioned"
REJECTED = "history_rejected"
MART = "player_activity_mart"

_HISTORY_SCHEMA = SCHEMAS["achievement_history"]


def append_history(
    spark: SparkSession, history: Arrivals, output_dir: str
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append incoming rows to their year partition. Rows without one go to the rejected table."""
    history_df = history.read(spark, "achievement_history").withColumn(
        "acquired_year", acquired_year()
    )
    has_year = col("acquired_year").isNotNull()
    return (
        history.append(
            history_df.filter(has_year),
            output_dir,
            HISTORY,
            partition_by=["acquired_year"],
        ),
        history.append(
            history_df.filter(~has_year).drop("acquired_year"), output_dir, REJECTED
        ),
    )


def summarize_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize the output of :func:`append_history` by year. Rejected rows have a null year."""
    accepted_df = spark.read.schema(f"{_HISTORY_SCHEMA}, acquired_year int").parquet(
        f"{output_dir}/{HISTORY}"
    )
    rejected_df = spark.read.schema(_HISTORY_SCHEMA).parquet(f"{output_dir}/{REJECTED}")
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("acquired_year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("player_id").alias("players"),
            F.min("date_acquired").alias("first_time"),
            F.max("date_acquired").alias("last_time"),
        )
    )


def _get_mart_lookups(
    inputs: mart.MartInputs, output_dir: str, scope: mart.MartScope, refresh: bool
) -> list[DataFrame]:
    """Return the achievement and ownership lookup tables, bucketed by join key.

    Existing tables are reused unless ``refresh`` is set or ``scope`` has changed.
    """
    builders = {
        "achievement_id": inputs.titled_achievements,
        "player_id": lambda: mart.ownership(inputs, scope),
    }
    lookups = []
    for key, build in builders.items():
        table = VersionedTable(
            inputs.games.sparkSession, f"{output_dir}/lookups/by_{key}"
        )
        if refresh or table.current_tag() != repr(scope):
            publish_bucketed(build(), table, key, tag=repr(scope))
        lookups.append(table.read())
    return lookups


def append_to_mart(
    spark: SparkSession,
    history: Arrivals,
    inputs: mart.MartInputs,
    output_dir: str,
    scope: mart.MartScope = mart.DEFAULT_SCOPE,
    *,
    refresh: bool = False,
) -> StreamingQuery:
    """Append mart rows for each incoming history file.

    On the first run, or with ``refresh``, ``inputs`` are written to two lookup tables bucketed by
    key. A micro-batch reads only the buckets for its achievements and players. Each batch attempt
    writes a separate partition, which is committed once it is recorded in the ``batches`` table.
    """
    lookups = _get_mart_lookups(inputs, output_dir, scope, refresh)
    batches = _get_batches_table(spark, output_dir)

    def write_attempt(batch_df: DataFrame, batch_id: int) -> DataFrame:
        attempt_id = f"{batch_id}-{uuid.uuid4().hex}"
        with working_tables(spark, "mart") as materialize:
            earned_df = materialize(mart.filter_to_scope(batch_df, scope), "earned")
            pruned_lookups = [prune_buckets(lookup, earned_df) for lookup in lookups]
            mart_df = mart.mart_rows(earned_df, *pruned_lookups, materialize)
            mart_df.write.parquet(f"{output_dir}/{MART}/rows/attempt={attempt_id}")
        attempt_df = constant_rows(spark, attempt=[attempt_id])
        return batches.read().union(attempt_df).coalesce(1) if batch_id else attempt_df

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_batch(batches, batch_id, lambda: write_attempt(batch_df, batch_id))

    writer = history.read(spark, "achievement_history").writeStream.foreachBatch(
        append_batch
    )
    return history.start(writer, output_dir, MART)


def _get_batches_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/{MART}/batches")


def read_mart(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows committed by :func:`append_to_mart` from a single partitioned directory."""
    committed_df = _get_batches_table(spark, output_dir).read()
    reader = spark.read.schema(f"{mart.MART_SCHEMA}, attempt string")
    mart_df = reader.parquet(f"{output_dir}/{MART}/rows")
    return mart_df.join(committed_df, "attempt", "left_semi").drop("attempt")
