"""Exact conversion rates per experiment arm, computed from records that may arrive out of order.

Records are deduplicated so that each user counts once. This uses Spark's keyed state in RocksDB,
so a micro-batch only looks up its own users. Each (user, arm, funnel stage) combination is emitted
exactly once, in the batch that completes it, and is added to the stored counts. There is no
watermark, so late records are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import ratio
from tallyhouse.plans.experiments.records import (
    NEW_USER,
    PARTICIPANT,
    PURCHASE,
    is_record_kind,
)
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.arrivals import Arrivals, upsert_batch_totals
from tallyhouse.workspace import working_tables

CONVERSION_TABLE = "ab_conversion"

_ARM_KEYS = ("ab_test", "test_group")
_REQUIRED_COLUMNS = ("user_id", "record_kind", *_ARM_KEYS)
_FUNNEL_STAGES = {"users": PARTICIPANT, "signups": NEW_USER, "buyers": PURCHASE}
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # This format keeps both sides of the join in one state store instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def _deduplicate_funnel_events(records: DataFrame) -> DataFrame:
    """Return one row per distinct user, experiment arm and funnel stage."""
    valid_df = records.filter(col("user_id").isNotNull())
    assignments_df = (
        valid_df.filter(is_record_kind(PARTICIPANT))
        .select("user_id", *_ARM_KEYS)
        .dropna()
    )
    events_df = valid_df.filter(is_record_kind(*_FUNNEL_STAGES.values())).select(
        "user_id", "record_kind"
    )
    return assignments_df.distinct().join(events_df.distinct(), "user_id")


def _with_conversion(counts: DataFrame) -> DataFrame:
    return counts.withColumn("conversion", ratio("buyers", "signups"))


def track_conversion(
    spark: SparkSession, records: Arrivals, output_dir: str
) -> StreamingQuery:
    """Start a stream that maintains user, sign-up and buyer counts and conversion rate per arm."""
    table = VersionedTable(spark, f"{output_dir}/{CONVERSION_TABLE}")
    counts = [
        count_if(is_record_kind(kind)).alias(name)
        for name, kind in _FUNNEL_STAGES.items()
    ]

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, since state only advances when the batch is evaluated.
        with working_tables(spark, "conversion") as materialize:
            increments_df = materialize(
                batch_df.groupBy(*_ARM_KEYS).agg(*counts), "increments"
            )
            upsert_batch_totals(
                table, batch_id, lambda: increments_df, _ARM_KEYS, _with_conversion
            )

    writer = _deduplicate_funnel_events(
        records.read(spark, "ab_records", _REQUIRED_COLUMNS)
    ).writeStream
    return records.start(
        writer.foreachBatch(update_counts),
        output_dir,
        CONVERSION_TABLE,
        _STATE_STORE_SETTINGS,
    )
