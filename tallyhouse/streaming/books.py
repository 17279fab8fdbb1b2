"""Daily usage totals for the book service, updated as late log records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.cleaning import deduplicate_with_counts
from tallyhouse.plans.books.usage import CONTENT_ID
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.arrivals import Arrivals, upsert_batch_totals

DAILY_USAGE = "book_daily_usage"

_REQUIRED_COLUMNS = (CONTENT_ID, "msk_business_dt_str", "hours")
_KEYS = ("usage_date", "content_type")


def daily_usage(usage_df: DataFrame, content_df: DataFrame) -> DataFrame:
    """Aggregate uses and hours by day and content type, labelling missing types ``unknown``."""
    title_usage_df = (
        usage_df.filter("hours > 0 AND msk_business_dt_str IS NOT NULL")
        .groupBy(CONTENT_ID, col("msk_business_dt_str").alias("usage_date"))
        .agg(count("*").alias("uses"), F.sum("hours").alias("hours"))
    )
    content_types_df = deduplicate_with_counts(
        content_df.select(CONTENT_ID, "main_content_type")
    )
    return (
        title_usage_df.join(content_types_df, CONTENT_ID, "left")
        .fillna({"main_content_type": "unknown", "copies": 1})
        .groupBy("usage_date", col("main_content_type").alias("content_type"))
        .agg(expr("sum(uses * copies) AS uses"), expr("sum(hours * copies) AS hours"))
    )


def track_daily_usage(
    spark: SparkSession, source: Arrivals, content_df: DataFrame, output_dir: str
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch into the :func:`daily_usage` table.

    The stored totals are the only state, so there is no watermark and late data can update any day.
    """
    table = VersionedTable(spark, f"{output_dir}/{DAILY_USAGE}")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch_totals(
            table, batch_id, lambda: daily_usage(batch_df, content_df), _KEYS
        )

    writer = source.read(spark, "audition", _REQUIRED_COLUMNS).writeStream.foreachBatch(
        upsert_batch
    )
    return source.start(writer, output_dir, DAILY_USAGE)
