"""Skew-tolerant join of rows with their per-key aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def join_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate on ``key`` so that a hot key is split across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle, but an aggregate would
    reuse its existing partitioning. Wrapping its key in an identity expression forces a new shuffle.
    """
    return df.join(totals.withColumn(key, greatest(key, key)), key, how)
