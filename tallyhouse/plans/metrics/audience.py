"""Estimate active users per period from small daily sketches without scanning the usage log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tallyhouse.operators import cohorts
from tallyhouse.plans.metrics.facts import visits
from tallyhouse.sources.versioned import publish, read_published

PERIODS = ("week", "month", "quarter", "year")


def write_daily_sketches(usage: DataFrame, path: str) -> DataFrame:
    """Write one distinct-user sketch per day of the usage log and return the published table."""
    return publish(cohorts.daily_user_sketches(visits(usage)), path)


def estimate_active_users(
    spark: SparkSession, path: str, period: str = "month"
) -> DataFrame:
    """Return the log row count and estimated distinct users per calendar ``period``.

    Each period is keyed by its start date.
    """
    if period not in PERIODS:
        raise ValueError(
            f"the period must be one of {', '.join(PERIODS)}, not {period}"
        )
    period_start = trunc("day", period).alias(period)
    return cohorts.estimate_active_users_from_sketches(
        read_published(spark, path), period_start
    )
