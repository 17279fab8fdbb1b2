"""Monthly business metrics: cohorts, retention, lifetime value, average order value, active users.

Payments have the non-null columns ``user_id``, ``paid_at`` and ``amount``; visits have ``user_id``
and ``day``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    xxhash64,
)

from tallyhouse.functions.dates import month_start, calendar_months_between
from tallyhouse.workspace import materialize

# An HLL sketch with 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14


def cohort_activity(payments: DataFrame) -> DataFrame:
    """Return paying users and revenue per cohort and age in months, zero-filled to the last month.

    A user's cohort is the month of their first payment. Payments are pre-aggregated to one row per
    user and month, so a user with millions of payments doesn't skew later stages.
    """
    user_months = payments.groupBy(
        "user_id", month_start("paid_at").alias("month")
    ).agg(F.sum("amount").alias("revenue"))
    monthly_activity = materialize(
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_users"), F.sum("revenue").alias("revenue"))
    )
    month_spine = (
        monthly_activity.filter("month = cohort_month")
        .select(
            "cohort_month",
            col("active_users").alias("cohort_size"),
            monthly_activity.agg(F.max("month")).scalar().alias("last_month"),
        )
        .withColumn(
            "age_months",
            explode(
                sequence(lit(0), calendar_months_between("cohort_month", "last_month"))
            ),
        )
        .withColumn("month", add_months("cohort_month", col("age_months")))
    )
    return (
        month_spine.join(monthly_activity, ["cohort_month", "month"], "left")
        .fillna(0, ["active_users", "revenue"])
        .select("cohort_month", "age_months", "cohort_size", "active_users", "revenue")
    )


def with_retention(activity: DataFrame) -> DataFrame:
    """Add the fraction of the cohort paying at each age to :func:`cohort_activity` output."""
    return activity.withColumn(
        "retention_rate", col("active_users") / col("cohort_size")
    )


def with_lifetime_value(activity: DataFrame) -> DataFrame:
    """Add cumulative revenue per cohort member at each age to :func:`cohort_activity` output."""
    running_total = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("age_months")
    )
    return activity.withColumn("lifetime_value", running_total / col("cohort_size"))


def cohort_sizes(payments: DataFrame) -> DataFrame:
    """Count the users who made their first payment in each month."""
    users = payments.groupBy("user_id").agg(
        month_start(F.min("paid_at")).alias("cohort_month")
    )
    return users.groupBy("cohort_month").agg(count("*").alias("cohort_size"))


def average_check(payments: DataFrame) -> DataFrame:
    """Return the payment count, revenue and average payment amount for each month."""
    return payments.groupBy(month_start("paid_at").alias("month")).agg(
        count("*").alias("payments"),
        F.sum("amount").alias("revenue"),
        avg("amount").alias("average_check"),
    )


def monthly_active_users(visits: DataFrame) -> DataFrame:
    """Return the exact number of distinct users in each month."""
    return visits.groupBy(month_start("day").alias("month")).agg(
        count_distinct("user_id").alias("active_users")
    )


def daily_user_sketches(visits: DataFrame) -> DataFrame:
    """Return the visit count and a HyperLogLog sketch of user IDs for each day.

    IDs are hashed first, because the sketch supports few input types and ignores empty strings.
    """
    return visits.groupBy("day").agg(
        count("*").alias("log_rows"),
        hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("users_sketch"),
    )


def estimate_active_users_from_sketches(
    sketches: DataFrame, period: Column
) -> DataFrame:
    """Estimate the distinct users per ``period``, any expression over the sketches' ``day``."""
    return sketches.groupBy(period).agg(
        F.sum("log_rows").alias("log_rows"),
        hll_sketch_estimate(hll_union_agg("users_sketch")).alias("active_users"),
    )
