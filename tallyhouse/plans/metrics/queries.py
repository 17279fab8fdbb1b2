"""Business metric queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cohorts
from tallyhouse.plans.metrics import audience, dashboards, facts
from tallyhouse.sources.tables import load_table
from tallyhouse.workspace import scratch_path


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.payments(
        load_table(spark, data_dir, "game_purchases", positive="amount")
    )


def _load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.visits(load_table(spark, data_dir, "audition"))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time paying players per month."""
    return cohorts.cohort_sizes(_load_payments(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that pays again in each subsequent month."""
    activity = cohorts.cohort_activity(_load_payments(spark, data_dir))
    return cohorts.with_retention(activity).drop("revenue")


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per user by monthly cohort and cohort age."""
    activity = cohorts.cohort_activity(_load_payments(spark, data_dir))
    return cohorts.with_lifetime_value(activity).drop("active_users")


def monthly_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value (revenue per payment) for each month."""
    return cohorts.average_check(_load_payments(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users of the book service per month."""
    return cohorts.monthly_active_users(_load_visits(spark, data_dir))


def monthly_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active users from stored daily sketches."""
    path = scratch_path(spark, "daily_user_sketches")
    audience.write_daily_sketches(load_table(spark, data_dir, "audition"), path)
    return audience.estimate_active_users(spark, path)


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly metrics for the property market, shop sales, business and cohort dashboards."""
    listings = load_table(spark, data_dir, "flat_listings")
    output_dir = scratch_path(spark, "dashboards")
    return dashboards.write_extracts(
        listings, _load_payments(spark, data_dir), output_dir
    )
