"""Queries that run the experiment reports on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.experiments import outcomes, records, split
from tallyhouse.sources.tables import load_table


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ab_records")


def ab_scoped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sign-ups, sessions and purchases of payment-funnel participants, with their arm."""
    return records.get_participant_activity(_load_records(spark, data_dir))


def ab_arm_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users assigned to both arms."""
    return split.arm_overlap(_load_records(spark, data_dir))


def ab_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each arm."""
    return split.group_sizes(_load_records(spark, data_dir))


def ab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device and region distributions of each arm."""
    return split.covariate_balance(_load_records(spark, data_dir))


def ab_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily session counts for each arm."""
    return split.daily_sessions(_load_records(spark, data_dir))


def ab_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's purchase conversion rate and the difference between arms."""
    return outcomes.conversion(_load_records(spark, data_dir))


def ab_cumulative_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's cumulative purchase count and revenue at every purchase."""
    return outcomes.cumulative_curves(_load_records(spark, data_dir))


def ab_all_tests_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conversion test for every experiment, flagging those with insufficient data."""
    return outcomes.evaluate_all_experiments(_load_records(spark, data_dir))
