"""Checks that the two arms of an experiment are comparable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from tallyhouse.functions.aggregates import share_of_partition
from tallyhouse.operators.cleaning import deduplicate_with_counts
from tallyhouse.operators.reshape import stack_columns
from tallyhouse.plans.experiments.records import (
    CONTROL,
    DEFAULT_EXPERIMENT,
    NEW_USER,
    SESSION,
    get_assignments,
    is_record_kind,
)


def arm_overlap(records: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Return the users assigned to both arms."""
    in_control = col("test_group") == CONTROL
    return (
        get_assignments(records, experiment)
        .groupBy("user_id")
        .agg((bool_or(in_control) & bool_or(~in_control)).alias("in_both"))
        .filter("in_both")
        .select("user_id")
    )


def group_sizes(records: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Return each arm's assignment count, including duplicates, and its share of the total."""
    sizes = deduplicate_with_counts(
        get_assignments(records, experiment).select("test_group"), "participants"
    )
    total_participants = sizes.agg(F.sum("participants")).scalar()
    return sizes.withColumn("share", col("participants") / total_participants)


def covariate_balance(
    records: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    dimensions: Sequence[str] = ("device", "region"),
) -> DataFrame:
    """Compute the distribution of each arm's signed-up users over each of ``dimensions``."""
    covariates = stack_columns(
        records.filter(is_record_kind(NEW_USER)),
        dimensions,
        ["user_id"],
        name="dimension",
    ).filter(col("value").isNotNull())
    return (
        covariates.distinct()
        .join(get_assignments(records, experiment).distinct(), "user_id")
        .groupBy("test_group", "dimension", "value")
        .agg(count("*").alias("users"))
        .withColumn("share", share_of_partition("users", "test_group", "dimension"))
    )


def daily_sessions(
    records: DataFrame, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Count daily sessions per arm; a session counts once for every assignment of its user.

    Both sides are pre-aggregated to limit join skew, so a bot's sessions reduce to one row per day.
    """
    sessions = records.filter(
        is_record_kind(SESSION) & col("session_start").isNotNull()
    ).select("user_id", col("session_start").cast("date").alias("session_date"))
    return (
        deduplicate_with_counts(sessions, "visits")
        .join(
            deduplicate_with_counts(get_assignments(records, experiment), "assigned"),
            "user_id",
        )
        .groupBy("test_group", "session_date")
        .agg(F.sum(col("visits") * col("assigned")).alias("sessions"))
    )
