"""Helpers that extract arm assignments and user activity from the unioned records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.joins import join_facts

PARTICIPANT = "participant"
NEW_USER = "new_user"
SESSION = "session"
PURCHASE = "purchase"
CONTROL, TREATMENT = "A", "B"
DEFAULT_EXPERIMENT = "payment_funnel"


def is_record_kind(*kinds: str) -> Column:
    return col("record_kind").isin(*kinds)


def participants(records: DataFrame, experiment: str) -> DataFrame:
    """Return ``user_id`` and ``test_group`` of an experiment's participants, keeping duplicates."""
    is_enrolled = is_record_kind(PARTICIPANT) & (col("ab_test") == experiment)
    return records.filter(is_enrolled & col("user_id").isNotNull()).select(
        "user_id", "test_group"
    )


def get_assignments(records: DataFrame, experiment: str) -> DataFrame:
    """Return the :func:`participants` in the control and treatment arms."""
    return participants(records, experiment).filter(
        col("test_group").isin(CONTROL, TREATMENT)
    )


def get_participant_activity(
    records: DataFrame, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return sign-ups, sessions and purchases of an experiment's participants, with their arm."""
    activity = records.filter(is_record_kind(NEW_USER, SESSION, PURCHASE)).select(
        "user_id",
        "record_kind",
        "first_date",
        "device",
        "region",
        col("session_start").cast("date").alias("session_date"),
        "event_dt",
        "revenue",
    )
    participant_activity = join_facts(
        activity, participants(records, experiment), "user_id"
    )
    return participant_activity.select("user_id", "test_group", *activity.columns[1:])
