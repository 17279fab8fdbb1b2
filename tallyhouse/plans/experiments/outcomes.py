"""Conversion and revenue metrics for an experiment.

The conversion rate is an arm's buyers divided by its signed-up users. Buyers are counted even
without a sign-up record, and a user assigned to both arms is counted in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, bool_or, col, expr, lit, when

from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.joins import join_facts
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.proportions import two_proportion_test
from tallyhouse.plans.experiments.records import (
    CONTROL,
    DEFAULT_EXPERIMENT,
    NEW_USER,
    PARTICIPANT,
    PURCHASE,
    TREATMENT,
    get_assignments,
    is_record_kind,
)


def _arm_flags(is_enrolled: Column) -> list[Column]:
    """Build per-user aggregates that flag arm membership from rows matching ``is_enrolled``."""
    is_assigned = is_enrolled & is_record_kind(PARTICIPANT) & col("user_id").isNotNull()
    return [
        bool_or(is_assigned & (col("test_group") == arm)).alias(name)
        for name, arm in {"in_a": CONTROL, "in_b": TREATMENT}.items()
    ]


def _funnel_flags() -> list[Column]:
    """Build per-user aggregates that flag whether the user signed up and whether they purchased."""
    return [
        bool_or(is_record_kind(kind)).alias(name)
        for name, kind in {"signed_up": NEW_USER, "bought": PURCHASE}.items()
    ]


def _aggregate_user_flags(records: DataFrame, experiment: str) -> DataFrame:
    """Compute each user's arm and funnel flags for an experiment in one scan, without a join."""
    return (
        records.filter(is_record_kind(PARTICIPANT, NEW_USER, PURCHASE))
        .groupBy("user_id")
        .agg(*_arm_flags(col("ab_test") == experiment), *_funnel_flags())
    )


def _trials_and_successes() -> list[Column]:
    return [
        expr(f"count_if(in_{arm} AND {funnel_flag}) AS {prefix}_{arm}")
        for arm in ("a", "b")
        for prefix, funnel_flag in (("n", "signed_up"), ("m", "bought"))
    ]


def conversion(records: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Compute each arm's conversion rate and their absolute difference in percentage points."""
    counts = _aggregate_user_flags(records, experiment).agg(
        *_trials_and_successes(),
        bool_or("in_a").alias("has_a"),
        bool_or("in_b").alias("has_b"),
    )
    # Divide once over a common denominator so floating-point error doesn't affect rounding ties.
    gap_sql = "try_divide(100 * abs(double(m_a) * n_b - double(m_b) * n_a), double(n_a) * n_b)"
    arms = counts.selectExpr(
        f"""stack(2, '{CONTROL}', has_a, n_a, m_a, '{TREATMENT}', has_b, n_b, m_b)
            AS (test_group, has_users, signups, buyers)""",
        f"bround({gap_sql}, 1) AS gap_points",
    )
    rate = ratio("buyers", "signups").alias("conversion")
    return arms.filter("has_users").select(
        "test_group", "signups", "buyers", rate, "gap_points"
    )


def evaluate(
    records: DataFrame, experiment: str = DEFAULT_EXPERIMENT, alpha: float = 0.05
) -> DataFrame:
    """Return one row with the arm overlap count, per-arm counts and two-proportion test result."""
    counts = _aggregate_user_flags(records, experiment).agg(
        expr("count_if(in_a AND in_b) AS overlap_users"), *_trials_and_successes()
    )
    return two_proportion_test(counts, alpha)


def evaluate_all_experiments(records: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Test each experiment's conversion at level ``alpha``, with no multiple-testing correction."""
    is_enrolled = is_record_kind(PARTICIPANT) & col("ab_test").isNotNull()
    arms = (
        records.filter(is_enrolled)
        .groupBy("ab_test", "user_id")
        .agg(*_arm_flags(is_enrolled))
    )
    funnel = (
        records.filter(is_record_kind(NEW_USER, PURCHASE))
        .groupBy("user_id")
        .agg(*_funnel_flags())
    )
    users = arms.join(funnel, "user_id", "left")
    return two_proportion_test(
        users.groupBy("ab_test").agg(*_trials_and_successes()), alpha
    )


def cumulative_curves(
    records: DataFrame, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute each arm's cumulative purchases and revenue over time, with shares of its totals."""
    purchases = records.filter(is_record_kind(PURCHASE)).select(
        "user_id", "event_dt", "revenue"
    )
    curves = with_running_totals(
        join_facts(purchases, get_assignments(records, experiment), "user_id").drop(
            "user_id"
        ),
        by=["test_group"],
        order=[asc_nulls_last("event_dt"), asc_nulls_last("revenue")],
        sums={"purchases": lit(1), "earned": col("revenue")},
    )
    cum_revenue = when(col("revenue").isNotNull(), col("earned"))
    return curves.select(
        "test_group",
        col("purchases").alias("cum_purchases"),
        "event_dt",
        "revenue",
        ratio("purchases", "purchases_total").alias("purchase_share"),
        cum_revenue.alias("cum_revenue"),
        ratio(cum_revenue, "earned_total").alias("revenue_share"),
    )
