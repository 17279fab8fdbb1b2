from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import cohorts
from tallyhouse.plans.metrics import queries, sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    collect_rows,
    run_sql,
)

REFERENCE_SQL = {
    queries.cohort_sizes: sql.COHORT_SIZES,
    queries.cohort_retention: sql.COHORT_RETENTION,
    queries.cohort_lifetime_value: sql.COHORT_LIFETIME_VALUE,
    queries.monthly_average_check: sql.AVERAGE_ORDER_VALUE,
    queries.monthly_active_users: sql.MONTHLY_ACTIVE_USERS,
    queries.dashboard_extracts: sql.DASHBOARD_FIGURES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_approx_active_users_are_close_to_exact_counts(spark, data_dir):
    exact = dict(collect_rows(run_sql(sql.MONTHLY_ACTIVE_USERS, data_dir)))
    estimates = collect_rows(queries.monthly_active_users_approx(spark, data_dir))
    assert {month: users for month, _, users in estimates} == pytest.approx(
        exact, rel=0.05, abs=2
    )
    visit_count_sql = (
        "SELECT count(puid) FROM audition WHERE msk_business_dt_str IS NOT NULL"
    )
    assert [(sum(count for _, count, _ in estimates),)] == collect_rows(
        run_sql(visit_count_sql, data_dir)
    )


def test_sketches_have_bounded_size_and_count_returning_users_once(spark):
    visits = spark.range(600_000).selectExpr(
        "string(id div 2) AS user_id", "date_add(DATE '2024-01-01', int(id % 3)) AS day"
    )
    empty_id_visit = make_df(
        spark, "user_id string, day date", [("", date(2025, 1, 1))]
    )
    sketches = cohorts.daily_user_sketches(visits.union(empty_id_visit))
    assert max(len(row.users_sketch) for row in sketches.collect()) < 17_000
    estimates = cohorts.estimate_active_users_from_sketches(
        sketches, F.year("day").alias("year")
    )
    assert {year: users for year, _, users in collect_rows(estimates)} == pytest.approx(
        {2024: 300_000, 2025: 1}, rel=0.03
    )


def test_cohort_months_are_gap_filled_through_global_last_month(spark):
    payments = make_df(
        spark,
        "user_id int, paid_at timestamp_ntz, amount double",
        [
            (1, datetime(2023, 11, 30, 23, 59), 10.0),
            (1, datetime(2023, 11, 2), 2.0),
            (2, datetime(2023, 11, 1), 8.0),
            (2, datetime(2024, 1, 1), 4.0),
            (3, datetime(2024, 2, 1), 1.0),
        ],
    )
    activity = cohorts.with_retention(cohorts.cohort_activity(payments))
    november = date(2023, 11, 1)
    assert_rows(
        cohorts.with_lifetime_value(activity),
        [
            (november, 0, 2, 2, 20.0, 1.0, 10.0),
            (november, 1, 2, 0, 0.0, 0.0, 10.0),
            (november, 2, 2, 1, 4.0, 0.5, 12.0),
            (november, 3, 2, 0, 0.0, 0.0, 12.0),
            (date(2024, 2, 1), 0, 1, 1, 1.0, 1.0, 1.0),
        ],
    )
