"""The experiment reports in DuckDB's SQL."""

_ASSIGNMENTS = """(
    SELECT user_id, test_group FROM ab_records
    WHERE record_kind = 'participant' AND ab_test = 'payment_funnel'
      AND test_group IN ('A', 'B') AND user_id IS NOT NULL)"""


def _activity_sql(kind: str) -> str:
    return (
        f"(SELECT * EXCLUDE (test_group) FROM ab_records WHERE record_kind = '{kind}')"
    )


_SIGNED_UP = f"user_id IN (SELECT user_id FROM {_activity_sql('new_user')})"
_PURCHASED = f"user_id IN (SELECT user_id FROM {_activity_sql('purchase')})"

SCOPED_RECORDS = """
SELECT user_id, p.test_group, r.record_kind, r.first_date, r.device, r.region,
       r.session_start::DATE AS session_date, r.event_dt, r.revenue
FROM ab_records p JOIN ab_records r USING (user_id)
WHERE p.record_kind = 'participant' AND p.ab_test = 'payment_funnel'
  AND r.record_kind IN ('new_user', 'session', 'purchase')
"""

ARM_OVERLAP = f"""
SELECT user_id FROM {_ASSIGNMENTS} WHERE test_group = 'A'
INTERSECT SELECT user_id FROM {_ASSIGNMENTS} WHERE test_group = 'B'
"""

GROUP_SIZES = f"""
SELECT test_group, count(*) AS participants, count(*) / sum(count(*)) OVER () AS share
FROM {_ASSIGNMENTS} GROUP BY test_group
"""

BALANCE = f"""
SELECT test_group, dimension, value, count(DISTINCT user_id) AS users,
       users / sum(users) OVER (PARTITION BY test_group, dimension) AS share
FROM {_ASSIGNMENTS}
JOIN (UNPIVOT {_activity_sql("new_user")} ON device, region INTO NAME dimension VALUE value)
    USING (user_id)
GROUP BY test_group, dimension, value
"""

DAILY_SESSIONS = f"""
SELECT test_group, session_start::DATE AS session_date, count(*) AS sessions
FROM {_ASSIGNMENTS} JOIN {_activity_sql("session")} USING (user_id)
WHERE session_start IS NOT NULL GROUP BY ALL
"""

CONVERSION = f"""
SELECT *, if(count(conversion) OVER () = 2, round_even(
           (100 * (max(conversion) OVER () - min(conversion) OVER ()))::DECIMAL(28, 11), 1),
           NULL)::DOUBLE AS gap_points
FROM (SELECT test_group, count(DISTINCT user_id) FILTER ({_SIGNED_UP}) AS signups,
             count(DISTINCT user_id) FILTER ({_PURCHASED}) AS buyers,
             buyers / nullif(signups, 0) AS conversion
      FROM {_ASSIGNMENTS} GROUP BY test_group)
"""

CUMULATIVE_CURVES = f"""
SELECT test_group, count(*) OVER so_far AS cum_purchases, event_dt, revenue,
       cum_purchases / count(*) OVER arm AS purchase_share,
       if(revenue IS NULL, NULL, sum(revenue) OVER so_far) AS cum_revenue,
       cum_revenue / nullif(sum(revenue) OVER arm, 0) AS revenue_share
FROM {_ASSIGNMENTS} JOIN {_activity_sql("purchase")} USING (user_id)
WINDOW arm AS (PARTITION BY test_group),
       so_far AS (PARTITION BY test_group ORDER BY event_dt, revenue ROWS UNBOUNDED PRECEDING)
"""

# DuckDB has no normal distribution either, so its density is integrated by Simpson's rule.
_NORMAL_CDF = """0.5 + reach / 6000 / sqrt(2 * pi()) * list_sum(list_transform(range(2001), lambda i:
    exp(-pow(reach * i / 2000, 2) / 2) * if(i IN (0, 2000), 1, 2 + 2 * (i & 1))))"""

ARM_COUNTS = f"""
    count(DISTINCT user_id) FILTER (test_group = 'A' AND {_SIGNED_UP}) AS n_a,
    count(DISTINCT user_id) FILTER (test_group = 'A' AND {_PURCHASED}) AS m_a,
    count(DISTINCT user_id) FILTER (test_group = 'B' AND {_SIGNED_UP}) AS n_b,
    count(DISTINCT user_id) FILTER (test_group = 'B' AND {_PURCHASED}) AS m_b"""


def with_z_test(counts: str) -> str:
    """A statement that adds the test's columns to one that selects ``ARM_COUNTS``."""
    return f"""
    WITH scored AS (
        SELECT *, m_a > 10 AND n_a - m_a > 10 AND m_b > 10 AND n_b - m_b > 10 AS enough_data,
               CASE WHEN n_a > 0 AND n_b > 0 AND m_a + m_b BETWEEN 1 AND n_a + n_b - 1
                    THEN (m_a / n_a - m_b / n_b)
                         / sqrt((m_a + m_b) * (1 - (m_a + m_b) / (n_a + n_b)) / n_a / n_b) END AS z
        FROM ({counts})),
    integrated AS (
        SELECT *, {_NORMAL_CDF} AS below
        FROM (SELECT *, if(abs(z) > 9, 9 * sign(z), z) AS reach FROM scored))
    SELECT * EXCLUDE (reach, below), abs(round(below, 4)) AS p_smaller,
           abs(round(1 - below, 4)) AS p_larger,
           CASE WHEN below < 0.05 THEN 'b_better' WHEN below > 0.95 THEN 'b_worse'
                WHEN z IS NOT NULL THEN 'no_difference' END AS verdict
    FROM integrated"""


ALL_EXPERIMENTS_TESTED = with_z_test(f"""SELECT ab_test, {ARM_COUNTS} FROM ab_records
        WHERE record_kind = 'participant' AND ab_test IS NOT NULL GROUP BY ab_test""")
