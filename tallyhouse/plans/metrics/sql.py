"""DuckDB SQL for the business metrics."""

from tallyhouse.plans.listings.sql import TRIMMED_LISTINGS

_PAYMENTS = """(
    SELECT player_id, amount, date_trunc('month', purchased_at)::DATE AS month,
           min(month) OVER (PARTITION BY player_id) AS cohort_month,
           date_diff('month', cohort_month, month) AS age_months, max(month) OVER () AS last_month
    FROM game_purchases WHERE amount > 0 AND player_id IS NOT NULL AND purchased_at IS NOT NULL)"""

COHORT_SIZES = f"""
SELECT cohort_month, count(DISTINCT player_id) AS cohort_size FROM {_PAYMENTS} GROUP BY ALL
"""

_COHORT_ACTIVITY = f"""(
    SELECT cohort_month, age_months::INT AS age_months, cohort_size,
           count(DISTINCT player_id) AS active_users, coalesce(sum(amount), 0) AS revenue,
           active_users / cohort_size AS retention_rate,
           sum(revenue) OVER (PARTITION BY cohort_month ORDER BY age_months) / cohort_size
               AS lifetime_value
    FROM (SELECT cohort_month, count(DISTINCT player_id) AS cohort_size,
                 unnest(generate_series(date_diff('month', cohort_month, max(last_month))))
                     AS age_months
          FROM {_PAYMENTS} GROUP BY cohort_month)
    LEFT JOIN {_PAYMENTS} USING (cohort_month, age_months)
    GROUP BY cohort_month, age_months, cohort_size)"""

COHORT_RETENTION = f"SELECT * EXCLUDE (revenue, lifetime_value) FROM {_COHORT_ACTIVITY}"

COHORT_LIFETIME_VALUE = (
    f"SELECT * EXCLUDE (active_users, retention_rate) FROM {_COHORT_ACTIVITY}"
)

AVERAGE_ORDER_VALUE = f"""
SELECT month, count(*) AS payments, sum(amount) AS revenue, revenue / payments AS average_check
FROM {_PAYMENTS} GROUP BY month
"""

MONTHLY_ACTIVE_USERS = """
SELECT date_trunc('month', msk_business_dt_str)::DATE AS month, count(DISTINCT puid) AS active_users
FROM audition WHERE puid IS NOT NULL AND month IS NOT NULL GROUP BY month
"""

_PROPERTY_MARKET = f"""
SELECT date_trunc('month', first_day_exposition)::DATE AS month,
       if(city = 'Санкт-Петербург', 'capital', 'province') AS segment, count(*) AS listings,
       count(days_exposition) AS closed_listings, avg(days_exposition) AS avg_days_listed,
       avg(total_area) AS avg_area, avg(last_price / nullif(total_area, 0)) AS avg_price_per_area
FROM ({TRIMMED_LISTINGS}) WHERE month IS NOT NULL GROUP BY month, segment
"""

_SHOP_SALES = f"""
SELECT month, CASE WHEN amount > 60 THEN 'luxury' WHEN amount > 30 THEN 'premium'
                   WHEN amount > 10 THEN 'standard' ELSE 'budget' END AS segment,
       count(*) AS sales, count(DISTINCT player_id) AS buyers, sum(amount) AS revenue,
       revenue / sum(revenue) OVER (PARTITION BY month) AS revenue_share
FROM {_PAYMENTS} GROUP BY month, segment
"""

_BUSINESS_METRICS = f"""
SELECT month, 'all' AS segment, count(DISTINCT player_id) AS paying_users, sum(amount) AS revenue,
       avg(amount) AS average_check, revenue / paying_users AS revenue_per_payer
FROM {_PAYMENTS} GROUP BY month
"""

_COHORT_METRICS = f"""
SELECT (cohort_month + to_months(age_months))::DATE AS month,
       strftime(cohort_month, '%Y-%m') AS segment,
       active_users, revenue, retention_rate, lifetime_value
FROM {_COHORT_ACTIVITY}
"""

DASHBOARD_FIGURES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dashboard, *
    FROM (SELECT month, segment, COLUMNS(* EXCLUDE (month, segment))::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (month, segment))))"""
    for name, query in {
        "property_market": _PROPERTY_MARKET,
        "shop_sales": _SHOP_SALES,
        "business_metrics": _BUSINESS_METRICS,
        "cohort_metrics": _COHORT_METRICS,
    }.items()
)
