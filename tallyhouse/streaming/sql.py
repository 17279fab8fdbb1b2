"""DuckDB reference queries for each streaming job's output after all input is processed."""

DAILY_USAGE = """
SELECT msk_business_dt_str AS usage_date, coalesce(main_content_type, 'unknown') AS content_type,
       count(*) AS uses, sum(hours) AS hours
FROM audition LEFT JOIN book_content USING (main_content_id)
WHERE hours > 0 AND usage_date IS NOT NULL GROUP BY ALL
"""

CONVERSION_BY_ARM = """
SELECT ab_test, test_group, count(*) AS users, count(*) FILTER (signed_up) AS signups,
       count(*) FILTER (bought) AS buyers, buyers / nullif(signups, 0) AS conversion
FROM (SELECT DISTINCT user_id, ab_test, test_group FROM ab_records
      WHERE record_kind = 'participant' AND ab_test IS NOT NULL AND test_group IS NOT NULL)
JOIN (SELECT user_id, bool_or(record_kind = 'new_user') AS signed_up,
             bool_or(record_kind = 'purchase') AS bought FROM ab_records GROUP BY ALL)
    USING (user_id)
GROUP BY ab_test, test_group
"""

HISTORY_BY_YEAR = """
SELECT if(year(date_acquired) BETWEEN 2020 AND 2024, year(date_acquired)::INT, NULL)
           AS acquired_year,
       count(*) AS row_count, count(DISTINCT player_id) AS players,
       min(date_acquired) AS first_time, max(date_acquired) AS last_time
FROM achievement_history GROUP BY acquired_year
"""
