"""DuckDB reference queries for the book service reports."""


def _bround_sql(expr: str) -> str:
    """Build SQL for decimal half-even rounding to two places, matching Spark's ``bround``."""
    return f"round_even(({expr})::DECIMAL(28, 11), 2)::DOUBLE"


_MOBILE_LOG = "(FROM audition WHERE usage_platform_ru IN ('iOS', 'Android'))"

_BOOK_USAGE = """(
    SELECT *, main_content_type = 'Book' AS is_text, usage_platform_ru <> 'Web' AS is_mobile
    FROM audition JOIN book_content USING (main_content_id)
    WHERE hours > 0 AND usage_platform_ru IN ('iOS', 'Android', 'Web')
      AND main_content_type IN ('Book', 'Audiobook'))"""

_BOOKS = """(
    SELECT main_content_name, coalesce(published_topic_title_list, []) AS tags
    FROM book_content WHERE main_content_type IN ('Book', 'Audiobook'))"""

ENRICHED_USAGE = """
SELECT a.main_content_id, a.* EXCLUDE (main_content_id, app_version, usage_geo_id),
       c.* EXCLUDE (main_content_id, main_author_name)
FROM audition a LEFT JOIN book_content c ON a.main_content_id = c.main_content_id
"""


def _coverage_sql(view_name: str, relation: str) -> str:
    return f"""
    SELECT '{view_name}' AS view_name, count(*) AS row_count, count(DISTINCT [puid]) AS user_count,
           coalesce(list_sort(list_distinct(list(main_content_type))), []) AS content_types
    FROM {relation}"""


JOIN_COVERAGE = f"""
{_coverage_sql("source", "(SELECT puid, NULL::VARCHAR AS main_content_type FROM audition)")}
UNION ALL {_coverage_sql("left", "audition LEFT JOIN book_content USING (main_content_id)")}
UNION ALL {_coverage_sql("inner", "audition JOIN book_content USING (main_content_id)")}
"""

TOP_PLACES = f"""
SELECT (row_number() OVER (ORDER BY hours_total DESC, place))::INT AS position, *
FROM (SELECT usage_geo_id_name AS place, round_even(sum(hours), 0) AS hours_total,
             round_even(sum(if(usage_platform_ru = 'iOS', hours, 0)), 0) AS hours_ios,
             round_even(sum(if(usage_platform_ru = 'Android', hours, 0)), 0) AS hours_android
      FROM {_MOBILE_LOG}
      WHERE hours > 0 AND usage_country_name = 'Россия'
        AND NOT regexp_matches(usage_geo_id_name, 'федеральный округ|Россия')
      GROUP BY place)
QUALIFY position <= 20
"""

TOP_DUAL_FORMAT_TITLES = f"""
SELECT (row_number() OVER (ORDER BY hours_total DESC, book_name, author_name))::INT AS position, *
FROM (SELECT main_content_name AS book_name, main_author_name AS author_name,
             {_bround_sql("sum(hours)")} AS hours_total,
             {_bround_sql("avg(hours) FILTER (is_text)")} AS avg_hours_text,
             {_bround_sql("avg(hours) FILTER (NOT is_text)")} AS avg_hours_audio
      FROM {_BOOK_USAGE} WHERE is_mobile GROUP BY ALL HAVING count(DISTINCT is_text) = 2)
QUALIFY position <= 5
"""

TOP_AUTHORS = f"""
SELECT (row_number() OVER (ORDER BY text_hours DESC, author_name))::INT AS position, *
FROM (SELECT main_author_name AS author_name,
             {_bround_sql("sum(if(is_text, hours, 0))")} AS text_hours,
             count(DISTINCT main_content_id) FILTER (is_text) AS text_titles,
             {_bround_sql("avg(hours) FILTER (is_mobile AND NOT is_text)")}
                 AS avg_mobile_audio_hours
      FROM {_BOOK_USAGE} GROUP BY ALL HAVING NOT bool_and(is_text))
QUALIFY position <= 10
"""

USER_SEGMENTS = f"""
SELECT CASE WHEN ios > android THEN 'iOS' WHEN android > ios THEN 'Android' ELSE 'equal' END
           AS main_platform,
       CASE WHEN listened / spent >= 0.7 THEN 'listener' WHEN read / spent >= 0.7 THEN 'reader'
            ELSE 'both' END AS user_type,
       count(*) AS count_users
FROM (SELECT sum(hours) AS spent, sum(if(is_text, hours, 0)) AS read,
             sum(if(is_text, 0, hours)) AS listened,
             sum(if(usage_platform_ru = 'iOS', hours, 0)) AS ios,
             sum(if(usage_platform_ru = 'iOS', 0, hours)) AS android
      FROM {_BOOK_USAGE} WHERE is_mobile AND puid IS NOT NULL GROUP BY puid)
GROUP BY ALL
"""

WORKDAY_WEEKEND_HOURS = f"""
SELECT main_content_type AS category,
       avg(hours) FILTER (isodow(msk_business_dt_str) < 6) AS mean_workdays,
       avg(hours) FILTER (isodow(msk_business_dt_str) > 5) AS mean_weekends,
       round_even(mean_workdays, 0) AS avg_workdays, round_even(mean_weekends, 0) AS avg_weekends
FROM {_BOOK_USAGE} GROUP BY category
"""

SESSION_DISPERSION = f"""
SELECT usage_country_name AS country, usage_platform_ru AS platform,
       {_bround_sql("stddev_samp(hours_sessions_long) / avg(hours_sessions_long)")} AS var_coef
FROM {_MOBILE_LOG} WHERE hours_sessions_long > 0 AND country IS NOT NULL
GROUP BY country, platform HAVING count(*) >= 2
QUALIFY country = first_value(country) OVER (ORDER BY var_coef DESC, country)
"""

LATEST_VERSION_ADOPTION = f"""
WITH valid AS (
    SELECT *, string_split(app_version, '.')::HUGEINT[] AS numbers FROM {_MOBILE_LOG}
    WHERE regexp_full_match(app_version, '[0-9]+([.][0-9]+)*')),
highest AS (
    SELECT usage_platform_ru, last(app_version ORDER BY numbers, app_version) AS latest_version
    FROM valid GROUP BY ALL),
last_used AS (
    SELECT puid, last(app_version ORDER BY msk_business_dt_str, numbers, app_version) AS version
    FROM valid WHERE msk_business_dt_str IS NOT NULL GROUP BY ALL)
SELECT usage_platform_ru AS platform, latest_version, count(*) AS users,
       count(*) FILTER (version = latest_version) AS users_on_latest,
       {_bround_sql("100.0 * users_on_latest / users")} AS latest_version_percentage
FROM (SELECT DISTINCT usage_platform_ru, puid FROM {_MOBILE_LOG}) m
LEFT JOIN highest USING (usage_platform_ru)
LEFT JOIN last_used u ON m.puid IS NOT DISTINCT FROM u.puid
GROUP BY platform, latest_version
"""

UPDATE_RATE = f"""
SELECT usage_platform_ru AS platform, count(DISTINCT [puid]) AS users,
       {_bround_sql("(count(app_version) - users) / users")} AS update_rate
FROM (SELECT DISTINCT usage_platform_ru, puid, app_version FROM {_MOBILE_LOG}) GROUP BY platform
"""

TAG_STATS = f"""
SELECT count(*) AS books, count(*) FILTER (list_contains(tags, 'Магия')) AS tagged_books,
       {_bround_sql("avg(len(tags)) FILTER (list_contains(tags, 'Магия'))")} AS avg_tags_tagged,
       {_bround_sql("avg(len(tags))")} AS avg_tags_all
FROM {_BOOKS}
"""

UNTAGGED_KEYWORD = f"""
SELECT count(*) AS untagged_books FROM {_BOOKS}
WHERE contains(lower(main_content_name), 'магия')
  AND NOT list_has_any(tags, ['Магия', 'Художественная литература'])
"""

MOBILE_USERS = f"""
WITH seen AS (
    SELECT puid, usage_platform_ru AS platform, count(DISTINCT app_version) - 1 AS updates
    FROM {_MOBILE_LOG} GROUP BY ALL),
used AS (
    SELECT puid, usage_platform_ru AS platform, sum(if(is_text, hours, 0)) AS read,
           sum(if(is_text, 0, hours)) AS listened
    FROM {_BOOK_USAGE} WHERE is_mobile GROUP BY ALL),
segmented AS (
    SELECT puid,
           CASE WHEN sum(listened) / sum(read + listened) >= 0.7 THEN 'listener'
                WHEN sum(read) / sum(read + listened) >= 0.7 THEN 'reader' ELSE 'both' END AS kind,
           sign(sum(if(platform = 'iOS', 1, -1) * (read + listened))) AS leaning
    FROM used GROUP BY puid),
last_used AS (
    SELECT puid, last(app_version ORDER BY msk_business_dt_str,
                      string_split(app_version, '.')::HUGEINT[], app_version) AS last_version
    FROM {_MOBILE_LOG}
    WHERE regexp_full_match(app_version, '[0-9]+([.][0-9]+)*') AND msk_business_dt_str IS NOT NULL
    GROUP BY ALL)
SELECT s.puid, s.platform, coalesce(read, 0) AS text_hours, coalesce(listened, 0) AS audio_hours,
       kind AS user_type, ['Android', 'equal', 'iOS'][leaning + 2] AS main_platform, last_version,
       updates
FROM seen s LEFT JOIN used u ON s.puid IS NOT DISTINCT FROM u.puid AND s.platform = u.platform
LEFT JOIN segmented g ON s.puid = g.puid LEFT JOIN last_used l ON s.puid IS NOT DISTINCT FROM l.puid
"""
