"""DuckDB reference queries for the road accident reports."""

MERGED_ACCIDENTS = """
SELECT a.* EXCLUDE (participants), p.role, p.gender, p.health_status,
       if(isnan(p.years_of_driving_experience), NULL, p.years_of_driving_experience)
           AS years_of_driving_experience
FROM accidents a LEFT JOIN (SELECT id, unnest(participants) AS p FROM accidents) USING (id)
"""

PREPARED_ACCIDENTS = rf"""
SELECT id, if(regexp_full_match(datetime, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'),
              try_cast(datetime AS TIMESTAMP)::DATE, NULL) AS accident_date,
       * EXCLUDE (id, datetime)
FROM (SELECT DISTINCT * FROM ({MERGED_ACCIDENTS}))
"""


def _box_stats_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, max(a) AS q1, median(x) AS median,
           max(b) AS q3, least(min(x) FILTER (x >= a - 1.5 * (b - a)), q1) AS lower_whisker,
           greatest(max(x) FILTER (x <= b + 1.5 * (b - a)), q3) AS upper_whisker,
           count(*) FILTER (x NOT BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)) AS outlier_count
    FROM (SELECT {column}::DOUBLE AS x, quantile_cont(x, 0.25) OVER () AS a,
                 quantile_cont(x, 0.75) OVER () AS b FROM ({PREPARED_ACCIDENTS}))"""


BOX_STATS = f"{_box_stats_sql('participants_count')} UNION ALL {_box_stats_sql('injured_count')}"


def _bin_sql(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    return f"""CASE WHEN {column} IS NULL THEN NULL WHEN {high} = {low} THEN 0
        ELSE least(9, floor(10 * ({column} - {low}) / ({high} - {low}))) END::INT::VARCHAR
        AS {column}"""


PAIR_CHI_SQUARE = f"""
WITH levelled AS MATERIALIZED (
    SELECT row_number() OVER () AS nth, category, gender, health_status, light, road_conditions,
           {_bin_sql("injured_count")}, {_bin_sql("participants_count")},
           {_bin_sql("years_of_driving_experience")}
    FROM ({PREPARED_ACCIDENTS})),
cells AS (UNPIVOT levelled ON COLUMNS(* EXCLUDE (nth)) INTO NAME name VALUE level),
observed AS (
    SELECT x.name AS column_a, y.name AS column_b, x.level AS a, y.level AS b, count(*) AS n
    FROM cells x JOIN cells y ON x.nth = y.nth AND x.name < y.name GROUP BY ALL),
grid AS (
    SELECT column_a, column_b, a, b, coalesce(n, 0) AS seen,
           in_a * in_b / sum(n) OVER (PARTITION BY column_a, column_b) AS expected
    FROM (SELECT column_a, column_b, a, sum(n) AS in_a FROM observed GROUP BY ALL)
    JOIN (SELECT column_a, column_b, b, sum(n) AS in_b FROM observed GROUP BY ALL)
        USING (column_a, column_b)
    LEFT JOIN observed USING (column_a, column_b, a, b)),
names AS (
    SELECT unnest(['category', 'gender', 'health_status', 'light', 'road_conditions',
                   'injured_count', 'participants_count', 'years_of_driving_experience']) AS name)
SELECT x.name AS column_a, y.name AS column_b, coalesce(sum(seen), 0)::BIGINT AS row_count,
       count(DISTINCT a) AS levels_a, count(DISTINCT b) AS levels_b,
       sum(pow(seen - expected, 2) / expected) AS chi_square
FROM names x JOIN names y ON x.name < y.name
LEFT JOIN grid g ON g.column_a = x.name AND g.column_b = y.name
GROUP BY x.name, y.name
"""

WEATHER_CROSSTAB = """
WITH cells AS (
    SELECT weather, category, count(DISTINCT id) AS accidents FROM accidents
    WHERE weather IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT weather, category, accidents
FROM (SELECT weather, unnest((SELECT list(DISTINCT category) FROM cells)) AS category
      FROM (SELECT DISTINCT weather FROM cells))
LEFT JOIN cells USING (weather, category)
"""

GENDER_SHARES_BY_LIGHT = f"""
WITH shares AS (
    SELECT light, gender, count(DISTINCT id) AS accidents,
           accidents / sum(accidents) OVER (PARTITION BY light) AS share
    FROM ({MERGED_ACCIDENTS})
    WHERE role = 'Водитель' AND light IS NOT NULL AND gender IS NOT NULL GROUP BY light, gender)
SELECT * FROM shares
JOIN (SELECT light, (row_number() OVER (
                 ORDER BY max(share) FILTER (gender = 'Мужской') DESC NULLS LAST, light))::INT
             AS light_position
      FROM shares GROUP BY light) USING (light)
"""

COHORT_COMPARISON = f"""
WITH counts AS (
    SELECT if(health_status = 'Не пострадал', 'uninjured', 'rest') AS cohort, dimension, label,
           count(DISTINCT id) AS n, sum(n) OVER (PARTITION BY cohort, dimension) AS overall
    FROM (UNPIVOT ({MERGED_ACCIDENTS}) ON weather, light, gender, category, road_conditions
          INTO NAME dimension VALUE label)
    GROUP BY cohort, dimension, label)
SELECT cohort, dimension, if(20 * n < overall, 'other', label) AS value,
       sum(n)::BIGINT AS accidents, 100 * sum(n) / max(overall) AS percent
FROM counts GROUP BY cohort, dimension, value
"""
