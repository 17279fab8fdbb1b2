"""DuckDB SQL equivalents of the startup tables and reports."""

from tallyhouse.sources.tables import FUNDING_COLUMNS, FUNDING_TYPES


def _normalize_text_sql(column: str) -> str:
    return rf"regexp_replace(lower({column}), ' |[^\pL\pN\pZ\t-\r\x85_|]', '', 'g')"


def _parse_date_sql(expr: str) -> str:
    return rf"""if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001',
                   try_cast({expr} AS DATE), NULL)"""


_TEXT_COLUMNS = ("name", "status", "country_code", "region", "city", "category_list")
_DATE_COLUMNS = ("founded_at", "first_funding_at", "mid_funding_at", "last_funding_at")
_AMOUNT = r"""try_cast(regexp_extract(replace(funding_total_usd, ',', ''),
                      '^ *([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?) *$', 1) AS DOUBLE)"""
_QUARTER_START = """(founded_quarter[:5] || CASE founded_quarter[6:]
    WHEN 'Q1' THEN '01' WHEN 'Q2' THEN '04' WHEN 'Q3' THEN '07' WHEN 'Q4' THEN '10' END || '-01')"""

PARSED_LINES = f"""
SELECT * REPLACE (
    {", ".join(f"{_normalize_text_sql(column)} AS {column}" for column in _TEXT_COLUMNS)},
    {", ".join(f"{_parse_date_sql(column)} AS {column}" for column in _DATE_COLUMNS)},
    coalesce({_normalize_text_sql("market")}, 'unknown') AS market,
    if(isfinite({_AMOUNT}), {_AMOUNT}, NULL) AS funding_total_usd,
    {_parse_date_sql("(founded_month || '-01')")} AS founded_month,
    {_parse_date_sql(_QUARTER_START)} AS founded_quarter)
FROM startups
"""

_DISTINCT_COMPANIES = f"""
SELECT * REPLACE (coalesce(
    mid_funding_at::TIMESTAMP,
    first_funding_at + to_hours(12 * (last_funding_at - first_funding_at))) AS mid_funding_at)
FROM ({PARSED_LINES})
WHERE funding_total_usd IS NOT NULL AND name IS NOT NULL
  AND first_funding_at IS NOT NULL AND last_funding_at IS NOT NULL
QUALIFY line_no = min(line_no)
    OVER (PARTITION BY name, homepage_url, market, country_code, founded_at)
"""

CLEAN_COMPANIES = f"""
SELECT * EXCLUDE (earlier) REPLACE (if(earlier = 0, name, name || '_' || earlier) AS name)
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY line_no) - 1 AS earlier
      FROM ({_DISTINCT_COMPANIES}))
"""

DROPPED_ROWS_SUMMARY = f"""
SELECT count(*) AS rows_before, count(kept) AS rows_after,
       rows_before - rows_after AS rows_removed, count(*) - count(funding_total_usd) AS no_amount,
       count(funding_total_usd) FILTER (
           name IS NULL OR first_funding_at IS NULL OR last_funding_at IS NULL) AS incomplete,
       rows_removed - no_amount - incomplete AS duplicates,
       round_even(100 * rows_removed / nullif(rows_before, 0), 0) AS removed_percent
FROM ({PARSED_LINES}) LEFT JOIN (SELECT line_no AS kept FROM ({CLEAN_COMPANIES})) ON kept = line_no
"""

DUPLICATE_NAMES = f"""
SELECT line_no, name, homepage_url, market, country_code, founded_at,
       count(*) OVER (PARTITION BY name) AS name_count
FROM ({_DISTINCT_COMPANIES}) QUALIFY name_count > 1
"""

DATE_ANOMALIES = f"""
SELECT line_no, rule_name, name, last_funding_at, other_date
FROM (UNPIVOT ({CLEAN_COMPANIES})
      ON first_funding_at AS last_before_first, founded_at AS last_before_founded
      INTO NAME rule_name VALUE other_date)
WHERE last_funding_at < other_date
"""

YEAR_COVERAGE = f"WITH companies AS ({CLEAN_COMPANIES})" + " UNION ALL ".join(
    f"""
    SELECT '{date_col}' AS column_name, count(*) AS row_count, min({date_col}) AS first_date,
           max({date_col}) AS last_date, count(DISTINCT {date_col}) AS days_covered,
           count(DISTINCT month({date_col})) AS months_covered
    FROM companies WHERE year({date_col}) = 2014"""
    for date_col in ("founded_at", "first_funding_at", "last_funding_at")
)

FUNDING_GROUPS = f"""
SELECT CASE WHEN funding_rounds = 1 THEN 'once'
            WHEN last_funding_at - first_funding_at > 365 THEN 'more_than_year'
            ELSE 'till_a_year' END AS funding_group,
       count(*) AS companies, companies / sum(companies) OVER () AS company_share,
       sum(funding_total_usd) AS funding_usd,
       funding_usd / nullif(sum(funding_usd) OVER (), 0) AS funding_share
FROM ({CLEAN_COMPANIES}) GROUP BY funding_group
"""

FUNDING_FENCES = f"""
SELECT count(*) AS companies, max(a) AS q1, median(x) AS median, max(b) AS q3,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER (x > b + 1.5 * (b - a)) AS above_fence,
       count(*) FILTER (x < 0) AS negative_count
FROM (SELECT funding_total_usd AS x, quantile_cont(x, 0.25) OVER () AS a,
             quantile_cont(x, 0.75) OVER () AS b FROM ({CLEAN_COMPANIES}))
"""

MARKET_TIERS = f"""
SELECT market, count(*) AS companies,
       CASE WHEN companies > 120 THEN 'mass' WHEN companies > 35 THEN 'mid'
            ELSE 'niche' END AS tier,
       count(*) OVER (PARTITION BY tier) AS markets_in_tier,
       if(tier = 'mass', market, tier) AS segment
FROM ({CLEAN_COMPANIES}) WHERE market <> 'unknown' GROUP BY market
"""

COMPANIES_BY_COUNTRY_AND_MARKET = f"""
SELECT country_code, market, count(*) AS companies
FROM ({_DISTINCT_COMPANIES}) WHERE country_code IS NOT NULL GROUP BY ALL
"""

_COMPANIES_WITH_OUTLIER_FLAGS = f"""
SELECT *, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence, funding_total_usd > upper_fence AS is_outlier
FROM (SELECT *, quantile_cont(funding_total_usd, [0.25, 0.75]) OVER (PARTITION BY segment) AS q
      FROM (SELECT c.*, coalesce(segment, 'unknown') AS segment
            FROM ({CLEAN_COMPANIES}) c LEFT JOIN ({MARKET_TIERS}) USING (market)))
"""

MARKET_OUTLIERS = f"""
SELECT line_no, name, segment, funding_total_usd, upper_fence
FROM ({_COMPANIES_WITH_OUTLIER_FLAGS}) WHERE is_outlier
"""

TOP_OUTLIER_SEGMENTS = f"""
SELECT (row_number() OVER (ORDER BY outlier_percent DESC, segment))::INT AS position, *
FROM (SELECT segment, count(*) AS companies, count(*) FILTER (is_outlier) AS outliers,
             round_even((100 * outliers / companies)::DECIMAL(28, 11), 1)::DOUBLE AS outlier_percent
      FROM ({_COMPANIES_WITH_OUTLIER_FLAGS}) GROUP BY segment HAVING outliers > 0)
QUALIFY position <= 10
"""

STUDY_TABLE = f"""
WITH fenced AS ({_COMPANIES_WITH_OUTLIER_FLAGS})
SELECT line_no, name, segment, funding_total_usd, funding_rounds,
       year(mid_funding_at)::INT AS mid_funding_year, {", ".join(FUNDING_COLUMNS)}
FROM (FROM fenced QUALIFY NOT bool_or(is_outlier) OVER (PARTITION BY name))
QUALIFY sum(funding_rounds) OVER (PARTITION BY mid_funding_year) >= 50
"""

FUNDING_BY_TYPE = f"WITH study AS ({STUDY_TABLE})" + " UNION ALL ".join(
    f"""
    SELECT '{funding_type}' AS funding_type, coalesce(sum({funding_type}_usd), 0) AS total_usd,
           count(*) FILTER ({funding_type}_usd > 0) AS companies FROM study"""
    for funding_type in FUNDING_TYPES
)

YEARLY_ROUND_SIZE = f"""
SELECT mid_funding_year, median(funding_total_usd / nullif(funding_rounds, 0)) AS median_round_usd,
       sum(funding_rounds) AS total_rounds
FROM ({STUDY_TABLE}) GROUP BY mid_funding_year
"""

GROWING_MARKETS = f"""
WITH yearly AS (
    SELECT segment, mid_funding_year, sum(funding_total_usd) AS funding_usd FROM ({STUDY_TABLE})
    WHERE segment NOT IN ('mid', 'niche', 'unknown') AND mid_funding_year >= 2008 GROUP BY ALL)
SELECT y.* FROM yearly y
JOIN yearly a ON a.segment = y.segment AND a.mid_funding_year = 2013
JOIN yearly b ON b.segment = y.segment AND b.mid_funding_year = 2014
WHERE b.funding_usd > a.funding_usd
"""
