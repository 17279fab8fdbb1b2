"""DuckDB SQL for profiling the study inputs."""

from tallyhouse.sources.tables import FUNDING_COLUMNS

_TABLES = ("ab_records", "accidents", "startups")

_NUMERIC_COLUMNS = {
    "ab_records": ("revenue",),
    "accidents": ("participants_count", "injured_count"),
    "startups": ("funding_rounds", *FUNDING_COLUMNS),
}

_COLUMNS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, column_name, column_type FROM (DESCRIBE {table})"
    for table in _TABLES
)

_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"""
    for table in _TABLES
)

_PERSON = (
    "role:string,gender:string,health_status:string,years_of_driving_experience:double"
)

MISSING_VALUES = f"""
SELECT table_name, column_name,
       CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN column_name = 'participants' THEN 'array<struct<{_PERSON}>>'
            ELSE lower(column_type) END AS data_type,
       count(c.column_name) AS row_count, row_count - count(value) AS missing_count,
       round_even((100 * missing_count / nullif(row_count, 0))::DECIMAL(28, 11), 2)::DOUBLE
           AS missing_percent
FROM ({_COLUMNS}) LEFT JOIN ({_CELLS}) c USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
"""

NUMERIC_RANGES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count,
           avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM {table})"""
    for table, columns in _NUMERIC_COLUMNS.items()
    for column in columns
)

CATEGORY_VALUES = f"""
SELECT table_name, column_name, value, count(*) AS row_count
FROM ({_CELLS}) JOIN ({_COLUMNS}) USING (table_name, column_name) WHERE column_type = 'VARCHAR'
GROUP BY table_name, column_name, value
QUALIFY count(value) OVER (PARTITION BY table_name, column_name) <= 15
"""

DUPLICATE_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
           row_count - distinct_rows AS duplicate_rows
    FROM (SELECT COLUMNS(lambda name: name <> 'line_no') FROM {table}) t"""
    for table in _TABLES
)
