"""Parse and deduplicate the funding export into one row per company, with data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    when,
)

from tallyhouse.functions.aggregates import total, sum_if
from tallyhouse.functions.dates import (
    date_midpoint,
    parse_date,
    parse_month,
    parse_quarter,
)
from tallyhouse.functions.numbers import parse_amount, percent
from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.audits import find_date_order_violations, period_coverage
from tallyhouse.operators.cleaning import (
    keep_first,
    suffix_duplicate_names,
    find_duplicate_key_rows,
)
from tallyhouse.workspace import materialize

UNKNOWN_MARKET = "unknown"
LAST_YEAR = 2014

TEXT_COLUMNS = (
    "name",
    "market",
    "status",
    "country_code",
    "region",
    "city",
    "category_list",
)
DATE_COLUMNS = ("founded_at", "first_funding_at", "mid_funding_at", "last_funding_at")
# A row is valid when all of these columns are non-null.
REQUIRED_COLUMNS = ("funding_total_usd", "name", "first_funding_at", "last_funding_at")
# Rows that match on all of these columns describe the same company.
DEDUP_KEYS = ("name", "homepage_url", "market", "country_code", "founded_at")

_REQUIRED_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)


def parse_export(raw_df: DataFrame) -> DataFrame:
    """Parse amounts, dates and periods, and normalize text. Unparseable values become null."""
    columns = {
        **{name: normalize_text(name) for name in TEXT_COLUMNS},
        **{name: parse_date(name) for name in DATE_COLUMNS},
        "funding_total_usd": parse_amount("funding_total_usd"),
        "founded_month": parse_month("founded_month"),
        "founded_quarter": parse_quarter("founded_quarter"),
    }
    return raw_df.withColumns(columns).fillna({"market": UNKNOWN_MARKET})


def deduplicate_companies(parsed_df: DataFrame) -> DataFrame:
    """Keep the first valid row for each company.

    A null ``mid_funding_at`` is imputed as the midpoint of the first and last funding dates.
    Names may still be duplicated. Reports that ignore names can use this and skip :func:`clean`.
    """
    # Rank invalid rows last and filter them after deduplication. Spark would push an earlier
    # filter down below the parsing step and parse every row twice.
    flagged_df = parsed_df.withColumn("_usable", expr(_REQUIRED_NOT_NULL))
    deduped_df = keep_first(flagged_df, DEDUP_KEYS, desc("_usable"), "line_no").filter(
        "_usable"
    )
    midpoint = date_midpoint("first_funding_at", "last_funding_at")
    mid_funding_at = coalesce(col("mid_funding_at").cast("timestamp_ntz"), midpoint)
    return deduped_df.drop("_usable").withColumn("mid_funding_at", mid_funding_at)


def disambiguate_company_names(companies: DataFrame) -> DataFrame:
    """Suffix duplicate names in the output of :func:`deduplicate_companies`, in export order."""
    return suffix_duplicate_names(companies, "name", "line_no")


def clean(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate parsed rows to one per company and add numeric suffixes to duplicate names."""
    return disambiguate_company_names(
        materialize(deduplicate_companies(parsed_df), "companies")
    )


def find_duplicate_names(companies: DataFrame) -> DataFrame:
    """Return the rows from :func:`deduplicate_companies` whose name is not unique."""
    return find_duplicate_key_rows(
        companies.select("line_no", *DEDUP_KEYS), "name", "name_count"
    )


def summarize_dropped_rows(parsed_df: DataFrame) -> DataFrame:
    """Return a single-row summary of how many parsed rows :func:`clean` drops, by reason."""
    row_status = (
        when(expr(_REQUIRED_NOT_NULL), "usable")
        .when(isnull("funding_total_usd"), "no_amount")
        .otherwise("incomplete")
    )
    is_valid = col("fate") == "usable"
    # Null out the keys of invalid rows so partial aggregation combines them before the shuffle.
    group_counts = (
        parsed_df.withColumn("fate", row_status)
        .groupBy(
            "fate", *[when(is_valid, col(name)).alias(name) for name in DEDUP_KEYS]
        )
        .agg(count("*").alias("lines"))
    )
    rows_before = total("lines")
    rows_after = count_if(is_valid)
    return group_counts.agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_removed"),
        sum_if("lines", col("fate") == "no_amount").alias("no_amount"),
        sum_if("lines", col("fate") == "incomplete").alias("incomplete"),
        (sum_if("lines", is_valid) - rows_after).alias("duplicates"),
        bround(percent(rows_before - rows_after, rows_before)).alias("removed_percent"),
    )


def find_date_anomalies(companies: DataFrame) -> DataFrame:
    """Return companies whose last funding date precedes their first funding or founding date."""
    rules = {
        "last_before_first": "first_funding_at",
        "last_before_founded": "founded_at",
    }
    return find_date_order_violations(
        companies, "last_funding_at", rules, ["line_no", "name"]
    ).select("line_no", "rule_name", "name", "last_funding_at", "other_date")


def year_coverage(companies: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Report whether the export's founding and funding dates cover all of ``year``."""
    columns = ("founded_at", "first_funding_at", "last_funding_at")
    return period_coverage(companies, columns, date(year, 1, 1), date(year, 12, 31))
