"""Entry points that run the startup reports on a directory of raw tables.

Each report cleans the export independently and selects only the columns it needs. To produce all
reports from a single cleaning pass, run :func:`tallyhouse.plans.startups.jobs.run_study`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.startups import cleaning, funding, jobs, markets, stages
from tallyhouse.sources.layouts import publish_wide, read_wide_cells
from tallyhouse.sources.tables import FUNDING_COLUMNS, load_table
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.workspace import materialize, scratch_path


def startup_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, parse its amounts and dates, and normalize its text columns."""
    return cleaning.parse_export(load_table(spark, data_dir, "startups"))


def _load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate_companies(startup_typed(spark, data_dir))


def _materialize_companies(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return stages.materialize_companies(startup_typed(spark, data_dir), *columns)


def startup_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per funded company, with mid dates imputed and duplicate names suffixed."""
    return jobs.write_cleaned_companies(
        startup_typed(spark, data_dir), scratch_path(spark, "startups")
    )


def startup_cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped during cleaning, by reason."""
    return cleaning.summarize_dropped_rows(startup_typed(spark, data_dir))


def startup_repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct companies that share a normalized name."""
    companies = _materialize_companies(spark, data_dir, "line_no", *cleaning.DEDUP_KEYS)
    return cleaning.find_duplicate_names(companies)


def startup_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose last funding date precedes their first funding or founding date."""
    date_cols = ("founded_at", "first_funding_at", "last_funding_at")
    companies = _materialize_companies(spark, data_dir, "line_no", "name", *date_cols)
    return cleaning.find_date_anomalies(cleaning.disambiguate_company_names(companies))


def startup_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of 2014 each date column covers."""
    return cleaning.year_coverage(_load_companies(spark, data_dir))


def startup_funding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate company counts and total funding by funding duration."""
    return funding.funding_groups(_load_companies(spark, data_dir))


def startup_funding_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles and upper outlier fence of total funding per company."""
    return funding.funding_fences(
        _materialize_companies(spark, data_dir, "funding_total_usd")
    )


def startup_market_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify markets as niche, mid or mass by company count."""
    return markets.market_tiers(_load_companies(spark, data_dir))


def startup_market_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write company counts by country with one column per market, and return them unpivoted."""
    table = VersionedTable(spark, scratch_path(spark, "crosstab"))
    publish_wide(markets.country_crosstab(_load_companies(spark, data_dir)), table)
    cells = read_wide_cells(table, "companies")
    # Cast explicitly: a table with no markets has no column to infer the type from.
    return cells.withColumn("companies", cells["companies"].cast("bigint"))


def startup_market_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies whose total funding exceeds their market segment's upper fence."""
    companies = _materialize_companies(spark, data_dir, *stages.OUTLIER_INPUTS)
    return markets.outliers(stages.add_names_and_outlier_flags(companies))


def startup_top_outlier_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten segments with the highest percentage of funding outliers."""
    companies = _materialize_companies(spark, data_dir, "market", "funding_total_usd")
    return markets.top_outlier_segments(markets.flag_outliers(companies))


def startup_funding_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount raised and the company count for each funding type."""
    companies = _materialize_companies(
        spark, data_dir, *stages.STUDY_INPUTS, *FUNDING_COLUMNS
    )
    return funding.funding_types(stages.study(companies, *FUNDING_COLUMNS))


def startup_yearly_round_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median round size and the number of funding rounds per year."""
    study_df = stages.study(
        _materialize_companies(spark, data_dir, *stages.STUDY_INPUTS),
        "funding_total_usd",
    )
    return funding.yearly_round_size(materialize(study_df, "study"))


def startup_growing_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly funding since 2008 for mass markets that raised more in 2014 than in 2013."""
    companies = _materialize_companies(spark, data_dir, *stages.STUDY_INPUTS)
    return funding.growing_markets(
        stages.study(companies, "segment", "funding_total_usd")
    )
