"""Startup study jobs: load the zipped export and publish the analysis table and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.categories import value_counts
from tallyhouse.operators.profiling import REVIEW, review
from tallyhouse.operators.reshape import stack_columns
from tallyhouse.plans.startups import cleaning, funding, markets
from tallyhouse.sources.archives import read_zipped_csv
from tallyhouse.sources.csv_files import cast_strict, read_csv_as_strings
from tallyhouse.sources.tables import FUNDING_TYPES, SCHEMAS
from tallyhouse.sources.versioned import publish, publish_all
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)


def load_export(
    spark: SparkSession, input_dir: str, keep_empty_text: bool = False
) -> DataFrame:
    """Load the raw export from ZIP archives of semicolon-delimited CSV files."""
    return read_zipped_csv(
        spark, input_dir, SCHEMAS["startups"], keep_empty_text=keep_empty_text
    )


def load_returns(spark: SparkSession, path: str) -> DataFrame:
    """Load the returns CSV and unpivot it to long format.

    The file has a ``year`` column and one column per funding type, with amounts in millions.
    """
    schema = "year int, " + ", ".join(f"`{name}` double" for name in FUNDING_TYPES)
    wide_df = cast_strict(read_csv_as_strings(spark, path), schema)
    return stack_columns(
        wide_df, FUNDING_TYPES, ["year"], name="funding_type", value="returns_millions"
    )


def write_cleaned_companies(parsed_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the cleaned companies and return the published table.

    A suffixed name can collide with another company's real name, so the number of remaining
    duplicate names is logged.
    """
    companies = publish(cleaning.clean(parsed_df), f"{output_dir}/startup_clean")
    duplicate_names = value_counts(companies, "name").filter("row_count > 1")
    log.info("%d names still repeat", duplicate_names.count())
    return companies


def profile_export(raw_df: DataFrame, companies: DataFrame) -> DataFrame:
    """Profile the export before and after cleaning."""
    stages = {"startups_raw": raw_df, "startups_clean": companies}
    return review({name: df.drop("line_no") for name, df in stages.items()})


def compare_returns(
    study_df: DataFrame, returns: DataFrame, output_dir: str
) -> DataFrame:
    """Write total returns per funding type and yearly returns-to-funding ratios.

    Returns the published ratio table.
    """
    returns = materialize(returns)
    published = publish_all(
        study_df.sparkSession,
        output_dir,
        {
            "startup_return_totals": lambda: funding.total_returns_by_type(returns),
            "startup_return_ratio": lambda: funding.return_ratio(study_df, returns),
        },
    )
    return published["startup_return_ratio"]


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    returns_path: str | None = None,
) -> DataFrame:
    """Clean the export, drop outliers and sparse years, and write the study table and reports."""
    # Preserve empty strings: cleaning drops rows with a null name but keeps those with an empty one.
    raw_df = materialize(load_export(spark, input_dir, keep_empty_text=True), "export")
    parsed_df = materialize(cleaning.parse_export(raw_df), "lines")
    companies = write_cleaned_companies(parsed_df, output_dir)
    flagged_df = materialize(markets.flag_outliers(companies), "flagged")
    study_df = publish_all(
        spark,
        output_dir,
        {
            "startup_funding_study": lambda: markets.build_study_table(
                flagged_df
            ).select(*markets.STUDY_COLUMNS),
            REVIEW: lambda: profile_export(raw_df, companies),
            "startup_cleaning_loss": lambda: cleaning.summarize_dropped_rows(parsed_df),
            "startup_date_anomalies": lambda: cleaning.find_date_anomalies(companies),
            "startup_funding_groups": lambda: funding.funding_groups(companies),
            "startup_market_tiers": lambda: markets.market_tiers(companies),
            "startup_market_outliers": lambda: markets.outliers(flagged_df),
            "startup_top_outlier_markets": lambda: markets.top_outlier_segments(
                flagged_df
            ),
        },
    )["startup_funding_study"]
    publish_all(
        spark,
        output_dir,
        {
            "startup_funding_types": lambda: funding.funding_types(study_df),
            "startup_yearly_round_size": lambda: funding.yearly_round_size(study_df),
            "startup_growing_markets": lambda: funding.growing_markets(study_df),
        },
    )
    if returns_path:
        compare_returns(study_df, load_returns(spark, returns_path), output_dir)
    return study_df
