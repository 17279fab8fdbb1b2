"""Queries that run the property-market reports on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.outliers import estimate_trim_limits
from tallyhouse.plans.listings import reports
from tallyhouse.sources.tables import load_table, scan_table


def listing_trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out listings with outliers in area, room count, balcony count or ceiling height."""
    return reports.trim_outliers(scan_table(spark, data_dir, "flat_listings"))


def listing_trim_limits_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier thresholds in one pass, with a rank error of at most 0.1%."""
    listings = load_table(spark, data_dir, "flat_listings")
    return estimate_trim_limits(listings, reports.TRIM_RULES, rank_error=0.001)


def listing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize closed town listings in the capital and the province by time on market."""
    return reports.summarize_activity(listing_trim_outliers(spark, data_dir))


def listing_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize published and sold listings by calendar month, with prices and areas."""
    return reports.seasonality(listing_trim_outliers(spark, data_dir))


def listing_top_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most active settlements outside the capital, with median days on market."""
    return reports.top_towns(listing_trim_outliers(spark, data_dir))
