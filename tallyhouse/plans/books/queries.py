"""Entry points that run the book service reports on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.outliers import estimate_fences
from tallyhouse.plans.books import apps, jobs, tags, usage
from tallyhouse.plans.books.labels import PLATFORMS, Platforms, platform
from tallyhouse.sources.tables import load_table, load_tables


def _load_log_and_catalogue(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_tables(spark, data_dir, "audition", "book_content")


def _load_positive_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "audition", positive="hours")


def _load_positive_usage_and_catalogue(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        _load_positive_usage(spark, data_dir),
        load_table(spark, data_dir, "book_content"),
    ]


def book_usage_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every usage record with its catalogue attributes."""
    return jobs.enrich_usage(*_load_log_and_catalogue(spark, data_dir))


def book_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and user counts to show what an inner join to the catalogue would drop."""
    return usage.join_coverage(*_load_log_and_catalogue(spark, data_dir))


def book_top_places(
    spark: SparkSession, data_dir: str, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Return the top 20 home-country locations by mobile usage hours."""
    return usage.top_places(_load_positive_usage(spark, data_dir), platforms=platforms)


def book_top_dual_format_titles(
    spark: SparkSession, data_dir: str, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Return the top five titles by mobile hours among those with both text and audio usage."""
    return usage.top_dual_format_titles(
        *_load_positive_usage_and_catalogue(spark, data_dir), platforms=platforms
    )


def book_top_authors(
    spark: SparkSession, data_dir: str, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Return the top ten authors by reading hours among those with audiobook usage."""
    return usage.top_authors(
        *_load_positive_usage_and_catalogue(spark, data_dir), platforms=platforms
    )


def book_user_segments(
    spark: SparkSession, data_dir: str, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Count listeners, readers and mixed users by main mobile platform."""
    return usage.user_segments(
        *_load_positive_usage_and_catalogue(spark, data_dir), platforms=platforms
    )


def book_workday_weekend_hours(
    spark: SparkSession, data_dir: str, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Compute mean hours per usage record on workdays and weekends for each book format."""
    return usage.workday_weekend_hours(
        *_load_positive_usage_and_catalogue(spark, data_dir), platforms=platforms
    )


def book_session_dispersion(
    spark: SparkSession, data_dir: str, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Find the country whose mobile long-session hours vary most, a sign of faulty logging."""
    sessions = load_table(spark, data_dir, "audition", positive="hours_sessions_long")
    return usage.session_dispersion(sessions, platforms)


def usage_hours_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles (0.1% rank error) and upper outliers of usage hours per platform."""
    hours = load_table(spark, data_dir, "audition").select(platform(), "hours")
    return estimate_fences(hours, ["platform"], "hours", rank_error=0.001)


def app_latest_version_adoption(
    spark: SparkSession, data_dir: str, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Compute the percentage of each mobile platform's users on its highest app version."""
    return apps.latest_version_adoption(
        load_table(spark, data_dir, "audition"), platforms
    )


def app_update_rate(
    spark: SparkSession, data_dir: str, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Compute the mean number of app updates per user for each mobile platform."""
    return apps.update_rate(load_table(spark, data_dir, "audition"), platforms)


def book_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books tagged "magic" and compare their mean tag count with that of all books."""
    return tags.tag_stats(load_table(spark, data_dir, "book_content"))


def book_untagged_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-fiction books that have "magic" in the title but lack the matching tag."""
    return tags.count_untagged_books(load_table(spark, data_dir, "book_content"))
