"""Batch job that builds all book service reports and the underlying per-user metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.plans.books import apps, tags, usage
from tallyhouse.plans.books.labels import PLATFORM, PLATFORMS, Platforms, on_platform
from tallyhouse.sources.tables import load_table, load_tables
from tallyhouse.sources.versioned import publish_all
from tallyhouse.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class StudyScope:
    """Study configuration: platform labels, home country and the topic tag to audit.

    A book with ``keyword`` in its title should have ``tag`` unless it has any of ``excusing_tags``.
    """

    platforms: Platforms = PLATFORMS
    country: str = usage.HOME_COUNTRY
    tag: str = tags.MAGIC
    excusing_tags: tuple[str, ...] = (tags.FICTION,)
    keyword: str = tags.MAGIC


def mobile_users(
    usage_log: DataFrame, habits: DataFrame, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Return hours by format, segment and app version metrics per user and mobile platform."""
    users = join_null_safe(
        apps.updates_per_user(usage_log, platforms), habits, ["puid"], "left"
    )

    def get_hours(book_format: str) -> Column:
        is_ios = col("platform") == platforms.ios
        platform_hours = when(is_ios, col(f"ios_{book_format}")).otherwise(
            col(f"android_{book_format}")
        )
        return coalesce(platform_hours, lit(0.0)).alias(f"{book_format}_hours")

    return join_null_safe(
        users, apps.get_latest_user_versions(usage_log, platforms), ["puid"], "left"
    ).select(
        "puid",
        "platform",
        get_hours("text"),
        get_hours("audio"),
        "user_type",
        "main_platform",
        "last_version",
        "updates",
    )


def _aggregate_mobile_usage(usage_log: DataFrame, platforms: Platforms) -> DataFrame:
    """Compute each user's last date per version and session variation per country in one pass.

    The ``by_country`` flag marks the rows of the country grouping set.
    """
    date_column = "msk_business_dt_str"
    country_column = "usage_country_name"
    version_keys = [PLATFORM, "puid", "app_version"]
    by_country = (grouping(country_column) == 0).alias("by_country")
    return (
        usage_log.filter(on_platform(*platforms.mobile))
        .groupingSets(
            [version_keys, [PLATFORM, country_column]], *version_keys, country_column
        )
        .agg(
            F.max(date_column).alias(date_column), usage.session_variation(), by_country
        )
    )


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    scope: StudyScope = StudyScope(),
) -> DataFrame:
    """Publish the ten reports and the :func:`mobile_users` table, and return that table.

    The usage log is scanned three times to materialize the aggregates that the reports share.
    """
    usage_log, content = load_tables(spark, data_dir, "audition", "book_content")
    positive_usage = load_table(spark, data_dir, "audition", positive="hours")
    platform_kwargs = {"platforms": scope.platforms}
    habits, usage_agg, mobile_agg = run_concurrently(
        spark,
        {
            "habits": lambda: materialize(
                usage.user_habits(positive_usage, content, **platform_kwargs), "habits"
            ),
            "uses": lambda: materialize(
                usage.aggregate_usage(positive_usage, **platform_kwargs), "uses"
            ),
            "mobile": lambda: materialize(
                _aggregate_mobile_usage(usage_log, **platform_kwargs), "mobile"
            ),
        },
    ).values()
    versions = mobile_agg.filter("NOT by_country")
    variation = mobile_agg.filter("by_country")
    excluded_tags = (scope.tag, *scope.excusing_tags)
    report_builders = {
        "book_service_study": lambda: mobile_users(versions, habits, **platform_kwargs),
        "book_top_places": lambda: usage.top_places(
            usage_agg, country=scope.country, **platform_kwargs
        ),
        "book_top_dual_format_titles": lambda: usage.top_dual_format_titles(
            usage_agg, content, **platform_kwargs
        ),
        "book_top_authors": lambda: usage.top_authors(
            usage_agg, content, **platform_kwargs
        ),
        "book_user_segments": lambda: usage.count_segments(habits, **platform_kwargs),
        "book_workday_weekend_hours": lambda: usage.workday_weekend_hours(
            usage_agg, content, **platform_kwargs
        ),
        "book_session_dispersion": lambda: usage.select_highest_variation_country(
            variation
        ),
        "app_latest_version_adoption": lambda: apps.latest_version_adoption(
            versions, **platform_kwargs
        ),
        "app_update_rate": lambda: apps.update_rate(versions, **platform_kwargs),
        "book_tag_stats": lambda: tags.tag_stats(content, scope.tag),
        "book_untagged_keyword": lambda: tags.count_untagged_books(
            content, scope.keyword, excluded_tags
        ),
    }
    return publish_all(spark, output_dir, report_builders)["book_service_study"]
