"""Mobile app version adoption metrics. Rows with a null user id are treated as a single user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    bround,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    when,
)

from tallyhouse.functions.numbers import percent
from tallyhouse.functions.text import version_sort_key
from tallyhouse.plans.books.labels import PLATFORMS, Platforms, on_platform, platform


def _select_mobile_versions(usage: DataFrame, platforms: Platforms) -> DataFrame:
    return usage.filter(on_platform(*platforms.mobile)).select(
        "puid", platform(), "app_version", col("msk_business_dt_str").alias("day")
    )


def get_latest_user_versions(
    usage: DataFrame, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Return each mobile user's ``last_version`` and ``used`` platforms (null entries if unused).

    ``last_version`` is the most recent across both platforms; same-day ties go to the higher
    version. Malformed versions are ignored. The log is aggregated before versions are parsed.
    """
    dated_version = (
        "IF(day IS NOT NULL AND key IS NOT NULL, struct(day, key, app_version), NULL)"
    )
    last_version = expr(f"max({dated_version}).app_version AS last_version")
    used_platforms = [
        F.max(when(col("platform") == name, name)) for name in platforms.mobile
    ]
    return (
        _select_mobile_versions(usage, platforms)
        .groupBy("puid", "platform", "app_version")
        .agg(F.max("day").alias("day"))
        .withColumn("key", version_sort_key("app_version"))
        .groupBy("puid")
        .agg(last_version, array(*used_platforms).alias("used"))
    )


def latest_version_adoption(
    usage: DataFrame, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Compute the percentage of each mobile platform's users last seen on its highest version."""
    valid_version = "IF(key IS NOT NULL, struct(key, app_version), NULL)"
    # Safe to broadcast: one row for each of the two platforms.
    latest_versions = (
        _select_mobile_versions(usage, platforms)
        .select("platform", "app_version")
        .distinct()
        .withColumn("key", version_sort_key("app_version"))
        .groupBy("platform")
        .agg(expr(f"max({valid_version}).app_version AS latest_version"))
    )
    user_versions = (
        get_latest_user_versions(usage, platforms)
        .select("last_version", explode("used").alias("platform"))
        .filter("platform IS NOT NULL")
    )
    return (
        user_versions.join(broadcast(latest_versions), "platform", "left")
        .groupBy("platform", "latest_version")
        .agg(
            count("*").alias("users"),
            count_if(col("last_version") == col("latest_version")).alias(
                "users_on_latest"
            ),
        )
        .withColumn(
            "latest_version_percentage", bround(percent("users_on_latest", "users"), 2)
        )
    )


def updates_per_user(usage: DataFrame, platforms: Platforms = PLATFORMS) -> DataFrame:
    """Count updates per mobile platform and user as distinct versions minus one (-1 if none)."""
    update_count = (count_distinct("app_version") - 1).alias("updates")
    return (
        _select_mobile_versions(usage, platforms)
        .groupBy("platform", "puid")
        .agg(update_count)
    )


def update_rate(usage: DataFrame, platforms: Platforms = PLATFORMS) -> DataFrame:
    """Compute the mean number of app updates per user for each mobile platform."""
    return (
        updates_per_user(usage, platforms)
        .groupBy("platform")
        .agg(count("*").alias("users"), bround(avg("updates"), 2).alias("update_rate"))
    )
