"""Reports on the usage log.

The log can be heavily skewed towards one title, so it is aggregated per title before the catalogue
join where possible. An id that appears twice in the catalogue is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    bool_or,
    bround,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from tallyhouse.functions.aggregates import total, sum_if
from tallyhouse.functions.dates import is_weekend
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.joins import join_facts
from tallyhouse.operators.ordering import top_k
from tallyhouse.plans.books.labels import (
    AUDIO,
    PLATFORM,
    PLATFORMS,
    TEXT,
    Platforms,
    in_format,
    on_platform,
    filter_books,
    platform,
)

# The service's home country, and the substring that identifies a place as a federal district.
HOME_COUNTRY = "Россия"
DISTRICT = "федеральный округ"

CONTENT_ID = "main_content_id"


def enrich(usage: DataFrame, content: DataFrame) -> DataFrame:
    """Left join usage rows to their catalogue details, which are null for unmatched content."""
    details = content.drop("main_author_name")
    return join_facts(
        usage.drop("app_version", "usage_geo_id"), details, CONTENT_ID, "left"
    )


def enrichment_row_counts(usage: DataFrame, content: DataFrame) -> DataFrame:
    """Count the input and output rows of :func:`enrich` from the join keys, without joining."""
    ids = usage.selectExpr(CONTENT_ID, "1 AS used", "0 AS listed").unionByName(
        content.selectExpr(CONTENT_ID, "0 AS used", "1 AS listed")
    )
    per_id = ids.groupBy(CONTENT_ID).agg(
        F.sum("used").alias("used"), F.sum("listed").alias("listed")
    )
    join_fanout = expr(f"IF({CONTENT_ID} IS NULL, 1, greatest(listed, 1))")
    return per_id.agg(
        total("used").alias("usage_rows"),
        total("listed").alias("content_rows"),
        total(col("used") * join_fanout).alias("enriched_rows"),
    )


def join_coverage(usage: DataFrame, content: DataFrame) -> DataFrame:
    """Report row counts, user counts and content types before and after the catalogue join.

    The difference between the ``left`` and ``inner`` views is what an inner join would drop. All
    rows with a null user id count as one user.
    """
    catalogue_counts = content.groupBy(CONTENT_ID).agg(count("*").alias("listed"))
    per_user = (
        join_facts(usage, catalogue_counts, CONTENT_ID, "left")
        .groupBy("puid")
        .agg(
            count("*").alias("logged"),
            total("listed").alias("matched"),
            count_if(isnull("listed")).alias("unmatched"),
        )
    )
    matched_types = (
        join_facts(
            content, usage.select(CONTENT_ID).distinct(), CONTENT_ID, "left_semi"
        )
        .agg(sort_array(collect_set("main_content_type")))
        .scalar()
    )
    totals = per_user.agg(
        *[total(name).alias(name) for name in ("logged", "matched", "unmatched")],
        count("*").alias("users"),
        count_if(col("matched") > 0).alias("matched_users"),
    ).withColumn("types", matched_types)
    return totals.selectExpr("""stack(3, 'source', logged, users, array_repeat('', 0),
                    'left', matched + unmatched, users, types,
                    'inner', matched, matched_users, types)
           AS (view_name, row_count, user_count, content_types)""")


def long_session_minutes(usage: DataFrame) -> DataFrame:
    """Count log rows and sum whole long-session minutes by weekend and adult content flag.

    Rows without a date are treated as workdays.
    """
    weekend = is_weekend("msk_business_dt_str").eqNullSafe(True).alias("is_weekend")
    minutes = (col("hours_sessions_long") * 60).cast("bigint")
    return usage.groupBy(weekend, "adult_content_flg").agg(
        F.sum(minutes).alias("total_minutes"), count("*").alias("log_rows")
    )


def top_places(
    usage: DataFrame,
    k: int = 20,
    country: str = HOME_COUNTRY,
    platforms: Platforms = PLATFORMS,
) -> DataFrame:
    """Return a country's top ``k`` places by mobile hours.

    Country-level and federal district entries are excluded.
    """
    place = col("usage_geo_id_name")
    local_usage = usage.filter(
        (col("hours") > 0)
        & on_platform(*platforms.mobile)
        & (col("usage_country_name") == country)
        & ~place.contains(DISTRICT)
        & ~place.contains(country)
    )
    places = local_usage.groupBy(place.alias("place")).agg(
        bround(F.sum("hours")).alias("hours_total"),
        bround(sum_if("hours", on_platform(platforms.ios))).alias("hours_ios"),
        bround(sum_if("hours", on_platform(platforms.android))).alias("hours_android"),
    )
    return top_k(places, k, desc("hours_total"), asc("place"))


def _filter_positive_usage(usage: DataFrame, platforms: Sequence[str]) -> DataFrame:
    return usage.filter((col("hours") > 0) & on_platform(*platforms))


def aggregate_usage(usage: DataFrame, platforms: Platforms = PLATFORMS) -> DataFrame:
    """Pre-aggregate the usage log for the place, title, author and weekend reports.

    Grouping sets compute ``hours`` and ``uses`` by title and by place in one pass. Each set has
    nulls in the other's key columns, so a report matches only the set it needs. Title rows keep
    their group's latest date, from which the weekend flag can be derived.
    """
    date_col = "msk_business_dt_str"
    by_title = [CONTENT_ID, "weekend"]
    by_place = ["usage_country_name", "usage_geo_id_name"]
    grouping_sets = [[PLATFORM, *by_title], [PLATFORM, *by_place]]
    return (
        _filter_positive_usage(usage, [*platforms.mobile, platforms.web])
        .withColumn("weekend", is_weekend(date_col))
        .groupingSets(grouping_sets, PLATFORM, *by_title, *by_place)
        .agg(
            F.sum("hours").alias("hours"),
            count("*").alias("uses"),
            F.max(date_col).alias(date_col),
        )
        .drop("weekend")
    )


def _aggregate_book_usage(
    usage: DataFrame, content: DataFrame, platforms: Sequence[str], *group_cols: Column
) -> DataFrame:
    """Aggregate ``hours`` and ``uses`` per book on ``platforms`` and join to the catalogue."""
    use_count = F.sum("uses") if "uses" in usage.columns else count("*")
    per_title = (
        _filter_positive_usage(usage, platforms)
        .groupBy(CONTENT_ID, *group_cols)
        .agg(F.sum("hours").alias("hours"), use_count.alias("uses"))
    )
    return join_facts(filter_books(content), per_title, CONTENT_ID)


def _hours_per_use(condition: Column) -> Column:
    return ratio(sum_if("hours", condition), sum_if("uses", condition))


def top_dual_format_titles(
    usage: DataFrame, content: DataFrame, k: int = 5, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Return the top ``k`` titles by mobile hours among those with both text and audio usage."""
    titles = (
        _aggregate_book_usage(usage, content, platforms.mobile)
        .groupBy(
            col("main_content_name").alias("book_name"),
            col("main_author_name").alias("author_name"),
        )
        .agg(
            bround(F.sum("hours"), 2).alias("hours_total"),
            bround(_hours_per_use(in_format(TEXT)), 2).alias("avg_hours_text"),
            bround(_hours_per_use(in_format(AUDIO)), 2).alias("avg_hours_audio"),
        )
        .filter("avg_hours_text IS NOT NULL AND avg_hours_audio IS NOT NULL")
    )
    tie_breakers = [asc_nulls_last("book_name"), asc_nulls_last("author_name")]
    return top_k(titles, k, desc("hours_total"), *tie_breakers)


def top_authors(
    usage: DataFrame, content: DataFrame, k: int = 10, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Return the top ``k`` authors by text hours among those who also have audio usage."""
    is_mobile = on_platform(*platforms.mobile).alias("is_mobile")
    is_text = in_format(TEXT)
    is_audio = in_format(AUDIO)
    authors = (
        _aggregate_book_usage(
            usage, content, [*platforms.mobile, platforms.web], is_mobile
        )
        .groupBy(col("main_author_name").alias("author_name"))
        .agg(
            bround(sum_if("hours", is_text), 2).alias("text_hours"),
            count_distinct(when(is_text, col(CONTENT_ID))).alias("text_titles"),
            bround(_hours_per_use(is_audio & col("is_mobile")), 2).alias(
                "avg_mobile_audio_hours"
            ),
            bool_or(is_audio).alias("listened_to"),
        )
        .filter("listened_to")
        .drop("listened_to")
    )
    return top_k(authors, k, desc("text_hours"), asc_nulls_last("author_name"))


def user_habits(
    usage: DataFrame,
    content: DataFrame,
    threshold: float = 0.7,
    platforms: Platforms = PLATFORMS,
) -> DataFrame:
    """Sum mobile hours per user by platform and format, adding ``main_platform`` and ``user_type``.

    The main platform is ``iOS``, ``Android`` or ``equal``, regardless of the platform names in the
    log. Rows with a null user id are aggregated into one row in which both labels are null.
    """
    format_counts = (
        filter_books(content)
        .groupBy(CONTENT_ID)
        .agg(
            count_if(in_format(TEXT)).alias("texts"),
            count_if(in_format(AUDIO)).alias("audios"),
        )
    )
    hours = expr("hours * (texts + audios)")
    text_hours = expr("hours * texts")
    audio_hours = expr("hours * audios")
    is_ios, is_android = (on_platform(name) for name in platforms.mobile)
    main_platform = (
        when(sum_if(hours, is_ios) > sum_if(hours, is_android), PLATFORMS.ios)
        .when(sum_if(hours, is_android) > sum_if(hours, is_ios), PLATFORMS.android)
        .otherwise("equal")
    )
    user_type = (
        when(F.sum(audio_hours) / F.sum(hours) >= threshold, "listener")
        .when(F.sum(text_hours) / F.sum(hours) >= threshold, "reader")
        .otherwise("both")
    )
    has_user_id = col("puid").isNotNull()
    return (
        join_facts(
            _filter_positive_usage(usage, platforms.mobile), format_counts, CONTENT_ID
        )
        .groupBy("puid")
        .agg(
            sum_if(text_hours, is_ios).alias("ios_text"),
            sum_if(audio_hours, is_ios).alias("ios_audio"),
            sum_if(text_hours, is_android).alias("android_text"),
            sum_if(audio_hours, is_android).alias("android_audio"),
            when(has_user_id, main_platform).alias("main_platform"),
            when(has_user_id, user_type).alias("user_type"),
        )
    )


def user_segments(
    usage: DataFrame,
    content: DataFrame,
    threshold: float = 0.7,
    platforms: Platforms = PLATFORMS,
) -> DataFrame:
    """Count mobile users by main platform and user type.

    ``threshold`` is the minimum share of hours in one format to be classed as a reader or listener.
    """
    identified_usage = usage.filter(col("puid").isNotNull())
    return count_segments(
        user_habits(identified_usage, content, threshold, platforms), platforms
    )


def count_segments(habits: DataFrame, platforms: Platforms = PLATFORMS) -> DataFrame:
    """Compute :func:`user_segments` from the output of :func:`user_habits`."""
    return (
        habits.filter(col("puid").isNotNull())
        .groupBy("main_platform", "user_type")
        .agg(count("*").alias("count_users"))
        .replace(dict(zip(PLATFORMS.mobile, platforms.mobile)), subset="main_platform")
    )


def workday_weekend_hours(
    usage: DataFrame, content: DataFrame, platforms: Platforms = PLATFORMS
) -> DataFrame:
    """Compute mean hours per use on workdays and weekends for each book format.

    Rows without a date are excluded from both means.
    """
    weekend = is_weekend("msk_business_dt_str").alias("weekend")
    return (
        _aggregate_book_usage(
            usage, content, [*platforms.mobile, platforms.web], weekend
        )
        .groupBy(col("main_content_type").alias("category"))
        .agg(
            _hours_per_use(~col("weekend")).alias("mean_workdays"),
            _hours_per_use(col("weekend")).alias("mean_weekends"),
        )
        .withColumns(
            {
                "avg_workdays": bround("mean_workdays"),
                "avg_weekends": bround("mean_weekends"),
            }
        )
    )


def session_variation() -> Column:
    """Return ``var_coef``, the coefficient of variation of positive long-session hours."""
    hours = when(col("hours_sessions_long") > 0, col("hours_sessions_long"))
    return bround(stddev_samp(hours) / avg(hours), 2).alias("var_coef")


def session_dispersion(usage: DataFrame, platforms: Platforms = PLATFORMS) -> DataFrame:
    """Return :func:`session_variation` per mobile platform for the country where it is highest."""
    sessions = usage.filter(
        (col("hours_sessions_long") > 0) & on_platform(*platforms.mobile)
    )
    variation = sessions.groupBy("usage_country_name", PLATFORM).agg(
        session_variation()
    )
    return select_highest_variation_country(variation)


def select_highest_variation_country(variation: DataFrame) -> DataFrame:
    """Compute :func:`session_dispersion` from :func:`session_variation` by country and platform."""
    country = col("usage_country_name").alias("country")
    groups = variation.select(country, platform(), "var_coef")
    groups = groups.filter("country IS NOT NULL AND var_coef IS NOT NULL")
    countries = groups.groupBy("country").agg(
        F.max("var_coef").alias("worst"),
        collect_list(struct("platform", "var_coef")).alias("both_platforms"),
    )
    top_country = countries.orderBy(desc("worst"), "country").limit(1)
    return top_country.select("country", inline("both_platforms"))
