"""Reports on flat listings. Inputs must already be filtered by :func:`trim_outliers`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    dense_rank,
    desc,
    mode,
    month,
    when,
)

from tallyhouse.functions.aggregates import sum_over_partition
from tallyhouse.functions.dates import month_after_days
from tallyhouse.functions.numbers import label_bins, percent, ratio
from tallyhouse.operators.joins import join_facts
from tallyhouse.operators.ordering import top_k
from tallyhouse.operators.outliers import TrimRule, trim_percentiles
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.reshape import stack_columns
from tallyhouse.workspace import materialize

# Source data values for the regional capital and the settlement type "town".
CAPITAL = "Санкт-Петербург"
TOWN = "город"

# Date range of the months with complete data.
FIRST_FULL_DAY = date(2014, 12, 1)
LAST_FULL_DAY = date(2019, 4, 30)

# Upper bounds of the days-on-market bins.
DAYS_LISTED = {"up_to_1_month": 30, "up_to_3_months": 90, "up_to_6_months": 180}

TRIM_RULES = (
    TrimRule("total_area", below=99, keep_nulls=False),
    TrimRule("rooms", below=99),
    TrimRule("balcony", below=99),
    TrimRule("ceiling_height", below=99, above=1),
)


def build_listings(
    flats: DataFrame,
    advertisements: DataFrame,
    cities: DataFrame,
    settlement_types: DataFrame,
) -> DataFrame:
    """Build listings by joining an agency's four tables on ``id``, ``city_id`` and ``type_id``.

    Left joins preserve every flat, because the outlier thresholds are computed over all flats.
    """
    types = settlement_types.select("type_id", col("type").alias("settlement_type"))
    with_city = join_facts(flats, cities.select("city_id", "city"), "city_id", "left")
    with_type = join_facts(with_city, types, "type_id", "left", sample_of=flats).drop(
        "type_id"
    )
    return with_type.join(advertisements, "id", "left")


def trim_outliers(listings: DataFrame) -> DataFrame:
    """Remove flats whose size is extreme enough to be a data entry error or to skew the means."""
    return trim_percentiles(listings, TRIM_RULES)


def price_per_area() -> Column:
    return ratio("last_price", "total_area")


def region(capital: str = CAPITAL) -> Column:
    return when(col("city") == capital, "capital").otherwise("province").alias("region")


def labelled(listings: DataFrame, capital: str = CAPITAL) -> DataFrame:
    """Return the listings with the dimensions and measures used by the reports.

    The month columns are null for listings published outside the months with complete data.
    """
    listed_on = col("first_day_exposition")
    days_listed = col("days_exposition")
    category = when(days_listed.isNull(), "unknown").otherwise(
        label_bins(days_listed, DAYS_LISTED, "longer")
    )
    in_period = listed_on.between(FIRST_FULL_DAY, LAST_FULL_DAY)
    return listings.select(
        *("id", "city_id", "city", "settlement_type"),
        when(col("city_id").isNotNull(), region(capital)).alias("region"),
        category.alias("category"),
        *(
            "total_area",
            "rooms",
            "balcony",
            "ceiling_height",
            listed_on,
            days_listed,
            "last_price",
        ),
        price_per_area().alias("price_per_area"),
        when(in_period, month(listed_on)).alias("published_month"),
        when(in_period, month_after_days(listed_on, days_listed)).alias("sold_month"),
    )


def summarize_activity(
    listings: DataFrame, capital: str = CAPITAL, town: str = TOWN
) -> DataFrame:
    """Compute counts, means and modes of closed town listings by region and days-on-market bin."""
    closed_listings = listings.filter(
        (col("settlement_type") == town)
        & col("city_id").isNotNull()
        & col("days_exposition").isNotNull()
    )
    category = label_bins("days_exposition", DAYS_LISTED, "longer").alias("category")
    agg_exprs = {
        "avg_price_per_area": F.round(avg(price_per_area())),
        "avg_area": F.round(avg("total_area")),
        "mode_rooms": mode("rooms", deterministic=True),
        "avg_rooms": F.round(avg("rooms"), 2),
        "mode_balcony": mode("balcony", deterministic=True),
        "avg_balcony": F.round(avg("balcony"), 2),
        "avg_ceiling": F.round(avg("ceiling_height"), 2),
    }
    group_stats = closed_listings.groupBy(region(capital), category).agg(
        count("*").alias("count_adv"),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    region_percent = F.round(
        percent("count_adv", sum_over_partition("count_adv", "region")), 2
    )
    return group_stats.select(
        "region",
        "category",
        "count_adv",
        region_percent.alias("percent_in_region"),
        *agg_exprs,
    )


def seasonality(
    listings: DataFrame,
    start_date: date = FIRST_FULL_DAY,
    end_date: date = LAST_FULL_DAY,
) -> DataFrame:
    """Compare published and sold listings by calendar month.

    The date range filters on publication date only. Months with no publications or no sales are
    included in the ranking but dropped from the result.
    """
    events = listings.filter(
        col("first_day_exposition").between(start_date, end_date)
    ).select(
        month("first_day_exposition").alias("published"),
        month_after_days("first_day_exposition", "days_exposition").alias("sold"),
        price_per_area().alias("price"),
        "total_area",
    )
    rank_window = Window.partitionBy("side").orderBy(desc("listings"))
    monthly_stats = (
        stack_columns(
            events,
            ["published", "sold"],
            ["price", "total_area"],
            name="side",
            value="month",
        )
        .filter(col("month").isNotNull())
        .groupBy("side", "month")
        .agg(
            count("*").alias("listings"),
            F.round(avg("price")).alias("price"),
            F.round(avg("total_area"), 2).alias("area"),
        )
        .withColumn("rank", dense_rank().over(rank_window))
    )

    def pivot_metric(event_type: str, metric: str) -> Column:
        return F.max(when(col("side") == event_type, col(metric)))

    return (
        monthly_stats.groupBy("month")
        .agg(
            pivot_metric("published", "listings").alias("count_exposition"),
            pivot_metric("published", "rank").alias("rank_count_exposition"),
            pivot_metric("published", "price").alias("avg_price_per_area"),
            pivot_metric("published", "area").alias("avg_area"),
            pivot_metric("sold", "listings").alias("count_sold"),
            pivot_metric("sold", "rank").alias("rank_count_sold"),
            pivot_metric("sold", "price").alias("sold_avg_price_per_area"),
            pivot_metric("sold", "area").alias("sold_avg_area"),
        )
        .dropna(subset=["count_exposition", "count_sold"])
    )


def top_towns(listings: DataFrame, k: int = 15, capital: str = CAPITAL) -> DataFrame:
    """Return the top ``k`` settlements outside the capital by listing count.

    Settlements with the same name are aggregated together.
    """
    provincial = listings.filter(col("city") != capital)
    town_stats = provincial.groupBy("city").agg(
        count("*").alias("total_count"),
        F.round(count("days_exposition") / count("*"), 2).alias("share_sold_in_total"),
        F.round(avg(price_per_area())).alias("avg_price_per_area"),
        F.round(avg("total_area")).alias("avg_area"),
    )
    top_k_towns = materialize(
        top_k(town_stats, k, desc("total_count"), asc("city")), "leaders"
    )
    medians = exact_quantiles(
        join_facts(provincial, top_k_towns, "city", "left_semi"),
        ["city"],
        "days_exposition",
        {"median_days": 0.5},
        interpolate=False,
    )
    return top_k_towns.join(medians, "city", "left").select(
        *top_k_towns.columns, "median_days"
    )
