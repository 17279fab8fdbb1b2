"""Small monthly aggregates that dashboards can load in full instead of querying fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, count_distinct, lit

from tallyhouse.functions.aggregates import share_of_partition
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import label_bins
from tallyhouse.operators import cohorts
from tallyhouse.operators.reshape import stack_columns, union_labelled
from tallyhouse.plans.listings import reports as property_reports
from tallyhouse.sources.versioned import publish_all

# Upper bounds, in store currency, of the price bands used to group sales.
PRICE_BANDS = {"budget": 10, "standard": 30, "premium": 60}


def property_market(listings: DataFrame) -> DataFrame:
    """Aggregate supply, prices and days on market by publication month and region.

    Outliers are excluded.
    """
    valid_listings = property_reports.trim_outliers(listings).dropna(
        subset="first_day_exposition"
    )
    return valid_listings.groupBy(
        month_start("first_day_exposition").alias("month"),
        property_reports.region().alias("segment"),
    ).agg(
        count("*").alias("listings"),
        count("days_exposition").alias("closed_listings"),
        avg("days_exposition").alias("avg_days_listed"),
        avg("total_area").alias("avg_area"),
        avg(property_reports.price_per_area()).alias("avg_price_per_area"),
    )


def shop_sales(payments: DataFrame) -> DataFrame:
    """Aggregate sales, buyers and revenue by month and price band."""
    sales = payments.groupBy(
        month_start("paid_at").alias("month"),
        label_bins("amount", PRICE_BANDS, "luxury").alias("segment"),
    ).agg(
        count("*").alias("sales"),
        count_distinct("user_id").alias("buyers"),
        F.sum("amount").alias("revenue"),
    )
    return sales.withColumn("revenue_share", share_of_partition("revenue", "month"))


def business_metrics(payments: DataFrame) -> DataFrame:
    """Compute overall monthly paying users, revenue, average order value and revenue per payer."""
    monthly = payments.groupBy(month_start("paid_at").alias("month")).agg(
        lit("all").alias("segment"),
        count_distinct("user_id").alias("paying_users"),
        F.sum("amount").alias("revenue"),
        avg("amount").alias("average_check"),
    )
    return monthly.withColumn("revenue_per_payer", col("revenue") / col("paying_users"))


def cohort_metrics(payments: DataFrame) -> DataFrame:
    """Compute paying users, retention and lifetime value by month and cohort (``yyyy-MM``)."""
    activity = cohorts.with_retention(cohorts.cohort_activity(payments))
    return cohorts.with_lifetime_value(activity).select(
        add_months("cohort_month", col("age_months")).alias("month"),
        col("cohort_month").cast("string").substr(1, 7).alias("segment"),
        "active_users",
        "revenue",
        "retention_rate",
        "lifetime_value",
    )


def write_extracts(
    listings: DataFrame, payments: DataFrame, output_dir: str
) -> DataFrame:
    """Write one table per dashboard and return all their metrics in long format.

    The result has the columns ``dashboard``, ``month``, ``segment``, ``metric`` and ``value``.
    """
    extracts = publish_all(
        listings.sparkSession,
        output_dir,
        {
            "property_market": lambda: property_market(listings),
            "shop_sales": lambda: shop_sales(payments),
            "business_metrics": lambda: business_metrics(payments),
            "cohort_metrics": lambda: cohort_metrics(payments),
        },
    )
    keys = ["month", "segment"]
    unpivoted = {
        name: stack_columns(extract, extract.drop(*keys).columns, keys, name="metric")
        for name, extract in extracts.items()
    }
    return union_labelled(unpivoted, "dashboard")
