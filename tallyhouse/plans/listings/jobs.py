"""Batch job that builds the property-market reports from an agency's four source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.listings import reports
from tallyhouse.sources.tables import read_parquet, table_path
from tallyhouse.sources.versioned import publish, publish_all
from tallyhouse.workspace import materialize

# Each table is read from a file or directory named ``<name>.parquet``.
AGENCY_SCHEMAS = {
    "flats": """
        id bigint, city_id string, type_id string, total_area double, rooms int, balcony int,
        ceiling_height double""",
    "advertisements": """
        id bigint, first_day_exposition date, days_exposition double, last_price double""",
    "cities": "city_id string, city string",
    "types": "type_id string, type string",
}


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    capital: str = reports.CAPITAL,
    town: str = reports.TOWN,
) -> DataFrame:
    """Join the source tables, trim outliers, and publish the labelled listings and three reports.

    Return the published listings.
    """
    tables = [
        read_parquet(spark, table_path(input_dir, name), schema)
        for name, schema in AGENCY_SCHEMAS.items()
    ]
    listings = reports.trim_outliers(
        materialize(reports.build_listings(*tables), "listings")
    )
    published = publish(
        reports.labelled(listings, capital), f"{output_dir}/listing_market_study"
    )
    publish_all(
        spark,
        output_dir,
        {
            "listing_activity": lambda: reports.summarize_activity(
                published, capital, town
            ),
            "listing_seasonality": lambda: reports.seasonality(published),
            "listing_top_towns": lambda: reports.top_towns(published, capital=capital),
        },
    )
    return published
