"""Declared schemas of the raw tables, and their Parquet reader and writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.cleaning import nans_to_nulls
from tallyhouse.sources.footers import require_columns

# Funding types in the company export; each has a column named ``<funding_type>_usd``.
FUNDING_TYPES = (
    "seed",
    "venture",
    "equity_crowdfunding",
    "undisclosed",
    "convertible_note",
    "debt_financing",
    "angel",
    "grant",
    "private_equity",
    "post_ipo_equity",
    "post_ipo_debt",
    "secondary_market",
    "product_crowdfunding",
)
FUNDING_COLUMNS = tuple(f"{funding_type}_usd" for funding_type in FUNDING_TYPES)

SCHEMAS = {
    "audition": """
        audition_id bigint, usage_geo_id bigint, puid string, usage_platform_ru string,
        msk_business_dt_str date, app_version string, adult_content_flg boolean, hours double,
        hours_sessions_long double, kids_content_flg boolean, main_content_id string,
        usage_geo_id_name string, usage_country_name string""",
    "book_content": """
        main_content_id string, main_content_type string, main_content_name string,
        main_content_duration_hours double, published_topic_title_list array<string>,
        main_author_name string""",
    "taxi_trips": """
        taxi_id bigint, trip_start timestamp_ntz, trip_seconds int, trip_miles double,
        payment_type string, fare double, tips double, trip_total double""",
    "flat_listings": """
        id bigint, city_id string, city string, settlement_type string, total_area double,
        rooms int, balcony int, ceiling_height double, first_day_exposition date,
        days_exposition double, last_price double""",
    "players": """
        player_id bigint, country string, created timestamp_ntz, race string, payer int""",
    "games": """
        game_id bigint, title string, developers string, publishers string, genres string,
        achievement_ids array<string>""",
    "game_purchases": """
        transaction_id bigint, player_id bigint, game_id bigint, amount double,
        purchased_at timestamp_ntz""",
    "game_reviews": """
        review_id bigint, player_id bigint, game_id bigint, review string, helpful int,
        funny int, awards int, posted date""",
    "achievement_history": """
        player_id bigint, achievement_id string, date_acquired timestamp_ntz""",
    "ab_records": """
        user_id string, record_kind string, ab_test string, test_group string, first_date date,
        device string, region string, session_start timestamp_ntz, event_dt timestamp_ntz,
        revenue double""",
    "accidents": """
        id bigint, datetime string, category string, weather string, light string,
        road_conditions string, participants_count int, injured_count int,
        participants array<struct<role: string, gender: string, health_status: string,
                                  years_of_driving_experience: double>>""",
    "startups": f"""
        line_no bigint, name string, homepage_url string, category_list string, market string,
        funding_total_usd string, status string, country_code string, region string, city string,
        funding_rounds double, founded_at string, founded_month string, founded_quarter string,
        first_funding_at string, mid_funding_at string, last_funding_at string,
        {", ".join(f"{name} double" for name in FUNDING_COLUMNS)}""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` with NaNs intact, so filters on doubles push down to Parquet."""
    return require_columns(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, converting NaN to null.

    Raises if any file is missing a declared column.
    """
    return nans_to_nulls(require_columns(spark.read.schema(schema).parquet(path)))


def load_table(
    spark: SparkSession, data_dir: str, name: str, positive: str | None = None
) -> DataFrame:
    """Read the raw table ``name`` from ``<data_dir>/<name>.parquet``, converting NaN to null.

    ``positive`` keeps only rows where that column is greater than 0. Unlike a downstream filter on
    a double column, this one is pushed down, so the scan can skip row groups.
    """
    df = scan_table(spark, data_dir, name)
    if positive:
        df = df.filter(f"{positive} > 0 AND NOT isnan({positive})")
    return nans_to_nulls(df)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def create_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write the declared columns of ``df`` as the raw table ``name``, which must not exist yet."""
    schema = StructType.fromDDL(SCHEMAS[name])
    if missing := set(schema.names) - {column.lower() for column in df.columns}:
        raise ValueError(f"{name} needs the columns {', '.join(sorted(missing))}")
    df.to(schema).write.parquet(table_path(data_dir, name))
