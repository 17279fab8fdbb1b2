"""Ingestion jobs for the book service's CSV exports."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from tallyhouse.plans.books import usage as reports
from tallyhouse.sources.csv_dialect import DEFAULT_DIALECT, Dialect
from tallyhouse.sources.csv_files import read_positional_csv
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

# Schema of the headerless usage export. The first column is the geo id, not the record id.
USAGE_CSV_SCHEMA = """
    usage_geo_id bigint, audition_id bigint, puid string, usage_platform_ru string,
    msk_business_dt_str date, app_version string, adult_content_flg boolean, hours double,
    hours_sessions_long double, kids_content_flg boolean, main_content_id string,
    usage_geo_id_name string, usage_country_name string"""


@dataclass(frozen=True)
class LoadResult:
    table: DataFrame
    rows: int
    malformed_rows: int


def load_usage_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> LoadResult:
    """Load the headerless usage export into a typed table, failing if any record id is null."""
    usage = read_positional_csv(spark, input_path, USAGE_CSV_SCHEMA, dialect)
    return _write_validated(usage, "audition_id", output_path)


def load_catalogue_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> LoadResult:
    """Load the headerless catalogue export into a typed table, failing if any id is null."""
    content = read_positional_csv(spark, input_path, SCHEMAS["book_content"], dialect)
    return _write_validated(content, reports.CONTENT_ID, output_path)


def _write_validated(df: DataFrame, key_column: str, output_path: str) -> LoadResult:
    """Write and count the rows in a single pass, committing only if ``key_column`` has no nulls."""
    observation = Observation()
    observed = df.observe(
        observation,
        count("*").alias("rows"),
        count_if("malformed").alias("malformed"),
        count_if(isnull(key_column)).alias("keyless"),
    )

    def check_no_null_keys() -> None:
        if null_key_count := observation.get["keyless"]:
            raise ValueError(f"{null_key_count} rows have no {key_column}")

    published = VersionedTable(df.sparkSession, output_path).publish(
        observed, before_commit=check_no_null_keys
    )
    result = LoadResult(
        published, observation.get["rows"], observation.get["malformed"]
    )
    log.info("loaded %d rows, %d of them malformed", result.rows, result.malformed_rows)
    return result


def weekend_minutes_from_csv(
    spark: SparkSession, input_path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Aggregate long-session minutes by weekend and adult flag in one scan of the usage export."""
    usage = read_positional_csv(spark, input_path, USAGE_CSV_SCHEMA, dialect)
    aggregated = materialize(reports.long_session_minutes(usage))
    # Safe to collect: grouping by the two flags yields at most six rows.
    log.info("loaded %d usage rows", sum(row.log_rows for row in aggregated.collect()))
    return (
        aggregated.drop("log_rows").dropna().orderBy("adult_content_flg", "is_weekend")
    )


def enrich_usage(usage: DataFrame, content: DataFrame) -> DataFrame:
    """Join usage records to the catalogue and log the input and output row counts."""
    row_counts = reports.enrichment_row_counts(usage, content).first()
    log.info("%d usage rows and %d catalogue rows give %d enriched rows", *row_counts)
    return reports.enrich(usage, content)
