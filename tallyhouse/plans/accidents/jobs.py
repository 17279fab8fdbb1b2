"""Batch job that builds the road accident study's output tables from two CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from tallyhouse.functions.aggregates import total
from tallyhouse.operators.profiling import REVIEW, review
from tallyhouse.operators.quantiles import column_quantiles
from tallyhouse.plans.accidents import reports
from tallyhouse.plans.accidents.preparation import (
    PERSON_SCHEMA,
    REPORT_SCHEMA,
    Accidents,
    with_accident_date,
)
from tallyhouse.sources.csv_dialect import DEFAULT_DIALECT, Dialect
from tallyhouse.sources.csv_files import cast_strict, read_csv_as_strings
from tallyhouse.sources.layouts import publish_wide
from tallyhouse.sources.versioned import VersionedTable, publish, publish_all
from tallyhouse.workspace import materialize

# Column name prefix left over from flattening the GeoJSON source.
HEADER_PREFIX = "properties."


def load_exports(
    spark: SparkSession, input_dir: str, dialect: Dialect = DEFAULT_DIALECT
) -> Accidents:
    """Load accident reports from ``info.csv`` and persons from ``persons.csv``."""

    def load_csv(name: str, schema: str) -> DataFrame:
        raw_df = read_csv_as_strings(
            spark, f"{input_dir}/{name}.csv", dialect, prefix=HEADER_PREFIX
        )
        return cast_strict(raw_df, schema)

    return Accidents(
        load_csv("info", REPORT_SCHEMA), load_csv("persons", PERSON_SCHEMA)
    )


def write_weather_crosstab(accidents: DataFrame, output_dir: str) -> DataFrame:
    """Write the crosstab pivoted by category, in column groups, and return it in long format."""
    crosstab = reports.weather_crosstab(accidents)
    path = f"{output_dir}/accident_weather_crosstab_wide"
    publish_wide(crosstab, VersionedTable(accidents.sparkSession, path))
    return crosstab.long()


def profile_merged(merged: DataFrame) -> DataFrame:
    """Profile the merged rows, weighted by their ``copies`` count."""
    return review({"accidents_merged": merged}, weight="copies")


def summarize_merge(merged: DataFrame) -> DataFrame:
    """Return a single-row summary of the join and deduplication results."""
    quantiles = column_quantiles(merged, ["participants_count"], {"median": 0.5})
    return merged.agg(
        total("copies").alias("merged_rows"),
        count("*").alias("prepared_rows"),
        total(col("copies") - 1).alias("duplicates_removed"),
        count_distinct("id").alias("accidents"),
        count_if(isnull("accident_date")).alias("undated_rows"),
        lit(quantiles["participants_count"]["median"])
        .cast("double")
        .alias("typical_participants"),
    )


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Join the exports once, publish the prepared table and reports, and return a run summary."""
    merged = materialize(load_exports(spark, input_dir, dialect).merged(), "merged")
    merged_with_date = with_accident_date(merged)
    prepared = merged_with_date.drop("copies")
    published = publish_all(
        spark,
        output_dir,
        {
            REVIEW: lambda: profile_merged(merged),
            "accident_prepare": lambda: prepared,
            "accident_box_stats": lambda: reports.box_stats(prepared),
            "accident_phi_k_matrix": lambda: reports.phi_k_matrix(prepared),
            "accident_weather_crosstab": lambda: write_weather_crosstab(
                prepared, output_dir
            ),
            "accident_driver_gender_shares": lambda: reports.gender_shares_by_light(
                prepared
            ),
            "accident_cohort_comparison": lambda: reports.cohort_comparison(prepared),
            "accident_study": lambda: summarize_merge(merged_with_date),
        },
    )
    profile_columns = (
        "column_name",
        "data_type",
        "row_count",
        "missing_count",
        "missing_percent",
    )
    missing_stats = published[REVIEW].select(
        lit("merged").alias("table_name"), *profile_columns
    )
    publish(missing_stats, f"{output_dir}/missing_values")
    return published["accident_study"]
