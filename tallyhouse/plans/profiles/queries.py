"""Profiling queries for the raw input tables of the experiment, accident and startup studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import profiling
from tallyhouse.plans.profiles.studies import review_study_inputs
from tallyhouse.sources.tables import load_table
from tallyhouse.workspace import scratch_path

STUDY_INPUTS = ("ab_records", "accidents", "startups")


def _load_inputs(
    spark: SparkSession, data_dir: str, *drop_columns: str
) -> dict[str, DataFrame]:
    return {
        name: load_table(spark, data_dir, name).drop(*drop_columns)
        for name in STUDY_INPUTS
    }


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing value count of every column."""
    return profiling.missing_values(_load_inputs(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for every numeric column except IDs."""
    return profiling.numeric_ranges(_load_inputs(spark, data_dir, "id", "line_no"))


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for string columns with at most 15 distinct values."""
    return profiling.category_values(_load_inputs(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each table, ignoring ``line_no``."""
    return profiling.duplicate_rows(_load_inputs(spark, data_dir, "line_no"))


def study_input_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all profiles on each experiment export, the merged accidents and the funding export."""
    return review_study_inputs(spark, data_dir, scratch_path(spark, "reviews"))
