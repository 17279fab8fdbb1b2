"""Entry points that run the road accident reports on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.accidents import jobs, reports
from tallyhouse.plans.accidents.preparation import Accidents
from tallyhouse.sources.tables import load_table
from tallyhouse.workspace import materialize, scratch_path


def _load_accidents(spark: SparkSession, data_dir: str) -> Accidents:
    return Accidents.from_nested(load_table(spark, data_dir, "accidents"))


def accident_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accident reports to persons, deduplicate, and parse the accident date."""
    return _load_accidents(spark, data_dir).prepared()


def accident_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the participant and injured counts."""
    frequencies = materialize(
        _load_accidents(spark, data_dir).tally(reports.PERSON_COUNT_COLUMNS)
    )
    return reports.box_stats(frequencies, weight="copies")


def accident_pair_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise chi-square statistics for eight accident columns."""
    frequencies = _load_accidents(spark, data_dir).tally(
        [*reports.CATEGORICAL, *reports.NUMERIC]
    )
    return reports.pair_chi_square(frequencies, weight="copies")


def accident_phi_k_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phi-K correlation matrix for eight accident columns."""
    frequencies = _load_accidents(spark, data_dir).tally(
        [*reports.CATEGORICAL, *reports.NUMERIC]
    )
    return reports.phi_k_matrix(frequencies, weight="copies")


def accident_weather_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accidents for every combination of weather and category."""
    output_dir = scratch_path(spark, "crosstab")
    return jobs.write_weather_crosstab(
        load_table(spark, data_dir, "accidents"), output_dir
    )


def accident_driver_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of accidents by driver gender for each lighting condition."""
    combinations = _load_accidents(spark, data_dir).combinations(
        ["light", "role", "gender"]
    )
    return reports.gender_shares_by_light(combinations)


def accident_cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare uninjured persons with all others across five accident factors."""
    combinations = _load_accidents(spark, data_dir).combinations(
        [*reports.FACTORS, "health_status"]
    )
    return reports.cohort_comparison(combinations)
