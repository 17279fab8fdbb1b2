"""Intermediate tables for the study, pruned to the columns that a single report needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans.startups import cleaning, markets
from tallyhouse.workspace import materialize

OUTLIER_INPUTS = ("line_no", "name", "market", "funding_total_usd")
STUDY_INPUTS = (*OUTLIER_INPUTS, "funding_rounds", "mid_funding_at")


def materialize_companies(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate companies and materialize ``columns`` to avoid reparsing on every pass."""
    return materialize(
        cleaning.deduplicate_companies(parsed_df).select(*columns), "companies"
    )


def add_names_and_outlier_flags(companies: DataFrame) -> DataFrame:
    """Disambiguate company names and flag funding outliers.

    ``companies`` should be materialized and contain the ``OUTLIER_INPUTS`` columns.
    """
    return markets.flag_outliers(
        materialize(cleaning.disambiguate_company_names(companies), "named")
    )


def study(companies: DataFrame, *columns: str) -> DataFrame:
    """Build the study table with only the funding year, funding rounds and ``columns``.

    ``companies`` should be materialized and contain the ``STUDY_INPUTS`` columns.
    """
    flagged_df = add_names_and_outlier_flags(companies).select(
        "name", "is_outlier", "funding_rounds", "mid_funding_at", *columns
    )
    return markets.build_study_table(materialize(flagged_df, "flagged")).drop(
        "name", "mid_funding_at"
    )
