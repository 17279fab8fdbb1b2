"""Market segmentation, funding outlier detection, and the study table that excludes outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    bround,
    col,
    count,
    count_if,
    desc,
    year,
)

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.categories import (
    Tiers,
    attach_segment,
    frequency_tiers,
    value_counts,
)
from tallyhouse.operators.crosstab import Crosstab
from tallyhouse.operators.ordering import top_k
from tallyhouse.operators.outliers import attach_upper_fence
from tallyhouse.plans.startups.cleaning import UNKNOWN_MARKET
from tallyhouse.sources.tables import FUNDING_COLUMNS
from tallyhouse.workspace import materialize

# A niche market has at most 35 companies, a mid market at most 120, and a mass market more.
MARKET_TIERS = Tiers({"niche": 35, "mid": 120}, top="mass")
# Years with fewer funding rounds than this are excluded because the sample is too small.
MIN_YEARLY_ROUNDS = 50

STUDY_COLUMNS = (
    "line_no",
    "name",
    "segment",
    "funding_total_usd",
    "funding_rounds",
    "mid_funding_year",
    *FUNDING_COLUMNS,
)


def market_tiers(companies: DataFrame, tiers: Tiers = MARKET_TIERS) -> DataFrame:
    """Return each known market's company count, tier and segment, and its tier's market count."""
    markets = frequency_tiers(
        companies.filter(col("market") != UNKNOWN_MARKET), "market", tiers
    )
    # Safe to broadcast: there is only one row per tier.
    tier_sizes = broadcast(value_counts(markets, "tier", "markets_in_tier"))
    return markets.join(tier_sizes, "tier").select(
        "market",
        col("row_count").alias("companies"),
        "tier",
        "markets_in_tier",
        "segment",
    )


def flag_outliers(companies: DataFrame, tiers: Tiers = MARKET_TIERS) -> DataFrame:
    """Add each company's ``segment``, the segment's funding ``upper_fence``, and ``is_outlier``.

    ``companies`` is scanned several times, so materialize it first.
    """
    segmented = attach_segment(companies, "market", tiers, exempt=[UNKNOWN_MARKET])
    return attach_upper_fence(segmented, ["segment"], "funding_total_usd")


def outliers(flagged_df: DataFrame) -> DataFrame:
    """Return the companies that :func:`flag_outliers` found above their segment's upper fence."""
    return flagged_df.filter("is_outlier").select(
        "line_no", "name", "segment", "funding_total_usd", "upper_fence"
    )


def top_outlier_segments(flagged_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` segments by outlier percentage, excluding those with no outliers."""
    segment_stats = (
        flagged_df.groupBy("segment")
        .agg(count("*").alias("companies"), count_if("is_outlier").alias("outliers"))
        .filter("outliers > 0")
        .withColumn("outlier_percent", bround(percent("outliers", "companies"), 1))
    )
    return top_k(segment_stats, k, desc("outlier_percent"), asc("segment"))


def build_study_table(
    flagged_df: DataFrame, min_rounds: int = MIN_YEARLY_ROUNDS
) -> DataFrame:
    """Exclude outliers by name, then keep the years with at least ``min_rounds`` funding rounds."""
    non_outliers = (
        flagged_df.join(
            flagged_df.filter("is_outlier").select("name"), "name", "left_anti"
        )
        .drop("upper_fence", "is_outlier")
        .withColumn("mid_funding_year", year("mid_funding_at"))
    )
    # Safe to broadcast: there is at most one row per calendar year.
    active_years = (
        non_outliers.groupBy("mid_funding_year")
        .agg(F.sum("funding_rounds").alias("funding_rounds"))
        .filter(col("funding_rounds") >= min_rounds)
    )
    return non_outliers.join(broadcast(active_years), "mid_funding_year", "left_semi")


def country_crosstab(companies: DataFrame) -> Crosstab:
    """Count companies by country and market. The many small markets make the crosstab very wide."""
    with_country = companies.filter(col("country_code").isNotNull())
    cells = with_country.groupBy("country_code", "market").agg(
        count("*").alias("companies")
    )
    return Crosstab(materialize(cells, "cells"), "country_code", "market", "companies")
