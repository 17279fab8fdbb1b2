"""Reports on startup funding amounts and returns by funding type and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, when

from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.outliers import box_stats
from tallyhouse.operators.quantiles import QUARTILES, exact_quantiles
from tallyhouse.operators.reshape import stack_columns, summarize_columns
from tallyhouse.plans.startups.cleaning import LAST_YEAR, UNKNOWN_MARKET
from tallyhouse.plans.startups.markets import MARKET_TIERS
from tallyhouse.sources.tables import FUNDING_TYPES
from tallyhouse.workspace import materialize

# Funding types whose returns are compared, and the maximum plausible return percentage.
RETURN_TYPES = ("venture", "debt_financing", "private_equity", "seed", "angel")
MAX_RETURN_PERCENT = 500


def funding_group() -> Column:
    """Classify a company as funded in a single round, over up to a year, or over a longer span."""
    funding_days = datediff("last_funding_at", "first_funding_at")
    return (
        when(col("funding_rounds") == 1, "once")
        .when(funding_days <= 365, "till_a_year")
        .otherwise("more_than_year")
        .alias("funding_group")
    )


def funding_groups(companies: DataFrame) -> DataFrame:
    """Aggregate company counts and funding by :func:`funding_group`, as totals and shares."""
    group_totals = materialize(
        companies.groupBy(funding_group()).agg(
            count("*").alias("companies"),
            F.sum("funding_total_usd").alias("funding_usd"),
        )
    )

    def share_of_total(column: str) -> Column:
        return ratio(column, group_totals.agg(F.sum(column)).scalar())

    return group_totals.select(
        "funding_group",
        "companies",
        share_of_total("companies").alias("company_share"),
        "funding_usd",
        share_of_total("funding_usd").alias("funding_share"),
    )


def funding_fences(companies: DataFrame) -> DataFrame:
    """Return a single row with the quartiles and upper outlier fence of total funding.

    Includes the counts of companies with funding above the fence and below zero.
    """
    return box_stats(companies, ["funding_total_usd"]).select(
        col("value_count").alias("companies"),
        *QUARTILES,
        "upper_fence",
        "above_fence",
        "negative_count",
    )


def funding_types(study_df: DataFrame) -> DataFrame:
    """Compute the total raised and the number of funded companies per funding type."""
    return summarize_columns(
        study_df.withColumnsRenamed({f"{name}_usd": name for name in FUNDING_TYPES}),
        FUNDING_TYPES,
        lambda _, column: {
            "total_usd": f"coalesce(sum({column}), 0)",
            "companies": f"count_if({column} > 0)",
        },
        name="funding_type",
    )


def yearly_round_size(study_df: DataFrame) -> DataFrame:
    """Compute the median of companies' average round sizes and the total rounds per year."""
    year_col = "mid_funding_year"
    avg_round_size = ratio("funding_total_usd", "funding_rounds")
    medians = exact_quantiles(
        study_df, [year_col], avg_round_size, {"median_round_usd": 0.5}
    )
    totals = study_df.groupBy(year_col).agg(
        F.sum("funding_rounds").alias("total_rounds")
    )
    return totals.join(medians, year_col, "left").select(
        year_col, "median_round_usd", "total_rounds"
    )


def growing_markets(
    study_df: DataFrame, year: int = LAST_YEAR, start_year: int = 2008
) -> DataFrame:
    """Return yearly funding for the mass markets with year-over-year growth in ``year``."""
    yearly_funding = (
        study_df.filter(~col("segment").isin(*MARKET_TIERS.most_rows, UNKNOWN_MARKET))
        .groupBy("segment", "mid_funding_year")
        .agg(F.sum("funding_total_usd").alias("funding_usd"))
    )

    def funding_in_year(target_year: int) -> Column:
        amount = when(col("mid_funding_year") == target_year, col("funding_usd"))
        return F.max(amount).over(Window.partitionBy("segment"))

    return (
        yearly_funding.withColumn(
            "growing", funding_in_year(year) > funding_in_year(year - 1)
        )
        .filter(col("growing") & (col("mid_funding_year") >= start_year))
        .drop("growing")
    )


def funding_per_year(
    companies: DataFrame, year: Column, type_names: Sequence[str]
) -> DataFrame:
    """Sum ``funding_usd`` per ``year`` in the data and per ``funding_type`` in ``type_names``."""
    totals = companies.groupBy(year.alias("year")).agg(
        *[expr(f"coalesce(sum({name}_usd), 0) AS `{name}`") for name in type_names]
    )
    return stack_columns(
        totals, type_names, ["year"], name="funding_type", value="funding_usd"
    )


def total_returns_by_type(returns: DataFrame) -> DataFrame:
    """Sum ``returns_millions`` per ``funding_type`` across all years."""
    return returns.groupBy("funding_type").agg(
        F.sum("returns_millions").alias("returns_millions")
    )


def return_ratio(
    study_df: DataFrame,
    returns: DataFrame,
    type_names: Sequence[str] = RETURN_TYPES,
    max_percent: float = MAX_RETURN_PERCENT,
) -> DataFrame:
    """Compute yearly returns as a percentage of funding, or null if above ``max_percent``.

    ``returns`` has one row of ``returns_millions`` per ``year`` and ``funding_type``. Zero returns
    on zero funding count as 0%.
    """
    funding = funding_per_year(study_df, col("mid_funding_year"), type_names)
    joined_df = (
        returns.filter(col("funding_type").isin(*type_names))
        .select("year", "funding_type", "returns_millions")
        .join(funding, ["year", "funding_type"], "full")
    )
    return_pct = ratio(col("returns_millions") * 100 * 1_000_000, "funding_usd")
    both_zero = (col("returns_millions") == 0) & (col("funding_usd") == 0)
    return joined_df.withColumn(
        "return_percent",
        when(both_zero, 0.0).when(return_pct <= max_percent, return_pct),
    )
