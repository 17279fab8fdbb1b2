"""Outlier detection and removal using percentiles and Tukey's fences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from tallyhouse.functions.columns import quoted, sql_double
from tallyhouse.operators.cleaning import nans_to_nulls
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    exact_quantiles,
    sketch_quantiles_sql,
)
from tallyhouse.operators.reshape import summarize_columns
from tallyhouse.workspace import materialize

# A value is an outlier when it lies more than 1.5 interquartile ranges beyond a quartile.
_LOWER_FENCE = "({q1} - 1.5D * ({q3} - {q1}))"
_UPPER_FENCE = "({q3} + 1.5D * ({q3} - {q1}))"


@dataclass(frozen=True)
class TrimRule:
    """Keep the values strictly between two percentiles (0 to 100) of a column."""

    column: str
    below: int | None = None
    above: int | None = None
    keep_nulls: bool = True

    @property
    def percentiles(self) -> list[int]:
        return [
            percentile
            for percentile in (self.below, self.above)
            if percentile is not None
        ]


def trim_percentiles(df: DataFrame, rules: Sequence[TrimRule]) -> DataFrame:
    """Return the rows that pass every rule, using exact discrete percentiles of the whole table.

    Values equal to a limit are removed. The limits are inlined as filter literals, so the rows
    aren't shuffled. NaN is treated and returned as null. ``df`` can therefore be a raw scan, which
    allows predicate pushdown for the rules that drop nulls.
    """
    probabilities = {f"p{p}": p / 100 for rule in rules for p in rule.percentiles}
    limits = column_quantiles(
        df, [rule.column for rule in rules], probabilities, interpolate=False
    )

    def build_predicate(rule: TrimRule) -> str:
        value = quoted(rule.column)
        column_limits = limits[rule.column]
        conditions = [f"{value} IS NOT NULL AND NOT isnan({value})"]
        if rule.below is not None:
            conditions.append(
                f"{value} < {sql_double(column_limits[f'p{rule.below}'])}"
            )
        if rule.above is not None:
            conditions.append(
                f"{value} > {sql_double(column_limits[f'p{rule.above}'])}"
            )
        in_range = " AND ".join(conditions)
        return (
            f"({in_range} OR {value} IS NULL OR isnan({value}))"
            if rule.keep_nulls
            else in_range
        )

    return nans_to_nulls(df.filter(" AND ".join(map(build_predicate, rules))))


def estimate_trim_limits(
    df: DataFrame, rules: Sequence[TrimRule], rank_error: float
) -> DataFrame:
    """Return one row per limit in ``rules``, estimated in a single pass within ``rank_error``."""
    percentiles = {rule.column: rule.percentiles for rule in rules}

    def build_aggregates(name: str, value: str) -> dict[str, str]:
        return {
            "percentiles": f"array({', '.join(map(str, percentiles[name]))})",
            "value_count": f"count({value})",
            "limits": sketch_quantiles_sql(
                value, [p / 100 for p in percentiles[name]], rank_error
            ),
        }

    return (
        summarize_columns(df, list(percentiles), build_aggregates)
        .selectExpr("*", "posexplode(percentiles) AS (place, percentile)")
        .selectExpr(
            "column_name",
            "percentile",
            "value_count",
            "get(limits, place) AS limit_value",
        )
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute box plot statistics per column: exact quartiles, fences, whiskers and counts.

    A whisker extends to the most extreme value within its fence and never ends inside the box.
    ``weight`` names a frequency weight column.
    """
    quartiles = column_quantiles(df, columns, QUARTILES, weight=weight)

    def count_where(condition: str) -> str:
        return (
            f"coalesce(sum(IF({condition}, {quoted(weight) if weight else 1}, 0)), 0)"
        )

    def build_aggregates(name: str, value: str) -> dict[str, str]:
        quartile_sql = {
            label: sql_double(quartile) for label, quartile in quartiles[name].items()
        }
        low = _LOWER_FENCE.format(**quartile_sql)
        high = _UPPER_FENCE.format(**quartile_sql)
        return {
            "value_count": count_where(f"{value} IS NOT NULL"),
            **quartile_sql,
            "lower_fence": low,
            "upper_fence": high,
            "lower_whisker": f"least(min(IF({value} >= {low}, {value}, NULL)), {quartile_sql['q1']})",
            "upper_whisker": f"greatest(max(IF({value} <= {high}, {value}, NULL)), {quartile_sql['q3']})",
            "below_fence": count_where(f"{value} < {low}"),
            "above_fence": count_where(f"{value} > {high}"),
            "negative_count": count_where(f"{value} < 0"),
        }

    return summarize_columns(df, columns, build_aggregates)


def _with_upper_fence(quartiles: DataFrame) -> DataFrame:
    return quartiles.withColumn(
        "upper_fence", expr(_UPPER_FENCE.format(q1="q1", q3="q3"))
    )


def attach_upper_fence(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add ``upper_fence``, computed from each group's exact quartiles, and ``is_outlier``."""
    quartiles = exact_quantiles(df, by, value, {"q1": 0.25, "q3": 0.75})
    fences = materialize(
        _with_upper_fence(quartiles).select(*by, "upper_fence"), "fences"
    )
    is_outlier = coalesce(col(value) > col("upper_fence"), lit(False))
    return join_summary(df, fences, by, "left").withColumn("is_outlier", is_outlier)


def estimate_fences(
    df: DataFrame, by: Sequence[str], value: str, rank_error: float
) -> DataFrame:
    """Estimate each group's quartiles and upper fence, and count the values above the fence.

    The quartiles are within ``rank_error`` and the count is exact. Sketch results depend on merge
    order, so the fences are materialized before counting to keep them stable across task retries.
    """
    values = df.select(*by, value).filter(col(value).isNotNull())
    sketch = expr(sketch_quantiles_sql(quoted(value), QUARTILES.values(), rank_error))
    quartiles = values.groupBy(*by).agg(
        *[sketch[index].alias(name) for index, name in enumerate(QUARTILES)]
    )
    fences = materialize(_with_upper_fence(quartiles), "fences")
    counts = (
        join_summary(values, fences, by)
        .groupBy(*fences.columns)
        .agg(
            count("*").alias("value_count"),
            count_if(col(value) > col("upper_fence")).alias("outlier_count"),
        )
    )
    return counts.select(*by, "value_count", *QUARTILES, "upper_fence", "outlier_count")
