"""Exact and approximate quantiles of groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. The exact
operator here finds the target ranks by iterative histogram refinement instead:

1. Bucket the values by their most significant bits and count them. Counts are aggregated before
   the shuffle, and the number of buckets per group is bounded regardless of group size.
2. Use cumulative counts to find the bucket containing each rank. The bucket's minimum and maximum
   often determine the quantile already, as with counts, prices and other low-precision values.
3. Otherwise rescan, keep only the values in those buckets, and split them into finer buckets.

At most three scans are needed, and the input rows are never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from tallyhouse.functions.columns import ColumnOrName, as_column, sql_double
from tallyhouse.functions.numbers import round_to_bits
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.reshape import stack_columns
from tallyhouse.workspace import materialize_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Number of significant bits shared by the values in a bucket. A double has 53, so each refinement
# splits a bucket into at most about a million sub-buckets.
COARSE_BITS, FINE_BITS, ALL_BITS = 13, 33, 53
# A bucket with at most this many rows is split directly into its distinct values.
SMALL_BUCKET_ROWS = 2**20

# The search state has one row per group and quantile: the bucket containing the target rank, the
# zero-based rank within that bucket, and the interpolation fraction towards the next value.
_TARGET = ("value_count", "_quantile", "_fraction")
_BUCKET = ("_bucket", "_size", "_low", "_high", "_next")

_VALUE_AT = """
    CASE WHEN {rank} = _size THEN _next
         WHEN {rank} = 0 OR _low = _high THEN _low
         WHEN {rank} = _size - 1 THEN _high END"""
_LOWER = _VALUE_AT.format(rank="_rank")
_UPPER = _VALUE_AT.format(rank="_rank + 1")
_QUANTILE_VALUE_SQL = f"""
    CASE WHEN _fraction = 0 OR {_LOWER} = {_UPPER} THEN {_LOWER}
         ELSE {_LOWER} + ({_UPPER} - {_LOWER}) * _fraction END AS _answer"""


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    *,
    interpolate: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Return ``value_count`` and an exact quantile column per entry of ``probabilities``, by group.

    With ``interpolate``, quantile p is interpolated at zero-based position p(n-1) in the sorted
    values. Otherwise it is the smallest value with at least a fraction p of the values at or below
    it. Nulls and NaN are ignored, and groups without values are omitted. ``weight`` names a
    frequency weight column, whose values must be at least 1.
    """
    state = _search_quantiles(
        _select_valid_values(df, by, value, weight),
        by,
        list(probabilities.values()),
        interpolate,
    )
    return state.groupBy(*by, "value_count").agg(
        *[
            expr(f"max(_answer) FILTER (WHERE _quantile = {index})").alias(name)
            for index, name in enumerate(probabilities)
        ]
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    *,
    interpolate: bool = True,
    weight: str | None = None,
) -> dict[str, dict[str, float | None]]:
    """Return exact quantiles of whole columns as a dict keyed by column, then by quantile name.

    Collects one row per column and quantile. All quantiles are ``None`` if a column has no values.
    """
    long_df = stack_columns(df, columns, [weight] if weight else [])
    by = ["column_name"]
    state = _search_quantiles(
        _select_valid_values(long_df, by, "value", weight),
        by,
        list(probabilities.values()),
        interpolate,
    )
    names = list(probabilities)
    result = {column: dict.fromkeys(probabilities) for column in columns}
    for column, index, quantile in state.select(
        "column_name", "_quantile", "_answer"
    ).collect():
        result[column][names[index]] = quantile
    return result


def sketch_quantiles_sql(
    value: str, probabilities: Iterable[float], rank_error: float
) -> str:
    """Build a SQL aggregate for approximate quantiles with rank error at most ``rank_error``.

    It returns observed values, using one pass and a sketch of bounded size. The sketch targets half
    the error, which allows for rank rounding when partial sketches are merged.
    """
    literals = ", ".join(map(sql_double, probabilities))
    return f"percentile_approx(double({value}), array({literals}), {math.ceil(2 / rank_error)})"


def _select_valid_values(
    df: DataFrame, by: Sequence[str], value: ColumnOrName, weight: str | None
) -> DataFrame:
    weights = as_column(weight) if weight else lit(1)
    values = df.select(
        *by, as_column(value).cast("double").alias("_value"), weights.alias("_rows")
    )
    return values.filter("_value IS NOT NULL AND NOT isnan(_value)")


def _search_quantiles(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    interpolate: bool,
) -> DataFrame:
    """Refine the search until ``_answer`` is resolved for every group and quantile."""

    def materialize_state(state: DataFrame) -> tuple[DataFrame, int]:
        """Return the materialized state and the row count of its largest unresolved bucket."""
        max_unresolved_size = expr("coalesce(max(IF(_answer IS NULL, _size, 0)), 0)")
        state, (row_count,) = materialize_with_metrics(
            state, "quantiles", max_unresolved_size
        )
        return state, row_count

    (state, unresolved_size), bits = (
        materialize_state(_start_search(values, by, probabilities, interpolate)),
        COARSE_BITS,
    )
    if unresolved_size > SMALL_BUCKET_ROWS:
        (state, unresolved_size), bits = (
            materialize_state(_refine_search(state, values, by, bits, FINE_BITS)),
            FINE_BITS,
        )
    return (
        _refine_search(state, values, by, bits, ALL_BITS) if unresolved_size else state
    )


def _bucket_of(bits: int) -> Column:
    return col("_value") if bits == ALL_BITS else round_to_bits("_value", bits)


def _histogram(values: DataFrame, keys: Sequence[str], bits: int) -> DataFrame:
    """Compute each bucket's size and bounds, the count ``_before`` it and the ``_next`` value."""
    buckets = values.groupBy(*keys, _bucket_of(bits).alias("_bucket")).agg(
        expr("sum(_rows) AS _size"),
        expr("min(_value) AS _low"),
        expr("max(_value) AS _high"),
    )
    window = Window.partitionBy(*keys).orderBy("_low")
    cumulative_count = F.sum("_size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets.withColumns(
        {"_before": cumulative_count - col("_size"), "_next": lead("_low").over(window)}
    )


def _target_sql(index: int, probability: float, interpolate: bool) -> str:
    """Build SQL for a quantile's rank and fraction, using integer arithmetic so 7% of 100 is 7."""
    if not 0 <= probability <= 1:
        raise ValueError(
            f"a quantile's share must lie between 0 and 1, not {probability}"
        )
    numerator, denominator = (
        Fraction(probability).limit_denominator(1_000_000).as_integer_ratio()
    )
    if interpolate:
        scaled = f"({numerator} * (value_count - 1))"
        rank = f"{scaled} div {denominator}"
        fraction = f"pmod({scaled}, {denominator}) / {denominator}"
    else:
        rank = f"greatest({numerator} * value_count - 1, 0) div {denominator}"
        fraction = "0D"
    return f"struct({index} AS _quantile, {rank} AS _rank, {fraction} AS _fraction)"


def _start_search(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    interpolate: bool,
) -> DataFrame:
    targets = ", ".join(
        _target_sql(i, p, interpolate) for i, p in enumerate(probabilities)
    )
    buckets = _histogram(values, by, COARSE_BITS).withColumn(
        "value_count", F.sum("_size").over(Window.partitionBy(*by))
    )
    return _locate(buckets.selectExpr("*", f"inline(array({targets}))"), by)


def _refine_search(
    state: DataFrame, values: DataFrame, by: Sequence[str], bits: int, finer_bits: int
) -> DataFrame:
    """Split each unresolved quantile's bucket into finer buckets and locate its rank again."""
    unresolved = state.filter("_answer IS NULL").withColumnRenamed("_next", "_beyond")
    candidates = join_summary(
        values.withColumn("_bucket", _bucket_of(bits)), unresolved, [*by, "_bucket"]
    ).filter("_value BETWEEN _low AND _high")
    buckets = _histogram(candidates, [*by, *_TARGET, "_rank", "_beyond"], finer_bits)
    refined = _locate(buckets.withColumn("_next", coalesce("_next", "_beyond")), by)
    return refined.unionByName(state.filter("_answer IS NOT NULL"))


def _locate(buckets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the bucket containing each rank, and set ``_answer`` if its bounds determine it."""
    return (
        buckets.filter("_rank >= _before AND _rank < _before + _size")
        .selectExpr(*by, *_TARGET, *_BUCKET, "_rank - _before AS _rank")
        .selectExpr("*", _QUANTILE_VALUE_SQL)
    )
