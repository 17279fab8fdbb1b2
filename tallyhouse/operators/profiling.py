"""Data profiling: missing values, numeric ranges, categorical values and duplicate rows.

Each function takes a mapping of table names to DataFrames and profiles them all in one job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    bround,
    col,
    collect_list,
    count,
    sort_array,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from tallyhouse.functions.columns import quoted, quote_sql_string
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.cleaning import (
    deduplicate_with_counts,
    nans_to_nulls,
    nested_nans_to_nulls,
)
from tallyhouse.operators.quantiles import QUARTILES, exact_quantiles
from tallyhouse.operators.reshape import (
    constant_rows,
    stack_columns,
    summarize_columns,
    union_labelled,
)
from tallyhouse.workspace import run_concurrently

Tables = Mapping[str, DataFrame]

# Table name under which the studies store the result of ``review``.
REVIEW = "input_review"

_COLUMN_KEY = ["table_name", "column_name"]


def missing_values(tables: Tables, weight: str | None = None) -> DataFrame:
    """Return each column's data type and its count of null or NaN values.

    ``weight`` names a frequency weight column.
    """
    weight_sql = quoted(weight) if weight else "1"

    def count_missing(df: DataFrame) -> DataFrame:
        types = {name: dtype for name, dtype in df.dtypes if name != weight}
        return summarize_columns(
            nans_to_nulls(df),
            list(types),
            lambda name, value: {
                "data_type": quote_sql_string(types[name]),
                "row_count": f"coalesce(sum({weight_sql}), 0)",
                "missing_count": f"coalesce(sum(IF({value} IS NULL, {weight_sql}, 0)), 0)",
            },
        )

    counts = union_labelled(
        {name: count_missing(df) for name, df in tables.items()}, "table_name"
    )
    return counts.withColumn(
        "missing_percent", bround(percent("missing_count", "row_count"), 2)
    )


def _compute_summary_stats(long_df: DataFrame, weight: str | None) -> DataFrame:
    """Compute the mean, sample standard deviation, minimum and maximum of each column."""
    value = col("value")
    mean = avg("value")
    std = stddev_samp("value")
    if weight:
        weights = when(value.isNotNull(), col(weight))
        mean = F.sum(weights * value) / F.sum(weights)
        # One row per column, so it is safe to broadcast.
        means = broadcast(long_df.groupBy(*_COLUMN_KEY).agg(mean.alias("_mean")))
        long_df = long_df.join(means, _COLUMN_KEY)
        sq_diffs = weights * (value - col("_mean")) ** 2
        std = sqrt(try_divide(F.sum(sq_diffs), F.sum(weights) - 1))
    return long_df.groupBy(*_COLUMN_KEY).agg(
        mean.alias("mean"),
        std.alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def numeric_ranges(tables: Tables, weight: str | None = None) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column."""
    numeric_tables = _select_columns_by_type(tables, NumericType, "double", weight)
    long_df = nans_to_nulls(_cells(numeric_tables, "double", weight))
    quartiles = exact_quantiles(long_df, _COLUMN_KEY, "value", QUARTILES, weight=weight)
    numeric_tables = {
        name: df.drop(weight or "") for name, df in numeric_tables.items()
    }
    all_columns = constant_rows(
        long_df.sparkSession,
        table_name=[name for name, df in numeric_tables.items() for _ in df.columns],
        column_name=[column for df in numeric_tables.values() for column in df.columns],
    )
    return (
        all_columns.join(_compute_summary_stats(long_df, weight), _COLUMN_KEY, "left")
        .join(quartiles, _COLUMN_KEY, "left")
        .fillna(0, ["value_count"])
        .select(
            *_COLUMN_KEY,
            "value_count",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def category_values(tables: Tables, max_distinct: int = 15) -> DataFrame:
    """Return value counts for string columns with at most ``max_distinct`` distinct values.

    Null is listed but doesn't count towards the limit. An approximate distinct count first drops
    high-cardinality columns such as names and IDs to avoid shuffling their values. It can't drop a
    low-cardinality column: each value fills at most one sketch register, which keeps the estimate
    far below the cutoff.
    """
    string_tables = _select_columns_by_type(tables, StringType, "string")
    cardinalities = {
        name: summarize_columns(
            df,
            df.columns,
            lambda _, value: {"estimate": f"approx_count_distinct({value}, 0.1)"},
        )
        for name, df in string_tables.items()
        if df.columns
    }
    if cardinalities:
        estimates = union_labelled(cardinalities, "table_name")
        for table, column, _ in estimates.filter(
            col("estimate") > 4 * max_distinct
        ).collect():
            string_tables[table] = string_tables[table].drop(column)
    distinct_count = count("value").over(Window.partitionBy(*_COLUMN_KEY))
    return (
        deduplicate_with_counts(_cells(string_tables, "string"), "row_count")
        .withColumn("_distinct", distinct_count)
        .filter(col("_distinct") <= max_distinct)
        .drop("_distinct")
    )


def duplicate_rows(tables: Tables, weight: str | None = None) -> DataFrame:
    """Count duplicate rows per table, excluding the first occurrence of each row."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        copies = (F.sum(weight) if weight else count("*")).alias("_copies")
        columns = [quoted(name) for name in df.columns if name != weight]
        distinct = nested_nans_to_nulls(df).groupBy(*columns).agg(copies)
        return distinct.selectExpr(
            "coalesce(sum(_copies), 0) AS row_count",
            "count(*) AS distinct_rows",
            "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
        )

    return union_labelled(
        {name: count_duplicates(df) for name, df in tables.items()}, "table_name"
    )


def review(tables: Tables, weight: str | None = None) -> DataFrame:
    """Combine all four profiles into one row per ``input_name`` and column.

    Columns named ``id`` get no numeric statistics. ``categories`` holds the sorted values of a
    low-cardinality string column, and is null otherwise.
    """
    tables_without_id = {name: df.drop("id") for name, df in tables.items()}
    ranges, values = run_concurrently(
        next(iter(tables.values())).sparkSession,
        {
            "ranges": lambda: numeric_ranges(tables_without_id, weight).drop(
                "value_count"
            ),
            "values": lambda: category_values(tables),
        },
    ).values()
    categories = values.groupBy(*_COLUMN_KEY).agg(
        sort_array(collect_list("value")).alias("values")
    )
    is_empty_string_col = (col("data_type") == "string") & (col("row_count") == 0)
    return (
        missing_values(tables, weight)
        .join(duplicate_rows(tables, weight).drop("row_count"), "table_name")
        .join(ranges, _COLUMN_KEY, "left")
        .join(categories, _COLUMN_KEY, "left")
        .select(
            col("table_name").alias("input_name"),
            *("column_name", "data_type", "row_count", "duplicate_rows"),
            *("missing_count", "missing_percent", *ranges.drop(*_COLUMN_KEY).columns),
            when(is_empty_string_col, array())
            .otherwise(col("values"))
            .alias("categories"),
        )
    )


def _select_columns_by_type(
    tables: Tables, data_type: type[DataType], cast_to: str, weight: str | None = None
) -> dict[str, DataFrame]:
    """Select each table's ``data_type`` columns, casting all except ``weight`` to ``cast_to``."""

    def select_and_cast(df: DataFrame) -> DataFrame:
        names = [
            field.name for field in df.schema if isinstance(field.dataType, data_type)
        ]
        types = {
            quoted(name): "bigint" if name == weight else cast_to for name in names
        }
        return df.selectExpr(
            *[f"CAST({name} AS {types[name]}) AS {name}" for name in types]
        )

    return {name: select_and_cast(df) for name, df in tables.items()}


def _cells(tables: Tables, value_type: str, weight: str | None = None) -> DataFrame:
    """Unpivot and union the tables, keeping ``weight``. Tables with no value columns add no rows."""
    id_columns = [weight] if weight else []

    def unpivot(df: DataFrame) -> DataFrame:
        if columns := [name for name in df.columns if name != weight]:
            return stack_columns(df, columns, id_columns)
        placeholder = df.selectExpr(
            *id_columns, "'' AS column_name", f"{value_type}(NULL) AS value"
        )
        return placeholder.filter("false")

    return union_labelled(
        {name: unpivot(df) for name, df in tables.items()}, "table_name"
    )
