"""Reshaping DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.columns import quoted, quote_sql_string


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, adding a leading column ``label`` with the name of each row's source."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    *,
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` to long format, repeating ``id_columns`` on each row. Nulls are kept."""
    return df.unpivot(
        list(id_columns), [quoted(column) for column in columns], name, value
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str, str], Mapping[str, str]],
    *,
    name: str = "column_name",
) -> DataFrame:
    """Evaluate the SQL from ``build_aggregates(column, quoted_column)`` into one row per column.

    All columns are aggregated in one pass and only the result is unpivoted, so the input rows
    aren't multiplied and every column gets a row even when the table is empty.
    """

    def build_struct(column: str) -> str:
        fields = {
            name: quote_sql_string(column),
            **build_aggregates(column, quoted(column)),
        }
        return (
            "struct("
            + ", ".join(f"{sql} AS {alias}" for alias, sql in fields.items())
            + ")"
        )

    return df.selectExpr(
        f"array({', '.join(map(build_struct, columns))}) AS summary"
    ).selectExpr("inline(summary)")


def constant_rows(spark: SparkSession, **columns: Sequence[object]) -> DataFrame:
    """Create a small DataFrame of literals, so a report can include rows that have no data."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )
