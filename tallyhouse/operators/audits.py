"""Data quality checks for keys and dates. Files enforce no constraints, so these find violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    to_json,
)

from tallyhouse.functions.aggregates import sum_if
from tallyhouse.functions.columns import quoted
from tallyhouse.functions.dates import month_start
from tallyhouse.operators.cleaning import deduplicate_with_counts
from tallyhouse.operators.joins import join_facts, missing_keys
from tallyhouse.operators.reshape import constant_rows, stack_columns, union_all
from tallyhouse.workspace import run_concurrently

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class PrimaryKey:
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references the column of the same name in ``parent``."""

    child: str
    column: str
    parent: str


def key_violations(tables: Tables, keys: Sequence[PrimaryKey]) -> DataFrame:
    """Return the primary key values that contain a null or are duplicated, as JSON with counts."""

    def find_violations(key: PrimaryKey) -> DataFrame:
        has_null = expr(
            " OR ".join(f"{quoted(column)} IS NULL" for column in key.columns)
        )
        key_json = to_json(struct(*key.columns), {"ignoreNullFields": "false"})
        return (
            deduplicate_with_counts(tables[key.table].select(*key.columns), "row_count")
            .filter(has_null | (col("row_count") > 1))
            .select(
                lit(key.table).alias("table_name"),
                key_json.alias("key_value"),
                has_null.alias("has_null"),
                "row_count",
            )
        )

    return union_all(map(find_violations, keys))


def summarize_key_violations(
    tables: Tables, keys: Sequence[PrimaryKey], violations: DataFrame
) -> DataFrame:
    """Return a pass/fail summary per table, from its row count and :func:`key_violations`."""
    row_counts = union_all(
        tables[key.table].agg(
            lit(key.table).alias("table_name"), count("*").alias("total_rows")
        )
        for key in keys
    )
    has_null = col("has_null")
    violation_counts = violations.groupBy("table_name").agg(
        sum_if("row_count", has_null).alias("null_key_rows"),
        count_if(~has_null).alias("repeated_keys"),
        sum_if(col("row_count") - 1, ~has_null).alias("surplus_rows"),
    )
    return (
        row_counts.join(violation_counts, "table_name", "left")
        .fillna(0)
        .withColumn("holds", expr("null_key_rows = 0 AND repeated_keys = 0"))
    )


def orphan_rows(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    """Return the rows with no matching parent, once per violated foreign key. Null keys are valid.

    The full row is preserved as a struct in a column named after its table.
    """

    def find_orphans(key: ForeignKey) -> DataFrame:
        child = tables[key.child]
        orphan_keys = missing_keys(child, tables[key.parent], key.column)
        return join_facts(child, orphan_keys, key.column, "left_semi").select(
            lit(key.child).alias("child_table"),
            lit(key.column).alias("child_column"),
            col(key.column).cast("string").alias("key_value"),
            struct(*child.columns).alias(key.child),
        )

    spark = tables[keys[0].child].sparkSession
    return union_all(
        run_concurrently(
            spark, {key: partial(find_orphans, key) for key in keys}
        ).values()
    )


def summarize_orphans(
    tables: Tables, keys: Sequence[ForeignKey], orphans: DataFrame
) -> DataFrame:
    """Return a pass/fail summary per foreign key, from child row counts and :func:`orphan_rows`."""
    row_counts = union_all(
        tables[key.child].agg(
            lit(key.child).alias("child_table"),
            lit(key.column).alias("child_column"),
            count("*").alias("total_rows"),
            count_if(isnull(key.column)).alias("null_rows"),
        )
        for key in keys
    )
    orphan_counts = orphans.groupBy("child_table", "child_column").agg(
        count("*").alias("orphan_rows"),
        count_distinct("key_value").alias("orphan_keys"),
    )
    return (
        row_counts.join(orphan_counts, ["child_table", "child_column"], "left")
        .fillna(0)
        .withColumn("holds", col("orphan_rows") == 0)
    )


def find_date_order_violations(
    df: DataFrame,
    date_column: str,
    not_before: Mapping[str, str],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return one row per input row and violated date order rule.

    ``not_before`` maps each rule name to the column that ``date_column`` must not precede.
    """
    rule_dates = df.select(
        *keep_columns,
        date_column,
        *[col(column).alias(rule) for rule, column in not_before.items()],
    )
    return stack_columns(
        rule_dates,
        list(not_before),
        [*keep_columns, date_column],
        name="rule_name",
        value="other_date",
    ).filter(col(date_column) < col("other_date"))


def period_coverage(
    df: DataFrame, columns: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Summarize each date column's coverage of a period: first and last date, days and months."""
    daily_counts = deduplicate_with_counts(
        stack_columns(df, columns, value="day").filter(
            col("day").between(start_date, end_date)
        )
    )
    coverage = daily_counts.groupBy("column_name").agg(
        F.sum("copies").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count("*").alias("days_covered"),
        count_distinct(month_start("day")).alias("months_covered"),
    )
    all_columns = constant_rows(df.sparkSession, column_name=columns)
    return all_columns.join(coverage, "column_name", "left").fillna(0)
