"""Grouping the long tail of a categorical column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.functions.aggregates import sum_over_partition
from tallyhouse.functions.numbers import label_bins, percent
from tallyhouse.operators.joins import join_summary
from tallyhouse.workspace import materialize


@dataclass(frozen=True)
class Tiers:
    """Frequency tiers: the maximum row count per tier name, and ``top`` for anything larger."""

    most_rows: Mapping[str, int]
    top: str

    @property
    def bottom(self) -> str:
        return min(self.most_rows, key=self.most_rows.get)


def value_counts(
    df: DataFrame, column: str, count_column: str = "row_count"
) -> DataFrame:
    """Count the occurrences of each non-null value."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_column))
    )


def frequency_tiers(df: DataFrame, column: str, tiers: Tiers) -> DataFrame:
    """Return the ``row_count``, ``tier`` and reporting ``segment`` of each category.

    Each top-tier category is its own segment; smaller ones are grouped under their tier's name.
    """
    segment = when(col("tier") == tiers.top, col(column)).otherwise(col("tier"))
    return (
        value_counts(df, column)
        .withColumn("tier", label_bins("row_count", tiers.most_rows, tiers.top))
        .withColumn("segment", segment)
    )


def attach_segment(
    df: DataFrame, column: str, tiers: Tiers, exempt: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``segment``; nulls and ``exempt`` values pass through unchanged.

    The bottom tier is the default, which keeps the long tail out of the lookup table.
    """
    is_exempt = col(column).isNull() | col(column).isin(list(exempt))
    upper_tiers = frequency_tiers(df.filter(~is_exempt), column, tiers).filter(
        col("tier") != tiers.bottom
    )
    segments = materialize(upper_tiers.select(column, "segment"), "segments")
    labelled = join_summary(df, segments, [column], "left")
    segment = when(is_exempt, col(column)).otherwise(
        coalesce("segment", lit(tiers.bottom))
    )
    return labelled.select(*df.columns, segment.alias("segment"))


def merge_rare_categories(
    counts: DataFrame,
    group_columns: Sequence[str],
    category_column: str,
    count_column: str,
    min_percent: float = 5,
    other_label: str = "other",
) -> DataFrame:
    """Merge the categories below ``min_percent`` of their group, and add a ``percent`` column.

    ``counts`` is an aggregate with one row per group and category.
    """
    is_rare = col(count_column) * 100 < col("_total") * min_percent
    return (
        counts.withColumn("_total", sum_over_partition(count_column, *group_columns))
        .groupBy(
            *group_columns,
            when(is_rare, other_label)
            .otherwise(col(category_column))
            .alias(category_column),
        )
        .agg(
            F.sum(count_column).alias(count_column),
            percent(F.sum(count_column), F.max("_total")).alias("percent"),
        )
    )
