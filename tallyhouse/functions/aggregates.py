"""Conditional aggregates and share-of-total expressions."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, try_divide, when

from tallyhouse.functions.columns import ColumnOrName, as_column


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_if(value: ColumnOrName, condition: Column) -> Column:
    """Return the sum over rows matching ``condition``, or 0 if none match."""
    return total(when(condition, as_column(value)))


def mean_if(value: ColumnOrName, condition: Column) -> Column:
    """Return the mean over rows matching ``condition``, or null if none match."""
    return avg(when(condition, as_column(value)))


def sum_over_partition(value: ColumnOrName, *partition_cols: str) -> Column:
    """Sum ``value`` over a window partitioned by ``partition_cols``.

    Each window partition runs in a single task, so use this on small aggregates, not fact tables.
    """
    return F.sum(value).over(Window.partitionBy(*partition_cols))


def share_of_partition(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return a summary row's share of :func:`sum_over_partition`, or null if that sum is zero."""
    return try_divide(value, sum_over_partition(value, *partition_cols))
