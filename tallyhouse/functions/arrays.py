"""Expressions for tag arrays. A null array is treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_size, coalesce, lit

from tallyhouse.functions.columns import ColumnOrName


def has_tag(tags: ColumnOrName, tag: str) -> Column:
    """Check whether the array contains ``tag``. Never returns null, so it is safe to negate."""
    return coalesce(array_contains(tags, tag), lit(False))


def tag_count(tags: ColumnOrName) -> Column:
    return coalesce(array_size(tags), lit(0))
