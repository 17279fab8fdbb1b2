"""File layouts that use partition pruning and data skipping in place of database indexes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_set, lit, pmod, xxhash64

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.crosstab import Crosstab
from tallyhouse.operators.ordering import repartition_by_balanced_range
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources import files
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.workspace import estimated_bytes

BUCKET_BYTES = 128 * 2**20
MIN_BUCKETS, MAX_BUCKETS = 16, 65_536
MAX_LISTED_KEYS = 1000

# The partition column name encodes the key and bucket count, so readers always match the writer.
_BUCKET_COLUMN_PATTERN = re.compile(r"(?P<key>.+)_bucket_of_(?P<buckets>\d+)")
_COLUMN_GROUP_PREFIX = "columns-"


def _bucket(key: Column, buckets: int) -> Column:
    return pmod(xxhash64(key), lit(buckets))


def _range_partition_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    return repartition_by_balanced_range(df, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def publish_bucketed(
    df: DataFrame,
    table: VersionedTable,
    key: str,
    buckets: int | None = None,
    tag: str | None = None,
) -> None:
    """Publish ``df`` hash-bucketed and sorted by ``key``, for use with :func:`lookup_by_key`.

    A lookup reads one bucket directory. Its files hold consecutive key ranges, so min/max
    statistics skip those without the key. By default, the bucket count scales with the data size.
    """
    buckets = buckets or min(
        max(estimated_bytes(df) // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS
    )
    bucket_col = f"{key}_bucket_of_{buckets}"
    bucketed_df = df.withColumn(bucket_col, _bucket(col(key), buckets))
    table.publish(
        _range_partition_and_sort(bucketed_df, bucket_col, key),
        partition_by=[bucket_col],
        tag=tag,
    )


def _parse_bucket_layout(bucketed_df: DataFrame) -> re.Match[str]:
    if layout := _BUCKET_COLUMN_PATTERN.fullmatch(bucketed_df.columns[-1]):
        return layout
    raise ValueError("the table isn't organised by a key")


def lookup_by_key(table: VersionedTable, value: object) -> DataFrame:
    """Return the rows whose key is ``value`` from a table written by :func:`publish_bucketed`."""
    bucketed_df = table.read()
    layout = _parse_bucket_layout(bucketed_df)
    lookup_key = lit(value).cast(bucketed_df.schema[layout["key"]].dataType)
    in_bucket = col(layout.string) == _bucket(lookup_key, int(layout["buckets"]))
    return bucketed_df.filter(in_bucket & (col(layout["key"]) == lookup_key)).drop(
        layout.string
    )


def prune_buckets(bucketed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prune a :func:`publish_bucketed` table to a superset of the rows matching ``keys_df``.

    Only the buckets for those keys are read. Within them, min/max statistics skip data using an
    IN filter when there are few keys, and a range filter otherwise.
    """
    layout = _parse_bucket_layout(bucketed_df)
    key = col(layout["key"])
    bucket_set = collect_set(_bucket(key, int(layout["buckets"])))
    bucket_ids, min_key, max_key = keys_df.agg(
        bucket_set, F.min(key), F.max(key)
    ).first()
    keys = [
        value for (value,) in keys_df.select(key).distinct().take(MAX_LISTED_KEYS + 1)
    ]
    key_filter = (
        key.isin(keys)
        if len(keys) <= MAX_LISTED_KEYS
        else key.between(min_key, max_key)
    )
    return bucketed_df.filter(col(layout.string).isin(bucket_ids) & key_filter).drop(
        layout.string
    )


def publish_sorted(df: DataFrame, table: VersionedTable, *columns: str) -> DataFrame:
    """Publish ``df`` sorted by ``columns`` (ascending, nulls last) across files in name order.

    Filters on the first column can skip files using min/max statistics. A skewed value is spread
    across adjacent files instead of producing one oversized file.
    """
    return table.publish(_range_partition_and_sort(df, *map(asc_nulls_last, columns)))


def publish_wide(crosstab: Crosstab, table: VersionedTable) -> None:
    """Publish a crosstab in wide format as one snapshot with a Parquet table per column group.

    An accompanying ``labels`` table maps each label to its column group and position.
    """
    with table.next_snapshot(crosstab.labels.schema) as snapshot_dir:
        crosstab.labels.write.parquet(f"{snapshot_dir}/labels")
        for group_id, group_df in enumerate(crosstab.wide_groups()):
            group_df.write.parquet(
                f"{snapshot_dir}/{_COLUMN_GROUP_PREFIX}{group_id:06d}"
            )


def read_wide(table: VersionedTable) -> Iterator[DataFrame]:
    """Yield the column groups written by :func:`publish_wide`, in order."""
    snapshot_dir = table.current_folder()
    for name in files.child_names(table.spark, snapshot_dir):
        if name.startswith(_COLUMN_GROUP_PREFIX):
            yield table.spark.read.parquet(f"{snapshot_dir}/{name}")


def read_wide_cells(table: VersionedTable, value_col: str) -> DataFrame:
    """Unpivot all column groups to long format, dropping null cells and restoring their labels."""
    labels_df = table.spark.read.parquet(f"{table.current_folder()}/labels")

    def unpivot(group_id: int, group_df: DataFrame) -> DataFrame:
        row_key, *columns = map(quoted, group_df.columns)
        explode_expr = (
            f"posexplode(array({', '.join(columns)})) AS (place, {quoted(value_col)})"
        )
        return group_df.selectExpr(
            row_key, f"{group_id}L AS column_group", explode_expr
        )

    long_df = union_all(starmap(unpivot, enumerate(read_wide(table)))).dropna(
        subset=value_col
    )
    labelled_df = long_df.join(labels_df, ["column_group", "place"])
    return labelled_df.select(long_df.columns[0], labels_df.columns[0], value_col)


def filter_to_period(
    df: DataFrame, time_col: str, year_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Filter a year-partitioned table to ``time_col`` between ``start`` and ``end``, inclusive.

    Spark doesn't know that ``year_col`` is derived from ``time_col``, so partition pruning needs
    an explicit year predicate.
    """
    return df.filter(
        col(year_col).between(start.year, end.year)
        & col(time_col).between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )
