"""Rankings, running totals and row numbers over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from tallyhouse.functions.aggregates import total, sum_over_partition
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.workspace import materialize, shuffle_partitions

LINES_PER_BLOCK = 65_536


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a one-based ``position`` as the first column.

    Each task keeps only its local top ``k`` rows, and only the global top ``k`` are numbered.
    """
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def repartition_by_balanced_range(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition by ``order`` into evenly sized partitions.

    Ties are broken by input partition ID, so a hot value is spread across adjacent partitions.
    Unlike a random salt, the partition ID is stable across task retries.
    """
    salted = df.withColumn("_origin", spark_partition_id())
    return salted.repartitionByRange(*order, "_origin").drop("_origin")


def _sum_preceding(value: str, by: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each of ``sums``.

    Rows are grouped on ``by`` and sorted on ``order``. Nulls count as zero, and tied rows
    accumulate one at a time in arbitrary order. A plain window would process each group in a single
    task. Instead, rows are range-partitioned, and each partition's local running total is offset
    by the group's total from the preceding partitions.
    """
    partitioned = materialize(
        repartition_by_balanced_range(df, *by, *order).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )
    partition_key = [*by, "_slice"]
    partition_totals = partitioned.groupBy(*partition_key).agg(
        *[total(value).alias(name) for name, value in sums.items()]
    )
    offsets = partition_totals.select(
        *partition_key,
        *[_sum_preceding(name, by, "_slice").alias(f"_before_{name}") for name in sums],
        *[sum_over_partition(name, *by).alias(f"{name}_total") for name in sums],
    )
    window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning N IDs into N tasks would give some tasks several and leave a third empty.
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    )
    local_totals = repartitioned.withColumns(
        {
            name: coalesce(F.sum(value).over(window), lit(0))
            for name, value in sums.items()
        }
    )
    return join_null_safe(local_totals, offsets, partition_key).select(
        *df.columns,
        *[(col(f"_before_{name}") + col(name)).alias(name) for name in sums],
        *[f"{name}_total" for name in sums],
    )


def count_preceding_rows(
    df: DataFrame, by: Sequence[str], position: str, name: str
) -> DataFrame:
    """Add a column ``name`` counting the rows in the same group with a smaller line number.

    ``position`` is a unique line number. Rows are ranked within blocks of consecutive lines, which
    bounds the size of each sort, then offset by the group's row count in the preceding blocks.
    """
    with_block_id = df.withColumn("_block", expr(f"{position} div {LINES_PER_BLOCK}"))
    block_key = [*by, "_block"]
    offsets = (
        with_block_id.groupBy(*block_key)
        .count()
        .select(*block_key, _sum_preceding("count", by, "_block").alias("_before"))
        .filter("_before > 0")
    )
    rank = row_number().over(Window.partitionBy(*block_key).orderBy(position))
    joined = join_null_safe(
        with_block_id.withColumn("_rank", rank), offsets, block_key, "left"
    )
    preceding_count = coalesce("_before", lit(0)) + col("_rank") - 1
    return joined.withColumn(name, preceding_count).drop("_block", "_rank", "_before")
