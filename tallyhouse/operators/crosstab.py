"""Cross-tabulations with any number of row and column labels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
)

from tallyhouse.functions.columns import quoted, quote_sql_string
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.workspace import materialize, shuffle_partitions

# Query planning time and Parquet writer memory grow with the number of columns.
GROUP_WIDTH = 500


@dataclass(frozen=True)
class Crosstab:
    """A dense cross-tabulation of a long-format table, with null for missing cells.

    ``cells`` has at most one ``value`` per non-null ``row`` and string ``column``, and should be
    materialized. The wide format is always split into groups of up to ``width`` columns, sorted by
    label, so the layout is the same regardless of the number of labels.
    """

    cells: DataFrame
    row: str
    column: str
    value: str
    width: int = GROUP_WIDTH

    def long(self) -> DataFrame:
        """Return one row for every combination of row label and column label.

        To scale the cross join, column labels are hashed into buckets and each row label is
        replicated to every bucket.
        """
        num_buckets = shuffle_partitions(self.cells.sparkSession)
        rows, columns = (
            self.cells.select(name).distinct() for name in (self.row, self.column)
        )
        all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))
        column_bucket = pmod(F.hash(self.column), lit(num_buckets))
        grid = (
            rows.withColumn("_strip", all_buckets)
            .repartition(num_buckets, "_strip")
            .join(columns.withColumn("_strip", column_bucket).hint("merge"), "_strip")
        )
        return grid.drop("_strip").join(self.cells, [self.row, self.column], "left")

    @cached_property
    def labels(self) -> DataFrame:
        """Column labels with their zero-based ``column_group`` and index within it (``place``)."""
        distinct = self.cells.select(self.column).distinct()
        numbered = with_running_totals(distinct, [], [self.column], {"_number": lit(1)})
        label_positions = numbered.selectExpr(
            self.column,
            f"(_number - 1) div {self.width} AS column_group",
            f"int((_number - 1) % {self.width}) AS place",
        )
        return materialize(label_positions, "labels")

    def wide_groups(self) -> Iterator[DataFrame]:
        """Yield a pivoted DataFrame per column group, with all row labels and one column per label.

        There is always at least one group, and only one group's labels are collected at a time.
        Column names that would collide within a group get trailing underscores.
        """
        grouped = join_summary(self.cells, self.labels, [self.column])
        value_map = map_from_entries(collect_list(struct(self.column, self.value)))
        row_maps = grouped.groupBy("column_group", self.row).agg(
            value_map.alias("_cells")
        )
        # Sort by group so that file statistics allow data skipping when reading a single group.
        row_maps = materialize(row_maps.orderBy("column_group", self.row), "strips")
        rows = materialize(self.cells.select(self.row).distinct(), "rows")
        (last_group,) = self.labels.agg(F.max("column_group")).first()
        for group in range((last_group or 0) + 1):
            in_group = col("column_group") == group
            labels = [
                row[0]
                for row in self.labels.filter(in_group).orderBy("place").collect()
            ]
            exprs = [
                f"_cells[{quote_sql_string(label)}] AS {quoted(header)}"
                for label, header in zip(labels, self._headers(labels))
            ]
            yield rows.join(row_maps.filter(in_group), self.row, "left").selectExpr(
                self.row, *exprs
            )

    def _headers(self, labels: Iterable[str]) -> Iterator[str]:
        used_names = {"", self.row.lower()}
        for header in labels:
            while header.lower() in used_names:
                header += "_"
            used_names.add(header.lower())
            yield header
