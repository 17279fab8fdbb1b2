"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.csv import WriteOptions, write_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS, table_path

# Disable AQE coalescing so small test data spans multiple partitions, as large data would.
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
OPAQUE_SCHEME = "opaque"


def only_for_spark(path: Path | str) -> str:
    """Convert a local path to a ViewFs URI that Spark can open but PyArrow cannot."""
    return f"viewfs://{OPAQUE_SCHEME}/files{path}"


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_raw_table(
    spark: SparkSession, name: str, rows: Iterable[dict], **defaults
) -> DataFrame:
    """Create a small raw table from dicts; omitted columns use ``defaults`` or are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    records = [{**defaults, **row} for row in rows]
    assert all(set(row) <= set(columns) for row in records)
    return make_df(
        spark,
        SCHEMAS[name],
        [[row.get(column) for column in columns] for row in records],
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the raw tables in ``data_dir``, reading NaN as null."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            columns = ", ".join(
                (
                    f"if(isnan({field.name}), NULL, {field.name}) AS {field.name}"
                    if pa.types.is_floating(field.type)
                    else field.name
                )
                for field in pq.read_schema(path)
            )
            connection.execute(f"CREATE VIEW {name} AS SELECT {columns} FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def export_csv(sql: str, data_dir: str, path: Path, separator: str = ",") -> None:
    """Write a query result to a single CSV file with a header."""
    path.parent.mkdir(exist_ok=True)
    write_csv(run_sql(sql, data_dir), path, WriteOptions(delimiter=separator))


def _sort_key(row: Sequence[object]) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence[object]]
) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows {actual_rows[:3]}, not {len(expected_rows)} {expected_rows[:3]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def _normalize_type(arrow_type: pa.DataType) -> str:
    return "list" if pa.types.is_list(arrow_type) else str(arrow_type)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    assert_rows(actual, collect_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df: DataFrame) -> int:
    """Execute a shuffle-free query and return the number of rows read by its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
