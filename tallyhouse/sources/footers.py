"""Validate that Parquet files have the declared columns, since Spark reads missing ones as null."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import as_column
from tallyhouse.operators.reshape import constant_rows
from tallyhouse.sources import files
from tallyhouse.workspace import ship_library

# Up to this many footers are read on the driver, which is faster than launching tasks.
_MAX_DRIVER_FILES = 32

# Spark's metadata key for a column's default value in files written before the column was added.
_DEFAULT_KEY = "EXISTS_DEFAULT"
# Per-type values that never occur in exports: Unicode noncharacters and arbitrary extreme values.
_MISSING_COLUMN_SENTINELS = {
    "string": r"'\uFFFFabsent\uFFFF'",
    "int": "-2147480021",
    "bigint": "-9223372036854770021L",
    "double": "-1.7976931348620021E308D",
    "date": "DATE '0021-03-07'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0021-03-07 01:02:03.000021'",
}


def _require_file_columns(
    path: str, actual: Iterable[str], required: Sequence[str]
) -> None:
    present = {name.lower() for name in actual}
    if missing := [name for name in required if name.lower() not in present]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def _check_on_driver(
    spark: SparkSession, uris: Iterable[str], required: Sequence[str]
) -> None:
    paths = list(map(unquote, uris))
    with ThreadPoolExecutor(_MAX_DRIVER_FILES) as pool:
        for path, actual in zip(
            paths, pool.map(partial(files.parquet_columns, spark), paths)
        ):
            _require_file_columns(path, actual, required)


def _check_in_tasks(uris_df: DataFrame, schema: StructType) -> DataFrame:
    """Return an empty DataFrame of ``schema`` that fails on evaluation if a file lacks a column."""
    ship_library(uris_df.sparkSession)

    def validate_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in map(unquote, batch[0].to_pylist()):
                with files.open_in_task(path) as stream:
                    _require_file_columns(
                        path, pq.read_schema(stream).names, schema.names
                    )
        yield from ()

    return uris_df.mapInArrow(validate_footers, schema)


def require_columns(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise an error naming the columns missing from an input file."""
    spark, uris = df.sparkSession, df.inputFiles()
    if len(uris) > _MAX_DRIVER_FILES and files.tasks_can_open(spark, unquote(uris[0])):
        _check_in_tasks(constant_rows(spark, uri=uris), df.schema).collect()
    else:
        _check_on_driver(spark, uris, df.columns)
    return df


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return ``schema`` with sentinel defaults, which the reader fills in for missing columns."""
    sentinel_schema = StructType()
    for field in schema:
        if not (
            sentinel := _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
        ):
            raise TypeError(
                f"the type of {field.name} has no value to spare for its absence"
            )
        sentinel_schema.add(
            field.name, field.dataType, metadata={_DEFAULT_KEY: sentinel}
        )
    return sentinel_schema


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Fail the scan on the first row of any file that is missing a column.

    ``df`` must be read with a schema from :func:`with_sentinel_defaults`. The check runs inside
    Spark's own scan, so it works in streaming queries and on any file system, needs no extra reads,
    and fails a batch before any of it is committed.
    """
    sentinels = {field.name: expr(field.metadata[_DEFAULT_KEY]) for field in df.schema}
    missing = concat_ws(
        ", ", *(when(as_column(c) == sentinels[c], c) for c in sentinels)
    )
    error_message = concat("_metadata.file_path", lit(" lacks the columns "), missing)
    has_missing = (col("_metadata.row_index") == 0) & (missing != "")
    validated_df = df.filter(
        when(has_missing, raise_error(error_message)).otherwise(True)
    )
    # observe() blocks pushdown of downstream filters, which could drop a file's first row.
    observed_df = validated_df.observe("arrivals", count("*").alias("rows"))
    # coalesce() strips the default value metadata, which would otherwise be written to the output.
    return observed_df.select(*(coalesce(as_column(c)).alias(c) for c in sentinels))
