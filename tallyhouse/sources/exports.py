"""Export a stored table as a directory of plain Parquet or CSV files for other tools to read."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from tallyhouse.sources.csv_dialect import Dialect
from tallyhouse.sources.csv_files import read_exported_csv
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.workspace import run_concurrently

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")
# Comma-separated with CRLF line endings, as in RFC 4180.
INTERCHANGE_DIALECT = Dialect(line_end="\r\n")


@dataclass(frozen=True)
class Export:
    """An export's output ``folder``, the ``rows`` read back from it, and its row counts."""

    folder: str
    rows: DataFrame
    stored_rows: int
    exported_rows: int


def _control_totals() -> list[Column]:
    """Return aggregate expressions for the row count and an order-independent checksum."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20)")
    return [count("*").alias("rows"), F.sum(row_hash).cast("string").alias("hashes")]


def _export(
    table: DataFrame, target: VersionedTable, file_format: str, dialect: Dialect
) -> Export:
    spark = table.sparkSession
    source_totals = Observation()
    observed_df = table.observe(source_totals, *_control_totals())
    with target.next_snapshot(table.schema) as snapshot_dir:
        if file_format == "csv":
            dialect.write(observed_df, snapshot_dir)
            exported_df = read_exported_csv(spark, snapshot_dir, table.schema, dialect)
        else:
            observed_df.write.parquet(snapshot_dir)
            exported_df = spark.read.schema(table.schema).parquet(snapshot_dir)
        export_totals = exported_df.agg(*_control_totals()).first().asDict()
        log.info(
            "%s holds %d of %d stored rows",
            snapshot_dir,
            export_totals["rows"],
            source_totals.get["rows"],
        )
        if export_totals != source_totals.get:
            raise RuntimeError(
                f"{snapshot_dir} doesn't give back the rows that were written to it"
            )
    return Export(
        snapshot_dir, exported_df, source_totals.get["rows"], export_totals["rows"]
    )


def export_table(
    table: VersionedTable,
    output_dir: str,
    formats: Sequence[str] = FORMATS,
    dialect: Dialect = INTERCHANGE_DIALECT,
    *,
    keep_order: bool = False,
) -> dict[str, Export]:
    """Export the current snapshot in each format, then read it back to verify count and checksum.

    Each export is a new numbered directory under ``<output_dir>/<format>`` that any tool can read.
    After verification, the ``_CURRENT`` pointer file beside it is updated. The previous export is
    retained for active readers until its owner expires it. Rows are shuffled only if ``keep_order``
    is set, to preserve the row order of the snapshot's files.
    """
    if unsupported_formats := set(formats) - set(FORMATS):
        raise ValueError(f"cannot export as {', '.join(sorted(unsupported_formats))}")
    df = table.read()
    if keep_order:
        # Spark reads the largest files first, so sort to restore file name order.
        df = df.orderBy("_metadata.file_path", "_metadata.row_index")
    targets = {
        fmt: VersionedTable(table.spark, f"{output_dir}/{fmt}") for fmt in formats
    }
    jobs = {fmt: partial(_export, df, targets[fmt], fmt, dialect) for fmt in formats}
    return run_concurrently(table.spark, jobs)
