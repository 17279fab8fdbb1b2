"""Jobs for loading exports with schema inference and profiling arbitrary tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import profiling
from tallyhouse.operators.reshape import union_labelled
from tallyhouse.sources.csv_dialect import DEFAULT_DIALECT, Dialect
from tallyhouse.sources.csv_files import infer_types, read_csv_as_strings
from tallyhouse.sources.versioned import publish, publish_all
from tallyhouse.workspace import run_concurrently


def load_exports_with_inferred_schema(
    spark: SparkSession,
    exports: Mapping[str, str],
    output_dir: str,
    prefix: str = "",
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Publish each export in a name-to-path mapping with cleaned headers and inferred types.

    Returns one row per export and column with the inferred type and the non-null count.
    """

    def load_export(name: str) -> DataFrame:
        typed_df, report = infer_types(
            read_csv_as_strings(spark, exports[name], dialect, prefix=prefix)
        )
        publish(typed_df, f"{output_dir}/{name}")
        return report

    reports = run_concurrently(
        spark, {name: partial(load_export, name) for name in exports}
    )
    return union_labelled(reports, "export_name")


def write_profiles(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write all four profiles of the given tables and return the published reports."""
    profilers = (
        profiling.missing_values,
        profiling.numeric_ranges,
        profiling.category_values,
        profiling.duplicate_rows,
    )
    report_builders = {
        profiler.__name__: partial(profiler, tables) for profiler in profilers
    }
    return publish_all(spark, output_dir, report_builders)
