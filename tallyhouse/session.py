"""Spark session setup for the CLI.

The library works with any session; these settings are only for tuning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # AQE splits skewed join partitions and chooses broadcast joins from runtime size statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JIT skips larger methods, so very wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs with many steps generate more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    app_name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session; ``settings`` override the recommended ones."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
