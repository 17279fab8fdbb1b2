"""Jobs that audit the store's primary and foreign keys and write out the violations."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.audits import (
    summarize_key_violations,
    key_violations,
    orphan_rows,
    summarize_orphans,
)
from tallyhouse.plans.store.model import (
    FOREIGN_KEYS,
    OPTIONAL_FOREIGN_KEYS,
    PRIMARY_KEYS,
    achievements,
)
from tallyhouse.sources.tables import load_table, table_path
from tallyhouse.sources.versioned import publish

_RAW_TABLES = (
    "players",
    "games",
    "game_purchases",
    "game_reviews",
    "achievement_history",
)


def _load_store_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = {name: load_table(spark, data_dir, name) for name in _RAW_TABLES}
    return {**tables, "achievements": achievements(tables["games"])}


def audit_primary_keys(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write null and duplicate key values to ``key_violations`` and return a summary per table."""
    tables = _load_store_tables(spark, data_dir)
    violations = publish(
        key_violations(tables, PRIMARY_KEYS), f"{output_dir}/key_violations"
    )
    return summarize_key_violations(tables, PRIMARY_KEYS, violations)


def audit_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    optional_tables: Collection[str] = (),
) -> DataFrame:
    """Write the rows without a parent to ``orphan_rows`` and return a summary per foreign key.

    ``optional_tables`` names the child tables in ``OPTIONAL_FOREIGN_KEYS`` to audit as well.
    """
    tables = _load_store_tables(spark, data_dir)
    foreign_keys = list(FOREIGN_KEYS)
    for key in OPTIONAL_FOREIGN_KEYS:
        if key.child in optional_tables:
            tables[key.child] = spark.read.parquet(table_path(data_dir, key.child))
            foreign_keys.append(key)
    orphans = publish(orphan_rows(tables, foreign_keys), f"{output_dir}/orphan_rows")
    return summarize_orphans(tables, foreign_keys, orphans)
