"""Exports of the store's tables, sorted or bucketed to match their access patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.store.model import achievements
from tallyhouse.plans.store.reports import detailed_library
from tallyhouse.sources.layouts import publish_bucketed, publish_sorted
from tallyhouse.sources.tables import load_table, load_tables
from tallyhouse.sources.versioned import VersionedTable


def write_library(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Export purchases with player and game details, sorted by country and developers."""
    library_df = detailed_library(
        *load_tables(spark, data_dir, "players", "game_purchases", "games")
    )
    return publish_sorted(
        library_df, VersionedTable(spark, path), "country", "developers"
    )


def write_history_by_player(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the full history sorted by ``player_id``, for ordered scans and range queries."""
    history = load_table(spark, data_dir, "achievement_history")
    return publish_sorted(history, VersionedTable(spark, path), "player_id")


def write_achievements_by_game(
    spark: SparkSession, data_dir: str, path: str, num_buckets: int | None = None
) -> VersionedTable:
    """Write all achievements bucketed by game, for point lookups with ``layouts.lookup_by_key``."""
    table = VersionedTable(spark, path)
    publish_bucketed(
        achievements(load_table(spark, data_dir, "games")),
        table,
        "game_id",
        num_buckets,
    )
    return table
