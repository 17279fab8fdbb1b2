"""Entry points that run the game store reports and jobs on a directory of raw tables.

Output tables are written to the scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.store import audits, exports, history, mart, reports, reviews
from tallyhouse.sources.layouts import lookup_by_key
from tallyhouse.sources.tables import load_table, load_tables
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.workspace import run_concurrently, scratch_path


def _load_partitioned_history(
    spark: SparkSession, data_dir: str
) -> history.PartitionedHistory:
    return history.load_history(
        spark, data_dir, scratch_path(spark, "history_partitioned")
    )


def store_primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the store's declared and candidate keys for null and duplicate values."""
    return audits.audit_primary_keys(spark, data_dir, scratch_path(spark, "audit"))


def store_foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reference a missing player, game or achievement, per foreign key."""
    return audits.audit_foreign_keys(spark, data_dir, scratch_path(spark, "audit"))


def title_average_awards(
    spark: SparkSession, data_dir: str, title: str | None = None
) -> DataFrame:
    """Return the mean awards per review for each game title, optionally filtered to ``title``."""
    return reports.average_awards(
        *load_tables(spark, data_dir, "game_reviews", "games"), title
    )


def player_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's purchased games with title and genres."""
    return reports.library(
        *load_tables(spark, data_dir, "players", "game_purchases", "games")
    )


def player_library_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export purchases with player and game details, sorted by country and developers."""
    return exports.write_library(spark, data_dir, scratch_path(spark, "library"))


def owned_versus_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchases with earned achievements, per player and game."""
    tables = load_tables(
        spark, data_dir, "game_purchases", "achievement_history", "games"
    )
    return reports.owned_versus_played(*tables)


def achievements_by_game_lookup(
    spark: SparkSession, data_dir: str, game_id: int = 12345
) -> DataFrame:
    """Write all achievements bucketed by game, then look up those for ``game_id``."""
    table = exports.write_achievements_by_game(
        spark, data_dir, scratch_path(spark, "achievements")
    )
    return lookup_by_key(table, game_id)


def history_sorted_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the achievement history sorted by player and return it."""
    return exports.write_history_by_player(
        spark, data_dir, scratch_path(spark, "history_sorted")
    )


def history_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the achievement history partitioned by year and return the accepted rows."""
    return _load_partitioned_history(spark, data_dir).accepted()


def history_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows rejected by the partitioned load, with the rules they violate."""
    return _load_partitioned_history(spark, data_dir).rejected()


def player_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of frequent buyers' 2024 achievements in owned games, with their reviews."""
    inputs = mart.MartInputs.load(spark, data_dir)
    history_table, ownership_df = run_concurrently(
        spark,
        {
            "earned": lambda: _load_partitioned_history(spark, data_dir),
            "owned": lambda: mart.ownership(inputs),
        },
    ).values()
    return mart.build_mart(
        history_table, inputs, scratch_path(spark, "mart"), owned=ownership_df
    )


def review_counters_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the reviews, widen its counter columns to ``bigint`` and return it."""
    table = VersionedTable(spark, scratch_path(spark, "reviews"))
    reviews.store_reviews(table, load_table(spark, data_dir, "game_reviews"))
    return reviews.widen_counters(table)
