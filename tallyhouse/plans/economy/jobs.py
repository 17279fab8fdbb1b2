"""Batch job that builds the game-economy reports from four source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import join_facts
from tallyhouse.plans.economy import reports
from tallyhouse.sources.tables import read_parquet, table_path
from tallyhouse.sources.versioned import publish_all

# Each table is read from a file or directory named ``<name>.parquet``.
GAME_SCHEMAS = {
    "users": "player_id bigint, race_id string, payer int",
    "races": "race_id string, race string",
    "purchases": "player_id bigint, game_id bigint, amount double",
    "items": "game_id bigint, title string",
}


def run_study(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish the player activity table and the four reports, and return the activity table."""
    users, races, purchases, items = (
        read_parquet(spark, table_path(input_dir, name), schema)
        for name, schema in GAME_SCHEMAS.items()
    )
    players = join_facts(users, races, "race_id", "left")
    published = publish_all(
        spark,
        output_dir,
        {
            "game_economy_study": lambda: reports.player_activity(players, purchases),
            "payer_share": lambda: reports.payer_share(players),
            "race_purchase_activity": lambda: reports.race_activity(players, purchases),
            "purchase_amount_stats": lambda: reports.amount_stats(purchases),
            "item_popularity": lambda: reports.item_popularity(purchases, items),
        },
    )
    return published["game_economy_study"]
