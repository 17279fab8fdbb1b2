"""The store's data model: its tables, primary keys and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tallyhouse.operators.audits import ForeignKey, PrimaryKey

# The last two are undeclared candidate keys: the audit checks whether they qualify.
PRIMARY_KEYS = (
    PrimaryKey("players", ("player_id",)),
    PrimaryKey("games", ("game_id",)),
    PrimaryKey("game_reviews", ("review_id",)),
    PrimaryKey("achievements", ("achievement_id",)),
    PrimaryKey("game_purchases", ("player_id", "game_id")),
    PrimaryKey("achievement_history", ("player_id", "achievement_id")),
)

FOREIGN_KEYS = (
    ForeignKey("game_purchases", "player_id", "players"),
    ForeignKey("game_purchases", "game_id", "games"),
    ForeignKey("game_reviews", "game_id", "games"),
    ForeignKey("achievement_history", "player_id", "players"),
    ForeignKey("achievement_history", "achievement_id", "achievements"),
)

# Foreign keys of tables that only some stores export.
OPTIONAL_FOREIGN_KEYS = (
    ForeignKey("friends", "player_id", "players"),
    ForeignKey("private_accounts", "player_id", "players"),
)

REVIEW_COUNTERS = ("helpful", "funny", "awards")


def achievements(games: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each game's achievement IDs, keeping nulls, duplicates and any ``extra_cols``."""
    return games.select(
        "game_id", *extra_cols, explode("achievement_ids").alias("achievement_id")
    )
