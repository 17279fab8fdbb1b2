"""Reports on what players own, play and review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.joins import join_facts
from tallyhouse.operators.reshape import union_labelled
from tallyhouse.plans.store.model import achievements

# Placeholder string that a faulty import wrote for missing titles.
PLACEHOLDER_TITLE = "NULL"


def average_awards(
    reviews: DataFrame, games: DataFrame, title: str | None = None
) -> DataFrame:
    """Return the review count and mean awards per review for each title, or only for ``title``."""
    title_filter = col("title").isNotNull() if title is None else col("title") == title
    game_stats = reviews.groupBy("game_id").agg(
        count("*").alias("reviews"),
        count("awards").alias("rated"),
        F.sum("awards").alias("awards"),
    )
    return (
        game_stats.join(games.filter(title_filter), "game_id")
        .groupBy("title")
        .agg(
            F.sum("reviews").alias("review_count"),
            ratio(F.sum("awards"), F.sum("rated")).alias("avg_awards"),
        )
    )


def _join_players_and_games(
    purchases: DataFrame, players: DataFrame, games: DataFrame
) -> DataFrame:
    with_player = join_facts(purchases, players, "player_id")
    return join_facts(with_player, games, "game_id", sample_of=purchases)


def library(players: DataFrame, purchases: DataFrame, games: DataFrame) -> DataFrame:
    """Return the player ID, title and genres of every purchase with a matching player and game."""
    game_details = games.select("game_id", col("title").alias("game_title"), "genres")
    enriched_purchases = _join_players_and_games(
        purchases, players.select("player_id"), game_details
    )
    return enriched_purchases.select("player_id", "game_title", "genres")


def detailed_library(
    players: DataFrame, purchases: DataFrame, games: DataFrame
) -> DataFrame:
    """Enrich purchases with player and game details.

    Players without a creation date and games with a null or placeholder title are excluded.
    """
    valid_players = players.filter(col("created").isNotNull()).select(
        "player_id", "country", "created"
    )
    valid_games = games.filter(col("title") != PLACEHOLDER_TITLE).select(
        "game_id", "title", "developers", "publishers", "genres"
    )
    enriched_purchases = _join_players_and_games(purchases, valid_players, valid_games)
    return enriched_purchases.select(
        "transaction_id", *valid_players.columns, *valid_games.columns
    )


def owned_versus_played(
    purchases: DataFrame, history: DataFrame, games: DataFrame
) -> DataFrame:
    """Return every player-game pair that has purchases, earned achievements, or both.

    Unioning and aggregating the two sides gives a full outer join in a single shuffle.
    """
    key_cols = ["player_id", "game_id"]
    history_with_games = join_facts(
        history, achievements(games).distinct(), "achievement_id", exploded=True
    )
    status = (
        when(col("achievement_rows") == 0, "owned_only")
        .when(col("purchase_rows") == 0, "played_only")
        .otherwise("both")
    )
    return (
        union_labelled(
            {
                "owned": purchases.select(key_cols),
                "played": history_with_games.select(key_cols),
            },
            "side",
        )
        .filter("player_id IS NOT NULL AND game_id IS NOT NULL")
        .groupBy(key_cols)
        .agg(
            count_if(col("side") == "owned").alias("purchase_rows"),
            count_if(col("side") == "played").alias("achievement_rows"),
        )
        .withColumn("status", status)
    )
