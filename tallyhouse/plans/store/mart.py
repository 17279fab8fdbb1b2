"""The player activity mart: achievements earned in owned games, with the player's reviews."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.cleaning import deduplicate_with_counts
from tallyhouse.operators.joins import join_facts, join_many_to_many, join_summary
from tallyhouse.plans.store.history import PartitionedHistory
from tallyhouse.plans.store.model import REVIEW_COUNTERS, achievements
from tallyhouse.sources.tables import load_tables
from tallyhouse.sources.versioned import publish
from tallyhouse.workspace import Materializer, materialize

MART_SCHEMA = """
    player_id bigint, country string, game_id bigint, game_title string, achievement_id string,
    date_acquired timestamp_ntz, review_id bigint, review string, helpful_reviews_count int,
    funny_reviews_count int, awards_reviews_count int"""

UNKNOWN_COUNTRY = "Not specified"

_PLAYER_GAME_KEYS = ["player_id", "game_id"]


@dataclass(frozen=True)
class MartScope:
    """The mart's time range and purchase count threshold.

    Both bounds are inclusive timestamps, so the default range ends at 00:00 on December 31.
    """

    start: datetime = datetime(2024, 1, 1)
    end: datetime = datetime(2024, 12, 31)
    purchases_above: int = 3


@dataclass(frozen=True)
class MartInputs:
    """The tables joined to the history to build the mart.

    If ``achievements`` is omitted, it is derived by exploding each game's ``achievement_ids``.
    """

    players: DataFrame
    games: DataFrame
    purchases: DataFrame
    reviews: DataFrame
    achievements: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> MartInputs:
        table_names = ("players", "games", "game_purchases", "game_reviews")
        return cls(*load_tables(spark, data_dir, *table_names))

    def titled_achievements(self) -> DataFrame:
        """Return ``game_id``, ``title`` and ``achievement_id`` for every achievement."""
        if self.achievements is None:
            return achievements(self.games, "title")
        achievement_keys = self.achievements.select("game_id", "achievement_id")
        with_titles = join_facts(
            achievement_keys, self.games.select("game_id", "title"), "game_id"
        )
        return materialize(
            with_titles.select("game_id", "title", "achievement_id"), "achievements"
        )


DEFAULT_SCOPE = MartScope()


def get_frequent_buyers(
    inputs: MartInputs, scope: MartScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the ID and country of known players above the scope's purchase count threshold."""
    purchases = inputs.purchases.filter("game_id IS NOT NULL")
    frequent_buyers = (
        purchases.groupBy("player_id")
        .count()
        .filter(col("count") > scope.purchases_above)
    )
    return inputs.players.join(frequent_buyers, "player_id", "left_semi").select(
        "player_id", coalesce("country", lit(UNKNOWN_COUNTRY)).alias("country")
    )


def ownership(inputs: MartInputs, scope: MartScope = DEFAULT_SCOPE) -> DataFrame:
    """Materialize the games owned by players from :func:`get_frequent_buyers`, with their reviews.

    Each player-game pair has one row per review, or a single row if it has none. Duplicate
    purchases are aggregated into a ``purchases`` count, so the result is no larger than its inputs.
    """
    purchase_counts = deduplicate_with_counts(
        inputs.purchases.select(_PLAYER_GAME_KEYS).dropna(), "purchases"
    )
    buyers = get_frequent_buyers(inputs, scope)
    owned_games = join_facts(
        purchase_counts, buyers, "player_id", sample_of=inputs.purchases
    )
    owned_games = materialize(owned_games, "owned")
    reviews = inputs.reviews.select(
        *_PLAYER_GAME_KEYS, "review_id", "review", *REVIEW_COUNTERS
    )
    unreviewed = owned_games.join(
        reviews.select(_PLAYER_GAME_KEYS).distinct(), _PLAYER_GAME_KEYS, "left_anti"
    )
    ownership_df = join_summary(reviews, owned_games, _PLAYER_GAME_KEYS).unionByName(
        unreviewed, allowMissingColumns=True
    )
    return materialize(ownership_df, "ownership")


def filter_to_scope(history: DataFrame, scope: MartScope = DEFAULT_SCOPE) -> DataFrame:
    start = timestamp_ntz_literal(scope.start)
    end = timestamp_ntz_literal(scope.end)
    return history.filter(col("date_acquired").between(start, end))


def mart_rows(
    earned: DataFrame,
    listed: DataFrame,
    owned: DataFrame,
    store: Materializer = materialize,
) -> DataFrame:
    """Join history (``earned``) to achievements with titles (``listed``) and ownership (``owned``).

    The joins start from the history, because starting from purchases would first fan out every
    purchase to all achievements of its game. Duplicate purchases and multiple reviews each produce
    a row. That fan-out happens last and is spread across tasks for skewed player-game keys.
    """
    counter_cols = {
        f"{name}_reviews_count": coalesce(name, lit(0)) for name in REVIEW_COUNTERS
    }
    history_with_games = join_facts(earned, listed, "achievement_id", exploded=True)
    return (
        join_many_to_many(
            history_with_games,
            owned,
            _PLAYER_GAME_KEYS,
            weight="purchases",
            store=store,
        )
        .withColumnRenamed("title", "game_title")
        .withColumns(counter_cols)
        .to(StructType.fromDDL(MART_SCHEMA))
    )


def whole_mart(
    history: DataFrame,
    inputs: MartInputs,
    scope: MartScope = DEFAULT_SCOPE,
    owned: DataFrame | None = None,
) -> DataFrame:
    """Compute the full mart from ``history``. Pass ``owned`` to reuse :func:`ownership` output."""
    owned = ownership(inputs, scope) if owned is None else owned
    return mart_rows(
        filter_to_scope(history, scope), inputs.titled_achievements(), owned
    )


def build_mart(
    history: PartitionedHistory,
    inputs: MartInputs,
    path: str,
    scope: MartScope = DEFAULT_SCOPE,
    owned: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the mart at ``path`` and return it, reading only in-scope history partitions."""
    return publish(
        whole_mart(history.between(scope.start, scope.end), inputs, scope, owned), path
    )
