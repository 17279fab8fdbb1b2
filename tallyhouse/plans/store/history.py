"""Validation and year-partitioned storage of the achievement history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size, when

from tallyhouse.operators.joins import flag_orphans
from tallyhouse.plans.store.model import achievements
from tallyhouse.sources.layouts import filter_to_period
from tallyhouse.sources.tables import load_tables
from tallyhouse.sources.versioned import VersionedTable

# Inclusive range of calendar years that the table has partitions for.
FIRST_YEAR, LAST_YEAR = 2020, 2024


class RejectedRowsError(ValueError):
    """Raised when a strict load encounters rows that fail validation."""


def acquired_year(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """Return a history row's partition year, or null if its date is missing or out of range."""
    year = F.year("date_acquired")
    return when(year.between(first_year, last_year), year)


def validate(
    history: DataFrame,
    players: DataFrame,
    games: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Add a ``broken_rules`` array column, empty for valid rows. Null foreign keys are valid."""
    parents = {"player_id": players, "achievement_id": achievements(games)}
    year = acquired_year(first_year, last_year)
    flagged_df = flag_orphans(history, parents).withColumn("year", year)
    rules = {
        "date_out_of_range": "year IS NULL",
        "unknown_player": "unknown_player_id",
        "unknown_achievement": "unknown_achievement_id",
    }
    violations_sql = ", ".join(
        f"IF({condition}, array('{rule}'), array())"
        for rule, condition in rules.items()
    )
    return flagged_df.selectExpr(
        *history.columns, f"concat({violations_sql}) AS broken_rules"
    )


@dataclass(frozen=True)
class PartitionedHistory:
    """The partitioned achievement history table at ``path``.

    Accepted rows are partitioned by year under ``verdict=accepted``, and rejected rows go under
    ``verdict=rejected``. Both are written in a single pass and committed atomically, so together
    they always account for every input row.
    """

    spark: SparkSession
    path: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path)

    def load(self, validated_df: DataFrame, *, strict: bool = False) -> None:
        """Overwrite the table with the output of :func:`validate`.

        With ``strict``, a single rejected row fails the load before anything is written.
        """
        is_valid = size("broken_rules") == 0
        if strict and (invalid_row := validated_df.filter(~is_valid).first()):
            raise RejectedRowsError(
                f"the history has invalid rows, such as {invalid_row.asDict()}"
            )
        output_df = validated_df.withColumns(
            {
                "verdict": when(is_valid, "accepted").otherwise("rejected"),
                "acquired_year": when(is_valid, F.year("date_acquired")),
            }
        )
        self._table.publish(output_df, partition_by=["verdict", "acquired_year"])

    def accepted(self) -> DataFrame:
        return (
            self._table.read()
            .filter("verdict = 'accepted'")
            .drop("verdict", "broken_rules")
        )

    def rejected(self) -> DataFrame:
        return (
            self._table.read()
            .filter("verdict = 'rejected'")
            .drop("verdict", "acquired_year")
        )

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return accepted rows from ``start`` to ``end`` inclusive, pruning partitions by year."""
        return filter_to_period(
            self.accepted(), "date_acquired", "acquired_year", start, end
        )


def load_history(
    spark: SparkSession, data_dir: str, path: str, strict: bool = False
) -> PartitionedHistory:
    """Validate the raw history against the raw players and games, and write it to ``path``."""
    history_table = PartitionedHistory(spark, path)
    tables = load_tables(spark, data_dir, "achievement_history", "players", "games")
    history_table.load(validate(*tables), strict=strict)
    return history_table
