"""End-to-end store pipeline: load tables, enforce key constraints and build derived tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tallyhouse.operators.joins import flag_orphans
from tallyhouse.operators.reshape import union_labelled
from tallyhouse.plans.store import history, mart, reports, reviews
from tallyhouse.plans.store.model import achievements
from tallyhouse.sources.layouts import publish_bucketed
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.versioned import VersionedTable, publish, publish_all
from tallyhouse.workspace import materialize, run_concurrently

MART = "player_activity_mart"

# The (accepted, rejected) rows of a table load.
LoadResult = tuple[DataFrame, DataFrame]


def _enforce_foreign_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], rejected_path: str
) -> LoadResult:
    """Split rows by foreign key validity, writing rejected rows with their ``broken_rules``."""
    violations_sql = ", ".join(
        f"IF(unknown_{key}, array('unknown_{key}'), array())" for key in parents
    )
    flagged_df = flag_orphans(df, parents)
    validated_df = flagged_df.selectExpr(
        *df.columns, f"concat({violations_sql}) AS broken_rules"
    )
    rejected_df = publish(validated_df.filter("size(broken_rules) > 0"), rejected_path)
    return (
        validated_df.filter("size(broken_rules) = 0").drop("broken_rules"),
        rejected_df,
    )


def _load_achievements(source_df: DataFrame, output_dir: str) -> LoadResult:
    """Deduplicate achievements, keeping the lowest ``game_id``, and write them bucketed by game."""
    deduped_df = (
        source_df.dropna()
        .groupBy("achievement_id")
        .agg(F.min("game_id").alias("game_id"))
    )
    deduped_df = materialize(deduped_df.select(source_df.columns), "achievements")
    table = VersionedTable(source_df.sparkSession, f"{output_dir}/achievements")
    publish_bucketed(deduped_df, table, "game_id")
    rule_sql = "IF(achievement_id IS NULL, 'missing_achievement_id', 'repeated_achievement_id')"
    rejected_df = source_df.exceptAll(deduped_df).selectExpr(
        "*", f"array({rule_sql}) AS broken_rules"
    )
    return table.read(), publish(rejected_df, f"{output_dir}/rejected/achievements")


def _summarize_row_counts(
    sources: Mapping[str, DataFrame],
    rejected: Mapping[str, DataFrame],
    published: Mapping[str, DataFrame],
) -> DataFrame:
    def count_rows(tables: Mapping[str, DataFrame], count_col: str) -> DataFrame:
        counts = {
            table: df.agg(count("*").alias(count_col)) for table, df in tables.items()
        }
        return union_labelled(counts, "table_name")

    player_counts = {
        table: df.agg(count_distinct("player_id").alias("players"))
        for table, df in published.items()
        if "player_id" in df.columns
    }
    return (
        count_rows(sources, "source_rows")
        .join(count_rows(rejected, "rejected_rows"), "table_name", "left")
        .fillna(0)
        .join(count_rows(published, "stored_rows"), "table_name", "right")
        .join(union_labelled(player_counts, "table_name"), "table_name", "left")
    )


def build_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    corrections: Sequence[reviews.Correction] = (),
    title: str | None = None,
) -> DataFrame:
    """Load all tables, correct reviews, write the awards report and mart, and return row counts.

    Rows that violate a key constraint go to ``rejected``; the history uses its own rejected
    partition instead. Null foreign keys are valid. The mart is built from the published tables, so
    rejected achievements add no rows to it. Every table is fully overwritten, so reruns are
    idempotent.
    """
    raw_tables = ("players", "games", "game_purchases", "game_reviews")
    sources = {name: load_table(spark, data_dir, name) for name in raw_tables}
    sources["achievements"] = achievements(sources["games"])
    sources["history_partitioned"] = load_table(spark, data_dir, "achievement_history")
    dimension_builders = {
        name: lambda name=name: sources[name] for name in ("players", "games")
    }
    published = publish_all(spark, output_dir, dimension_builders)
    players, games = published.values()
    history_table = history.PartitionedHistory(
        spark, f"{output_dir}/history_partitioned"
    )

    def validate_source(name: str, **parents: DataFrame) -> LoadResult:
        return _enforce_foreign_keys(
            sources[name], parents, f"{output_dir}/rejected/{name}"
        )

    def load_purchases() -> LoadResult:
        valid_df, rejected_df = validate_source(
            "game_purchases", player_id=players, game_id=games
        )
        return publish(valid_df, f"{output_dir}/game_purchases"), rejected_df

    def load_reviews() -> LoadResult:
        valid_df, rejected_df = validate_source("game_reviews", game_id=games)
        table = VersionedTable(spark, f"{output_dir}/game_reviews")
        reviews.store_reviews(table, valid_df)
        return reviews.apply_corrections(table, games, corrections).reviews, rejected_df

    def load_history() -> LoadResult:
        history_table.load(
            history.validate(sources["history_partitioned"], players, games)
        )
        return history_table.accepted(), history_table.rejected()

    load_results = run_concurrently(
        spark,
        {
            "achievements": lambda: _load_achievements(
                sources["achievements"], output_dir
            ),
            "game_purchases": load_purchases,
            "game_reviews": load_reviews,
            "history_partitioned": load_history,
        },
    )
    published |= {name: df for name, (df, _) in load_results.items()}
    inputs = mart.MartInputs(
        *(published[name] for name in (*raw_tables, "achievements"))
    )
    awards = reports.average_awards(inputs.reviews, games, title)
    publish(awards, f"{output_dir}/title_average_awards")
    published[MART] = mart.build_mart(history_table, inputs, f"{output_dir}/{MART}")
    return _summarize_row_counts(
        sources, {name: df for name, (_, df) in load_results.items()}, published
    )
