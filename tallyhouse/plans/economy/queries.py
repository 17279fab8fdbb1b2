"""Queries that run the game-economy reports on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.economy import reports
from tallyhouse.sources.tables import load_table


def payer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player counts and payer share, overall and per character race."""
    return reports.payer_share(load_table(spark, data_dir, "players"))


def purchase_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for purchase amounts and the count of zero-amount purchases."""
    return reports.amount_stats(load_table(spark, data_dir, "game_purchases"))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's share of all sales and of all buyers."""
    purchases = load_table(spark, data_dir, "game_purchases")
    return reports.item_popularity(purchases, load_table(spark, data_dir, "games"))


def race_purchase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player-buyer-payer funnel, purchase frequency and spend per character race."""
    purchases = load_table(spark, data_dir, "game_purchases")
    return reports.race_activity(load_table(spark, data_dir, "players"), purchases)
