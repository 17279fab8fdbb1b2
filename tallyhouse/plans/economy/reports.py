"""Reports on players and their purchases. A sale is a purchase with a non-zero amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    nullifzero,
    stddev_samp,
    struct,
    when,
)

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.quantiles import column_quantiles
from tallyhouse.operators.reshape import union_labelled


def _filter_paid_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.filter(col("amount") != 0)


def payer_share(players: DataFrame) -> DataFrame:
    """Compute player counts and the share who have ever paid, overall and per character race."""
    per_race = players.groupBy("race").agg(
        count("*").alias("players"), F.sum("payer").alias("payers")
    )
    overall = per_race.agg(
        total("players").alias("players"), F.sum("payers").alias("payers")
    )
    scopes = union_labelled(
        {"race": per_race.dropna(subset="race"), "all": overall}, "scope"
    )
    return scopes.withColumn("payer_share", F.round(ratio("payers", "players"), 3))


def amount_stats(purchases: DataFrame) -> DataFrame:
    """Return one row of purchase amount statistics, including the zero-amount share."""
    quantiles = column_quantiles(
        purchases, ["amount"], {"median": 0.5}, interpolate=False
    )
    zero_count = count_if(col("amount") == 0)
    return purchases.agg(
        count("amount").alias("count_amount"),
        F.sum("amount").alias("sum_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.round(avg("amount"), 2).alias("avg_amount"),
        lit(quantiles["amount"]["median"]).cast("double").alias("median_amount"),
        F.round(stddev_samp("amount"), 2).alias("st_dev_amount"),
        zero_count.alias("count_zero_amount"),
        F.round(ratio(zero_count, count("amount")), 6).alias("share_zero"),
    )


def item_popularity(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each sold item's share of sales and of buyers, ordered by buyer share descending.

    The denominators include sales of items that are missing from the catalogue.
    """
    sales = _filter_paid_purchases(purchases)
    counts = [
        count("*").alias("sale_count"),
        count_distinct("player_id").alias("buyer_count"),
    ]
    return (
        sales.groupBy("game_id")
        .agg(*counts)
        .join(items, "game_id")
        .withColumn("overall", sales.agg(struct(*counts)).scalar())
        .select(
            "game_id",
            "title",
            "sale_count",
            "buyer_count",
            ratio("sale_count", "overall.sale_count").alias("share_of_sales"),
            ratio("buyer_count", "overall.buyer_count").alias("share_of_buyers"),
        )
        .orderBy(desc("share_of_buyers"), "game_id")
    )


def player_activity(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return every player's sale count, distinct paid items, spend and free purchase count."""
    is_sale = col("amount") != 0
    measures = {
        "purchases": count_if(is_sale),
        "items": count_distinct(when(is_sale, col("game_id"))),
        "total_amount": F.round(F.sum("amount"), 2),
        "zero_purchases": count_if(~is_sale),
    }
    agg_exprs = [expr.alias(name) for name, expr in measures.items()]
    return (
        players.select("player_id", "race", "payer")
        .join(purchases.groupBy("player_id").agg(*agg_exprs), "player_id", "left")
        .fillna(0, list(measures))
    )


def race_activity(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the player-buyer-payer funnel, purchase frequency and spend per character race.

    A funnel stage with no players is null rather than zero.
    """
    spending = (
        _filter_paid_purchases(purchases)
        .groupBy("player_id")
        .agg(count("*").alias("purchases"), F.sum("amount").alias("spent"))
    )
    buyers = nullifzero(count("purchases"))
    payers = nullifzero(count_if(F.expr("purchases > 0 AND payer = 1")))
    return (
        players.filter(col("race").isNotNull())
        .join(spending, "player_id", "left")
        .groupBy("race")
        .agg(
            count("*").alias("players"),
            buyers.alias("buyers"),
            F.round(buyers / count("*"), 3).alias("buyer_share"),
            F.round(payers / buyers, 3).alias("payer_share_of_buyers"),
            F.round(F.sum("purchases") / buyers, 2).alias("purchases_per_buyer"),
            F.round(F.sum("spent") / F.sum("purchases"), 2).alias(
                "amount_per_purchase"
            ),
            F.round(F.sum("spent") / buyers, 2).alias("amount_per_buyer"),
        )
    )
