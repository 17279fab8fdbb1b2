"""Map the raw tables to the payment and visit schemas that the cohort operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame


def payments(purchases: DataFrame) -> DataFrame:
    """Return store purchases with a positive amount and a non-null user ID and timestamp."""
    return purchases.filter(
        "amount > 0 AND player_id IS NOT NULL AND purchased_at IS NOT NULL"
    ).selectExpr("player_id AS user_id", "purchased_at AS paid_at", "amount")


def visits(usage: DataFrame) -> DataFrame:
    """Return the book service's log rows with a non-null user ID and date."""
    return usage.filter(
        "puid IS NOT NULL AND msk_business_dt_str IS NOT NULL"
    ).selectExpr("puid AS user_id", "msk_business_dt_str AS day")
