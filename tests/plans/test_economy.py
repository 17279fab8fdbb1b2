from __future__ import annotations

import pytest

from tallyhouse.plans.economy import queries, reports, sql
from tests.support import assert_matches_sql, assert_rows, make_raw_table

REFERENCE_SQL = {
    queries.payer_share: sql.PAYER_SHARE,
    queries.purchase_amount_stats: sql.AMOUNT_STATS,
    queries.item_popularity: sql.ITEM_POPULARITY,
    queries.race_purchase_activity: sql.RACE_ACTIVITY,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_items_are_sorted_by_buyer_share_descending(spark, small_dir):
    shares = [
        row.share_of_buyers
        for row in queries.item_popularity(spark, small_dir).collect()
    ]
    assert len(set(shares)) > 1 and shares == sorted(shares, reverse=True)


def test_unreached_funnel_steps_are_null(spark):
    players = make_raw_table(
        spark,
        "players",
        [
            {"player_id": 1, "race": "idle", "payer": 1},
            {"player_id": 2, "race": "free", "payer": 0},
        ],
    )
    rows = [(1, 0.0), (2, 5.0), (2, -2.0), (2, None)]
    purchases = make_raw_table(
        spark,
        "game_purchases",
        [{"player_id": player_id, "amount": amount} for player_id, amount in rows],
    )
    assert_rows(
        reports.race_activity(players, purchases),
        [("idle", 1, *[None] * 6), ("free", 1, 1, 1.0, None, 2.0, 1.5, 3.0)],
    )
