from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.plans.listings import queries, reports, sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    make_raw_table,
    collect_rows,
    run_sql,
)

REFERENCE_SQL = {
    queries.listing_trim_outliers: sql.TRIMMED_LISTINGS,
    queries.listing_activity: sql.LISTING_ACTIVITY,
    queries.listing_seasonality: sql.LISTING_SEASONALITY,
    queries.listing_top_towns: sql.TOP_TOWNS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_approx_trim_limits_are_observed_values_within_rank_error(spark, data_dir):
    limits = collect_rows(queries.listing_trim_limits_approx(spark, data_dir))
    assert len(limits) == 5
    for column, percentile, value_count, limit in limits:
        values = (
            run_sql(f"SELECT {column} FROM flat_listings", data_dir)[0]
            .drop_null()
            .to_numpy()
        )
        assert value_count == len(values)
        if value_count == 0:
            assert limit is None
        else:
            assert limit in values
            assert (values < limit).mean() <= percentile / 100 + 0.001
            assert (values <= limit).mean() >= percentile / 100 - 0.001


def test_build_listings_keeps_unmatched_flats(spark):
    listings = reports.build_listings(
        make_df(
            spark,
            "id long, city_id string, type_id string",
            [(1, "c", "t"), (2, None, "x")],
        ),
        make_df(spark, "id long, last_price double", [(1, 5e6), (3, 1e6)]),
        make_df(spark, "city_id string, city string", [("c", "Town")]),
        make_df(spark, "type_id string, type string", [("t", reports.TOWN)]),
    )
    assert_rows(
        listings.select("id", "city", "settlement_type", "last_price"),
        [(1, "Town", reports.TOWN, 5e6), (2, None, None, None)],
    )


def test_days_on_market_buckets_include_upper_bound(spark):
    days = [30.0, 30.5, 90.0, 91.0, 180.0, 181.0, None]
    listings = make_raw_table(
        spark,
        "flat_listings",
        [{"days_exposition": value} for value in days],
        city_id="c",
        settlement_type=reports.TOWN,
    )
    assert_rows(
        reports.summarize_activity(listings).select(
            "region", "category", "count_adv", "percent_in_region"
        ),
        [
            ("province", "up_to_1_month", 1, 16.67),
            ("province", "up_to_3_months", 2, 33.33),
            ("province", "up_to_6_months", 2, 33.33),
            ("province", "longer", 1, 16.67),
        ],
    )


def test_seasonality_ranks_before_dropping_unmatched_months(spark):
    listings = make_raw_table(
        spark,
        "flat_listings",
        [
            {"first_day_exposition": date(2016, 1, 31), "days_exposition": 1.5},
            {"first_day_exposition": date(2016, 1, 31), "days_exposition": None},
            {
                "first_day_exposition": date(2016, 2, 1),
                "days_exposition": 146_097 * 1e6,
            },
            {"first_day_exposition": date(2019, 5, 1), "days_exposition": 0.0},
        ],
    )
    assert_rows(
        reports.seasonality(listings).select(
            "month",
            "count_exposition",
            "rank_count_exposition",
            "count_sold",
            "rank_count_sold",
        ),
        [(2, 1, 2, 2, 1)],
    )
