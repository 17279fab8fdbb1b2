"""Check report rounding, tie-breaking and null handling against hand-calculated results."""

from __future__ import annotations

from tallyhouse.plans.books import apps, usage
from tallyhouse.plans.experiments import split
from tallyhouse.plans.listings import reports as listings
from tallyhouse.plans.startups import cleaning, funding
from tallyhouse.plans.store import reports as store
from tests.support import assert_rows, make_df, make_raw_table


def table(spark, name, columns, rows, **defaults):
    return make_raw_table(
        spark, name, [dict(zip(columns.split(), row)) for row in rows], **defaults
    )


def make_usage_and_catalogue(spark, rows):
    """Build usage and catalogue DataFrames from (title, author, format, platform, hours) rows."""
    editions = [(str(content_id), *row[:3]) for content_id, row in enumerate(rows)]
    sessions = [(str(content_id), *row[3:]) for content_id, row in enumerate(rows)]
    catalogue_columns = (
        "main_content_id main_content_name main_author_name main_content_type"
    )
    return (
        table(spark, "audition", "main_content_id usage_platform_ru hours", sessions),
        table(spark, "book_content", catalogue_columns, editions),
    )


def test_top_places_rounds_half_to_even_then_breaks_ties_by_name(spark):
    rows = [
        ("b", "iOS", 2.5),
        ("a", "iOS", 0.5),
        ("a", "Android", 1.25),
        ("c", "Android", 4.5),
        ("c", "Web", 9.0),
        ("c", "iOS", -9.0),
        (f"North {usage.DISTRICT}", "iOS", 9.0),
        (None, "iOS", 9.0),
    ]
    columns = "usage_geo_id_name usage_platform_ru hours"
    df = table(spark, "audition", columns, rows, usage_country_name=usage.HOME_COUNTRY)
    assert_rows(
        usage.top_places(df),
        [(1, "c", 4.0, 0.0, 4.0), (2, "a", 2.0, 0.0, 1.0), (3, "b", 2.0, 2.0, 0.0)],
    )


def test_dual_format_titles_break_ties_by_title_and_author_with_nulls_last(spark):
    books = [("A", "x"), ("A", None), ("a", "w"), (None, "v")]
    formats = {"Book": 0.125, "Audiobook": 1.0}
    rows = [
        (*book, fmt, "iOS", hours)
        for book in books[::-1]
        for fmt, hours in formats.items()
    ]
    tables = make_usage_and_catalogue(
        spark, [*rows, ("Only read", "y", "Book", "iOS", 50.0)]
    )
    assert_rows(
        usage.top_dual_format_titles(*tables),
        [(rank, *book, 1.12, 0.12, 1.0) for rank, book in enumerate(books, 1)],
    )


def test_top_authors_ranks_after_rounding_and_uses_web_listening_only_for_eligibility(
    spark,
):
    rows = [
        ("t", None, "Book", "iOS", 0.125),
        ("t", None, "Audiobook", "iOS", 0.625),
        ("t", "Zed", "Book", "Web", 0.118),
        ("t", "Zed", "Audiobook", "Web", 3.0),
        ("t", "Heard", "Audiobook", "Android", 0.375),
        ("t", "Unheard", "Book", "iOS", 9.0),
    ]
    assert_rows(
        usage.top_authors(*make_usage_and_catalogue(spark, rows)),
        [
            (1, "Zed", 0.12, 1, None),
            (2, None, 0.12, 1, 0.62),
            (3, "Heard", 0.0, 0, 0.38),
        ],
    )


def test_session_dispersion_rounds_half_to_even_and_breaks_ties_by_country(spark):
    # 7, 8 and 9 have a mean of 8 and a standard deviation of 1.
    rows = [(country, "iOS", hours) for country in "BA" for hours in (7.0, 8.0, 9.0)]
    rows += [
        ("A", "Android", 5.0),
        ("A", "Android", 5.0),
        ("C", "iOS", 99.0),
        ("C", "iOS", 0.0),
    ]
    df = table(
        spark,
        "audition",
        "usage_country_name usage_platform_ru hours_sessions_long",
        rows,
    )
    assert_rows(
        usage.session_dispersion(df), [("A", "iOS", 0.12), ("A", "Android", 0.0)]
    )


def test_update_count_is_minus_one_for_user_without_version(spark):
    rows = [("iOS", user, "1") for user in "abcdefg"]
    rows += [("iOS", None, "1"), ("iOS", None, ""), ("Android", "a", None)]
    df = table(spark, "audition", "usage_platform_ru puid app_version", rows)
    assert_rows(apps.update_rate(df), [("iOS", 8, 0.12), ("Android", 1, -1.0)])


def test_top_towns_rounds_half_away_from_zero_and_uses_lower_median(spark):
    rows = [("b", 2.5, 6.25, days) for days in [9.0] + [None] * 7]
    rows += [("a", 0.0, 1.0, days) for days in [1.0, 2.0, 3.0, 4.0] * 2]
    rows += [(listings.CAPITAL, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0)]
    flats = table(
        spark, "flat_listings", "city total_area last_price days_exposition", rows
    )
    assert_rows(
        listings.top_towns(flats),
        [(1, "a", 8, 1.0, None, 0.0, 2.0), (2, "b", 8, 0.13, 3.0, 3.0, 9.0)],
    )


def test_covariate_balance_counts_distinct_users_per_arm_and_value(spark):
    arms = [("u", "A"), ("u", "A"), ("u", "B"), ("v", "A"), ("w", "C")]
    devices = [("u", "PC"), ("u", "PC"), ("v", "PC"), ("v", "Mac"), ("w", "PC")]
    rows = [("participant", user, arm, None) for user, arm in arms]
    rows += [("new_user", user, None, device) for user, device in devices]
    records = table(
        spark, "ab_records", "record_kind user_id test_group device", rows, ab_test="x"
    )
    assert_rows(
        split.covariate_balance(records, "x").drop("dimension"),
        [("A", "PC", 2, 2 / 3), ("A", "Mac", 1, 1 / 3), ("B", "PC", 1, 1.0)],
    )


def test_owned_versus_played_counts_duplicate_rows_but_deduplicates_array_elements(
    spark,
):
    games = table(spark, "games", "game_id achievement_ids", [(10, ["a", "a", None])])
    purchases = [(1, 10), (1, 10), (1, 99), (None, 10)]
    achievements = [(1, "a"), (2, "a"), (2, "a"), (3, None)]
    assert_rows(
        store.owned_versus_played(
            table(spark, "game_purchases", "player_id game_id", purchases),
            table(
                spark, "achievement_history", "player_id achievement_id", achievements
            ),
            games,
        ),
        [
            (1, 10, 2, 1, "both"),
            (1, 99, 1, 0, "owned_only"),
            (2, 10, 0, 2, "played_only"),
        ],
    )


def test_dropped_rows_summary_counts_by_reason_and_rounds_half_to_even(spark):
    rows = [("a", "1"), ("A ", "2"), ("a", "3"), ("b", "1"), ("", "1")]
    rows += [("c", " - "), (None, None), (None, "1")]
    raw_df = table(
        spark,
        "startups",
        "line_no name funding_total_usd",
        [(line_no, *row) for line_no, row in enumerate(rows)],
        first_funding_at="2010-01-01",
        last_funding_at="2011-01-01",
    )
    assert_rows(
        cleaning.summarize_dropped_rows(cleaning.parse_export(raw_df)),
        [(8, 3, 5, 2, 1, 2, 62.0)],
    )


def test_growing_markets_requires_both_years_and_year_over_year_increase(spark):
    totals = {
        "up": {2007: 1.0, 2008: 1.0, 2013: 2.0, 2014: 3.0},
        "flat": {2013: 2.0, 2014: 2.0},
        "new": {2014: 5.0},
        "niche": {2013: 1.0, 2014: 9.0},
    }
    rows = [
        (segment, *item)
        for segment, by_year in totals.items()
        for item in by_year.items()
    ]
    df = make_df(
        spark, "segment string, mid_funding_year int, funding_total_usd double", rows
    )
    assert_rows(
        funding.growing_markets(df),
        [("up", 2008, 1.0), ("up", 2013, 2.0), ("up", 2014, 3.0)],
    )
