"""End-to-end tests for the jobs that build each domain's outputs from its source tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.operators.profiling import review
from tallyhouse.plans.accidents.sql import MERGED_ACCIDENTS
from tallyhouse.plans.books import sql as books_sql
from tallyhouse.plans.economy import sql as economy_sql
from tallyhouse.plans.listings import sql as listings_sql
from tallyhouse.plans.profiles.queries import study_input_review
from tallyhouse.plans.startups.sql import CLEAN_COMPANIES
from tallyhouse.plans.store import sql as store_sql
from tallyhouse.sources.versioned import read_published
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    collect_rows,
    run_sql,
)


@pytest.fixture
def run_job(spark, small_dir, tmp_path):
    """Build inputs from SQL, run a command (``{}`` = input directory), return an output reader."""

    def run(command, **tables):
        for name, statement in tables.items():
            pq.write_table(run_sql(statement, small_dir), tmp_path / f"{name}.parquet")
        main([*command.format(tmp_path).split(), f"--output={tmp_path / 'out'}"])
        return lambda name: read_published(spark, str(tmp_path / "out" / name))

    return run


def test_listings_job_reads_four_tables_with_custom_labels(run_job, small_dir):
    city_id_expr = "if(city_id IS NULL, NULL, concat('c', city)) AS city_id"
    read_output = run_job(
        "study-listings --input={} --capital=Metropolis --town=borough",
        flats=f"SELECT * REPLACE ({city_id_expr}), settlement_type AS type_id FROM flat_listings",
        advertisements="FROM flat_listings",
        cities=f"""SELECT DISTINCT {city_id_expr}, replace(city, 'Санкт-Петербург', 'Metropolis') AS city
                   FROM flat_listings""",
        types="""SELECT DISTINCT settlement_type AS type_id,
                        if(type_id = 'город', 'borough', type_id) AS type FROM flat_listings""",
    )
    assert_matches_sql(
        read_output("listing_activity"), listings_sql.LISTING_ACTIVITY, small_dir
    )
    assert_matches_sql(
        read_output("listing_seasonality"), listings_sql.LISTING_SEASONALITY, small_dir
    )
    assert_matches_sql(
        read_output("listing_top_towns"), listings_sql.TOP_TOWNS, small_dir
    )
    study_sql = f"SELECT id, days_exposition IS NULL AS open FROM ({listings_sql.TRIMMED_LISTINGS})"
    study_df = read_output("listing_market_study").selectExpr(
        "id", "category = 'unknown' AS open"
    )
    assert_matches_sql(study_df, study_sql, small_dir)


def test_economy_job_joins_users_to_race_lookup(run_job, small_dir):
    read_output = run_job(
        "study-economy --input={}",
        users="SELECT player_id, md5(race) AS race_id, payer FROM players",
        races="SELECT DISTINCT md5(race) AS race_id, race FROM players WHERE race IS NOT NULL",
        purchases="FROM game_purchases",
        items="FROM games",
    )
    statements = {
        "payer_share": economy_sql.PAYER_SHARE,
        "race_purchase_activity": economy_sql.RACE_ACTIVITY,
        "purchase_amount_stats": economy_sql.AMOUNT_STATS,
        "item_popularity": economy_sql.ITEM_POPULARITY,
        "game_economy_study": economy_sql.PLAYER_ACTIVITY,
    }
    for name, statement in statements.items():
        assert_matches_sql(read_output(name), statement, small_dir)


def test_books_job_accepts_custom_platform_names(run_job, small_dir):
    read_output = run_job(
        "study-books --data={} --ios=my-iOS --android=my-Android --web=my-Web",
        audition="SELECT * REPLACE ('my-' || usage_platform_ru AS usage_platform_ru) FROM audition",
        book_content="FROM book_content",
    )
    statements = {
        "book_service_study": books_sql.MOBILE_USERS,
        "book_top_places": books_sql.TOP_PLACES,
        "book_top_dual_format_titles": books_sql.TOP_DUAL_FORMAT_TITLES,
        "book_top_authors": books_sql.TOP_AUTHORS,
        "book_user_segments": books_sql.USER_SEGMENTS,
        "book_workday_weekend_hours": books_sql.WORKDAY_WEEKEND_HOURS,
        "book_session_dispersion": books_sql.SESSION_DISPERSION,
        "app_latest_version_adoption": books_sql.LATEST_VERSION_ADOPTION,
        "app_update_rate": books_sql.UPDATE_RATE,
        "book_tag_stats": books_sql.TAG_STATS,
        "book_untagged_keyword": books_sql.UNTAGGED_KEYWORD,
    }
    for name, statement in statements.items():
        normalized_df = read_output(name).replace(
            {"my-iOS": "iOS", "my-Android": "Android"}
        )
        assert_matches_sql(normalized_df, statement, small_dir)


def test_store_job_enforces_foreign_keys(run_job, small_dir):
    read_output = run_job(f"build-store --data={small_dir} --delete-where=awards>0")
    player_fk_check = (
        "(player_id IS NULL OR player_id IN (SELECT player_id FROM players))"
    )
    game_fk_check = "(game_id IS NULL OR game_id IN (SELECT game_id FROM games))"
    purchases_sql = f"FROM game_purchases WHERE {player_fk_check} AND {game_fk_check}"
    reviews_sql = (
        f"FROM game_reviews WHERE {game_fk_check} AND (awards > 0) IS NOT TRUE"
    )
    mart_sql = store_sql.ACTIVITY_MART.replace("game_purchases", f"({purchases_sql})")

    assert_matches_sql(read_output("game_purchases"), purchases_sql, small_dir)
    rejected_df = read_output("rejected/game_purchases").drop("broken_rules")
    assert_matches_sql(
        rejected_df, f"FROM game_purchases EXCEPT ALL {purchases_sql}", small_dir
    )
    assert_matches_sql(read_output("game_reviews"), reviews_sql, small_dir)
    mart_sql = mart_sql.replace("game_reviews", f"({reviews_sql})")
    assert_matches_sql(read_output("player_activity_mart"), mart_sql, small_dir)


def test_rejected_duplicate_achievements_add_no_mart_rows(run_job, small_dir):
    unchanged = ("players", "game_purchases", "game_reviews", "achievement_history")
    tables = {name: f"FROM {name}" for name in unchanged}
    baseline = collect_rows(
        run_job(f"build-store --data={small_dir}")("player_activity_mart")
    )
    duplicated_sql = "SELECT * REPLACE (achievement_ids || achievement_ids AS achievement_ids) FROM games"
    read_output = run_job("build-store --data={}", games=duplicated_sql, **tables)
    assert (
        baseline
        and read_output("rejected/achievements").count()
        >= read_output("achievements").count()
    )
    assert_rows(read_output("player_activity_mart"), baseline)


def test_profile_treats_weights_as_row_frequencies(spark):
    rows = [(1, "b", 1.0, 3), (1, "b", 1.0, 1), (2, "a", 6.0, 1), (3, None, None, 3)]
    profile_df = review(
        {"t": make_df(spark, "id int, kind string, x double, n long", rows)}, "n"
    )
    assert_rows(
        profile_df.drop("input_name", "data_type"),
        [
            ("id", 8, 5, 0, 0.0, *[None] * 8),
            ("kind", 8, 5, 3, 37.5, *[None] * 7, ["a", "b"]),
            ("x", 8, 5, 3, 37.5, 2.0, 5**0.5, 1.0, 1.0, 1.0, 1.0, 6.0, None),
        ],
    )


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_study_input_profile_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = {
        row[:2]: row[3:] for row in collect_rows(study_input_review(spark, data_dir))
    }
    assert len(profiles) == 82
    purchases_sql = "SELECT user_id, event_dt, revenue FROM ab_records WHERE record_kind = 'purchase'"
    companies_sql = f"SELECT * EXCLUDE (line_no) FROM ({CLEAN_COMPANIES})"
    for name, source_sql, num_col, text_col in [
        ("purchase", purchases_sql, "revenue", "user_id"),
        ("accidents_merged", MERGED_ACCIDENTS, "years_of_driving_experience", "gender"),
        ("startups_clean", companies_sql, "funding_total_usd", "status"),
    ]:
        statement = f"""
            SELECT count(*), count(*) - count(DISTINCT t), count(*) - count({num_col}), avg({num_col}),
                   stddev({num_col}), min({num_col}), quantile_cont({num_col}, 0.25), median({num_col}),
                   quantile_cont({num_col}, 0.75), max({num_col}), list_sort(list_distinct(list({text_col})))
            FROM ({source_sql}) t"""
        ((*stats, values),) = collect_rows(run_sql(statement, data_dir))
        assert profiles[name, num_col][:3] + profiles[name, num_col][
            4:-1
        ] == pytest.approx(tuple(stats))
        assert profiles[name, text_col][-1] == (
            None if len(values or []) > 15 else values or []
        )
