from __future__ import annotations

import re
import shutil

import pytest

from tallyhouse import catalog
from tallyhouse.cli import main
from tallyhouse.plans.economy.sql import PAYER_SHARE
from tallyhouse.plans.store import sql as store_sql
from tallyhouse.plans.taxi.sql import PAYMENT_SUMMARY
from tallyhouse.sources.jdbc import create_embedded_database
from tallyhouse.sources.tables import load_table, table_path
from tallyhouse.sources.versioned import read_published
from tests.support import assert_matches_sql, assert_rows, collect_rows


def run(*args):
    main([str(arg) for arg in args])


def test_list_prints_every_report_with_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.reports())
    assert all(line.endswith(".") for line in lines)


def test_unknown_report_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("report", "nothing", "--data", "anywhere")
    assert "invalid choice" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        ("report payer_share", PAYER_SHARE),
        ("export-library", store_sql.DETAILED_LIBRARY),
        ("sort-history", store_sql.FULL_HISTORY),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_publishes_result(spark, small_dir, tmp_path, command, statement):
    run(*command.split(), "--data", small_dir, "--output", tmp_path)
    assert_matches_sql(read_published(spark, str(tmp_path)), statement, small_dir)


def test_builds_mart_from_loaded_history(spark, small_dir, tmp_path):
    history_dir = tmp_path / "history"
    mart_dir = tmp_path / "mart"
    run("load-history", "--data", small_dir, "--output", history_dir)
    for _ in range(2):
        run(
            "build-mart",
            "--data",
            small_dir,
            "--history",
            history_dir,
            "--output",
            mart_dir,
        )
    assert_matches_sql(
        read_published(spark, str(mart_dir)), store_sql.ACTIVITY_MART, small_dir
    )


def test_taxi_summary_in_batch_and_streaming_modes(spark, small_dir, tmp_path):
    trips_path = table_path(small_dir, "taxi_trips")
    database = create_embedded_database(spark)
    run(
        "load-taxi-summary",
        "--input",
        trips_path,
        "--url",
        database.url,
        "--table",
        "daily",
    )
    assert_matches_sql(database.read(spark, "daily"), PAYMENT_SUMMARY, small_dir)

    (tmp_path / "in").mkdir()
    shutil.copy(trips_path, tmp_path / "in")
    run("stream-taxi-summary", "--input", tmp_path / "in", "--output", tmp_path)
    summary_df = read_published(spark, str(tmp_path / "taxi_payment_summary"))
    assert_matches_sql(summary_df, PAYMENT_SUMMARY, small_dir)

    path_args = "--input", tmp_path / "in", "--progress", tmp_path
    run("stream-taxi-to-database", *path_args, "--url", database.url)
    assert_matches_sql(
        database.read(spark, "taxi_payment_summary"), PAYMENT_SUMMARY, small_dir
    )


def test_loads_widens_and_corrects_reviews(spark, small_dir, tmp_path):
    table_args = ("--table", tmp_path)
    run("load-reviews", "--input", table_path(small_dir, "game_reviews"), *table_args)
    run("widen-reviews", *table_args)
    change_args = (
        "--delete-where",
        "awards > 0",
        "--update",
        "funny",
        "5000000000",
        "helpful = 1",
    )
    run("correct-reviews", *table_args, "--data", small_dir, *change_args)
    expected_sql = f"""
        SELECT * REPLACE (if(helpful = 1, 5000000000, funny) AS funny)
        FROM ({store_sql.WIDENED_REVIEWS}) WHERE (awards > 0) IS NOT TRUE"""
    assert_matches_sql(read_published(spark, str(tmp_path)), expected_sql, small_dir)


def test_profiles_table_without_numeric_or_string_columns(spark, tmp_path):
    spark.range(3).selectExpr("id > 0 AS flag").write.parquet(str(tmp_path / "flags"))
    run("profile", f"flags={tmp_path / 'flags'}", "--output", tmp_path)
    assert_rows(
        read_published(spark, str(tmp_path / "duplicate_rows")), [("flags", 3, 2, 1)]
    )
    for name in ("numeric_ranges", "category_values"):
        assert_rows(read_published(spark, str(tmp_path / name)), [])


def test_loads_catalogue_with_custom_csv_dialect(spark, tmp_path):
    csv_path = tmp_path / "catalogue.csv"
    output = tmp_path / "out"
    csv_path.write_bytes(b"c1;Book;Title;1.5;['a', 'b'];Author\r")
    dialect_args = "--separator=;", "--single-line", "--line-end=cr"
    run("load-catalogue", "--input", csv_path, "--output", output, *dialect_args)
    published_df = read_published(spark, str(output))
    assert_rows(
        published_df, [("c1", "Book", "Title", 1.5, ["a", "b"], "Author", False)]
    )


def test_imports_table_with_partitioned_jdbc_read(spark, small_dir, tmp_path):
    history_df = load_table(spark, small_dir, "achievement_history")
    database = create_embedded_database(spark)
    database.replace_table(history_df, "earned")
    assert (
        database.read_in_parallel(spark, "earned", '"player_id"').rdd.getNumPartitions()
        == 4
    )
    source_args = ("--url", database.url, "--table", "earned", "--key", '"player_id"')
    run("import-table", "achievement_history", "--data", tmp_path, *source_args)
    assert_rows(
        load_table(spark, str(tmp_path), "achievement_history"),
        collect_rows(history_df),
    )
    with pytest.raises(ValueError, match="needs the columns country"):
        run("import-table", "players", "--data", tmp_path, *source_args)


def test_looks_up_game_in_bucketed_achievements(spark, small_dir, tmp_path, capsys):
    games_df = load_table(spark, small_dir, "games")
    game = games_df.filter("size(achievement_ids) BETWEEN 1 AND 20").first()
    run("hash-achievements", "--data", small_dir, "--output", tmp_path)
    capsys.readouterr()
    run("look-up-achievements", "--table", tmp_path, "--game", game.game_id)
    assert capsys.readouterr().out.count(f"{game.game_id}|") == len(
        game.achievement_ids
    )


def test_stored_sketches_roll_up_to_coarser_period(spark, small_dir, tmp_path, capsys):
    run("sketch-users", "--data", small_dir, "--output", tmp_path)
    capsys.readouterr()
    run("--rows", 2, "estimate-users", "--sketches", tmp_path, "--period", "quarter")
    quarters = re.findall(r"\d{4}-\d\d-\d\d", capsys.readouterr().out)
    assert quarters == ["2024-10-01", "2024-07-01"]


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("audit-primary-keys", "key_violations"),
        ("audit-foreign-keys", "orphan_rows"),
        ("extract-dashboards", "shop_sales"),
    ],
)
def test_batch_command_writes_output_table(
    spark, small_dir, tmp_path, command, written
):
    run(command, "--data", small_dir, "--output", tmp_path)
    assert read_published(spark, str(tmp_path / written)).count() > 0


@pytest.mark.parametrize(
    ("command", "table", "needs_data", "written"),
    [
        ("stream-daily-usage", "audition", True, "book_daily_usage"),
        ("stream-conversion", "ab_records", False, "ab_conversion"),
        ("stream-history", "achievement_history", False, "history_partitioned"),
        ("stream-mart", "achievement_history", True, "player_activity_mart"),
    ],
)
def test_stream_writes_output(
    spark, small_dir, tmp_path, command, table, needs_data, written
):
    (tmp_path / "in").mkdir()
    shutil.copy(table_path(small_dir, table), tmp_path / "in")
    data_args = ("--data", small_dir) if needs_data else ()
    run(command, "--input", tmp_path / "in", "--output", tmp_path, *data_args)
    assert any((tmp_path / written).rglob("*.parquet"))


def test_loads_csv_with_explicit_and_inferred_schemas(spark, tmp_path):
    (tmp_path / "usage.csv").write_text(
        "7,1,u,iOS,2024-01-07,1.0,true,1.5,1,false,c,Town,Land\n"
    )
    run("load-usage", "--input", tmp_path / "usage.csv", "--output", tmp_path / "usage")
    usage_df = read_published(spark, str(tmp_path / "usage"))
    assert_rows(usage_df.select("audition_id", "hours", "malformed"), [(1, 1.5, False)])

    (tmp_path / "new.csv").write_text("id,geo.size\n1,2.5\n")
    run(
        "load-csv",
        f"new={tmp_path / 'new.csv'}",
        "--output",
        tmp_path,
        "--prefix",
        "geo.",
    )
    assert_rows(
        read_published(spark, str(tmp_path / "new")).select("id", "size"), [(1, 2.5)]
    )


def test_merges_changelog_into_reviews(spark, small_dir, tmp_path):
    table_args = ("--table", tmp_path / "reviews")
    changelog_path = str(tmp_path / "log")
    run("load-reviews", "--input", table_path(small_dir, "game_reviews"), *table_args)
    awarded_df = load_table(spark, small_dir, "game_reviews").filter("awards > 0")
    awarded_df.selectExpr("*", "1 AS sequence", "'delete' AS operation").write.parquet(
        changelog_path
    )
    run("merge-reviews", *table_args, "--changes", changelog_path)
    expected_sql = "FROM game_reviews WHERE (awards > 0) IS NOT TRUE"
    assert_matches_sql(
        read_published(spark, str(tmp_path / "reviews")), expected_sql, small_dir
    )


def test_report_accepts_platform_and_title_options_where_supported(
    spark, small_dir, tmp_path
):
    def run_report(*args):
        run("report", *args, "--data", small_dir, "--output", tmp_path)
        return read_published(spark, str(tmp_path))

    rates_df = run_report("app_update_rate", "--ios", "Web")
    assert_rows(rates_df.select("platform"), [("Web",), ("Android",)])
    first_row = run_report("title_average_awards").first()
    assert_rows(
        run_report("title_average_awards", "--title", first_row.title), [first_row]
    )
    with pytest.raises(SystemExit, match="payer_share takes no title"):
        run_report("payer_share", "--title", "x")
