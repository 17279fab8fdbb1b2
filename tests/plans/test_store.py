from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tallyhouse.plans.store import audits, exports, history, mart, queries, reviews, sql
from tallyhouse.sources.tables import load_table
from tallyhouse.sources.versioned import VersionedTable, read_published
from tests.support import (
    NO_COALESCING,
    assert_matches_sql,
    assert_rows,
    make_raw_table,
    collect_rows,
    rows_scanned,
    settings,
)

REFERENCE_SQL = {
    queries.store_primary_key_audit: sql.PRIMARY_KEY_AUDIT,
    queries.store_foreign_key_audit: sql.FOREIGN_KEY_AUDIT,
    queries.title_average_awards: sql.AVERAGE_AWARDS,
    queries.player_library: sql.LIBRARY,
    queries.player_library_wide: sql.DETAILED_LIBRARY,
    queries.owned_versus_played: sql.OWNED_VERSUS_PLAYED,
    queries.achievements_by_game_lookup: sql.ACHIEVEMENTS_FOR_GAME,
    queries.history_sorted_by_player: sql.FULL_HISTORY,
    queries.history_partitioned_load: sql.ACCEPTED_HISTORY,
    queries.history_rejected_rows: sql.REJECTED_HISTORY,
    queries.player_activity_mart: sql.ACTIVITY_MART,
    queries.review_counters_widen: sql.WIDENED_REVIEWS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_average_awards_filters_by_title(spark, small_dir):
    row = queries.title_average_awards(spark, small_dir).first()
    assert_rows(queries.title_average_awards(spark, small_dir, row.title), [row])


def test_audit_orphan_counts_match_written_rows(spark, small_dir, tmp_path):
    results = audits.audit_foreign_keys(spark, small_dir, str(tmp_path)).collect()
    orphans_df = read_published(spark, str(tmp_path / "orphan_rows"))
    assert orphans_df.count() == sum(result.orphan_rows for result in results) > 0


def test_optional_table_is_audited_only_on_request(spark, small_dir, tmp_path):
    for table_path in Path(small_dir).iterdir():
        (tmp_path / table_path.name).symlink_to(table_path)
    spark.range(2).toDF("player_id").write.parquet(str(tmp_path / "friends.parquet"))
    assert (
        audits.audit_foreign_keys(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 5
    )
    audit_df = audits.audit_foreign_keys(
        spark, str(tmp_path), str(tmp_path / "out"), ["friends"]
    )
    assert audit_df.count() == 6
    assert ("friends", "player_id", 2, 0, 2, 2, False) in collect_rows(audit_df)


def test_library_export_is_sorted_across_part_files(spark, small_dir, tmp_path):
    with settings(spark, NO_COALESCING):
        exports.write_library(spark, small_dir, str(tmp_path))
    part_files = sorted(tmp_path.glob("*/*.parquet"))
    tables = [
        pq.read_table(path, columns=["country", "developers"]) for path in part_files
    ]
    keys = [key for table in tables for key in collect_rows(table)]
    assert len(part_files) > 1
    assert keys == sorted(
        keys, key=lambda key: [(value is None, value) for value in key]
    )


def test_date_range_prunes_partitions_and_reload_is_idempotent(
    spark, small_dir, tmp_path
):
    table = history.load_history(spark, small_dir, str(tmp_path))
    partitions = {path.name for path in tmp_path.glob("*/verdict=accepted/*")}
    assert partitions == {f"acquired_year={year}" for year in range(2020, 2025)}
    range_df = table.between(datetime(2022, 3, 1), datetime(2022, 6, 1))
    assert (
        0
        < rows_scanned(range_df)
        <= table.accepted().filter("acquired_year = 2022").count()
    )

    expected = collect_rows(table.accepted())
    assert_rows(
        history.load_history(spark, small_dir, str(tmp_path)).accepted(), expected
    )


def test_strict_load_writes_nothing_unless_all_rows_are_valid(spark, tmp_path):
    players = make_raw_table(spark, "players", [{"player_id": 1}])
    games = make_raw_table(
        spark, "games", [{"game_id": 1, "achievement_ids": ["a", "a", None]}]
    )
    history_df = make_raw_table(
        spark,
        "achievement_history",
        [{"player_id": 1, "achievement_id": "a"}, {}, {"player_id": 2}],
        date_acquired=datetime(2020, 1, 1),
    )
    table = history.PartitionedHistory(spark, str(tmp_path / "history"))
    with pytest.raises(history.RejectedRowsError, match="unknown_player"):
        table.load(history.validate(history_df, players, games), strict=True)
    assert not Path(table.path).exists()

    valid_df = history_df.filter("player_id IS DISTINCT FROM 2")
    table.load(history.validate(valid_df, players, games), strict=True)
    assert table.accepted().count() == 2


def test_mart_applies_midnight_cutoff_and_requires_more_than_three_purchases(spark):
    purchases = [
        (1, 10),
        (1, 10),
        (1, 98),
        (1, 99),
        (2, 10),
        (2, 98),
        (2, 99),
        (2, None),
    ]
    inputs = mart.MartInputs(
        make_raw_table(spark, "players", [{"player_id": 1}, {"player_id": 2}]),
        make_raw_table(
            spark, "games", [{"game_id": 10, "title": "T", "achievement_ids": ["a"]}]
        ),
        make_raw_table(
            spark,
            "game_purchases",
            [{"player_id": p, "game_id": g} for p, g in purchases],
        ),
        make_raw_table(spark, "game_reviews", []),
    )
    cutoff = datetime(2024, 12, 31)
    history_df = make_raw_table(
        spark,
        "achievement_history",
        [
            {"player_id": 1, "date_acquired": cutoff},
            {"player_id": 1, "date_acquired": cutoff.replace(second=1)},
            {"player_id": 2, "date_acquired": cutoff},
        ],
        achievement_id="a",
    )
    mart_df = mart.whole_mart(history_df, inputs)
    assert_rows(
        mart_df, [(1, "Not specified", 10, "T", "a", cutoff, None, None, 0, 0, 0)] * 2
    )


@pytest.fixture
def stored_reviews(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "reviews"))
    rows = [{"review_id": review_id, "helpful": 0} for review_id in (1, 2, 3)]
    reviews.store_reviews(table, make_raw_table(spark, "game_reviews", rows))
    return table


def test_corrections_apply_in_order_and_report_rejected_rows(spark, stored_reviews):
    games = make_raw_table(spark, "games", [{"game_id": 7}])
    new_rows = [
        {"review_id": key, "game_id": game_id}
        for key, game_id in [(1, 7), (2, 7), (4, 8)]
    ]
    result = reviews.apply_corrections(
        stored_reviews,
        games,
        [
            reviews.Delete(col("review_id") == 1),
            reviews.Insert(make_raw_table(spark, "game_reviews", new_rows)),
            reviews.Update(col("game_id") == 7, {"helpful": lit(9)}),
        ],
    )
    assert_rows(
        stored_reviews.read().select("review_id", "helpful"), [(1, 9), (2, 0), (3, 0)]
    )
    assert_rows(
        result.refused.select("review_id", "refusal"),
        [(2, "existing review_id"), (4, "unknown game_id")],
    )


def test_updating_key_column_raises(spark, stored_reviews):
    key_update = reviews.Update(lit(True), {"review_id": lit(1)})
    with pytest.raises(ValueError, match="delete it and insert it"):
        reviews.apply_corrections(
            stored_reviews, make_raw_table(spark, "games", []), [key_update]
        )


def test_merge_batch_reports_counts_and_is_idempotent(spark, stored_reviews):
    batch = make_raw_table(
        spark, "game_reviews", [{"review_id": n} for n in (2, 3, 4, 5)], helpful=1
    ).selectExpr(
        "*", "1 AS sequence", "IF(review_id = 3, 'delete', 'put') AS operation"
    )
    for expected_counts in [(2, 1, 1), (0, 3, 0)]:
        merged = reviews.merge_batch(stored_reviews, batch)
        assert (merged.inserted, merged.updated, merged.deleted) == expected_counts
        assert_rows(
            merged.reviews.select("review_id", "helpful"),
            [(1, 0), (2, 1), (4, 1), (5, 1)],
        )


def test_widened_table_accepts_large_counters_and_is_not_rewritten_again(
    spark, stored_reviews
):
    reviews.widen_counters(stored_reviews)
    widened_files = stored_reviews.read().inputFiles()
    reviews.widen_counters(stored_reviews)
    assert stored_reviews.read().inputFiles() == widened_files

    update = reviews.Update(col("review_id") == 1, {"helpful": lit(2**40)})
    result = reviews.apply_corrections(
        stored_reviews, make_raw_table(spark, "games", []), [update]
    )
    assert_rows(result.reviews.agg(F.max("helpful")), [(2**40,)])


def test_null_review_id_raises_and_leaves_table_unchanged(spark, stored_reviews):
    with pytest.raises(ValueError, match="1 rows have no review_id"):
        reviews.store_reviews(
            stored_reviews, make_raw_table(spark, "game_reviews", [{}])
        )
    assert stored_reviews.read().count() == 3


def test_corrections_commit_atomically_to_one_parquet_directory(
    spark, small_dir, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    games = make_raw_table(spark, "games", [])
    before_df = reviews.store_reviews(
        table, load_table(spark, small_dir, "game_reviews")
    )
    min_id, max_id = before_df.agg(F.min("review_id"), F.max("review_id")).first()
    corrections = [
        reviews.Delete(col("review_id") == min_id),
        reviews.Insert(
            make_raw_table(spark, "game_reviews", [{"review_id": max_id + 1}])
        ),
        reviews.Update(col("review_id") == max_id, {"helpful": lit(-1)}),
    ]
    failing_update = reviews.Update(
        col("review_id") == max_id, {"review": raise_error("stop")}
    )
    with pytest.raises(Exception, match="stop"):
        reviews.apply_corrections(table, games, [*corrections, failing_update])
    assert_rows(table.read(), collect_rows(before_df))

    after_df = reviews.apply_corrections(table, games, corrections).reviews
    assert_rows(pq.read_table(table.current_folder()), collect_rows(after_df))
    assert_rows(
        after_df.exceptAll(before_df).select("review_id"), [(max_id,), (max_id + 1,)]
    )
    assert_rows(
        before_df.exceptAll(after_df).select("review_id"), [(min_id,), (max_id,)]
    )
