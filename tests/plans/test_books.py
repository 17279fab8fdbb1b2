from __future__ import annotations

import logging
from datetime import date

import numpy as np
import pytest

from tallyhouse.plans.books import apps, jobs, queries, sql, usage
from tallyhouse.plans.books.labels import Platforms
from tallyhouse.sources.tables import load_tables
from tallyhouse.sources.versioned import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_raw_table,
    collect_rows,
    run_sql,
)

REFERENCE_SQL = {
    queries.book_usage_enriched: sql.ENRICHED_USAGE,
    queries.book_join_coverage: sql.JOIN_COVERAGE,
    queries.book_top_places: sql.TOP_PLACES,
    queries.book_top_dual_format_titles: sql.TOP_DUAL_FORMAT_TITLES,
    queries.book_top_authors: sql.TOP_AUTHORS,
    queries.book_user_segments: sql.USER_SEGMENTS,
    queries.book_workday_weekend_hours: sql.WORKDAY_WEEKEND_HOURS,
    queries.book_session_dispersion: sql.SESSION_DISPERSION,
    queries.app_latest_version_adoption: sql.LATEST_VERSION_ADOPTION,
    queries.app_update_rate: sql.UPDATE_RATE,
    queries.book_tag_stats: sql.TAG_STATS,
    queries.book_untagged_keyword: sql.UNTAGGED_KEYWORD,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_enrichment_row_counts_match_join_inputs_and_output(spark, data_dir):
    usage_log, content = load_tables(spark, data_dir, "audition", "book_content")
    expected = (
        usage_log.count(),
        content.count(),
        usage.enrich(usage_log, content).count(),
    )
    assert_rows(usage.enrichment_row_counts(usage_log, content), [expected])


def test_approx_fences_have_bounded_rank_error_and_exact_counts(spark, data_dir):
    statement = "SELECT usage_platform_ru, list(hours) FROM audition WHERE hours NOTNULL GROUP BY 1"
    hours = {
        platform: np.array(values)
        for platform, values in collect_rows(run_sql(statement, data_dir))
    }
    fences = queries.usage_hours_fences_approx(spark, data_dir).collect()
    assert len(fences) == len(hours)
    for row in fences:
        values = hours[row.platform]
        for prob, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert estimate in values
            assert (values < estimate).mean() <= prob + 0.001
            assert (values <= estimate).mean() >= prob - 0.001
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert (row.value_count, row.outlier_count) == (
            len(values),
            sum(values > row.upper_fence),
        )


def test_seventy_percent_audio_is_segmented_as_listener_with_custom_platform_names(
    spark,
):
    usage_log = make_raw_table(
        spark,
        "audition",
        [
            {"main_content_id": "audio", "hours": 7.0},
            {"main_content_id": "text", "hours": 3.0},
        ],
        puid="u",
        usage_platform_ru="App iOS",
    )
    content = make_raw_table(
        spark,
        "book_content",
        [
            {"main_content_id": "audio", "main_content_type": "Audiobook"},
            {"main_content_id": "text", "main_content_type": "Book"},
        ],
    )
    segments = usage.user_segments(
        usage_log, content, platforms=Platforms(ios="App iOS")
    )
    assert_rows(segments, [("App iOS", "listener", 1)])


def test_last_version_per_user_is_selected_across_platforms(spark):
    columns = ("usage_platform_ru", "app_version", "msk_business_dt_str")
    rows = [
        ("iOS", "1.9", date(2024, 1, 1)),
        ("iOS", "1.10", None),
        ("Android", "1.11", date(2024, 1, 2)),
        ("Android", "2.0", date(2024, 1, 2)),
        ("Android", "3.0-beta", date(2024, 1, 3)),
    ]
    usage_log = make_raw_table(
        spark, "audition", [dict(zip(columns, row)) for row in rows]
    )
    assert_rows(
        apps.latest_version_adoption(usage_log),
        [("iOS", "1.10", 1, 0, 0.0), ("Android", "2.0", 1, 1, 100.0)],
    )


def usage_line(record_id, day, adult, long_hours):
    return f"7,{record_id},u,iOS,{day},1.0,{adult},1.0,{long_hours},false,c,Place,Country\n"


def test_weekend_minutes_truncates_per_row_and_sorts_result(spark, tmp_path, caplog):
    lines = [
        usage_line(1, "2024-01-07", "true", 0.999),
        usage_line(2, "2024-01-07", "true", 0.999),
        usage_line(3, "", "true", -0.999),
        usage_line(4, "2024-01-06", "false", 1),
        usage_line(5, "2024-01-08", "false", ""),
        usage_line(6, "2024-01-08", "", 1),
    ]
    (tmp_path / "usage.csv").write_text("".join(lines))
    with caplog.at_level(logging.INFO, "tallyhouse"):
        minutes = jobs.weekend_minutes_from_csv(spark, str(tmp_path))
    assert collect_rows(minutes) == [
        (True, False, 60),
        (False, True, -59),
        (True, True, 118),
    ]
    assert "loaded 6 usage rows" in caplog.text


def test_missing_record_id_fails_load_and_preserves_existing_table(spark, tmp_path):
    csv_path = tmp_path / "usage.csv"
    output_path = str(tmp_path / "usage")
    csv_path.write_text(
        usage_line(1, "2024-01-07", "true", 1) + usage_line(2, "never", "true", 1)
    )
    load_result = jobs.load_usage_csv(spark, str(csv_path), output_path)
    assert (load_result.rows, load_result.malformed_rows) == (2, 1)

    csv_path.write_text(usage_line("", "2024-01-07", "true", 1))
    with pytest.raises(ValueError, match="1 rows have no audition_id"):
        jobs.load_usage_csv(spark, str(csv_path), output_path)
    assert VersionedTable(spark, output_path).read().count() == 2
