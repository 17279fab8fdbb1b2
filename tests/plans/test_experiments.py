from __future__ import annotations

from datetime import datetime

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.experiments import jobs, outcomes, queries, sql
from tallyhouse.sources.versioned import read_published
from tests.support import (
    assert_matches_sql,
    assert_rows,
    export_csv,
    make_raw_table,
    collect_rows,
    run_sql,
)

REFERENCE_SQL = {
    queries.ab_scoped_records: sql.SCOPED_RECORDS,
    queries.ab_arm_overlap: sql.ARM_OVERLAP,
    queries.ab_group_sizes: sql.GROUP_SIZES,
    queries.ab_balance: sql.BALANCE,
    queries.ab_daily_sessions: sql.DAILY_SESSIONS,
    queries.ab_conversion: sql.CONVERSION,
    queries.ab_cumulative_curves: sql.CUMULATIVE_CURVES,
    queries.ab_all_tests_significance: sql.ALL_EXPERIMENTS_TESTED,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_curves_put_missing_values_last_and_step_through_ties(spark):
    noon = datetime(2025, 6, 1, 12)
    purchases = [(None, 5.0), (noon, None), (noon, 25.0), (noon, 10.0)]
    records = make_raw_table(
        spark,
        "ab_records",
        [{"record_kind": "participant", "ab_test": "x", "test_group": "A"}]
        + [
            {"record_kind": "purchase", "event_dt": at, "revenue": paid}
            for at, paid in purchases
        ],
        user_id="u",
    )
    assert_rows(
        outcomes.cumulative_curves(records, "x"),
        [
            ("A", 1, noon, 10.0, 0.25, 10.0, 0.25),
            ("A", 2, noon, 25.0, 0.5, 35.0, 0.875),
            ("A", 3, noon, None, 0.75, None, None),
            ("A", 4, None, 5.0, 1.0, 40.0, 1.0),
        ],
    )
    assert_rows(outcomes.conversion(records, "x"), [("A", 0, 1, None, None)])


@pytest.fixture
def exports(small_dir, tmp_path):
    folder = tmp_path / "exports"
    for kind, schema in jobs.EXPORT_SCHEMAS.items():
        columns = ", ".join(column.split()[0] for column in schema.split(","))
        rows = f"SELECT {columns} FROM ab_records WHERE record_kind = '{kind}'"
        export_csv(rows, small_dir, folder / f"{kind}.csv")
    return folder


def test_the_evaluation_writes_every_report(spark, small_dir, exports, tmp_path):
    main(["evaluate-experiment", f"--input={exports}", f"--output={tmp_path / 'out'}"])

    def written(name):
        return read_published(spark, str(tmp_path / "out" / name))

    for query in list(REFERENCE_SQL)[1:-1]:
        assert_matches_sql(written(query.__name__), REFERENCE_SQL[query], small_dir)
    tested = f"FROM ({sql.ALL_EXPERIMENTS_TESTED}) WHERE ab_test = 'payment_funnel'"
    ((_, *expected),) = collect_rows(run_sql(tested, small_dir))
    assert_rows(
        written("ab_test_evaluation"), [(written("ab_arm_overlap").count(), *expected)]
    )
    assert written("duplicate_rows").count() == 4
    assert written("missing_values").count() == 12 == written("input_review").count()


def test_an_unreadable_time_fails_the_job_before_anything_is_written(
    spark, exports, tmp_path
):
    # A damaged line, made up for the test.
    with open(exports / "session.csv", "a") as sessions:
        sessions.write("someone,2025-06-31 10:00:00\n")
    with pytest.raises(
        Exception, match="session_start is not a timestamp_ntz: 2025-06-31"
    ):
        jobs.evaluate_experiment(spark, str(exports), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
