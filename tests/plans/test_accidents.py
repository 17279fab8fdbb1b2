from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.cli import main
from tallyhouse.operators.association import phi_k
from tallyhouse.plans.accidents import queries, sql
from tallyhouse.plans.accidents.preparation import Accidents
from tallyhouse.sources.layouts import read_wide
from tallyhouse.sources.versioned import VersionedTable, read_published
from tests.support import (
    assert_matches_sql,
    assert_rows,
    export_csv,
    make_raw_table,
    collect_rows,
    run_sql,
)

REFERENCE_SQL = {
    queries.accident_prepare: sql.PREPARED_ACCIDENTS,
    queries.accident_box_stats: sql.BOX_STATS,
    queries.accident_pair_chi_square: sql.PAIR_CHI_SQUARE,
    queries.accident_weather_crosstab: sql.WEATHER_CROSSTAB,
    queries.accident_driver_gender_shares: sql.GENDER_SHARES_BY_LIGHT,
    queries.accident_cohort_comparison: sql.COHORT_COMPARISON,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_phi_k_matrix_follows_from_the_chi_squares(spark, data_dir):
    expected = {}
    for a, b, rows, across, down, chi_square in collect_rows(
        run_sql(sql.PAIR_CHI_SQUARE, data_dir)
    ):
        expected[a, b] = expected[b, a] = phi_k(chi_square, rows, across, down)
        expected[a, a] = expected[b, b] = 1.0
    matrix = collect_rows(queries.accident_phi_k_matrix(spark, data_dir))
    assert len(matrix) == 64
    assert {(a, b): value for a, b, value in matrix} == pytest.approx(
        expected, abs=1e-7
    )


def test_persons_are_pooled_by_id_and_copies_go_before_the_time_is_cut(spark):
    walker = {"role": "walker"}
    accidents = Accidents.from_nested(
        make_raw_table(
            spark,
            "accidents",
            [
                {
                    "id": 1,
                    "datetime": "2020-01-01 08:00:00",
                    "participants": [walker, walker],
                },
                {"id": 1, "datetime": "2020-01-01 09:00:00", "participants": []},
                {"id": 2, "datetime": "unknown", "participants": None},
            ],
        )
    )
    day = date(2020, 1, 1)
    assert_rows(
        accidents.prepared().select("id", "accident_date", "role"),
        [(1, day, "walker"), (1, day, "walker"), (2, None, None)],
    )
    assert_rows(accidents.merged().select("id", "copies"), [(1, 2), (1, 2), (2, 1)])


def test_a_million_copies_are_counted_and_not_paired(spark):
    copies = spark.range(10**6).selectExpr(
        "7L AS id", "array(struct('a' AS role)) AS participants"
    )
    assert_rows(Accidents.from_nested(copies).merged(), [(7, "a", 10**12)])


def test_a_tally_does_not_pair_all_reports_of_an_id_with_all_its_persons(spark):
    crowd = spark.range(10**5).selectExpr(
        "7L AS id",
        "id AS datetime",
        "'dark' AS light",
        "array(struct(id AS role)) AS participants",
    )
    assert_rows(Accidents.from_nested(crowd).tally(["light"]), [("dark", 10**10)])


def test_the_study_writes_every_report(spark, small_dir, tmp_path):
    info = """SELECT id, COLUMNS(* EXCLUDE (id, participants)) AS 'properties.\\0' FROM accidents"""
    persons = "SELECT id, unnest(participants, recursive := true) FROM accidents"
    export_csv(info, small_dir, tmp_path / "in" / "info.csv")
    export_csv(persons, small_dir, tmp_path / "in" / "persons.csv")
    main(
        [
            "study-accidents",
            f"--input={tmp_path / 'in'}",
            f"--output={tmp_path / 'out'}",
        ]
    )

    def written(name):
        return read_published(spark, str(tmp_path / "out" / name))

    for query in REFERENCE_SQL.keys() - {queries.accident_pair_chi_square}:
        assert_matches_sql(written(query.__name__), REFERENCE_SQL[query], small_dir)
    assert written("accident_phi_k_matrix").count() == 64
    assert written("input_review").count() == 12

    merged = run_sql(sql.MERGED_ACCIDENTS, small_dir)
    summary = written("accident_study").first()
    assert summary.merged_rows == merged.num_rows
    assert summary.prepared_rows == written("accident_prepare").count()
    assert_rows(
        written("missing_values").select("column_name", "row_count", "missing_count"),
        [
            (name, merged.num_rows, merged[name].null_count)
            for name in merged.column_names
        ],
    )
    (group,) = read_wide(
        VersionedTable(spark, f"{tmp_path}/out/accident_weather_crosstab_wide")
    )
    wide = group.collect()
    assert_rows(
        written("accident_weather_crosstab"),
        [
            (row.weather, kind, row[kind])
            for row in wide
            for kind in list(row.asDict())[1:]
        ],
    )
