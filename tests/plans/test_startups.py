from __future__ import annotations

import logging
import zipfile
from datetime import date, datetime

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.startups import cleaning, funding, jobs, markets, queries, sql
from tallyhouse.sources.tables import FUNDING_TYPES
from tallyhouse.sources.versioned import read_published
from tests.support import (
    assert_matches_sql,
    assert_rows,
    export_csv,
    make_df,
    make_raw_table,
)

REFERENCE_SQL = {
    queries.startup_typed: sql.PARSED_LINES,
    queries.startup_repeated_names: sql.DUPLICATE_NAMES,
    queries.startup_year_coverage: sql.YEAR_COVERAGE,
    queries.startup_funding_fences: sql.FUNDING_FENCES,
    queries.startup_market_crosstab: sql.COMPANIES_BY_COUNTRY_AND_MARKET,
}
STUDY_REFERENCE_SQL = {
    queries.startup_clean: sql.CLEAN_COMPANIES,
    queries.startup_cleaning_loss: sql.DROPPED_ROWS_SUMMARY,
    queries.startup_date_anomalies: sql.DATE_ANOMALIES,
    queries.startup_funding_groups: sql.FUNDING_GROUPS,
    queries.startup_market_tiers: sql.MARKET_TIERS,
    queries.startup_market_outliers: sql.MARKET_OUTLIERS,
    queries.startup_top_outlier_markets: sql.TOP_OUTLIER_SEGMENTS,
    queries.startup_funding_types: sql.FUNDING_BY_TYPE,
    queries.startup_yearly_round_size: sql.YEARLY_ROUND_SIZE,
    queries.startup_growing_markets: sql.GROWING_MARKETS,
}
REFERENCE_SQL |= STUDY_REFERENCE_SQL


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_cleaning_keeps_the_first_usable_line_and_reports_colliding_names(
    spark, tmp_path, caplog
):
    export = make_raw_table(
        spark,
        "startups",
        [
            {"line_no": 5, "name": "acme_1"},
            {"line_no": 4, "name": "Ac me", "homepage_url": "other"},
            {"line_no": 3, "name": "ACME"},
            {"line_no": 2, "name": "Acme!"},
            {"line_no": 1, "name": "Acme", "funding_total_usd": " - "},
        ],
        funding_total_usd="1,000",
        first_funding_at="2012-01-01",
        last_funding_at="2012-01-02",
    )
    with caplog.at_level(logging.INFO, "tallyhouse"):
        companies = jobs.write_cleaned_companies(
            cleaning.parse_export(export), str(tmp_path)
        )
    names = {2: "acme", 4: "acme_1", 5: "acme_1"}
    assert_rows(
        companies.select("line_no", "name", "market", "mid_funding_at"),
        [
            (line, name, "unknown", datetime(2012, 1, 1, 12))
            for line, name in names.items()
        ],
    )
    assert "1 names still repeat" in caplog.text


def test_the_study_drops_namesakes_of_outliers_before_judging_the_years(spark):
    rows = [
        ("a", 2010, 60, True),
        ("a", 2011, 1, False),
        ("b", 2011, 49, False),
        ("c", 2012, 50, False),
    ]
    flagged = make_df(
        spark,
        "name string, mid_funding_at timestamp_ntz, funding_rounds int, is_outlier boolean",
        [(name, datetime(year, 1, 1), count, flag) for name, year, count, flag in rows],
    )
    assert_rows(markets.build_study_table(flagged).select("name"), [("c",)])


def test_funding_groups_by_count_and_span(spark):
    cases = {
        (1.0, date(2014, 1, 1)): "once",
        (2.0, date(2011, 1, 1)): "till_a_year",
        (None, date(2009, 1, 1)): "till_a_year",
        (0.0, date(2011, 1, 2)): "more_than_year",
    }
    companies = make_df(
        spark,
        "funding_rounds double, last_funding_at date, first_funding_at date",
        [(*case, date(2010, 1, 1)) for case in cases],
    )
    assert_rows(
        companies.select("funding_rounds", "last_funding_at", funding.funding_group()),
        [(*case, group) for case, group in cases.items()],
    )


def test_returns_over_no_funding_or_above_the_limit_are_blank(spark):
    cases = [
        (0.0, 0.0, 0.0),
        (1.0, 0.0, None),
        (5.0, 1e6, 500.0),
        (6.0, 1e6, None),
        (None, 1e6, None),
        (1.0, None, None),
    ]
    years = make_df(
        spark,
        "year int, returns_millions double, seed_usd double",
        [(year, returned, raised) for year, (returned, raised, _) in enumerate(cases)],
    )
    study = years.selectExpr("year AS mid_funding_year", "seed_usd").dropna()
    returns = years.selectExpr(
        "year", "'seed' AS funding_type", "returns_millions"
    ).dropna()
    assert_rows(
        funding.return_ratio(study, returns, ["seed"]),
        [(year, "seed", *case) for year, case in enumerate(cases)],
    )


def test_the_study_writes_every_report(spark, plain_dir, tmp_path):
    tables, archives = plain_dir, tmp_path / "in"
    for name, lines in {"early": "line_no < 900", "late": "line_no >= 900"}.items():
        text = archives / f"{name}.csv"
        padded = (
            f"""SELECT * RENAME (market AS " market ") FROM startups WHERE {lines}"""
        )
        export_csv(padded, tables, text, separator=";")
        with zipfile.ZipFile(archives / f"{name}.zip", "w") as archive:
            archive.write(text, text.name)
    returns = tmp_path / "returns.csv"
    returns.write_text(
        f"year,{','.join(FUNDING_TYPES)}\n2013{',1.5' * 13}\n2014{',2' * 13}\n"
    )

    output = tmp_path / "out"
    main(
        [
            "study-startups",
            f"--input={archives}",
            f"--output={output}",
            f"--returns={returns}",
        ]
    )

    def written(name):
        return read_published(spark, str(output / name))

    assert_matches_sql(written("startup_funding_study"), sql.STUDY_TABLE, tables)
    for query, statement in STUDY_REFERENCE_SQL.items():
        assert_matches_sql(written(query.__name__), statement, tables)
    assert_rows(
        written("startup_return_totals"), [(kind, 3.5) for kind in FUNDING_TYPES]
    )
    assert written("startup_return_ratio").filter("returns_millions > 0").count() == 10
    assert written("input_review").count() == 58
