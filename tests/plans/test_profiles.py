from __future__ import annotations

import pytest

from tallyhouse.plans.profiles import jobs, queries, sql
from tallyhouse.sources.versioned import read_published
from tests.support import assert_matches_sql, assert_rows

REFERENCE_SQL = {
    queries.profile_missing: sql.MISSING_VALUES,
    queries.profile_numeric: sql.NUMERIC_RANGES,
    queries.profile_categories: sql.CATEGORY_VALUES,
    queries.profile_duplicates: sql.DUPLICATE_ROWS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_load_exports_infers_schema_and_strips_column_prefix(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,geo.size\n1,2.5\n2,\n")
    exports = {"things": str(tmp_path / "a.csv")}
    report = jobs.load_exports_with_inferred_schema(
        spark, exports, str(tmp_path), prefix="geo."
    )
    assert_rows(
        report, [("things", "id", "integer", 2, 2), ("things", "size", "decimal", 2, 1)]
    )
    published = read_published(spark, str(tmp_path / "things"))
    assert published.dtypes == [("id", "bigint"), ("size", "double")]
    assert_rows(published, [(1, 2.5), (2, None)])
