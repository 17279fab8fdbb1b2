from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.sources.csv_dialect import Dialect
from tallyhouse.sources.exports import export_table
from tallyhouse.sources.tables import table_path
from tallyhouse.sources.versioned import VersionedTable
from tests.support import assert_rows, collect_rows, run_sql

REVIEW_TYPES = ["BIGINT"] * 3 + ["VARCHAR"] + ["INTEGER"] * 3 + ["DATE"]


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def current_export_dir(export_root):
    return export_root / (export_root / "_CURRENT").read_text()


def test_reexported_reviews_are_readable_by_external_tools(
    spark, data_dir, tmp_path, capsys
):
    table_arg = f"--table={tmp_path / 'reviews'}"
    output = tmp_path / "out"
    export_args = [
        "export",
        table_arg,
        f"--output={output}",
        "--format",
        "parquet",
        "csv",
    ]
    main(["load-reviews", table_arg, f"--input={table_path(data_dir, 'game_reviews')}"])
    main(export_args)
    special_chars = "concat(' a\"', chr(13), chr(10), 'b,', chr(10), chr(92), chr(13))"
    change_args = (
        "--delete-where=awards > 0",
        "--update",
        "review",
        special_chars,
        "helpful = 1",
    )
    main(["correct-reviews", table_arg, f"--data={data_dir}", *change_args])
    capsys.readouterr()
    main(export_args)

    expected_sql = f"""SELECT * REPLACE (if(helpful = 1, {special_chars}, review) AS review)
                    FROM game_reviews WHERE (awards > 0) IS NOT TRUE"""
    expected = collect_rows(run_sql(expected_sql, data_dir))
    assert capsys.readouterr().out.count(f" {len(expected)}|") == 4
    assert_rows(pq.read_table(current_export_dir(output / "parquet")), expected)
    parts = sorted(current_export_dir(output / "csv").glob("[!_.]*"))
    assert all(part.read_bytes().startswith(b"review_id,player_id,") for part in parts)
    assert all(part.read_bytes().endswith(b"\r\n") for part in parts)
    columns = {f"c{i}": data_type for i, data_type in enumerate(REVIEW_TYPES)}
    actual = duckdb.sql(
        f"""FROM read_csv({list(map(str, parts))}, columns = {columns}, auto_detect = false,
                          header = true, quote = '"', escape = '"', allow_quoted_nulls = false)"""
    )
    assert_rows(actual.to_arrow_table(), expected)

    main(
        [
            "load-reviews",
            table_arg,
            f"--input={current_export_dir(output / 'csv')}",
            "--format=csv",
        ]
    )
    assert_rows(VersionedTable(spark, str(tmp_path / "reviews")).read(), expected)


def test_export_can_preserve_snapshot_row_order(spark, table, tmp_path):
    table.publish(spark.range(5))
    table.publish(spark.range(1).union(spark.range(1, 9000)))
    exports = export_table(
        table, str(tmp_path), dialect=Dialect(line_end="\n"), keep_order=True
    )
    assert collect_rows(pq.read_table(exports["parquet"].folder)) == [
        (i,) for i in range(9000)
    ]
    parts = sorted(Path(exports["csv"].folder).glob("part-*"))
    lines = [line for part in parts for line in part.read_bytes().split(b"\n")[1:-1]]
    assert list(map(int, lines)) == list(range(9000))


def test_export_failing_round_trip_validation_is_not_committed(spark, table, tmp_path):
    class LossyDialect(Dialect):
        def write(self, df, path):
            super().write(df.fillna(""), path)

    table.publish(spark.range(2).selectExpr("id", "IF(id = 0, 'a', NULL) AS note"))
    valid_export = export_table(table, str(tmp_path), ["csv"])["csv"]
    with pytest.raises(RuntimeError, match="doesn't give back"):
        export_table(table, str(tmp_path), ["csv"], LossyDialect())
    assert current_export_dir(tmp_path / "csv") == Path(valid_export.folder)
    with pytest.raises(ValueError, match="cannot export as xml"):
        export_table(table, str(tmp_path), ["xml"])
