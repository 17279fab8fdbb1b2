from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.sources import files
from tallyhouse.sources.versioned import VersionedTable
from tests.support import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def test_table_can_be_overwritten_by_query_on_itself(spark, table):
    original_df = table.publish(spark.range(3))
    table.publish(table.read().filter("id > 0"), tag="trimmed")
    assert_rows(table.read(), [(1,), (2,)])
    assert table.current_tag() == "trimmed"
    assert original_df.count() == 3


def test_lists_superseded_snapshots(spark, table):
    for i in range(3):
        table.publish(spark.range(i, i + 1))
    assert_rows(spark.read.parquet(*table.superseded_folders()), [(0,), (1,)])


def test_reads_and_writes_do_not_list_snapshots(spark, table, monkeypatch):
    table.publish(spark.range(1))
    monkeypatch.delattr(files, "child_names")
    table.publish(spark.range(2))
    assert table.read().count() == 2


@pytest.mark.parametrize("pointer", ["", "v0000", "v00000001"])
def test_read_tolerates_truncated_or_stale_pointer(spark, table, pointer):
    for row_count in (1, 2):
        table.publish(spark.range(row_count))
    Path(table.path, "_CURRENT").write_text(pointer)
    assert table.read().count() == 2


def test_failed_write_preserves_current_snapshot(spark, table):
    table.publish(spark.range(1))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id")
        )
    assert_rows(table.read(), [(0,)])
    assert_rows(table.publish(spark.range(5, 6)), [(5,)])
    assert_rows(table.read(), [(5,)])


def test_uncommitted_snapshot_is_not_visible(spark, table):
    def interrupt():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        table.publish(spark.range(3), before_commit=interrupt)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_partitioned_table_preserves_schema(spark, table):
    empty_df = spark.range(0).selectExpr("id AS `odd, name.`", "string(id) AS part")
    table.publish(empty_df, partition_by=["part"])
    assert table.read().dtypes == empty_df.dtypes


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for _ in range(2):
        VersionedTable(spark, str(tmp_path)).publish(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"
