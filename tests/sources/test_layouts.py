from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.sources import layouts
from tallyhouse.sources.versioned import VersionedTable
from tests.support import NO_COALESCING, assert_rows, rows_scanned, settings


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


def test_lookup_prunes_scan_and_returns_all_matching_rows(spark, table):
    layouts.publish_bucketed(
        spark.range(9000).selectExpr("id div 3 AS key", "id"), table, "key"
    )
    for key in (0, 1234):
        assert_rows(
            layouts.lookup_by_key(table, key), [(key, key * 3 + i) for i in range(3)]
        )
        assert rows_scanned(layouts.lookup_by_key(table, key)) < 900
    assert layouts.lookup_by_key(table, -1).count() == 0


def test_lookup_rejects_unbucketed_table(spark, table):
    table.publish(spark.range(3))
    with pytest.raises(ValueError, match="organised"):
        layouts.lookup_by_key(table, 1)


def test_publish_sorted_orders_ascending_nulls_last_and_splits_skewed_key(spark, table):
    base = 2**60
    df = spark.range(0, 24_000, numPartitions=12).selectExpr(
        f"{base} + CASE WHEN id % 3 = 0 THEN 9000 WHEN id % 50 > 0 THEN id END AS key"
    )
    with settings(spark, NO_COALESCING):
        published_df = layouts.publish_sorted(df, table, "key")
    parts = sorted(Path(table.current_folder()).glob("*.parquet"))
    keys_per_file = [pq.read_table(part)["key"].to_pylist() for part in parts]
    expected = sorted(
        (key for (key,) in df.collect()), key=lambda key: (key is None, key)
    )
    assert [key for keys in keys_per_file for key in keys] == expected
    assert max(map(len, keys_per_file)) < 6000
    assert (
        rows_scanned(published_df.filter(f"key BETWEEN {base + 100} AND {base + 200}"))
        < 6000
    )
