from __future__ import annotations

import pytest

from tallyhouse.plans.taxi import sql
from tallyhouse.sources import files
from tallyhouse.sources.jdbc import Database, create_embedded_database
from tests.support import assert_rows, make_raw_table


@pytest.fixture
def database(spark):
    return create_embedded_database(spark)


def write_trips(spark, path, payment_type):
    trips = [{"fare": 2.0, "trip_total": 3.0}, {"fare": 4.0}]
    make_raw_table(spark, "taxi_trips", trips, payment_type=payment_type).write.parquet(
        str(path)
    )
    return str(path)


def test_wait_for_data_times_out_until_success_marker_exists(spark, tmp_path):
    for filename in ("part-0.parquet", "part-1.parquet", "_SUCCESS"):
        with pytest.raises(TimeoutError):
            files.wait_for_data(spark, str(tmp_path), poll_seconds=1, timeout_seconds=0)
        (tmp_path / filename).touch()
    files.wait_for_data(spark, str(tmp_path), poll_seconds=1, timeout_seconds=0)


def test_replace_table_removes_duplicates_from_task_retry(spark, database):
    class FlakyDatabase(Database):
        retries = [spark.range(1)]

        def read(self, spark, table):
            if self.retries:
                self.retries.pop().write.jdbc(self.url, table, mode="append")
            return super().read(spark, table)

    assert_rows(
        FlakyDatabase(database.url).replace_table(spark.range(2), "numbers"),
        [(0,), (1,)],
    )
