from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.store import mart
from tallyhouse.plans.store import sql as store_sql
from tallyhouse.plans.store.mart import MartInputs
from tallyhouse.plans.taxi import sql as taxi_sql
from tallyhouse.sources import files
from tallyhouse.sources.jdbc import create_embedded_database
from tallyhouse.sources.tables import SCHEMAS, load_table, table_path
from tallyhouse.sources.versioned import VersionedTable, read_published
from tallyhouse.streaming import books, experiments, sql, store, taxi
from tallyhouse.streaming.arrivals import (
    Arrivals,
    upsert_batch_totals,
    await_all_streams,
)
from tests.support import assert_matches_sql, assert_rows, only_for_spark, rows_scanned


class FileFeeder:
    """Feed a raw table to a stream file by file, mirroring delivered rows in ``seen_dir``."""

    def __init__(
        self, data_dir: str, table: str, folder: Path, order: str | None = None
    ) -> None:
        self.rows = pq.read_table(table_path(data_dir, table))
        if order:
            self.rows = self.rows.sort_by([(order, "descending")])
        self.inbox = folder / "in"
        self.seen_dir = folder / "seen"
        self.output = str(folder / "out")
        self.arrivals = Arrivals(str(self.inbox), files_per_batch=1)
        self._seen_file = self.seen_dir / f"{table}.parquet"
        self._seen = []
        self.inbox.mkdir()
        self.seen_dir.mkdir()
        for name in SCHEMAS.keys() - {table}:
            (self.seen_dir / f"{name}.parquet").symlink_to(table_path(data_dir, name))

    def deliver(self, rows: pa.Table) -> None:
        self._seen.append(rows)
        path = self.inbox / f"part-{len(self._seen)}.parquet"
        pq.write_table(rows, path)
        pq.write_table(pa.concat_tables(self._seen), self._seen_file)
        # Backdate each file to a year before the previous one to simulate a restored backup.
        mtime = path.stat().st_mtime - len(self._seen) * 365 * 86400
        os.utime(path, (mtime, mtime))

    def forget_last_commit(self) -> None:
        """Delete each checkpoint's last commit to simulate a crash between write and commit."""
        for commits_dir in Path(self.output).glob("progress/*/commits"):
            last_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for name in (f"{last_id}", f".{last_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    def check(self, run: Callable[[], None], read: Callable, expected_sql: str) -> None:
        """Deliver data in three steps, replaying the second, and verify the result after each."""
        chunk_size = self.rows.num_rows // 3 + 1
        chunks = [self.rows.slice(i * chunk_size, chunk_size) for i in range(3)]
        for step, step_chunks in enumerate(
            [chunks[:1], chunks[1:2], [chunks[2], chunks[0]]]
        ):
            for rows in step_chunks:
                self.deliver(rows)
            run()
            if step == 1:
                self.forget_last_commit()
                run()
            assert_matches_sql(read(), expected_sql, str(self.seen_dir))


def test_taxi_summary(spark, rough_dir, tmp_path):
    feeder = FileFeeder(rough_dir, "taxi_trips", tmp_path)
    summary = VersionedTable(spark, f"{feeder.output}/{taxi.SUMMARY}")

    def run():
        await_all_streams(
            taxi.refresh_payment_summary(spark, feeder.arrivals, feeder.output)
        )

    feeder.check(run, summary.read, taxi_sql.PAYMENT_SUMMARY)
    snapshot_dir = summary.current_folder()
    run()
    assert summary.current_folder() == snapshot_dir
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_daily_usage(spark, rough_dir, tmp_path):
    feeder = FileFeeder(rough_dir, "audition", tmp_path)
    content_df = load_table(spark, rough_dir, "book_content")
    feeder.check(
        lambda: await_all_streams(
            books.track_daily_usage(spark, feeder.arrivals, content_df, feeder.output)
        ),
        lambda: read_published(spark, f"{feeder.output}/{books.DAILY_USAGE}"),
        sql.DAILY_USAGE,
    )


@pytest.mark.parametrize(
    "order", [None, "record_kind"], ids=["shuffled", "purchases first"]
)
def test_conversion(spark, rough_dir, tmp_path, order):
    feeder = FileFeeder(rough_dir, "ab_records", tmp_path, order)
    feeder.check(
        lambda: await_all_streams(
            experiments.track_conversion(spark, feeder.arrivals, feeder.output)
        ),
        lambda: read_published(
            spark, f"{feeder.output}/{experiments.CONVERSION_TABLE}"
        ),
        sql.CONVERSION_BY_ARM,
    )


def test_conversion_recovers_from_crash_after_state_update(
    spark, small_dir, tmp_path, monkeypatch
):
    feeder = FileFeeder(small_dir, "ab_records", tmp_path)
    feeder.deliver(feeder.rows)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(experiments, "_with_conversion", lambda counts: 1 / 0)
        await_all_streams(
            experiments.track_conversion(spark, feeder.arrivals, feeder.output)
        )
    await_all_streams(
        experiments.track_conversion(spark, feeder.arrivals, feeder.output)
    )
    published_df = read_published(
        spark, f"{feeder.output}/{experiments.CONVERSION_TABLE}"
    )
    assert_matches_sql(published_df, sql.CONVERSION_BY_ARM, small_dir)


def test_upsert_batch_totals_rejects_out_of_sequence_batches(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))

    def upsert(batch_id):
        upsert_batch_totals(
            table, batch_id, lambda: spark.range(1).selectExpr("id", "1L AS n"), ["id"]
        )

    for batch_id in (0, 1, 1):
        upsert(batch_id)
    for batch_id in (0, 3):
        with pytest.raises(RuntimeError, match="is at batch1"):
            upsert(batch_id)
    assert_rows(table.read(), [(0, 2)])


def test_history(spark, rough_dir, tmp_path):
    feeder = FileFeeder(
        rough_dir, "achievement_history", tmp_path, order="date_acquired"
    )
    feeder.check(
        lambda: await_all_streams(
            *store.append_history(spark, feeder.arrivals, feeder.output)
        ),
        lambda: store.summarize_history(spark, feeder.output),
        sql.HISTORY_BY_YEAR,
    )
    partitions = {
        path.name for path in Path(feeder.output, store.HISTORY).glob("acquired_year=*")
    }
    assert partitions == {f"acquired_year={year}" for year in range(2020, 2025)}


def test_mart(spark, rough_dir, tmp_path):
    feeder = FileFeeder(rough_dir, "achievement_history", tmp_path)
    inputs = MartInputs.load(spark, rough_dir)
    feeder.check(
        lambda: await_all_streams(
            store.append_to_mart(spark, feeder.arrivals, inputs, feeder.output)
        ),
        lambda: store.read_mart(spark, feeder.output),
        store_sql.ACTIVITY_MART,
    )


def test_polling_stream_stays_active_and_ingests_new_files(spark, small_dir, tmp_path):
    feeder = FileFeeder(small_dir, "taxi_trips", tmp_path)
    polling_source = Arrivals(str(feeder.inbox), poll_seconds=1)
    query = taxi.refresh_payment_summary(spark, polling_source, feeder.output)
    try:
        pq.write_table(feeder.rows, feeder.inbox / "_uploading")
        (feeder.inbox / "2026" / "03").mkdir(parents=True)
        (feeder.inbox / "_uploading").rename(
            feeder.inbox / "2026" / "03" / "trips.parquet"
        )
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    published_df = read_published(spark, f"{feeder.output}/{taxi.SUMMARY}")
    assert_matches_sql(published_df, taxi_sql.PAYMENT_SUMMARY, small_dir)


def test_small_batch_avoids_full_read_of_conversion_state(spark, plain_dir, tmp_path):
    feeder = FileFeeder(plain_dir, "ab_records", tmp_path)
    for rows in (feeder.rows.slice(5), feeder.rows.slice(0, 5)):
        feeder.deliver(rows)
        await_all_streams(
            query := experiments.track_conversion(spark, feeder.arrivals, feeder.output)
        )
    operators = query.lastProgress.stateOperators
    assert sum(operator.numRowsTotal for operator in operators) > 10_000
    assert (
        sum(operator.customMetrics["rocksdbGetCount"] for operator in operators) < 200
    )


def test_small_batch_avoids_full_scan_of_mart_lookups(
    spark, plain_dir, tmp_path, monkeypatch
):
    feeder = FileFeeder(plain_dir, "achievement_history", tmp_path)
    inputs = MartInputs.load(spark, plain_dir)
    scanned_rows = []
    original_mart_rows = mart.mart_rows

    def mart_rows_spy(history_df, achievements_df, ownership_df, keep):
        scanned_rows.append(rows_scanned(achievements_df) + rows_scanned(ownership_df))
        return original_mart_rows(history_df, achievements_df, ownership_df, keep)

    monkeypatch.setattr(mart, "mart_rows", mart_rows_spy)
    recent_rows = feeder.rows.filter(
        pc.equal(pc.year(feeder.rows["date_acquired"]), 2024)
    )
    for rows in (feeder.rows, recent_rows.slice(0, 1)):
        feeder.deliver(rows)
        await_all_streams(
            store.append_to_mart(spark, feeder.arrivals, inputs, feeder.output)
        )
        monkeypatch.setattr(mart, "ownership", None)
    assert 0 < scanned_rows[1] < scanned_rows[0] / 5


def test_missing_column_fails_stream_and_leaves_output_unchanged(
    spark, small_dir, tmp_path
):
    feeder = FileFeeder(small_dir, "taxi_trips", tmp_path)
    feeder.deliver(feeder.rows)
    await_all_streams(
        taxi.refresh_payment_summary(spark, feeder.arrivals, feeder.output)
    )
    pq.write_table(
        feeder.rows.rename_columns({"tips": "tip"}), feeder.inbox / "renamed.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match="renamed.parquet lacks the columns tips"
    ):
        await_all_streams(
            taxi.refresh_payment_summary(spark, feeder.arrivals, feeder.output)
        )
    published_df = read_published(spark, f"{feeder.output}/{taxi.SUMMARY}")
    assert_matches_sql(published_df, taxi_sql.PAYMENT_SUMMARY, small_dir)


def stream_jobs(spark, data_dir, output):
    """Map each streaming job name to its (start function, result reader, reference SQL)."""

    def make_reader(name):
        return lambda: read_published(spark, f"{output}/{name}")

    content_df = load_table(spark, data_dir, "book_content")
    inputs = MartInputs.load(spark, data_dir)
    return {
        "taxi": (
            lambda source: [taxi.refresh_payment_summary(spark, source, output)],
            make_reader(taxi.SUMMARY),
            taxi_sql.PAYMENT_SUMMARY,
        ),
        "usage": (
            lambda source: [books.track_daily_usage(spark, source, content_df, output)],
            make_reader(books.DAILY_USAGE),
            sql.DAILY_USAGE,
        ),
        "conversion": (
            lambda source: [experiments.track_conversion(spark, source, output)],
            make_reader(experiments.CONVERSION_TABLE),
            sql.CONVERSION_BY_ARM,
        ),
        "history": (
            lambda source: store.append_history(spark, source, output),
            lambda: store.summarize_history(spark, output),
            sql.HISTORY_BY_YEAR,
        ),
        "mart": (
            lambda source: [store.append_to_mart(spark, source, inputs, output)],
            lambda: store.read_mart(spark, output),
            store_sql.ACTIVITY_MART,
        ),
    }


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("taxi", "taxi_trips", "fare"),
        ("usage", "audition", "hours"),
        ("usage", "audition", "msk_business_dt_str"),
        ("conversion", "ab_records", "record_kind"),
        ("history", "achievement_history", "date_acquired"),
        ("mart", "achievement_history", "player_id"),
    ],
)
def test_late_file_with_missing_column_fails_on_any_filesystem_until_fixed(
    spark, small_dir, tmp_path, name, table, column
):
    feeder = FileFeeder(small_dir, table, tmp_path)
    start, read, expected_sql = stream_jobs(spark, small_dir, feeder.output)[name]
    source = Arrivals(only_for_spark(feeder.inbox))
    late_rows = feeder.rows.slice(0, 300)
    feeder.deliver(feeder.rows)
    await_all_streams(*start(source))

    pq.write_table(late_rows.drop_columns(column), feeder.inbox / "part-2.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"part-2.parquet lacks the columns {column}"
    ):
        await_all_streams(*start(source))
    assert_matches_sql(read(), expected_sql, str(feeder.seen_dir))

    feeder.deliver(late_rows)
    await_all_streams(*start(source))
    assert_matches_sql(read(), expected_sql, str(feeder.seen_dir))


def test_database_summary_tracks_new_files_across_restarts(spark, rough_dir, tmp_path):
    feeder = FileFeeder(rough_dir, "taxi_trips", tmp_path)
    database = create_embedded_database(spark)

    def run():
        await_all_streams(
            taxi.refresh_database_summary(
                spark, feeder.arrivals, database, feeder.output
            )
        )

    database.replace_table(spark.range(1), taxi.SUMMARY)
    feeder.check(
        run, lambda: database.read(spark, taxi.SUMMARY), taxi_sql.PAYMENT_SUMMARY
    )
    database.replace_table(spark.range(1), taxi.SUMMARY)
    run()
    assert_rows(database.read(spark, taxi.SUMMARY), [(0,)])


def test_failed_write_is_replayed_and_bad_file_leaves_database_intact(
    spark, small_dir, tmp_path
):
    feeder = FileFeeder(small_dir, "taxi_trips", tmp_path)
    database = create_embedded_database(spark)

    def run(**options):
        args = spark, feeder.arrivals, database, feeder.output
        await_all_streams(
            taxi.refresh_database_summary(*args, table="fares", **options)
        )

    feeder.deliver(feeder.rows.slice(100))
    run()
    feeder.deliver(feeder.rows.slice(0, 100))
    with pytest.raises(StreamingQueryException, match="UNKNOWN_CLAUSE"):
        run(create_options="UNKNOWN_CLAUSE")
    run()
    pq.write_table(
        feeder.rows.drop_columns(["tips", "fare"]), feeder.inbox / "bad.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match="bad.parquet lacks the columns fare, tips"
    ):
        run()
    assert_matches_sql(
        database.read(spark, "fares"), taxi_sql.PAYMENT_SUMMARY, small_dir
    )


def test_read_mart_excludes_uncommitted_batches_without_per_batch_file_checks(
    spark, small_dir, tmp_path, monkeypatch
):
    feeder = FileFeeder(small_dir, "achievement_history", tmp_path)
    start, read, expected_sql = stream_jobs(spark, small_dir, feeder.output)["mart"]

    def count_exists_calls():
        with mock.patch.object(files, "exists", wraps=files.exists) as exists_spy:
            read()
        return exists_spy.call_count

    feeder.deliver(feeder.rows)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "constant_rows", None)
        await_all_streams(*start(feeder.arrivals))
    await_all_streams(*start(feeder.arrivals))
    calls_after_first_batch = count_exists_calls()
    for _ in range(2):
        feeder.deliver(feeder.rows.slice(0, 200))
    await_all_streams(*start(feeder.arrivals))
    assert count_exists_calls() == calls_after_first_batch
    assert_matches_sql(read(), expected_sql, str(feeder.seen_dir))
