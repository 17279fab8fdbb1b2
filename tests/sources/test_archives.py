from __future__ import annotations

import bz2
import gzip
import time
import tracemalloc
import zipfile
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.sources.archives import _MemberReader, read_zipped_csv
from tallyhouse.sources.csv_dialect import LINE_ENDINGS, Dialect
from tallyhouse.sources.csv_files import cast_strict, read_csv_as_strings
from tests.support import NO_COALESCING, assert_rows, only_for_spark, settings

SCHEMA = "id long, name string, x double"


def write_zip(path, **members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name.replace("_", "."), content)


def test_all_archives_and_members_are_read_by_header(spark, tmp_path):
    write_zip(
        tmp_path / "a.zip",
        one_csv='\N{BYTE ORDER MARK}id; name ;x\n1;"a;""b""\nc";1.5\n2; n/a ;\n3;;\n',
        two_csv='x;unused;name;id\r\nnan;?;"";4\r\n',
        notes_txt="not a table",
    )
    write_zip(
        tmp_path / "b.zip", header_csv="id;name;x\n", more_csv="id;name;x\n5;NULL;-2"
    )
    (tmp_path / "ignored.txt").write_text("not an archive")
    assert_rows(
        read_zipped_csv(spark, str(tmp_path), SCHEMA),
        [
            (1, 'a;"b"\nc', 1.5),
            (2, " n/a ", None),
            (3, None, None),
            (4, None, None),
            (5, "NULL", -2.0),
        ],
    )
    df = read_zipped_csv(spark, str(tmp_path), SCHEMA, keep_empty_text=True)
    assert_rows(df.filter("id IN (3, 4)").select("id", "name"), [(3, None), (4, "")])


# Each callable writes a synthetic invalid archive.
@pytest.mark.parametrize(
    "damage",
    [
        lambda path: path.write_bytes(b""),
        lambda path: path.write_bytes(b"not a zip"),
        lambda path: write_zip(path, notes_txt="no table"),
        lambda path: write_zip(path, rows_csv="id;name\n1;a\n"),
        lambda path: write_zip(path, rows_csv="id;name;x\n1;a;many\n"),
        lambda path: write_zip(path, rows_csv="id;name;x\n", inner_zip="not a zip"),
    ],
)
@pytest.mark.parametrize("named", [str, only_for_spark])
def test_unreadable_archive_error_includes_path(spark, tmp_path, damage, named):
    write_zip(tmp_path / "good.zip", rows_csv="id;name;x\n1;a;2\n")
    (tmp_path / "2014").mkdir()
    damage(tmp_path / "2014" / "broken.zip")
    with pytest.raises(Exception, match=r"cannot read archive \S*2014/broken.zip"):
        read_zipped_csv(spark, named(tmp_path), SCHEMA).collect()


@pytest.mark.parametrize("named", [str, only_for_spark])
def test_reads_subdirectories_and_nested_archives(spark, tmp_path, named):
    for row_id, folder in enumerate(
        [".", "2014", "2014/q[4]", "year=2015", "old.zip", "_staging"]
    ):
        (tmp_path / folder).mkdir(exist_ok=True)
        write_zip(tmp_path / folder / "a.zip", rows_csv=f"id;name;x\n{row_id};;\n")
    hidden_zip = tmp_path / "_staging" / "a.zip"
    write_zip(
        hidden_zip, rows_csv="id;name;x\n6;;\n", deepest_zip=hidden_zip.read_bytes()
    )
    write_zip(tmp_path / "bundle.zip", inner_ZIP=hidden_zip.read_bytes())
    df = read_zipped_csv(spark, named(tmp_path), SCHEMA)
    assert_rows(df.select("id"), [(row_id,) for row_id in range(7)])


def test_large_archive_is_repartitioned_evenly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.archives._LARGE_ARCHIVE_BYTES", 100)
    write_zip(tmp_path / "a.zip", rows_csv="id;name;x\n" + "1;a;2\n" * 800)
    with settings(spark, NO_COALESCING):
        df = read_zipped_csv(spark, str(tmp_path), SCHEMA)
        assert_rows(
            df.groupBy(spark_partition_id()).count().select("count"), [(100,)] * 8
        )


def test_directory_without_archives_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_zipped_csv(spark, str(tmp_path), SCHEMA)


def test_reads_uppercase_extensions_and_fully_quoted_fields(spark, tmp_path):
    write_zip(tmp_path / "a b%.zip", rows_csv='"id";"name";"x"\n"1";"";""\n')
    write_zip(tmp_path / "B.ZIP", ROWS_CSV='"id";"name";"x"\n"2";"b";"1.5"\n')
    df = read_zipped_csv(spark, str(tmp_path), SCHEMA, keep_empty_text=True)
    assert_rows(df, [(1, "", None), (2, "b", 1.5)])


def test_archive_members_are_distributed_across_partitions(spark, tmp_path):
    write_zip(
        tmp_path / "a.zip", **{f"part{n}_csv": "id;name;x\n1;a;2\n" for n in range(8)}
    )
    partition_ids = read_zipped_csv(spark, str(tmp_path), SCHEMA).select(
        spark_partition_id()
    )
    assert partition_ids.distinct().count() == 8


def test_reads_line_longer_than_block_size(spark, tmp_path):
    length = 50 * 2**20
    write_zip(
        tmp_path / "a.zip", rows_csv=f"id;name;x\n1;a;\n2;{'b' * length};\n3;c;\n"
    )
    df = read_zipped_csv(spark, str(tmp_path), SCHEMA)
    assert_rows(df.select("id", F.length("name")), [(1, 1), (2, length), (3, 1)])


def test_zipped_and_plain_csv_parse_identically(spark, tmp_path):
    (tmp_path / "plain").mkdir()
    expected = []
    for name, line_end in LINE_ENDINGS.items():
        unquoted_value = "xy" if line_end == "\r" else "x\ry"
        text = line_end.join(
            ["id;name;x", f"1;{unquoted_value};", "", '2;"a\r\nb\rc\n";3', ""]
        )
        (tmp_path / "plain" / f"{name}.csv").write_bytes(text.encode())
        write_zip(tmp_path / f"{name}.zip", rows_csv=text)
        expected += [(1, unquoted_value, None), (2, "a\r\nb\rc\n", 3.0)]
    plain_df = read_csv_as_strings(spark, str(tmp_path / "plain"), Dialect(";"))
    assert_rows(cast_strict(plain_df, SCHEMA), expected)
    assert_rows(read_zipped_csv(spark, str(tmp_path), SCHEMA), expected)


@pytest.mark.parametrize("named", [str, only_for_spark])
def test_reads_compressed_members_and_reports_unsupported_ones_by_name(
    spark, tmp_path, named
):
    content = b"id;name;x\n1;a;2\n"
    compressed = {
        "b_CSV_GZ": gzip.compress(content),
        "c_csv_bz2": bz2.compress(content),
    }
    compressed["d_csv_zst"] = pa.compress(content, "zstd", asbytes=True)
    write_zip(tmp_path / "a.zip", a_csv=content, a_csv_md5="not a table", **compressed)
    assert_rows(read_zipped_csv(spark, named(tmp_path), SCHEMA), [(1, "a", 2.0)] * 4)
    write_zip(tmp_path / "b.zip", a_csv=content, rest_csv_xz=b"")
    with pytest.raises(Exception, match="b.zip: rest.csv.xz: its compression"):
        read_zipped_csv(spark, named(tmp_path), SCHEMA).collect()


def test_each_archive_is_opened_once_per_task(tmp_path):
    write_zip(tmp_path / "a.zip", **{f"part{n}_csv": f"id\n{n}\n" for n in range(200)})
    write_zip(tmp_path / "b.zip", inner_zip=(tmp_path / "a.zip").read_bytes())
    members = [{"path": f"file:{tmp_path}/b.zip", "member": [0, n]} for n in range(200)]
    with mock.patch("zipfile.ZipFile", wraps=zipfile.ZipFile) as zipfile_spy:
        batches = list(
            _MemberReader(["id"], ";", False).unpack(
                [pa.RecordBatch.from_pylist(members)]
            )
        )
    assert pa.Table.from_batches(batches)["id"].to_pylist() == list(
        map(str, range(200))
    )
    assert zipfile_spy.call_count == 2


def unpack_first_file(path):
    member_batch = pa.RecordBatch.from_pylist([{"path": f"file:{path}", "member": [0]}])
    return _MemberReader(["id", "name"], ";", False).unpack([member_batch])


def test_large_file_memory_usage_is_bounded_with_slow_consumer(tmp_path):
    write_zip(tmp_path / "a.zip", rows_csv="id;name\n" + f"1;{'a' * 253}\n" * 2**19)
    batches = unpack_first_file(tmp_path / "a.zip")
    tracemalloc.start()
    try:
        n_rows = len(next(batches))
        time.sleep(2)
        n_rows += sum(map(len, batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_rows == 2**19 and peak_bytes < 48 * 2**20


def test_increasingly_long_records_do_not_duplicate_or_drop_rows(tmp_path):
    names = [
        name for mb in (3, 9) for name in ["a"] * 200_000 + ["b\n" * mb * 2**19, "c"]
    ]
    lines = "".join(f'{row_id};"{name}"\n' for row_id, name in enumerate(names))
    write_zip(tmp_path / "a.zip", rows_csv=f"id;name\n{lines}")
    actual = pa.Table.from_batches(unpack_first_file(tmp_path / "a.zip")).select(
        ["id", "name"]
    )
    assert actual.equals(
        pa.table({"id": list(map(str, range(len(names)))), "name": names})
    )
