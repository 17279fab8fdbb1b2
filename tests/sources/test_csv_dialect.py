"""Tests for CSV dialect handling. All edge-case and malformed lines are synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import random
import zlib
from datetime import date, datetime

import pyarrow as pa
import pytest

from tallyhouse.sources import csv_dialect, csv_pieces, files, line_ends
from tallyhouse.sources.csv_dialect import LINE_ENDINGS, Dialect
from tallyhouse.sources.csv_files import (
    infer_types,
    read_exported_csv,
    read_positional_csv,
    read_csv_as_strings,
)
from tests.support import assert_rows, make_df, collect_rows, settings

SCHEMA = "id int, note string"
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "1000"}
# Maps each case name to (raw CSV text, expected rows).
EDGE_CASE_LINES = {
    "lone CR": ("1,x\ry\n", [(1, "x\ry", False)]),
    "spaces": ("   \n\t\n", [(None, None, True)] * 2),
    "empty": ("\n\n", []),
    "CR LF among LF": ('1,a\r\n2,"b"\r\n', [(1, "a\r", False), (2, "b", False)]),
    "quoted breaks": ('1,"a\r\nb\rc\n"\n', [(1, "a\r\nb\rc\n", False)]),
    "byte order mark": ("\N{BYTE ORDER MARK}1,a\n", [(None, "a", True)]),
    "comment sign": ("#1,a\n", [(None, "a", True)]),
}


@pytest.fixture
def everything_is_large(monkeypatch):
    def lower_size_thresholds():
        monkeypatch.setattr(csv_dialect, "_LARGE_FILE_BYTES", 1)
        monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 997)

    return lower_size_thresholds


def test_edge_case_lines_parse_identically_in_small_and_20_mb_files(spark, tmp_path):
    filler = f"0,{'f' * 200}\n"
    for count in (5, 100_000):
        folder = tmp_path / str(count)
        folder.mkdir()
        (folder / "one.csv").write_bytes(
            (filler * count + EDGE_CASE_LINES["lone CR"][0]).encode()
        )
        all_cases = "".join(text for text, _ in EDGE_CASE_LINES.values())
        (folder / "two.csv").write_bytes((all_cases + filler * count).encode())
        df = read_positional_csv(spark, str(folder), SCHEMA)
        expected = [
            row
            for _, rows in [EDGE_CASE_LINES["lone CR"], *EDGE_CASE_LINES.values()]
            for row in rows
        ]
        assert_rows(df.filter("id IS DISTINCT FROM 0"), expected)
        assert df.filter("id = 0 AND NOT malformed").count() == 2 * count


@pytest.mark.parametrize("kind", EDGE_CASE_LINES)
def test_file_with_single_edge_case_is_splittable(
    spark, tmp_path, everything_is_large, kind
):
    text, expected = EDGE_CASE_LINES[kind]
    (tmp_path / "rows.csv").write_bytes(
        ("0,filler\n" * 600 + text + "0,filler").encode()
    )
    everything_is_large()
    with settings(spark, SMALL_SPLITS):
        df = read_positional_csv(spark, str(tmp_path), SCHEMA)
        assert df.rdd.getNumPartitions() > 4
        assert_rows(df, expected + [(0, "filler", False)] * 601)


@pytest.mark.parametrize("declared", [False, True])
@pytest.mark.parametrize("name", LINE_ENDINGS)
def test_random_input_parses_identically_as_small_or_large_files(
    spark, tmp_path, everything_is_large, name, declared
):
    rng = random.Random(name)
    line_end = LINE_ENDINGS[name]
    tokens = [*'aé1,," \t\r\n\\#\0\ufeff', '""', '"a,b"', line_end, line_end]
    (tmp_path / "0 first.csv").write_bytes(f"a,b{line_end}".encode())
    for index in range(1, 300):
        text = "".join(rng.choices(tokens, k=rng.randint(0, 7)))
        (tmp_path / f"{index} [odd] 100%.csv").write_bytes(text.encode())

    def read():
        dialect = Dialect(line_end=line_end if declared else None)
        return read_positional_csv(spark, str(tmp_path), "a string, b string", dialect)

    expected = collect_rows(read())
    everything_is_large()
    assert_rows(read(), expected)


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("name", LINE_ENDINGS)
def test_detects_line_ending_after_long_first_line(spark, tmp_path, name, multiline):
    long_value = "n" * 70_000 + ("\r" if name != "cr" else "\n") * 2
    text = LINE_ENDINGS[name].join([f'1,"{long_value}"', "2,b", ""])
    (tmp_path / "a.csv").touch()
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    df = read_positional_csv(spark, str(tmp_path), SCHEMA, Dialect(multiline=multiline))
    assert_rows(df, [(1, long_value, False), (2, "b", False)])


def zstandard(content):
    return pa.compress(content, "zstd", asbytes=True)


COMPRESSORS = {
    "": bytes,
    ".bz2": bz2.compress,
    ".deflate": zlib.compress,
    ".gz": gzip.compress,
    ".gzip": gzip.compress,
    ".zst": zstandard,
    ".zstd": zstandard,
}


def write_all_variants(folder):
    """Write a CSV for each line ending and compression codec, and return the expected rows."""
    rows = []
    for name, line_end in LINE_ENDINGS.items():
        note = "xy" if name == "cr" else "x\ry"
        content = line_end.join([f"1,{note}", '2,"a\r\nb"', "  ", ""]).encode()
        for extension, compress in COMPRESSORS.items():
            (folder / f"{name} [100%].csv{extension}").write_bytes(compress(content))
            rows += [(1, note, False), (2, "a\r\nb", False), (None, None, True)]
    (folder / "empty.csv.gzip").touch()
    return rows


def test_compression_does_not_change_parsed_rows(spark, tmp_path):
    expected = write_all_variants(tmp_path)
    assert_rows(read_positional_csv(spark, str(tmp_path), SCHEMA), expected)


def test_line_ending_detection_runs_on_executors_for_many_files(
    spark, tmp_path, monkeypatch
):
    expected = write_all_variants(tmp_path)
    opened_extensions = []
    read_start = files.read_start

    def read_start_spy(spark, path, length):
        opened_extensions.append(path.rpartition(".")[2])
        return read_start(spark, path, length)

    monkeypatch.setattr(line_ends, "_FILES_PER_TASK", 4)
    monkeypatch.setattr(files, "read_start", read_start_spy)
    assert_rows(read_positional_csv(spark, str(tmp_path), SCHEMA), expected)
    assert set(opened_extensions) == {"deflate"}


@pytest.mark.parametrize("count", [150, 5000])
def test_bare_lf_after_many_cr_lines_is_preserved_at_any_offset(spark, tmp_path, count):
    (tmp_path / "rows.csv").write_bytes(b"1,a\r" * count + b"2,x\ny\r")
    expected = [(1, "a", False)] * count + [(2, "x\ny", False)]
    assert_rows(read_positional_csv(spark, str(tmp_path), SCHEMA), expected)


def test_type_inference_is_consistent_across_file_variants(
    spark, tmp_path, everything_is_large
):
    (tmp_path / "2014").mkdir()
    (tmp_path / "0 blank.csv").write_bytes(b"\r\r")
    (tmp_path / "2014" / "plain.csv").write_bytes(b"id,x\n" + b"1,a\rb\n" * 300)
    (tmp_path / "windows.csv").write_bytes(b"\r\nid,x\r\n" + b'2,"a\r\nb"\r\n' * 300)
    for prepare in (lambda: None, everything_is_large):
        prepare()
        typed_df, report = infer_types(read_csv_as_strings(spark, str(tmp_path)))
        assert_rows(report, [("id", "integer", 600, 600), ("x", "text", 600, 600)])
        assert_rows(typed_df.distinct(), [(1, "a\rb"), (2, "a\r\nb")])
    (tmp_path / "swapped.csv").write_bytes(b'x,id\n"a\nb",3\n')
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv_as_strings(spark, str(tmp_path)).collect()


def test_unsupported_line_ending_raises():
    with pytest.raises(ValueError, match="not in '|'"):
        Dialect(line_end="|")


@pytest.mark.parametrize("name", LINE_ENDINGS)
def test_strings_round_trip_exactly(spark, tmp_path, name):
    values = [
        None,
        "",
        " a ",
        'say "hi", 5"',
        "a\nb\r\nc\rd\r",
        "back\\slash\\",
        "🙂\0",
        "\\N",
        "#",
    ]
    rows = [(first, last) for first in values for last in values]
    df = make_df(spark, "`a, b` string, c string", rows).repartition(3)
    dialect = Dialect(line_end=LINE_ENDINGS[name])
    folder = tmp_path / "out"
    dialect.write(df, str(folder))
    assert_rows(read_exported_csv(spark, str(folder), df.schema, dialect), rows)

    parsed_rows = []
    for part_file in folder.glob("part-*"):
        assert part_file.read_bytes().startswith(
            f'"a, b",c{LINE_ENDINGS[name]}'.encode()
        )
        with part_file.open(newline="") as csv_file:
            parsed_rows += list(csv.reader(csv_file))[1:]
    assert sorted(parsed_rows) == sorted([value or "" for value in row] for row in rows)


def test_all_data_types_round_trip(spark, tmp_path):
    schema = """n long, x double, yes boolean, day date, at timestamp_ntz, raw binary,
        tags array<string>, who struct<name: string, age: int>"""
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 7)
    row = (
        2**63 - 1,
        1e-300,
        True,
        date(1, 1, 1),
        timestamp,
        b"\xff",
        ['"', None],
        ("A, B", 3),
    )
    for index, rows in enumerate([[], [row, (None,) * 8]]):
        df = make_df(spark, schema, rows)
        folder = str(tmp_path / str(index))
        Dialect().write(df, folder)
        assert_rows(read_exported_csv(spark, folder, df.schema), collect_rows(df))
