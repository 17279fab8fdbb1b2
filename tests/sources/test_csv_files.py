"""Tests for the CSV readers. All malformed lines are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyhouse.sources import csv_dialect, csv_files, csv_pieces
from tallyhouse.sources.csv_dialect import Dialect
from tests.support import assert_rows, settings


@pytest.fixture
def write(tmp_path):
    def write_file(text, name="export.csv"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path)

    return write_file


def test_unparseable_field_becomes_null_without_affecting_other_fields(spark, write):
    path = write(
        '1,0.30000000000000004,2024-02-29," Пётр, ""I"" "\n'
        "2,n/a,2024-13-40,back\\slash\n"
        '3,,,""\n'
        '4,NaN,2024,"two\nlines"\n'
        "5,1.5\n"
    )
    assert_rows(
        csv_files.read_positional_csv(
            spark, path, "id long, x double, day date, note string"
        ),
        [
            (1, 0.1 + 0.2, date(2024, 2, 29), ' Пётр, "I" ', False),
            (2, None, None, "back\\slash", True),
            (3, None, None, None, False),
            (4, None, None, "two\nlines", True),
            (5, 1.5, None, None, True),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("multiline", [True, False])
def test_reads_lf_and_crlf_line_endings(spark, write, line_end, multiline):
    path = write(f"1,a{line_end}2,b{line_end}")
    dialect = Dialect(multiline=multiline)
    df = csv_files.read_positional_csv(spark, path, "id int, note string", dialect)
    assert_rows(df, [(1, "a", False), (2, "b", False)])


def test_explicit_line_ending_preserves_carriage_returns_in_fields(spark, write):
    path = write('1;"a\r\nb"\n2;c\n')
    dialect = Dialect(";", line_end="\n")
    df = csv_files.read_positional_csv(spark, path, "id int, note string", dialect)
    assert_rows(df, [(1, "a\r\nb", False), (2, "c", False)])


def test_parses_arrays_from_list_literals(spark, write):
    path = write("1,\"['a', 'b, c']\"\n2,[]\n3,\n4,oops\n")
    assert_rows(
        csv_files.read_positional_csv(spark, path, "id int, tags array<string>"),
        [(1, ["a", "b, c"], False), (2, [], False), (3, None, False), (4, None, True)],
    )


def test_resolves_columns_by_normalized_header_name(spark, write):
    path = write('extra, p.at ,p.note\nx,2021-03-14 02:30:00,""\ny,"",\n')
    raw_df = csv_files.read_csv_as_strings(spark, path, prefix="p.")
    assert_rows(
        csv_files.cast_strict(raw_df, "note string, at timestamp_ntz"),
        [("", datetime(2021, 3, 14, 2, 30)), (None, None)],
    )


@pytest.mark.parametrize("cell", ["2025-02-30", "2025", "yesterday"])
def test_strict_cast_error_includes_column_and_value(spark, write, cell):
    raw_df = csv_files.read_csv_as_strings(spark, write(f"id,day\n1,{cell}\n"))
    with pytest.raises(Exception, match=f"day is not a date: {cell}"):
        csv_files.cast_strict(raw_df, "day date").collect()


def test_mismatched_headers_raise(spark, write):
    write("a,b\n1,2\n", "first.csv")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv_as_strings(
            spark, write("b,a\n2,1\n", "second.csv")
        ).collect()


def test_infers_types_from_all_non_empty_values(spark, write):
    oversized_int = "9" * 25
    path = write(
        "whole,mixed,word,day,blank,wide\n"
        f"1,1,1,2024-01-01,,{oversized_int}\n"
        '-2,2.0,NaN,2024-01-02,"",1\n'
        ",1e3,3,,,\n"
    )
    typed_df, report = csv_files.infer_types(csv_files.read_csv_as_strings(spark, path))
    assert_rows(
        report,
        [
            ("whole", "integer", 3, 2),
            ("mixed", "decimal", 3, 3),
            ("word", "text", 3, 3),
            ("day", "text", 3, 2),
            ("blank", "text", 3, 0),
            ("wide", "integer", 3, 2),
        ],
    )
    assert_rows(
        typed_df.filter("whole = 1"), [(1, 1.0, "1", "2024-01-01", None, oversized_int)]
    )


@pytest.mark.parametrize(
    ("cells", "values", "split"),
    [
        ('5" disk,"a, ""b"""', ('5" disk', 'a, "b"'), True),
        ('disk,"one\n""two"",\nthree"', ("disk", 'one\n"two",\nthree'), True),
        ('5" disk,"two\nlines"', ('5" disk', "two\nlines"), False),
    ],
    ids=["whole lines", "line breaks", "line breaks and stray quotes"],
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_when_record_boundaries_are_detectable(
    spark, write, monkeypatch, cells, values, split, line_end
):
    monkeypatch.setattr(csv_dialect, "_LARGE_FILE_BYTES", 1000)
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 997)
    lines = ['"id",kind,note', *(f"{row_id},{cells}" for row_id in range(300))]
    write(line_end.join(lines[:2]), "small.csv")
    path = write("\N{BYTE ORDER MARK}" + line_end.join(lines), "large one.csv")
    expected = [(str(row_id), *values) for row_id in [0, *range(300)]]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        by_header = csv_files.read_csv_as_strings(spark, path)
        by_position = csv_files.read_positional_csv(
            spark, path, "id string, a string, b string"
        )
        for df in (by_header, by_position.filter("id != 'id'").drop("malformed")):
            assert (df.rdd.getNumPartitions() > 4) == split
            assert_rows(df, expected)
