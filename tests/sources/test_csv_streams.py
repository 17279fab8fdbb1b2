from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.sources.csv_streams import read_csv_batches

CELLS = st.text('aя🙂 ;"\r\n', max_size=6)


def read(content, block_bytes=1024):
    batches = read_csv_batches(
        pa.BufferReader(content), ["a", "b"], ";", True, block_bytes
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(CELLS, CELLS), max_size=40),
    st.sampled_from(["\n", "\r\n", "\r"]),
    st.integers(64, 128),
)
def test_quoted_fields_round_trip_across_block_boundaries(rows, line_end, block_bytes):
    quoted = [
        ['"' + cell.replace('"', '""') + '"' for cell in row]
        for row in [("a", "b"), *rows]
    ]
    assert (
        read("".join(";".join(row) + line_end for row in quoted).encode(), block_bytes)
        == rows
    )


@pytest.mark.parametrize("block_bytes", range(32, 44))
def test_preserves_carriage_returns_at_block_boundaries(block_bytes):
    content = b"a;b\r\n" + b'"\r\n";x\ry\r\n' * 50
    assert read(content, block_bytes) == [("\r\n", "x\ry")] * 50


def test_reads_long_multiline_header_after_blank_lines():
    header = f'\N{BYTE ORDER MARK}\n\n"{"w" * 70_000}\nrapped"; b ;a\n'
    assert read(f"{header}1;2;3".encode()) == [("3", "2")]
    assert read(f"{header}\n\n".encode()) == []


# Synthetic malformed files and their expected error messages.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"", "lacks a, b"),
        (b"a;b; a\n1;2;3\n", "repeats a"),
        (b"a;b\n1;\xff\n", "UTF-8"),
        (b"a;b\n1;\xc3\n", "UTF8"),
        (b"a;b\n1\n", "Expected 2 columns"),
    ],
)
def test_malformed_file_raises(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        read(content)
