"""Read a CSV stream inside a task, using the same line-ending rules as for regular files.

PyArrow's parser treats every CR as a line ending, and drops the LF of a quoted CRLF that spans two
blocks. Literal CRs are therefore masked with a byte invalid in UTF-8, and blocks never split a CRLF.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

from tallyhouse.sources.line_ends import detect_line_ending

_LONE_RETURN = re.compile(rb"\r(?!\n)")
_MASK = b"\xff"
_INITIAL_PEEK_BYTES = 4096


class _PeekableStream(io.RawIOBase):
    """A wrapper that adds a lookahead buffer to a forward-only stream."""

    def __init__(self, stream: pa.NativeFile, separator: str) -> None:
        self._stream = stream
        self._separator = separator
        self._ahead = b""
        self._line_break = detect_line_ending(self.look, separator)[-1].encode()
        self.has_masks = False

    def look(self, length: int) -> bytes:
        if length > len(self._ahead):
            self._ahead += self._stream.read(length - len(self._ahead))
        return self._ahead[:length]

    def _take_line(self) -> str:
        length = _INITIAL_PEEK_BYTES
        while (
            self._line_break not in (peeked := self.look(length))
            and len(peeked) == length
        ):
            length *= 16
        line, line_break, self._ahead = self._ahead.partition(self._line_break)
        return (line + line_break).decode("utf-8-sig")

    def take_header(self) -> list[str]:
        """Consume the header and return its trimmed column names, skipping leading empty lines."""
        records = csv.reader(iter(self._take_line, ""), delimiter=self._separator)
        return [name.strip() for name in next(filter(None, records), [])]

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        data = self.look(size + 1)
        if _MASK in data:
            raise ValueError("it isn't UTF-8")
        if data[size - 1 :] == b"\r\n":
            size -= 1
        if self._line_break == b"\n":
            data, mask_count = _LONE_RETURN.subn(_MASK, data)
            self.has_masks |= mask_count > 0
        self._ahead = self._ahead[size:]
        return data[:size]


def read_csv_batches(
    stream: pa.NativeFile,
    columns: Sequence[str],
    separator: str,
    keep_empty_text: bool,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with ``columns`` selected by header name and read as strings.

    Raises ``pyarrow.ArrowInvalid`` if a record is malformed or too large for the block size.
    """
    peekable_stream = _PeekableStream(stream, separator)
    header = peekable_stream.take_header()
    if missing := [name for name in columns if name not in header]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    if duplicates := [name for name in columns if header.count(name) > 1]:
        raise ValueError(f"the header repeats {', '.join(duplicates)}")
    if not peekable_stream.look(1):
        return
    reader = arrow_csv.open_csv(
        peekable_stream,
        arrow_csv.ReadOptions(
            column_names=header, block_size=block_bytes, use_threads=False
        ),
        arrow_csv.ParseOptions(delimiter=separator, newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.binary()),
            include_columns=columns,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=not keep_empty_text,
        ),
    )
    for batch in reader:
        arrays = batch.columns
        if peekable_stream.has_masks:
            arrays = [pc.replace_substring(column, _MASK, b"\r") for column in arrays]
        yield pa.record_batch(
            [column.cast(pa.string()) for column in arrays], names=columns
        )
