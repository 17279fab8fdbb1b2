"""Split a large CSV file at record boundaries, even when it has multiline fields.

A line break ends a record if an even number of quotes precedes it. Each task counts the quotes in
its byte range, and the quote parity is propagated across ranges. Tasks then copy complete records
to scratch files that Spark parses in parallel.
"""

from __future__ import annotations

import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.workspace import scratch_path, ship_library

PIECE_BYTES = 32 * 2**20

_QUOTE, _LINE_FEED = b'"\n'
# Each array has two entries: the first assumes the range starts outside quotes, the second inside.
_RANGE_SCAN_SCHEMA = (
    "odd_quotes boolean, record_start array<long>, well_quoted array<boolean>"
)


def _run_in_tasks(
    spark: SparkSession, count: int, work: Callable[[int], tuple], schema: str
) -> list[Row]:
    """Run ``work(0)`` to ``work(count - 1)`` in separate tasks and collect the rows in order."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(map(work, batch["id"].to_pylist()), row_type)
            yield pa.RecordBatch.from_struct_array(rows)

    return (
        spark.range(0, count, numPartitions=count)
        .mapInArrow(run_partition, schema)
        .collect()
    )


def _scan_byte_range(
    path: str, start: int, length: int, separator: str, line_end: bytes
) -> tuple:
    with files.open_in_task(path) as stream:
        previous_byte = stream.read_at(1, start - 1) if start else b"\n"
        chunk = stream.read_at(length, start)
    separator_byte = separator.encode()[-1:]
    content_start = (
        0 if start else re.match(b"(%s)?(%s)*" % (BOM_UTF8, line_end), chunk).end()
    )
    if not start and chunk.startswith(BOM_UTF8):
        chunk = chunk.replace(BOM_UTF8, separator_byte * len(BOM_UTF8), 1)
    data = np.frombuffer(previous_byte + chunk, np.uint8)
    quotes, line_breaks = (
        np.flatnonzero(data[1:] == byte) for byte in (_QUOTE, line_end[-1])
    )
    line_breaks = line_breaks[
        (line_breaks >= content_start)
        & (data[line_breaks + 2 - len(line_end)] == line_end[0])
    ]
    quote_parity = quotes.searchsorted(line_breaks) % 2
    can_open_quote = np.isin(
        data[quotes], [_QUOTE, _LINE_FEED, line_end[-1], *separator_byte]
    )
    record_ends = [line_breaks[quote_parity == parity] for parity in (0, 1)]
    return (
        len(quotes) % 2 == 1,
        [start + int(ends[0]) + 1 if len(ends) else None for ends in record_ends],
        [bool(can_open_quote[parity::2].all()) for parity in (0, 1)],
    )


def _find_record_starts(
    spark: SparkSession, path: str, size: int, separator: str, line_end: bytes
) -> list[int]:
    """Return each range's first record boundary, or ``[]`` if a stray quote invalidates parity."""
    offsets = range(0, size, PIECE_BYTES)

    def scan_range(index: int) -> tuple:
        return _scan_byte_range(path, offsets[index], offsets.step, separator, line_end)

    record_starts, in_quotes = [], False
    for scan_result in _run_in_tasks(
        spark, len(offsets), scan_range, _RANGE_SCAN_SCHEMA
    ):
        if not scan_result.well_quoted[in_quotes]:
            return []
        record_starts.append(scan_result.record_start[in_quotes])
        in_quotes ^= scan_result.odd_quotes
    return [start for start in record_starts if start is not None and start < size]


def split_at_record_boundaries(
    spark: SparkSession,
    path: str,
    size: int,
    separator: str,
    line_end: str,
    header: bool,
) -> list[str]:
    """Split ``path`` into chunks and return their paths, or ``[path]`` if it can't be split safely.

    Each chunk after the first is prefixed with the header, or an empty line if there is none,
    because the parser treats the start of a file specially.
    """
    chunk_prefix = scratch_path(spark, "piece")
    if size <= PIECE_BYTES or not all(
        files.tasks_can_open(spark, location) for location in (path, chunk_prefix)
    ):
        return [path]
    ship_library(spark)
    record_starts = _find_record_starts(spark, path, size, separator, line_end.encode())
    if len(record_starts) < 2:
        return [path]
    byte_ranges = list(pairwise([0, *record_starts[1:], size]))

    def write_chunk(index: int) -> tuple[str]:
        (start, end), chunk_path = (
            byte_ranges[index],
            f"{chunk_prefix}-{uuid.uuid4().hex}.csv",
        )
        with files.open_in_task(path) as source, files.create_in_task(
            chunk_path
        ) as sink:
            if start:
                sink.write(
                    source.read_at(record_starts[0], 0) if header else line_end.encode()
                )
            sink.write(source.read_at(end - start, start))
        return (chunk_path,)

    return [
        chunk_path
        for (chunk_path,) in _run_in_tasks(
            spark, len(byte_ranges), write_chunk, "piece string"
        )
    ]
