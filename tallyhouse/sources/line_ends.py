"""Detect the line endings of CSV files by sampling the start of each file.

The first unquoted LF or CRLF determines the line ending. CR is chosen only if there is no LF, or
more than 100 CRs precede the first one. Compressed files are sampled after decompression.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession

from tallyhouse.sources import files
from tallyhouse.workspace import ship_library

# Up to this many files are read on the driver, which is faster than launching tasks.
_FILES_PER_TASK = 512
_FIRST_LOOK_BYTES = 4096
_LOOKS_AT_ONCE = 32
_MOST_STRAY_RETURNS = 100


def detect_line_ending(read_start: Callable[[int], bytes], separator: str) -> str:
    """Detect the line ending of one input, where ``read_start(n)`` returns its first n bytes."""
    field_start = rf"(?:\A|(?<=[\r\n])|(?<={re.escape(separator)}))"
    sample_size = _FIRST_LOOK_BYTES
    while sample_size:
        sample = read_start(sample_size)
        text = sample.decode("utf-8-sig", "replace")
        text = re.sub(rf'{field_start}(?:"[^"]*(?:"|\Z))+', "x", text)
        sample_size = 16 * sample_size if len(sample) == sample_size else 0
        if match := re.search("\r?\n", text):
            return (
                "\r"
                if text.count("\r", 0, match.start()) > _MOST_STRAY_RETURNS
                else match[0]
            )
        # A few CRs may just be data in a long first line that extends beyond the sample.
        if text.count("\r") > (_MOST_STRAY_RETURNS if sample_size else 0):
            return "\r"
    return "\n"


def _detect_file_line_ending(
    read_start: Callable[[str, int], bytes], separator: str, path: str
) -> str:
    return detect_line_ending(partial(read_start, path), separator)


def _detect_in_tasks(
    spark: SparkSession, paths: Sequence[str], separator: str
) -> dict[str, str]:
    ship_library(spark)
    detect = partial(_detect_file_line_ending, files.read_start_in_task, separator)

    def add_line_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_endings = pa.array(map(detect, batch[0].to_pylist()), pa.string())
            yield batch.append_column("line_end", line_endings)

    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    partitioned_df = paths_df.repartition(len(paths) // _FILES_PER_TASK + 1)
    return dict(
        partitioned_df.mapInArrow(
            add_line_endings, "path string, line_end string"
        ).collect()
    )


def detect_line_endings(
    spark: SparkSession, paths: Sequence[str], separator: str
) -> dict[str, str]:
    """Return each file's line ending in ``paths`` order, defaulting to LF if it has none.

    Large file lists are processed on executors where PyArrow supports the file system and codec.
    """
    line_endings, task_paths = {}, list(filter(files.tasks_can_decompress, paths))
    if len(task_paths) > _FILES_PER_TASK and files.tasks_can_open(spark, task_paths[0]):
        line_endings = _detect_in_tasks(spark, task_paths, separator)
    driver_paths = [path for path in paths if path not in line_endings]
    detect = partial(
        _detect_file_line_ending, partial(files.read_start, spark), separator
    )
    with ThreadPoolExecutor(_LOOKS_AT_ONCE) as pool:
        line_endings.update(zip(driver_paths, pool.map(detect, driver_paths)))
    return {path: line_endings[path] for path in paths}
