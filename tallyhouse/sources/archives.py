"""Read CSV files from ZIP archives, which Spark's built-in reader doesn't support."""

from __future__ import annotations

import io
import logging
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.reshape import constant_rows
from tallyhouse.sources import files
from tallyhouse.sources.csv_files import cast_strict
from tallyhouse.sources.csv_streams import read_csv_batches
from tallyhouse.workspace import ship_library, shuffle_partitions

log = logging.getLogger(__name__)

# Text is decompressed and parsed in blocks of this size, or larger ones if a line doesn't fit.
# PyArrow prefetches up to 32 blocks ahead of what Spark has consumed, all held in task memory.
_BLOCK_BYTES, _MAX_BLOCK_BYTES = 2**20, 2**30
# Compressed files aren't splittable. Above this size, rebalance rows for downstream parallelism.
_LARGE_ARCHIVE_BYTES = 64 * 2**20

_CSV_FILE_PATTERN = re.compile(r"(?i)\.csv(?:\.(?:bz2|gz|gzip|zst|zstd))?\Z")
_UNSUPPORTED_CSV_PATTERN = re.compile(r"(?i)\.csv\.(?:deflate|lz4|snappy|xz)\Z")


def read_zipped_csv(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    *,
    separator: str = ";",
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read all zipped CSV files under ``input_dir``, matching columns by trimmed header name.

    Archives may be in subdirectories or nested in other archives; extensions are case-insensitive.
    Other files in the directory are skipped with a warning. Empty fields become null, except for
    quoted ones in string columns when ``keep_empty_text`` is set. All other text is preserved. An
    unreadable archive fails the job with an error that includes its path.

    A CSV file may itself be compressed with gzip, bzip2 or Zstandard. Line endings are detected as
    for regular files, so a lone CR is data unless it is the line ending. Empty lines are skipped.

    Archive members are distributed across tasks and streamed from storage, so there is no size
    limit. If only Spark can access the file system, each task loads a whole archive instead, and
    Spark rejects any archive over 2 GB with an error that names it.
    """
    file_sizes = files.data_file_sizes(spark, input_dir)
    archive_sizes = {
        path: size for path, size in file_sizes.items() if _is_archive(path)
    }
    if not archive_sizes:
        raise FileNotFoundError(f"no ZIP archive in {input_dir}")
    if skipped := file_sizes.keys() - archive_sizes.keys():
        log.warning(
            "skipped %d files that are no archives, such as %s",
            len(skipped),
            min(skipped),
        )
    ship_library(spark)
    if files.tasks_can_open(spark, next(iter(archive_sizes))):
        members_df = (
            constant_rows(spark, path=archive_sizes)
            .mapInArrow(_list_members, "path string, member array<int>")
            .repartitionByRange(shuffle_partitions(spark), "path", "member")
            .sortWithinPartitions("path", "member")
        )
    else:
        members_df = _read_binary_archives(spark, archive_sizes)
    columns = StructType.fromDDL(schema).names
    raw_schema = ", ".join(f"{quoted(name)} string" for name in [*columns, "_archive"])
    raw_df = members_df.mapInArrow(
        _MemberReader(columns, separator, keep_empty_text).unpack, raw_schema
    )
    if max(archive_sizes.values()) > _LARGE_ARCHIVE_BYTES:
        raw_df = raw_df.hint("rebalance")
    return cast_strict(raw_df, schema, "concat('cannot read archive ', _archive, ': ')")


def _is_archive(name: str) -> bool:
    return name.lower().endswith(".zip")


def _read_binary_archives(
    spark: SparkSession, archive_sizes: Mapping[str, int]
) -> DataFrame:
    """Load each archive's ``path`` and ``content``. Fail on empty files; Spark silently skips them."""
    if empty_paths := [path for path, size in archive_sizes.items() if not size]:
        raise ValueError(f"cannot read archive {empty_paths[0]}: it is empty")
    patterns = list(map(files.literal_pattern, archive_sizes))
    return spark.read.format("binaryFile").load(patterns).select("path", "content")


@contextmanager
def _error_context(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise ValueError(f"{name}: {error}") from error


@contextmanager
def _open_archive(path: str, content: bytes | None = None) -> Iterator[zipfile.ZipFile]:
    with _error_context(f"cannot read archive {path}"):
        stream = files.open_in_task(path) if content is None else io.BytesIO(content)
        with stream, zipfile.ZipFile(stream) as archive:
            yield archive


@contextmanager
def _open_nested_archive(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[zipfile.ZipFile]:
    with _error_context(entry.filename), archive.open(entry) as stream, zipfile.ZipFile(
        stream
    ) as nested:
        yield nested


def _find_csv_members(archive: zipfile.ZipFile) -> list[list[int]]:
    """Return each CSV file's index path through nested archives, since names may not be unique."""
    index_paths = []
    for index, entry in enumerate(archive.infolist()):
        if entry.filename.startswith("__MACOSX/"):
            continue
        if _UNSUPPORTED_CSV_PATTERN.search(entry.filename):
            raise ValueError(f"{entry.filename}: its compression isn't supported")
        if _CSV_FILE_PATTERN.search(entry.filename):
            index_paths.append([index])
        elif _is_archive(entry.filename):
            with _open_nested_archive(archive, entry) as nested:
                index_paths += [
                    [index, *subpath] for subpath in _find_csv_members(nested)
                ]
    if not index_paths:
        raise ValueError("it holds no CSV file")
    return index_paths


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with _open_archive(path) as archive:
                members = pa.array(_find_csv_members(archive), pa.list_(pa.int32()))
            yield pa.record_batch(
                {"path": pa.repeat(path, len(members)), "member": members}
            )


@dataclass(frozen=True)
class _MemberReader:
    """Executor-side reader that parses archives, or selected members, into batches of strings."""

    columns: list[str]
    separator: str
    keep_empty_text: bool

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (path, content), member_rows in groupby(
            rows, lambda row: (row["path"], row.get("content"))
        ):
            with _open_archive(path, content) as archive:
                members = (
                    _find_csv_members(archive)
                    if content
                    else (row["member"] for row in member_rows)
                )
                for csv_batch in self._read_members(archive, members):
                    yield csv_batch.append_column(
                        "_archive", pa.repeat(path, len(csv_batch))
                    )

    def _read_members(
        self, archive: zipfile.ZipFile, members: Iterable[list[int]]
    ) -> Iterator[pa.RecordBatch]:
        """Read members, opening each nested archive once because opening it fully decompresses it."""
        for index, member_group in groupby(members, itemgetter(0)):
            entry = archive.infolist()[index]
            if _is_archive(entry.filename):
                with _open_nested_archive(archive, entry) as nested:
                    yield from self._read_members(
                        nested, (member[1:] for member in member_group)
                    )
            else:
                with _error_context(entry.filename):
                    yield from self._read_whole(archive, entry)

    def _read_whole(
        self, archive: zipfile.ZipFile, entry: zipfile.ZipInfo
    ) -> Iterator[pa.RecordBatch]:
        """Read one member. If a line doesn't fit, retry with larger blocks and skip emitted rows."""
        name = entry.filename.lower()
        csv_args = (self.columns, self.separator, self.keep_empty_text)
        block_bytes, rows_emitted = _BLOCK_BYTES, 0
        while True:
            try:
                with files.decompress_stream(archive.open(entry), name) as stream:
                    rows_parsed = 0
                    for batch in read_csv_batches(stream, *csv_args, block_bytes):
                        yield batch[max(rows_emitted - rows_parsed, 0) :]
                        rows_parsed += len(batch)
                        rows_emitted = max(rows_emitted, rows_parsed)
                return
            except pa.ArrowInvalid as error:
                if "block size" not in str(error) or block_bytes >= _MAX_BLOCK_BYTES:
                    raise
                block_bytes *= 4
