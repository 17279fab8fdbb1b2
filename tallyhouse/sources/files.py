"""File listing, I/O and marker file utilities for any file system that Spark supports."""

from __future__ import annotations

import logging
import re
import uuid
from pathlib import PurePosixPath
from time import monotonic, sleep
from typing import IO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_SUCCESS"

# Spark decompresses these formats itself; Hadoop's codecs either lack them or need native code.
_JVM_DECODERS = {
    ".gzip": "java.util.zip.GZIPInputStream",
    ".zst": "com.github.luben.zstd.ZstdInputStream",
    ".zstd": "com.github.luben.zstd.ZstdInputStream",
}
_ARROW_CODECS = {
    ".bz2": "bz2",
    ".gz": "gzip",
    ".gzip": "gzip",
    ".zst": "zstd",
    ".zstd": "zstd",
}
# These formats use Hadoop-specific framing, which PyArrow can't read.
_HADOOP_FRAMED = (".deflate", ".lz4", ".snappy")

_temp_dirs: set[str] = set()


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_without_checksum(spark: SparkSession, path: str):
    """Resolve ``path`` on the raw file system, bypassing checksum sidecar files.

    A concurrent reader would otherwise see a checksum mismatch while a file is being overwritten.
    """
    fs, hadoop_path = _locate(spark, path)
    checksum_fs_class = getattr(spark._jvm, "org.apache.hadoop.fs.ChecksumFileSystem")
    if checksum_fs_class._java_lang_class.isInstance(fs):
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def data_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return file sizes in bytes, keyed by path, for a file, directory or glob pattern.

    Directories are listed recursively. Entries whose names start with ``_`` or ``.`` are skipped.
    """
    fs, hadoop_path = _locate(spark, path)
    sizes = {}
    pending = [match.getPath() for match in fs.globStatus(hadoop_path) or []]
    while pending:
        for status in fs.listStatus(pending.pop()):
            entry_path = status.getPath()
            if entry_path.getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending.append(entry_path)
            else:
                sizes[entry_path.toString()] = status.getLen()
    return dict(sorted(sizes.items()))


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_start(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to ``length`` bytes from the start of a file, decompressing by file extension."""
    fs, hadoop_path = _locate(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if decoder := _JVM_DECODERS.get(PurePosixPath(path).suffix):
            stream = getattr(spark._jvm, decoder)(stream)
        elif codec:
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from a Parquet file's footer."""
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(_locate(spark, path)[1], spark._jsc.hadoopConfiguration())
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
    finally:
        reader.close()


def _resolve_arrow_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def open_in_task(path: str) -> pa.NativeFile:
    """Open a seekable stream through PyArrow, for use in a Python task."""
    fs, arrow_path = _resolve_arrow_path(path)
    return fs.open_input_file(arrow_path)


def tasks_can_decompress(path: str) -> bool:
    return not path.endswith(_HADOOP_FRAMED)


def decompress_stream(stream: IO[bytes] | pa.NativeFile, name: str) -> pa.NativeFile:
    """Return a decompressed stream, inferring the codec from the extension of ``name``."""
    return pa.input_stream(
        stream, compression=_ARROW_CODECS.get(PurePosixPath(name).suffix)
    )


def read_start_in_task(path: str, length: int) -> bytes:
    """Read the start of a file like :func:`read_start`, but from a Python task."""
    with decompress_stream(open_in_task(path), path) as stream:
        return stream.read(length)


def create_in_task(path: str) -> pa.NativeFile:
    fs, arrow_path = _resolve_arrow_path(path)
    return fs.open_output_stream(arrow_path)


def tasks_can_open(spark: SparkSession, path: str) -> bool:
    """Return whether PyArrow supports the file system of ``path`` and has access to it."""
    fs, hadoop_path = _locate(spark, path)
    try:
        task_fs, arrow_path = _resolve_arrow_path(
            fs.makeQualified(hadoop_path).toString()
        )
        task_fs.get_file_info(arrow_path)
    except (OSError, pa.ArrowException):
        return False
    return True


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, replace: bool = False
) -> None:
    """Write a small file, failing if it already exists unless ``replace`` is set."""
    fs, hadoop_path = _resolve_without_checksum(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str = "", *, replace: bool = False
) -> None:
    write_bytes(spark, path, text.encode(), replace=replace)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when Spark exits."""
    fs, hadoop_path = _locate(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    temp_dir = fs.makeQualified(hadoop_path).toString()
    _temp_dirs.add(temp_dir)
    return temp_dir


def remove_temp_subdir(spark: SparkSession, folder: str) -> None:
    """Delete a direct child of a directory that :func:`make_temp_dir` created in this process."""
    if folder.rpartition("/")[0] not in _temp_dirs:
        raise ValueError(f"{folder} was not made by this run")
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)


def _has_arrived(spark: SparkSession, path: str, marker: str | None) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path) or exists(
        spark, f"{path}/{marker}" if marker else path
    )


def wait_for_data(
    spark: SparkSession,
    path: str,
    poll_seconds: float,
    timeout_seconds: float,
    marker: str | None = COMPLETION_MARKER,
) -> None:
    """Poll until the data at ``path`` is ready, or raise ``TimeoutError``.

    A directory is written file by file, so it is ready only once its ``marker`` file exists. Pass
    ``marker=None`` for a directory that appears atomically.
    """
    deadline = monotonic() + timeout_seconds
    while not _has_arrived(spark, path, marker):
        remaining = deadline - monotonic()
        if remaining <= 0:
            raise TimeoutError(f"{path} did not appear within {timeout_seconds:g} s")
        log.info("waiting for %s", path)
        sleep(min(poll_seconds, remaining))
