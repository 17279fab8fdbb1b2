"""CSV dialect settings, with a reader and writer that preserve field values exactly.

Spark's multiline parser defines the parsing semantics, but it reads each file in a single task. A
large file is split by line instead only after a pre-scan confirms that every line is a complete
record that both modes parse identically. Results therefore never depend on file size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from tallyhouse.functions.columns import as_column
from tallyhouse.sources import files
from tallyhouse.sources.csv_pieces import split_at_record_boundaries
from tallyhouse.sources.line_ends import detect_line_endings
from tallyhouse.workspace import shuffle_partitions

LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}

_LARGE_FILE_BYTES = 16 * 2**20
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
# Row ids from ``monotonically_increasing_id`` start at a multiple of this in each partition.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Files are UTF-8, with quotes escaped by doubling inside quoted fields.

    Unless ``line_end`` is set, each file's line ending is its first unquoted LF or CRLF, and a lone
    CR is data. CR is the line ending only if the file has no LF, or 100 CRs precede the first one.
    Empty lines are skipped, but a line of spaces is a row. Quoted line breaks are preserved.

    Disabling ``multiline`` skips the pre-scan of large files. The caller must then guarantee that
    every line is a single record and is not whitespace-only.
    """

    separator: str = ","
    multiline: bool = True
    line_end: str | None = None

    def __post_init__(self) -> None:
        if self.line_end not in (None, *LINE_ENDINGS.values()):
            raise ValueError(
                f"a line ends in LF, CR LF or CR, not in {self.line_end!r}"
            )

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Read all files at or under ``path``, by position if given a ``schema``, else by header."""
        sizes = files.data_file_sizes(spark, path)
        paths_to_detect = [
            file for file, size in sizes.items() if size and not self.line_end
        ]
        detected_endings = detect_line_endings(spark, paths_to_detect, self.separator)
        sizes_by_line_end: dict[str, dict[str, int]] = defaultdict(dict)
        for file, size in sizes.items():
            sizes_by_line_end[detected_endings.get(file, self.line_end or "\n")][
                file
            ] = size

        read_options = {
            "sep": self.separator,
            "escape": '"',
            "header": not schema,
            **options,
        }
        bytes_per_partition = sum(sizes.values()) / shuffle_partitions(spark)
        dfs = []
        for line_end, group_sizes in sizes_by_line_end.items():
            for multiline, paths in self._divide(
                spark, group_sizes, line_end, bytes_per_partition, not schema
            ).items():
                reader = spark.read.options(**read_options, recursiveFileLookup=True)
                patterns = (
                    [path]
                    if paths == list(sizes)
                    else [*map(files.literal_pattern, paths)]
                )
                read_schema = dfs[0].schema if dfs else schema
                df = reader.csv(
                    patterns, read_schema, multiLine=multiline, lineSep=line_end
                )
                # Empty files have no header to infer columns from.
                dfs += [df] if df.columns else []
        return reduce(
            DataFrame.union,
            dfs or [spark.read.options(**read_options).csv(path, schema)],
        )

    def _divide(
        self,
        spark: SparkSession,
        sizes: Mapping[str, int],
        line_end: str,
        share: float,
        header: bool,
    ) -> dict[bool, list[str]]:
        """Group files by multiline mode, splitting large multiline files over ``share`` bytes."""
        if not self.multiline:
            return {False: list(sizes)}
        large_paths = {
            path for path, size in sizes.items() if size >= _LARGE_FILE_BYTES
        }
        large_paths = {
            path for path in large_paths if not path.endswith(_COMPRESSED_EXTENSIONS)
        }
        splittable_paths = (
            self._plain_files(spark, large_paths, line_end) if large_paths else set()
        )
        paths_by_multiline = defaultdict(list)
        for path, size in sizes.items():
            if path in large_paths and path not in splittable_paths and size > share:
                delimiters = self.separator, line_end
                paths_by_multiline[True] += split_at_record_boundaries(
                    spark, path, size, *delimiters, header
                )
            else:
                paths_by_multiline[path not in splittable_paths].append(path)
        return paths_by_multiline

    def _plain_files(
        self, spark: SparkSession, paths: Iterable[str], line_end: str
    ) -> set[str]:
        """Return the files in which every line is empty or a complete, non-blank record."""
        separator = re.escape(self.separator)
        field_pattern = rf'(?:"(?:[^"\r\n]++|"")*+"|(?!")(?:(?!{separator})[^\n])*+)'
        line = col("value")
        needs_validation = line.contains('"') | line.contains("\n")
        is_malformed = needs_validation & ~line.rlike(
            rf"\A{field_pattern}(?:{separator}{field_pattern})*+\z"
        )
        needs_multiline = (
            is_malformed
            | line.rlike(r"\A(?:[\x00- ]++\z|\uFEFF)")
            | line.endswith("\r")
        )
        lines_df = spark.read.text(
            list(map(files.literal_pattern, paths)), lineSep=line_end
        )
        scan_results = (
            lines_df.groupBy("_metadata.file_path")
            .agg(bool_or(needs_multiline))
            .collect()
        )
        return {
            unquote(uri)
            for uri, file_needs_multiline in scan_results
            if not file_needs_multiline
        }

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new directory of CSV files, each with a header, preserving row order.

        Nulls are written as empty fields and empty strings as quoted empty fields. Arrays, maps and
        structs are encoded as JSON, and binary as hex. Lines are built manually because Spark's CSV
        writer would convert line breaks inside a field to the output line ending.
        """
        line_end = self.line_end or "\n"
        header = self._line(map(lit, df.columns))
        is_first_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        row = self._line(map(_cast_to_string, df.schema))
        # Without the observation, Spark would assign ids to a small local table before partitioning.
        observed_df = df.observe("csv_export", count("*").alias("rows"))
        lines_df = observed_df.select(
            concat_ws(line_end, when(is_first_in_partition, header), row)
        )
        # Spark writes a file for the first partition even if it is empty, so give it its own header.
        header_df = df.sparkSession.range(0, 1, numPartitions=1).select(header)
        header_df.union(lines_df).write.option("maxRecordsPerFile", 0).text(
            path, lineSep=line_end
        )

    def _line(self, texts: Iterable[Column]) -> Column:
        def format_field(text: Column) -> Column:
            needs_quotes = text.rlike(r'["\r\n]|\A(?:\uFEFF|\z)') | text.contains(
                self.separator
            )
            escaped_text = replace(text, lit('"'), lit('""'))
            quoted_text = when(needs_quotes, concat(lit('"'), escaped_text, lit('"')))
            return coalesce(quoted_text, text, lit(""))

        return concat_ws(self.separator, *map(format_field, texts))


def _cast_to_string(field: StructField) -> Column:
    value = as_column(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return to_json(value)
    return (
        F.hex(value) if isinstance(field.dataType, BinaryType) else value.cast("string")
    )


DEFAULT_DIALECT = Dialect()
