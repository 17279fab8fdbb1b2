"""Utilities for vectorized text processing in size-bounded Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.workspace import ship_library

BATCH_BYTES = 2 << 20
# Punctuation to strip from the start and end of words.
PUNCTUATION = string.punctuation + "«»‹›“”„‘’‚¿¡…–—"
# The multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)

Columns = list[pa.Array | np.ndarray | list]


def slices_by_size(sizes: np.ndarray, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def slices_by_text_bytes(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return row slices with about ``max_bytes`` of text each. A text is never split."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _release_unused_memory() -> None:
    """Free unused memory so reused workers don't retain peak Arrow and NumPy allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` per batch, limited to about ``max_bytes`` if there is a ``text`` column."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)
    has_text = "text" in df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for rows in (
                slices_by_text_bytes(batch["text"], max_bytes)
                if has_text
                else [slice(None)]
            ):
                yield _to_record_batch(func(batch[rows]), output_schema)
            _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        result = pa.table(_to_record_batch(func(batch), output_schema))
        _release_unused_memory()
        return result

    return df.groupBy(key).applyInArrow(process_group, schema)


def _iter_group_chunks(
    batches: Iterator[pa.RecordBatch], key: str, max_size: int
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Yield slices of sorted rows, labelled by key and index of their ``max_size`` chunk."""
    last_key, carry = None, 0
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        sizes = batch["size"].to_numpy()
        offsets = np.cumsum(sizes) - sizes
        offsets += (
            np.where(keys == last_key, carry, 0) - offsets[keys.searchsorted(keys)]
        )
        last_key = keys[-1]
        carry = offsets[-1] + sizes[-1]
        chunk_ids = offsets // max_size
        boundaries = np.flatnonzero(np.diff(keys) | np.diff(chunk_ids)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (int(keys[start]), int(chunk_ids[start])), batch[start:stop]


def map_group_chunks(
    df: DataFrame,
    sort_cols: Sequence[str],
    max_size: int,
    func: Callable[[pa.RecordBatch, int, int], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but process groups of any size in sorted chunks.

    The first of ``sort_cols`` is the integer group key. A chunk ends when the ``size`` column adds
    up to ``max_size``. ``func`` receives the rows, their key and the chunk index within the group.
    """
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, chunk in groupby(
            _iter_group_chunks(batches, sort_cols[0], max_size), itemgetter(0)
        ):
            yield _to_record_batch(
                func(pa.concat_batches([rows for _, rows in chunk]), *label),
                output_schema,
            )
            _release_unused_memory()

    return (
        df.repartition(sort_cols[0])
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(process_partition, schema)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_bytes(values: pa.Array) -> np.ndarray:
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(values)), np.uint64, len(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def hash_windows(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Hash each complete sliding window of ``width`` hashes spaced ``stride`` apart."""
    num_windows = max(len(hashes) - (width - 1) * stride, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(stride, width * stride, stride):
        combined *= _STEP
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def make_span_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes spans using prefix sums, matching :func:`hash_windows`."""
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    powers, inverse_powers = (
        np.full(len(hashes), factor).cumprod() for factor in (_STEP, inverse)
    )
    prefix_sums = np.insert((hashes * inverse_powers).cumsum(), 0, 0)
    return lambda starts, stops: mix64(
        (prefix_sums[stops] - prefix_sums[starts]) * powers[stops - 1]
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once."""

    spellings: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split on ASCII whitespace. ``rows`` is each word's text index; ``counts`` is per text."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        rows = word_lists.value_parent_indices()
        nonempty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(nonempty).dictionary_encode()
        rows = rows.filter(nonempty).to_numpy()
        counts = np.bincount(rows, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)

    def split_as(self, replacements: pa.Array) -> EncodedWords:
        """Replace each distinct word with its entry in ``replacements``, split on whitespace."""
        parts = EncodedWords.of(replacements)
        part_counts = parts.counts[self.codes]
        codes = parts.codes[
            concat_ranges(lengths_to_offsets(parts.counts)[self.codes], part_counts)
        ]
        rows = self.rows.repeat(part_counts)
        return EncodedWords(
            parts.spellings, codes, rows, np.bincount(rows, minlength=len(self.counts))
        )

    def bare(self) -> pa.Array:
        """Return the distinct words with leading and trailing punctuation stripped."""
        return pc.utf8_trim(self.spellings, PUNCTUATION)

    def terms(self) -> EncodedWords:
        """Normalize the words by stripping surrounding punctuation and lowercasing."""
        normalized = pc.utf8_lower(self.bare()).dictionary_encode()
        codes = normalized.indices.to_numpy()[self.codes]
        return EncodedWords(normalized.dictionary, codes, self.rows, self.counts)

    def total_per_text(self, word_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, word_weights[self.codes], minlength=len(self.counts)
        )
