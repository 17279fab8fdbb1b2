"""Exact substring deduplication: remove long repeated strings from a corpus using suffix arrays.

A corpus does not fit in one suffix array, so texts are split into fragments that can be sharded
with equal strings co-located. The *anchor* (minimizer) of a text window is the smallest hash of
its shorter substrings, and a *fragment* is a run of windows with the same anchor. Equal windows
have equal anchors, so a shard holding all fragments of an anchor finds all their repeats.
Fragments with a unique anchor are never shuffled, and duplicates are shuffled as one row with a
count.

A passage of many short words may fall below the byte threshold for removal. Such passages are
detected by running the same search on the texts encoded with a fixed number of bytes per word.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    greatest,
    inline_outer,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tallyhouse.llm import batches
from tallyhouse.llm.documents import DOC_KEY_TYPE, select_keyed_texts
from tallyhouse.llm.suffix_array import permuted_lcp_array, suffix_array
from tallyhouse.llm.totals import join_totals
from tallyhouse.workspace import Materializer, materialize, working_tables

MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 51
SHARD_BYTES = 1 << 20
# If an anchor has more distinct fragments than this, they are split again using longer anchors.
CROWDED_FRAGMENTS = 2048
# Anchor lengths as fractions of the window. At 1.0, only equal windows share an anchor.
ANCHOR_SHARES = (0.32, 0.8, 0.96, 1.0)

_SHARD_ANCHOR_SHARE = 0.8
_SPLIT_BATCH_BYTES = 1 << 17
_WORD_BYTES = 8
_WORD_SYMBOL_DTYPE = np.dtype("<u2")
_FRAGMENT_SCHEMA = "start int, length int, anchor long, digest binary, periodic boolean"
_RESULT_SCHEMA = """doc_id long, n_bytes long, removed array<struct<low: long, high: long>>, kept binary,
    n_passage_words long"""


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _compute_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the positions of windows that start with their anchor.

    Windows that extend past the end of the data are zero-padded.
    """
    padded = np.concatenate([data, np.zeros(window, np.uint8)])
    words = np.ndarray(len(padded) - _WORD_BYTES + 1, "<u8", padded, strides=(1,))
    hashes = batches.mix64(words.copy())
    covered = _WORD_BYTES
    while covered < anchor_bytes:
        n_parts = min(4, math.ceil(anchor_bytes / covered))
        stride = min(covered, (anchor_bytes - covered) // (n_parts - 1))
        hashes = batches.hash_windows(hashes, n_parts, stride)
        covered += stride * (n_parts - 1)
    anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)[: len(data)]
    return anchors, np.flatnonzero(anchors == hashes[: len(data)])


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, each with a row index and byte range ``[start, end)``."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_share: float
) -> _AnchorRuns:
    anchors, anchor_starts = _compute_anchors(
        data, window, max(round(window * anchor_share), _WORD_BYTES)
    )
    bounds = np.union1d(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    stops = np.minimum(bounds[1:], offsets[rows + 1] - window + 1)

    # The anchor never changes in periodic text, so split long runs into chunks.
    n_chunks = np.maximum(-((bounds[:-1] - stops) // window), 0)
    starts = bounds[:-1].repeat(n_chunks) + window * batches.concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    rows = rows.repeat(n_chunks)
    ends = np.minimum(stops.repeat(n_chunks), starts + window) + window - 1
    # A run can contain an internal repeat only if it continues past an occurrence of its anchor.
    periodic = np.searchsorted(anchor_starts, starts) < np.searchsorted(
        anchor_starts, ends - window
    )
    return _AnchorRuns(rows, starts, ends, anchors[starts], periodic)


def _split_into_fragments(
    batch: pa.RecordBatch, window: int, anchor_share: float
) -> batches.Columns:
    """Split texts into fragments with an owner, start, length, anchor, digest and periodic flag."""
    data, offsets = batches.get_bytes_and_offsets(batch["text"])
    rows, starts, ends, anchors, periodic = _find_anchor_runs(
        data, offsets, window, anchor_share
    )
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    owners = batch["owner"].take(rows)
    anchors = batches.mix64(anchors).view(np.int64)
    return [owners, starts - offsets[rows], ends - starts, anchors, digests, periodic]


def _flag_candidate_fragments(shard: pa.RecordBatch, window: int) -> np.ndarray:
    """Flag fragments that may share a window with a fragment that has no duplicates.

    Many fragments land in the same shard only because of a common line much shorter than a window.
    Equal windows also have equal longer anchors, which are used to prune these false positives.
    """
    chunk_runs = []
    for chunk in batches.slices_by_text_bytes(shard["text"], _SPLIT_BATCH_BYTES):
        runs = _find_anchor_runs(
            *batches.get_bytes_and_offsets(shard["text"][chunk]),
            window,
            _SHARD_ANCHOR_SHARE,
        )
        chunk_runs.append((runs.rows + chunk.start, runs.anchors, runs.periodic))
    rows, anchors, periodic = map(np.concatenate, zip(*chunk_runs))
    _, groups, sizes = np.unique(anchors, return_inverse=True, return_counts=True)
    has_unique_fragment = np.bincount(groups, shard["copies"].to_numpy()[rows] == 1) > 0
    is_candidate = has_unique_fragment[groups] & ((sizes[groups] > 1) | periodic)
    return np.bincount(rows, is_candidate, len(shard)) > 0


def _find_covered_ranges(fragments: pa.RecordBatch, window: int) -> batches.Columns:
    """Return the byte ranges covered by windows that occur more than once in the fragments."""
    data, offsets = batches.get_bytes_and_offsets(fragments["text"])
    # Symbol 1 separates fragments, and symbol 0 is the sentinel that terminates the shard.
    symbols = np.append(
        np.insert(data.astype(np.int16) + 2, offsets[1:], 1), np.int16(0)
    )
    starts = offsets[:-1] + np.arange(len(fragments))
    n_windows = np.diff(offsets) - window + 1
    weights = np.zeros(len(symbols), np.int8)
    copies = np.minimum(fragments["copies"].to_numpy(), 2)
    weights[batches.concat_ranges(starts, n_windows)] = copies.repeat(n_windows)

    sa = suffix_array(symbols)
    group = np.cumsum(permuted_lcp_array(symbols, sa)[sa] < window)
    full_window_ranks = np.flatnonzero(weights[sa])
    positions = sa[full_window_ranks]
    group = group[full_window_ranks]
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[positions] = np.bincount(group, weights[positions])[group] > 1

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(starts, run_starts, "right") - 1
    return [rows, run_starts - starts[rows], run_ends - starts[rows] + window - 1]


def _find_shard_repeats(shard: pa.RecordBatch, window: int) -> batches.Columns:
    """Return the repeated byte ranges in a shard. A duplicated fragment is covered in full."""
    is_candidate = _flag_candidate_fragments(shard, window)
    duplicate_rows = np.flatnonzero(~is_candidate & (shard["copies"].to_numpy() > 1))
    lengths = pc.binary_length(shard["text"]).to_numpy()
    ranges = [(duplicate_rows, np.zeros_like(duplicate_rows), lengths[duplicate_rows])]
    if is_candidate.any():
        rows, lows, highs = _find_covered_ranges(shard.filter(is_candidate), window)
        ranges.append((np.flatnonzero(is_candidate)[rows], lows, highs))
    rows, lows, highs = map(np.concatenate, zip(*ranges))
    return [shard["digest"].take(rows), lows, highs]


def _fetch_fragment_bytes(texts: DataFrame, variants: DataFrame) -> DataFrame:
    """Fetch the bytes of each distinct fragment from one text that contains it."""
    fragment = struct(
        "anchor", "digest", "copies", "rivals", "sample.start", "sample.length"
    )
    spans_by_owner = variants.groupBy("sample.owner").agg(
        collect_list(fragment).alias("wanted")
    )

    def with_bytes(span: Column) -> Column:
        return span.withField(
            "text", substring("text", span["start"] + 1, span["length"])
        )

    source_texts = texts.join(spans_by_owner, "owner").dropDuplicates(["owner"])
    return source_texts.select(inline_outer(transform("wanted", with_bytes))).drop(
        "start"
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_shares: Sequence[float], store: Materializer
) -> DataFrame:
    """Return byte ranges ``[low, high)`` per ``owner`` whose union is all of its repeated text."""
    split_batch = partial(
        _split_into_fragments, window=window, anchor_share=anchor_shares[0]
    )
    owner_type = dict(texts.dtypes)["owner"]
    schema = f"owner {owner_type}, {_FRAGMENT_SCHEMA}"
    spans = store(
        batches.map_batches(texts, split_batch, schema, _SPLIT_BATCH_BYTES), "cuts"
    )
    is_repeated = ((count("*") > 1) | F.max("periodic")).alias("recurs")
    repeated_anchors = spans.groupBy("anchor").agg(is_repeated).filter("recurs")
    candidate_spans = store(
        join_totals(spans, repeated_anchors, "anchor", "left_semi"), "shared"
    )

    variants = candidate_spans.groupBy("anchor", "digest").agg(
        count("*").alias("copies"),
        F.min(struct("owner", "start", "length")).alias("sample"),
    )
    variant_counts = variants.groupBy("anchor").agg(count("*").alias("rivals"))
    fragments = store(
        _fetch_fragment_bytes(texts, join_totals(variants, variant_counts, "anchor")),
        "fragments",
    )

    is_skewed = (col("rivals") > CROWDED_FRAGMENTS) & lit(len(anchor_shares) > 1)
    # Duplicates repeat in full, so they need suffix sorting only to find matches in other
    # fragments with the same anchor.
    is_resolved = (col("copies") > 1) & (is_skewed | (col("rivals") == 1))
    needs_sort = ~is_skewed & ~is_resolved
    totals = F.sum(when(needs_sort, col("length"))), count_if(is_skewed)
    n_bytes, n_skewed = fragments.agg(*totals).first()
    shard = pmod("anchor", lit((n_bytes or 0) // SHARD_BYTES + 1))
    ranges = batches.map_groups(
        fragments.filter(needs_sort).select(
            "digest", "copies", "text", shard.alias("shard")
        ),
        "shard",
        partial(_find_shard_repeats, window=window),
        "digest binary, low int, high int",
    ).union(fragments.filter(is_resolved).select("digest", lit(0), "length"))
    if n_skewed:
        skewed_df = fragments.filter(is_skewed).withColumnRenamed("digest", "owner")
        skewed_ranges = _find_repeated_ranges(
            skewed_df.select("owner", "text"), window, anchor_shares[1:], store
        )
        ranges = ranges.union(skewed_ranges)
    start = col("start")
    return candidate_spans.join(ranges, "digest").select(
        "owner", (start + col("low")).alias("low"), (start + col("high")).alias("high")
    )


def _remove_ranges(batch: pa.RecordBatch) -> batches.Columns:
    """Merge each text's sorted ranges into maximal spans and concatenate the remaining bytes."""
    counts = batch["ranges"].value_lengths().to_numpy()
    lows, highs = (field.to_numpy() for field in batch["ranges"].flatten().flatten())
    data, offsets = batches.get_bytes_and_offsets(batch["text"])
    bounds = batches.lengths_to_offsets(counts)
    removed = []
    retained = []
    for row in range(len(batch)):
        text, row_slice = data[offsets[row] : offsets[row + 1]], slice(
            bounds[row], bounds[row + 1]
        )
        merged: list[list[int]] = []
        for low, high in zip(lows[row_slice].tolist(), highs[row_slice].tolist()):
            if merged and low <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], high)
            else:
                merged.append([low, high])
        endpoints = [0, *(endpoint for span in merged for endpoint in span), len(text)]
        retained.append(
            b"".join(text[a:b] for a, b in zip(endpoints[::2], endpoints[1::2]))
        )
        removed.append([tuple(span) for span in merged])
    return [
        batch["doc_id"],
        np.diff(offsets),
        removed,
        retained,
        batch["n_passage_words"],
    ]


def _collect_ranges_by_owner(
    texts: DataFrame, window: int, store: Materializer
) -> DataFrame:
    sorted_ranges = sort_array(collect_set(struct("low", "high")))
    ranges = _find_repeated_ranges(texts, window, ANCHOR_SHARES, store)
    return ranges.groupBy("owner").agg(sorted_ranges.alias("ranges"))


def _encode_words(batch: pa.RecordBatch) -> batches.Columns:
    words = batches.EncodedWords.of(batch["text"])
    symbols = batches.hash_strings(words.spellings).astype(_WORD_SYMBOL_DTYPE)[
        words.codes
    ]
    offsets = batches.lengths_to_offsets(words.counts) * _WORD_SYMBOL_DTYPE.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(symbols)]
    return [batch["doc"], pa.Array.from_buffers(pa.large_binary(), len(batch), buffers)]


def _count_repeated_passage_words(docs: DataFrame, min_words: int) -> DataFrame:
    """Count the words per ``owner`` covered by a repeated run of at least ``min_words`` words."""

    def merge_range(acc: Column, span: Column) -> Column:
        added = greatest(span.high - greatest(span.low, acc.end), lit(0))
        return struct(
            greatest(span.high, acc.end).alias("end"), (acc.n + added).alias("n")
        )

    initial = struct(lit(0).alias("end"), lit(0).alias("n"))
    n_words = floor(
        aggregate("ranges", initial, merge_range).n / _WORD_SYMBOL_DTYPE.itemsize
    )
    with working_tables(docs.sparkSession, "passages") as store:
        texts = select_keyed_texts(docs).drop("doc_id")
        encoded_df = batches.map_batches(
            texts, _encode_words, f"owner {DOC_KEY_TYPE}, text binary"
        )
        repeats = _collect_ranges_by_owner(
            store(encoded_df, "words"), min_words * _WORD_SYMBOL_DTYPE.itemsize, store
        )
        return materialize(
            repeats.select("owner", n_words.alias("n_passage_words")), "passages"
        )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, passage_words: int | None = None
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Return one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as byte
    offsets ``[low, high)`` into the UTF-8 text, and the ``kept`` bytes, which may split a character.
    All occurrences are removed, including the first; they may overlap but never cross documents.
    Duplicate texts are therefore all emptied unless shorter than ``min_bytes``. Null texts are
    treated as empty, null IDs are preserved, other columns are ignored, and empty input produces
    empty output.

    If ``passage_words`` is set, ``n_passage_words`` counts the words covered by a repeated run of
    that many words, regardless of byte length or whitespace. Words are compared as 16-bit hashes,
    and no additional text is removed.
    """
    if min_bytes < _WORD_BYTES or (passage_words or _WORD_BYTES) < _WORD_BYTES:
        raise ValueError(f"min_bytes and passage_words must be at least {_WORD_BYTES}")
    texts = select_keyed_texts(docs).select(
        col("doc").alias("owner"), "doc_id", col("text").cast("binary").alias("text")
    )
    with working_tables(docs.sparkSession, "substring-dedup") as store:
        repeats = materialize(
            _collect_ranges_by_owner(texts.drop("doc_id"), min_bytes, store), "repeats"
        )
    annotated_df = texts.join(repeats, "owner", "left")
    if passage_words:
        annotated_df = annotated_df.join(
            _count_repeated_passage_words(docs, passage_words), "owner", "left"
        )
    n_words = coalesce("n_passage_words", lit(0)) if passage_words else lit(0)
    ranges = coalesce("ranges", array()).alias("ranges")
    annotated_df = annotated_df.select(
        "doc_id", "text", ranges, n_words.alias("n_passage_words")
    )
    deduplicated_df = batches.map_batches(annotated_df, _remove_ranges, _RESULT_SCHEMA)
    return deduplicated_df if passage_words else deduplicated_df.drop("n_passage_words")
