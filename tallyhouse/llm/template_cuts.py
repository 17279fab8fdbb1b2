"""Adaptive segmentation of lines generated from one template with several variable fields.

Equal-length segments of such lines fall on the constant text between fields, where all lines
match. The pigeonhole principle behind the edit-distance join holds for any split points, so each
bucket can use its own to spread the fields evenly across segments. They are inferred from a small
sample and applied to the whole bucket: poor split points slow the join but never miss a pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    element_at,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    least,
    left,
    lit,
    min_by,
    right,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import let, binary_search_max

_NUM_SAMPLE_LINES = 8
# A character is constant if most sample lines contain the n-gram that starts or ends with it.
_NGRAM_SIZE = 4
# Approximate limit on the number of evenly spaced offsets checked in a long line.
_MAX_OFFSETS = 256
# Varying offsets that fill at least this fraction of their span are treated as a single field.
_FIELD_DENSITY = 0.75


def _varying_offsets(samples: Column) -> Column:
    """Return the offsets in the first sample line at which most other samples differ."""
    first = samples[0]
    min_length = array_min(transform(samples, F.length))

    def is_common(start: Column) -> Column:
        def count_matches(ngram: Column) -> Column:
            return size(F.filter(samples, lambda line: line.contains(ngram)))

        in_bounds = start.between(0, F.length(first) - _NGRAM_SIZE)
        ngram = substring(first, start + 1, _NGRAM_SIZE)
        return in_bounds & (2 * let(ngram, count_matches) > size(samples))

    def scan_range(bounds: Column) -> Column:
        step = (floor((bounds[1] - bounds[0]) / _MAX_OFFSETS) + 1).cast("int")
        offsets = sequence(greatest(bounds[0], lit(0)), bounds[1], step)
        return F.filter(
            offsets, lambda pos: ~is_common(pos) & ~is_common(pos - _NGRAM_SIZE + 1)
        )

    prefix_len = binary_search_max(
        min_length,
        lambda n: forall(samples, lambda line: line.startswith(left(first, n))),
    )
    suffix_len = binary_search_max(
        min_length,
        lambda n: forall(samples, lambda line: line.endswith(right(first, n))),
    )
    return let(
        sort_array(array(prefix_len, F.length(first) - suffix_len - 1)), scan_range
    )


def _segment(
    line: Column, splits: Column, index: Column, left_delta: Column, right_delta: Column
) -> Column:
    """Extract segment ``index`` from ``line``, given the length changes to its left and right.

    Earlier split points are relative to the start of the line and later ones to its end.
    If the line is too short for that, segments are empty; they never overlap.
    """
    length = F.length(line) - left_delta - right_delta
    middle = floor((size(splits) - 1) / 2).cast("int")
    shift = length - element_at(splits, -1)

    def get_offset(i: Column) -> Column:
        from_start = least(splits[least(i, middle)], length)
        return when(i > middle, greatest(splits[i] + shift, from_start)).otherwise(
            from_start
        )

    return substring(
        line,
        get_offset(index) + left_delta + 1,
        get_offset(index + 1) - get_offset(index),
    )


def choose_split_points(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return split points (``cuts``) for each ``key`` whose lines vary in several fields.

    Split points run from 0 to the line length. A key is omitted unless every segment is distinct
    across its sample lines, allowing one collision per segment.
    """
    sample_exprs = [
        min_by("line", xxhash64("place", "key", lit(n)))
        for n in range(_NUM_SAMPLE_LINES)
    ]
    samples = col("witnesses")
    n_segments = max_edits + 1
    zero = lit(0)

    def keep_if_selective(splits: Column) -> Column:
        def is_selective(index: Column) -> Column:
            segments = transform(
                samples, lambda line: _segment(line, splits, index, zero, zero)
            )
            return size(array_distinct(segments)) >= size(samples) - 1

        return when(forall(sequence(zero, lit(max_edits)), is_selective), array(splits))

    def compute_splits(offsets: Column) -> Column:
        quantile_ranks = (size(offsets) * n / n_segments for n in range(1, n_segments))
        inner_splits = (offsets[rank.cast("int")] for rank in quantile_ranks)
        span = array_max(offsets) - array_min(offsets) + 1
        splits = array(zero, *inner_splits, F.length(samples[0]))
        return when(
            size(offsets) < _FIELD_DENSITY * span, let(splits, keep_if_selective)
        )

    return (
        entries.groupBy("key")
        .agg(array_distinct(array(*sample_exprs)).alias("witnesses"))
        .select(
            "key", explode(let(_varying_offsets(samples), compute_splits)).alias("cuts")
        )
    )


def divide_at_cuts(entries: DataFrame, max_edits: int) -> DataFrame:
    """Re-key entries by segment using their ``cuts``, returning ``place``, ``key`` and ``indexed``.

    If a line is within ``max_edits`` of a line indexed under its old key, that indexed line is also
    indexed under one of its new join keys.
    """
    line = col("line")
    splits = col("cuts")
    edits = lit(max_edits)
    zero = lit(0)

    def hash_segment(index: Column, left_delta: Column, right_delta: Column) -> Column:
        return xxhash64(
            "key", index, _segment(line, splits, index, left_delta, right_delta)
        )

    def build_probe_keys(index: Column) -> Column:
        """Return the segment's join keys for every allowed shift.

        At least one segment is unchanged and has no more edits than segments on either side.
        """

        def build_shifted_keys(left_delta: Column) -> Column:
            right_deltas = sequence(index - edits, edits - index)
            return transform(
                right_deltas,
                lambda right_delta: hash_segment(index, left_delta, right_delta),
            )

        return flatten(transform(sequence(-index, index), build_shifted_keys))

    indices = sequence(zero, edits)
    probe_keys = array_distinct(flatten(transform(indices, build_probe_keys)))
    return (
        entries.withColumn(
            "own", transform(indices, lambda index: hash_segment(index, zero, zero))
        )
        .select("place", "indexed", "own", explode(probe_keys).alias("key"))
        .selectExpr("place", "key", "indexed AND array_contains(own, key) AS indexed")
    )
