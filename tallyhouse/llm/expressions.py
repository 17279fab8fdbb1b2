"""Column expressions for binary search and edit distance that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    call_function,
    endswith,
    get,
    least,
    length,
    lit,
    sequence,
    shiftright,
    size,
    split,
    startswith,
    struct,
    substring,
    transform,
    when,
)

MAX_BAND_EDITS = 30


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def bit_length(number: Column) -> Column:
    return length(F.bin(number))


def power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1), exponent)


def binary_search_max(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest n up to ``limit`` that satisfies ``predicate``, or 0 if none.

    The predicate must be monotonic: if true for n, it is true for all smaller positive integers.
    """

    def try_step(acc: Column, exponent: Column) -> Column:
        candidate = acc + power_of_two(exponent)
        return (
            when(candidate > limit, acc)
            .when(predicate(candidate), candidate)
            .otherwise(acc)
        )

    return aggregate(sequence(bit_length(limit) - 1, lit(0)), lit(0), try_step)


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Strip the common prefix and suffix, returning a struct of ``longer`` and ``shorter``."""

    def strip_pair(pair: Column) -> Column:
        longer, shorter = pair["longer"], pair["shorter"]

        def slice_pair(prefix_len: Column, suffix_len: Column) -> Column:
            def slice_text(text: Column) -> Column:
                return substring(
                    text, prefix_len + 1, length(text) - prefix_len - suffix_len
                )

            return struct(
                slice_text(longer).alias("longer"), slice_text(shorter).alias("shorter")
            )

        def find_suffix_and_strip(prefix_len: Column) -> Column:
            suffix_len = binary_search_max(
                pair["overlap"] - prefix_len,
                lambda n: endswith(longer, F.right(shorter, n)),
            )
            return let(
                suffix_len, lambda suffix_len: slice_pair(prefix_len, suffix_len)
            )

        prefix_len = binary_search_max(
            pair["overlap"], lambda n: startswith(longer, F.left(shorter, n))
        )
        return let(prefix_len, find_suffix_and_strip)

    def make_pair(longer: Column, shorter: Column) -> Column:
        return struct(
            longer.alias("longer"),
            shorter.alias("shorter"),
            length(shorter).alias("overlap"),
        )

    left_is_longer = length(left) >= length(right)
    return let(
        when(left_is_longer, make_pair(left, right)).otherwise(make_pair(right, left)),
        strip_pair,
    )


def _myers_banded_distance(matrix: Column, max_edits: int) -> Column:
    """Compute banded edit distance with Myers's bit-vector algorithm, following Hyyrö (2003).

    Bit k of a word represents row ``column - max_edits + k``; ``up`` and ``down`` mark the rows
    with a positive or negative vertical delta. The distance is tracked along the diagonal ending in
    the last cell. It never decreases there, so updates are skipped once it exceeds ``max_edits``.
    """
    width = 2 * max_edits + 1
    band_mask, padding_mask = (
        lit((1 << bits) - 1).cast("bigint") for bits in (width, max_edits)
    )

    def invert(bits: Column) -> Column:
        return bits.bitwiseXOR(band_mask)

    def make_state(up: Column, down: Column, distance: Column) -> Column:
        return struct(
            up.alias("up"), down.alias("down"), distance.cast("int").alias("distance")
        )

    def process_column(state: Column, column: Column) -> Column:
        up = state["up"]
        down = state["down"]
        distance = state["distance"]
        character = get(matrix["columns"], column)
        match_mask = sum(
            get(matrix["rows"], column + bit - max_edits)
            .eqNullSafe(character)
            .cast("bigint")
            * (1 << bit)
            for bit in range(width)
        )

        def compute_diagonal_zero(matches: Column) -> Column:
            carry = (matches.bitwiseAND(up) + up).bitwiseXOR(up)
            return carry.bitwiseOR(matches).bitwiseOR(down).bitwiseAND(band_mask)

        def advance(diagonal_zero: Column) -> Column:
            h_pos = down.bitwiseOR(invert(diagonal_zero.bitwiseOR(up)))
            h_neg = diagonal_zero.bitwiseAND(up)
            shifted = shiftright(diagonal_zero, 1)
            return make_state(
                h_neg.bitwiseOR(invert(shifted.bitwiseOR(h_pos))),
                shifted.bitwiseAND(h_pos),
                distance + 1 - bit_get(diagonal_zero, matrix["excess"] + max_edits),
            )

        next_state = let(let(match_mask, compute_diagonal_zero), advance)
        return when(distance > max_edits, state).otherwise(next_state)

    initial_state = make_state(invert(padding_mask), padding_mask, matrix["excess"])
    columns = sequence(lit(0), size(matrix["columns"]) - 1)
    return aggregate(columns, initial_state, process_column)["distance"]


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_BAND_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_BAND_EDITS}")

    def compute_distance(pair: Column) -> Column:
        length_diff = length(pair["longer"]) - length(pair["shorter"])
        matrix = struct(
            split(pair["longer"], "").alias("rows"),
            split(pair["shorter"], "").alias("columns"),
            length_diff.alias("excess"),
        )
        distance = let(matrix, lambda bound: _myers_banded_distance(bound, max_edits))
        return when(
            (length_diff > max_edits) | (pair["shorter"] == ""), length_diff
        ).otherwise(distance)

    return least(
        let(_strip_common_affixes(left, right), compute_distance), lit(max_edits + 1)
    )
