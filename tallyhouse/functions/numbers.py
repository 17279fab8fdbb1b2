"""Numeric parsing, safe division and binning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import floor, least, lit, nanvl, replace, try_divide, when

from tallyhouse.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null on division by zero."""
    return try_divide(numerator, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``. Dividing last keeps rounding ties exact."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a finite double, ignoring commas and surrounding spaces. Returns null if invalid."""
    cleaned = replace(text, lit(","), lit(""))
    amount = when(cleaned.rlike(rf"\A *{DECIMAL_PATTERN} *\z"), cleaned).cast("double")
    # A large exponent overflows to infinity, which the multiplication by zero turns into NaN.
    return nanvl(amount + amount * 0, lit(None))


def label_bins(
    value: ColumnOrName, upper_edges: Mapping[str, float], overflow_label: str
) -> Column:
    """Return the label of the first bin with an upper edge >= ``value``, or null for null input."""
    value = as_column(value)
    label = when(value > max(upper_edges.values()), overflow_label)
    for name, edge in sorted(upper_edges.items(), key=lambda item: item[1]):
        label = label.when(value <= edge, name)
    return label


def equal_width_bin(
    value: ColumnOrName, low: float, high: float, num_bins: int
) -> Column:
    """Return the zero-based equal-width bin index over ``[low, high]``, or null for null input."""
    value = as_column(value)
    index = (
        floor((value.cast("double") - low) * num_bins / (high - low))
        if high > low
        else lit(0)
    )
    return when(value.isNotNull(), least(index, lit(num_bins - 1)))


def round_to_bits(value: ColumnOrName, num_bits: int) -> Column:
    """Round a double to ``num_bits`` significant bits using Veltkamp splitting.

    The result is monotonically non-decreasing, so it defines ordered buckets of equal relative
    width without needing data statistics. Values too large to split are treated as infinite.
    """
    value = as_column(value)
    scaled = value * float(2 ** (53 - num_bits) + 1)
    return nanvl(scaled - (scaled - value), value * float("inf"))
