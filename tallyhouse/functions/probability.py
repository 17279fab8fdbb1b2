"""The standard normal CDF, which Spark has no built-in function for."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, greatest, least, lit, sequence, when

from tallyhouse.functions.columns import ColumnOrName, as_column

# Beyond this many standard deviations the tail probability is below 1e-15. The number of terms is
# chosen so the series converges at the cutoff.
_TAIL_CUTOFF = 8.0
_NUM_SERIES_TERMS = 120


def normal_cdf(z: ColumnOrName) -> Column:
    """Return the standard normal CDF at ``z``, accurate to about 1e-14, or null for null input.

    Evaluates 1/2 + pdf(z) * (z + z^3/3 + z^5/(3*5) + ...) using Horner's method (Marsaglia,
    "Evaluating the Normal Distribution", 2004).
    """
    z = as_column(z)
    z_squared = z * z
    odd_numbers = sequence(lit(2 * _NUM_SERIES_TERMS + 1), lit(3), lit(-2))
    series = aggregate(odd_numbers, lit(1.0), lambda acc, n: acc * z_squared / n + 1)
    density = exp(z_squared / -2) / math.sqrt(2 * math.pi)
    probability = least(greatest(density * z * series + 0.5, lit(0.0)), lit(1.0))
    return (
        when(z < -_TAIL_CUTOFF, 0.0)
        .when(z <= _TAIL_CUTOFF, probability)
        .when(z > _TAIL_CUTOFF, 1.0)
    )
