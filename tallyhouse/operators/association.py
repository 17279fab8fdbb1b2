"""Association measures for categorical and numeric columns: Pearson's chi-square and phi-K.

phi-K follows Baak, Koopman, Snoek and Klous, "A new correlation coefficient between categorical,
ordinal and interval variables with Pearson characteristics" (2020).
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.functions.aggregates import sum_over_partition
from tallyhouse.functions.columns import as_column, quoted, quote_sql_string
from tallyhouse.functions.numbers import equal_width_bin
from tallyhouse.operators.cleaning import nans_to_nulls
from tallyhouse.operators.reshape import constant_rows, summarize_columns
from tallyhouse.workspace import materialize

_PAIR = ["column_a", "column_b"]

# The phi-K grid spans this many standard deviations on each side of the mean.
_GRID_HALF_WIDTH = 5.0
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)
_BISECTIONS = 30
# Relative differences below this are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


def pair_chi_square(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str] = (),
    bins: int = 10,
    weight: str | None = None,
) -> DataFrame:
    """Compute the row count, level counts and chi-square per column pair, where both are non-null.

    Numeric columns are discretized into equal-width ``bins``. The input is scanned once to count
    its distinct value combinations, and all contingency tables are derived from those counts.
    ``weight`` names a frequency weight column: the number of identical rows each row represents.
    """
    columns = sorted([*categorical, *numeric])
    row_count = F.sum(weight) if weight else count("*")
    combo_counts = (
        nans_to_nulls(df).groupBy(*map(quoted, columns)).agg(row_count.alias("_rows"))
    )
    levels = {name: as_column(name) for name in categorical}
    if numeric:
        combo_counts = materialize(combo_counts, "combinations")
        bounds = summarize_columns(
            combo_counts,
            numeric,
            lambda _, value: {"low": f"min({value})", "high": f"max({value})"},
        )
        for name, low, high in bounds.fillna(0).collect():
            levels[name] = equal_width_bin(name, float(low), float(high), bins)
    binned = combo_counts.withColumns(
        {name: level.cast("string") for name, level in levels.items()}
    )

    pairs = list(combinations(columns, 2))
    all_pairs = constant_rows(df.sparkSession, **_pair_columns(pairs))
    statistics = _chi_square(_contingency_cells(binned, pairs))
    return all_pairs.join(statistics, _PAIR, "left").fillna(
        0, ["row_count", "levels_a", "levels_b"]
    )


def _pair_columns(pairs: Collection[tuple[str, str]]) -> dict[str, list[str]]:
    return {"column_a": [a for a, _ in pairs], "column_b": [b for _, b in pairs]}


def _contingency_cells(
    binned: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    cells = ", ".join(
        f"struct({quote_sql_string(a)} AS column_a, {quote_sql_string(b)} AS column_b,"
        f" {quoted(a)} AS a, {quoted(b)} AS b)"
        for a, b in pairs
    )
    return (
        binned.selectExpr(f"inline(array({cells}))", "_rows")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy(*_PAIR, "a", "b")
        .agg(F.sum("_rows").alias("observed"))
    )


def _chi_square(cells: DataFrame) -> DataFrame:
    """Compute chi-square as ``sum(observed * (observed - expected) / expected)``.

    This equals the usual formula, but empty cells contribute zero, so the full grid is never built.
    """
    marginals = cells.withColumns(
        {
            "overall": sum_over_partition("observed", *_PAIR).cast("double"),
            "in_a": sum_over_partition("observed", *_PAIR, "a").cast("double"),
            "in_b": sum_over_partition("observed", *_PAIR, "b").cast("double"),
        }
    )
    # observed / marginal sums to 1 within each level, so its overall sum is the number of levels.
    return marginals.groupBy(*_PAIR).agg(
        expr("sum(observed) AS row_count"),
        expr("bigint(round(sum(observed / in_a))) AS levels_a"),
        expr("bigint(round(sum(observed / in_b))) AS levels_b"),
        expr(
            "sum(observed * (observed * overall - in_a * in_b) / (in_a * in_b)) AS chi_square"
        ),
    )


def phi_k_matrix(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str] = (),
    bins: int = 10,
    weight: str | None = None,
) -> DataFrame:
    """Return the symmetric phi-K correlation matrix in long format: ``column_a, column_b, phi_k``.

    Only four aggregates per column pair are collected to the driver.
    """
    matrix = {(name, name): 1.0 for name in (*categorical, *numeric)}
    pair_stats = pair_chi_square(df, categorical, numeric, bins, weight)
    for a, b, *counts, chi_square in pair_stats.collect():
        matrix[a, b] = matrix[b, a] = phi_k(chi_square, *counts)
    return constant_rows(
        df.sparkSession, **_pair_columns(matrix), phi_k=list(matrix.values())
    )


def phi_k(
    chi_square: float, row_count: int, levels_a: int, levels_b: int
) -> float | None:
    """Return the correlation of the equivalently binned bivariate normal with this chi-square.

    Chi-square is scaled between the noise expected under independence and its maximum value.
    Returns ``None`` if either column is constant.
    """
    if min(levels_a, levels_b) < 2:
        return None
    noise = (levels_a - 1) * (levels_b - 1)
    max_chi_square = row_count * (min(levels_a, levels_b) - 1)
    if chi_square <= noise * (1 + _ROUNDING_TOLERANCE):
        return 0.0
    if chi_square >= max_chi_square * (1 - _ROUNDING_TOLERANCE):
        return 1.0
    low, high = 0.0, math.pi / 2
    target = (
        (chi_square - noise)
        / (max_chi_square - noise)
        * _divergence(high, levels_a, levels_b)
    )
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        if _divergence(middle, levels_a, levels_b) < target:
            low = middle
        else:
            high = middle
    return math.sin((low + high) / 2)


def _divergence(angle: float, levels_a: int, levels_b: int) -> float:
    """Compute the chi-square divergence ``sum((P - P0)**2 / P0)`` over the grid.

    ``P`` has correlation ``sin(angle)`` and ``P0`` is uncorrelated. By Plackett's identity, the
    joint CDF exceeds the independent CDF by a one-dimensional integral over the angle, which is
    evaluated with Gauss-Legendre quadrature.
    """
    x, y = (
        np.linspace(-_GRID_HALF_WIDTH, _GRID_HALF_WIDTH, n + 1)
        for n in (levels_a, levels_b)
    )
    squares = np.add.outer(x**2, y**2)[..., None]
    products = np.outer(x, y)[..., None]
    theta = (_NODES + 1) * angle / 2
    integrand = np.exp((products * np.sin(theta) - squares / 2) / np.cos(theta) ** 2)
    cdf_diff = integrand @ _WEIGHTS * angle / (4 * math.pi)
    cell_diff = np.diff(np.diff(cdf_diff, axis=0), axis=1)
    marginals = (
        np.diff([math.erf(edge / math.sqrt(2)) / 2 for edge in edges])
        for edges in (x, y)
    )
    return float((cell_diff**2 / np.outer(*marginals)).sum())
