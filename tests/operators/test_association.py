from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.operators.association import pair_chi_square, phi_k, phi_k_matrix
from tallyhouse.operators.proportions import two_proportion_test
from tests.support import assert_rows, make_df, collect_rows

below = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2)


def cell_probabilities(rho, x_bins, y_bins):
    """Compute binned bivariate normal probabilities by numerically integrating the conditional distribution."""
    x = np.linspace(-5, 5, x_bins + 1)
    y = np.linspace(-5, 5, y_bins + 1)
    if rho == 1:
        overlap = below(np.minimum.outer(x[1:], y[1:])) - below(
            np.maximum.outer(x[:-1], y[:-1])
        )
        return np.maximum(overlap, 0)
    edges = np.linspace(-5, 5, x_bins * 600 + 1)
    midpoints = (edges[1:] + edges[:-1]) / 2
    p_y_given_x = np.diff(
        below((y - rho * midpoints[:, None]) / math.sqrt(1 - rho**2)), axis=1
    )
    return (
        (np.diff(below(edges))[:, None] * p_y_given_x)
        .reshape(x_bins, -1, y_bins)
        .sum(axis=1)
    )


def chi_square_at(rho, n_rows, x_bins, y_bins):
    """Compute by brute force the chi-square statistic that phi-K maps to ``rho``."""
    independent = cell_probabilities(0, x_bins, y_bins)
    chi2_at_rho, chi2_at_one = (
        ((cell_probabilities(r, x_bins, y_bins) - independent) ** 2 / independent).sum()
        for r in (rho, 1)
    )
    noise_floor = (x_bins - 1) * (y_bins - 1)
    chi2_max = n_rows * (min(x_bins, y_bins) - 1)
    return noise_floor + (chi2_max - noise_floor) * chi2_at_rho / chi2_at_one


@pytest.mark.parametrize("shape", [(2, 2), (2, 9), (3, 7), (10, 10), (9, 10), (23, 40)])
@pytest.mark.parametrize("above_noise", [0.5, 40, 3_000, 30_000, 49_000])
def test_phi_k_inverts_binned_normal_chi_square(shape, above_noise):
    chi_square = (shape[0] - 1) * (shape[1] - 1) + above_noise * (min(shape) - 1)
    rho = phi_k(chi_square, 50_000, *shape)
    assert 0 < rho < 1
    assert chi_square_at(rho, 50_000, *shape) == pytest.approx(chi_square, rel=1e-3)


def test_phi_k_boundary_values():
    assert phi_k(4.0, 100, 3, 3) == 0
    assert phi_k(200.0, 100, 3, 3) == 1
    assert phi_k(0.0, 100, 1, 3) is None


def test_chi_square_counts_empty_cells_and_skips_rows_with_nulls(spark):
    rows = [("x", "p")] * 3 + [("x", "q"), ("y", "q"), ("y", "q"), ("z", None)]
    df = make_df(spark, "a string, b string", rows).selectExpr(
        "*", "5 AS c", "int(NULL) AS d"
    )
    assert_rows(
        pair_chi_square(df, ["b", "a"], ["c", "d"]),
        [
            ("a", "b", 6, 2, 2, 3.0),
            ("a", "c", 7, 3, 1, 0.0),
            ("b", "c", 6, 2, 1, 0.0),
            *((name, "d", 0, 0, 0, None) for name in "abc"),
        ],
    )


def test_phi_k_recovers_correlation_of_normal_data(spark):
    covariance = [[1, 0.7, 0], [0.7, 1, 0], [0, 0, 1]]
    sample = np.random.default_rng(1).multivariate_normal([0, 0, 0], covariance, 30_000)
    df = make_df(spark, "x double, y double, z double", sample.tolist())
    matrix = {
        (a, b): value for a, b, value in collect_rows(phi_k_matrix(df, [], df.columns))
    }
    assert len(matrix) == 9 and all(matrix[a, b] == matrix[b, a] for a, b in matrix)
    assert matrix["x", "x"] == 1
    assert matrix["x", "y"] == pytest.approx(0.7, abs=0.03)
    assert matrix["x", "z"] < 0.06


def test_two_proportion_test(spark):
    cases = {
        (200, 60, 200, 40): (True, 2.309401076758503, 0.9895, 0.0105, "b_worse"),
        (200, 40, 200, 60): (True, -2.309401076758503, 0.0105, 0.9895, "b_better"),
        (200, 10, 200, 10): (False, 0.0, 0.5, 0.5, "no_difference"),
        (200, 0, 200, 0): (False, None, None, None, None),
        (20, 30, 20, 30): (False, None, None, None, None),
        (0, 3, 200, 40): (False, None, None, None, None),
    }
    counts = make_df(spark, "n_a long, m_a long, n_b long, m_b long", cases)
    assert_rows(
        two_proportion_test(counts),
        [inputs + expected for inputs, expected in cases.items()],
    )
    strict_df = two_proportion_test(counts, alpha=0.01)
    assert_rows(strict_df.select("verdict").distinct(), [("no_difference",), (None,)])
