from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse import workspace
from tallyhouse.operators import quantiles
from tallyhouse.operators.quantiles import QUARTILES, column_quantiles, exact_quantiles
from tests.support import make_df, collect_rows

QUANTILES = {
    "p0": 0,
    "p1": 0.01,
    "p7": 0.07,
    "p25": 0.25,
    "p50": 0.5,
    "p99": 0.99,
    "p100": 1,
}


def reference_quantile(values, prob, interpolate):
    sorted_values = sorted(values)
    prob = Fraction(str(prob))
    if not interpolate:
        return sorted_values[max(math.ceil(prob * len(sorted_values)) - 1, 0)]
    position = prob * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower if lower == upper else lower + (upper - lower) * float(position % 1)


def check(spark, groups, interpolate):
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    null_and_nan_rows = [("no values", None), *((key, math.nan) for key in groups)]
    df = make_df(spark, "key string, x double", rows + null_and_nan_rows).repartition(5)
    result = exact_quantiles(df, ["key"], "x", QUANTILES, interpolate=interpolate)
    assert {key: actual for key, *actual in collect_rows(result)} == {
        key: [
            len(values),
            *(
                reference_quantile(values, prob, interpolate)
                for prob in QUANTILES.values()
            ),
        ]
        for key, values in groups.items()
    }


def make_edge_case_groups():
    rng = np.random.default_rng(7)
    return {
        None: rng.lognormal(0, 4, 20_000) * rng.choice([-1, 1], 20_000),
        "crowded": 1e9 + rng.random(5_000),
        "neighbouring doubles": 1 + np.arange(3_000) * 2.0**-52,
        "mostly one value": [*[3.0] * 4_000, *(3 + rng.normal(0, 1e-6, 500))],
        "hundred": range(1, 101),
        "zeros": [0.0, -0.0, 5e-324],
        "huge": [1e297, 1.1e297, 1.2e297, 1e300, 1e305, 1e306],
        "single": [42.0],
    }


@pytest.mark.parametrize("interpolate", [True, False])
def test_exact_quantiles_match_python_reference(spark, interpolate):
    check(spark, make_edge_case_groups(), interpolate)


@pytest.mark.parametrize("interpolate", [True, False])
def test_exact_quantiles_match_reference_with_large_buckets_and_no_broadcast(
    spark, monkeypatch, interpolate
):
    monkeypatch.setattr(quantiles, "SMALL_BUCKET_ROWS", 3)
    with workspace.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        check(spark, make_edge_case_groups(), interpolate)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(allow_nan=False), min_size=1, max_size=40),
        min_size=1,
        max_size=20,
    )
)
def test_discrete_quantiles_match_reference_for_arbitrary_doubles(spark, groups):
    check(
        spark,
        {str(index): values for index, values in enumerate(groups)},
        interpolate=False,
    )


def test_column_quantiles_with_and_without_interpolation(spark):
    df = make_df(
        spark, "x int, `no.values` double", [(x, None) for x in (1, 2, 3, 4, None)]
    )
    assert column_quantiles(df, df.columns, QUARTILES) == {
        "x": {"q1": 1.75, "median": 2.5, "q3": 3.25},
        "no.values": {"q1": None, "median": None, "q3": None},
    }
    assert column_quantiles(df, ["x"], {"median": 0.5}, interpolate=False) == {
        "x": {"median": 2}
    }


def test_weighted_quantiles_match_quantiles_of_expanded_rows(spark):
    rng = np.random.default_rng(5)
    values = 1000 + rng.random(300) / 100
    weights = rng.integers(1, 50, 300)
    df = make_df(spark, "x double, n long", zip(values.tolist(), weights.tolist()))
    expanded = np.repeat(values, weights)
    expected = {
        name: reference_quantile(expanded, prob, True)
        for name, prob in QUANTILES.items()
    }
    assert column_quantiles(df, ["x"], QUANTILES, weight="n") == {"x": expected}


def test_rejects_probability_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        column_quantiles(spark.range(3), ["id"], {"p": 99})
