from __future__ import annotations

import pytest

from tallyhouse.operators.outliers import (
    TrimRule,
    attach_upper_fence,
    box_stats,
    trim_percentiles,
)
from tests.support import assert_rows, make_df


@pytest.mark.parametrize(
    ("rule", "kept"),
    [
        (TrimRule("x", below=99, keep_nulls=False), [*range(1, 99)]),
        (TrimRule("x", below=99), [*range(1, 99), None]),
        (TrimRule("x", below=50, above=7), [*range(8, 50), None]),
    ],
)
def test_trim_bounds_are_exclusive(spark, rule, kept):
    df = make_df(spark, "x int", [(x,) for x in [*range(1, 101), None]])
    assert_rows(trim_percentiles(df, [rule]), [(x,) for x in kept])


@pytest.mark.parametrize("value", [5, None])
def test_trimming_constant_or_all_null_column_keeps_only_null_rows(spark, value):
    df = make_df(spark, "id int, x int", [(1, value), (2, value), (3, None)])
    expected = [(3,)] if value else [(1,), (2,), (3,)]
    assert_rows(trim_percentiles(df, [TrimRule("x", below=99)]).select("id"), expected)


def test_box_plot_statistics(spark):
    df = make_df(spark, "x int", [(-50,), (2,), (3,), (4,), (100,), (None,)])
    assert box_stats(df, ["x"]).first().asDict() == {
        "column_name": "x",
        "value_count": 5,
        "q1": 2.0,
        "median": 3.0,
        "q3": 4.0,
        "lower_fence": -1.0,
        "upper_fence": 7.0,
        "lower_whisker": 2.0,
        "upper_whisker": 4.0,
        "below_fence": 1,
        "above_fence": 1,
        "negative_count": 1,
    }


def test_upper_whisker_is_clamped_to_q3(spark):
    df = make_df(spark, "x int", [(1,), (1,), (1,), (101,)])
    assert_rows(box_stats(df, ["x"]).select("q3", "upper_whisker"), [(26.0, 26.0)])


def test_upper_fence_is_computed_per_group_including_null_key(spark):
    rows = [(None, x) for x in (1, 2, 3, 4, 100)] + [
        ("edge", x) for x in (1, 2, 3, 4, 7)
    ]
    df = make_df(spark, "key string, x int", [*rows, ("alone", 900), ("blank", None)])
    flagged = attach_upper_fence(df, ["key"], "x")
    assert flagged.count() == df.count()
    assert_rows(flagged.filter("is_outlier"), [(None, 100, 7.0, True)])
