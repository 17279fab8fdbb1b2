from __future__ import annotations

import math

from tallyhouse.operators import audits, profiling
from tallyhouse.operators.audits import ForeignKey, PrimaryKey
from tests.support import assert_rows, make_df


def test_null_keys_are_not_counted_as_duplicates(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (1, "b"), (2, None), (2, None)]
    tables = {"t": make_df(spark, "x int, y string", rows)}
    keys = [PrimaryKey("t", ("x", "y"))]
    violations = audits.key_violations(tables, keys)
    assert_rows(
        violations,
        [("t", '{"x":1,"y":"a"}', False, 3), ("t", '{"x":2,"y":null}', True, 2)],
    )
    assert_rows(
        audits.summarize_key_violations(tables, keys, violations),
        [("t", 6, 2, 1, 2, False)],
    )


def test_null_foreign_key_is_valid_and_orphans_retain_all_columns(spark):
    tables = {
        "child": make_df(
            spark, "id int, note string", [(1, "a"), (9, "b"), (9, "c"), (None, "d")]
        ),
        "parent": make_df(spark, "id int", [(1,), (1,), (None,)]),
    }
    keys = [ForeignKey("child", "id", "parent")]
    orphans = audits.orphan_rows(tables, keys)
    assert_rows(orphans.select("child.*"), [(9, "b"), (9, "c")])
    assert_rows(
        audits.summarize_orphans(tables, keys, orphans),
        [("child", "id", 4, 1, 2, 1, False)],
    )


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    df = make_df(
        spark, "`it's.x` double, y string, n int", [(math.nan, "", 7), (1.0, None, 1)]
    )
    assert_rows(
        profiling.missing_values({"t": df}, weight="n"),
        [("t", "it's.x", "double", 8, 7, 87.5), ("t", "y", "string", 8, 1, 12.5)],
    )


def test_null_does_not_count_toward_category_limit(spark):
    df = spark.range(1000).selectExpr(
        "string(nullif(least(id, 15), 15)) AS fifteen",
        "string(least(id, 15)) AS sixteen",
        "string(id) AS many",
    )
    assert_rows(
        profiling.category_values({"t": df}).drop("table_name"),
        [("fifteen", None, 985), *(("fifteen", str(value), 1) for value in range(15))],
    )
    assert profiling.category_values({"t": df.select("many")}).count() == 0


def test_duplicate_rows_compares_arrays_in_order_and_treats_nan_as_null(spark):
    element = {"x": 1.0}
    arrays = [
        None,
        [],
        [{"x": None}],
        [{"x": math.nan}],
        [None],
        [element, None],
        [None, element],
    ]
    df = make_df(
        spark, "items array<struct<x: double>>", [(items,) for items in [*arrays, None]]
    )
    assert_rows(profiling.duplicate_rows({"t": df}), [("t", 8, 6, 2)])
