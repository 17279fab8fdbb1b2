from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallyhouse.operators import ordering
from tallyhouse.operators.cleaning import (
    keep_first,
    suffix_duplicate_names,
    find_duplicate_key_rows,
)
from tests.support import (
    NO_COALESCING,
    assert_rows,
    executed_plan,
    make_df,
    collect_rows,
    settings,
)


def test_top_k_ranks_rows_without_full_sort(spark):
    top = ordering.top_k(spark.range(1000), 2, desc("id"))
    assert collect_rows(top) == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in executed_plan(top)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_running_totals_match_python_reference(spark, partitions):
    rng = random.Random(3)
    groups = {
        key: sorted((rng.choice([5, 5, rng.randrange(99)]), 2) for _ in range(size))
        for key, size in {"hot": 3000, "small": 3, None: 200}.items()
    }
    rows = [(key, *row) for key, group in groups.items() for row in group]
    df = make_df(spark, "key string, at int, x int", rows).repartition(7)
    with settings(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": partitions}):
        result = ordering.with_running_totals(
            df, ["key"], ["at"], {"sum": col("at") * col("x")}
        )
        assert_rows(
            result,
            [
                (key, at, x, running_total, sum(a * b for a, b in group))
                for key, group in groups.items()
                for (at, x), running_total in zip(
                    group, accumulate(a * b for a, b in group)
                )
            ],
        )


def test_running_totals_treat_nulls_as_zero(spark):
    df = make_df(
        spark, "key int, at int, x int", [(1, 1, None), (1, 2, 10), (1, 3, None)]
    )
    totals = ordering.with_running_totals(df, ["key"], ["at"], {"sum": col("x")})
    assert_rows(
        totals.select("at", "sum", "sum_total"), [(1, 0, 10), (2, 10, 10), (3, 10, 10)]
    )


def test_hot_key_is_spread_across_range_partitions(spark):
    df = spark.range(0, 16_000, numPartitions=16).select(lit(7).alias("x"))
    with settings(spark, NO_COALESCING):
        sizes = (
            ordering.repartition_by_balanced_range(df, "x")
            .groupBy(spark_partition_id())
            .count()
        )
        assert max(size for _, size in collect_rows(sizes)) <= 4_000


@pytest.mark.parametrize("block", [2, 1000])
def test_duplicate_names_are_suffixed_in_line_order_across_blocks(
    spark, monkeypatch, block
):
    monkeypatch.setattr(ordering, "LINES_PER_BLOCK", block)
    rows = [
        (-3, "a"),
        (-1, "a"),
        (0, "b"),
        (1, "a"),
        (2, "a_1"),
        (7, "a"),
        (8, ""),
        (90, ""),
    ]
    suffixed = suffix_duplicate_names(
        make_df(spark, "line long, name string", rows[::-1]), "name", "line"
    )
    names = [name for _, name in sorted(collect_rows(suffixed))]
    assert names == ["a", "a_1", "b", "a_2", "a_1", "a_3", "", "_1"]


def test_keep_first_treats_nulls_as_equal_and_limits_before_shuffle(spark):
    df = make_df(
        spark, "line int, key string", [(3, None), (1, None), (2, "a"), (4, "a")]
    )
    deduplicated = keep_first(df.repartition(2), ["key"], "line")
    assert_rows(deduplicated, [(1, None), (2, "a")])
    assert "row_number(), 1, Partial" in executed_plan(deduplicated)


def test_finds_all_rows_with_duplicate_keys(spark):
    df = make_df(spark, "line int, key string", [(1, "a"), (2, "b"), (3, "a")])
    assert_rows(find_duplicate_key_rows(df, "key"), [(1, "a", 2), (3, "a", 2)])
