from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from tallyhouse.operators import joins
from tallyhouse.operators.joins import (
    join_facts,
    join_null_safe,
    join_many_to_many,
    join_summary,
)
from tests.support import assert_rows, executed_plan, make_df, collect_rows, settings

NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows have key 7 and another third have a null key."""
    return spark.range(0, 24_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    """Lookup table with duplicate and null keys, and no match for most fact keys."""
    return spark.range(4_000).selectExpr("nullif(id % 3000, 0) AS key", "id AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, facts, lookup, how):
    expected = collect_rows(facts.join(lookup, "key", how))
    with settings(spark, NO_BROADCAST_OR_AQE):
        assert_rows(join_facts(facts, lookup, "key", how), expected)
        assert_rows(
            join_facts(facts, lookup, "key", how, sample_of=facts.limit(0)), expected
        )


def test_hot_and_null_keys_are_spread_across_partitions_without_aqe(
    spark, facts, lookup
):
    with settings(spark, NO_BROADCAST_OR_AQE):
        joined = join_facts(facts, lookup, "key", "left").withColumn(
            "task", spark_partition_id()
        )
        partitions_per_key = dict(
            collect_rows(joined.groupBy("key").agg(count_distinct("task")))
        )
    assert partitions_per_key[7] >= 4 and partitions_per_key[None] >= 4


def test_small_lookup_is_broadcast_without_salting(facts, lookup):
    plan = executed_plan(join_facts(facts, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_join_facts_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full join"):
        join_facts(facts, lookup, "key", "full")


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, "key int, x int", [(None, 1), (1, 2)])
    right = make_df(spark, "key int, y int", [(None, 3)])
    assert_rows(
        join_null_safe(left, right, ["key"], "left"), [(None, 1, 3), (1, 2, None)]
    )


def test_salted_summary_join_is_null_safe(spark, facts, lookup):
    expected = collect_rows(join_null_safe(facts, lookup, ["key"], "left"))
    with settings(spark, NO_BROADCAST_OR_AQE):
        assert_rows(join_summary(facts, lookup, ["key"], "left"), expected)


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark, lookup):
    facts = spark.range(10**6).selectExpr("IF(id % 300 = 0, 7, id) AS key")
    for partitions, allowed_salt_counts in {"8": {1}, "8000": {32, 64, 128}}.items():
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            salt_count = joins._salts_per_key(facts, col("key"))
        assert (
            lookup.filter("key = 7").select(salt_count).first()[0]
            in allowed_salt_counts
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_many_to_many_join_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(joins, "_COPIES_PER_TASK", 4)
    left = spark.range(90).selectExpr(
        "nullif(IF(id < 60, 1, id), 61) AS key", "id % 25 AS x"
    )
    right = spark.range(70).selectExpr(
        "nullif(IF(id < 30, 1, id), 62) AS key", "id % 5 + 1 AS y"
    )
    exploded_right = right.selectExpr("*", "explode(sequence(1, y))").drop("col")
    assert_rows(
        join_many_to_many(
            left, right.withColumn("n", col("y")), ["key"], how, weight="n"
        ),
        collect_rows(left.join(exploded_right, "key", how)),
    )
