"""Scalability tests for query plans: skew handling, predicate pushdown and column pruning."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tallyhouse.operators.audits import ForeignKey, orphan_rows
from tallyhouse.operators.categories import Tiers
from tallyhouse.operators.cleaning import find_duplicate_key_rows
from tallyhouse.plans.accidents import queries as accidents
from tallyhouse.plans.accidents.preparation import Accidents
from tallyhouse.plans.books import queries as books
from tallyhouse.plans.books import usage
from tallyhouse.plans.experiments import records
from tallyhouse.plans.listings import queries as listings
from tallyhouse.plans.metrics import queries as metrics
from tallyhouse.plans.startups import cleaning, markets
from tallyhouse.plans.startups import queries as startups
from tallyhouse.plans.store import history, mart, reports
from tallyhouse.sources.tables import SCHEMAS, load_tables
from tallyhouse.workspace import materialize
from tests.support import NO_COALESCING, executed_plan, collect_rows, settings

# Disable auto-broadcast and lower the size thresholds so only relative size determines skew.
LARGE_SCALE_SETTINGS = NO_COALESCING | {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

# Assign nearly all rows to one key so the skew is detectable even after shuffle compression.
SKEWED_KEY_EXPR = "IF(id < 200, id, 0)"


def table(spark, name, rows, **columns):
    select_exprs = [
        f"CAST({columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) {field.name}"
        for field in StructType.fromDDL(SCHEMAS[name])
    ]
    return spark.range(0, rows, numPartitions=8).selectExpr(*select_exprs)


@pytest.fixture(scope="module")
def hot_joins(spark):
    num_rows = 40_000
    mobile_usage = {"hours": "1", "usage_platform_ru": "'iOS'"}
    usage_log = table(
        spark,
        "audition",
        num_rows,
        main_content_id=SKEWED_KEY_EXPR,
        puid="id",
        **mobile_usage,
    )
    content = table(
        spark, "book_content", 200, main_content_id="id", main_content_type="'Book'"
    )
    players = table(spark, "players", 200, player_id="id")
    games = table(spark, "games", 200, game_id="id", achievement_ids="array(id)")
    hot_game_purchases = table(
        spark, "game_purchases", num_rows, game_id=SKEWED_KEY_EXPR, player_id="id % 200"
    )
    hot_player_purchases = table(
        spark, "game_purchases", num_rows, game_id="id", player_id=SKEWED_KEY_EXPR
    )
    achievements = table(
        spark,
        "achievement_history",
        num_rows,
        player_id="id % 200",
        achievement_id=SKEWED_KEY_EXPR,
        date_acquired="'2024-05-01'",
    )
    inputs = mart.MartInputs(
        players, games, hot_player_purchases, table(spark, "game_reviews", 1)
    )
    hot_user_records = table(
        spark,
        "ab_records",
        num_rows,
        user_id=SKEWED_KEY_EXPR,
        record_kind="IF(id < 200, 'participant', 'purchase')",
        ab_test="'x'",
        revenue="id",
    )
    # Make the hot key an orphan: without orphans, no fact rows would reach the join.
    games_without_hot_key = games.filter("game_id > 0")
    store_tables = {"purchases": hot_game_purchases, "games": games_without_hot_key}
    return {
        "enrichment": lambda: usage.enrich(usage_log, content),
        "join coverage": lambda: usage.join_coverage(usage_log, content),
        "user segments": lambda: usage.user_segments(usage_log, content),
        "library": lambda: reports.library(players, hot_game_purchases, games),
        "owned versus played": lambda: reports.owned_versus_played(
            hot_game_purchases, achievements, games
        ),
        "history validation": lambda: history.validate(
            achievements, players, games_without_hot_key
        ),
        "mart": lambda: mart.whole_mart(achievements, inputs),
        "orphans": lambda: orphan_rows(
            store_tables, [ForeignKey("purchases", "game_id", "games")]
        ),
        "repeated keys": lambda: find_duplicate_key_rows(hot_game_purchases, "game_id"),
        "experiment scope": lambda: records.get_participant_activity(
            hot_user_records, "x"
        ),
    }


def test_fact_joins_salt_hot_keys(spark, hot_joins):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plans = {
            name: executed_plan(build_query())
            for name, build_query in hot_joins.items()
        }
    salted_key_pattern = re.compile(
        r"SPARK_PARTITION_ID\(\) % CASE WHEN .*[(, ]0[,) ].* AS _salt"
    )
    assert [
        name for name, plan in plans.items() if not salted_key_pattern.search(plan)
    ] == []


def test_mart_uses_skew_join_for_hot_player_game_key(spark):
    def make_store_table(name, rows, key_expr):
        return table(
            spark,
            name,
            rows,
            **dict.fromkeys(["player_id", "game_id", "achievement_id"], key_expr),
            achievement_ids="array(id)",
            date_acquired="'2024-05-01'",
        )

    table_names = ("players", "games", "game_purchases", "game_reviews")
    inputs = mart.MartInputs(
        *(make_store_table(name, 200, "id") for name in table_names)
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        achievements = make_store_table("achievement_history", 40_000, SKEWED_KEY_EXPR)
        plan = executed_plan(
            mart.whole_mart(achievements, inputs, mart.MartScope(purchases_above=0))
        )
    final_plan = plan.partition("== Initial Plan")[0]
    assert re.findall(r"Join(\S*) \[player_id#\w+, game_id", final_plan) == [
        "(skew=true)"
    ]


def rows_per_task(df):
    return [
        row_count
        for _, row_count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]


@pytest.mark.parametrize(
    "sizes", [(600, 4, 600), (1500, 1000, 1)], ids=["reviews", "copies"]
)
def test_many_to_many_join_on_hot_key_is_complete_and_balanced(spark, sizes):
    column_exprs = dict.fromkeys(["player_id", "game_id", "achievement_id"], "1")
    column_exprs |= {"achievement_ids": "array(1)", "review_id": "id"}
    timestamp_expr = (
        f"timestamp_ntz '2024-05-01' + make_dt_interval(0, 0, 0, id % {sizes[2]})"
    )
    table_names = ("players", "games", "game_purchases", "game_reviews")
    inputs = [
        table(spark, name, rows, **column_exprs)
        for name, rows in zip(table_names, (1, 1, *sizes[1:]))
    ]
    achievements = table(
        spark,
        "achievement_history",
        sizes[0],
        date_acquired=timestamp_expr,
        **column_exprs,
    )
    row_counts = rows_per_task(mart.whole_mart(achievements, mart.MartInputs(*inputs)))
    assert sum(row_counts) == sizes[0] * sizes[1] * sizes[2] and max(
        row_counts
    ) < 0.4 * sum(row_counts)


def test_fan_out_of_hot_accident_id_is_complete_and_balanced(spark):
    skewed_accidents = spark.range(1000).selectExpr(
        "7L AS id",
        "string(id) AS datetime",
        "array(struct(id AS role)) AS participants",
    )
    row_counts = rows_per_task(Accidents.from_nested(skewed_accidents).prepared())
    assert sum(row_counts) == 1000**2 and max(row_counts) < 0.4 * sum(row_counts)


def test_hot_market_spans_partitions_at_high_cardinality_without_broadcast(spark):
    companies = spark.range(0, 120_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 'unknown', string(id div 4)) AS market",
        "double(id) AS funding_total_usd",
    )
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe):
        flagged = markets.flag_outliers(
            companies, Tiers({"niche": 1, "mid": 2}, top="mass")
        )
        row_counts = rows_per_task(
            flagged.filter("market = 'unknown' AND upper_fence > 0")
        )
    assert sum(row_counts) == 60_000 and len(row_counts) >= 3


def test_cleaning_scans_and_deduplicates_source_once(spark, small_dir, monkeypatch):
    plans = []

    def record_plan_and_materialize(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr("tallyhouse.operators.ordering.LINES_PER_BLOCK", 10)
    monkeypatch.setattr(cleaning, "materialize", record_plan_and_materialize)
    record_plan_and_materialize(
        cleaning.clean(startups.startup_typed(spark, small_dir)), "clean"
    )
    assert [plan.count("startups.parquet") for plan in plans] == [1, 0]
    assert [plan.count("row_number(), 1, Final") for plan in plans] == [1, 0]


@pytest.mark.parametrize(("listed", "broadcast"), [(10, True), (600_000, False)])
def test_exploded_arrays_are_broadcast_only_when_small(spark, listed, broadcast):
    games = table(
        spark, "games", 1, game_id="id", achievement_ids=f"sequence(id, {listed})"
    )
    achievements = table(
        spark, "achievement_history", 10, player_id="id", achievement_id="id"
    )
    report = reports.owned_versus_played(
        table(spark, "game_purchases", 1), achievements, games
    )
    assert ("BroadcastHashJoin" in executed_plan(report)) == broadcast


def test_history_validation_avoids_shuffle_with_few_orphans(spark, small_dir):
    tables = load_tables(spark, small_dir, "achievement_history", "players", "games")
    assert "hashpartitioning" not in executed_plan(history.validate(*tables))


def full_plan(spark, query, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return executed_plan(query(spark, data_dir))


def test_filters_are_pushed_down(spark, small_dir):
    pushed_filters = re.search(
        r"PushedFilters: .*", full_plan(spark, books.book_top_places, small_dir)
    )[0]
    assert (
        "In(usage_platform_ru" in pushed_filters
        and "EqualTo(usage_country_name" in pushed_filters
    )


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (books.book_top_places, "GreaterThan(hours,0.0)"),
        (metrics.monthly_average_check, "GreaterThan(amount,0.0)"),
        (listings.listing_trim_outliers, "LessThan(total_area,"),
    ],
)
def test_filters_on_double_columns_are_pushed_down(spark, small_dir, query, condition):
    assert (
        condition
        in re.search(r"PushedFilters: .*", full_plan(spark, query, small_dir))[0]
    )


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (books.book_top_authors, "puid"),
        (accidents.accident_cohort_comparison, "datetime"),
        (startups.startup_market_tiers, "seed_usd"),
    ],
)
def test_queries_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, small_dir, query, unread
):
    plan = full_plan(spark, query, small_dir)
    read_schemas = re.findall(r"ReadSchema: .*", plan)
    assert read_schemas and not any(unread in schema for schema in read_schemas)
    assert not re.search("Python|Cartesian|NestedLoop", plan)
