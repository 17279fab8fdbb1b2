from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallyhouse.operators import changes
from tests.support import assert_rows, executed_plan, make_df

CHANGE_LOG_SCHEMA = "id int, x int, sequence int, operation string"


def test_delete_and_update_skip_rows_with_null_predicate(spark):
    df = make_df(spark, "x int, y int", [(1, 10), (2, 20), (None, 30)])
    assert_rows(changes.delete_where(df, col("x") == 1), [(2, 20), (None, 30)])
    swapped_df = changes.update_where(df, col("x") == 1, {"x": col("y"), "y": col("x")})
    assert_rows(swapped_df, [(10, 1), (2, 20), (None, 30)])


def test_validate_inserts_checks_primary_and_foreign_keys(spark):
    target_df = make_df(spark, "id int, game int", [(1, 7)])
    rejection_reasons = {
        (1, 7): "existing id",
        (None, 7): "missing id",
        (2, 7): "repeated id",
        (2, None): "repeated id",
        (3, 8): "unknown game",
        (4, 7): None,
        (5, None): None,
    }
    games_df = make_df(spark, "game int", [(7,), (7,), (None,)])
    inserts_df = make_df(spark, "id int, game int", rejection_reasons)
    assert_rows(
        changes.validate_inserts(target_df, inserts_df, "id", {"game": games_df}),
        [(*row, reason) for row, reason in rejection_reasons.items()],
    )


def test_merge_applies_only_latest_change_per_key(spark):
    target_df = make_df(spark, "id int, x int", [(1, 10), (2, 20), (3, 30), (4, None)])
    change_log = [
        (1, 11, 1, "delete"),
        (1, None, 2, "put"),
        (2, 21, 1, "put"),
        (2, 22, 2, "delete"),
        (5, 50, 1, "put"),
        (6, 60, 1, "delete"),
    ]
    assert_rows(
        changes.merge_changes(
            target_df, make_df(spark, CHANGE_LOG_SCHEMA, change_log), "id"
        ),
        [
            (1, None, "updated"),
            (2, 20, "deleted"),
            (3, 30, "kept"),
            (4, None, "kept"),
            (5, 50, "inserted"),
        ],
    )


@pytest.mark.parametrize(
    "change", [(1, 1, 1, "upsert"), (None, 1, 1, "put"), (1, 1, 1, None)]
)
def test_merge_raises_on_malformed_change(spark, change):
    target_df = make_df(spark, "id int, x int", [(1, 10)])
    with pytest.raises(PySparkException, match="every change needs"):
        changes.merge_changes(
            target_df, make_df(spark, CHANGE_LOG_SCHEMA, [change]), "id"
        ).collect()


def test_small_change_log_does_not_shuffle_unchanged_rows(spark):
    target_df = spark.range(10**7).selectExpr("int(id) AS id", "int(id) AS x")
    merged_df = changes.merge_changes(
        target_df, make_df(spark, CHANGE_LOG_SCHEMA, [(1, 0, 1, "delete")]), "id"
    )
    assert "hashpartitioning" not in executed_plan(
        merged_df.filter("outcome = 'kept' AND x = 5")
    )


def test_widen_integers_rejects_non_integer_columns(spark):
    with pytest.raises(TypeError, match="double"):
        changes.widen_integers(make_df(spark, "x double", [(1.5,)]), ["x"])
