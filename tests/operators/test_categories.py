from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.operators.categories import (
    Tiers,
    attach_segment,
    frequency_tiers,
    merge_rare_categories,
)
from tallyhouse.operators.crosstab import Crosstab
from tallyhouse.sources.layouts import publish_wide, read_wide
from tallyhouse.sources.versioned import VersionedTable
from tests.support import assert_rows, make_df, collect_rows

TIERS = Tiers({"small": 1, "medium": 3}, top="large")


def labels(spark, counts):
    return make_df(
        spark,
        "kind string",
        [(category,) for category, n in counts.items() for _ in range(n)],
    )


def test_only_top_tier_retains_category_names(spark):
    assert_rows(
        frequency_tiers(
            labels(spark, {"a": 1, "b": 3, "c": 4, None: 9}), "kind", TIERS
        ),
        [
            ("a", 1, "small", "small"),
            ("b", 3, "medium", "medium"),
            ("c", 4, "large", "c"),
        ],
    )


def test_exempt_and_null_categories_are_unchanged(spark):
    df = labels(spark, {"a": 1, "b": 2, "c": 4, "unknown": 1, None: 1})
    assert_rows(
        attach_segment(df, "kind", TIERS, exempt=["unknown"]).distinct(),
        [
            ("a", "small"),
            ("b", "medium"),
            ("c", "c"),
            ("unknown", "unknown"),
            (None, None),
        ],
    )


def test_categories_strictly_below_threshold_merge_into_existing_other(spark):
    counts = {"a": 80, "other": 10, "b": 5, "c": 3, "d": 2}
    counts_df = make_df(
        spark, "chart int, kind string, n long", [(1, *item) for item in counts.items()]
    )
    assert_rows(
        merge_rare_categories(counts_df, ["chart"], "kind", "n"),
        [(1, "a", 80, 80.0), (1, "b", 5, 5.0), (1, "other", 15, 15.0)],
    )


def test_crosstab_generates_valid_unique_column_names(spark):
    cells = [("rain", "a.b", 1), ("rain", "A.B", 2), ("sun", "sky", 3), ("sun", "", 4)]
    crosstab = Crosstab(
        make_df(spark, "sky string, kind string, n int", cells), "sky", "kind", "n"
    )
    (wide_df,) = crosstab.wide_groups()
    assert wide_df.columns == ["sky", "_", "A.B", "a.b_", "sky_"]
    assert_rows(wide_df, [("rain", None, 2, 1, None), ("sun", 4, None, None, 3)])
    assert crosstab.long().count() == 8
    assert_rows(crosstab.long().dropna(), cells)


def test_high_cardinality_crosstab_has_one_column_per_category(spark, tmp_path):
    cells = spark.range(10_001).selectExpr(
        "string(id div 9999) AS sky", "string(id) AS kind", "id"
    )
    crosstab = Crosstab(cells, "sky", "kind", "id")
    output_table = VersionedTable(spark, str(tmp_path))
    assert_rows(crosstab.long().selectExpr("count(*)", "count(id)"), [(20_002, 10_001)])
    publish_wide(crosstab, output_table)

    folder = Path(output_table.current_folder())
    groups = [
        pq.read_table(path).sort_by("sky") for path in sorted(folder.glob("columns-*"))
    ]
    assert [group.num_columns - 1 for group in groups] == [crosstab.width] * 20 + [1]
    label_rows = collect_rows(pq.read_table(folder / "labels"))
    assert sorted(int(category) for category, _, _ in label_rows) == list(range(10_001))
    for category, group, position in label_rows:
        assert groups[group].column_names[1 + position] == category
        expected = (
            [int(category), None] if int(category) < 9999 else [None, int(category)]
        )
        assert groups[group][category].to_pylist() == expected


def test_empty_crosstab_publishes_one_empty_group(spark, tmp_path):
    crosstab = Crosstab(
        make_df(spark, "sky string, kind string, n int", []), "sky", "kind", "n"
    )
    publish_wide(crosstab, VersionedTable(spark, str(tmp_path)))
    (wide_df,) = read_wide(VersionedTable(spark, str(tmp_path)))
    assert wide_df.columns == ["sky"] and wide_df.isEmpty()
