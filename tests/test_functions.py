from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from tallyhouse.functions import arrays, dates, numbers, text
from tallyhouse.functions.columns import sql_double, quote_sql_string
from tallyhouse.functions.probability import normal_cdf
from tests.support import make_df, collect_rows


def apply(spark, function, data_type, values):
    """Apply a single-column function to ``values`` and return the results as a list."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function("x")))]


def check(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, data_type, cases))) == cases


def test_parse_amount_accepts_finite_decimals_with_any_comma_grouping(spark):
    valid = {
        " 17,50,000 ": 1750000.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "2.": 2.0,
        "1e3": 1000.0,
    }
    invalid = [
        " -   ",
        "$2M",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1 000",
        "1\n",
        "١",
        None,
    ]
    check(spark, numbers.parse_amount, valid | dict.fromkeys(invalid))


def test_parse_date_requires_valid_full_iso_date(spark):
    valid = {"2012-02-29": date(2012, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = [
        "2013-02-29",
        "0000-01-01",
        "2012-1-01",
        "2012",
        "2012-01-01 x",
        "2012-01-01\n",
        None,
    ]
    check(spark, dates.parse_date, valid | dict.fromkeys(invalid))


def test_months_and_quarters_parse_to_start_date(spark):
    check(
        spark,
        dates.parse_month,
        {"2012-05": date(2012, 5, 1), "2012-13": None, "2012": None},
    )
    quarters = {"2012-Q2": date(2012, 4, 1), "1636-Q4": date(1636, 10, 1)}
    check(
        spark,
        dates.parse_quarter,
        quarters | dict.fromkeys(["2012-Q5", "2012-q1", "abcd-Q1"]),
    )


def test_parse_timestamp_preserves_local_time_in_dst_gap(spark):
    valid = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    invalid = [
        "2021-03-14 24:00:00",
        "2021-03-14 23:59:60",
        "2021-03-14T02:30:00",
        "2021-03-14",
    ]
    check(spark, dates.parse_timestamp, valid | dict.fromkeys(invalid))


def test_date_midpoint_handles_half_days_and_reversed_ranges(spark):
    start, end = date(2024, 1, 1), date(2024, 1, 4)
    ranges_df = make_df(
        spark, "a date, b date", [(start, end), (end, start), (start, None)]
    )
    noon = datetime(2024, 1, 2, 12)
    assert collect_rows(ranges_df.select(dates.date_midpoint("a", "b"))) == [
        (noon,),
        (noon,),
        (None,),
    ]


def test_weekend_is_saturday_and_sunday(spark):
    days = {date(2024, 1, day): day in (6, 7) for day in range(1, 9)}
    check(spark, dates.is_weekend, days | {None: None}, "date")


def test_normalize_text_preserves_unicode_letters(spark):
    cases = {
        "Café - Мир_1": "caféмир_1",
        "|Web Tools|E-Commerce|": "|webtools|ecommerce|",
        "A\N{NO-BREAK SPACE}B\tC": "a\N{NO-BREAK SPACE}b\tc",
        "m² 物語 \N{GRINNING FACE}": "m²物語",
        "\N{DESERET CAPITAL LETTER LONG I}!": "\N{DESERET SMALL LETTER LONG I}",
        "e\N{COMBINING ACUTE ACCENT}": "e",
        "?!": "",
        None: None,
    }
    check(spark, text.normalize_text, cases)


def test_version_sort_key_orders_numerically_and_is_null_if_malformed(spark):
    ascending = ["0", "1", "1.0", "1.02", "1.2.3", "1.9", "1.10", "1.100", "9" * 30]
    malformed = ["", "6..2", "7.0-beta", "9.1 ", ".1", "1.", "1\n", None]
    versions_df = make_df(
        spark, "v string", [(v,) for v in [*reversed(ascending), *malformed]]
    )
    valid_df = versions_df.withColumn("key", text.version_sort_key("v")).dropna(
        subset="key"
    )
    assert [
        v for (v,) in collect_rows(valid_df.orderBy("key").select("v"))
    ] == ascending


def test_tag_functions_handle_null_arrays_and_elements(spark):
    tag_lists = [None, [], ["a", None], [None]]
    has_a = apply(spark, lambda x: arrays.has_tag(x, "a"), "array<string>", tag_lists)
    assert has_a == [False, False, True, False]
    assert apply(spark, arrays.tag_count, "array<string>", tag_lists) == [0, 0, 2, 1]


def test_bins_are_closed_on_the_right(spark):
    def assign_tier(x):
        return numbers.label_bins(x, {"mid": 120, "niche": 35}, "mass")

    check(
        spark,
        assign_tier,
        {35: "niche", 36: "mid", 120: "mid", 121: "mass", None: None},
        "int",
    )


def test_equal_width_bin_assigns_maximum_to_last_bin(spark):
    cases = {0: 0, 1: 0, 2: 1, 19: 9, 20: 9, None: None}
    check(spark, lambda x: numbers.equal_width_bin(x, 0.0, 20.0, 10), cases, "int")
    check(
        spark,
        lambda x: numbers.equal_width_bin(x, 3.0, 3.0, 10),
        {3: 0, None: None},
        "int",
    )


@pytest.mark.parametrize("bits", [13, 33])
def test_round_to_bits_is_monotonic(spark, bits):
    magnitudes = [
        5e-324,
        1e-310,
        *(1 + step / 9999 for step in range(500)),
        1e296,
        1e308,
        math.inf,
    ]
    ascending = [*(-x for x in reversed(magnitudes)), 0.0, *magnitudes]
    rounded = apply(
        spark, lambda x: numbers.round_to_bits(x, bits), "double", ascending
    )
    assert rounded == sorted(rounded) and not any(map(math.isnan, rounded))


def test_normal_cdf_matches_erfc_reference(spark):
    z_scores = [step / 8 for step in range(-80, 81)]
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in z_scores]
    assert apply(spark, normal_cdf, "double", z_scores) == pytest.approx(
        expected, abs=1e-14
    )
    assert apply(spark, normal_cdf, "double", [None]) == [None]


def test_sql_literals_round_trip(spark):
    values = ["it's a \\ `test`", 0.1 + 0.2, -math.inf, None]
    literals = [quote_sql_string(values[0]), *map(sql_double, values[1:])]
    assert collect_rows(spark.range(1).select(*map(expr, literals))) == [tuple(values)]
