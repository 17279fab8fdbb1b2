from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import LineDedupRule, deduplicate_lines
from tallyhouse.llm.template_cuts import choose_split_points, divide_at_cuts
from tests.llm.corpora import corpus, edited, prose
from tests.llm.test_line_dedup import TEMPLATE, brute_force
from tests.support import assert_rows, make_df

# Synthetic templates for an order notification and a log line.
TWO_FIELD_TEMPLATE = (
    "Order {} was sent today and will arrive soon, and the invoice for it is number {}."
)
THREE_FIELD_TEMPLATE = (
    "{} requests reached the first gateway, {} of them were passed on to worker {}"
)


def filled(rng, template, digit_counts):
    widths = rng.choices(digit_counts, k=template.count("{}"))
    return template.format(*(rng.randrange(10 ** (n - 1), 10**n) for n in widths))


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_lines_within_edit_distance_share_a_key_for_any_split_points(spark, edits):
    rng, rows = random.Random(edits), []
    for pair_id in range(2000):
        line = "".join(rng.choices("abcdefgé🙂", k=rng.randrange(2 * edits + 1, 30)))
        variant = "".join(edited(rng, line, rng.randint(0, edits), "xy"))
        splits = [0, *sorted(rng.choices(range(40), k=edits + 1))]
        rows += [
            (2 * pair_id, pair_id, True, line, splits),
            (2 * pair_id + 1, pair_id, False, variant, splits),
        ]
    schema = "place long, key long, indexed boolean, line string, cuts array<int>"
    segments = divide_at_cuts(make_df(spark, schema, rows), edits).collect()
    position_by_key = {row.key: row.place for row in segments if row.indexed}
    assert all(position % 2 == 0 for position in position_by_key.values())
    assert (
        len(
            {
                row.place
                for row in segments
                if position_by_key.get(row.key) == row.place - 1
            }
        )
        == 2000
    )


def test_only_multi_field_lines_get_split_points(spark):
    rng = random.Random(1)
    templates = [
        TWO_FIELD_TEMPLATE,
        THREE_FIELD_TEMPLATE,
        prose(rng, 3000) + TWO_FIELD_TEMPLATE,
        TEMPLATE,
        "No field",
    ]
    rows = [
        (key, position, filled(rng, template, [7, 8]))
        for key, template in enumerate(templates)
        for position in range(100)
    ]
    splits_df = choose_split_points(
        make_df(spark, "key long, place long, line string", rows), max_edits=2
    )
    assert_rows(splits_df.select("key", size("cuts")), [(0, 4), (1, 4), (2, 4)])


def test_multi_field_line_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", 8)
    rng, split_row_counts = random.Random(2), []
    lines = [
        filled(rng, template, [4, 5, 6])
        for template in [TWO_FIELD_TEMPLATE, THREE_FIELD_TEMPLATE] * 200
    ]
    lines += [
        "".join(edited(rng, line, rng.randrange(4), "05x")) for line in lines[:200]
    ]
    rng.shuffle(lines)

    def spy_divide_at_cuts(entries, max_edits):
        split_row_counts.append(entries.count())
        return divide_at_cuts(entries, max_edits)

    monkeypatch.setattr(line_dedup, "divide_at_cuts", spy_divide_at_cuts)
    expected = list(brute_force(enumerate(lines), LineDedupRule()))
    assert_rows(deduplicate_lines(corpus(spark, enumerate(lines))), expected)
    assert sum(row[-1] for row in expected) > 50 and split_row_counts[0] > 200


def test_two_field_lines_generate_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_final_entries = line_dedup._final_entries

    def spy_final_entries(*args):
        entries = original_final_entries(*args)
        pairs_per_key = entries.groupBy("key").agg(
            expr("count_if(probing) * count_if(indexed) AS n")
        )
        pair_counts.append(pairs_per_key.agg(F.sum("n")).first()[0])
        return entries

    monkeypatch.setattr(line_dedup, "_final_entries", spy_final_entries)
    rng = random.Random(3)
    lines = [filled(rng, TWO_FIELD_TEMPLATE, [6]) for _ in range(10_000)]
    deduplicate_lines(corpus(spark, enumerate(lines)))
    assert pair_counts[0] < 25 * len(lines)
