from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, levenshtein, lit

from tallyhouse.llm import line_dedup
from tallyhouse.llm.expressions import banded_edit_distance
from tallyhouse.llm.line_dedup import (
    LineDedupRule,
    deduplicate_lines,
    remove_repeated_lines,
)
from tests.llm.corpora import (
    corpus,
    edited,
    make_edge_case_documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows, make_df


def is_within_edit_distance(left, right, max_edits):
    """Return whether the edit distance is at most ``max_edits``, using exhaustive search."""
    pos = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if pos is None:
        return abs(len(left) - len(right)) <= max_edits
    steps = ((1, 1), (1, 0), (0, 1))
    return max_edits > 0 and any(
        is_within_edit_distance(left[pos + a :], right[pos + b :], max_edits - 1)
        for a, b in steps
    )


def brute_force(documents, rule):
    seen = set()
    for doc_id, text in documents:
        lines = text.split("\n")
        unique_lines = []
        n_exact = 0
        for line in lines:
            candidates = (
                other for other in seen if min(len(other), len(line)) >= rule.min_length
            )
            if line in seen:
                n_exact += 1
            elif not any(
                is_within_edit_distance(line, other, rule.max_edits)
                for other in candidates
            ):
                unique_lines.append(line)
            seen.add(line)
        yield doc_id, "\n".join(unique_lines), len(lines), n_exact, len(lines) - len(
            unique_lines
        ) - n_exact


def test_banded_edit_distance_matches_levenshtein_up_to_limit(spark):
    rng = random.Random(1)
    originals = ["".join(rng.choices("ab🙂", k=rng.randrange(90))) for _ in range(1500)]
    pairs = [(a, "".join(edited(rng, a, rng.randrange(8), "abé"))) for a in originals]
    left, right = col("a"), col("b")
    mismatch_counts = [
        count_if(
            ~banded_edit_distance(left, right, limit).eqNullSafe(
                least(levenshtein(left, right), lit(limit + 1))
            )
        )
        for limit in (0, 1, 2, 5)
    ]
    assert_rows(
        make_df(spark, "a string, b string", pairs).agg(*mismatch_counts),
        [(0, 0, 0, 0)],
    )


@pytest.mark.parametrize(
    ("rule", "crowded"),
    [(LineDedupRule(), 1000), (LineDedupRule(), 2), (LineDedupRule(3, 8), 6)],
    ids=str,
)
def test_line_deduplication_matches_brute_force(spark, monkeypatch, rule, crowded):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", crowded)
    monkeypatch.setattr(line_dedup, "LINES_PER_SALT", crowded)
    rng = random.Random(crowded)
    originals = [prose(rng, 60)[:length] for length in range(12, 150)]
    lines = [
        "".join(edited(rng, line, rng.randrange(4), "aé🙂")) for line in originals * 4
    ]
    rng.shuffle(lines)
    documents = [(i, "\n".join(lines[i : i + 6])) for i in range(0, len(lines), 6)]
    expected = list(brute_force(documents, rule))
    assert sum(row[-1] for row in expected) > 100
    assert_rows(deduplicate_lines(corpus(spark, documents), rule), expected)


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    line = "a line of more than twenty characters"
    long_line = prose(random.Random(2), 9000)
    unchanged = [*make_edge_case_documents(), (1, f"{line}\n\nshort\n{long_line}")]
    duplicates = [
        (2, f"{line}!\n\nshorts\nshort"),
        (3, f"{line}\n"),
        (None, f"[{long_line}]"),
    ]
    assert_rows(
        remove_repeated_lines(corpus(spark, unchanged + duplicates)),
        with_extra_columns([*unchanged, (2, "\nshorts")]),
    )


def test_lines_of_duplicate_rows_are_compared_once(spark, monkeypatch):
    candidate_counts = []
    original_near_repeats = line_dedup._near_repeats

    def spy_near_repeats(candidates, rule, store):
        candidate_counts.append(candidates.count())
        return original_near_repeats(candidates, rule, store)

    monkeypatch.setattr(line_dedup, "_near_repeats", spy_near_repeats)
    line = "a line of more than twenty characters"
    result = deduplicate_lines(corpus(spark, [(1, line)] * 5000 + [(2, f"{line}!")]))
    assert_rows(result, [(1, line, 1, 0, 0)] * 5000 + [(2, "", 1, 0, 1)])
    assert candidate_counts == [2]


def test_rule_requires_max_edits_less_than_min_length():
    with pytest.raises(ValueError, match="less than min_length"):
        LineDedupRule(max_edits=3, min_length=3)


TEMPLATE = (
    "Your order was sent today and will arrive soon under the number {} as agreed."
)


def test_comparisons_scale_linearly_with_templated_line_count(spark, monkeypatch):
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
    for n_lines in (5000, 10_000):
        lines = [TEMPLATE.format(rng.randrange(10**11, 10**12)) for _ in range(n_lines)]
        deduplicate_lines(
            corpus(spark, enumerate([*lines, lines[0].replace("Your", "our")]))
        )
    assert pair_counts[1] <= 2.5 * pair_counts[0] and pair_counts[1] < 100 * n_lines


def test_deduplication_matches_brute_force_for_templated_lines_with_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", 8)
    rng, lines = random.Random(4), []
    for _ in range(500):
        order_number = "".join(
            rng.choices("05az", k=rng.choice([0, 2, 3, *[9, 10, 11] * 20]))
        )
        lines.append(
            "".join(
                edited(rng, TEMPLATE.format(order_number), rng.random() < 0.05, "x")
            )
        )
    expected = list(brute_force(enumerate(lines), LineDedupRule()))
    assert 50 < sum(row[-1] for row in expected) < 400
    fits_values = set()
    original_segmented_again = line_dedup._segmented_again

    def spy_segmented_again(lines_df, rule):
        fits_values.update(row.fits for row in lines_df.select("fits").collect())
        return original_segmented_again(lines_df, rule)

    monkeypatch.setattr(line_dedup, "_segmented_again", spy_segmented_again)
    assert_rows(deduplicate_lines(corpus(spark, enumerate(lines))), expected)
    assert fits_values == {True, False}
