"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    NAME,
    NUMBER,
    find_contamination,
    remove_contaminated,
    slot_consistency,
    find_unsearchable_items,
)
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    prose,
    with_extra_columns,
    words,
)
from tests.support import assert_rows, make_df, collect_rows

QUESTION = (
    "{0} walks {2} {4} to the market and then {1} walks {3} {5} back to the mill. "
    "how much further than {6} does {7} have to walk in the end?"
)
ORIGINAL = QUESTION.format("Alice", "Bob", 12, 7, "miles", "miles", "Bob", "Alice")
SHORT = "which bird can swim but cannot fly"


@pytest.fixture
def benchmark(spark):
    items = [
        (4, ORIGINAL),
        (3, ORIGINAL),
        (None, SHORT),
        (5, "to the market"),
        (6, None),
        (7, ""),
    ]
    return make_df(spark, "item_id long, text string", items)


def test_flags_only_copies_and_consistent_variants(spark, benchmark):
    filler = prose(random.Random(1), 30_000)
    variant = QUESTION.format("Zoë", "Raj", "3.5", "two", "km", "km", "Raj", "Zoë")
    spelled_out = QUESTION.format(
        "O'Neil", "Li", "forty-two", "six", "m", "m", "Li", "O'Neil"
    )
    contaminated = {
        (1, f"{filler} {ORIGINAL}"): (1, 3, 1.0, 0),
        (2, ORIGINAL.upper().replace(" ", " \n")): (1, 3, 1.0, 0),
        (3, f"Try this: {variant}"): (1, 3, 1.0, 8),
        (4, " ".join(ORIGINAL.split()[:15])): (1, 3, 0.5, 0),
        (5, f"{SHORT}?"): (1, None, 1.0, 0),
        (8, spelled_out): (1, 3, 1.0, 8),
        (None, f"{ORIGINAL} {ORIGINAL} {SHORT}"): (2, None, 1.0, 0),
    }
    clean = [
        (6, QUESTION.format("Ann", "Ben", 1, 2, "km", "feet", "Cy", "Dee")),
        (7, " ".join(ORIGINAL.split()[:12])),
        *make_edge_case_documents(),
    ]
    assert_rows(
        find_contamination(corpus(spark, [*contaminated, *clean]), benchmark),
        [(doc_id, True, *expected) for (doc_id, _), expected in contaminated.items()]
        + [(doc_id, False, 0, None, 0.0, None) for doc_id, _ in clean],
    )


def test_removes_only_contaminated_rows_for_duplicate_ids(spark, benchmark):
    docs_df = corpus(
        spark, [*make_edge_case_documents(), (9004, ORIGINAL), (None, ORIGINAL)]
    )
    assert_rows(
        remove_contaminated(docs_df, benchmark),
        with_extra_columns(make_edge_case_documents()),
    )
    assert remove_contaminated(docs_df, benchmark.limit(0)).count() == docs_df.count()


@pytest.mark.parametrize(
    ("slots", "share"),
    [
        ([], 1.0),
        ([(NUMBER, 1, 9), (NUMBER, 2, 9)], 1.0),
        ([(NAME, 1, 9), (NAME, 2, 9)], 0.5),
        ([(NUMBER, 1, 8), *[(NUMBER, 1, 9)] * 3], 0.75),
    ],
)
def test_slot_consistency_requires_single_mapping(slots, share):
    assert slot_consistency(slots) == share


def test_flags_excerpt_regardless_of_next_sentence(spark):
    story = "The miller carried {} sacks down to the river before dawn. Nobody saw him leave home."
    item = f"{story.format(3)} The boat was gone."
    documents = [
        (1, f"{story.format(3)} Prices rose that year."),
        (2, f"{story.format(3)} His boat was gone."),
        (3, f"{story.format(9)} Prices rose that year."),
    ]
    benchmark = make_df(spark, "item_id long, text string", [(1, item)])
    assert_rows(
        find_contamination(corpus(spark, documents), benchmark),
        [(1, True, 1, 1, 0.8, 0), (2, True, 1, 1, 0.8, 0), (3, True, 1, 1, 0.8, 1)],
    )


def test_flags_slot_dense_items_with_substituted_values(spark):
    race_template = "{} drives {} km in 2 hours. {} drives 150 km in {} hours. Who is faster, {} or {}?"
    sort_template = "Sort {} 3 8 1 9 2 {} 4 6 10 12 {} in ascending order"
    items = [
        (1, race_template.format("Alice", 120, "Bob", 3, "Alice", "Bob")),
        (2, sort_template.format(5, 7, 11)),
        (3, "Who is Ann Mary Miller?"),
    ]
    documents = [
        (
            1,
            f"try this: {race_template.format('Zoë', 90, 'Raj', 4, 'Zoë', 'Raj')} good luck",
        ),
        (2, f"try this: {sort_template.format(50, 70, 0)} good luck"),
        (3, race_template.format("Zoë", 90, "Raj", 4, "Cy", "Dee")),
        (4, "This is New York City."),
    ]
    assert_rows(
        find_contamination(
            corpus(spark, documents), make_df(spark, "item_id long, text string", items)
        ),
        [(1, True, 1, 1, 1.0, 6), (2, True, 1, 2, 1.0, 3)]
        + [(doc_id, False, 0, None, 0.0, None) for doc_id in (3, 4)],
    )


def count_matched_items(spark, texts, items):
    """Return the number of benchmark items matched in each text."""
    benchmark = make_df(spark, "item_id long, text string", enumerate(items))
    result_df = find_contamination(corpus(spark, enumerate(texts)), benchmark)
    return [
        n_items
        for _, n_items in sorted(collect_rows(result_df.select("doc_id", "n_items")))
    ]


def test_matches_unsegmented_scripts_and_unit_suffixes(spark):
    chinese = "一列火车以每小时{}公里的速度行驶了{}小时，它一共行驶了多少公里？"
    thai = "รถไฟขบวนหนึ่งวิ่งด้วยความเร็วคงที่"
    trip_template = "on the {} day a car covers {} before noon and {} after it, so how far has it come?"
    items = [
        chinese.format(120, 3),
        thai,
        trip_template.format("1st", "120 km", "80 km"),
    ]
    contaminated = [
        items[0],
        f"练习题：{chinese.format(95, 4)}答案如下。",
        f"คำถาม{thai}",
        trip_template.format("1st", "120km", "80km"),
        trip_template.format("22nd", "95km", "60km"),
        trip_template.format("3rd", "9miles", "(6.5MILES)"),
    ]
    clean = [
        "一列火车今天晚点了，乘客们都在站台上等着。",
        "a car covers 120km before noon and 80km after it",
    ]
    assert count_matched_items(spark, contaminated + clean, items) == [1] * 6 + [0] * 2
    assert count_matched_items(spark, [items[2]], [contaminated[4]]) == [1]


def test_reports_items_that_are_too_short(spark, benchmark, caplog):
    assert_rows(find_unsearchable_items(benchmark), [(5, "to the market"), (6, "")])
    find_contamination(corpus(spark, []), benchmark)
    assert "2 items have under 5 words" in caplog.text


@pytest.mark.parametrize("only_numbers_differ", [False, True])
def test_shared_instruction_causes_no_false_positives_or_join_explosion(
    spark, monkeypatch, only_numbers_differ
):
    rng = random.Random(2)
    pair_counts = []
    original_hits = decontamination._hits

    def hits_spy(*args):
        hits_df = original_hits(*args)
        pair_counts.append(
            hits_df.filter("doc.id < 300").select("doc", "item").distinct().count()
        )
        return hits_df

    def make_question(number):
        numeric_question = (
            f"what is {number} plus {7 * number} and what is half of that sum"
        )
        return numeric_question if only_numbers_differ else prose(rng, 12).capitalize()

    monkeypatch.setattr(decontamination, "_hits", hits_spy)
    instruction = (
        "read the question below with care and then give your answer in one short line"
    )
    items = [f"{instruction} {make_question(number)}" for number in range(300)]
    texts = [f"{instruction} {prose(rng, 30).capitalize()}" for _ in range(300)]
    copies = [
        items[5],
        f"so {items[6].removeprefix(instruction)}",
        f"{instruction} yes or no",
    ]
    match_counts = count_matched_items(spark, texts + copies, [*items, copies[-1]])
    assert not any(match_counts[:300]) and all(match_counts[300:])
    assert pair_counts[0] < 900


def brute_force_match_count(text, items):
    """Count the items matched in ``text`` by checking every item window at every offset."""

    def slot_type(word):
        return NUMBER if word.isdigit() else NAME if word.istitle() else None

    def get_windows(tokens):
        return [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]

    items_per_window = Counter(
        window for item in items for window in set(get_windows(item))
    )
    match_count = 0
    for item in items:
        spans = [set(range(i, i + 8)) for i in range(len(item) - 7)]
        covered = set()
        for offset in range(-len(item), len(text)):
            aligned = {
                i: text[i + offset]
                for i in range(len(item))
                if 0 <= i + offset < len(text)
            }
            exact = {i for i, word in aligned.items() if word == item[i]}
            compatible = exact | {
                i
                for i, word in aligned.items()
                if slot_type(word) == (slot_type(item[i]) or 0)
            }
            matched = sorted(
                set().union(*(span for span in spans if span <= compatible))
            )
            anchors = [i for i in matched if i in exact] or [0]
            start = anchors[0] if 0 not in matched else 0
            end = anchors[-1] if len(item) - 1 not in matched else len(item)
            verbatim = set().union(*(span for span in spans if span <= exact))
            for candidate in (
                matched,
                [i for i in matched if start <= i <= end],
                verbatim,
            ):
                slots = [
                    (slot_type(item[i]), item[i], aligned[i])
                    for i in candidate
                    if slot_type(item[i])
                ]
                if slot_consistency(slots) >= 0.9:
                    covered.update(candidate)
                    break
        shared_spans = (
            span
            for span, window in zip(spans, get_windows(item))
            if items_per_window[window] > 2
        )
        distinctive = set(range(len(item))).difference(*shared_spans)
        meets_threshold = len(covered & distinctive) >= min(len(distinctive), 13)
        match_count += (
            meets_threshold if len(distinctive) >= 5 else len(covered) == len(item)
        )
    return match_count


def test_match_counts_equal_brute_force_on_random_items(spark):
    rng = random.Random(3)
    slot_values = [["Ann", "Ben", "Cy", "Dee"], ["1", "22", "333"]]

    def make_tokens(count):
        """Generate tokens where only every third may be a slot, so no window needs widening."""
        tokens = words(rng, 3 * count)
        tokens[::3] = [
            rng.choice(rng.choice([*slot_values, [word]])) for word in tokens[::3]
        ]
        return tokens

    prefixes = [[], make_tokens(3), make_tokens(5)]
    items = [rng.choice(prefixes) + make_tokens(rng.randint(3, 7)) for _ in range(24)]
    items += [prefixes[2] + make_tokens(1) for _ in range(3)]
    texts = []
    for item in items * 6:
        substitutions = {
            a: b
            for pool in slot_values
            for a, b in zip(pool, rng.sample(pool, len(pool)))
        }
        text = (
            [substitutions.get(word, word) for word in item]
            if rng.random() < 0.7
            else list(item)
        )
        for i in rng.sample(range(len(text)), rng.choice([0, 0, 1, 2])):
            text[i] = rng.choice(rng.choice(slot_values))
        excerpt = text[rng.choice([0, 0, 4]) : rng.choice([None, None, -2, -9])]
        texts.append(make_tokens(1) + excerpt + make_tokens(1))
    expected = [brute_force_match_count(text, items) for text in texts]
    assert 30 < sum(map(bool, expected)) < len(texts) - 30
    assert (
        count_matched_items(spark, map(" ".join, texts), map(" ".join, items))
        == expected
    )
