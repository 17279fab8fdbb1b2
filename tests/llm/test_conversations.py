"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from tallyhouse.llm import turn_alignment
from tallyhouse.llm.conversations import repair_conversations
from tallyhouse.llm.turn_alignment import block_routes, chain_paths
from tests.support import NO_COALESCING, assert_rows, make_df, collect_rows, settings

COLLIDING_COLUMNS = "digest position node rows route fault opening step edit".split()
SCHEMA = "conv_id long, turn long, role string, text string"
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}


def table(spark, rows):
    extra_schema = ", ".join(f"{name} int" for name in COLLIDING_COLUMNS)
    return make_df(
        spark,
        f"{SCHEMA}, {extra_schema}",
        [(*row, *[1] * len(COLLIDING_COLUMNS)) for row in rows],
    )


def find_min_cost_edits(initials, faults):
    """Return the minimum cost, its audit string and the repaired role initials.

    Reference implementation: dynamic programming over the grammar states, without bands or blocks.
    """

    def with_insertions(best_paths):
        for _ in range(2):
            for state, (cost, audit, target) in list(best_paths.items()):
                inserted = ROLE_TRANSITIONS[state][-1]
                path = cost + 3, audit + "I", target + inserted
                best_paths[inserted] = min(
                    path, best_paths.get(inserted, path), key=by_cost_and_next_edit
                )
        return best_paths

    def by_cost_and_next_edit(path):
        return path[0], path[1] + next_edit

    best_paths = {"": (0, "", "")}
    for initial, fault in zip(initials, faults):
        candidates = defaultdict(list)
        for next_edit in "DK":
            for state, (cost, audit, target) in with_insertions(
                dict(best_paths)
            ).items():
                candidates[state].append((cost + 4, audit + "D", target))
                for next_role in ROLE_TRANSITIONS[state] if fault in "-t" else "":
                    edit, edit_cost = ("K", 0) if next_role == initial else ("R", 3)
                    if edit == "K" or next_role != "s":
                        edit_cost += 3 * (fault == "t")
                        candidates[next_role].append(
                            (cost + edit_cost, audit + edit, target + next_role)
                        )
        best_paths = {state: min(paths) for state, paths in candidates.items()}
    next_edit = ""
    return min(
        path
        for state, path in with_insertions(best_paths).items()
        if state in ("", "a")
    )


def brute_force_best_audit(initials, faults):
    """Return the minimum (cost, audit) over all edit scripts with up to two insertions per gap."""
    scripts = []
    for edits in product("DKR", repeat=len(initials)):
        if any(edit != "D" and fault in "bd" for edit, fault in zip(edits, faults)):
            continue
        for insertions in product(("", "I", "II"), repeat=len(initials) + 1):
            audit = "".join(a + b for a, b in zip(insertions, (*edits, "")))
            kept_roles = iter(i for i, edit in zip(initials, edits) if edit == "K")
            pattern = "".join(
                next(kept_roles) if e == "K" else "[ua]" for e in audit if e != "D"
            )
            length = len(audit) - audit.count("D")
            if length != 1 and re.fullmatch(
                pattern, "s" * (length % 2) + "ua" * (length // 2)
            ):
                num_truncated = sum(
                    e != "D" and f == "t" for e, f in zip(edits, faults)
                )
                num_changes = audit.count("I") + audit.count("R") + num_truncated
                scripts.append((4 * audit.count("D") + 3 * num_changes, audit))
    return min(scripts)


def repair_turns(turns):
    """Return the report fields and repaired turns for a conversation's (turn, role, text) rows."""
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen = "", set()
    for _, role, text in turns:
        stripped = text.strip(WHITE_SPACE)
        faults += (
            "b"
            if not stripped
            else "d" if (role, text) in seen else "-t"[stripped[-1] not in ".!?"]
        )
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    cost, audit, target = find_min_cost_edits(initials, faults)
    rows = iter(turns)
    target_roles = iter(target)
    repaired = []
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(rows)
        if edit != "D":
            initial = next(target_roles)
            repaired.append((role if edit == "K" else ROLE_NAMES[initial], text))
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
    )
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        gaps,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        digest,
    ), repaired


def repair_by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, *turn in rows:
        grouped[conv_id].append(turn)
    return {conv_id: repair_turns(turns) for conv_id, turns in grouped.items()}


def random_turns(rng, conv_id, count, noise):
    for turn in range(count):
        role = ("user", "assistant")[turn % 2]
        text = f"Turn {turn}."
        if rng.random() < noise:
            role = rng.choice(["system", "user", "assistant", "tool", "", None])
        if rng.random() < noise:
            text = rng.choice(
                ["Again!", "Again!", f"Cut {turn}", f"{turn}?\n\x0b", " \t", None]
            )
        if rng.random() < noise / 4:
            turn = rng.choice([None, turn + 1, turn - 1, 3 * count])
        yield conv_id, turn, role, text


def test_short_sequences_match_brute_force():
    for length in range(1, 4):
        for roles, faults in product(
            product("sua?", repeat=length), product("-tb", repeat=length)
        ):
            (route,) = block_routes("".join(roles), "".join(faults), True, True)
            initials = [role.replace("?", "x") for role in roles]
            assert (route.cost, route.audit) == brute_force_best_audit(initials, faults)
            assert (route.cost, route.audit, route.target) == find_min_cost_edits(
                roles, faults
            )


@pytest.mark.parametrize("block", [1, 2, 3, 7, 16])
def test_chained_blocks_match_full_sequence_repair(block):
    rng = random.Random(block)
    for _ in range(400):
        length = rng.randint(1, 30)
        roles = "".join(rng.choices("sua?", [rng.random() for _ in range(4)], k=length))
        faults = "".join(
            rng.choices("-tbd", [rng.random() ** 3 for _ in range(4)], k=length)
        )
        block_paths = [
            block_routes(
                roles[pos:][:block],
                faults[pos:][:block],
                not pos,
                pos + block >= length,
            )
            for pos in range(0, length, block)
        ]
        (full_path,) = chain_paths(block_paths)
        audit = "".join(
            paths[ord(code) - ord("A")].audit
            for paths, code in zip(block_paths, full_path.audit)
        )
        assert (full_path.cost, audit) == find_min_cost_edits(roles, faults)[:2]


def test_best_cost_bound_prunes_lengths_and_narrows_bands(monkeypatch):
    bands, original_align = [], turn_alignment.align

    def align_spy(roles, faults, target, deletions, is_last):
        bands.append((len(target), deletions))
        return original_align(roles, faults, target, deletions, is_last)

    monkeypatch.setattr(turn_alignment, "align", align_spy)
    (route,) = block_routes.__wrapped__(
        "ua" * 20 + "a" + "ua" * 20, "-" * 81, True, True
    )
    assert (route.cost, route.audit) == (3, "K" * 40 + "I" + "K" * 41)
    assert len(bands) <= 3 and all(deletions <= 1 for _, deletions in bands)


def test_repair_reports_expected_edits_and_findings(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 3, "user", "Hi."),
        (1, 6, "user", "And then"),
    ]
    repair = repair_conversations(table(spark, rows))
    assert [row[2:] for row in sorted(collect_rows(repair.edits()))] == [
        ("K", 0, "system", None, "system", "Be brief."),
        ("K", 1, "user", None, "user", "Hello?"),
        ("D", 2, "user", "duplicate", None, None),
        ("R", 3, "user", None, "assistant", "Hi."),
        ("D", 6, "user", "truncated", None, None),
    ]
    assert collect_rows(repair.findings()) == [(1, 2, 0, 1, 1, 3, 11)]


@pytest.mark.parametrize(("block_turns", "fan_in"), [(16, 256), (3, 4)])
def test_conversations_of_any_length_match_reference(spark, block_turns, fan_in):
    rng = random.Random(7)
    specs = [(n, rng.randint(1, 12), rng.random()) for n in range(150)]
    specs += [(None, 9, 0.3), (-1, 600, 0.15), (2**62, 70, 0.9)]
    rows = [row for spec in specs for row in random_turns(rng, *spec)]
    rows += [
        (500, 0, "user", "Long " * 100_000 + "é🙂."),
        *[(501, 4, "user", "Same.")] * 40,
    ]
    rows += [
        (502, None, None, None),
        (503, 0, "system", "Alone."),
        (504, 0, "admin", "Odd."),
    ]
    rng.shuffle(rows)
    expected = repair_by_conversation(rows)
    with settings(spark, NO_COALESCING):
        repair = repair_conversations(
            table(spark, rows).repartition(3), block_turns=block_turns, fan_in=fan_in
        )
        assert_rows(
            repair.report(), [(n, *fields) for n, (fields, _) in expected.items()]
        )
        assert_rows(
            repair.conversations(),
            [
                (n, pos, *turn)
                for n, (_, turns) in expected.items()
                for pos, turn in enumerate(turns)
            ],
        )


def test_expected_conversations_without_turns_are_valid_and_empty(spark):
    repair = repair_conversations(table(spark, []))
    assert repair.report().collect() == [] == repair.conversations().collect()
    expected_ids_df = make_df(spark, "conv_id int", [(4,), (4,), (None,)])
    assert_rows(
        repair.report(expected_ids_df), [(n, *repair_turns([])[0]) for n in (4, None)]
    )
