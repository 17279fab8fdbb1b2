"""Minimum-cost edits that make a short sequence of turns match the grammar ``(s?(ua)+)?``.

Roles are encoded by their initials, and a state is the last role emitted, or ``START`` before any.
The grammar has at most two strings of each length, so the turns are aligned with each of them using
the Wagner-Fischer algorithm (1974). Lengths are tried in order of their lower bound, and the best
cost so far restricts each DP table to a diagonal band (Ukkonen, 1985). An edit script (``audit``)
has one initial per edit, and ties in cost go to the lexicographically smallest script.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from math import inf
from typing import NamedTuple

REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATED_COST = 3
START, END = "^", "$"
# Single-character fault codes. Blank and duplicate turns must be deleted.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# Upper bound on the difference in remaining cost between any two states, for any following turns.
_MAX_STATE_COST_GAP = INSERT_COST + max(INSERT_COST, DELETE_COST)


class AlignmentPath(NamedTuple):
    """An alignment of turns from an entry state to an exit state, with the roles it emits."""

    audit: str
    cost: int
    entry: str
    exit: str
    target: str = ""


def _get_alignment_edit(role: str, fault: str, target_role: str) -> tuple[str, float]:
    """Return the edit that aligns a turn with ``target_role``, and its cost."""
    if fault in (BLANK, DUPLICATE) or target_role == "s" != role:
        return "", inf
    penalty = TRUNCATED_COST * (fault == TRUNCATED)
    return ("K", penalty) if role == target_role else ("R", penalty + REROLE_COST)


def align(
    roles: str, faults: str, target: str, deletions: int, is_last: bool
) -> tuple[float, str]:
    """Return the minimum cost and edit script of a banded alignment of the rows with ``target``.

    The band covers every alignment with up to ``deletions`` deletions. The DP table stores the
    remaining cost, so the script can be reconstructed front to back. Insertions after the last row
    are deferred to the next block, unless this is the last one.
    """
    n_rows, target_len = len(roles), len(target)
    cost_to_go: dict[tuple[int, int], float] = {(n_rows, target_len): 0}

    def get_best_move(row: int, col: int) -> tuple[float, str, int, int]:
        moves = [(inf, "", row, col)]
        if row < n_rows:
            moves.append(
                (DELETE_COST + cost_to_go.get((row + 1, col), inf), "D", row + 1, col)
            )
        if col < target_len and target[col] != "s" and (is_last or row < n_rows):
            moves.append(
                (INSERT_COST + cost_to_go.get((row, col + 1), inf), "I", row, col + 1)
            )
        if row < n_rows and col < target_len:
            edit, cost = _get_alignment_edit(roles[row], faults[row], target[col])
            moves.append(
                (cost + cost_to_go.get((row + 1, col + 1), inf), edit, row + 1, col + 1)
            )
        return min(moves)

    insertions = deletions + target_len - n_rows
    for row in range(n_rows, -1, -1):
        for col in range(
            min(row + insertions, target_len), max(row - deletions, 0) - 1, -1
        ):
            if (row, col) != (n_rows, target_len):
                cost_to_go[row, col] = get_best_move(row, col)[0]

    total_cost, edit_script, row, col = cost_to_go[0, 0], "", 0, 0
    while total_cost < inf and (row, col) != (n_rows, target_len):
        _, edit, row, col = get_best_move(row, col)
        edit_script += edit
    return total_cost, edit_script


def _iter_candidate_targets(
    entry: str, n_rows: int, is_last: bool
) -> Iterator[tuple[str, str]]:
    """Yield the valid continuations of ``entry`` that could be optimal, with their exit states."""
    alternation = ("au" if entry == "u" else "ua") * (n_rows + 2)
    for longest in (
        (alternation, "s" + alternation) if entry == START else (alternation,)
    ):
        for length in range(longest[0] == "s", len(longest)):
            state = (entry + longest[:length])[-1]
            if not is_last or state in (START, "a"):
                yield longest[:length], END if is_last else state


def _compute_cost_lower_bounds(faults: str) -> dict[int, int]:
    """Map each possible number of deletions to a lower bound on the cost, excluding insertions."""
    min_deletions = faults.count(BLANK) + faults.count(DUPLICATE)
    n_truncated = faults.count(TRUNCATED)
    marginal_costs = [DELETE_COST - TRUNCATED_COST] * n_truncated + [
        DELETE_COST
    ] * faults.count(SOUND)
    bounds = accumulate(
        marginal_costs,
        initial=DELETE_COST * min_deletions + TRUNCATED_COST * n_truncated,
    )
    return dict(enumerate(bounds, min_deletions))


def _greedy_cost(state: str, roles: str, faults: str, is_last: bool) -> float:
    """Return the cost of a greedy repair: insert between repeated roles, reassign invalid ones."""
    cost = 0.0
    for role, fault in zip(roles, faults):
        if fault in (BLANK, DUPLICATE):
            cost += DELETE_COST
            continue
        expected_role = (
            "a" if state == "u" else "s" if (state, role) == (START, "s") else "u"
        )
        state = role if role in "ua" else expected_role
        cost += (
            INSERT_COST * (state != expected_role)
            + _get_alignment_edit(role, fault, state)[1]
        )
    return cost + is_last * INSERT_COST * {"s": 2, "u": 1}.get(state, 0)


def _find_best_paths(
    entry: str, roles: str, faults: str, is_last: bool
) -> Iterable[AlignmentPath]:
    base_costs = _compute_cost_lower_bounds(faults)

    def get_lower_bounds(target: str) -> dict[int, int]:
        """Map each number of deletions to a lower bound on the cost of aligning with ``target``."""
        length_diff = len(target) - len(roles)
        return {
            deletions: base_cost + INSERT_COST * (deletions + length_diff)
            for deletions, base_cost in base_costs.items()
            if deletions + length_diff >= 0
        }

    candidates = [
        (get_lower_bounds(t), t, state)
        for t, state in _iter_candidate_targets(entry, len(roles), is_last)
    ]
    best_paths: dict[str, AlignmentPath] = {}
    best_cost = _greedy_cost(entry, roles, faults, is_last)
    for bounds, target, state in sorted(
        candidates, key=lambda candidate: min(candidate[0].values())
    ):
        best_for_state = (
            (best_paths[state].cost, best_paths[state].audit)
            if state in best_paths
            else (inf, "")
        )
        limit = min(
            best_for_state[0], best_cost if is_last else best_cost + _MAX_STATE_COST_GAP
        )
        if feasible_deletions := [
            deletions for deletions, bound in bounds.items() if bound <= limit
        ]:
            cost, edit_script = align(
                roles, faults, target, max(feasible_deletions), is_last
            )
            if cost <= limit and (cost, edit_script) < best_for_state:
                best_paths[state] = AlignmentPath(
                    edit_script, cost, entry, state, target
                )
                best_cost = min(best_cost, cost)
    return best_paths.values()


@lru_cache(maxsize=1 << 16)
def block_routes(
    roles: str, faults: str, is_first: bool, is_last: bool
) -> list[AlignmentPath]:
    """Return the best path for each state pair an optimal repair may use, sorted by edit script."""
    entry_states = START if is_first else START + "sua"
    return sorted(
        path
        for entry in entry_states
        for path in _find_best_paths(entry, roles, faults, is_last)
    )


def chain_paths(segments: Sequence[Sequence[AlignmentPath]]) -> list[AlignmentPath]:
    """Return the best paths through consecutive segments, sorted by their underlying edit scripts.

    Each result's ``audit`` has one letter per segment: A for its first path, B for the second, etc.
    """
    frontier = {(path.entry, path.entry): (0, "") for path in segments[0]}
    for paths in segments:
        next_frontier: dict[tuple[str, str], tuple[int, str]] = {}
        for (entry, state), (cost, choices) in frontier.items():
            for i, path in enumerate(paths):
                if path.entry == state:
                    candidate = cost + path.cost, choices + chr(ord("A") + i)
                    next_frontier[entry, path.exit] = min(
                        candidate, next_frontier.get((entry, path.exit), candidate)
                    )
        frontier = next_frontier
    return sorted(
        AlignmentPath(choices, cost, *states)
        for states, (cost, choices) in frontier.items()
    )
