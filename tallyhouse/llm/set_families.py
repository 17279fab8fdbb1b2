"""Families of similar sets, delta-encoded against one member (the pivot).

Implements the answer-level skipping of Wang, Qin, Lin, Zhang and Chang (2017): overlaps are
computed only for the pivot, and those of the other members are derived from their small deltas.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

FAMILY_TYPE = """struct<set_ids: array<long>, sizes: array<long>, copies: array<long>,
    pivot: array<long>, changed_by: array<int>, changes: array<long>>"""

_ELEMENTS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SetFamily:
    """Similar sets stored as a pivot and each member's symmetric difference from it.

    ``changes[i]`` is an element that member ``changed_by[i]`` adds to or removes from the pivot.
    ``sizes`` also counts elements unique to one set, which need not be stored.
    """

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    changed_by: np.ndarray
    changes: np.ndarray

    @classmethod
    def of(
        cls,
        set_ids: np.ndarray,
        sizes: np.ndarray,
        copies: np.ndarray,
        sets: list[np.ndarray],
    ) -> SetFamily:
        """Build a family, using the member that differs least from the others as the pivot."""
        elements, frequencies = np.unique(np.concatenate(sets), return_counts=True)
        scores = 2 * frequencies - len(sets)
        pivot = max(
            sets, key=lambda member: scores[np.searchsorted(elements, member)].sum()
        )
        return cls(set_ids, sizes, copies, pivot, *_delta_encode(sets, pivot))

    @classmethod
    def from_arrow(cls, row: pa.StructScalar) -> SetFamily:
        return cls(**{name: values.values.to_numpy() for name, values in row.items()})

    def rebased(self, pivot: np.ndarray) -> SetFamily:
        """Return the same members delta-encoded against another pivot."""
        pivot_delta = np.setxor1d(self.pivot, pivot, assume_unique=True)
        if not len(pivot_delta):
            return self
        bounds = np.searchsorted(self.changed_by, np.arange(1, len(self.sizes)))
        deltas = _delta_encode(np.split(self.changes, bounds), pivot_delta)
        return SetFamily(self.set_ids, self.sizes, self.copies, pivot, *deltas)

    def lacking(self) -> np.ndarray:
        """Count the pivot elements missing from each member."""
        removals = self.changed_by[np.isin(self.changes, self.pivot)]
        return np.bincount(removals, minlength=len(self.sizes))

    def _incidence(self, elements: np.ndarray) -> np.ndarray:
        """Build the incidence matrix of members by sorted ``elements``, with 1 for each change."""
        columns = np.minimum(np.searchsorted(elements, self.changes), len(elements) - 1)
        is_present = elements[columns] == self.changes
        matrix = np.zeros((len(self.sizes), len(elements)), np.float32)
        matrix[self.changed_by[is_present], columns[is_present]] = 1
        return matrix

    def overlaps(self, other: SetFamily) -> np.ndarray:
        """Return the intersection size of each member with each member of ``other``.

        Each overlap is the pivot's overlap, minus the pivot elements missing from the member, plus
        the changes common to both members.
        """
        other = other.rebased(self.pivot)
        pivot_overlaps = len(self.pivot) - other.lacking()
        counts = pivot_overlaps[None, :] - self.lacking()[:, None]
        common = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(common), _ELEMENTS_PER_PRODUCT):
            elements = common[start : start + _ELEMENTS_PER_PRODUCT]
            counts += (self._incidence(elements) @ other._incidence(elements).T).astype(
                np.int64
            )
        return counts


def _delta_encode(
    sets: list[np.ndarray], base: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    deltas = [np.setxor1d(member, base, assume_unique=True) for member in sets]
    member_indices = np.arange(len(sets), dtype=np.int32).repeat(
        [len(delta) for delta in deltas]
    )
    return member_indices, np.concatenate(deltas)


def link_families(left: SetFamily, right: SetFamily, threshold_pct: int) -> np.ndarray:
    """Link sets that meet the Jaccard similarity threshold, across two families or within one.

    Return one column per linked set. The three rows hold the set ID, the smallest set ID in its
    connected component under these links, and the number of documents it is linked to.
    """
    overlaps = left.overlaps(right)
    linked = (100 + threshold_pct) * overlaps >= threshold_pct * (
        left.sizes[:, None] + right.sizes[None, :]
    )
    is_self_join = left.set_ids[0] == right.set_ids[0]
    if is_self_join:
        np.fill_diagonal(linked, True)
    left_roots = left.set_ids.copy()
    right_roots = right.set_ids.copy()
    unvisited_left = linked.any(axis=1)
    unvisited_right = linked.any(axis=0)
    while unvisited_left.any():
        frontier = np.array([unvisited_left.argmax()])
        rows = []
        columns = []
        while len(frontier):
            unvisited_left[frontier] = False
            reached = np.flatnonzero(linked[frontier].any(axis=0) & unvisited_right)
            unvisited_right[reached] = False
            rows.extend(frontier)
            columns.extend(reached)
            frontier = np.flatnonzero(linked[:, reached].any(axis=1) & unvisited_left)
        root = min(left.set_ids[rows].min(), right.set_ids[columns].min())
        left_roots[rows], right_roots[columns] = root, root

    summary = np.array([left.set_ids, left_roots, linked @ right.copies])
    if is_self_join:
        summary[2] -= left.copies
    else:
        summary = np.hstack(
            [summary, [right.set_ids, right_roots, left.copies @ linked]]
        )
    return summary[:, summary[2] > 0]
