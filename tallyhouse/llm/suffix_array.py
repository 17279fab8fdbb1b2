"""Suffix array and permuted longest common prefix (PLCP) array construction for one shard.

Induced sorting follows SA-IS (Nong, Zhang and Chan, 2009). The PLCP array uses the irreducible LCP
values of Kärkkäinen, Manzini and Puglisi (2009). The input is an array of positive symbols
terminated by a 0 sentinel.
"""

from __future__ import annotations

import numpy as np

_EMPTY_SLOT = -1
_MIN_STEP, _MAX_STEP = 1 << 11, 1 << 15


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which are smaller than the next suffix. The sentinel is S-type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_ascending = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)


def _induced_sort_pass(
    sa: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan ``sa`` once and insert each suffix's predecessor at the head of its bucket.

    ``predecessor_buckets`` is negative where the predecessor is of the other type. All slots before
    the first empty one are final, so each step processes them as a batch.
    """
    indices = np.arange(_MAX_STEP)
    is_boundary = np.ones(_MAX_STEP + 1, bool)
    # NumPy uses radix sort for one- and two-byte keys.
    sort_dtype = np.min_scalar_type(len(heads) - 1)
    pos, step = 0, _MIN_STEP
    while pos < len(sa):
        chunk = sa[pos : pos + step]
        is_empty = chunk == _EMPTY_SLOT
        if is_empty[first_empty := int(is_empty.argmax())]:
            chunk = chunk[:first_empty]
        pos = pos + len(chunk)
        step = min(max(4 * len(chunk), _MIN_STEP), _MAX_STEP)
        buckets = predecessor_buckets.take(chunk)
        (induced,) = (buckets >= 0).nonzero()
        if not (n := len(induced)):
            continue
        induced = induced.take(
            buckets.take(induced).astype(sort_dtype).argsort(kind="stable")
        )
        buckets = buckets.take(induced)
        is_boundary[1:n], is_boundary[n] = buckets[1:] != buckets[:-1], True
        (bounds,) = is_boundary[: n + 1].nonzero()
        bucket_ids = buckets.take(bounds[:-1]).astype(np.intp)
        counts = bounds[1:] - bounds[:-1]
        first_slots = heads.take(bucket_ids)
        sa[(first_slots - bounds[:-1]).repeat(counts) + indices[:n]] = (
            chunk.take(induced) - 1
        )
        heads[bucket_ids] = first_slots + counts


class _SuffixBuckets:
    """Per-symbol suffix array buckets, each holding L-type suffixes followed by S-type suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        self._symbols = symbols
        max_symbol = int(symbols.max())
        type_counts = np.bincount(
            2 * symbols.astype(np.intp) + is_s_type, minlength=2 * max_symbol + 2
        )
        self._holds_smaller = np.tile([False, True], max_symbol + 1).repeat(type_counts)
        self._edges = np.concatenate([[0], np.cumsum(type_counts)[1::2]])
        # The second pass scans the reversed array, so its bucket indices are reversed too.
        self._larger_before = np.insert((symbols[:-1] + 1) * ~is_s_type[:-1], 0, 0) - 1
        self._smaller_before = (
            np.insert((max_symbol + 1 - symbols[:-1]) * is_s_type[:-1], 0, 0) - 1
        )

    def induce(self, lms_order: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from an order of the leftmost S-type (LMS) suffixes."""
        starts = self._edges[:-1]
        ends = self._edges[1:]
        lms_symbols = self._symbols.take(lms_order)
        # Suffix 0 has no predecessor, so it is a safe placeholder in slots the first pass skips.
        sa = ~self._holds_smaller * np.int32(_EMPTY_SLOT)
        lms_ends = np.cumsum(np.bincount(lms_symbols, minlength=len(ends)))
        sa[(ends - lms_ends).take(lms_symbols) + np.arange(len(lms_order))] = lms_order
        _induced_sort_pass(sa, starts.copy(), self._larger_before)
        sa[1:][self._holds_smaller[1:]] = _EMPTY_SLOT
        reversed_sa = sa[::-1].copy()
        _induced_sort_pass(reversed_sa, len(sa) - ends[::-1], self._smaller_before)
        return reversed_sa[::-1].astype(np.intp)


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the dense ranks of substrings given in sorted order."""
    differs = lengths[1:] != lengths[:-1]
    tied_pairs, offset = np.flatnonzero(~differs), 0
    while len(tied_pairs):
        mismatch = (
            symbols[starts[tied_pairs] + offset]
            != symbols[starts[tied_pairs + 1] + offset]
        )
        differs[tied_pairs[mismatch]] = True
        offset += 1
        tied_pairs = tied_pairs[~mismatch & (lengths[tied_pairs] > offset)]
    return np.concatenate([[0], np.cumsum(differs)])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. ``symbols`` must have a signed dtype."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_starts = np.flatnonzero(is_lms)
    buckets = _SuffixBuckets(symbols, is_s_type)

    initial_sa = buckets.induce(lms_starts[symbols[lms_starts].argsort(kind="stable")])
    by_substring = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_sa[is_lms[initial_sa]]
    ]
    lengths = np.diff(lms_starts, append=lms_starts[-1]) + 1
    ranks = np.empty(len(lms_starts), np.int32)
    ranks[by_substring] = _rank_substrings(
        symbols, lms_starts[by_substring], lengths[by_substring]
    )
    all_distinct = ranks[by_substring[-1]] == len(ranks) - 1
    by_suffix = by_substring if all_distinct else suffix_array(ranks)
    return buckets.induce(lms_starts[by_suffix])


def permuted_lcp_array(symbols: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in suffix array ``sa``, in text order.

    Only irreducible positions, where the two suffixes are preceded by different symbols, need a
    comparison. Elsewhere, the match ends at the same offset as the previous position's match.
    """
    predecessors = np.empty_like(sa)
    predecessors[sa] = np.roll(sa, 1)
    prev_symbols = np.roll(symbols, 1)
    starts = np.flatnonzero(prev_symbols != prev_symbols.take(predecessors))
    distance = predecessors.take(starts) - starts

    symbols_per_word = 8 // symbols.itemsize
    padded = np.concatenate([symbols, np.zeros(symbols_per_word, symbols.dtype)])
    words = np.ndarray(
        len(symbols), np.uint64, padded, strides=(symbols.itemsize,)
    ).copy()
    match_ends = starts.copy()
    for units, step in ((words, symbols_per_word), (symbols, 1)):
        active = np.arange(len(starts))
        pos = match_ends
        shift = distance
        while len(active):
            matches = np.flatnonzero(units.take(pos) == units.take(pos + shift))
            active = active.take(matches)
            pos = pos.take(matches) + step
            shift = shift.take(matches)
            match_ends[active] = pos
    ends = np.zeros(len(symbols), np.int32)
    ends[starts], ends[-1] = match_ends, len(symbols) - 1
    return np.maximum.accumulate(ends) - np.arange(len(symbols), dtype=np.int32)
