"""Find duplicate substrings of a given length in a block of bytes using its Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values come from the interval expansion of Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013). It produces them in
increasing order, so it can stop at the requested length and does no extra work for longer repeats.
"""

import numpy as np

from tallyfx.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    find_runs,
    stable_argsort,
)

_FIRST_SORT_BYTES = 5


def find_first_occurrences(
    data: np.ndarray, length: int, is_eligible: np.ndarray
) -> np.ndarray:
    """Map each position to the first eligible one that starts the same ``length`` bytes, or ``len(data)`` if none."""
    order = build_suffix_array(data, length)
    is_group_start = build_lcp_array(data[order - 1], length) < length
    candidates = np.where(is_eligible[order], order, len(data))
    first_pos = np.empty_like(order)
    first_pos[order] = np.minimum.reduceat(candidates, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return first_pos


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array by prefix doubling, sorted on at least the first ``depth`` bytes.

    For backward extension of strings up to that length, this is equivalent to the fully sorted array.
    """
    keys = np.zeros(len(data), np.uint64)
    prefix_length = _FIRST_SORT_BYTES
    for offset in range(prefix_length):
        keys = keys << 8 | np.roll(data, -offset)
    order = stable_argsort(keys)
    while prefix_length < depth:
        ranks = np.empty_like(keys)
        ranks[order] = np.cumsum(is_run_start(keys[order]), dtype=np.uint64)
        keys = ranks << len(data).bit_length() | np.roll(ranks, -prefix_length)
        order = stable_argsort(keys)
        prefix_length = 2 * prefix_length
    return order


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Step ``d`` extends every queued interval backward by each byte that precedes it. If a new interval ends at an
    unvisited boundary, the LCP at that boundary is ``d``. Only those intervals are queued for the next step.
    """
    index = _RunLengthIndex(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[[0, -1]] = 0
    lows, highs = np.array([0]), np.array([len(bwt)])
    for depth in range(limit):
        lows, highs = index.extend(lows, highs)
        unvisited = lcp[highs] == limit
        lows, highs = lows[unvisited], highs[unvisited]
        if not len(highs):
            break
        lcp[highs] = depth
    return lcp[:-1]


class _RunLengthIndex:
    """Run-length encoded BWT index, which makes backward extension cheaper on repetitive text."""

    def __init__(self, bwt: np.ndarray):
        self._starts, lengths = find_runs(bwt)
        self._ends = self._starts + lengths
        num_runs = len(lengths)
        self._run_at = np.repeat(np.arange(num_runs), lengths)
        symbols = bwt[self._starts]
        by_symbol = np.argsort(symbols, kind="stable")
        # LF mapping: prepending a run's byte shifts all of its suffixes by the same number of rows.
        self._shifts = -self._starts
        self._shifts[by_symbol] += lengths_to_offsets(lengths[by_symbol])[:-1]
        same_symbol = ~is_run_start(symbols[by_symbol])[1:]
        prev_runs = by_symbol[:-1][same_symbol]
        next_runs = by_symbol[1:][same_symbol]
        self._previous_alike = np.full(num_runs, -1)
        self._next_alike = np.full(num_runs, num_runs)
        self._previous_alike[next_runs], self._next_alike[prev_runs] = (
            prev_runs,
            next_runs,
        )

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all backward extensions of disjoint intervals. They are also disjoint, so sorted bounds pair up."""
        low_runs = self._run_at[lows]
        high_runs = self._run_at[highs - 1]
        counts = high_runs - low_runs + 1
        run_ids = concat_ranges(low_runs, counts)
        interval_ids = np.repeat(np.arange(len(counts)), counts)
        first_idx = np.flatnonzero(
            self._previous_alike[run_ids] < low_runs[interval_ids]
        )
        last_idx = np.flatnonzero(self._next_alike[run_ids] > high_runs[interval_ids])
        first_runs = run_ids[first_idx]
        last_runs = run_ids[last_idx]
        new_lows = (
            np.maximum(self._starts[first_runs], lows[interval_ids[first_idx]])
            + self._shifts[first_runs]
        )
        new_highs = (
            np.minimum(self._ends[last_runs], highs[interval_ids[last_idx]])
            + self._shifts[last_runs]
        )
        return np.sort(new_lows), np.sort(new_highs)
