"""Suffix arrays and longest common prefix (LCP) arrays for sequences that end with a unique sentinel symbol."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling on suffixes that are still tied."""
    n = len(symbols)
    suffix_array = np.arange(n)
    rank = np.empty(n, np.int64)
    tied = np.arange(n)
    keys, step = symbols, 1
    while len(tied):
        sort_order = keys.argsort()
        suffixes = suffix_array[tied[sort_order]]
        keys = keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * n + rank[suffixes + step]
        step = 2 * step
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor, in suffix array order.

    If two adjacent suffixes are preceded by the same symbol, the LCP is one less than at the previous text position.
    Only the remaining (irreducible) values are computed by comparison, and they sum to O(n log n) even for highly
    repetitive text (Kärkkäinen et al., 2009).
    """
    is_irreducible = symbols[suffix_array[1:] - 1] != symbols[suffix_array[:-1] - 1]
    starts = suffix_array[1:][is_irreducible]
    prev_starts = suffix_array[:-1][is_irreducible]
    ends = np.arange(len(symbols))
    compared = 0
    width = 1
    while len(starts):
        offsets = np.arange(compared, compared + width)[:, None]
        is_equal = symbols.take(starts + offsets, mode="clip") == symbols.take(
            prev_starts + offsets, mode="clip"
        )
        match_lengths = (
            is_equal[0]
            if width == 1
            else np.where(is_equal.all(axis=0), width, is_equal.argmin(axis=0))
        )
        ends[starts] += match_lengths
        is_active = match_lengths == width
        starts, prev_starts, compared, width = (
            starts[is_active],
            prev_starts[is_active],
            compared + width,
            compared + width,
        )
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths, in text order, of repeated substrings not contained in a longer repeat.

    An LCP interval (a run of sorted suffixes with a common prefix) is a right-maximal repeat. The deepest interval
    containing a suffix gives the longest repeat starting there, which is also left-maximal if it ends later than
    the one starting a symbol earlier. Occurrences may overlap.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffix_array), 0)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
    return starts, lengths[starts]
