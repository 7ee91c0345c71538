"""Compute a bounded longest common prefix (LCP) array from a text's Burrows-Wheeler transform (BWT).

Implements the algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). Suffixes that share a prefix form a suffix
array interval. Extending the intervals of all strings of length n backwards by one byte gives those of length n + 1.
Where such an interval ends at an unvisited position, the two adjacent suffixes have an LCP of exactly n bytes.
"""

import numpy as np

from closebook.llm.arrays import concat_ranges

# A symbol is a byte value plus one, reserving 0 for the end-of-text sentinel.
SYMBOL_BITS = 9
KEY_BITS = 63


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return a suffix array sorted by at least the first ``depth`` symbols of each suffix.

    Each pass packs as many ranks from the previous pass as fit into one integer sort key.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int32)
    rank_bits = SYMBOL_BITS
    prefix_length = 1
    while True:
        keys = np.zeros(size, np.int64)
        ranks_per_key = KEY_BITS // rank_bits
        for offset in range(0, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[: max(0, size - offset)] |= ranks[offset:]
        suffix_array = np.argsort(keys)
        prefix_length = ranks_per_key * prefix_length
        if prefix_length >= depth:
            return suffix_array
        keys = keys[suffix_array]
        ranks[suffix_array] = np.cumsum(
            np.append(True, keys[1:] != keys[:-1]), dtype=np.int32
        )
        rank_bits = int(ranks[suffix_array[-1]]).bit_length()


def bounded_common_prefixes(
    data: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data`` and each suffix's LCP with its predecessor, capped at ``max_lcp`` bytes.

    The empty suffix comes first. Suffixes that share their first ``max_lcp`` bytes are in arbitrary order: backward
    search counts symbols only at interval boundaries, so the order within an interval does not matter.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = sort_suffixes(symbols, max_lcp)
    index = BackwardIndex(symbols[suffix_array - 1])
    lcp = np.full(len(symbols) + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[0] = lcp[-1] = 0
    starts = np.array([0])
    ends = np.array([len(symbols)])
    for length in range(max_lcp):
        starts, ends = index.extend(starts, ends)
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = length
    return suffix_array, lcp[:-1]


class BackwardIndex:
    """Backward search index storing each BWT position's LF mapping and its symbol's previous and next occurrence."""

    def __init__(self, bwt: np.ndarray):
        size = len(bwt)
        sort_order = np.argsort(bwt, kind="stable").astype(np.int32)
        self._leads_to = np.empty(size, np.int32)
        self._leads_to[sort_order] = np.arange(size, dtype=np.int32)
        is_same_symbol = np.diff(bwt[sort_order]) == 0
        self._previous = np.append(
            np.int32(-1), np.where(is_same_symbol, sort_order[:-1], -1)
        )[self._leads_to]
        self._next = np.append(
            np.where(is_same_symbol, sort_order[1:], size), np.int32(size)
        )[self._leads_to]

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend disjoint half-open intervals backwards by every symbol that precedes one of their suffixes.

        The LF mapping of a symbol's first and last occurrence in an interval gives the bounds of its new interval.
        The new intervals are also disjoint, so sorting starts and ends separately pairs them correctly.
        """
        widths = ends - starts
        positions = concat_ranges(starts, widths)
        lf_positions = self._leads_to.take(positions)
        is_first = self._previous.take(positions) < starts.repeat(widths)
        is_last = self._next.take(positions) >= ends.repeat(widths)
        return (
            np.sort(lf_positions.compress(is_first)),
            np.sort(lf_positions.compress(is_last)) + 1,
        )
