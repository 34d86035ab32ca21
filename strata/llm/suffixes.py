"""Suffix arrays by a difference cover.

The suffixes that start at two of every three places are sorted first: their leading
triples get names in order, and where names repeat, the string of names is sorted in the
same way. The remaining suffixes follow from their own first symbol and a sorted suffix,
and are merged in. Any two suffixes reach sorted ones after the same few symbols, so no
comparison goes further. Each step handles all suffixes together as arrays.
"""

from __future__ import annotations

import numpy as np

# Three names of a string this long fit into one 64-bit number.
MOST_SYMBOLS = 1 << 21


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Each key's place among the distinct keys, from 1, and their number."""
    order = np.argsort(keys, kind="stable")
    placed = keys[order]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(np.concatenate([[True], placed[1:] != placed[:-1]]))
    return names, int(names[order[-1]])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (whole numbers from 1, below ``MOST_SYMBOLS``) in ascending order."""
    n = len(symbols)
    if n >= MOST_SYMBOLS - 2:
        raise ValueError(f"a string of {n} symbols is too long to sort at once")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    bits = max(int(symbols.max()), n + 2).bit_length()
    text = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    # With an empty suffix at n where needed, the names of one residue end before those of the other begin.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    names, distinct = _ranked((text[sampled] << bits | text[sampled + 1]) << bits | text[sampled + 2])
    if distinct < len(sampled):
        names[suffix_order(names)] = np.arange(1, len(sampled) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = names

    by_rank = np.empty(len(sampled), np.int64)
    by_rank[names - 1] = sampled
    by_rank = by_rank[by_rank < n]
    first, second = by_rank[by_rank % 3 == 1], by_rank[by_rank % 3 == 2]
    near = lambda at: text[at] << bits | rank[at + 1]
    far = lambda at: (text[at] << bits | text[at + 1]) << bits | rank[at + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(near(rest), kind="stable")]
    place = np.arange(len(rest)) + np.searchsorted(near(first), near(rest)) + np.searchsorted(far(second), far(rest))
    order = np.empty(n, np.int64)
    free = np.ones(n, bool)
    order[place], free[place] = rest, False
    order[free] = by_rank
    return order
