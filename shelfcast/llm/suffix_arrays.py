"""Suffix array construction by prefix doubling (Manber and Myers, 1993) for a batch of symbols.

The last symbol must be unique. Multiple texts can share an array if each ends with a unique
sentinel, since no common prefix can then extend past the end of a text.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np

from shelfcast.llm.arrays import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix, in lexicographic order of the suffixes."""
    return _invert_permutation(deque(_prefix_ranks(symbols), maxlen=1)[0])


def suffix_array_with_lcp(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its longest common prefix (LCP) array.

    Each LCP entry is the length of the prefix a suffix shares with the previous one in the array.
    """
    levels = list(_prefix_ranks(symbols))
    suffixes = _invert_permutation(levels.pop())
    lcp = np.zeros(len(symbols), np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        ranks_match = ranks[suffixes[:-1] + lcp[1:]] == ranks[suffixes[1:] + lcp[1:]]
        lcp[1:] += ranks_match * 2**level
    return suffixes, lcp


def _prefix_ranks(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield suffix ranks by the first 1, 2, 4, ... symbols, re-sorting only tied suffixes."""
    ranks = np.empty(len(symbols), np.int32)
    tied = sorted_positions = np.arange(len(symbols))
    keys, prefix_length = symbols, 1
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(sorted_positions * is_run_start)
        yield ranks.copy()
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied = tied[still_tied]
        sorted_positions = sorted_positions[still_tied]
        keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + prefix_length]
        prefix_length *= 2


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int64)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
