"""Anchors, or minimizers (Roberts et al., 2004): compact fingerprints for matching substrings.

A *window* is a fixed-length substring. Its anchor is the minimum hash over its k-mers (substrings
of a smaller, fixed width). Identical windows always share an anchor; adjacent windows usually do.
"""

import numpy as np

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    run_offsets,
    mix_hash64,
    widen_windows,
)
from shelfcast.llm.texts import Texts


class Anchors:
    """Anchors for all windows in a batch. Each text must be at least one window long."""

    def __init__(self, texts: Texts, length: int, width: int) -> None:
        self._choices = length - width + 1
        self._seams = texts.offsets[1:-1]
        block_size = min(width, 8)
        blocks = sliding_uint64(texts.data)[: len(texts.data) - block_size + 1] << 8 * (
            8 - block_size
        )
        self._hashes = (
            widen_windows(mix_hash64(blocks), block_size, width, _combine_hashes) | 1
        )
        self._anchors = widen_windows(self._hashes, 1, self._choices, np.minimum).copy()
        # Hashes are always odd, so 0 is a safe sentinel for windows that cross a text boundary.
        self._anchors[self._seams[:, None] - np.arange(1, length)] = 0

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of every k-mer that anchors at least one window.

        Two identical windows yield distinct anchor positions, even if they overlap.
        """
        padded = np.pad(self._anchors, self._choices - 1)
        positions = np.flatnonzero(
            widen_windows(padded, 1, self._choices, np.maximum) == self._hashes
        )
        return positions, self._hashes[positions].view(np.int64)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows sharing an anchor."""
        offsets = np.union1d(run_offsets(self._anchors), self._seams)
        anchors = self._anchors[offsets[:-1]].view(np.int64)
        is_valid = anchors != 0
        return offsets[:-1][is_valid], np.diff(offsets)[is_valid], anchors[is_valid]


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 32) * GOLDEN_RATIO_64 + right
