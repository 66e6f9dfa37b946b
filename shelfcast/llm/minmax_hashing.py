"""Shingle sets and their min-max hash signatures (Ji et al., 2013).

Under a random permutation, two sets have the same minimum with a probability equal to their
Jaccard similarity. The same holds for the maximum, so one permutation gives two unbiased estimates.
The two are negatively correlated, which gives a lower variance than using minima alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix_hash64,
    segment_sums,
)
from shelfcast.llm.texts import Texts


@dataclass(frozen=True)
class ShingleSets:
    """Sets of sorted, distinct 64-bit shingle hashes. Set ``i`` starts at ``offsets[i]``."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles, lowercasing ASCII letters.

        A shorter text yields a single shingle of all its words. A text with no words yields none.
        """
        words = texts.lowered().words()
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
        starts = concat_ranges(
            words.offsets[:-1] + (width - 1) * np.arange(len(texts)), shingle_counts
        )
        shingles = padded[starts]
        for step in range(1, width):
            shingles = shingles * GOLDEN_RATIO_64 + padded[starts + step]
        shingles = mix_hash64(shingles)
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[:-1][shingle_counts > 0]] = True
        return cls(
            shingles[distinct_mask],
            lengths_to_offsets(segment_sums(distinct_mask, offsets)),
        )

    @classmethod
    def joined(cls, batches: Sequence["ShingleSets"]) -> "ShingleSets":
        """Concatenate the shingle sets of several batches in order."""
        sizes = np.concatenate([batch.sizes for batch in batches])
        return cls(
            np.concatenate([batch.shingles for batch in batches]),
            lengths_to_offsets(sizes),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def signatures(self, permutations: int) -> np.ndarray:
        """Return one row per set: its minimum under each permutation, followed by its maxima."""
        nonempty_sets = np.flatnonzero(self.sizes)
        starts = self.offsets[nonempty_sets]
        values = self.shingles.astype(np.uint32)
        signatures = np.zeros((2, permutations, len(self.sizes)), np.uint32)
        permuted = np.empty_like(values)
        coefficients = (
            mix_hash64(np.arange(permutations)).view(np.uint32).reshape(-1, 2)
        )
        for i, (multiplier, increment) in enumerate(coefficients):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            signatures[0, i, nonempty_sets] = np.minimum.reduceat(permuted, starts)
            signatures[1, i, nonempty_sets] = np.maximum.reduceat(permuted, starts)
        return signatures.reshape(2 * permutations, -1).T


@dataclass(frozen=True)
class Banding:
    """LSH banding with ``rows`` values per band. Sets that match in any band are candidates."""

    permutations: int
    rows: int

    @classmethod
    def for_threshold(
        cls, similarity: float, permutations: int, max_false_negative_rate: float
    ) -> "Banding":
        """Choose the longest bands within ``max_false_negative_rate`` at the similarity threshold."""
        for rows in range(permutations, 0, -1):
            if (1 - similarity**rows) ** (
                2 * permutations // rows
            ) <= max_false_negative_rate:
                return cls(permutations, rows)
        raise ValueError(
            f"{permutations} permutations are too few for similarity {similarity}"
        )

    def buckets(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return a bucket key per set and band. No band has both a permutation's min and max."""
        n_bands = 2 * self.permutations // self.rows
        signatures = shingle_sets.signatures(self.permutations)[
            :, : n_bands * self.rows
        ]
        keys = mix_hash64(np.arange(n_bands))
        for row in range(self.rows):
            keys = mix_hash64(keys ^ signatures[:, row :: self.rows])
        return keys.view(np.int64)
