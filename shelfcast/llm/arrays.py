"""Vectorized NumPy helpers for processing batches of texts."""

from collections.abc import Callable

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on every input bit."""
    hashes = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's overlapping or adjacent half-open spans and return them sorted."""
    stride = int(ends.max(initial=0)) + 1
    starts = text_ids * stride + starts
    ends = text_ids * stride + ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return (
        *np.divmod(starts[is_new_span], stride),
        max_ends[np.roll(is_new_span, -1)] % stride,
    )


def merge_signed_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge like ``merge_spans``, keeping only regions where the spans' signs sum to above 0."""
    text_ids = np.tile(text_ids, 2)
    positions = np.concatenate([starts, ends])
    deltas = np.concatenate([signs, -signs])
    order = np.lexsort((-deltas, positions, text_ids))
    edges = order[np.diff(np.cumsum(deltas[order]) > 0, prepend=False)].reshape(-1, 2)
    start_indices, end_indices = edges[
        positions[edges[:, 0]] < positions[edges[:, 1]]
    ].T
    return text_ids[start_indices], positions[start_indices], positions[end_indices]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling.

    ``combine`` receives the values of two possibly overlapping windows that cover the wider one.
    """
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values
