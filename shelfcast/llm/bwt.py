"""Merge Burrows-Wheeler transforms (BWTs) by interleave refinement (Holt and McMillan, 2014).

The *interleave* is the order of the shards' rows in the merged BWT. Rows that share the prefix
compared so far form a *block*. Each pass extends that prefix, splitting blocks and refining their
order. As in Egidi and Manzini (2017), longest common prefix (LCP) lengths are derived from the pass
in which adjacent rows diverge. Here each pass doubles the depth instead of adding one symbol.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from shelfcast.llm.suffix_arrays import suffix_array
from shelfcast.llm.texts import Texts

NUM_SHARDS = 4


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The preceding symbol and start position of each suffix, in sorted suffix order."""

    symbols: np.ndarray
    positions: np.ndarray


@dataclass(frozen=True)
class _MergePass:
    """State of one prefix-doubling pass.

    ``blocks`` holds each row's block ID based on its first ``read`` symbols. ``ahead`` maps each
    row to the row whose suffix starts ``read`` symbols later.
    """

    read: int
    blocks: np.ndarray
    ahead: np.ndarray


def transform(symbols: np.ndarray, positions: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard. Each text must end with a unique sentinel symbol."""
    suffixes = suffix_array(symbols)
    return BurrowsWheelerTransform(symbols[suffixes - 1], positions[suffixes])


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Merge the shards and return the combined BWT and its LCP array.

    Suffixes are sorted by at least their first ``depth`` symbols, and LCP values are capped at
    ``depth``. Only the BWTs are read, not the original texts. Rows keep their order within a shard
    because their keys ascend in every pass, so the stable sort only merges one sorted run per shard.
    """
    symbols = np.concatenate([shard.symbols for shard in shards])
    offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    # The inverse last-to-first (LF) mapping takes each row to that of the next shorter suffix.
    successors = np.concatenate(
        [
            np.argsort(shard.symbols, kind="stable") + offset
            for shard, offset in zip(shards, offsets)
        ],
        dtype=np.int32,
    )
    interleave, boundaries = _interleave_shards(symbols.take(successors))
    passes: list[_MergePass] = []
    while 2 ** len(passes) < depth and not boundaries.all():
        block_ids = np.empty(len(symbols), np.int32)
        block_ids[interleave] = np.cumsum(boundaries, dtype=np.int32)
        passes.append(_MergePass(2 ** len(passes), block_ids, successors))
        interleave, boundaries = _interleave_shards(
            block_ids.astype(np.int64) << 32 | block_ids.take(successors)
        )
        successors = successors.take(successors)
    lcp = _compute_lcp(interleave, boundaries, passes, depth)
    positions = np.concatenate([shard.positions for shard in shards])
    return BurrowsWheelerTransform(symbols[interleave], positions[interleave]), lcp


def find_repeated_substrings(
    texts: Texts, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and offset of each ``length``-byte substring that also occurs earlier.

    Texts are assigned to shards round-robin. Long matches between similar adjacent texts would
    slow down suffix sorting, so this defers them to the merge, which limits the comparison depth.
    """
    num_texts = len(texts)
    dtype = np.min_scalar_type(num_texts + 255)
    symbols = np.insert(
        texts.data.astype(dtype) + num_texts, texts.offsets[1:], np.arange(num_texts)
    )
    offsets = texts.offsets + np.arange(num_texts + 1)
    text_ids = offsets_to_segment_ids(offsets).astype(dtype)
    shard_positions = (
        np.flatnonzero(text_ids % NUM_SHARDS == shard)
        for shard in range(min(NUM_SHARDS, num_texts))
    )
    merged, lcp = merge(
        [transform(symbols[pos], pos.astype(np.int32)) for pos in shard_positions],
        length,
    )

    # Each LCP interval holds all occurrences of one substring. Flag all but the earliest.
    is_duplicate = np.ones(len(symbols), bool)
    is_duplicate[
        np.minimum.reduceat(merged.positions, np.flatnonzero(lcp < length))
    ] = False
    starts = np.flatnonzero(is_duplicate)
    return text_ids[starts].astype(np.int64), starts - offsets[text_ids[starts]]


def _interleave_shards(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row order that merges the shards by key, and a mask of block starts."""
    order = np.argsort(keys, kind="stable")
    return order, run_start_mask(keys[order])


def _compute_lcp(
    interleave: np.ndarray, boundaries: np.ndarray, passes: list[_MergePass], depth: int
) -> np.ndarray:
    """Compute the LCP array, capped at ``depth``.

    Consumes ``passes`` in reverse, advancing each pair of adjacent rows when they share a block.
    """
    block_starts = np.flatnonzero(boundaries)[1:]
    prev_rows, curr_rows = (
        interleave[rows].astype(np.int32) for rows in (block_starts - 1, block_starts)
    )
    lcp = np.where(boundaries, 0, np.int32(depth))
    while passes:
        merge_pass = passes.pop()
        matches = np.flatnonzero(
            merge_pass.blocks.take(prev_rows) == merge_pass.blocks.take(curr_rows)
        )
        lcp[block_starts[matches]] += merge_pass.read
        prev_rows[matches], curr_rows[matches] = merge_pass.ahead.take(
            prev_rows[matches]
        ), merge_pass.ahead.take(curr_rows[matches])
    return np.minimum(lcp, depth)
