"""Extract word or byte n-grams from a batch of texts, each identified by a 64-bit key."""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix_hash64,
)
from shelfcast.llm.tasks import Columns, map_partitions
from shelfcast.llm.texts import Texts

# Key of the empty n-gram, which is the context and the suffix of every unigram.
EMPTY_NGRAM_KEY = 1

# A task flushes its counts once it has buffered more than this many distinct keys.
MAX_BUFFERED_KEYS = 2**20


class Ngrams(Protocol):
    """Tokenized texts, each left-padded and terminated by an end token."""

    offsets: np.ndarray
    """Text ``i`` has the tokens from ``offsets[i]`` to ``offsets[i + 1]``."""

    def keys(self, length: int, tokens: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the key of the n-gram of ``length`` ending at each selected token."""


class WordNgrams:
    """Word n-grams, keyed by hash. N-grams that begin before ``START`` are not meaningful."""

    END, START, VOID = 2, 3, 4

    def __init__(self, texts: Texts, longest: int, lower_case: bool = False) -> None:
        words = (texts.lowered() if lower_case else texts).words()
        padding = [self.VOID] * (longest - 1) + [self.START]
        self._stream, self._places, self.offsets = _pad_and_terminate(
            words.hashes.view(np.int64), words.offsets, padding, self.END
        )

    def keys(self, length: int, tokens: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the key of the n-gram of ``length`` ending at each selected token."""
        return self._ending_at(self._places[tokens], length)

    def words(self, length: int, tokens: np.ndarray) -> np.ndarray:
        """Return the n-gram ending at each selected token as a row of word hashes."""
        return self._stream[np.arange(1 - length, 1)[:, None] + self._places[tokens]].T

    def first_tokens(self, length: int) -> np.ndarray:
        """Return the first token of each n-gram of ``length``."""
        return self._stream[self._places - (length - 1)]

    def _ending_at(self, positions: np.ndarray, length: int) -> np.ndarray:
        keys = (
            self._stream[positions]
            if length
            else np.full(len(positions), EMPTY_NGRAM_KEY)
        )
        for lag in range(1, length):
            keys = mix_hash64(keys).view(np.int64) + self._stream[positions - lag]
        return keys


class ByteNgrams:
    """N-grams of up to seven bytes. Keys are lossless: little-endian bytes plus a sentinel bit."""

    # Two bytes that UTF-8 never uses.
    START, END = 0xFE, 0xFF
    MAX_LENGTH = 7

    def __init__(self, texts: Texts, longest: int, lower_case: bool = False) -> None:
        texts = texts.lowered() if lower_case else texts
        stream, self._places, self.offsets = _pad_and_terminate(
            texts.data, texts.offsets, [self.START] * (longest - 1), self.END
        )
        self._blocks = sliding_uint64(stream).copy()

    @staticmethod
    def key(*symbols: int) -> int:
        """Return the key of a single n-gram."""
        return int.from_bytes([*symbols, 1], "little")

    def keys(self, length: int, tokens: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the key of the n-gram of ``length`` ending at each selected token."""
        sentinel = 1 << 8 * length
        return (
            self._blocks[self._places[tokens] - (length - 1)].view(np.int64)
            & sentinel - 1
        ) | sentinel


def count_ngrams(
    texts: DataFrame, ngrams_of: Callable[[Texts], Ngrams], length: int
) -> DataFrame:
    """Return the ``count`` of each n-gram ``key`` of one length, using map-side aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = []
        for batch in batches:
            keys = ngrams_of(Texts.of(batch["text"])).keys(length)
            partial_counts.append(np.unique(keys, return_counts=True))
            if sum(len(keys) for keys, _ in partial_counts) > 2 * MAX_BUFFERED_KEYS:
                partial_counts = [_merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > MAX_BUFFERED_KEYS:
                    yield partial_counts.pop()
        if partial_counts:
            yield _merge_counts(partial_counts)

    counts = map_partitions(
        texts.select("text"), count_partition, "key long, count long", 2**20
    )
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = run_offsets(keys[order])[:-1]
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _pad_and_terminate(
    tokens: np.ndarray, offsets: np.ndarray, padding: list[int], end_token: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad and terminate each text. Return the stream, non-padding positions and their offsets."""
    separator = np.array([end_token, *padding], tokens.dtype)
    stream = np.insert(
        tokens, np.repeat(offsets, len(separator)), np.tile(separator, len(offsets))
    )
    lengths = np.diff(offsets) + 1
    starts = offsets[:-1] + len(separator) * np.arange(1, len(offsets))
    return stream, concat_ranges(starts, lengths), lengths_to_offsets(lengths)
