"""A size-bounded Bloom filter for pruning non-matching rows before a join."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from shelfcast.llm.arrays import mix_hash64
from shelfcast.llm.tasks import Columns, map_batches, map_partitions

KEYS_PER_SLOT = 4
BITS_PER_KEY = 4
# Each slot is 8 bytes, so this caps the filter at 16 MiB.
MAX_SLOTS = 2**21


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit keys that allows false positives but no false negatives.

    A saturated filter accepts nearly all keys, so the downstream join stays correct at any scale.
    """

    slots: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely absent."""
        slot_indices, bitmasks = _places(keys, len(self.slots))
        return (self.slots[slot_indices] & bitmasks) == bitmasks


def broadcast_bloom_filter(keys: DataFrame) -> Broadcast[BloomFilter]:
    """Build and broadcast a Bloom filter from a single column of longs. Scans ``keys`` twice."""
    n_slots = min(keys.count() // KEYS_PER_SLOT + 1, MAX_SLOTS)

    def build_partial_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slots = np.zeros(n_slots, np.int64)
        for batch in batches:
            np.bitwise_or.at(slots, *_places(batch[0].to_numpy(), n_slots))
        yield [np.flatnonzero(slots), slots[slots != 0]]

    nonzero_slots = map_partitions(keys, build_partial_filter, "slot int, bits long")
    nonzero_slots = (
        nonzero_slots.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(BloomFilter(slots))


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows matching the single column of ``keys``, plus false positives, without shuffling them."""
    (key_col,), bloom_filter = keys.columns, broadcast_bloom_filter(keys)

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return batch.filter(
            bloom_filter.value.may_hold(batch[key_col].to_numpy())
        ).columns

    return map_batches(df, filter_batch, df.schema.toDDL())


def _places(keys: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot index and bitmask for each key."""
    hashes = mix_hash64(keys).view(np.int64)
    bitmasks = np.bitwise_or.reduce(
        [1 << ((hashes >> 6 * i) & 63) for i in range(BITS_PER_KEY)]
    )
    return ((hashes >> 32) & 0xFFFFFFFF) * n_slots >> 32, bitmasks
