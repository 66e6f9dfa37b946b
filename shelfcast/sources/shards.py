"""A sharding scheme that lets aggregations, joins and partitioned writes share one shuffle."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, pmod, xxhash64

SHARD = "_shard"
ROWS_PER_SHARD = 500_000


@dataclass(frozen=True)
class Shards:
    """Partitions of known ``sizes``, concatenated and split into balanced shards of bounded size.

    Rows with the same partition ``column`` and ``keys`` values are co-located in one shard. Each
    partition spans as few shards as its size allows, which avoids writing many small files.
    """

    column: str
    keys: Sequence[str]
    sizes: Mapping[int, int]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition to one task per ``SHARD``. Steps whose keys include it need no reshuffle."""
        *offsets, total_rows = accumulate(self.sizes.values(), initial=0)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        rows_per_shard = min(ROWS_PER_SHARD, total_rows // cores + 1)
        hash_offset = pmod(
            xxhash64(*self.keys), self._by_partition(self.sizes.values())
        )
        shard_id = floor(
            (self._by_partition(offsets) + hash_offset) / rows_per_shard
        ).cast("int")
        num_shards = max(1, math.ceil(total_rows / rows_per_shard))
        return rows.withColumn(SHARD, shard_id).repartitionById(num_shards, SHARD)

    def _by_partition(self, values: Iterable[int]) -> Column:
        map_entries = ", ".join(
            f"{key:d}L, {value:d}L" for key, value in zip(self.sizes, values)
        )
        return expr(f"map({map_entries})").cast("map<long, long>")[col(self.column)]
