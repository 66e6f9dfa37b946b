"""ORC storage for token ids, supporting parallel reads and lookups by document id.

A dataset has two directories. ``tokens`` holds each document's token ids, sorted by ascending
``doc_id`` within and across files. ``shards`` has one row per file, with its ``doc_id`` range and
global token offset. ``shards`` is written last, so its presence marks the dataset as complete.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.llm.documents import prepare_documents
from shelfcast.llm.tasks import Columns, map_partitions
from shelfcast.llm.tokenizing import BATCH_BYTES, broadcast_encoder, sanitize_text

_TOKENS_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, shard_tokens long, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings. Reads are split by stripe, and indexes skip data by row group."""

    stripe_bytes: int = 16 * 2**20
    rows_per_group: int = 1000
    bloom_error_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        """Return the ORC writer options. Format 0.12 uses run-length encoding v2 for integers."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": self.stripe_bytes,
            # The writer only flushes a stripe during a memory check, and these rows are large.
            "orc.rows.between.memory.checks": 1,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error_rate,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize the documents, append ``eos_id`` to each, and write them to a new dataset.

    See ``prepare_documents`` for the input format. An empty document encodes to just ``eos_id``.
    Texts are sorted before tokenization, so token ids are never shuffled. An existing dataset is
    not overwritten.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file, eos_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for batch in batches:
            token_ids = encoder.value.encode(batch["text"])
            offsets = token_ids.offsets.to_numpy().astype(np.int64) + tokens_written
            tokens_written = offsets[-1]
            yield [batch["doc_id"], offsets[:-1], np.diff(offsets), token_ids]

    texts = (
        prepare_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    rows = map_partitions(
        sanitize_text(texts), encode_partition, _TOKENS_SCHEMA, BATCH_BYTES
    )
    rows = rows.withColumn("shard", spark_partition_id())
    rows.write.options(**layout.options()).orc(f"{path}/tokens")

    shards = _read_token_rows(spark, path).groupBy("shard")
    shards = shards.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("shard_tokens"),
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.orc(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``ids``.

    Spark splits the files at stripe boundaries. ``doc_ids``, like any later filter on ``doc_id``,
    is pushed down to the ORC reader, which skips stripes using their statistics and row groups
    using the index and Bloom filter.
    """
    rows = _read_token_rows(spark, path)
    if doc_ids is not None:
        rows = rows.filter(col("doc_id").isin(list(doc_ids)))
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    start = (col("shard_start") + col("offset")).alias("start")
    return rows.join(shards, "shard").select("doc_id", start, "n_tokens", "ids")


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_TOKENS_SCHEMA}, shard int").orc(f"{path}/tokens")
