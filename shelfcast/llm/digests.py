"""Checksums computed from final outputs, used to validate them against their source data."""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.chat_template import parse_turns, unescape
from shelfcast.llm.tasks import Columns, map_batches, map_partitions

DIGESTS_PER_BATCH = 4096

_CHAT_DIGESTS_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string,
    loss_chars long, loss_sha256 string, formatted_chars long
"""


def token_digests(tokens: DataFrame) -> DataFrame:
    """Return the count and CRC-32 of the little-endian ``ids`` per ``doc_id`` and ``start``."""

    def digest_batch(batch: pa.RecordBatch) -> Columns:
        ids = batch["ids"].flatten().to_numpy()
        lengths = batch["ids"].value_lengths()
        spans = pairwise(lengths_to_offsets(lengths.to_numpy()))
        checksums = [zlib.crc32(ids[start:end].astype("<u4")) for start, end in spans]
        return [batch["doc_id"], batch["start"], lengths, checksums]

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(tokens.select("doc_id", "start", "ids"), digest_batch, schema)


def chat_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from examples in the default chat template.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256``
    hashes the unescaped text selected by the loss mask. Hashing is sequential, so a conversation's
    examples stream through a single task, which holds only one batch in memory at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (conv_id, *_digest_conversation(group))
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while batch := list(islice(digests, DIGESTS_PER_BATCH)):
            yield list(zip(*batch))

    sorted_examples = examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_partitions(sorted_examples, digest_partition, _CHAT_DIGESTS_SCHEMA)


def _digest_conversation(examples: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for example in examples:
        formatted_chars += len(example["text"])
        for role, text in parse_turns(example["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in filter(itemgetter("loss"), example["spans"]):
            loss_text = unescape(example["text"][span["text_start"] : span["text_end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
