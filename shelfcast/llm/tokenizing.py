"""Tokenize text into token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from array import array
from functools import cached_property
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, make_valid_utf8
from tokenizers import Tokenizer

from shelfcast.llm.documents import text_or_empty
from shelfcast.llm.tasks import Columns, map_batches
from shelfcast.llm.texts import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 32
BATCH_BYTES = 2**21

# Lead bytes of the multi-byte UTF-8 whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BEFORE, _BETWEEN = 1, 2


def default_tokenizer_path() -> str:
    """Return the path of ``DEFAULT_TOKENIZER`` under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Name a tokenizer, or set TOKENIZER_DIR to find {DEFAULT_TOKENIZER}"
        )
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int = 0
) -> Broadcast["Encoder"]:
    """Broadcast a tokenizer to the executors. The file only needs to exist on the driver."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(Encoder(tokenizer_json, end_id))


def sanitize_text(df: DataFrame) -> DataFrame:
    """Replace null ``text`` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return df.withColumn("text", make_valid_utf8(text_or_empty()))


def count_tokens(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or overwrite ``n_tokens`` and drop ``text``. The count includes the end-of-text token."""
    encoder = broadcast_encoder(df.sparkSession, tokenizer_file)
    df = sanitize_text(df.drop("n_tokens"))
    schema = df.drop("text").withColumn("n_tokens", lit(None).cast("long")).schema

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        counts = encoder.value.encode(batch["text"]).value_lengths()
        return [*batch.drop_columns("text").columns, counts]

    return map_batches(df, count_batch_tokens, schema.toDDL(), BATCH_BYTES)


class Encoder:
    """Tokenizer wrapper that deduplicates and caches words when doing so cannot change the ids.

    A plain byte-level tokenizer pre-tokenizes with a fixed regex, so texts can be split at any
    boundary that regex guarantees. For all other tokenizers, texts are encoded unsplit.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id
        self._remembered: dict[str, bytes] = {}
        self._safe_cuts = _safe_cuts(json.loads(tokenizer_json))

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text and append ``end_id``, without special tokens, padding or truncation."""
        texts = Texts.of(column)
        flags = self._safe_cuts.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        splits = np.zeros(len(texts.data) + 1, bool)
        splits[:-2] = flags & _BEFORE
        splits[1:-1] |= flags >= _BETWEEN
        # Ignore byte pairs that span two adjacent texts.
        splits[texts.offsets - 1] = False
        splits[texts.offsets] = True
        splits = np.flatnonzero(splits)
        buffers = pa.py_buffer(splits), pa.py_buffer(texts.data)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *buffers
        ).dictionary_encode()
        encoded_words = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = Texts.of(pa.array(encoded_words, pa.large_binary()).take(words.indices))
        offsets = ids.offsets[np.searchsorted(splits, texts.offsets)] // 4
        terminated_ids = np.insert(ids.data.view(np.int32), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )

    def _ids_of(self, words: list[str]) -> list[bytes]:
        token_ids = list(map(self._remembered.get, words))
        uncached_indices = [index for index, ids in enumerate(token_ids) if ids is None]
        uncached_words = [words[index] for index in uncached_indices]
        encodings = self._tokenizer.encode_batch_fast(
            uncached_words, add_special_tokens=False
        )
        for index, word, encoding in zip(uncached_indices, uncached_words, encodings):
            token_ids[index] = array("i", encoding.ids).tobytes()
            if (
                len(self._remembered) < MAX_CACHED_WORDS
                and len(word) <= MAX_CACHED_WORD_LENGTH
            ):
                self._remembered[word] = token_ids[index]
        return token_ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def _safe_cuts(config: dict) -> np.ndarray:
    """Build a lookup table flagging safe split points before and within each byte pair."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    flags = np.zeros((256, 256), np.uint8)
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or config["model"].get("dropout")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(token["content"].split() != [token["content"]] for token in added_tokens)
    ):
        return flags
    # The last whitespace before a word starts a pre-token; only a plain space attaches to the word.
    special_tokens = [token["content"].encode() for token in added_tokens]
    word_start_bytes = np.setdiff1d(
        range(0x21, 256), _WHITESPACE_LEAD_BYTES + [text[0] for text in special_tokens]
    )
    flags[0x09:0x0E, word_start_bytes] = _BEFORE | _BETWEEN
    flags[0x20, word_start_bytes] = _BEFORE
    flags[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = _BETWEEN
    for text in special_tokens:
        flags[list(text[:-1]), list(text[1:])] = 0
    return flags
