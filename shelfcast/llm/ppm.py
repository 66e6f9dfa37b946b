"""Byte-level prediction by partial matching (Cleary and Witten, 1984), trained on a corpus.

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model codes an *escape* and backs off to the next shorter context, *excluding* the
bytes the longer context ruled out. The final fallback is uniform over the remaining bytes.

The context trie is stored as a table with one row per edge: a (context, byte) pair, its count and
a suffix link to the same byte in the next shorter context. A node has at most 256 edges and 256
incoming links, so no window or join here has a hot key.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    log10,
    shiftright,
    struct,
)

from shelfcast.llm.backoff import BackoffModel, build_weight_table
from shelfcast.llm.documents import prepare_documents
from shelfcast.llm.ngrams import ByteNgrams, count_ngrams
from shelfcast.sources.scratch import Scratch

ALPHABET_SIZE = 256

# Escape estimators as (discount per byte count, base escape count, escape count per distinct
# byte). Method C is from Moffat (1990) and method D is from Howard (1993).
ESCAPE_METHODS = {"A": (0.0, 1.0, 0.0), "C": (0.0, 0.0, 1.0), "D": (0.5, 0.0, 0.5)}


def train_ppm(
    docs: DataFrame, order: int = 5, escape_method: str = "D", lower_case: bool = False
) -> BackoffModel:
    """Train a PPM model on all document bytes, with contexts of up to ``order`` bytes.

    See ``prepare_documents`` for the input format. Each document ends with an end-of-text symbol,
    and contexts never cross document boundaries. With an empty corpus, every symbol costs eight
    bits. ``lower_case`` lowercases ASCII letters in both training and scoring.
    """
    if not 0 <= order < ByteNgrams.MAX_LENGTH:
        raise ValueError(f"order must be from 0 to {ByteNgrams.MAX_LENGTH - 1}")
    ngram_factory = partial(ByteNgrams, longest=order + 1, lower_case=lower_case)
    start_keys = [
        ByteNgrams.key(*[ByteNgrams.START] * length) for length in range(1, order + 1)
    ]
    with Scratch(docs.sparkSession) as scratch:
        counts = count_ngrams(prepare_documents(docs), ngram_factory, order + 1)
        edges = scratch.keep(
            _with_escapes(_build_trie(counts, order + 1), escape_method)
        )
        edges = scratch.keep(_with_exclusion(edges))
        backoffs = edges.groupBy("context").agg(F.max("log_backoff"))
        weights, root_backoff = build_weight_table(
            edges.drop("log_backoff"),
            backoffs,
            start_keys,
            ByteNgrams.key(ByteNgrams.END),
        )
    return BackoffModel(
        weights, root_backoff - math.log10(ALPHABET_SIZE), order + 1, ngram_factory
    )


def code_lengths(model: BackoffModel, docs: DataFrame) -> DataFrame:
    """Return ``n_bytes``, ``log10_prob``, ``code_bits`` and ``bits_per_symbol`` per document.

    The end-of-text symbol is also coded, so empty or null text has a positive code length.
    """
    bits = -col("log10_prob") * math.log2(10)
    return model.score(docs).select(
        "doc_id",
        (col("n_tokens") - 1).alias("n_bytes"),
        "log10_prob",
        bits.alias("code_bits"),
        (bits / col("n_tokens")).alias("bits_per_symbol"),
    )


def _build_trie(ngram_counts: DataFrame, longest: int) -> DataFrame:
    """Build the trie edges at every depth from the highest-order n-gram counts.

    Texts are padded, so every shorter n-gram is a suffix of a highest-order one.
    """
    suffixes = [
        struct(shiftright("key", 8 * i).alias("key"), lit(longest - i).alias("length"))
        for i in range(longest)
    ]
    edges = ngram_counts.select(inline(array(suffixes)), "count")
    marker_bit = expr("shiftleft(1L, 8 * (length - 1))")
    return (
        edges.groupBy("key", "length")
        .agg(F.sum("count").alias("count"))
        .withColumn("suffix", shiftright("key", 8))
        .withColumn(
            "context", col("key").bitwiseAND(marker_bit - 1).bitwiseOR(marker_bit)
        )
    )


def _over_context(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("context"))


def _with_escapes(edges: DataFrame, method: str) -> DataFrame:
    """Add each edge's discounted ``mass`` and its context's ``escape`` and ``total`` mass."""
    discount, base_escape, escape_per_byte = ESCAPE_METHODS[method]
    mass = col("count") - discount
    escape = base_escape + escape_per_byte * _over_context(count("*"))
    total = _over_context(F.sum(mass)) + escape
    return edges.withColumns({"mass": mass, "escape": escape, "total": total})


def _with_exclusion(edges: DataFrame) -> DataFrame:
    """Add ``gain`` and ``log_backoff``, the log escape probability renormalized for exclusion."""
    lower_order = edges.selectExpr(
        "key AS suffix", "mass AS shorter_mass", "total AS shorter_total"
    )
    joined = edges.join(lower_order, "suffix", "left")
    joined = joined.fillna({"shorter_mass": 1.0, "shorter_total": float(ALPHABET_SIZE)})
    escape = col("escape")
    remaining = col("shorter_total") - _over_context(F.sum("shorter_mass"))
    return joined.select(
        "key",
        "suffix",
        "context",
        "length",
        "count",
        log10(col("mass") / col("shorter_mass") * remaining / escape).alias("gain"),
        log10(escape / col("total") * col("shorter_total") / remaining).alias(
            "log_backoff"
        ),
    )
