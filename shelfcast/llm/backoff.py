"""Distributed document scoring with an n-gram model too large for one machine.

A back-off model assigns a token the probability of its longest known n-gram, multiplied by the
back-off factors of the longer contexts that had no match. Summed over a document, the log terms
can be regrouped into a constant per token plus a *weight* per occurrence of a known n-gram::

    weight(g) = log p(g) - log p(suffix of g) - log backoff(context of g) + log backoff(g)

Scoring therefore reduces to joining per-document n-gram counts with a weight table, with no
dependencies between lookups.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, log2, when

from shelfcast.llm.arrays import run_offsets, mix_hash64, segment_sums
from shelfcast.llm.documents import prepare_documents
from shelfcast.llm.key_filter import BloomFilter, broadcast_bloom_filter
from shelfcast.llm.ngrams import EMPTY_NGRAM_KEY, Ngrams
from shelfcast.llm.tasks import Columns, map_partitions
from shelfcast.llm.texts import Texts
from shelfcast.sources.scratch import materialize

MAX_BROADCAST_NGRAMS = 2**19

# Per document: rare n-gram counts, plus one summary row with the frequent n-gram totals.
_COUNTS_SCHEMA = """
    doc_id long, key long, times int, settled struct<n_tokens: long, n_known: long, weight: double>
"""


@dataclass(frozen=True)
class BackoffModel:
    """An n-gram back-off model stored as a table of ``key, suffix, length, count, weight``.

    ``base`` is the log10 probability of an out-of-vocabulary token.
    """

    table: DataFrame
    base: float
    longest: int
    ngrams_of: Callable[[Texts], Ngrams]

    def score(
        self, docs_df: DataFrame, max_broadcast: int = MAX_BROADCAST_NGRAMS
    ) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` (n-gram matches) and ``log10_prob`` per document.

        The most frequent n-grams would skew the join, so up to ``max_broadcast`` of them are
        broadcast and looked up map-side. The rest are counted per document and joined with the
        distributed table. This split does not affect scores. Input is normalized by
        ``prepare_documents``, and an empty document contains only its end token.
        """
        is_frequent = col("count") > get_rare_count_threshold(self.table, max_broadcast)
        frequent = _FrequentNgrams(
            self.table.where(is_frequent).drop("count").toArrow()
        )
        rare_df = self.table.where(~is_frequent).select("key", "weight")
        count_ngrams = partial(
            _count_with_backoff,
            ngrams_of=self.ngrams_of,
            longest=self.longest,
            frequent=docs_df.sparkSession.sparkContext.broadcast(frequent),
            rare=broadcast_bloom_filter(rare_df.select("key")),
        )
        counts_df = map_partitions(
            prepare_documents(docs_df), count_ngrams, _COUNTS_SCHEMA
        ).join(rare_df, "key", "left")
        n_tokens = F.sum("settled.n_tokens")
        occurrences = col("times")
        n_known = coalesce(
            "settled.n_known", when(col("weight").isNotNull(), occurrences)
        )
        weight = coalesce("settled.weight", col("weight") * occurrences)
        return counts_df.groupBy("doc_id").agg(
            n_tokens.alias("n_tokens"),
            F.sum(n_known).alias("n_known"),
            (n_tokens * self.base + F.sum(weight)).alias("log10_prob"),
        )


def build_weight_table(
    ngrams_df: DataFrame,
    backoffs_df: DataFrame,
    start_keys: list[int],
    end_key: int,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, float]:
    """Return the materialized weight table and the empty context's log10 back-off factor.

    ``ngrams_df`` provides ``gain``, the first three terms of the weight. ``backoffs_df`` provides
    the ``log_backoff`` of each ``context``. ``start_keys`` are the contexts of a document's first
    token. They occur once per document but are not n-grams, so their factors are added to the
    weight of the ``end_key`` unigram.
    """
    context = col("context")
    fixed_backoffs = dict(
        backoffs_df.where(context.isin(EMPTY_NGRAM_KEY, *start_keys)).collect()
    )
    start_backoff = when(
        col("key") == end_key, sum(fixed_backoffs.get(key, 0.0) for key in start_keys)
    )
    weight = col("gain") + coalesce(start_backoff, "log_backoff", lit(0.0))
    weights_df = ngrams_df.drop("context").join(
        backoffs_df.toDF("key", "log_backoff"), "key", "left"
    )
    weights_df = weights_df.select(
        "key", "suffix", "length", "count", weight.alias("weight")
    )
    return materialize_fn(weights_df), fixed_backoffs.get(EMPTY_NGRAM_KEY, 0.0)


class _FrequentNgrams:
    """In-memory lookup of frequent n-grams, with weights accumulated over their suffixes.

    A suffix is at least as frequent as its n-gram, so it is always present in the lookup.
    """

    def __init__(self, table: pa.Table) -> None:
        self.keys = table["key"].to_numpy()
        self.totals = table["weight"].to_numpy().copy()
        lengths = table["length"].to_numpy()
        suffix_indices = pd.Index(mix_hash64(self.keys)).get_indexer(
            mix_hash64(table["suffix"].to_numpy())
        )
        for length in range(2, lengths.max(initial=0) + 1):
            self.totals[lengths == length] += self.totals[
                suffix_indices[lengths == length]
            ]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is not found."""
        return self._index.get_indexer(mix_hash64(keys))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(mix_hash64(self.keys))


def get_rare_count_threshold(ngrams_df: DataFrame, max_frequent: int) -> int:
    """Return a count that at most ``max_frequent`` n-grams exceed. Singletons are always rare."""
    histogram_df = ngrams_df.groupBy(floor(4 * log2("count"))).agg(
        F.max("count"), count("*")
    )
    for _, max_count, bucket_size in sorted(histogram_df.collect(), reverse=True):
        max_frequent -= bucket_size
        if max_frequent < 0:
            return max_count
    return 1


def _count_with_backoff(
    batches: Iterator[pa.RecordBatch],
    ngrams_of: Callable[[Texts], Ngrams],
    longest: int,
    frequent: Broadcast[_FrequentNgrams],
    rare: Broadcast[BloomFilter],
) -> Iterator[Columns]:
    """Back off to each token's longest frequent n-gram, counting rare candidates at each step."""
    for batch in batches:
        doc_ids, ngrams = batch["doc_id"].to_numpy(), ngrams_of(Texts.of(batch["text"]))
        token_indices = np.arange(ngrams.offsets[-1])
        weights, n_known = np.zeros(len(token_indices)), np.zeros(
            len(token_indices), np.int8
        )
        for length in range(longest, 0, -1):
            keys = ngrams.keys(length, token_indices)
            row_indices = frequent.value.find(keys)
            found = row_indices >= 0
            matched = token_indices[found]
            weights[matched], n_known[matched] = (
                frequent.value.totals[row_indices[found]],
                length,
            )
            token_indices = token_indices[~found]
            keys = keys[~found]
            is_candidate = rare.value.may_hold(keys)
            doc_indices = (
                np.searchsorted(
                    ngrams.offsets, token_indices[is_candidate], side="right"
                )
                - 1
            )
            yield _count_doc_keys(doc_ids[doc_indices], keys[is_candidate])
        totals = [segment_sums(values, ngrams.offsets) for values in (n_known, weights)]
        totals = pa.StructArray.from_arrays(
            [np.diff(ngrams.offsets), *totals], ["n_tokens", "n_known", "weight"]
        )
        # Use doc_id as a dummy join key to spread the summary rows across partitions.
        yield [doc_ids, doc_ids, np.zeros(len(doc_ids), np.int32), totals]


def _count_doc_keys(doc_ids: np.ndarray, keys: np.ndarray) -> Columns:
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order], doc_ids[order])
    first_indices = order[offsets[:-1]]
    return [
        doc_ids[first_indices],
        keys[first_indices],
        np.diff(offsets),
        pa.nulls(len(first_indices)),
    ]
