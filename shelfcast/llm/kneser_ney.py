"""Interpolated modified Kneser-Ney smoothing of word n-grams (Chen and Goodman, 1998).

A full n-gram table would be many times larger than the training text. The model instead stores
the text and its global statistics, and counts higher-order n-grams at scoring time, in the same
shards as the query tokens. The n-grams are processed one slice at a time.

Each token backs off from its highest-order n-gram to its unigram. At every step, its probability
is ``10 ** log10_prob * (bonus + p)``, where ``p`` is the probability of the remaining n-gram.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    log10,
    octet_length,
)

from shelfcast.functions.joins import union_all
from shelfcast.llm.backoff import MAX_BROADCAST_NGRAMS, get_rare_count_threshold
from shelfcast.llm.documents import prepare_documents
from shelfcast.llm.key_filter import BloomFilter, broadcast_bloom_filter
from shelfcast.llm.ngram_shards import (
    NgramShards,
    AggregationSpec,
    hash_ngrams,
    drop_first_word,
)
from shelfcast.llm.ngrams import EMPTY_NGRAM_KEY, WordNgrams
from shelfcast.sources.scratch import Scratch, materialize

# Each slice rescans the texts and releases its shuffle files before the next one starts.
MAX_TRAINING_SLICES = 2
MAX_SCORING_SLICES = 5
MIN_SLICE_BYTES = 2**24

# Discount estimation distinguishes counts of 1 to 4; all higher counts share one bucket.
_COUNT_CAP = 5

# Adjusted unigram counts and, for higher orders, the number of n-grams per context and capped count.
# All non-hot contexts are aggregated under a single key.
_CONTEXT_STATS_SPEC = AggregationSpec(
    [("key", np.int64), ("length", np.int64), ("capped", np.int64)],
    [("n_grams", np.int64), ("count", np.int64)],
)
# Partial scores per document. Rows with a ``key`` still need that word's unigram probability.
_SCORES_SPEC = AggregationSpec(
    [("doc_id", np.int64), ("key", np.int64), ("bonus", np.float64)],
    [("n_tokens", np.int64), ("n_known", np.int64), ("log10_prob", np.float64)],
)


@dataclass(frozen=True)
class _SmoothingParams:
    """Discounts (``taken``) by n-gram length and capped count, and totals for the hot contexts."""

    shards: NgramShards
    taken: np.ndarray
    hot_totals: np.ndarray
    hot_freed: np.ndarray
    unknown: float


@dataclass(frozen=True)
class KneserNeyModel:
    """The training ``texts`` and their unigram table ``words`` (``key, count, probability``)."""

    texts: DataFrame
    words: DataFrame
    smoothing: _SmoothingParams

    def score(
        self,
        docs: DataFrame,
        max_broadcast: int = MAX_BROADCAST_NGRAMS,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Compute each document's ``n_tokens``, ``n_known`` n-gram occurrences and ``log10_prob``.

        Up to ``max_broadcast`` of the most frequent words are broadcast to the shards; the rest
        are looked up with a join. Documents are normalized with ``prepare_documents``, and an
        empty document has only its end token. ``store`` materializes the result.
        """
        query_docs = prepare_documents(docs)
        is_frequent = col("count") > get_rare_count_threshold(self.words, max_broadcast)
        frequent_words = self.words.where(is_frequent).toArrow()
        frequent_probs = pd.Series(
            frequent_words["probability"].to_numpy(), frequent_words["key"].to_numpy()
        )
        rare_words = self.words.where(~is_frequent).select("key", "probability")
        score_shard = partial(
            _score_shard,
            smoothing=self.smoothing,
            frequent=docs.sparkSession.sparkContext.broadcast(frequent_probs),
            rare=broadcast_bloom_filter(rare_words.select("key")),
        )
        shards, n_slices = _plan_slices(
            self.smoothing.shards, [self.texts, query_docs], MAX_SCORING_SLICES
        )
        with Scratch(docs.sparkSession) as scratch:
            score_slice = partial(
                shards.visit,
                [self.texts, query_docs],
                work=score_shard,
                sums=_SCORES_SPEC,
            )
            partial_scores = union_all(
                [scratch.keep(score_slice(i, n_slices)) for i in range(n_slices)]
            )
            n_tokens = col("n_tokens")
            is_known = isnotnull("probability").cast("int")
            remaining_factor = col("bonus") + coalesce(
                "probability", lit(self.smoothing.unknown)
            )
            score_updates = {
                "n_known": col("n_known") + n_tokens * is_known,
                "log10_prob": col("log10_prob") + n_tokens * log10(remaining_factor),
            }
            needs_join = col("key") != EMPTY_NGRAM_KEY
            joined = (
                partial_scores.where(needs_join)
                .join(rare_words, "key", "left")
                .withColumns(score_updates)
            )
            sum_exprs = [F.sum(name).alias(name) for name, _ in _SCORES_SPEC.values]
            return store(
                union_all([partial_scores.where(~needs_join), joined])
                .groupBy("doc_id")
                .agg(*sum_exprs)
            )


def train_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> KneserNeyModel:
    """Train a model on n-grams of up to ``order`` words, preserving case and punctuation.

    Documents are normalized with ``prepare_documents``, and each is treated as one sentence with
    start and end tokens. All out-of-vocabulary words map to a single unknown token. With no
    training documents, every text has probability 1. ``store`` materializes the model's tables,
    by default until the application ends.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = store(prepare_documents(docs).select("text"))
    shards, n_slices = _plan_slices(
        NgramShards.fitting(texts, order), [texts], MAX_TRAINING_SLICES
    )
    sum_exprs = [F.sum(name).alias(name) for name, _ in _CONTEXT_STATS_SPEC.values]
    with Scratch(docs.sparkSession) as scratch:
        count_slice = partial(
            shards.visit,
            [texts],
            work=partial(_compute_context_stats, hot=shards.hot),
            sums=_CONTEXT_STATS_SPEC,
        )
        partial_stats = union_all(
            [scratch.keep(count_slice(i, n_slices)) for i in range(n_slices)]
        )
        stats = store(partial_stats.groupBy("key", "length", "capped").agg(*sum_exprs))
    words = stats.where("length = 1")
    capped_count = least("count", lit(_COUNT_CAP))
    unigram_stats = words.withColumns(
        {"key": lit(EMPTY_NGRAM_KEY), "capped": capped_count, "n_grams": lit(1)}
    )
    contexts = union_all([stats.where("length > 1"), unigram_stats]).groupBy(
        "key", "length", "capped"
    )
    smoothing, unigram_total = _estimate_smoothing(contexts.agg(*sum_exprs), shards)
    discounted_prob = (
        col("count") - lit(smoothing.taken[1].tolist())[capped_count]
    ) / unigram_total
    words = words.select(
        "key", "count", (discounted_prob + smoothing.unknown).alias("probability")
    )
    return KneserNeyModel(texts, words, smoothing)


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts ``n1`` to ``n4``.

    Falls back to 0.5, 1.0 and 1.5 if any estimate is undefined or non-positive.
    """
    if n1 and n2 and n3:
        scale = n1 / (n1 + 2 * n2)
        estimates = [
            1 - 2 * scale * n2 / n1,
            2 - 3 * scale * n3 / n2,
            3 - 4 * scale * n4 / n3,
        ]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


def _plan_slices(
    shards: NgramShards, texts: list[DataFrame], max_slices: int
) -> tuple[NgramShards, int]:
    """Return shards sized for one slice of the texts, and the number of slices."""
    n_bytes = union_all(texts).agg(F.sum(octet_length("text"))).first()[0] or 0
    n_slices = min(max_slices, 1 + n_bytes // MIN_SLICE_BYTES)
    parallelism = texts[0].sparkSession.sparkContext.defaultParallelism
    return shards.sized(n_bytes // n_slices, parallelism), n_slices


def _get_partial_scores(tokens: np.ndarray) -> list[np.ndarray | int]:
    """Return the tokens' ``n_known``, ``bonus`` and ``log10_prob``, all 0 before any backoff."""
    field_names = ["n_known", "bonus", "log10_prob"]
    return [tokens[name] if name in tokens.dtype.names else 0 for name in field_names]


def _drop_padded_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Drop n-grams that extend before the start of their text."""
    return ngrams.compress(ngrams["words"][:, 0] != WordNgrams.VOID)


def _compute_context_stats(
    levels: list[np.ndarray], _: Iterable[np.ndarray], hot: pd.Index
) -> Iterator[np.ndarray]:
    *higher_orders, unigrams = levels
    yield _CONTEXT_STATS_SPEC.rows(
        len(unigrams), key=unigrams["words"][:, 0], length=1, count=unigrams["count"]
    )
    for ngrams in map(_drop_padded_ngrams, higher_orders):
        context_ids = 1 + hot.get_indexer(hash_ngrams(ngrams["words"][:, :-1]))
        bin_ids = context_ids * _COUNT_CAP + np.minimum(ngrams["count"], _COUNT_CAP) - 1
        bin_sizes = np.bincount(bin_ids)
        nonempty_bins = np.flatnonzero(bin_sizes)
        yield _CONTEXT_STATS_SPEC.rows(
            len(nonempty_bins),
            key=np.append(EMPTY_NGRAM_KEY, hot)[nonempty_bins // _COUNT_CAP],
            length=ngrams["words"].shape[1],
            capped=nonempty_bins % _COUNT_CAP + 1,
            n_grams=bin_sizes[nonempty_bins],
            count=np.bincount(bin_ids, ngrams["count"])[nonempty_bins],
        )


def _estimate_smoothing(
    context_stats: DataFrame, shards: NgramShards
) -> tuple[_SmoothingParams, int]:
    """Return the estimated smoothing parameters and the sum of the adjusted unigram counts."""
    keys, lengths, capped_counts, n_grams, counts = (
        column.to_numpy() for column in context_stats.toArrow()
    )
    counts_of_counts = np.zeros((shards.order + 1, _COUNT_CAP + 1), np.int64)
    np.add.at(counts_of_counts, (lengths, capped_counts), n_grams)
    discount_table = np.array(
        [[0.0, *discounts(*row[1:_COUNT_CAP])] for row in counts_of_counts.tolist()]
    )
    discount_table = discount_table[:, np.minimum(np.arange(_COUNT_CAP + 1), 3)]
    discount_mass = n_grams * discount_table[lengths, capped_counts]
    context_ids = 1 + shards.hot.get_indexer(keys)
    hot_sums = [
        np.bincount(context_ids, values, len(shards.hot) + 1)[1:]
        for values in (counts, discount_mass)
    ]
    unigram_total = int(counts[lengths == 1].sum())
    backoff = (
        discount_mass[lengths == 1].sum() / unigram_total if unigram_total else 1.0
    )
    return (
        _SmoothingParams(
            shards,
            discount_table,
            *hot_sums,
            float(backoff / (1 + counts_of_counts[1].sum()))
        ),
        unigram_total,
    )


class _NgramLevel:
    """A shard's n-grams of one order. Each array's last entry is the default for unseen keys."""

    def __init__(self, ngrams: np.ndarray, smoothing: _SmoothingParams) -> None:
        words, counts = ngrams["words"], ngrams["count"]
        ngram_discounts = smoothing.taken[words.shape[1]][
            np.minimum(counts, _COUNT_CAP)
        ]
        context_ids, contexts = pd.factorize(hash_ngrams(words[:, :-1]))
        totals = np.bincount(context_ids, counts)
        discount_mass = np.bincount(context_ids, ngram_discounts)
        hot_indices = smoothing.shards.hot.get_indexer(contexts)
        is_hot = hot_indices >= 0
        totals[is_hot] = smoothing.hot_totals[hot_indices[is_hot]]
        discount_mass[is_hot] = smoothing.hot_freed[hot_indices[is_hot]]
        # A hot context is queried in every shard, including shards that hold none of its n-grams.
        is_missing = smoothing.hot_totals > 0
        is_missing[hot_indices[is_hot]] = False
        contexts = np.append(contexts, smoothing.shards.hot[is_missing])
        totals = np.append(totals, smoothing.hot_totals[is_missing])
        discount_mass = np.append(discount_mass, smoothing.hot_freed[is_missing])
        self._ngrams = pd.Index(hash_ngrams(words))
        self._contexts = pd.Index(contexts)
        self._shares = np.append((counts - ngram_discounts) / totals[context_ids], 0.0)
        self._backoffs = np.append(discount_mass / totals, 1.0)

    def back_off(self, tokens: np.ndarray) -> np.ndarray:
        """Add this order's contribution to each token's score and back off by one word."""
        ngram_indices = self._ngrams.get_indexer(hash_ngrams(tokens["words"]))
        backoff = self._backoffs[
            self._contexts.get_indexer(hash_ngrams(tokens["words"][:, :-1]))
        ]
        n_known, bonus, log10_prob = _get_partial_scores(tokens)
        return drop_first_word(
            tokens,
            n_known=n_known + (ngram_indices >= 0).astype(np.int64),
            bonus=(bonus + self._shares[ngram_indices]) / backoff,
            log10_prob=log10_prob + np.log10(backoff),
        )


def _score_shard(
    levels: list[np.ndarray],
    asked: Iterable[np.ndarray],
    smoothing: _SmoothingParams,
    frequent: Broadcast[pd.Series],
    rare: Broadcast[BloomFilter],
) -> Iterator[np.ndarray]:
    higher_orders = [
        _NgramLevel(_drop_padded_ngrams(ngrams), smoothing) for ngrams in levels[:-1]
    ]
    probabilities = np.append(frequent.value.to_numpy(), smoothing.unknown)
    for tokens in asked:
        for level in higher_orders:
            tokens, tokens_to_shuffle = smoothing.shards.part(level.back_off(tokens))
            yield tokens_to_shuffle
        word_keys = hash_ngrams(tokens["words"])
        word_indices = frequent.value.index.get_indexer(word_keys)
        needs_join = word_indices < 0
        needs_join[needs_join] = rare.value.may_hold(word_keys[needs_join])
        n_known, bonus, log10_prob = _get_partial_scores(tokens)
        log10_remaining = np.log10(bonus + probabilities[word_indices])
        yield _SCORES_SPEC.rows(
            len(tokens),
            doc_id=tokens["doc_id"],
            key=np.where(needs_join, word_keys, EMPTY_NGRAM_KEY),
            bonus=np.where(needs_join, bonus, 0.0),
            n_tokens=1,
            n_known=n_known + (word_indices >= 0),
            log10_prob=log10_prob + np.where(needs_join, 0.0, log10_remaining),
        )
