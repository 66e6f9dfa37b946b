"""Tests for Kneser-Ney scoring against a recursive reference model, and perplexity filtering."""

import math
from collections import Counter, defaultdict
from functools import cache

import pandas as pd
import pytest

from shelfcast.llm import jobs, kneser_ney, ngram_shards
from shelfcast.llm.kneser_ney import discounts, train_kneser_ney
from shelfcast.llm.quality import score_quality
from shelfcast.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    split_words,
)
from tests.support import make_df, override_settings, to_pandas, collect_tuples

START, END = " start", " end"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order, self.probability = order, cache(self._probability)
        raw_counts = Counter(
            g[start:]
            for text in texts
            for g in self.grams(text)
            for start in range(len(g))
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, count in raw_counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram), adjusted_count] += 1
        self.discounts = [
            [0, *discounts(*(counts_of_counts[length, n] for n in range(1, 5)))]
            for length in range(1, order + 1)
        ]

    def grams(self, text):
        tokens = (START, *split_words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def _probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        order_discounts = self.discounts[len(ngram) - 1]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(order_discounts[min(n, 3)] for n in counts.values())
        return (
            count - order_discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_discounts_use_counts_of_counts_or_fall_back_to_defaults():
    assert discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert discounts(9, 0, 0, 0) == discounts(100, 1, 50, 1) == [0.5, 1, 1.5]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_on_edge_cases(spark, order):
    train_texts = {
        1: random_text(1, 900, 60),
        2: random_text(2, 900, 60),
        3: "",
        4: "w1",
        5: "w1",
        6: "日本語 w2",
    }
    reference = ReferenceNgramModel(train_texts.values(), order)
    vocabulary = [*reference.followers[()], "unknown"]
    context = ("w1", "w2", "w1")[: order - 1]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)
    scores_df = train_kneser_ney(make_documents(spark, train_texts), order).score(
        make_documents(spark, EDGE_CASE_ROWS)
    )
    expected = {
        doc_id: reference.score(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert collect_by_id(scores_df, "log10_prob") == pytest.approx(expected)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_are_unchanged_by_slicing_hot_contexts_and_vocabulary_join(
    spark, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "MIN_SLICE_BYTES", 1)
    monkeypatch.setattr(kneser_ney, "MAX_SCORING_SLICES", 2)
    monkeypatch.setattr(ngram_shards, "HOT_OCCURRENCES", 8)
    train_texts = {1: random_text(1, 900, 60), 2: random_text(2, 900, 60), 3: ""}
    train_texts |= {n: "w1 w2" for n in range(10, 20)}
    texts = {**train_texts, 5: random_text(3, 900, 80)}
    reference = ReferenceNgramModel(train_texts.values(), order)
    model = train_kneser_ney(make_documents(spark, train_texts), order)
    scores_df = model.score(make_documents(spark, texts), max_broadcast=10)
    expected = {doc_id: reference.score(text) for doc_id, text in texts.items()}
    assert collect_by_id(scores_df, "log10_prob") == pytest.approx(expected, rel=1e-10)
    ngrams = [
        ngram[start:]
        for ngram in reference.grams(texts[5])
        for start in range(len(ngram))
    ]
    n_known = sum(
        ngram[-1] in reference.followers.get(ngram[:-1], ()) for ngram in ngrams
    )
    assert collect_by_id(scores_df, "n_known")[5] == n_known


@pytest.fixture
def parcels(monkeypatch):
    """Capture each batch's shard and size for every step that shuffles n-grams or their results."""
    batch_dfs = []
    original_map_partitions = ngram_shards.map_partitions

    def map_partitions_spy(*args):
        df = original_map_partitions(*args)
        if "shard" in df.columns:
            batch_dfs.append(df.selectExpr("shard", "length(rows) AS size"))
        return df

    monkeypatch.setattr(ngram_shards, "map_partitions", map_partitions_spy)
    return batch_dfs


def test_batch_count_depends_on_text_size_not_shuffle_partitions(
    spark, monkeypatch, parcels
):
    cores = spark.sparkContext.defaultParallelism
    text = random_text(1, 5000, 3000)
    docs_df = make_documents(spark, {1: text})
    with override_settings(spark, {"spark.sql.shuffle.partitions": str(8 * cores)}):
        model = train_kneser_ney(docs_df)
    assert parcels[0].count() <= cores and parcels[1].count() <= cores**2
    monkeypatch.setattr(ngram_shards, "SHARD_BYTES", len(text) // cores + 1)
    model.score(docs_df)
    lookup_batches = to_pandas(parcels[-2])
    assert cores < len(lookup_batches) <= 2 * cores
    # Each record holds three word ids and a document id, at eight bytes each.
    assert lookup_batches["size"].sum() == 32 * (len(split_words(text)) + 1)


def test_frequent_word_does_not_skew_slices(spark, monkeypatch, parcels):
    monkeypatch.setattr(kneser_ney, "MIN_SLICE_BYTES", 1)
    monkeypatch.setattr(ngram_shards, "_PROBE_HITS", ngram_shards.HOT_OCCURRENCES)
    train_kneser_ney(
        make_documents(spark, {1: " ".join(f"the a{n} b{n}" for n in range(1000))})
    )
    min_bytes, max_bytes = sorted(to_pandas(df)["size"].sum() for df in parcels[::2])
    assert max_bytes < 1.05 * min_bytes


def test_model_does_not_materialize_one_row_per_ngram(spark):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    train_kneser_ney(
        make_documents(spark, {1: random_text(1, 5000, 60)}), 3, materialize_spy
    )
    assert sum(df.count() for df in materialized_dfs) < 100


def test_applies_per_language_thresholds_and_handles_edge_cases(spark):
    small_vocab_rows = [(100 + n, random_text(n, 150, 8), "plain") for n in range(30)]
    large_vocab_rows = [(200 + n, random_text(n, 150, 3000), None) for n in range(30)]
    # Synthetic data: the same large-vocabulary text under each language, plus a noise document.
    eval_rows = [
        (10, random_text(99, 150, 3000), None),
        (11, random_text(99, 150, 3000), "plain"),
    ]
    eval_rows += [(12, " ".join(f"#{n}!" for n in range(50)), None)]
    trusted_ids = [row[0] for row in small_vocab_rows + large_vocab_rows] * 2 + [
        None,
        999,
    ]
    docs_df = make_documents(
        spark, small_vocab_rows + large_vocab_rows + eval_rows + EDGE_CASE_ROWS
    )
    scores = score_quality(
        docs_df,
        make_df(spark, "doc_id long", zip(trusted_ids)),
        quantile=1,
        tolerance=1.2,
    )
    scores = to_pandas(scores).set_index("doc_id", verify_integrity=True)
    assert len(scores) == 63 + len(EDGE_CASE_TEXTS)
    assert sorted(scores.index[~scores.kept]) == [0, 1, 2, 3, 11, 12]
    assert scores[scores.lang.isin(["en", "de"])].max_perplexity.isna().all()
    max_trusted_perplexity = scores.perplexity[
        [row[0] for row in small_vocab_rows]
    ].max()
    assert scores.max_perplexity[11] == pytest.approx(
        1.2 * max_trusted_perplexity, rel=0.003
    )


def test_all_trusted_documents_contribute_to_training_and_threshold(spark):
    texts = {n: random_text(n, 60, 40) for n in range(16)}
    docs_df = make_documents(spark, texts)
    folds = collect_by_id(
        docs_df.selectExpr("doc_id", "pmod(xxhash64(text), 2) AS fold"), "fold"
    )
    models = [
        ReferenceNgramModel([texts[n] for n in range(13) if folds[n] != fold], 2)
        for fold in (0, 1)
    ]
    expected = {
        n: 10 ** (-models[folds[n]].score(text) / (len(split_words(text)) + 1))
        for n, text in texts.items()
    }
    scores_df = score_quality(
        docs_df, docs_df.where("doc_id < 13"), order=2, quantile=0.5, tolerance=1
    )
    assert collect_by_id(scores_df, "perplexity") == pytest.approx(expected)
    median = sorted(expected[n] for n in range(13))[6]
    assert scores_df.first().max_perplexity == pytest.approx(median, rel=0.003)


def test_single_trusted_document_sets_no_threshold(spark):
    docs_df = make_documents(spark, {n: random_text(n, 60, 40) for n in range(8)})
    scores_df = score_quality(docs_df, docs_df.where("doc_id = 0"), order=1)
    assert set(collect_tuples(scores_df, "max_perplexity", "kept")) == {(None, True)}


def test_respects_max_training_bytes_and_handles_empty_input(spark):
    docs_df = make_documents(spark, {n: random_text(n, 100) for n in range(8)})
    untrained_scores_df = score_quality(
        docs_df, docs_df, order=1, max_training_bytes=100
    )
    assert set(collect_tuples(untrained_scores_df, "perplexity", "kept")) == {
        (1.0, True)
    }
    assert score_quality(docs_df.limit(0), docs_df, order=1).isEmpty()


def test_job_keeps_high_quality_and_rejects_most_low_quality_documents(spark, data):
    scores_pdf = to_pandas(jobs.perplexity_verdicts(spark, data))
    labeled_pdf = scores_pdf.merge(pd.read_parquet(f"{data}/labels.parquet"))
    bad_keep_rate, good_keep_rate = labeled_pdf.groupby("quality").kept.mean()
    assert bad_keep_rate < 0.4 and good_keep_rate > 0.99
    # Toxic documents are well-formed prose held out from both training and threshold calibration.
    assert labeled_pdf.query("quality == 1 and toxic == 1").kept.mean() > 0.95
