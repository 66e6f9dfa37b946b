"""Tests comparing table-based PPM code lengths with a byte-by-byte reference coder."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from shelfcast.llm import jobs, statements
from shelfcast.llm.ppm import code_lengths, train_ppm
from shelfcast.llm.unigrams import train_unigrams
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    sample_texts,
)
from tests.support import assert_same_rows, collect_rounded, run_sql

START, END = "start", "end"


class ReferencePPM:
    def __init__(self, texts, order, method):
        self.order = order
        self.method = method
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def events(self, text):
        symbols = (*[START] * self.order, *text.encode(), END)
        return [
            (symbols[i - self.order : i], symbols[i])
            for i in range(self.order, len(symbols))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                escape_count = {"A": 1, "C": len(counts), "D": len(counts) / 2}[
                    self.method
                ]
                discount = 0.5 if self.method == "D" else 0
                adjusted_counts = {
                    byte: n - discount
                    for byte, n in counts.items()
                    if byte not in excluded
                }
                total = sum(adjusted_counts.values()) + escape_count
                if symbol in adjusted_counts:
                    return escape_prob * adjusted_counts[symbol] / total
                escape_prob, excluded = (
                    escape_prob * escape_count / total,
                    excluded | set(counts),
                )
        return escape_prob / (256 - len(excluded))

    def bits(self, text):
        event_counts = Counter(self.events(text))
        return -sum(
            n * math.log2(self.probability(*event)) for event, n in event_counts.items()
        )


def test_reference_probabilities_sum_to_one_and_match_worked_example():
    reference = ReferencePPM(["abracadabra"], 2, "C")
    assert sum(
        reference.probability(tuple(b"ra"), s) for s in [*range(255), END]
    ) == pytest.approx(1)
    # Context "ra" is followed by c and END. Excluding those, "a" is followed by b, b and d.
    assert reference.probability(tuple(b"ra"), ord("d")) == pytest.approx(
        2 / 4 * 1 / (3 + 4)
    )


@pytest.mark.parametrize(("order", "method"), [(5, "D"), (2, "C"), (0, "A")])
def test_code_lengths_match_reference_on_edge_cases(spark, order, method):
    train_texts = {
        1: random_text(7, 400),
        2: "",
        3: "äö 日本語 xxxxxxx",
        4: random_text(7, 400),
        5: "ab",
    }
    model = train_ppm(make_documents(spark, train_texts), order, method)
    reference = ReferencePPM(train_texts.values(), order, method)
    expected = {
        doc_id: reference.bits(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    lengths_df = code_lengths(model, make_documents(spark, EDGE_CASE_ROWS))
    assert collect_by_id(lengths_df, "code_bits") == pytest.approx(expected)


def test_scores_are_independent_of_broadcast_limit(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    model = train_ppm(docs_df, 3)
    reference = ReferencePPM(EDGE_CASE_TEXTS.values(), 3, "D")
    expected = {
        doc_id: -reference.bits(text) * math.log10(2)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    for max_broadcast in [0, 200]:
        assert collect_by_id(
            model.score(docs_df, max_broadcast), "log10_prob"
        ) == pytest.approx(expected)


def test_untrained_model_uses_eight_bits_per_symbol(spark):
    empty_df = make_documents(spark, [])
    model = train_ppm(empty_df)
    lengths_df = code_lengths(model, make_documents(spark, {1: "abc", 2: None}))
    assert collect_rounded(lengths_df, "n_bytes", "code_bits", "bits_per_symbol") == [
        (0, 8, 8),
        (3, 32, 8),
    ]
    assert code_lengths(model, empty_df).isEmpty()
    with pytest.raises(ValueError, match="order"):
        train_ppm(empty_df, 7)


def test_unigram_model_uses_add_one_smoothing_and_counts_end_token(spark):
    model = train_unigrams(make_documents(spark, {1: "A a Ä", 2: None}))
    scores_df = model.score(make_documents(spark, {1: "a ä"}))
    assert model.train_tokens == 5
    assert collect_rounded(scores_df) == [
        (1, 3, 2, round(math.log10(3 / 9 * 1 / 9 * 3 / 9), 6))
    ]


def test_job_scores_all_documents_and_compresses_held_out_text(spark, data):
    scores = jobs.compression_scores(spark, data).toArrow()
    train_ids = [
        doc_id for doc_id in sample_texts(data) if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    training_cte = f"WITH training AS (SELECT unnest({train_ids}) AS doc_id)"
    expected = run_sql(
        data, f"{training_cte} FROM ({statements.WORD_MODEL_SCORES_SQL})"
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    scores = scores.to_pandas()
    assert set(scores.doc_id[~scores.held_out]) == set(train_ids)
    train_median, held_out_median = scores.groupby("held_out").bits_per_symbol.median()
    assert train_median < held_out_median < 3
