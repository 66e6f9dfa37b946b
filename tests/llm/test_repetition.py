"""Tests for suffix arrays and the intra-document repetition metrics built on them."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import jobs, statements
from shelfcast.llm.repetition import score_repetition
from shelfcast.llm.suffix_arrays import suffix_array, suffix_array_with_lcp
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, random_text, split_words
from tests.support import assert_same_rows, run_sql, collect_tuples


def repeated_word_positions(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {start + offset for start in starts for offset in range(length)}


def expected_repetition_metrics(text):
    words = split_words(text or "")
    repeat_positions = repeated_word_positions(words, 5)
    longest_repeat = 4
    while repeated_word_positions(words, longest_repeat + 1):
        longest_repeat += 1
    repeat_chars = sum(len(words[pos]) for pos in repeat_positions)
    return (
        len(words),
        sum(map(len, words)),
        len(repeat_positions),
        repeat_chars,
        longest_repeat if repeat_positions else 0,
    )


@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_and_lcp_match_naive_sort(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffixes, lcp = suffix_array_with_lcp(np.array(symbols))
    assert suffixes.tolist() == suffix_array(np.array(symbols)).tolist() == expected
    prefixes = [
        os.path.commonprefix([symbols[a:], symbols[b:]]) for a, b in pairwise(expected)
    ]
    assert lcp.tolist() == [0, *map(len, prefixes)]


def test_scores_edge_case_and_random_rows_independently(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(n % 50, rng.randint(0, 60), 4)) for n in range(100, 250)
    ] + EDGE_CASE_ROWS
    columns = [
        "n_words",
        "word_chars",
        "n_repeat_words",
        "repeat_chars",
        "longest_repeat",
    ]
    scores_df = score_repetition(
        make_documents(spark, rows), carry=["doc_id", "n_words"]
    )
    expected = Counter((row[0], *expected_repetition_metrics(row[1])) for row in rows)
    assert Counter(collect_tuples(scores_df, "doc_id", *columns)) == expected
    assert score_repetition(make_documents(spark, [])).isEmpty()


def test_spans_use_code_point_offsets_and_either_threshold_rejects_document(spark):
    filler = " ".join(map(str, range(100, 130)))
    texts = {
        1: f"é b - é b {filler}",
        2: "a b a b",
        3: f"a b c - a b c {filler}",
        4: None,
    }
    scores_df = score_repetition(
        make_documents(spark, texts), min_words=2, max_repeat_words=2
    )
    assert collect_tuples(scores_df, "doc_id", "spans", "kept") == [
        (1, [(0, 3), (6, 9)], True),
        (2, [(0, 7)], False),
        (3, [(0, 5), (8, 13)], False),
        (4, [], True),
    ]


def test_job_matches_reference_sql_and_rejects_base_filter_failures(
    spark, data, tmp_path
):
    edge_cases = [
        *EDGE_CASE_ROWS[:7],
        (9, "a|b\n \n \na|b\na|b\r\n<x>"),
        (10, "go " * 6),
    ]
    make_documents(spark, edge_cases).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in [data, str(tmp_path)]:
        scores_df = jobs.repetition_verdicts(spark, data_dir)
        expected = run_sql(data_dir, statements.TEXT_MEASURES_SQL)
        assert_same_rows(scores_df.select(expected.column_names), expected)
        assert scores_df.filter("kept AND base_failed").isEmpty()
