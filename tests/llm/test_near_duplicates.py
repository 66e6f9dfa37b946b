"""Tests for min-max hash estimates, and for near-duplicate clusters against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import jobs, near_duplicates, statements
from shelfcast.llm.minmax_hashing import Banding, ShingleSets
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, run_sql, collect_tuples


def brute_force_duplicates(texts, width, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower_case=True)
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= threshold * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged_ids = {components[left_id], components[right_id]}
            components |= {
                doc_id: min(merged_ids)
                for doc_id in components
                if components[doc_id] in merged_ids
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(shingles)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_min_and_max_hashes_are_unbiased_and_together_halve_variance():
    # Each pair of texts shares 4 of 8 distinct words, for a Jaccard similarity of 0.5.
    texts = [
        " ".join(f"{n // 2}:{w + n % 2 * 2}" for w in range(6)) for n in range(4000)
    ]
    signatures = ShingleSets.of(Texts.of(pa.array(texts)), 1).signatures(16)
    matches = signatures[::2] == signatures[1::2]
    min_estimates = matches[:, :16].mean(axis=1)
    max_estimates = matches[:, 16:].mean(axis=1)
    assert [min_estimates.mean(), max_estimates.mean()] == pytest.approx(
        [0.5, 0.5], abs=0.015
    )
    assert np.var(matches.mean(axis=1)) < np.var(min_estimates) / 2


def test_banding_maximizes_rows_per_band_within_false_negative_limit():
    assert [
        Banding.for_threshold(threshold, 128, 1e-5).rows for threshold in (0.8, 0.85)
    ] == [6, 7]
    with pytest.raises(ValueError, match="too few"):
        Banding.for_threshold(0.1, 4, 1e-5)


def test_handles_edge_case_rows_short_texts_and_threshold_boundary(spark):
    words = [f"t{n}" for n in range(23)]
    extra_texts = {
        10: "one",
        11: "ONE ",
        12: "one one",
        13: "Ä",
        14: "ä",
        15: "one\tone\n",
    }
    extra_texts |= {
        20: " ".join(words[:19]),
        21: " ".join(words[:22]),
        22: " ".join(words[4:22]),
    }
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, *extra_texts.items()])
    expected = brute_force_duplicates(
        EDGE_CASE_TEXTS | extra_texts, 3, Fraction(85, 100)
    )
    assert {(21, 20, 20, False), (22, 16, 22, True), (1, 0, 1, True)} < set(expected)
    assert collect_tuples(find_near_duplicates(docs_df, 3, 0.85)) == expected
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("block_bytes", [3000, 2**22])
def test_transitive_duplicates_and_near_misses_match_brute_force(spark, block_bytes):
    rng = random.Random(5)
    variants = [
        apply_random_edits(random_text(1, 120, 10**6), rng.randint(0, 4), rng)
        for _ in range(70)
    ]
    chain = [random_text(2, 120, 10**6)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    boilerplate = [
        f"{random_text(3, 100, 10**6)} {random_text(n, 8 + n % 12, 10**6)}"
        for n in range(10, 50)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), 141), variants + chain + boilerplate))
    components_df = find_near_duplicates(
        make_documents(spark, texts), block_bytes=block_bytes
    )
    assert collect_tuples(components_df) == brute_force_duplicates(
        texts, 5, Fraction(4, 5)
    )


def test_large_cluster_is_resolved_without_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_touching_blocks")
    texts = {n: f"{random_text(1, 200, 10**6)} copy{n // 2}" for n in range(1200)}
    components_df = find_near_duplicates(
        make_documents(spark, texts), block_bytes=40_000
    )
    assert collect_tuples(components_df.groupBy("component_id").count()) == [(0, 1200)]


def test_near_duplicate_components_job_matches_reference_sql(spark, data):
    expected = run_sql(data, statements.NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_rows(jobs.near_duplicate_components(spark, data), expected)
