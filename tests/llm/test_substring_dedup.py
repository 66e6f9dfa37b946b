"""Tests comparing BWT merging with a full suffix sort and deduplication with a brute-force scan."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import bwt, jobs
from shelfcast.llm.anchors import Anchors
from shelfcast.llm.substring_dedup import (
    MAX_ROUTE_BYTES,
    _find_duplicate_spans,
    deduplicate_substrings,
)
from shelfcast.llm.texts import Texts
from shelfcast.sources.scratch import Scratch
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    sample_texts,
)
from tests.support import sample_data, collect_tuples


def brute_force_dedup(texts, length):
    """Return each document's id, size in bytes, removed spans and retained bytes."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data, spans = text.encode(), []
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
            seen.add(data[start : start + length])
        kept_bytes = bytearray(data)
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        rows.append((doc_id, len(data), spans, bytes(kept_bytes)))
    return rows


def run_dedup(docs_df, length, **options):
    deduped_df = deduplicate_substrings(docs_df, length, **options)
    return collect_tuples(deduped_df, "doc_id", "n_bytes", "spans", "kept_bytes")


@given(st.lists(st.lists(st.integers(10, 11), max_size=30), min_size=1, max_size=5))
def test_bwt_merge_order_and_lcp_match_full_suffix_sort(texts):
    shards, symbols = [], []
    for sentinel, text in enumerate(texts):
        positions = len(symbols) + np.arange(len(text) + 1)
        shards.append(bwt.transform(np.array([*text, sentinel]), positions))
        symbols += [*text, sentinel]
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    prefixes = [
        os.path.commonprefix([symbols[a:], symbols[b:]])
        for a, b in zip(order, order[1:])
    ]
    merged, lcp = bwt.merge(shards, 40)
    assert merged.positions.tolist() == order
    assert lcp.tolist() == [0, *map(len, prefixes)]
    # The sentinel preceding a text depends on the sharding, so normalize all sentinels to 9.
    assert np.maximum(merged.symbols, 9).tolist() == [
        max(symbols[pos - 1], 9) for pos in order
    ]
    assert bwt.merge(shards, 3)[1].tolist() == np.minimum(lcp, 3).tolist()


@given(
    st.lists(st.text("ab", min_size=12, max_size=40), min_size=1), st.integers(1, 12)
)
def test_duplicate_windows_share_an_anchor_with_multiple_occurrences(texts, width):
    batch = Texts.of(pa.array(texts))
    anchors = Anchors(batch, 12, width)
    data = batch.data.tobytes()
    seen = {}
    occurrences = anchors.places()[1].tolist()
    assert anchors.runs()[1].sum() == sum(len(text) - 11 for text in texts)
    for run_start, n_windows, anchor in zip(*anchors.runs()):
        for window in (
            data[start : start + 12]
            for start in range(run_start, run_start + n_windows)
        ):
            assert window not in seen or (
                seen[window] == anchor and occurrences.count(anchor) > 1
            )
            seen[window] = anchor


def test_dedup_handles_edge_cases_and_duplicates_spanning_chunks(spark):
    shifted = {20: "shift " + LONG_TEXT[5:70_000] + " edit " + LONG_TEXT[70_000:]}
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, *shifted.items()])
    assert run_dedup(docs_df, 100) == brute_force_dedup(EDGE_CASE_TEXTS | shifted, 100)


@pytest.mark.parametrize(
    ("length", "max_route_bytes"), [(1, 10**6), (12, 10**6), (40, 300)]
)
def test_deduplicates_passages_in_varied_contexts_regardless_of_route_size(
    spark, length, max_route_bytes
):
    rng = random.Random(length)
    passages = [random_text(n, n, 30) for n in range(3, 16)] + ["ab" * 30, "a" * 45]
    texts = {
        n: " ".join(rng.choices(passages, k=rng.randint(0, 6))) for n in range(-40, 120)
    }
    actual = run_dedup(
        make_documents(spark, texts), length, max_route_bytes=max_route_bytes
    )
    assert actual == brute_force_dedup(texts, length)


def test_frequent_passage_segments_merge_into_one_span_per_duplicate(spark):
    docs_df = make_documents(spark, dict.fromkeys(range(300), random_text(1, 600)))
    docs_df = docs_df.selectExpr("doc_id", "CAST(text AS binary) AS text")
    with Scratch(spark) as scratch:
        spans_df = _find_duplicate_spans(docs_df, 100, MAX_ROUTE_BYTES, scratch)
        assert spans_df.filter("doc_id > 0").count() < 310


def test_drops_partial_utf8_characters_from_text_and_handles_empty_input(spark):
    docs_df = make_documents(spark, [(1, "passageä", "de"), (2, "1 passageö 2", None)])
    deduped_df = deduplicate_substrings(docs_df, 7, carry=["lang", "spans"])
    assert collect_tuples(deduped_df, "doc_id", "kept_bytes", "text", "lang")[1] == (
        2,
        b"1 \xb6 2",
        "1  2",
        None,
    )
    assert deduplicate_substrings(make_documents(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark):
    data_dir = sample_data("sf0.001")
    assert collect_tuples(jobs.repeated_passage_report(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(
            sample_texts(data_dir), 100
        )
    ]
