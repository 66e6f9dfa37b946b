"""Tests for best-fit packing into sequences of multiple lengths."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.packing import (
    assemble_sequences,
    attention_costs,
    pack_best_fit,
    pack_sequences,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, to_pandas, collect_tuples

ITEM_SCHEMA = "doc_id long, n_tokens long"
# The middle sequence length has the lowest cost per token.
COSTS = {4: 6.0, 8: 9.0, 16: 20.0}


def test_best_fit_selects_tightest_bin_across_capacities():
    assert pack_best_fit([11, 6, 2, 2], COSTS) == [
        (0, 16, 0),
        (1, 8, 0),
        (1, 8, 6),
        (0, 16, 11),
    ]


def test_best_fit_opens_cheapest_bin_and_shrinks_to_fit():
    assert pack_best_fit([3, 3, 3], COSTS) == [(0, 8, 0), (0, 8, 3), (1, 4, 0)]
    assert pack_best_fit([6, 6, 6], {6: 9.0, 10: 10.0}) == [
        (0, 6, 0),
        (1, 6, 0),
        (2, 6, 0),
    ]
    assert pack_best_fit([6, 4], {6: 9.0, 10: 10.0}) == [(0, 10, 0), (0, 10, 6)]


@given(st.lists(st.integers(1, 16)))
def test_chunks_are_contiguous_and_bins_use_smallest_sufficient_capacity(lengths):
    lengths = sorted(lengths, reverse=True)
    loads = Counter()
    capacities = {}
    for length, (bin_id, capacity, offset) in zip(
        lengths, pack_best_fit(lengths, COSTS), strict=True
    ):
        assert offset == loads[bin_id]
        loads[bin_id] += length
        capacities[bin_id] = capacity
    assert capacities == {
        n: min(size for size in COSTS if size >= load) for n, load in loads.items()
    }


def test_packs_edge_case_rows_once_and_splits_only_oversized_items(spark):
    rows = [(1, 35), (2, 5), (2, 5), (None, 3), (3, 0), (4, None), (5, -1), (6, 16)]
    packed_df = pack_sequences(
        with_conflicting_columns(make_df(spark, ITEM_SCHEMA, rows)), COSTS
    )
    expected = [
        (None, 0, 3),
        (1, 0, 16),
        (1, 16, 16),
        (1, 32, 3),
        (2, 0, 5),
        (2, 0, 5),
        (6, 0, 16),
    ]
    assert collect_tuples(packed_df, "doc_id", "start", "length") == expected
    assert (
        sum(dict(collect_tuples(packed_df, "sequence_id", "capacity")).values()) == 64
    )
    assert pack_sequences(make_df(spark, ITEM_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_sequences(make_df(spark, ITEM_SCHEMA, []), {})


def test_sequences_preserve_all_tokens_and_follow_sort_order(spark):
    rng = random.Random(1)
    ids_by_doc = {
        n: [1000 * n + k for k in range(rng.randint(1, 20))] for n in range(1, 200)
    }
    rows = [(n, len(ids), ids, -n) for n, ids in ids_by_doc.items()]
    tokens_df = make_df(spark, f"{ITEM_SCHEMA}, ids array<int>, due int", rows)
    sequences = assemble_sequences(
        pack_sequences(tokens_df, COSTS, ["due"], window=20), tokens_df, pad_id=-1
    ).collect()
    actual = sorted(token for row in sequences for token in row.ids if token != -1)
    assert actual == [token for ids in ids_by_doc.values() for token in ids]
    min_doc_id = 200
    for row in sorted(sequences):
        assert row.ids[sum(row.lengths) :] == [-1] * (row.capacity - sum(row.lengths))
        assert (
            row.ids[0] // 1000 == row.doc_ids[0] and max(row.doc_ids) < min_doc_id + 20
        )
        min_doc_id = min(min_doc_id, *row.doc_ids)


def test_job_has_low_padding_and_costs_less_than_max_length_packing(spark, data):
    packed_pdf = to_pandas(jobs.packed_sequences(spark, data))
    capacities = packed_pdf.groupby("sequence_id").capacity.first()
    costs = attention_costs()
    assert (
        packed_pdf.doc_id.nunique() == jobs.read_table(spark, data, "documents").count()
    )
    assert packed_pdf.length.sum() > 0.99 * capacities.sum()
    assert capacities.map(costs).sum() < packed_pdf.length.sum() / 8192 * costs[8192]
