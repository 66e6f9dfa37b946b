"""Test basket features against hand-computed values and co-purchase mining against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from shelfcast import schemas
from shelfcast.models.itemsets import find_frequent_itemsets
from shelfcast.operators import affinity, baskets
from shelfcast.operators.components import connected_components
from shelfcast.sources.scratch import materialize
from tests.support import make_df, collect_rounded, collect_tuples


def test_weekly_product_aggregates_and_features(spark):
    history = [
        (1, None, 1, 0),
        (2, 6.0, 2, 1),
        (4, 8.0, 3, 1),
        (5, 5.0, 1, 1),
        (9, 3.0, 4, 1),
    ]
    orders = [(n, 1, "prior", n, 0, 0, days) for n, days, _, _ in history] + [
        (10, 1, "train", 10)
    ]
    lines = [(n, 7, pos, reorder) for n, _, pos, reorder in history] + [
        (10, 7, 1, 1),
        (1, 8, 2, 0),
    ]
    base = baskets.product_week_base(
        make_df(spark, schemas.ORDERS, orders),
        make_df(spark, schemas.ORDER_LINES, lines),
        make_df(spark, schemas.PRODUCTS, [(7, "tea", 2, 3)]),
    )
    assert collect_rounded(base) == [
        (0, 7, 3, 2, 3, 2, 3, 2, 7),
        (1, 7, 3, 2, 1, 1, 1, 1, 5),
        (2, 7, 3, 2, 1, 1, 1, 4, 3),
    ]
    columns = [
        "week_id",
        "lag_1_units",
        "lag_2_units",
        "rolling_4w_mean",
        "rolling_4w_std",
    ]
    assert collect_rounded(baskets.build_product_features(base), *columns) == [
        (1, 3, None, 3, 0),
        (2, 1, 3, 2, 1.414214),
    ]


def make_order_lines(spark, orders):
    rows = [
        (order_id, product)
        for order_id, basket in enumerate(orders)
        for product in basket
    ]
    return make_df(
        spark, schemas.ORDER_LINES, [*rows, *rows[::5], (None, 1), (len(orders), None)]
    )


def count_itemsets(orders, size):
    return Counter(
        itemset for basket in orders for itemset in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize(
    ("min_orders", "block_size"), [(1, 4), (3, 4), (6, 8), (3, 100)]
)
def test_pair_counts_match_brute_force_for_any_block_size(
    spark, min_orders, block_size
):
    rng = random.Random(min_orders)
    orders = [
        rng.sample(range(-5, 45), rng.choice([1, 2, 3, 9, 30])) for _ in range(50)
    ]
    actual = affinity.pair_counts(
        make_order_lines(spark, orders), min_orders, block_size
    )
    expected = [
        (*pair, n) for pair, n in count_itemsets(orders, 2).items() if n >= min_orders
    ]
    assert collect_tuples(actual, "product_a", "product_b", "pair_orders") == sorted(
        expected
    )


def test_full_catalog_basket_is_counted_without_enumerating_pairs(spark):
    """Order -1 has 5 billion pairs, so enumerating them would hang the test."""
    two_item_orders = spark.range(1_000_000).selectExpr(
        "id div 2 order_id", "id % 100000 product_id"
    )
    full_catalog_order = spark.range(100_000).selectExpr(
        "-1L order_id", "id product_id"
    )
    pairs = affinity.pair_affinity(two_item_orders.union(full_catalog_order))
    assert collect_tuples(pairs.groupBy("pair_orders", "orders_a").count()) == [
        (11, 11, 50_000)
    ]


def test_large_overlapping_baskets_prune_infrequent_pairs_before_materializing(
    spark, monkeypatch
):
    """Each product is in 10 of 12 baskets, so a frequent pair must be absent from the same two."""
    excluded = list(combinations(range(12), 2))
    orders = [
        [n for n in range(660) if order not in excluded[n % 66]] for order in range(12)
    ]
    materialized = []

    def spy_materialize(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(affinity, "materialize", spy_materialize)
    pairs = affinity.pair_affinity(make_order_lines(spark, orders))
    assert collect_tuples(pairs.groupBy("pair_orders").count()) == [(10, 66 * 45)]
    assert materialized[-1].count() == 66 * 45


def test_frequent_itemsets_match_brute_force_at_min_support(spark):
    rng = random.Random(3)
    orders = [rng.sample(range(7, 14), rng.randint(1, 6)) for _ in range(40)]
    orders += [[100 + n] for n in range(20)]
    counts = sum((count_itemsets(orders, size) for size in range(1, 7)), Counter())
    expected = [
        (",".join(map(str, s)), len(s), n, n / 60) for s, n in counts.items() if n >= 6
    ]
    assert 6 in counts.values()
    assert collect_tuples(
        find_frequent_itemsets(make_order_lines(spark, orders), Fraction(1, 10), 2)
    ) == sorted(expected)


def test_empty_input_returns_no_pairs_itemsets_or_groups(spark):
    for mining_fn in [
        affinity.pair_affinity,
        affinity.copurchase_groups,
        find_frequent_itemsets,
    ]:
        assert mining_fn(make_order_lines(spark, [])).isEmpty()


def test_connected_components_handle_long_paths_and_high_degree_nodes(spark):
    path = random.Random(1).sample(range(1000, 1500), 500)
    edges = [
        *pairwise(path),
        *[(50, neighbor) for neighbor in range(-20, 90)],
        (7000, 2**40),
    ]
    expected = {**dict.fromkeys(path, 1000), **dict.fromkeys(range(-20, 90), -20)}
    actual = connected_components(
        make_df(spark, "one bigint, other bigint", edges + edges[:9])
    )
    assert collect_tuples(actual) == sorted(
        {**expected, 7000: 7000, 2**40: 7000}.items()
    )
