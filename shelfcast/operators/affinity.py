"""Product co-purchase analysis. A *basket* is the set of products in one order.

Counts are exact and include every basket. Pair generation is quadratic in basket size, so only
small baskets are fully expanded into pairs. Large baskets use prefix filtering (Chaudhuri, Ganti
and Kaushik, 2006): a pair that occurs in ``n`` baskets must occur in one that is not among either
product's ``n - 1`` largest. Pair generation therefore skips each product in those baskets, which
are only probed for candidate pairs found elsewhere. A single basket containing the whole catalogue
thus adds one lookup per candidate and generates no pairs.

To handle many overlapping large baskets, each product has a bitmask of the largest baskets that
contain it. Two products' bitmasks give an upper bound on their pair count, so pairs that cannot be
frequent are pruned before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.joins import (
    prepare_skew_join_lookup,
    get_shuffle_partitions,
    union_all,
)
from shelfcast.functions.numeric import zero_if_null, safe_divide
from shelfcast.operators.baskets import PURCHASE_KEY
from shelfcast.operators.components import connected_components
from shelfcast.operators.sequences import top_n_per_key
from shelfcast.sources.scratch import materialize

PAIR_KEY = ["product_a", "product_b"]
MIN_PAIR_ORDERS = 10
MIN_LINK_ORDERS = 20
MIN_LINK_LIFT = 2
BLOCK_SIZE = 256
MAX_BITMASK_BASKETS = 63


def basket_items(lines: DataFrame) -> DataFrame:
    """Deduplicate order lines to one row per order and product, dropping null keys."""
    return lines.select(PURCHASE_KEY).dropna().distinct()


def pair_counts(
    lines: DataFrame, min_orders: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs in at least ``min_orders`` baskets, with pair, product and total counts."""
    items = materialize(basket_items(lines))
    sizes = items.groupBy("order_id").agg(count("*").alias("size"))
    num_baskets, max_size = sizes.agg(count("*"), zero_if_null(F.max("size"))).first()
    product_counts = items.groupBy("product_id").agg(count("*").alias("orders"))
    frequent = materialize(product_counts.filter(col("orders") >= min_orders))
    items = items.join(frequent, "product_id", "left_semi")
    if max_size <= block_size:
        pairs = _count_pairs(_explode_pairs(_collect_baskets(items)))
    else:
        large_baskets = materialize(sizes.filter(col("size") > block_size))
        pairs = _count_with_large_baskets(
            items, frequent, large_baskets, min_orders, block_size
        )
    return (
        pairs.filter(col("pair_orders") >= min_orders)
        .join(frequent.toDF("product_a", "orders_a"), "product_a")
        .join(frequent.toDF("product_b", "orders_b"), "product_b")
        .select(
            *PAIR_KEY,
            "pair_orders",
            "orders_a",
            "orders_b",
            lit(num_baskets).alias("baskets")
        )
    )


def pair_affinity(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Return frequent pairs with their lift and their confidence in both directions."""
    confidence = safe_divide("pair_orders", "orders_a")
    metrics = {
        "confidence_ab": confidence,
        "confidence_ba": safe_divide("pair_orders", "orders_b"),
        "lift": confidence * safe_divide("baskets", "orders_b"),
    }
    return pair_counts(lines, min_orders).withColumns(metrics).drop("baskets")


def copurchase_groups(
    lines: DataFrame, min_orders: int = MIN_LINK_ORDERS, min_lift: int = MIN_LINK_LIFT
) -> DataFrame:
    """Find connected components of frequent high-lift pairs, labelled by minimum product id."""
    observed = col("pair_orders").cast("decimal(19)") * col("baskets")
    expected = col("orders_a").cast("decimal(19)") * col("orders_b")
    high_lift_pairs = pair_counts(lines, min_orders).filter(
        observed >= expected * min_lift
    )
    edges = materialize(high_lift_pairs.select(PAIR_KEY))
    members = connected_components(edges).toDF("product_id", "group_id")
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    degrees = (
        edges.select(explode(array(*PAIR_KEY)).alias("product_id"))
        .groupBy("product_id")
        .agg(count("*").alias("link_count"))
    )
    return members.join(prepare_skew_join_lookup(sizes), "group_id").join(
        degrees, "product_id"
    )


def _count_with_large_baskets(
    items: DataFrame,
    frequent: DataFrame,
    large_baskets: DataFrame,
    min_orders: int,
    block_size: int,
) -> DataFrame:
    """Compute exact counts for all candidate pairs, prefix filtering the ``large_baskets``."""
    small_basket_items = items.join(large_baskets, "order_id", "left_anti")
    large_basket_items = materialize(items.join(large_baskets, "order_id"))
    largest_first = [desc("size"), desc("order_id")]
    skipped_items = materialize(
        top_n_per_key(large_basket_items, ["product_id"], largest_first, min_orders - 1)
    )
    prefix_items = large_basket_items.join(skipped_items, PURCHASE_KEY, "left_anti")
    prefix_items = prefix_items.join(
        _build_product_profiles(large_basket_items, frequent, large_baskets),
        "product_id",
    )
    pair_dfs = [
        _explode_pairs(_collect_baskets(small_basket_items)),
        _generate_candidate_pairs(
            _split_into_blocks(prefix_items, block_size), min_orders
        ),
    ]
    candidates = materialize(_count_pairs(union_all(pair_dfs)))
    skipped_counts = _count_pairs(
        _probe_skipped_items(candidates, skipped_items, large_basket_items)
    )
    totals = candidates.unionByName(skipped_counts).groupBy(PAIR_KEY)
    return totals.agg(F.sum("pair_orders").alias("pair_orders"))


def _probe_skipped_items(
    candidates: DataFrame, skipped_items: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket in which either product was skipped."""
    skipped_orders = skipped_items.groupBy("product_id").agg(collect_list("order_id"))
    skipped_a = coalesce("spared_a", array())
    skipped_b = coalesce("spared_b", array())
    is_a_skipped = array_contains(skipped_a, col("order_id"))
    return (
        candidates.join(
            skipped_orders.toDF("product_a", "spared_a"), "product_a", "left"
        )
        .join(skipped_orders.toDF("product_b", "spared_b"), "product_b", "left")
        .withColumn("order_id", explode(array_union(skipped_a, skipped_b)))
        .withColumn(
            "product_id",
            when(is_a_skipped, col("product_b")).otherwise(col("product_a")),
        )
        .join(large_basket_items, PURCHASE_KEY, "left_semi")
    )


def _build_product_profiles(
    large_basket_items: DataFrame, frequent: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Build each product's largest-basket bitmask (``marks``) and count its ``other`` baskets."""
    top_baskets = top_n_per_key(
        large_baskets, [], [desc("size"), desc("order_id")], MAX_BITMASK_BASKETS
    )
    bitmasks = large_basket_items.join(
        top_baskets.select("order_id", "rank_no"), "order_id", "left"
    )
    bitmasks = bitmasks.groupBy("product_id").agg(
        zero_if_null(bit_or(expr("shiftleft(1L, rank_no - 1)"))).alias("marks")
    )
    other_count = (col("orders") - bit_count("marks")).alias("other")
    profile = struct("product_id", "marks", other_count).alias("profile")
    return bitmasks.join(frequent, "product_id").select("product_id", profile)


def _collect_baskets(items: DataFrame) -> DataFrame:
    products = sort_array(collect_list("product_id")).alias("products")
    return items.groupBy("order_id").agg(products)


def _split_into_blocks(items: DataFrame, block_size: int) -> DataFrame:
    """Hash each basket's product profiles into blocks of up to roughly ``block_size``."""
    bucketed_items = items.withColumn(
        "blocks", ceil(col("size") / block_size)
    ).withColumn("block", pmod(xxhash64("product_id"), "blocks"))
    blocks = bucketed_items.groupBy("order_id", "blocks", "block")
    return materialize(blocks.agg(collect_list("profile").alias("products")))


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    remaining_products = F.slice("products", col("place") + 2, size("products"))
    exploded_df = baskets.select(
        "products", posexplode("products").alias("place", "product_a")
    )
    return exploded_df.select(
        "product_a", explode(remaining_products).alias("product_b")
    )


def _generate_candidate_pairs(blocks: DataFrame, min_orders: int) -> DataFrame:
    """Generate potentially frequent pairs with a distributed self-join of each basket's blocks."""
    replicated = blocks.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    lower = replicated.filter("block <= partner").select(
        "order_id", "block", "partner", "products"
    )
    upper = replicated.filter("block >= partner").select(
        "order_id", "partner", "block", "products"
    )
    join_keys = ["order_id", "lower", "upper"]
    id_cols = ["one.product_id", "two.product_id"]
    max_count = expr("bit_count(one.marks & two.marks) + least(one.other, two.other)")
    return (
        lower.toDF(*join_keys, "ones")
        .join(upper.toDF(*join_keys, "twos"), join_keys)
        .repartition(get_shuffle_partitions(blocks))
        .withColumn("one", explode("ones"))
        .withColumn("two", explode("twos"))
        .filter(
            (max_count >= min_orders)
            & expr("lower < upper OR one.product_id < two.product_id")
        )
        .select(least(*id_cols), greatest(*id_cols))
        .toDF(*PAIR_KEY)
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(PAIR_KEY).agg(count("*").alias("pair_orders"))
