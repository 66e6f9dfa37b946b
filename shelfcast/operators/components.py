"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from shelfcast.functions.joins import prepare_skew_join_lookup
from shelfcast.sources.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component`` (minimum reachable node).

    Each iteration connects nodes to their minimum neighbours, roughly halving path lengths, until
    every component is a star. Neighbours are aggregated rather than collected, so high-degree
    nodes are safe. Each iteration is checkpointed, so executor loss recomputes at most one.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("other")
    ).filter("node != other")
    with Scratch(edges.sparkSession) as scratch:
        oriented_edges = scratch.keep(oriented_edges.distinct())
        while not _is_star_forest(oriented_edges):
            oriented_edges = scratch.keep(_small_star(_large_star(oriented_edges)))
        roots = oriented_edges.select("other", "other").distinct()
        return materialize(oriented_edges.union(roots).toDF("node", "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return prepare_skew_join_lookup(
        edges.groupBy("node").agg(least("node", F.min("other")).alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbour(_symmetrize_edges(edges)).toDF("other", "least")
    return (
        edges.join(min_neighbours, "other")
        .select("node", col("least").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        edges.join(_min_neighbour(edges), "node")
        .select(
            explode(array("node", "other")).alias("node"), col("least").alias("other")
        )
        .filter("node != other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    violates_star = (F.min("other") < col("node")) & (count("*") > 1)
    nodes = _symmetrize_edges(edges).groupBy("node").agg(violates_star.alias("tangled"))
    return nodes.filter("tangled").isEmpty()
