"""Cluster near-duplicate documents without enumerating all pairs in an LSH bucket.

Documents that share a bucket are candidates, and candidates are linked if their full shingle sets
are similar enough. Only connected components matter, so already connected pairs are skipped.

Candidates are packed into *blocks* of bounded size, keeping members of a bucket close together. A
task processes a *tile* (one block, or the documents of two blocks that share buckets) and returns
a spanning forest of its edges. The first pass verifies each block together with its buckets'
leaders, which connects even a very large cluster of duplicates in linear time. The second pass
verifies the candidates that are still in different components.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nvl,
    when,
)

from shelfcast.functions.joins import prepare_skew_join_lookup
from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from shelfcast.llm.documents import prepare_documents
from shelfcast.llm.key_filter import apply_bloom_filter
from shelfcast.llm.minmax_hashing import Banding, ShingleSets
from shelfcast.llm.ordering import with_exclusive_cumsum
from shelfcast.llm.tasks import Columns, map_batches, map_groups, split
from shelfcast.llm.texts import Texts
from shelfcast.operators.components import connected_components
from shelfcast.sources.scratch import Scratch, materialize

BLOCK_BYTES = 2**22
MAX_BLOCK_DOCUMENTS = 2048

_SIGNATURES_SCHEMA = (
    "doc_id long, n_bytes long, n_shingles long, digest binary, buckets array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    permutations: int = 128,
    max_miss: float = 1e-5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the document's cluster, and only that document is kept.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``similarity``. Every link is verified on the full sets. LSH banding misses a pair at the
    threshold with probability at most ``max_miss``, and more similar pairs far less often.
    ``block_bytes`` bounds a task's memory and doesn't affect the result.

    Input is cleaned by ``prepare_documents``. A text without words is never linked.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and shingle_words at least 1"
        )
    banding = Banding.for_threshold(similarity, permutations, max_miss)
    rule = _LinkRule(
        shingle_words, Fraction(similarity).limit_denominator(10**6), banding
    )
    texts = prepare_documents(docs)
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.keep(map_batches(texts, rule.sign, _SIGNATURES_SCHEMA))
        exact_groups = scratch.keep(_group_identical_shingle_sets(signatures))
        representatives = signatures.join(
            exact_groups.filter("doc_id = first_id"), "doc_id", "left_semi"
        )
        members = scratch.keep(
            _find_candidate_buckets(representatives.filter("n_shingles > 0"))
        )
        components = _cluster_candidates(members, texts, rule, block_bytes, scratch)
        component = coalesce("component", "first_id")
        return materialize(
            exact_groups.join(
                components.toDF("first_id", "component"), "first_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == col("doc_id")).alias("kept"),
            )
        )


def _group_identical_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Map documents with the same non-empty shingle set to their smallest id, ``first_id``."""
    first_ids = signatures.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first_id = when(col("n_shingles") > 0, col("first_id")).otherwise(col("doc_id"))
    exact_groups = signatures.join(prepare_skew_join_lookup(first_ids), "digest")
    return exact_groups.select("doc_id", "n_shingles", first_id.alias("first_id"))


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its smallest id as ``leader``."""
    members = signatures.select("doc_id", "n_bytes", explode("buckets").alias("bucket"))
    leader = when(count("*") > 1, F.min("doc_id")).alias("leader")
    return members.join(
        prepare_skew_join_lookup(members.groupBy("bucket").agg(leader).dropna()),
        "bucket",
    )


def _cluster_candidates(
    members: DataFrame,
    texts: DataFrame,
    rule: "_LinkRule",
    block_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the connected components of all verified links between bucket members."""
    blocks = _blocks(
        members.withColumn("component", col("doc_id")), block_bytes, scratch
    )
    texts = scratch.keep(apply_bloom_filter(texts, blocks.select("doc_id")))
    members = members.join(blocks.drop("component"), "doc_id")

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        tile_texts = tiles.distinct().join(texts, "doc_id")
        return map_groups(
            tile_texts, ["left", "right"], rule.confirm, "node long, other long"
        )

    members_and_leaders = members.select(
        "block", explode(array("doc_id", "leader")).alias("doc_id")
    )
    diagonal_tiles = members_and_leaders.selectExpr(
        "*", "doc_id AS component", "block AS left", "block AS right"
    )
    components = connected_components(verify_candidates(diagonal_tiles))

    members = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    unresolved = scratch.keep(
        _find_unresolved_members(
            members.withColumn("component", nvl("component", "doc_id"))
        )
    )
    if unresolved.isEmpty():
        return components
    unresolved = unresolved.drop("block", "component").join(
        _blocks(unresolved, block_bytes, scratch), "doc_id"
    )
    return connected_components(
        components.union(verify_candidates(_touching_blocks(unresolved)))
    )


def _blocks(members: DataFrame, block_bytes: int, scratch: Scratch) -> DataFrame:
    """Assign each member a ``block``, co-locating those with the same leader and component."""
    docs = members.groupBy("doc_id", "component", "n_bytes").agg(
        F.min("leader").alias("near")
    )
    weight = greatest("n_bytes", lit(block_bytes // MAX_BLOCK_DOCUMENTS))
    doc_offsets = with_exclusive_cumsum(
        docs, "before", weight, ["near", "component", "doc_id"], scratch
    )
    block = floor(col("before") / block_bytes).alias("block")
    return scratch.keep(doc_offsets.select("doc_id", "component", block))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple blocks and multiple components."""
    spans_multiple = [
        (F.min(name) != F.max(name)).alias(name) for name in ["block", "component"]
    ]
    buckets = (
        members.groupBy("bucket").agg(*spans_multiple).filter("block AND component")
    )
    return members.join(prepare_skew_join_lookup(buckets.select("bucket")), "bucket")


def _touching_blocks(members: DataFrame) -> DataFrame:
    """Pair each member with every block where one of its buckets contains another component."""
    component_ranges = members.groupBy("bucket", col("block").alias("other")).agg(
        F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    return (
        members.join(component_ranges, "bucket")
        .filter("least != component OR greatest != component")
        .select(
            "block",
            "doc_id",
            "component",
            least("block", "other").alias("left"),
            greatest("block", "other").alias("right"),
        )
    )


@dataclass(frozen=True)
class _LinkRule:
    shingle_words: int
    similarity: Fraction
    banding: Banding

    def sign(self, batch: pa.RecordBatch) -> Columns:
        """Compute each text's byte size, shingle count, shingle set digest and LSH buckets."""
        texts = Texts.of(batch["text"])
        sets = ShingleSets.of(texts, self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(sets.shingles[start:end])
            for start, end in pairwise(sets.offsets)
        ]
        buckets = self.banding.buckets(sets)
        buckets = pa.FixedSizeListArray.from_arrays(buckets.ravel(), buckets.shape[1])
        return [batch["doc_id"], np.diff(texts.offsets), sets.sizes, digests, buckets]

    def confirm(self, tile: pa.RecordBatch) -> Columns:
        """Merge the tile's components along verified links, returning old and new (minimum) ids."""
        chunk_sets = [
            ShingleSets.of(Texts.of(chunk["text"]), self.shingle_words)
            for chunk in split(tile)
        ]
        buckets = np.concatenate([self.banding.buckets(chunk) for chunk in chunk_sets])
        sets = ShingleSets.joined(chunk_sets)
        sizes = sets.sizes
        intersections = _ShingleIntersections(sets)
        blocks = tile["block"].to_numpy()
        old_components = tile["component"].to_numpy()
        is_cross_block = tile["left"][0] != tile["right"][0]
        components = old_components.copy()
        eligible_rows = np.flatnonzero(self._reached(intersections.shared, sizes))
        for i, row in enumerate(eligible_rows):
            candidates = eligible_rows[i + 1 :]
            candidates = candidates[components[candidates] != components[row]]
            if is_cross_block:
                candidates = candidates[blocks[candidates] != blocks[row]]
            max_overlap = np.minimum(
                intersections.shared[candidates], intersections.shared[row]
            )
            candidates = candidates[
                self._reached(max_overlap, sizes[row] + sizes[candidates] - max_overlap)
            ]
            candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
            if len(candidates):
                overlap = intersections.between(row, candidates)
                matches = candidates[
                    self._reached(overlap, sizes[row] + sizes[candidates] - overlap)
                ]
                merged_ids = components[np.append(matches, row)]
                components[np.isin(components, merged_ids)] = merged_ids.min()
        return [
            old_components[components != old_components],
            components[components != old_components],
        ]

    def _reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )


class _ShingleIntersections:
    """Exact intersection sizes, computed from the ``shared`` shingles found in multiple sets."""

    def __init__(self, sets: ShingleSets) -> None:
        _, shingle_ids, doc_freqs = np.unique(
            sets.shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        self.shared = segment_sums(is_shared, sets.offsets)
        self._numbers, self._offsets = shingle_ids[is_shared], lengths_to_offsets(
            self.shared
        )
        self._marks = np.zeros(len(doc_freqs), bool)

    def between(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``row`` with each candidate set."""
        shingle_ids = self._numbers[self._offsets[row] : self._offsets[row + 1]]
        self._marks[shingle_ids] = True
        hits = self._marks[
            self._numbers[
                concat_ranges(self._offsets[candidates], self.shared[candidates])
            ]
        ]
        self._marks[shingle_ids] = False
        return segment_sums(hits, lengths_to_offsets(self.shared[candidates]))
