"""Exact top-k inner-product search with a pivot table (Micó, Oncina and Vidal, 1994).

The index stores every vector's distance to a set of pivots. By the triangle inequality, the
query-vector distance is at least the difference of their distances to any pivot. The largest such
difference bounds their inner product from above, since ``2 q·x = |q|² + |x|² - |q - x|²``.
Candidates are scored in descending order of that bound until it falls below the k-th best score.

Pruning depends on the data: it skips most of a clustered dataset, but almost nothing when vectors
are uniformly distributed in high dimensions. The result is exact either way.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.joins import get_shuffle_partitions
from shelfcast.llm.documents import deduplicate_by_id
from shelfcast.llm.tasks import Columns, map_batches, map_groups
from shelfcast.sources.scratch import materialize

# Block sizes for small searches. Larger searches scale them up to the limits below.
VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
MAX_BLOCK_ROWS = 2**15
MAX_BLOCK_BYTES = 2**24
TILES_PER_TASK = 4

# Below this squared norm, every inner product fits in a 64-bit integer.
MAX_SQUARED_NORM = 2.0**62
# Distances are stored as floats. Bounds are relaxed by this relative tolerance to cover rounding.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """Pivots and a materialized ``table`` of ``vec_id``, ``vector`` and pivot ``distances``."""

    pivots: np.ndarray
    table: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = True,
        vectors_per_block: int | None = None,
        queries_per_block: int | None = None,
    ) -> DataFrame:
        """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` matches per ``query_id``.

        Queries have the same schema as indexed vectors. Ties go to the smaller id, and with fewer
        than ``k`` candidates all are returned. ``skip_own`` excludes the vector with the query's
        id. A *tile* pairs one block of the table with one block of queries. Block sizes default
        to those from ``block_sizes`` and don't affect the result.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_table = _with_pivot_distances(_clean_vectors(queries), self.pivots)
        (n_vectors, index_dim), (n_queries, query_dim) = _get_matrix_shape(
            self.table
        ), _get_matrix_shape(query_table)
        row_bytes = 8 * max(index_dim, query_dim) + 4 * len(self.pivots)
        index_block_size, query_block_size = block_sizes(
            n_vectors, n_queries, row_bytes, get_shuffle_partitions(query_table)
        )
        n_index_blocks = (
            math.ceil(n_vectors / (vectors_per_block or index_block_size)) or 1
        )
        n_query_blocks = (
            math.ceil(n_queries / (queries_per_block or query_block_size)) or 1
        )
        index_tiles = _replicate_to_tiles(
            self.table, "row", n_index_blocks, "column", n_query_blocks
        ).withColumn("asks", lit(False))
        query_tiles = _replicate_to_tiles(
            query_table, "column", n_query_blocks, "row", n_index_blocks
        ).withColumn("asks", lit(True))
        candidates = map_groups(
            index_tiles.unionByName(query_tiles),
            ["row", "column"],
            partial(_search_tile, k=k, skip_own=skip_own),
            "query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each ``vec_id``'s ``embedding`` to an integer ``vector`` of ``floor(scale * x)``.

    Embeddings that are null, contain a null or non-finite component, or are too large for 64-bit
    scores are dropped.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(squared_norm < MAX_SQUARED_NORM)
    return valid_embeddings.select(
        "vec_id", transform(scaled, lambda x: floor(x)).alias("vector")
    )


def build_index(
    vectors: DataFrame, n_pivots: int = 32, sample_size: int = 2048
) -> PivotIndex:
    """Index each ``vec_id`` and integer ``vector``, choosing pivots from ``sample_size`` rows.

    Ids are deduplicated with ``deduplicate_by_id``. Vectors that are null or contain a null are
    dropped, and shorter vectors are treated as zero-padded.
    """
    vectors = _clean_vectors(vectors)
    sample = vectors.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    pivots = choose_pivots(as_matrix(sample["vector"].combine_chunks()), n_pivots)
    return PivotIndex(pivots, _with_pivot_distances(vectors, pivots))


def block_sizes(
    n_vectors: int, n_queries: int, row_bytes: int, n_tasks: int
) -> tuple[int, int]:
    """Return the number of vectors and the number of queries per tile.

    Each side is replicated once per block of the other, so large square tiles minimize the shuffle.
    Tiles grow as long as every task gets several and a block fits in ``MAX_BLOCK_BYTES``.
    """
    tile_side = math.isqrt(n_vectors * n_queries // (TILES_PER_TASK * n_tasks))
    max_rows = max(1, min(MAX_BLOCK_ROWS, MAX_BLOCK_BYTES // row_bytes))
    return min(max(tile_side, VECTORS_PER_BLOCK), max_rows), min(
        max(tile_side, QUERIES_PER_BLOCK), max_rows
    )


def as_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(np.float64))
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    pivots = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
    distances = [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    return np.stack(distances, axis=1).astype(np.float32)


class VectorBlock:
    """Vectors in ascending id order, with their pivot distances."""

    def __init__(self, vectors: np.ndarray, distances: np.ndarray) -> None:
        self._vectors = vectors
        self._distances = np.ascontiguousarray(distances.T)
        self._squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._farthest = distances.max(initial=0)

    def search(
        self, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` row indices, their scores, and the number of vectors scored."""
        bounds = self._score_bounds(query, distances)
        candidates = np.argsort(-bounds)
        rows = scores = np.zeros(0, np.int64)
        n_scored = 0
        while n_scored < len(candidates) and (
            n_scored < k or bounds[candidates[n_scored]] >= scores[-1]
        ):
            batch = candidates[n_scored : 2 * n_scored + k]
            batch_scores = (self._vectors.take(batch, axis=0) @ query).astype(np.int64)
            meets_cutoff = batch_scores >= scores[-1] if n_scored else slice(None)
            rows = np.append(rows, batch[meets_cutoff])
            scores = np.append(scores, batch_scores[meets_cutoff])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            n_scored = n_scored + len(batch)
        return rows, scores, n_scored

    def _score_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        diffs = self._distances - distances[:, None]
        diffs = np.abs(diffs, out=diffs).max(axis=0).astype(np.float64)
        min_distances = np.maximum(
            diffs - ROUNDING_TOLERANCE * max(self._farthest, distances.max()), 0
        )
        squared_norm_sums = (
            self._squared_norms + np.square(query, dtype=np.float64).sum()
        )
        return (squared_norm_sums * (1 + ROUNDING_TOLERANCE) - min_distances**2) / 2


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return deduplicate_by_id(typed.filter(forall("vector", isnotnull)))


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_distances(batch: pa.RecordBatch) -> Columns:
        distances = pivot_distances(as_matrix(batch["vector"], pivots.shape[1]), pivots)
        return [
            *batch.columns,
            pa.FixedSizeListArray.from_arrays(distances.ravel(), len(pivots)),
        ]

    schema = "vec_id long, vector array<long>, distances array<float>"
    return materialize(map_batches(vectors, add_distances, schema))


def _get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    return vectors.agg(count("*"), zeroifnull(F.max(size("vector")))).first()


def _replicate_to_tiles(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each vector to one block along ``block_col``, and replicate it along ``replica_col``."""
    partitioned = vectors.withColumn(
        block_col, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    )
    return partitioned.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )


def _search_tile(tile: pa.RecordBatch, k: int, skip_own: bool) -> Columns:
    tile = tile.take(pc.sort_indices(tile["vec_id"]))
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy(zero_copy_only=False)
    vectors = as_matrix(tile["vector"])
    distances = as_matrix(tile["distances"])
    # Floats multiply much faster than integers, and are exact while no sum exceeds 2**24.
    if np.square(vectors, dtype=np.float64).sum(axis=1).max() < 2**24:
        vectors = vectors.astype(np.float32)
    block = VectorBlock(vectors[~is_query], distances[~is_query])
    block_ids = ids[~is_query]
    matches = [np.zeros((3, 0), np.int64)]
    for query_row in np.flatnonzero(is_query):
        rows, scores, _ = block.search(
            vectors[query_row], distances[query_row], k + skip_own
        )
        matches.append([np.full(len(rows), ids[query_row]), block_ids[rows], scores])
    results = np.concatenate(matches, axis=1)
    return list(results[:, results[0] != results[1]] if skip_own else results)
