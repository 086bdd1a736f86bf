"""Exact top-k search by integer inner product, with pivot-based pruning.

Distances from every vector to a shared set of pivots are precomputed. By the triangle inequality,
the largest difference between two vectors' pivot distances is a lower bound on the distance between
them, which together with their norms gives an upper bound on their inner product. Candidates are
scored in descending order of that bound until it falls below the k-th best score (Micó, Oncina and
Vidal, 1994). Queries and candidates are hash-partitioned into blocks, and each task searches one
query block against one candidate block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import deduplicate_by_id, materialize_with_metric
from skytally.llm.tasks import make_arrow_udf
from skytally.operators.ranking import top

_PIVOT_SAMPLE = 2048
# Longer vectors count as multiple rows when sizing blocks.
_COMPONENTS_PER_ROW = 256
# Below this squared norm, inner products and their partial sums cannot overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**62
# Rounding error in a distance, relative to the norms involved, stays far below this.
_TOLERANCE = 1e-6
_MATCHES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize(vector: Column, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision; null if not a valid int64."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    pivots: int = 32,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A candidate with the query's own id is
    excluded, ties go to the smaller id, and a query with fewer than ``k`` candidates gets them all.

    Vectors are dropped if they are null, contain a null, or have a norm of 2**31 or more, which
    could overflow the scores. Shorter vectors, including empty ones, are zero-padded. Rows with a
    null id are dropped, and rows sharing an id are deduplicated by keeping the greatest vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be at least 1")
    candidates = _filter_valid_vectors(candidates)
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(_PIVOT_SAMPLE).toArrow()
    matrices = (
        matrix for _, matrix in _matrices_by_length(sample["vector"].combine_chunks())
    )
    pivot_vectors = farthest_first(
        max(matrices, key=len, default=np.zeros((0, 0))), pivots
    )
    candidates, n_candidates = _with_distances(candidates, pivot_vectors)
    queries, n_queries = _with_distances(_filter_valid_vectors(queries), pivot_vectors)
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    grid_rows = max(math.ceil(n_queries / block_rows), 1)
    grid_cols = max(
        math.ceil(n_candidates / block_rows), math.ceil(2 * cores / grid_rows)
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_block, k)

    query_blocks = _assign_and_replicate_blocks(
        queries, "row", grid_rows, "column", grid_cols
    ).groupBy("row", "column")
    candidate_blocks = _assign_and_replicate_blocks(
        candidates, "column", grid_cols, "row", grid_rows
    ).groupBy("row", "column")
    matches = query_blocks.cogroup(candidate_blocks).applyInArrow(
        search, _MATCHES_SCHEMA
    )
    top_matches = top(matches, [F.desc("score"), "vec_id"], k, ["query_id"])
    return top_matches.select("query_id", "rank", "vec_id", "score")


class PivotTable:
    """A block of candidates with their distances to the pivots."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._distances = np.ascontiguousarray(distances.T)
        self._squared_norms = (vectors * vectors).sum(axis=1).astype(float)

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores, and the number of candidates scored."""
        bounds = self._upper_bounds(query, distances)
        dim = self._vectors.shape[1]
        query = np.pad(query[:dim], (0, max(dim - len(query), 0)))
        order = np.argsort(-bounds)
        order = order[self._ids[order] != query_id]
        ids = self._ids[:0]
        scores = query[:0]
        n_scored = 0
        while n_scored < len(order) and (
            len(ids) < k or bounds[order[n_scored]] >= scores[-1]
        ):
            batch = order[n_scored : n_scored + max(4 * k, n_scored // 2)]
            batch_scores = self._vectors[batch] @ query
            n_scored = n_scored + len(batch)
            if len(ids) == k:
                batch = batch[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.append(ids, self._ids[batch])
            scores = np.append(scores, batch_scores)
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return ids, scores, n_scored

    def _upper_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        lower_bounds = np.zeros(len(self._ids))
        for candidate_distances, query_distance in zip(self._distances, distances):
            np.maximum(
                lower_bounds,
                np.abs(candidate_distances - query_distance),
                out=lower_bounds,
            )
        norms = self._squared_norms + float(query @ query)
        return (norms - lower_bounds**2) / 2 + _TOLERANCE * (
            norms + distances.max(initial=0) ** 2
        )


def farthest_first(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` rows by farthest-first traversal."""
    selected = []
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(count, len(sample))):
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, pivot_distances(sample, sample[selected[-1:]])[:, 0]
        )
    return sample[selected]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector to each pivot."""
    vectors = vectors.astype(float)
    pivots = pivots.astype(float)
    dim = min(vectors.shape[1], pivots.shape[1])
    norms = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(norms - 2 * vectors[:, :dim] @ pivots[:, :dim].T, 0))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return deduplicate_by_id(df, "vec_id", "vector").where(
        squared_norm < _MAX_SQUARED_NORM
    )


def _with_distances(df: DataFrame, pivots: np.ndarray) -> tuple[DataFrame, int]:
    """Return ``df`` materialized with pivot distances, and its length-weighted row count."""

    def compute_distances(vectors: pa.Array) -> pa.Array:
        table = np.zeros((len(vectors), len(pivots)))
        for indices, matrix in _matrices_by_length(vectors):
            table[indices] = pivot_distances(matrix, pivots)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(pivots), table.ravel()
        )

    distances = make_arrow_udf(df.sparkSession, compute_distances, "ARRAY<DOUBLE>")(
        F.col("vector")
    )
    weighted_count = F.sum(
        F.greatest(F.ceil(F.size("vector") / _COMPONENTS_PER_ROW), F.lit(1))
    )
    return materialize_with_metric(
        df.withColumn("distances", distances), weighted_count, None
    )


def _assign_and_replicate_blocks(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash-partition rows into blocks and replicate each row for every block of the other side."""
    assigned = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    )
    return assigned.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _search_tile(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    matches = [np.zeros((3, 0), np.int64)]
    candidate_ids = candidate_block["vec_id"].to_numpy()
    distances = _to_padded_matrix(candidate_block["distances"].combine_chunks())
    for indices, vectors in _matrices_by_length(
        candidate_block["vector"].combine_chunks()
    ):
        table = PivotTable(candidate_ids[indices], vectors, distances[indices])
        queries = zip(
            query_block["vec_id"].to_pylist(),
            query_block["vector"],
            query_block["distances"],
        )
        for query_id, query, query_distances in queries:
            ids, scores, _ = table.search(
                query_id, np.array(query.values), np.array(query_distances.values), k
            )
            matches.append(np.stack((np.full(len(ids), query_id), ids, scores)))
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _matrices_by_length(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices, matrix) per length bucket, so that padding at most doubles the size."""
    length_buckets = np.frexp(lists.value_lengths().to_numpy())[1]
    for bucket in np.unique(length_buckets):
        indices = np.flatnonzero(length_buckets == bucket)
        yield indices, _to_padded_matrix(lists.take(indices))


def _to_padded_matrix(lists: pa.Array) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to the longest list."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
