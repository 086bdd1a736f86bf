import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.vector_search import (
    PivotTable,
    farthest_first,
    pivot_distances,
    quantize,
    top_inner_products,
)
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows, table

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (i, sum(a * b for a, b in zip(query, v)))
            for i, v in candidates
            if i != query_id
        ]
        top_k = sorted(scores, key=lambda match: (-match[1], match[0]))[:k]
        yield from (
            (query_id, rank, *match) for rank, match in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize(("width", "spread"), [(2, 3), (24, 1000), (3, 10**9)])
def test_matches_brute_force_across_blocks(spark, width, spread):
    vectors = np.random.default_rng(1).integers(-spread, spread, (400, width))
    rows = list(enumerate(vectors.tolist()))
    queries = table(spark, rows[::3], VECTORS_SCHEMA)
    candidates = table(spark, rows, VECTORS_SCHEMA)
    actual = top_inner_products(queries, candidates, k=5, pivots=6, block_rows=100)
    assert collect_sorted_rows(actual) == list(brute_force_top_k(rows[::3], rows, 5))


def test_pivot_bounds_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-1000, 1000, (20, 16)).repeat(200, axis=0)
    vectors += rng.integers(-20, 20, vectors.shape)
    distances = pivot_distances(vectors, farthest_first(vectors, 24))
    pivot_table = PivotTable(np.arange(len(vectors)), vectors, distances)
    ids, _, n_scored = pivot_table.search(0, vectors[0], distances[0], 10)
    rows = list(enumerate(vectors.tolist()))
    assert ids.tolist() == [match[2] for match in brute_force_top_k(rows[:1], rows, 10)]
    assert n_scored < len(vectors) / 10


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1] * 20_000), (5, [2, 2])]
    edge_case_rows = [
        (5, [2, 2]),
        (5, [2, 1]),
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
        (8, [2**40, 0]),
    ]
    vectors = with_clashing_columns(
        table(spark, valid_rows + edge_case_rows, VECTORS_SCHEMA)
    )
    assert collect_sorted_rows(top_inner_products(vectors, vectors)) == list(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )
    assert top_inner_products(vectors.limit(0), vectors).collect() == []
    assert top_inner_products(vectors, vectors.limit(0)).collect() == []


def test_vectors_are_not_padded_to_outlier_length(spark):
    rng = np.random.default_rng(3)
    rows = [(n, rng.integers(-9, 9, n % 12).tolist()) for n in range(2000)]
    rows.append((2000, [9] * 1_000_000))
    queries = table(spark, rows[::400], VECTORS_SCHEMA)
    candidates = table(spark, rows, VECTORS_SCHEMA)
    actual = top_inner_products(queries, candidates)
    assert collect_sorted_rows(actual) == list(brute_force_top_k(rows[::400], rows, 10))


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.5, -0.0001, math.nan, math.inf, -math.inf, None, 1e30]
    floats = table(spark, [(values,)], "x ARRAY<FLOAT>")
    assert floats.select(quantize(F.col("x"), 1024)).first()[0] == [
        512,
        -1,
        *[None] * 5,
    ]
