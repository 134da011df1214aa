"""Tests for blockwise nearest-neighbour search against a brute-force NumPy reference."""

import numpy as np

from tabmill.llm.vector_search import nearest_neighbours, inner_product_bounds, quantise
from tests.compare import to_indexed_pandas, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_inner_product_bounds_are_valid_and_tight():
    rng = np.random.default_rng(0)
    for dim in (3, 64, 1500):
        vectors = rng.normal(size=(80, dim)) * 10.0 ** rng.integers(-20, 20, (80, 1))
        quantised = quantise(np.arange(80), vectors)
        lower, upper = inner_product_bounds(quantised, quantised)
        assert (lower <= vectors @ vectors.T).all() and (
            vectors @ vectors.T <= upper
        ).all()
        assert ((upper - lower) / np.outer(quantised.norm, quantised.norm)).max() < 0.05


def test_full_recall_across_blocks_with_heavily_duplicated_vector(table):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 8)) * rng.uniform(0.2, 2, (9000, 1))
    vectors[::3] = vectors[0] * 4
    df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result = to_indexed_pandas(
        nearest_neighbours(df.where("vec_id % 20 = 0"), df, 5, block_values=1000),
        "query_id",
        "rank",
    )
    for query_id in range(0, 9000, 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        assert (
            result.vec_id[query_id].tolist() == top_k
            and result.score[query_id].tolist() == scores[top_k].tolist()
        )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(table):
    df = table(
        [
            (1, [1.0], 0),
            (1, [1.0], 0),
            (2, [-2.0], 0),
            (2, [-2.0], 0),
            (None, [9.0], 0),
        ],
        f"{VECTORS_SCHEMA}, id int",
    )
    assert rows(nearest_neighbours(df, df)) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert rows(nearest_neighbours(df, df.limit(0))) == []
