"""Tests for top-k inner product search against brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from cinderband.llm import vector_search
from cinderband.llm.vector_search import top_inner_products
from tests.llm.corpus import sort_rows, collect_sorted_rows, with_clashing_columns


def table(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, vector array<{element_type}>")


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ][:k]
        yield from (
            (query_id, rank, i, scores[i].item()) for rank, i in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize("shape", ["tied", "skewed", "hot"])
def test_results_are_exact_across_blocks(spark, rng, shape):
    vectors = rng.integers(-2, 3, (3000, 12))
    if shape == "skewed":
        vectors = (
            vectors * rng.lognormal(2, 1.5, (3000, 1)) * 0.6 ** np.arange(12)
        ).astype(int)
    if shape == "hot":
        vectors[::3] = 2
    items_df = table(spark, list(enumerate(vectors.tolist())))
    actual_df = top_inner_products(
        items_df.filter("vec_id % 4 = 0"), items_df, 7, block_components=8000
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        brute_force_top_k(vectors, range(0, 3000, 4), 7)
    )


def test_handles_edge_case_rows_and_fewer_than_k_items(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [0.5, 9.0]),
        (2, [-3.0]),
        (3, []),
        (4, [0.5, 1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [-np.inf]),
        (None, [9.0, 9.0]),
    ]
    items_df = with_clashing_columns(table(spark, valid_rows + invalid_rows, "double"))
    actual_df = top_inner_products(
        items_df.filter("vec_id IN (1, 5, 6, 7)"), items_df, 20
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 1, 4, 2.5),
        (1, 2, 3, 0.0),
        (1, 3, 2, -3.0),
    ]


def test_handles_empty_inputs(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert top_inner_products(non_empty_df, empty_df, 3).collect() == []
    assert top_inner_products(empty_df, non_empty_df, 3).collect() == []


def test_bounds_prune_most_pairs(rng, monkeypatch):
    vectors = (
        rng.normal(size=(20_000, 16))
        * 0.7 ** np.arange(16)
        * rng.lognormal(size=(20_000, 1))
    )
    rows = pa.table({"vec_id": np.arange(20_000), "vector": vectors.tolist()})
    queries, items = (
        vector_search._BoundedVectors.of(x, np.eye(16)[:, :4])
        for x in (rows[:100], rows)
    )
    pair_counts = []
    original_scorer = vector_search._scored
    monkeypatch.setattr(
        vector_search,
        "_scored",
        lambda *args: pair_counts.append(len(args[2])) or original_scorer(*args),
    )
    vector_search._search_top_k(queries, items, np.full(100, -np.inf), 5)
    assert sum(pair_counts) < 0.05 * 100 * 20_000
