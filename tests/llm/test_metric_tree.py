"""Tests comparing M-tree search with brute-force inner product search."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.llm.made_up import with_conflicting_columns
from tillfold.llm.metric_tree import (
    best_first_search,
    build_forest,
    build_tree,
    quantise,
    score_upper_bounds,
    top_k,
)
from tillfold.llm.plans import NEAREST_VECTORS_SQL, read_corpus_table, nearest_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
SHAPES = st.tuples(st.integers(1, 90), st.integers(0, 3))


def brute_force_top_k(vectors, query, k, query_id):
    ranked = sorted(
        (-score, vec_id)
        for vec_id, score in enumerate(vectors @ query)
        if vec_id != query_id
    )
    return [(vec_id, -score) for score, vec_id in ranked[:k]]


@settings(deadline=None)
@given(arrays(np.int64, SHAPES, elements=st.integers(-3, 3)), st.data())
def test_tree_search_is_exact_with_ties_and_varying_norms(vectors, data):
    vectors = (
        vectors * data.draw(st.sampled_from([1, 10**8]))
        + data.draw(st.integers(0, 1)) * vectors[::-1]
    )
    pages = build_tree(np.arange(len(vectors)), vectors, page_entries=4)
    assert all(len(page.targets) <= 4 for page in pages)
    for query_id in range(0, len(vectors), 9):
        ids, scores, _ = best_first_search(pages, vectors[query_id], 5, query_id)
        assert list(zip(ids, scores)) == brute_force_top_k(
            vectors, vectors[query_id], 5, query_id
        )


def test_stored_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[rng.integers(40, size=8000)] + rng.normal(0, 0.05, (8000, 16))
    vectors = (1024 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    pages = build_tree(np.arange(8000), vectors, page_entries=32)
    results = [
        best_first_search(pages, vectors[query_id], 10, query_id)
        for query_id in range(20)
    ]
    assert list(zip(*results[0][:2])) == brute_force_top_k(vectors, vectors[0], 10, 0)
    assert np.mean([n_products for *_, n_products in results]) < 0.1 * len(vectors)


def test_nearest_vectors_match_reference_sql_on_sample_data(spark, data_root):
    with duckdb.connect() as conn:
        conn.register(
            "embeddings",
            read_corpus_table(spark, f"{data_root}/sf0.1", "embeddings").toArrow(),
        )
        expected = conn.sql(NEAREST_VECTORS_SQL).to_arrow_table()
    assert_tables_equal(nearest_vectors(spark, f"{data_root}/sf0.1"), expected)


def test_top_k_is_exact_across_shards_and_blocks_with_skewed_data(spark):
    vectors = np.random.default_rng(1).integers(-9, 10, (300, 6))
    vectors[::3] = 9
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, vector array<long>"
    )
    result_df = top_k(
        build_forest(vectors_df, 70, 8),
        vectors_df.filter("vec_id % 20 = 0"),
        k=4,
        block_rows=4,
    )
    assert collect_sorted_rows(result_df) == [
        (query_id, rank, *match)
        for query_id in range(0, 300, 20)
        for rank, match in enumerate(
            brute_force_top_k(vectors, vectors[query_id], 4, query_id), 1
        )
    ]


def test_queries_prune_most_regions_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(12, 16))[np.arange(1200) % 12] + rng.normal(
        0, 0.03, (1200, 16)
    )
    vectors = (1024 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.int64
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, vector array<long>"
    )
    forest = build_forest(vectors_df, shard_rows=60, page_entries=8)
    expected = [
        brute_force_top_k(vectors, vectors[query_id], 5, query_id)
        for query_id in range(12)
    ]
    assert collect_sorted_rows(
        top_k(forest, vectors_df.filter("vec_id < 12"), k=5)
    ) == [
        (query_id, rank, *match)
        for query_id in range(12)
        for rank, match in enumerate(expected[query_id], 1)
    ]
    upper_bounds = score_upper_bounds(
        pa.array(vectors[:12].tolist()), forest.pivots, forest.radii
    )
    assert np.mean(upper_bounds >= [[matches[-1][1]] for matches in expected]) < 0.15


@pytest.mark.parametrize("scale, k", [(1, 3), (1, 70), (10**8, 5)])
def test_region_pruning_preserves_ties_and_large_norm_vectors(cramped, scale, k):
    rng = np.random.default_rng(3)
    dims = rng.integers(0, 5, 120)
    vectors = rng.integers(-2, 3, (120, 4)) * (np.arange(4) < dims[:, None]) * scale
    rows = [
        (vec_id, vector[: dims[vec_id]].tolist())
        for vec_id, vector in enumerate(vectors)
    ]
    vectors_df = cramped.createDataFrame(rows, "vec_id long, vector array<long>")
    assert collect_sorted_rows(
        top_k(build_forest(vectors_df, 15, 4, max_regions=5), vectors_df, k)
    ) == [
        (query_id, rank, *match)
        for query_id in range(120)
        for rank, match in enumerate(
            brute_force_top_k(vectors, vectors[query_id], k, query_id), 1
        )
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 7.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(valid_rows + invalid_rows, EMBEDDINGS_SCHEMA)
    vectors_df = quantise(
        with_conflicting_columns(embeddings_df, "vector", "x", "total")
    )
    result_df = top_k(build_forest(vectors_df), vectors_df.filter("vec_id % 4 = 0"))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 2, 0),
        (0, 3, 3, -1024),
    ]


def test_empty_input_returns_no_rows(spark):
    vectors_df = quantise(spark.createDataFrame([], EMBEDDINGS_SCHEMA))
    assert top_k(build_forest(vectors_df), vectors_df).collect() == []
