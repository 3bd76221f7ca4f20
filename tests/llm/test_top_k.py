"""Tests for the Voronoi top-k join against a brute-force reference."""

import math

import numpy as np
import pytest

from movescore.llm import queries
from movescore.llm.top_k import (
    BLOCK_KEYS,
    partition_into_blocks,
    quantize,
    top_k_inner_products,
)
from movescore.runtime import create_local_dataframe
from tests.llm.corpus import assert_matches_sql


def make_vector_table(spark, vectors):
    return create_local_dataframe(
        spark, vectors.items(), "vec_id long, vector array<long>"
    )


def assert_exact_top_k(spark, vectors: dict, query_ids: list, k: int, **kwargs):
    expected = []
    for query_id in query_ids:
        candidates = (item for item in vectors.items() if item[0] != query_id)
        scores = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    items_df = make_vector_table(spark, vectors)
    result_df = top_k_inner_products(
        items_df.filter(items_df.vec_id.isin(query_ids)), items_df, k, **kwargs
    )
    assert sorted(result_df.collect()) == expected


def make_clustered_vectors(count: int) -> dict:
    rng = np.random.default_rng(0)
    centroids = 1_000 * np.vstack([np.eye(6), -np.eye(6)])
    vectors = centroids[rng.integers(12, size=count)] + rng.normal(0, 5, (count, 6))
    return dict(enumerate(vectors.astype(int).tolist()))


def test_nearest_vectors_matches_sql_on_sample_embeddings(spark, medium_dir):
    result_df = queries.nearest_vectors(spark, medium_dir)
    assert_matches_sql(result_df, queries.NEAREST_VECTORS_SQL, medium_dir, "embeddings")


def test_blocking_prunes_clustered_items_and_stays_exact(spark):
    vectors = make_clustered_vectors(2_000)
    assert_exact_top_k(
        spark, vectors, list(range(0, 2_000, 10)), 5, queries_per_block=20
    )
    vectors_df = make_vector_table(spark, vectors)
    queries_df, items_df = partition_into_blocks(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, queries_per_block=20
    )
    assert (
        items_df.count()
        < 0.35 * len(vectors) * queries_df.select(BLOCK_KEYS).distinct().count()
    )


def test_splits_skewed_blocks_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr("movescore.llm.top_k.VALUES_PER_ITEM_BLOCK", 600)
    vectors = {
        vec_id: [900, 1, 0, 0, 0, 900] if vec_id % 3 == 0 else vector
        for vec_id, vector in make_clustered_vectors(900).items()
    }
    assert_exact_top_k(spark, vectors, list(range(0, 900, 5)), 4, queries_per_block=25)
    vectors_df = make_vector_table(spark, vectors)
    queries_df, items_df = partition_into_blocks(
        vectors_df, vectors_df, 4, queries_per_block=50
    )
    assert not queries_df.groupBy(BLOCK_KEYS).count().filter("count > 80").count()
    assert not items_df.groupBy(BLOCK_KEYS).count().filter("count > 140").count()


def test_zero_ragged_short_and_large_magnitude_vectors_are_scored_exactly(spark):
    large = 2**30
    vectors = {
        -50: [0, 0],
        1: [],
        2: [3],
        3: [-3, 1, 7],
        4: [large, large + 1],
        5: [large + 1, large],
        6: [large - 1, large + 2],
    }
    assert_exact_top_k(spark, vectors, list(vectors), 10)


def test_drops_invalid_vectors_and_deduplicates_ids(spark):
    invalid_rows = [
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, [3e38]),
        (None, [1.0]),
    ]
    rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [2.0, 2.0]),
        *invalid_rows,
    ]
    vectors_df = quantize(
        create_local_dataframe(
            spark, rows, "vec_id long, embedding array<float>"
        ).selectExpr("*", "1 vector"),
        256,
    )
    result_df = top_k_inner_products(
        vectors_df.selectExpr("*", "1 rank", "2 cell"), vectors_df, 5
    )
    assert sorted(result_df.collect()) == [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)]


@pytest.mark.parametrize(
    ("asked", "held"), [({}, {}), ({1: [1]}, {}), ({}, {1: [1]}), ({1: [1]}, {1: [1]})]
)
def test_returns_no_rows_without_queries_or_candidates(spark, asked, held):
    assert (
        top_k_inner_products(
            make_vector_table(spark, asked), make_vector_table(spark, held), 3
        ).collect()
        == []
    )
