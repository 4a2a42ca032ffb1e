"""Test M-tree search against a brute-force reference."""

import math

import numpy as np
import pytest

from rookwatch.llm.metric_tree import GREATEST_SCORE, LEAST_SCORE, MetricTree
from rookwatch.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from rookwatch.llm.search import top_inner_products
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import run_sql, write_corpus

RNG = np.random.default_rng(3)
CENTRES = RNG.integers(-200, 200, (30, 8))
VECTOR_DATASETS = {
    "clustered": CENTRES[RNG.integers(30, size=3000)] + RNG.integers(-3, 4, (3000, 8)),
    "tied": RNG.integers(-1, 2, (600, 3)),
    "equal": np.full((600, 4), 7),
    "of all lengths": RNG.integers(-9, 9, (600, 5))
    * 10 ** RNG.integers(8, size=(600, 1)),
}


def knn_brute_force(vectors: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids.tolist():
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize("cloud", VECTOR_DATASETS)
def test_tree_search_matches_brute_force(cloud):
    vectors = VECTOR_DATASETS[cloud]
    ids = np.arange(len(vectors))
    actual = MetricTree(ids[::-1], vectors[::-1], page_size=8).search(
        ids[::20], vectors[::20], 5
    )
    expected = knn_brute_force(vectors, ids[::20], 5)
    assert list(zip(*actual.values())) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_pruning_skips_most_distance_computations_on_clustered_data():
    vectors = VECTOR_DATASETS["clustered"]
    ids = np.arange(len(vectors))
    tree = MetricTree(ids, vectors, page_size=32)
    tree.search(ids[::20], vectors[::20], 5)
    assert tree.computed < 0.2 * len(ids) * len(ids[::20])


def test_multi_block_search_matches_brute_force(spark, as_if_large):
    vectors = VECTOR_DATASETS["tied"][:150]
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    result_df = top_inner_products(
        vectors_df, vectors_df, k=3, block_rows=40, page_size=4
    )
    assert collect_sorted_tuples(result_df) == knn_brute_force(
        vectors, np.arange(150), 3
    )


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_rows = [
        (50, None),
        (100, [math.nan, 1]),
        (1, [math.inf, 1]),
        (2, [None, 1]),
        (None, [9]),
    ]
    valid_rows = [
        (0, [1, -0.001]),
        (3, [0.5]),
        (3, [0.5]),
        (4, []),
        (5, [1e30, 0]),
        (6, [-1e30, 0, 1]),
    ]
    result_df = nearest_embeddings(
        spark, write_corpus(tmp_path / "odd", embeddings=invalid_rows + valid_rows)
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 5, GREATEST_SCORE),
        (0, 2, 3, 256 * 128),
        (0, 3, 4, 0),
        (0, 4, 6, LEAST_SCORE),
    ]
    assert nearest_embeddings(spark, write_corpus(tmp_path / "empty")).collect() == []


def test_sample_data_matches_reference_sql(spark, larger_folder):
    expected = run_sql(larger_folder, NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(nearest_embeddings(spark, larger_folder), expected)
