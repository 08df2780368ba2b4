"""Tests comparing the VA-file and the multi-index with brute-force search."""

import math

import numpy as np
import pytest

from tallyward.llm import queries, va_file, vectors
from tallyward.llm.multi_index import (
    build_multi_index,
    calibrate_candidates,
    iter_cells_by_distance,
    find_nearest_neighbours,
)
from tallyward.llm.va_file import build_approximation_file, find_exact_top_k
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

REAL = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
WHOLE = "vec_id BIGINT, embedding ARRAY<BIGINT>"
INVALID_VECTORS = [
    (10, None),
    (11, []),
    (12, [1.0, None]),
    (13, [math.nan, 1.0]),
    (14, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_knn(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def recall(retrieved: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {row[::2] for row in retrieved} & {row[::2] for row in ground_truth}
    ) / len(ground_truth)


def load_sample_embeddings(spark, sample_dir: str) -> np.ndarray:
    return np.array(
        [
            row.embedding
            for row in queries.read_table(spark, sample_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )


@pytest.mark.parametrize("schema, bits", [(WHOLE, 2), (REAL, 6)])
def test_exact_search_matches_brute_force_across_blocks_and_ties(
    spark, monkeypatch, schema, bits
):
    monkeypatch.setattr(va_file, "_COMPONENTS_PER_TILE", 6 * 19)
    matrix = np.random.default_rng(bits).normal(0, 2, (900, 6))
    matrix = matrix.astype(int) if schema == WHOLE else matrix
    matrix[::3] = matrix[0]
    df = create_df(spark, schema, enumerate(matrix.tolist()))
    index = build_approximation_file(df, bits, sample_rows=50, block_rows=200)
    assert_rows_equal(
        find_exact_top_k(index, df.filter("vec_id % 20 = 0")),
        brute_force_knn(matrix, range(0, 900, 20), 10),
    )


def test_rows_per_block_decrease_with_vector_dimension(spark, monkeypatch):
    monkeypatch.setattr(va_file, "_COMPONENTS_PER_TILE", 2000)
    matrix = np.random.default_rng(5).integers(-9, 9, (300, 40))
    low_dim_df, high_dim_df = (
        create_df(spark, WHOLE, enumerate(embeddings.tolist()))
        for embeddings in (matrix[:, :4], matrix)
    )
    index = build_approximation_file(high_dim_df)
    assert (build_approximation_file(low_dim_df).blocks, index.blocks) == (1, 6)
    assert_rows_equal(
        find_exact_top_k(index, high_dim_df.filter("vec_id % 3 = 0")),
        brute_force_knn(matrix, range(0, 300, 3), 10),
    )


def test_cell_bounds_contain_all_scores_and_prune_most_rows():
    matrix = np.random.default_rng(1).normal(size=(4000, 32))
    bin_edges = np.quantile(matrix, np.linspace(0, 1, 65), axis=0).T
    cells = np.array(
        [
            np.searchsorted(edges[1:-1], column)
            for edges, column in zip(bin_edges, matrix.T)
        ]
    ).T
    for query, (lower_bounds, upper_bounds) in zip(
        matrix, va_file.iter_score_bounds(matrix[:20], cells, bin_edges)
    ):
        assert (lower_bounds <= matrix @ query).all() and (
            matrix @ query <= upper_bounds
        ).all()
        assert (
            len(va_file.candidates(lower_bounds, upper_bounds, np.ones(4000, bool), 10))
            < 400
        )


def test_exact_search_handles_edge_case_vectors(spark):
    df = with_clashing_columns(
        create_df(
            spark,
            REAL,
            [
                *INVALID_VECTORS,
                (1, [2.0, 1.0]),
                (1, [2.0, 1.0]),
                (2, [3.0]),
                (3, [0.0, 0.0]),
            ],
        )
    )
    index = build_approximation_file(df)
    expected = [
        (1, 1, 2, 6.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 6.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_rows_equal(find_exact_top_k(index, df), expected)
    assert find_exact_top_k(index, df.limit(0)).isEmpty()
    assert find_exact_top_k(build_approximation_file(df.limit(0)), df).isEmpty()


def test_integer_scores_are_exact_within_long_range(spark):
    df = create_df(
        spark,
        WHOLE,
        [
            (0, [2**31, 1]),
            (1, [2**31, 1]),
            (2, [2**31, 2]),
            (3, [2**40, 0]),
            (4, [2**41, 0]),
        ],
    )
    result = find_exact_top_k(build_approximation_file(df), df.filter("vec_id = 0"))
    assert_rows_equal(
        result,
        [
            (0, 1, 3, 2**63 - 1),
            (0, 2, 4, 2**63 - 1),
            (0, 3, 2, 2**62 + 2),
            (0, 4, 1, 2**62 + 1),
        ],
    )


def test_exact_query_matches_brute_force_on_sample_data(spark, sample_dir):
    matrix = np.floor(1024 * load_sample_embeddings(spark, sample_dir)).astype(int)
    assert_rows_equal(
        queries.top_inner_products(spark, sample_dir),
        brute_force_knn(matrix, range(0, len(matrix), 100), 10),
    )


def test_iterates_all_cells_in_distance_order():
    first_distances, second_distances = np.split(
        np.random.default_rng(2).random(12), [5]
    )
    assert (
        list(iter_cells_by_distance(first_distances, second_distances))
        == np.argsort(
            np.add.outer(first_distances, second_distances), axis=None
        ).tolist()
    )


def test_clustered_vectors_reach_high_recall_with_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES_PER_TASK", 150)
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(40, 15))[rng.integers(40, size=4000)] + rng.normal(
        0, 0.3, (4000, 15)
    )
    df = create_df(spark, REAL, enumerate(matrix.tolist()))
    index = build_multi_index(df, sample_rows=1000, block_rows=300)
    num_candidates = calibrate_candidates(index)
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(
            index, df.filter("vec_id % 20 = 0"), candidates=num_candidates
        )
    )
    assert (
        num_candidates < 400
        and recall(
            neighbours, brute_force_knn(normalize_rows(matrix), range(0, 4000, 20), 5)
        )
        >= 0.95
    )


def test_skewed_cell_is_split_across_blocks_and_fully_searched(spark):
    matrix = np.random.default_rng(4).normal(size=(1500, 8))
    matrix[::3] = matrix[0]
    df = create_df(spark, REAL, enumerate(matrix.tolist()))
    index = build_multi_index(df, block_rows=100)
    assert (
        max(size for _, size in index.entries.groupBy("block").count().collect()) < 150
    )
    neighbours = find_nearest_neighbours(
        index, df.filter("vec_id % 300 = 0"), candidates=1
    )
    assert_rows_equal(
        neighbours, brute_force_knn(normalize_rows(matrix), range(0, 1500, 300), 5)
    )


def test_approximate_search_handles_edge_case_vectors(spark):
    valid_vectors = [
        (1, [3e200, 4e200]),
        (1, [3e200, 4e200]),
        (2, [1e-200]),
        (3, [0.0, -2.0]),
    ]
    df = with_clashing_columns(
        create_df(spark, REAL, [*INVALID_VECTORS, (15, [0.0, 0.0]), *valid_vectors])
    )
    index = build_multi_index(df)
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -0.8),
        (2, 1, 1, 0.6),
        (2, 2, 3, 0.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, -0.8),
    ]
    assert_rows_equal(find_nearest_neighbours(index, df), expected)
    assert find_nearest_neighbours(index, df.limit(0), candidates=5).isEmpty()
    assert find_nearest_neighbours(build_multi_index(df.limit(0)), df).isEmpty()


def test_approximate_query_has_exact_scores_and_high_recall_on_sample_data(
    spark, sample_dir
):
    unit_vectors = normalize_rows(load_sample_embeddings(spark, sample_dir))
    neighbours = collect_sorted_rows(queries.approximate_neighbours(spark, sample_dir))
    assert [row[3] for row in neighbours] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in neighbours], abs=1e-14
    )
    assert (
        recall(
            neighbours,
            brute_force_knn(unit_vectors, range(0, len(unit_vectors), 50), 5),
        )
        >= 0.9
    )
