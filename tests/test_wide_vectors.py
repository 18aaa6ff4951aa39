"""Tests for the correctness and cost of exact and approximate high-dimensional vector search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fourmill.operators.vectors import classify
from fourmill.operators.vectors.descent import approximate_neighbours
from fourmill.operators.vectors.grid import GridIndex, grid_shape
from fourmill.operators.vectors.pivots import Pivots
from fourmill.settings import POINTS_PER_CELL, configured
from fourmill.sources.tables import create_local_df
from tests.support import rows
from tests.test_vectors import (
    pairwise_distances,
    make_points_df,
    assert_near_neighbours,
    make_edge_case_points,
)

SIXTEEN_TILES_CONF = {POINTS_PER_CELL.key: 100, "spark.sql.shuffle.partitions": 16}


def build_verified_index(spark, queries, points, k):
    """Build a GridIndex, assert that its results match brute-force search, and return it."""
    index = GridIndex(make_points_df(spark, points, "neighbour_id"), k)
    expected = [
        (query_id, int(neighbour), float(distances[neighbour]), rank)
        for query_id, distances in enumerate(pairwise_distances(queries, points))
        for rank, neighbour in enumerate(
            np.argsort(distances, kind="stable")[:k], start=1
        )
    ]
    assert rows(index.search(make_points_df(spark, queries))) == sorted(expected)
    return index


def make_low_rank_vectors(seed, count, rank):
    """Generate 64-dimensional vectors in a random, non-axis-aligned subspace of the given rank."""
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, rank)) @ rng.normal(size=(rank, 64))


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 999),
    width=st.sampled_from([1, 3, 64]),
    count=st.integers(1, 40),
    offset=st.sampled_from([0, 1e9]),
)
def test_pivot_rings_include_all_points_within_radius(seed, width, count, offset):
    points = make_edge_case_points(seed, 300, width, seed % 3) + offset
    queries = make_edge_case_points(seed + 1, 50, width) + offset
    pivots = Pivots.fit(points[::-1], count)
    true_distances = pairwise_distances(queries, points)
    radii, (cells, pivot_dists) = np.sort(true_distances)[:, seed % 20], pivots.locate(
        points
    )
    lower, upper = pivots.rings(queries, pivots.locate(queries)[0], radii)
    assert ((lower[:, cells] <= pivot_dists) & (pivot_dists <= upper[:, cells]))[
        true_distances <= radii[:, None]
    ].all()


def test_replication_scales_with_sqrt_of_tile_count_until_tile_capacity():
    assert grid_shape(40_000, 1_000_000, 100, 50_000) == (2, 50)
    assert grid_shape(400_000, 10_000_000, 400, 50_000) == (4, 100)
    assert grid_shape(10**8, 10**9, 400, 50_000) == (500, 313)
    assert grid_shape(1, 1, 1, 50_000) == (1, 1)


@pytest.mark.parametrize("width", [2, 64])
def test_search_handles_ties_duplicates_and_outliers_across_tiles(
    spark, tiny_limits, width
):
    index = build_verified_index(
        spark,
        make_edge_case_points(2, 400, width),
        make_edge_case_points(1, 4500, width),
        7,
    )
    assert index.work["tiles"] > 2


def test_unclustered_vectors_are_replicated_per_grid_column_not_per_cell(spark):
    queries, points = np.split(np.random.default_rng(1).normal(size=(5000, 64)), [1000])
    with configured(spark, SIXTEEN_TILES_CONF):
        index = build_verified_index(spark, queries, points, 15)
    assert len(index.pivots) > 50 and index.work["tiles"] == 15
    assert (
        index.work["query_copies"] < 7 * 1000 and index.work["point_copies"] < 5 * 4000
    )


def test_pivot_pruning_reduces_shuffle_and_comparisons_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = 4 * rng.normal(size=(16, 64))[np.arange(5000) % 16] + rng.normal(
        size=(5000, 64)
    )
    with configured(spark, SIXTEEN_TILES_CONF):
        metrics = build_verified_index(spark, *np.split(vectors, [1000]), 15).work
    assert metrics["distances"] < 0.15 * 1000 * 4000
    assert metrics["query_copies"] < 3.5 * 1000 and metrics["point_copies"] < 3 * 4000


@pytest.mark.parametrize("queries, points", [(0, 30), (5, 0), (300, 1), (300, 14)])
def test_search_handles_few_queries_or_points(spark, tiny_limits, queries, points):
    vectors = np.random.default_rng(3).normal(size=(queries + points, 20))
    build_verified_index(spark, vectors[:queries], vectors[queries:], 15)


def test_high_dimensional_queries_with_duplicate_ids_merge_neighbours(spark):
    labelled = [(n, [float(n)] * 20, "low" if n < 5 else "high") for n in range(10)]
    queries = [(77, [0.4] * 20, None), (77, [9.0] * 20, None), (78, [8.0] * 20, None)]
    df = create_local_df(
        spark, labelled + queries, "id int, features array<double>, label string"
    )
    assert rows(classify.knn_classify(df, k=3)) == [(77, "low", 2), (78, "high", 3)]


def test_nn_descent_recovers_neighbours_missed_by_trees(spark):
    points = make_low_rank_vectors(4, 3000, 10)
    rounds = []
    actual = rows(
        approximate_neighbours(
            make_points_df(spark, points), cell_size=48, rounds=rounds
        )
    )
    assert_near_neighbours(actual, range(len(points)), points)
    tree_round, *later_rounds = rounds
    assert (
        tree_round.coverage < 0.7
        and {step.kind for step in later_rounds} == {"descent"}
        and len(later_rounds) < 4
    )
    assert sum(step.pairs for step in rounds) < len(points) ** 2 / 3


def test_nn_descent_with_duplicate_vectors_is_deterministic_regardless_of_row_order(
    spark,
):
    points = make_low_rank_vectors(5, 1500, 10)
    rounds = []
    points[::3] = points[0]
    df = make_points_df(spark, points)
    actual = rows(approximate_neighbours(df, cell_size=40, rounds=rounds))
    assert_near_neighbours(actual, range(len(points)), points)
    assert rounds[-1].kind == "descent"
    with configured(
        spark, {"spark.fourmill.broadcastBytes": 1, "spark.fourmill.rowsPerTask": 200}
    ):
        assert rows(approximate_neighbours(df.repartition(3), cell_size=40)) == actual
