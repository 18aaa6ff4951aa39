"""Tests for nearest-neighbour search and feature vector models against NumPy reference results."""

from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fourmill.operators.vectors import classify, prototypes, repair
from fourmill.operators.vectors.blocks import Block
from fourmill.operators.vectors.density import density_clusters
from fourmill.operators.vectors.descent import approximate_neighbours
from fourmill.operators.vectors.neighbours import NeighbourIndex, count_within_radius
from fourmill.plans import flowers, flowers_sql
from fourmill.settings import POINTS_PER_CELL, ROWS_PER_TASK, configured
from fourmill.sources.store import Store
from fourmill.sources.tables import create_local_df
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    rows,
    write_tables,
)


def pairwise_distances(queries, points):
    squared_distances = np.zeros((len(queries), len(points)))
    for axis in range(points.shape[1]):
        squared_distances += np.subtract.outer(queries[:, axis], points[:, axis]) ** 2
    return np.sqrt(squared_distances)


def make_edge_case_points(seed, count, width, decimals=1):
    """Generate points rounded to produce ties, with about one third duplicates and one outlier."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(count, width)).round(decimals)
    points[rng.random(count) < 1 / 3] = 0.5
    points[-1] = 1e6
    return points


def make_points_df(spark, points, id_col="id"):
    return create_local_df(
        spark, enumerate(points.tolist()), f"{id_col} long, features array<double>"
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 999),
    count=st.integers(1, 1500),
    width=st.sampled_from([1, 2, 4, 30]),
    k=st.integers(1, 30),
)
def test_block_matches_brute_force(seed, count, width, k):
    points = make_edge_case_points(seed, count, width, seed % 3)
    queries = make_edge_case_points(k, 40, width)
    true_distances = pairwise_distances(queries, points)
    block = Block(points, k)
    query_idx, point_idx, distances = block.nearest(
        queries, np.full(len(queries), np.inf), k
    )
    assert (
        point_idx.tolist()
        == np.argsort(true_distances, kind="stable")[:, :k].ravel().tolist()
    )
    assert distances.tolist() == true_distances[query_idx, point_idx].tolist()
    query_idx, _, votes = block.tally(
        queries, 0.5, np.arange(count) % 3, np.full(count, 2)
    )
    assert (
        np.bincount(query_idx, votes, len(queries)).tolist()
        == (2 * (true_distances <= 0.5).sum(1)).tolist()
    )


@pytest.mark.parametrize("width", [1, 4, 64])
def test_search_across_many_cells_is_exact(spark, tiny_limits, width):
    points = make_edge_case_points(1, 1500, width, 2)
    queries = make_edge_case_points(2, 200, width)
    index = NeighbourIndex(make_points_df(spark, points, "neighbour_id"), 7)
    assert (
        index.cells.points.groupBy("cell").count().agg(F.max("count")).first()[0] < 100
    )
    expected = [
        (query_id, int(neighbour), float(distances[neighbour]), rank)
        for query_id, distances in enumerate(pairwise_distances(queries, points))
        for rank, neighbour in enumerate(
            np.argsort(distances, kind="stable")[:7], start=1
        )
    ]
    assert_rows(index.search(make_points_df(spark, queries)), expected)


@mock.patch("fourmill.operators.vectors.cells.MAX_SAMPLED_VALUES", 300)
def test_oversized_cells_are_split_within_tasks_when_sample_is_capped(
    spark, tiny_limits
):
    points = make_edge_case_points(6, 3000, 2, 3)
    queries = make_edge_case_points(7, 300, 2, 3)
    index = NeighbourIndex(make_points_df(spark, points, "neighbour_id"), 1)
    assert index.cells.actual_size > 10 * index.cells.wanted_size
    expected = list(
        enumerate(pairwise_distances(queries, points).argmin(axis=1).tolist())
    )
    queries_df = make_points_df(spark, queries)
    assert rows(index.search(queries_df).select("id", "neighbour_id")) == expected
    approximate = rows(index.search_own_cell(queries_df).select("id", "neighbour_id"))
    assert len(approximate) == 300 and 150 < len(set(approximate) & set(expected)) < 300


def test_radius_counts_across_many_cells_are_exact(spark, tiny_limits):
    points = make_edge_case_points(3, 1500, 3)
    queries = make_edge_case_points(4, 100, 3)
    labelled_df = make_points_df(spark, points).withColumn("label", col("id") % 3)
    pairs_in_radius = np.argwhere(pairwise_distances(queries, points) <= 0.5).tolist()
    expected = Counter(
        (query_id, point_id % 3) for query_id, point_id in pairs_in_radius
    )
    result_df = count_within_radius(make_points_df(spark, queries), labelled_df, 0.5)
    assert_rows(result_df, [(*key, votes) for key, votes in expected.items()])


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (flowers.knn_choose_k, flowers_sql.CROSS_VALIDATION),
        (flowers.knn_confusion, flowers_sql.CONFUSION),
        (flowers.knn_fill_features, flowers_sql.FILLED_FEATURES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_do_not_depend_on_size_limits(
    spark, odd_tables, tiny_limits, plan, sql
):
    assert_matches_sql(plan(spark, odd_tables), odd_tables, sql)


def test_imputes_high_dimensional_samples_in_batches_of_missingness_patterns(
    spark, monkeypatch
):
    monkeypatch.setattr(repair, "_PATTERNS_AT_ONCE", 3)
    features = np.random.default_rng(0).random((66, 70))
    missing_by_row = {
        60: [0],
        61: [69],
        62: [3, 40, 68],
        63: [69],
        64: range(1, 70),
        65: [33],
    }
    donors, expected = features[:60], []
    for row, missing in missing_by_row.items():
        features[row, missing] = np.nan
        mins = donors.min(axis=0)
        ranges = np.ptp(donors, axis=0)
        diffs = ((donors - mins) / ranges).round(4) - (
            (features[row] - mins) / ranges
        ).round(4)
        nearest = np.argsort(np.nansum(diffs**2, axis=1))[:5]
        expected += [
            (row, col_idx + 1, donors[nearest, col_idx].mean()) for col_idx in missing
        ]
    df = create_local_df(
        spark, enumerate(features.tolist()), "id long, features array<double>"
    )
    assert_rows(repair.impute_features(df, 70, k=5), expected)


@pytest.mark.parametrize("features", [[np.nan], [None], [], None, [1.0, 2.0]])
def test_knn_classify_rejects_invalid_features(spark, features):
    samples = [(1, [1.0], "a"), (2, features, None)]
    df = create_local_df(spark, samples, "id int, features array<double>, label string")
    with pytest.raises(
        (PySparkException, ValueError), match="must be finite|differ in length"
    ):
        classify.knn_classify(df)


def test_no_predictions_without_labelled_flowers(spark, tmp_path):
    tables = write_tables(tmp_path, flowers=[(1, [1.0] * 4, None), (2, [2.0] * 4, "")])
    assert rows(flowers.knn_classify(spark, tables)) == []
    assert rows(flowers.radius_vote(spark, tables)) == [
        (1, None, 0, 0),
        (2, None, 0, 0),
    ]


def test_outlier_score_is_null_for_single_sample(spark):
    assert rows(repair.outlier_scores(make_points_df(spark, np.ones((1, 2))))) == [
        (0, None, None)
    ]


def test_scale_features_quarantines_invalid_rows(spark, odd_tables, tmp_path):
    scaled_df = flowers.scale_features(spark, odd_tables, str(tmp_path)).select(
        "flower_id"
    )
    rejected_df = (
        Store(spark, tmp_path).read(flowers.REJECTED_FLOWERS).select("flower_id")
    )
    assert_matches_sql(
        scaled_df.union(rejected_df), odd_tables, "SELECT flower_id FROM flowers"
    )


@pytest.mark.parametrize("cell_size", [60, 400])
def test_early_stopping_vote_is_exact_regardless_of_cell_size(
    spark, medium_tables, cell_size
):
    exact = rows(run_duckdb_query(medium_tables, flowers_sql.ELECTED_SPECIES))
    with configured(spark, {POINTS_PER_CELL.key: cell_size}):
        assert rows(flowers.approx_knn_classify(spark, medium_tables)) == [
            row[:2] for row in exact
        ]


def assert_near_neighbours(actual, ids, points):
    true_distances = pairwise_distances(points, points) + np.diag(
        np.full(len(points), np.inf)
    )
    assert [row[:2] for row in actual] == [
        (n, rank) for n in ids for rank in range(1, 16)
    ]
    neighbours = np.searchsorted(ids, [row[2] for row in actual]).reshape(-1, 15)
    distances = np.reshape([row[3] for row in actual], (-1, 15))
    assert (np.diff(np.sort(neighbours)) > 0).all() and (np.diff(distances) >= 0).all()
    assert (distances == np.take_along_axis(true_distances, neighbours, axis=1)).all()
    assert np.mean(distances <= 1.1 * np.sort(true_distances)[:, :15]) >= 0.9


def test_approximate_neighbours_meets_accuracy_target_and_is_deterministic(spark):
    points = np.random.default_rng(5).normal(size=(1200, 32))
    points[:100] = points[0]
    df = make_points_df(spark, points)
    actual = rows(approximate_neighbours(df, cell_size=150))
    assert_near_neighbours(actual, range(len(points)), points)
    assert rows(approximate_neighbours(df.repartition(3), cell_size=150)) == actual


def test_falls_back_to_exact_search_when_trees_miss_accuracy_target(spark):
    points = np.random.default_rng(6).normal(size=(300, 32))
    actual = rows(
        approximate_neighbours(
            make_points_df(spark, points), 15, 1.0, 1.0, cell_size=100
        )
    )
    true_distances = np.sort(pairwise_distances(points, points))[:, 1:16]
    assert [row[3] for row in actual] == true_distances.ravel().tolist()


def test_nearest_embeddings_across_many_cells(spark, tmp_path):
    points = (
        np.random.default_rng(7)
        .normal(size=(4500, 64))
        .astype(np.float32)
        .astype(float)
    )
    tables = write_tables(
        tmp_path, embeddings=[(*row, None) for row in enumerate(points.tolist())]
    )
    actual = rows(
        flowers.approx_nearest_embeddings(spark, tables).where("vec_id < 300")
    )
    true_distances = np.sort(pairwise_distances(points[:300], points))[:, 1:16]
    assert (
        np.mean(
            np.reshape([row[3] for row in actual], (-1, 15)) <= 1.1 * true_distances
        )
        >= 0.9
    )


def test_nearest_embeddings(spark, small_tables):
    ids, vectors = zip(
        *rows(
            run_duckdb_query(small_tables, "SELECT vec_id, embedding FROM embeddings")
        )
    )
    actual = rows(flowers.approx_nearest_embeddings(spark, small_tables))
    assert_near_neighbours(actual, ids, np.array(vectors))


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_approx_quantiles_meet_rank_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_rows_sql = (
        f"FROM flowers SEMI JOIN ({flowers_sql.SCALED_FEATURES}) USING (flower_id)"
    )
    features = np.array(
        run_duckdb_query(data_dir, valid_rows_sql)["features"].to_pylist()
    )
    actual = rows(flowers.approx_feature_quantiles(spark, data_dir))
    assert len(actual) == 28
    for feature_no, pct, estimate, n in actual:
        values = features[:, feature_no - 1]
        assert n == len(values) and estimate in values
        assert (values < estimate).sum() <= n * (pct + 0.5) / 100 + 1
        assert (values <= estimate).sum() >= n * (pct - 0.5) / 100 - 1


def read_scaled_flowers(data_dir):
    ids, *features, species, _ = zip(
        *rows(run_duckdb_query(data_dir, flowers_sql.SCALED_FEATURES))
    )
    return (
        np.array(ids),
        np.transpose(features),
        np.array([name or "" for name in species]),
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_flower_clusters_match_reference_kmeans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids, points, species = read_scaled_flowers(data_dir)
    top_species = Counter(sorted(species[species != ""])).most_common(3)
    centroids = np.array(
        [points[species == name].mean(axis=0) for name, _ in top_species]
    )
    for _ in range(10):
        assignments = pairwise_distances(points, centroids).argmin(axis=1)
        for cluster_id in set(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    distances = pairwise_distances(points, centroids)
    expected = zip(
        ids.tolist(),
        (distances.argmin(axis=1) + 1).tolist(),
        distances.min(axis=1).tolist(),
    )
    assert_rows(flowers.flower_clusters(spark, data_dir), expected)


def make_clustered_samples(species_count, cluster_count, size):
    rng = np.random.default_rng(8)
    centres = rng.uniform(0, 100, (cluster_count, 4))
    cluster_ids = np.arange(size) // 5 % cluster_count
    points = centres[cluster_ids] + rng.normal(size=(size, 4))
    return [
        (n, p, f"s{cluster_ids[n] % species_count}")
        for n, p in enumerate(points.tolist())
    ]


def make_noisy_shells(size):
    """Generate samples labelled by concentric shell, with about 20% of labels drawn at random."""
    rng = np.random.default_rng(9)
    points = rng.normal(size=(size, 4))
    shells = (1.5 * np.linalg.norm(points, axis=1)).astype(int) % 3
    species = np.where(rng.random(size) < 0.2, rng.integers(0, 3, size), shells)
    return [(n, p, f"s{species[n]}") for n, p in enumerate(points.tolist())]


@pytest.mark.parametrize(
    "kind",
    [
        *("as given", "an outlier", "400 species", "noisy shells"),
        *("one clump each", "two clumps each", "25 clumps each", "150 clumps each"),
    ],
)
def test_species_classifier_accuracy_is_close_to_knn(
    spark, medium_tables, tmp_path, kind
):
    base_samples = rows(run_duckdb_query(medium_tables, "FROM flowers"))
    (majority_class, _), *_ = Counter(row[2] for row in base_samples).most_common()
    datasets = {
        "as given": base_samples,
        "an outlier": [*base_samples, (-1, [9999.0] * 4, majority_class)],
        "two clumps each": make_clustered_samples(3, 6, 1800),
        "400 species": make_clustered_samples(400, 400, 8000),
        "one clump each": make_clustered_samples(3, 3, 1800),
        "25 clumps each": make_clustered_samples(3, 75, 4000),
        "150 clumps each": make_clustered_samples(3, 450, 15_000),
        "noisy shells": make_noisy_shells(6000),
    }
    tables = write_tables(tmp_path, flowers=datasets[kind])
    ids, points, species = read_scaled_flowers(tables)
    is_train = (species != "") & (ids % 5 != 0)
    is_test = (species != "") & (ids % 5 == 0)
    nearest = np.argsort(
        pairwise_distances(points[is_test], points[is_train]), kind="stable"
    )[:, :15]
    knn_labels = [
        max(row, key=lambda s: (row.count(s), s))
        for row in species[is_train][nearest].tolist()
    ]
    actual = rows(flowers.species_classifier(spark, tables))
    assert [row[0] for row in actual] == ids[~is_train].tolist()
    accuracy = np.mean([correct for *_, correct in actual if correct is not None])
    assert accuracy >= np.mean(knn_labels == species[is_test]) - 0.05


def test_prototype_count_depends_on_errors_not_row_count():
    def count_prototypes(size, max_prototypes):
        _, points, species = zip(*make_clustered_samples(3, 60, size))
        labels = np.unique(species, return_inverse=True)[1]
        return len(
            prototypes.select_prototypes(np.array(points), labels, max_prototypes)
        )

    assert (
        40 < count_prototypes(3000, 500) < 80
        and 40 < count_prototypes(30_000, 500) < 80
    )
    assert count_prototypes(3000, 20) == 20


def test_species_classifier_handles_single_sample_classes_and_constant_features(
    spark, tmp_path
):
    low = [1.0, 1.0, 1.0, 7.0]
    high = [2.0, 2.0, 1.0, 7.0]
    samples = [
        (1, low, "a"),
        (2, high, "b"),
        (5, low, "secret"),
        (6, high, ""),
        (7, None, None),
    ]
    result_df = flowers.species_classifier(
        spark, write_tables(tmp_path, flowers=samples)
    )
    assert rows(result_df) == [(5, "a", False), (6, "b", None)]


@pytest.mark.parametrize(
    "limits", [{}, {POINTS_PER_CELL.key: 40, ROWS_PER_TASK.key: 200}]
)
def test_density_clusters_match_reference_dbscan(spark, limits):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(600, 2)) + 5 * rng.integers(0, 3, (600, 2))).round(1)
    points[:60] = points[0]
    distances = pairwise_distances(points, points)
    core_distances = np.sort(distances)[:, 15]
    radius = np.sort(core_distances)[299]
    is_core = core_distances <= radius
    labels = np.arange(600)
    dist_to_cores = np.where(is_core & (distances <= radius), distances, np.inf)
    for _ in range(50):
        labels = np.where(np.isfinite(dist_to_cores), labels, 600).min(axis=1)
    clusters = np.where(
        np.isfinite(dist_to_cores).any(axis=1),
        labels[dist_to_cores.argmin(axis=1)],
        None,
    )
    with configured(spark, limits):
        result_df = density_clusters(make_points_df(spark, points))
        assert_rows(result_df, zip(range(600), clusters.tolist(), is_core.tolist()))
    assert len(set(clusters)) > 3


def test_density_clusters_returns_no_rows_for_too_few_points(spark):
    assert density_clusters(make_points_df(spark, np.eye(15))).collect() == []
