import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fourmill.llm import plans
from fourmill.llm.qdwh import eigenpairs, polar_factor
from fourmill.llm.whitening import fit_whitening
from fourmill.sources.tables import create_local_df
from tests.support import run_duckdb_query, rows, write_tables

SPECTRA = {
    "spread": lambda rng, size: rng.normal(size=size),
    "graded": lambda rng, size: 10.0 ** -rng.uniform(0, 18, size),
    "tied": lambda rng, size: rng.integers(0, 3, size).astype(float),
    "crowded": lambda rng, size: 1 + 1e-14 * rng.normal(size=size),
    "one direction": lambda rng, size: 1e150 * (np.arange(size) == 0),
}


def make_embeddings_df(spark, vectors):
    df = create_local_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    )
    return df.repartition(3, "vec_id")


def test_polar_factor_equals_sign_of_nearly_singular_matrix():
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(6, 6))).Q
    eigenvalues = np.array([5, 1e-3, 1e-12, -1e-2, -1, -7])
    actual = polar_factor(basis * eigenvalues @ basis.T)
    assert actual == pytest.approx(basis * np.sign(eigenvalues) @ basis.T, abs=1e-12)


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 9999),
    size=st.integers(1, 40),
    kind=st.sampled_from(sorted(SPECTRA)),
    mixed=st.integers(0, 40),
)
def test_eigenpairs_are_accurate_to_double_precision(seed, size, kind, mixed):
    rng = np.random.default_rng(seed)
    basis = np.eye(size)
    mixed = min(mixed, size)
    basis[:mixed, :mixed] = np.linalg.qr(rng.normal(size=(mixed, mixed))).Q
    spectrum = SPECTRA[kind](rng, size)
    matrix = basis * spectrum @ basis.T
    tolerance = 2e-13 * np.abs(spectrum).max()
    eigenvalues, eigenvectors = eigenpairs(matrix)
    assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(size)).max() < 1e-14


def test_shift_equal_to_eigenvalue_is_replaced():
    eigenvalues, _ = eigenpairs(np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]))
    assert eigenvalues == pytest.approx(
        [2 + math.sqrt(2), 2, 2 - math.sqrt(2)], abs=1e-14
    )


def test_whitening_is_accurate_with_large_offset_and_uneven_scales(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(900, 8)) * np.logspace(-2, 2, 8) @ rng.normal(size=(8, 8))
        + 1e7
    )
    points[:300] = points[0]
    df = make_embeddings_df(spark, points.tolist())
    model = fit_whitening(df)
    expected_variances = (
        np.linalg.svd(points - points.mean(axis=0), compute_uv=False) ** 2 / 900
    )
    assert model.count == 900 and model.variances == pytest.approx(
        expected_variances, rel=1e-5
    )
    whitened = np.array(
        [row[1] for row in rows(df.select("vec_id", model.whiten("embedding")))]
    )
    error = np.abs(np.cov(whitened.T, bias=True) - np.eye(8)).max()
    assert error < 1e-5 and model.identity_error(df) == pytest.approx(error, abs=1e-12)
    assert model.identity_error(df.where("vec_id >= 300")) > 0.1


def test_plan_matches_numpy_reference(spark, small_tables):
    ids, vectors = zip(
        *rows(
            run_duckdb_query(small_tables, "SELECT vec_id, embedding FROM embeddings")
        )
    )
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    n = len(ids)
    eigenvalues, components = np.linalg.eigh(np.cov(x.T, bias=True))
    whitened = ((n * x - x.sum(axis=0)) / n @ components / np.sqrt(eigenvalues))[
        :, :-33:-1
    ]
    result_df = plans.whitened_embeddings(spark, small_tables)
    assert (
        " ".join(dict(result_df.dtypes).values())
        == "bigint int bigint bigint double double double"
    )
    actual = rows(result_df)
    squared_deviations = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    expected = [
        (i, c, n, d) for i, d in zip(ids, squared_deviations) for c in range(1, 33)
    ]
    assert [row[:4] for row in actual] == expected
    coordinates, explained_ratios, errors = np.array(
        [row[4:] for row in actual]
    ).T.reshape(3, n, 32)
    signs = np.sign((coordinates * whitened).sum(axis=0))
    assert np.abs(coordinates * signs - whitened).max() < 1e-9
    assert (
        np.abs(explained_ratios / (eigenvalues / eigenvalues.sum())[:-33:-1] - 1).max()
        < 1e-12
    )
    assert len(np.unique(errors)) == 1 and 0 < errors.max() < 1e-12


def test_edge_case_rows(spark):
    valid_vectors = [
        [1.0, 2.0, 0.1],
        [3.0, 6.0, 0.1],
        [3.0, 6.0, 0.1],
        [5.0, 10.0, 0.1],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, 1.0, -math.inf],
        [1e200] * 3,
    ]
    df = make_embeddings_df(
        spark, [*valid_vectors, *invalid_vectors, [1.0], [0.5] * 100_000]
    )
    df = df.withColumns(
        dict.fromkeys("vector row cells pos col n width".split(), lit("x"))
    )
    model = fit_whitening(df, components=2)
    assert model.count == 4 and model.explained == pytest.approx([1])
    actual = [row[1] for row in rows(df.select("vec_id", model.whiten("embedding")))]
    assert np.ravel(actual[:4]) == pytest.approx([-math.sqrt(2), 0, 0, math.sqrt(2)])
    assert actual[4:] == [None] * 8


def test_equal_variances_whiten_to_identity_covariance(spark):
    df = make_embeddings_df(spark, np.vstack([np.eye(5), -np.eye(5)]).tolist())
    model = fit_whitening(df)
    assert (
        model.explained == pytest.approx([0.2] * 5) and model.identity_error(df) < 1e-14
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 7])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert fit_whitening(make_embeddings_df(spark, vectors)).variances.size == 0
    data_dir = write_tables(
        tmp_path, embeddings=[(1, vector, None) for vector in vectors]
    )
    assert plans.whitened_embeddings(spark, data_dir).collect() == []


def test_plan_keeps_null_ids_and_handles_bigint_overflow(spark, tmp_path):
    vectors = [
        (None, [0.0]),
        (1, [2.0**40]),
        (2, [2.0**41]),
        (3, [-3e38]),
        (4, [math.nan]),
    ]
    data_dir = write_tables(tmp_path, embeddings=[(*row, None) for row in vectors])
    actual = rows(plans.whitened_embeddings(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (None, 1, 3, None),
        (1, 1, 3, 0),
        (2, 1, 3, None),
    ]
