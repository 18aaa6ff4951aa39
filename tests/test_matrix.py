"""Compare matrix decompositions and estimates with NumPy."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from fourmill.operators.matrix import norms, spectral
from fourmill.plans import matrices
from fourmill.settings import configured
from fourmill.sources.store import Store
from fourmill.sources.tables import SCHEMAS, read_table, create_local_df
from tests.support import assert_rows, run_duckdb_query, rows


@pytest.fixture(params=["medium_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_wide_matrices(data_dir):
    """Yield (name, row IDs, cells, all-finite row mask) for each matrix's 50-column rows."""
    rows_by_matrix = defaultdict(list)
    for row_id, name, vals in rows(
        run_duckdb_query(data_dir, "FROM matrix_rows WHERE len(vals) = 50")
    ):
        rows_by_matrix[name].append((row_id, vals))
    for name, records in rows_by_matrix.items():
        ids, vals = zip(*records)
        cells = np.array(vals, dtype=float)
        yield name, np.array(ids), cells, np.isfinite(cells).all(axis=1)


def reference_principal_components(cells):
    components = np.linalg.eigh(np.cov(cells.T)).eigenvectors[:, :-4:-1]
    return components * np.sign(components[np.abs(components).argmax(axis=0), range(3)])


def make_matrix_df(spark, cells):
    records = [(row_id, "m", vals) for row_id, vals in enumerate(cells.tolist())]
    return create_local_df(spark, records, SCHEMAS["matrix_rows"])


def test_frobenius_norm_raises_on_null_cell(spark):
    df = create_local_df(spark, [(1, "m", [3.0, None])], SCHEMAS["matrix_rows"])
    with pytest.raises(PySparkException, match="a cell is null"):
        norms.frobenius_norm(df).collect()


def test_singular_values(spark, data_dir):
    expected = []
    for name, _, cells, complete in read_wide_matrices(data_dir):
        values = np.linalg.svd(cells[complete], compute_uv=False)
        for k, value in enumerate(values[:10].tolist(), start=1):
            expected.append((name, k, value, float(np.linalg.norm(values[k:]))))
    assert_rows(matrices.singular_values(spark, data_dir), expected)


def test_principal_components(spark, data_dir, tmp_path):
    expected = []
    for name, ids, cells, complete in read_wide_matrices(data_dir):
        if complete.sum() >= 10:
            complete_rows = cells[complete]
            scores = (
                complete_rows - complete_rows.mean(axis=0)
            ) @ reference_principal_components(complete_rows)
            expected += [
                (n, name, *row)
                for n, row in zip(ids[complete].tolist(), scores.tolist())
            ]
    assert_rows(
        matrices.principal_components(spark, data_dir, str(tmp_path)), expected, 1e-8
    )
    saved_components = Store(spark, tmp_path).read(spectral.DIRECTIONS).collect()
    assert {row.matrix_name for row in saved_components} == {row[1] for row in expected}


def test_low_rank_residuals(spark, data_dir):
    expected = []
    for name, ids, cells, complete in read_wide_matrices(data_dir):
        if complete.sum() >= 10:
            centred = cells[complete] - cells[complete].mean(axis=0)
            components = reference_principal_components(centred)
            residual_norms = np.linalg.norm(
                centred - centred @ components @ components.T, axis=1
            )
            expected += [
                (n, name, x)
                for n, x in zip(ids[complete].tolist(), residual_norms.tolist())
            ]
    assert_rows(matrices.low_rank_residuals(spark, data_dir), expected, 1e-8)


def test_matrix_completion(spark, data_dir):
    expected = []
    for name, ids, cells, complete in read_wide_matrices(data_dir):
        for row_id, row in zip(ids[~complete].tolist(), cells[~complete]):
            observed = np.isfinite(row)
            if complete.sum() >= 10 and observed.sum() >= 40:
                means = cells[complete].mean(axis=0)
                components = reference_principal_components(cells[complete])
                coefficients = np.linalg.lstsq(
                    components[observed], (row - means)[observed]
                )[0]
                fitted = (means + components @ coefficients).tolist()
                expected += [
                    (row_id, i + 1, name, fitted[i])
                    for i in range(50)
                    if not observed[i]
                ]
    assert expected
    assert_rows(matrices.matrix_completion(spark, data_dir), expected, 1e-8)


def test_completed_norm_includes_imputed_rows(spark, data_dir):
    imputed = {
        row[:2]: row[3] for row in rows(matrices.matrix_completion(spark, data_dir))
    }
    sum_squares = defaultdict(float)
    for row_id, name, vals in rows(
        run_duckdb_query(data_dir, "FROM matrix_rows WHERE vals IS NOT NULL")
    ):
        cells = np.array(
            [imputed.get((row_id, n), x) for n, x in enumerate(vals, 1)], dtype=float
        )
        if np.isfinite(cells).all():
            sum_squares[name] += float(cells @ cells)
    expected = [(name, total**0.5) for name, total in sum_squares.items()]
    assert_rows(matrices.completed_frobenius_norm(spark, data_dir), expected)


def test_correlations_are_stable_with_large_offset_and_small_batches(spark):
    cells = np.random.default_rng(1).integers(0, 8, (300, 4)) / 8
    cells[:, 3] = 0.1
    reference_corr = np.corrcoef(cells[:, :3].T)
    expected = [
        ("m", a + 1, b + 1, float(reference_corr[a, b]) if b < 3 else None)
        for a, b in combinations(range(4), 2)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_rows(
            spectral.column_correlations(make_matrix_df(spark, cells + 1e14)), expected
        )


def test_low_rank_matrix_has_no_residual(spark):
    rng = np.random.default_rng(2)
    cells = rng.normal(size=(500, 2)) @ rng.normal(size=(2, 20))
    residuals = [
        row[3] for row in rows(spectral.singular_values(make_matrix_df(spark, cells)))
    ]
    assert residuals[0] > 1 and max(residuals[1:]) < 1e-12 * np.linalg.norm(cells)


def test_overflow_in_one_matrix_does_not_affect_others(spark):
    overflow_rows = [(n, "huge", [(-1) ** n * 1.7e308, 1.0]) for n in range(4)]
    df = create_local_df(
        spark, [*overflow_rows, (4, "plain", [3.0, 4.0])], SCHEMAS["matrix_rows"]
    )
    expected = [("huge", 1, np.nan, np.nan), ("plain", 1, 5.0, 0.0)]
    assert_rows(spectral.singular_values(df, count=1), expected)


def test_sampled_norms_are_within_error_bounds(spark, data_dir):
    squared_norms = defaultdict(list)
    for row in matrices.row_norms(spark, data_dir).collect():
        squared_norms[row.matrix_name].append(row.sum_squares)
    actual = rows(matrices.sampled_frobenius_norm(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (name, len(s)) for name, s in squared_norms.items()
    )
    for name, n, sample_size, estimate in actual:
        assert abs(sample_size - n / 10) <= 1.5 * np.sqrt(n) + 1
        assert abs(estimate**2 - sum(squared_norms[name])) <= 15 * np.linalg.norm(
            squared_norms[name]
        )


def test_sampling_does_not_depend_on_row_order(spark, small_tables):
    df = read_table(spark, small_tables, "matrix_rows")
    assert_rows(norms.sampled_norms(df.repartition(5)), rows(norms.sampled_norms(df)))


def test_column_regression(spark, data_dir):
    expected = []
    for name, _, cells, complete in read_wide_matrices(data_dir):
        if complete.sum() >= 10:
            features = cells[complete, :-1]
            target = cells[complete, -1]
            stddev = np.where(
                np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
            )
            design_matrix = np.vstack(
                [(features - features.mean(axis=0)) / stddev, np.eye(49)]
            )
            design_matrix[-49:] *= np.sqrt(0.001 * len(target))
            augmented_target = np.append(target - target.mean(), np.zeros(49))
            weights = np.linalg.lstsq(design_matrix, augmented_target)[0] / stddev
            residuals = target - features @ weights
            coefficients = enumerate([residuals.mean(), *weights])
            expected += [
                (name, col_no, weight, residuals.std())
                for col_no, weight in coefficients
            ]
    assert_rows(matrices.column_regression(spark, data_dir), expected, abs_tol=1e-6)
