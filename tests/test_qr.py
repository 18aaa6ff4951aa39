"""Test stored QR factors against extended-precision Gram-Schmidt on the full matrix."""

import numpy as np

from fourmill.plans import matrices
from fourmill.settings import configured
from fourmill.sources.store import Store
from tests.support import run_duckdb_query, rows, write_tables


def gram_schmidt(matrix):
    matrix = matrix.astype(np.longdouble)
    q = np.zeros_like(matrix)
    for col_index, column in enumerate(matrix.T):
        residual = column - q @ (q.T @ column)
        residual -= q @ (q.T @ residual)
        if (norm := np.sqrt(residual @ residual)) > 1e-9 * np.sqrt(column @ column):
            q[:, col_index] = residual / norm
    return q.astype(float)


def assert_factors(spark, tables_dir, output_dir):
    q_cells = rows(matrices.matrix_qr_job(spark, tables_dir, str(output_dir)))
    r_cells = rows(Store(spark, output_dir).read(matrices.R_FACTORS))
    valid_row_filter = (
        "len(vals) = 50 AND len(list_filter(vals, lambda x: isfinite(x))) = 50"
    )
    input_rows = rows(
        run_duckdb_query(tables_dir, f"FROM matrix_rows WHERE {valid_row_filter}")
    )
    assert [cell[:3] for cell in q_cells] == [
        (n, c, m) for n, m, _ in input_rows for c in range(1, 51)
    ]
    for name in {row[1] for row in input_rows}:
        matrix = np.array([row[2] for row in input_rows if row[1] == name])
        r = np.zeros((50, 50))
        q = np.reshape([cell[3] for cell in q_cells if cell[2] == name], (-1, 50))
        r[np.triu_indices(50)] = [cell[3] for cell in r_cells if cell[0] == name]
        assert np.abs(q - gram_schmidt(matrix)).max() < 1e-5 / np.sqrt(len(q))
        assert np.abs(q.T @ q - np.diag(q.any(axis=0))).max() < 1e-13
        assert np.abs(r - np.triu(q.T @ matrix)).max() <= 1e-12 * np.abs(r).max()


def test_factorizes_sample_matrices(spark, medium_tables, tmp_path):
    assert_factors(spark, medium_tables, tmp_path)


def test_factorizes_ill_conditioned_rank_deficient_near_zero_and_wide_matrices(
    spark, tiny_limits, tmp_path
):
    rng = np.random.default_rng(0)
    ill_conditioned = rng.normal(size=(300, 1)) + 1e-7 * rng.normal(size=(300, 50))
    rank_deficient = (
        rng.integers(-3, 4, (200, 6))
        @ rng.integers(-3, 4, (6, 50))
        * (np.arange(50) > 0)
    )
    cases = {
        "parallel": ill_conditioned,
        "dependent": rank_deficient.astype(float),
        "tiny": 1e-200 * rng.normal(size=(70, 50)),
        "short": np.repeat(rng.normal(size=(4, 50)), 2, axis=0),
        "zero": np.zeros((1, 50)),
    }
    named_rows = [
        (name, row) for name, matrix in cases.items() for row in matrix.tolist()
    ]
    tables_dir = write_tables(
        tmp_path / "in", matrix_rows=[(n, *row) for n, row in enumerate(named_rows)]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 64}):
        assert_factors(spark, tables_dir, tmp_path / "out")
