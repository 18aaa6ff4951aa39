"""Correlations, singular values and low-rank models of tall matrices.

The fitting functions require rows of equal length that contain only finite values.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, flatten, zip_with

from fourmill.functions.numeric import dot_product, is_finite, row_sum_squares
from fourmill.operators.arrays import to_lists, to_matrix
from fourmill.operators.matrix.norms import explode_cells
from fourmill.operators.matrix.summary import Factor, from_factors
from fourmill.operators.skew import join_lookup
from fourmill.shipping import register_module_by_value
from fourmill.sources.store import Dataset

register_module_by_value(__name__)

DIRECTIONS = Dataset(
    "directions",
    "matrix_name string, means array<double>, directions array<array<double>>",
)


def column_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns, or null if either is constant.

    Returns ``matrix_name, col_a, col_b, correlation``, with ``col_a < col_b``.
    """

    def correlate(factor: Factor) -> dict:
        col_norms = np.hypot.reduce(factor.centred, axis=0, initial=0.0)
        is_constant = col_norms == 0
        unit_cols = factor.centred / np.where(is_constant, 1.0, col_norms)
        a, b = (index.astype(np.int32) for index in np.triu_indices(len(col_norms), 1))
        values = pa.array(
            np.clip(unit_cols.T @ unit_cols, -1, 1)[a, b],
            mask=is_constant[a] | is_constant[b],
        )
        return {"col_a": a + 1, "col_b": b + 1, "correlation": values}

    return from_factors(df, correlate, "col_a int, col_b int, correlation double")


def singular_values(df: DataFrame, count: int = 10) -> DataFrame:
    """Return ``matrix_name, k, singular_value, residual_norm`` for the top ``count`` values.

    The residual is the Frobenius distance to the best rank-k approximation.
    """

    def decompose(factor: Factor) -> dict:
        values = _svd(factor.uncentred)[0]
        residuals = np.hypot.accumulate(np.append(values, 0.0)[::-1])[::-1][1:]
        ranks = np.arange(1, min(count, len(values)) + 1, dtype=np.int32)
        return {
            "k": ranks,
            "singular_value": values[:count],
            "residual_norm": residuals[:count],
        }

    return from_factors(
        df, decompose, "k int, singular_value double, residual_norm double"
    )


def regress_last_column(
    df: DataFrame, penalty: float = 0.001, min_rows: int = 10
) -> DataFrame:
    """Fit a ridge regression of each matrix's last column on its other columns.

    Returns ``matrix_name, col_no, weight, rms_error``, where column 0 is the intercept. The penalty
    applies to the weights of the standardised columns, so a constant column gets zero weight.
    Matrices with fewer than ``min_rows`` rows are skipped.
    """

    def fit_ridge(factor: Factor) -> dict:
        features = factor.centred[:, :-1]
        target = factor.centred[:, -1]
        col_norms = np.hypot.reduce(features, axis=0, initial=0.0)
        col_norms[col_norms == 0] = np.inf
        unit_cols = features / col_norms
        sigma, vt = _svd(
            np.vstack([unit_cols, np.sqrt(penalty) * np.eye(len(col_norms))])
        )
        weights = vt.T @ (vt @ unit_cols.T @ target / sigma**2) / col_norms
        rmse = np.hypot.reduce(target - features @ weights, initial=0.0) / np.sqrt(
            factor.height
        )
        weights = np.append(factor.means[-1] - factor.means[:-1] @ weights, weights)
        indices = np.arange(len(weights) * (factor.height >= min_rows), dtype=np.int32)
        return {
            "col_no": indices,
            "weight": weights[indices],
            "rms_error": np.full(len(indices), rmse),
        }

    return from_factors(df, fit_ridge, "col_no int, weight double, rms_error double")


def principal_directions(
    df: DataFrame, count: int = 3, min_rows: int = 10
) -> DataFrame:
    """Fit PCA per matrix, returning column ``means`` and the top ``count`` unit ``directions``.

    Each direction is oriented so that its largest-magnitude entry is positive. Matrices with fewer
    than ``min_rows`` rows are skipped.
    """

    def fit_pca(factor: Factor) -> dict:
        padded = np.vstack([factor.centred, np.zeros_like(factor.origin)])
        directions = _svd(padded)[1][:count]
        largest_entries = directions[
            np.arange(len(directions)), np.abs(directions).argmax(axis=1)
        ]
        oriented = to_lists(directions * np.sign(largest_entries)[:, None])
        output_slice = slice(int(factor.height >= min_rows))
        return {
            "means": to_lists(factor.means[None])[output_slice],
            "directions": pa.ListArray.from_arrays([0, len(oriented)], oriented)[
                output_slice
            ],
        }

    return from_factors(
        df, fit_pca, "means array<double>, directions array<array<double>>"
    )


def project(df: DataFrame, models: DataFrame, count: int = 3) -> DataFrame:
    """Project each centred row onto its matrix's top principal directions as ``score_1``, ...

    ``residual`` is the reconstruction error: the distance from the row to its projection.
    """
    directions = col("directions")
    scores = {
        f"score_{i + 1}": dot_product("offsets", directions[i]) for i in range(count)
    }
    explained_squares = " + ".join(f"{name} * {name}" for name in scores)
    return (
        join_lookup(df, models, "matrix_name")
        .withColumn("offsets", zip_with("vals", "means", lambda val, mean: val - mean))
        .withColumns({**scores, "squares": row_sum_squares("offsets")})
        .withColumn(
            "residual", expr(f"sqrt(greatest(squares - ({explained_squares}), 0D))")
        )
        .select("row_id", "matrix_name", *scores, "residual")
    )


def impute_rows(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``completed``, a copy of ``vals`` with null, NaN and infinite cells imputed.

    Imputed values come from a least-squares fit of the matrix's PCA model to the row's finite cells.
    Rows of matrices without a model are dropped.
    """

    @arrow_udf("array<double>")
    def impute(vals: pa.Array, means: pa.Array, directions: pa.Array) -> pa.Array:
        cells = to_matrix(vals)
        col_means = to_matrix(means)
        is_observed = np.isfinite(cells)
        basis = to_matrix(directions).reshape(len(col_means), -1, col_means.shape[1])
        pseudoinverse = np.linalg.pinv(
            np.nan_to_num(basis) * is_observed[:, None], rcond=1e-12
        )
        scores = np.where(is_observed, cells - col_means, 0.0)[:, None] @ pseudoinverse
        return to_lists(
            np.where(is_observed, cells, col_means + (scores @ basis)[:, 0])
        )

    imputed = impute("vals", "means", flatten("directions")).alias("completed")
    return join_lookup(df, models, "matrix_name").select(*df.columns, imputed)


def impute_cells(df: DataFrame, models: DataFrame) -> DataFrame:
    """Return ``row_id, col_no, matrix_name, filled_val`` for each cell ``impute_rows`` fills."""
    return (
        explode_cells(impute_rows(df, models))
        .where(~is_finite("val"))
        .selectExpr(
            "row_id", "col_no", "matrix_name", "completed[col_no - 1] AS filled_val"
        )
    )


def _svd(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values and right singular vectors.

    Non-finite input yields NaN instead of raising, so overflow in one matrix doesn't fail the rest.
    """
    if np.isfinite(matrix).all():
        return np.linalg.svd(matrix)[1:]
    width = matrix.shape[1]
    return np.full(min(matrix.shape), np.nan), np.full((width, width), np.nan)
