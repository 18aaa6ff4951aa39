"""Distributed QR decomposition of tall matrices, without collecting their rows in one place.

Gram-Schmidt runs on each matrix's small triangular factor (``summary.Factor``), which has the same
Gram matrix. This yields R and the weights that transform the matrix's columns into those of Q.
Nearly collinear columns make those weights very large, so the result is orthonormalised again.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fourmill.operators.arrays import positions_by_value, to_lists, to_matrix
from fourmill.operators.matrix.summary import Factor, from_factors
from fourmill.operators.skew import Measured, join_lookup, materialize_and_measure
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import materialize

register_module_by_value(__name__)


def qr_decomposition(
    df: DataFrame, tolerance: float = 1e-9
) -> tuple[DataFrame, DataFrame]:
    """Return Q as ``matrix_name, row_id, vals`` and R as ``matrix_name, row_no <= col_no, val``.

    A column of Q is zero if the input column's residual, after projecting out the earlier columns,
    is at most ``tolerance`` times its norm. Rows must have equal length and only finite values.
    """

    def orthonormalise(matrices: DataFrame) -> tuple[DataFrame, DataFrame]:
        schema = "weights array<double>, r array<double>, width bigint"
        factors = materialize_and_measure(
            from_factors(matrices, lambda f: _gram_schmidt(f, tolerance), schema)
        )
        return (
            _multiply_by_weights(matrices, factors.pick("matrix_name", "weights")),
            factors.frame,
        )

    initial_q, first_factors = orthonormalise(df)
    q, second_factors = orthonormalise(materialize(initial_q))
    term = "outer_r[(row_no - 1) * width + n - 1] * r[(n - 1) * width + col_no - 1]"
    r = (
        first_factors.join(
            second_factors.selectExpr("matrix_name", "r AS outer_r"), "matrix_name"
        )
        .selectExpr("*", "explode(sequence(1, int(width))) AS row_no")
        .selectExpr("*", "explode(sequence(row_no, int(width))) AS col_no")
        .selectExpr(
            *("matrix_name", "row_no", "col_no"),
            f"aggregate(sequence(row_no, col_no), 0D, (total, n) -> total + {term}) AS val",
        )
    )
    return q, r


def _gram_schmidt(factor: Factor, tolerance: float) -> dict:
    col_norms = np.hypot.reduce(factor.uncentred, axis=0, initial=0.0)
    unit_cols = factor.uncentred / np.where(col_norms, col_norms, 1)
    width = len(col_norms)
    basis = np.zeros_like(unit_cols)
    for i, residual in enumerate(unit_cols.T):
        # Project twice to remove the rounding error left by the first projection.
        for _ in range(2):
            residual = residual - basis @ (basis.T @ residual)
        if (norm := np.linalg.norm(residual)) > tolerance:
            basis[:, i] = residual / norm
    r, weights = np.triu(basis.T @ unit_cols), np.zeros((width, width))
    independent = np.flatnonzero(basis.any(axis=0))
    weights[np.ix_(independent, independent)] = (
        np.linalg.inv(r[np.ix_(independent, independent)])
        / col_norms[independent, None]
    )
    weights, r = (
        to_lists(matrix.reshape(1, -1)) for matrix in (weights, r * col_norms)
    )
    return {"weights": weights, "r": r, "width": [width]}


def _multiply_by_weights(df: DataFrame, weights: Measured) -> DataFrame:
    """Multiply each row by its matrix's weights, joining the weights once per block of rows."""
    blocks = df.select("matrix_name", "row_id", "vals").mapInArrow(
        _pack_row_blocks,
        "matrix_name string, row_ids array<bigint>, cells array<double>",
    )
    return join_lookup(blocks, weights, "matrix_name").mapInArrow(
        _multiply_blocks, "matrix_name string, row_id bigint, vals array<double>"
    )


def _pack_row_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch["matrix_name"].dictionary_encode()
        cells = to_matrix(batch["vals"])
        for code, row_indices in positions_by_value(names.indices.to_numpy()):
            ids = batch["row_id"].to_numpy()[row_indices]
            columns = [names.dictionary[code : code + 1], to_lists(ids[None])]
            columns.append(to_lists(cells[row_indices].reshape(1, -1)))
            yield pa.record_batch(columns, ["matrix_name", "row_ids", "cells"])


def _multiply_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (
            batch[name] for name in ("matrix_name", "row_ids", "cells", "weights")
        )
        for name, ids, cells, weights in zip(*columns):
            block = cells.values.to_numpy().reshape(len(ids), -1)
            product = block @ weights.values.to_numpy().reshape(block.shape[1], -1)
            output_cols = [pa.repeat(name, len(ids)), ids.values, to_lists(product)]
            yield pa.record_batch(output_cols, ["matrix_name", "row_id", "vals"])
