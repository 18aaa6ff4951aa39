"""PCA whitening: centre embeddings and scale each principal component to unit variance.

Spark aggregates the covariance matrix without shuffling the vectors. The matrix, whose size depends
only on the embedding dimension, is decomposed by ``qdwh``, and the projection is then broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    expr,
    greatest,
    posexplode,
    size,
    when,
)

from fourmill.llm.corpus import limit_batch_bytes
from fourmill.llm.qdwh import eigenpairs
from fourmill.operators.arrays import to_lists, to_matrix
from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

# Sums of squares could overflow with larger entries.
_MAX_ABS_ENTRY = 1e100

# Variances below this fraction of the largest are indistinguishable from rounding error.
_NOISE_FLOOR = 1e-13

_MATRIX_ROW_SCHEMA = "row int, cells array<double>"


@dataclass(frozen=True)
class Whitening:
    """The mean, principal components (as columns) and variances fitted to ``count`` vectors."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def accepts(self, vector: Column | str) -> Column:
        """Check that a vector has the fitted dimension and only valid entries; never null."""
        return _is_valid_vector(vector, len(self.mean))

    def whiten(self, vector: Column | str) -> Column:
        """Project a vector onto the components, scaled to unit variance. Null if it is invalid."""
        spark = SparkSession.active()
        limit_batch_bytes(spark)
        scaled_components = self.components / np.sqrt(self.variances)
        broadcast_params = spark.sparkContext.broadcast((self.mean, scaled_components))

        def project(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            non_null = vectors.drop_null()
            is_null = vectors.is_null().to_numpy(zero_copy_only=False)
            centred = to_matrix(non_null).reshape(len(non_null), len(mean)) - mean
            indices = pa.array(np.cumsum(~is_null) - 1, mask=is_null)
            return to_lists(centred @ projection).take(indices)

        # Marked nondeterministic so a filter on the result does not make Spark evaluate it twice.
        project_udf = arrow_udf(project, "array<double>").asNondeterministic()
        return project_udf(when(self.accepts(vector), _cast_to_double_array(vector)))

    def identity_error(self, vectors: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity."""
        num_components = len(self.variances)
        whitened = vectors.where(self.accepts(column)).select(self.whiten(column))
        _, _, covariance = _compute_moments(whitened, np.zeros(num_components))
        return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def fit_whitening(
    vectors: DataFrame, column: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit a whitening model to all vectors, keeping at most ``components`` principal components.

    Uses the population covariance (divisor n). Vectors are centred before multiplication, so a
    large offset causes no loss of precision. Zero-variance components are dropped, so an empty
    table, a single vector or all-identical vectors give a model with no components. Components with
    equal variance form an arbitrary orthonormal basis of their subspace. Rows are not deduplicated,
    and other columns are ignored.

    A vector is skipped if it is null or empty, if an entry is null, non-finite or above 1e100 in
    magnitude, or if its dimension is not the most common one (ties go to the larger dimension).
    """
    if components is not None and components < 1:
        raise ValueError(f"components must be at least 1, not {components}")
    vectors = vectors.select(_cast_to_double_array(column).alias("vector"))
    origin = _estimate_mean(vectors)
    count, mean, covariance = _compute_moments(
        vectors.where(_is_valid_vector("vector", len(origin))), origin
    )
    variances, eigenvectors = eigenpairs(covariance)
    selected = np.flatnonzero(variances > _NOISE_FLOOR * variances.max(initial=0))[
        :components
    ]
    return Whitening(
        count,
        mean,
        eigenvectors[:, selected],
        variances[selected],
        float(covariance.trace()),
    )


def _cast_to_double_array(vector: Column | str) -> Column:
    return (col(vector) if isinstance(vector, str) else vector).cast("array<double>")


def _is_valid_vector(vector: Column | str, width: int | Column) -> Column:
    """Check that a vector has ``width`` entries, all non-null and within ``_MAX_ABS_ENTRY``.

    Avoids higher-order functions, which Spark interprets per element. NaN compares greater than
    any number, and ``array_contains`` returns null if there is no match and any entry is null.
    """
    entries = _cast_to_double_array(vector)
    in_range = greatest(array_max(entries), -array_min(entries)) <= _MAX_ABS_ENTRY
    has_no_nulls = ~array_contains(entries, np.inf)
    return ((size(vector) == width) & in_range & has_no_nulls).eqNullSafe(True)


def _estimate_mean(vectors: DataFrame) -> np.ndarray:
    """Estimate the mean of the vectors of the most common length. Exact for constant dimensions."""
    most_common = (
        vectors.where(_is_valid_vector("vector", size("vector")))
        .select(size("vector").alias("width"), posexplode("vector"))
        .groupBy("width", "pos")
        .agg(
            expr("count(*) AS n"),
            expr("greatest(min(col), least(max(col), avg(col))) mean"),
        )
        .groupBy("n", "width")
        .agg(expr("sort_array(collect_list(struct(pos, mean))).mean AS means"))
        .orderBy(desc("n"), desc("width"))
        .first()
    )
    return np.array(most_common.means if most_common else [])


def _compute_moments(
    vectors: DataFrame, origin: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute a vector column's count, mean and covariance around the approximate mean ``origin``.

    Each partition emits one matrix of partial sums, and each matrix row is reduced by one task.
    """
    width = len(origin)
    if not width:
        return 0, origin, np.empty((0, 0))
    limit_batch_bytes(vectors.sparkSession)
    rows = (
        vectors.toDF("vector")
        .mapInArrow(partial(_sum_outer_products, origin), _MATRIX_ROW_SCHEMA)
        .repartition("row")
        .mapInArrow(_sum_matrix_rows, _MATRIX_ROW_SCHEMA)
        .toArrow()
    )
    if not rows.num_rows:
        return 0, origin, np.zeros((width, width))
    products = to_matrix(rows.sort_by("row")["cells"])
    count = products[0, 0]
    offset = products[0, 1:] / count
    return (
        int(count),
        origin + offset,
        products[1:, 1:] / count - np.outer(offset, offset),
    )


def _sum_outer_products(
    origin: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (1, vector - origin). The first row holds the count and sums."""
    total = np.zeros((len(origin) + 1,) * 2)
    for batch in filter(len, batches):
        centred = np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["vector"]) - origin]
        )
        total += centred.T @ centred
    if total[0, 0]:
        row_indices = np.arange(len(total), dtype=np.int32)
        yield pa.record_batch({"row": row_indices, "cells": to_lists(total)})


def _sum_matrix_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for row, cells in zip(batch["row"].to_pylist(), to_matrix(batch["cells"])):
            totals[row] = totals.get(row, 0) + cells
    if totals:
        cells = to_lists(np.array(list(totals.values())))
        yield pa.record_batch(
            {"row": pa.array(list(totals), pa.int32()), "cells": cells}
        )
