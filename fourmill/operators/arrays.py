"""Conversions between Arrow columns and NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a 2D array. Null elements become NaN."""
    if len(lists) == 0:
        return np.empty((0, 0))
    if len(pc.list_value_length(lists).unique()) > 1 or lists.null_count:
        raise ValueError("all vectors must have the same length")
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a 2D array to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> pa.Array:
    """Group values by row index into a list column with ``num_rows`` rows."""
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(num_rows + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values[order])


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value of an integer array with its indices in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by an integer column, streaming each group without buffering it."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[column].to_numpy()
            starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, end in pairwise([0, *starts.tolist(), len(keys)]):
                yield int(keys[start]), batch[start:end]

    for key, group in groupby(iter_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
