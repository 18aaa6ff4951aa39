"""Deterministic, bounded-size sampling that is independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from fourmill.operators.skew import Measured


def hash_sample(table: Measured, size: int, key: str) -> DataFrame:
    """Return the ``size`` rows with the lowest hash of ``key``, ordered by that hash.

    The table is pre-filtered to slightly more than ``size`` rows before a single task sorts it.
    """
    hash_fraction = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    candidates = table.frame.where(hash_fraction * table.rows < 1.2 * size + 200)
    return candidates.orderBy(hash_fraction, key).limit(size)
