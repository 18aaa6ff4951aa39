"""Arithmetic on doubles and on arrays of doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    expr,
    lit,
    size,
    sqrt,
    zip_with,
)

_NOT_FINITE = "array(double('NaN'), double('Infinity'), double('-Infinity'))"

# Veltkamp splitting constant, used to split a double into two 26-bit halves.
_SPLITTER = 2**27 + 1

# Multiplying each half by 10 ** digits is exact as long as 5 ** digits fits in 26 bits.
_MAX_DIGITS = 11


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null."""
    return (F.abs(value) < math.inf).eqNullSafe(True)


def all_finite(values: Column | str, length: int | None = None) -> Column:
    """Check that all elements are finite and the size is ``length``, if set. Never returns null."""
    # arrays_overlap returns null for a null array, or for one with a null element and no match.
    is_valid = ~arrays_overlap(values, expr(_NOT_FINITE))
    if length is not None:
        is_valid = (size(values) == length) & is_valid
    return is_valid.eqNullSafe(True)


def round_fixed(column: str, digits: int = 4) -> Column:
    """Round the exact binary value of a double half-even, as ``printf('%.4f')`` does.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they treat
    0.00015 as a tie even though the stored double is slightly smaller.
    """
    return expr(round_fixed_sql(f"`{column}`", digits))


def round_fixed_sql(x: str, digits: int) -> str:
    """Build the ``round_fixed`` SQL expression for a column or lambda variable ``x``.

    Apparent ties are resolved using the exact multiplication error (Dekker's product).
    """
    if not 0 <= digits <= _MAX_DIGITS:
        raise ValueError(f"digits must be between 0 and {_MAX_DIGITS}, not {digits}")
    scale = f"1e{digits}D"
    product = f"({x} * {scale})"
    high = f"({x} * {_SPLITTER}D - ({x} * {_SPLITTER}D - {x}))"
    error = f"({high} * {scale} - {product}) + ({x} - {high}) * {scale}"
    return f"""CASE
        WHEN abs({product}) >= {2**53}D THEN {x}
        WHEN abs({product} - rint({product})) != 0.5D THEN rint({product}) / {scale}
        ELSE rint({product} + signum({error}) * 0.5D) / {scale}
    END"""


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def row_sum_squares(values: Column | str) -> Column:
    """Return the sum of squares of an array, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)


def norm_from_squares(sum_squares: Column | str) -> Column:
    """Compute the Euclidean norm from a sum of squares."""
    return sqrt(sum_squares)


def dot_product(a: Column | str, b: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays."""
    return array_sum(zip_with(a, b, lambda x, y: x * y))


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """Compute the Euclidean distance between equal-length arrays, summing in element order."""
    return norm_from_squares(row_sum_squares(zip_with(a, b, lambda x, y: x - y)))
