"""Matrix norms and column statistics. Rows are aggregated map-side; only partial sums are shuffled.

Cells are exploded directly into an aggregation. That compiles to one tight loop, and is several
times faster than reducing each row with a higher-order function, which Spark interprets. Those
functions are used only for per-row values, because grouping by row would shuffle every row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from fourmill.functions.numeric import (
    array_sum,
    is_finite,
    norm_from_squares,
    row_sum_squares,
)
from fourmill.operators.skew import join_lookup
from fourmill.sources.scratch import checkpoint

_HASH_RANGE = 1 << 40
_SUM_SQUARES_SQL = "coalesce(sum(val * val), 0D)"


def explode_cells(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``vals`` into one row per cell, with a 1-based ``col_no`` and ``val``.

    With ``keep_empty``, a row without cells yields one record with ``col_no`` 0 and a null value,
    so that every row has exactly one record with ``col_no <= 1``.
    """
    other_cols = [name for name in df.columns if name != "vals"]
    explode = posexplode_outer if keep_empty else posexplode
    cells = df.select(*other_cols, explode("vals").alias("col_no", "val"))
    return cells.withColumn("col_no", expr("coalesce(col_no + 1, 0)"))


def total_sum_squares(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the sum of squared cells as ``total``, overall or per group.

    Empty input returns no rows. A null cell fails the query instead of being treated as 0.
    """
    cells = explode_cells(
        df.select(*by, expr("cast(vals AS array<double>)")), keep_empty=True
    )
    cells = cells.where(
        "assert_true(val IS NOT NULL OR col_no = 0, 'a cell is null') IS NULL"
    )
    totals = cells.groupBy(*by).agg(
        expr(f"{_SUM_SQUARES_SQL} AS total"), expr("count(*) AS records")
    )
    return totals.where("records > 0").drop("records")


def frobenius_norm(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``norm``, the square root of the sum of squared cells, overall or per group."""
    return total_sum_squares(df, by).select(
        *by, norm_from_squares("total").alias("norm")
    )


def row_norms(df: DataFrame) -> DataFrame:
    """Compute each row's cell count, sum of squares, norm and share of its matrix's squared norm."""
    stat_cols = size("vals").alias("cell_count"), row_sum_squares("vals").alias(
        "sum_squares"
    )
    row_stats = checkpoint(df.select("row_id", "matrix_name", *stat_cols))
    totals = row_stats.groupBy("matrix_name").agg(F.sum("sum_squares").alias("total"))
    return join_lookup(row_stats, totals, "matrix_name").selectExpr(
        *row_stats.columns,
        "sqrt(sum_squares) AS norm",
        "try_divide(sum_squares, total) AS share",
    )


def normalize(df: DataFrame) -> DataFrame:
    """Divide each matrix's cells by its Frobenius norm. An all-zero matrix is left unchanged."""
    cells = explode_cells(
        join_lookup(df, frobenius_norm(df, ["matrix_name"]), "matrix_name")
    )
    return cells.selectExpr(
        "row_id", "col_no", "matrix_name", "if(norm = 0, 0D, val / norm) val"
    )


def matrix_norms(df: DataFrame) -> DataFrame:
    """Compute each matrix's Frobenius, row-sum, column-sum and max norms in a single scan."""
    column_stats = (
        explode_cells(
            df.withColumn("row_sum", array_sum(transform("vals", F.abs))), True
        )
        .groupBy("matrix_name", "col_no")
        .agg(
            expr("count_if(col_no <= 1) AS rows"),
            expr("max(row_sum) AS row_sum"),
            expr(f"{_SUM_SQUARES_SQL} AS squares"),
            expr("coalesce(sum(abs(val)), 0D) AS column_sum"),
            expr("coalesce(max(abs(val)), 0D) AS largest"),
        )
    )
    return column_stats.groupBy("matrix_name").agg(
        expr("sum(rows) AS row_count"),
        expr("sqrt(sum(squares)) AS frobenius"),
        expr("max(row_sum) AS max_row_sum"),
        expr("max(column_sum) AS max_column_sum"),
        expr("max(largest) AS max_abs"),
    )


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute each matrix column's range, mean, standard deviation and norm over its finite cells.

    Finite cells are counted in ``good_cells``; null, NaN and infinite ones in ``bad_cells``.
    """
    return (
        explode_cells(df.select("matrix_name", "vals"))
        .withColumn("val", when(is_finite("val"), col("val")))
        .groupBy("matrix_name", "col_no")
        .agg(
            expr("count(val) AS good_cells"),
            expr("count(*) - count(val) AS bad_cells"),
            expr("min(val) AS min_val"),
            expr("max(val) AS max_val"),
            expr("avg(val) AS mean_val"),
            expr("if(min(val) = max(val), 0D, stddev_pop(val)) AS std_dev"),
            expr("sqrt(sum(val * val)) AS norm"),
        )
    )


def sampled_norms(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Estimate each matrix's Frobenius norm from a deterministic hash sample on ``row_id``."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    is_sampled = (
        f"pmod(xxhash64({seed}, row_id), {_HASH_RANGE}) < {int(fraction * _HASH_RANGE)}"
    )
    sample = df.selectExpr(
        "matrix_name", f"{is_sampled} AS drawn", f"if({is_sampled}, vals, NULL) AS vals"
    )
    return (
        explode_cells(sample, keep_empty=True)
        .groupBy("matrix_name")
        .agg(
            expr("count_if(col_no <= 1) AS row_count"),
            expr("count_if(col_no <= 1 AND drawn) AS sampled_rows"),
            expr(f"sqrt({_SUM_SQUARES_SQL} / {fraction!r}D) AS norm_estimate"),
        )
    )
