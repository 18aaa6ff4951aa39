"""Incremental matrix norms over a stream of appended rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sqrt
from pyspark.sql.streaming import DataStreamWriter

from fourmill.functions.numeric import all_finite
from fourmill.operators.matrix.norms import explode_cells
from fourmill.sources.store import Dataset
from fourmill.streaming.sink import build_store_writer


def _aggregate_norms(rows: DataFrame) -> DataFrame:
    sum_cols = ("row_count", "rejected_rows", "cell_count", "sum_squares")
    totals_df = rows.groupBy("matrix_name").agg(
        *(expr(f"sum({col}) AS {col}") for col in sum_cols)
    )
    return totals_df.withColumn("norm", sqrt("sum_squares"))


NORMS = Dataset(
    "norms",
    "matrix_name string, row_count bigint, rejected_rows bigint, cell_count bigint, "
    "sum_squares double, norm double",
    _aggregate_norms,
)


def track_norms(rows: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain each matrix's Frobenius norm in ``NORMS``, rejecting rows with non-finite cells."""
    flagged_df = rows.withColumn("good", all_finite("vals"))
    masked_df = flagged_df.withColumn("vals", expr("if(good, vals, NULL)"))
    increments_df = explode_cells(masked_df, keep_empty=True).selectExpr(
        "matrix_name",
        "bigint(good AND col_no <= 1) AS row_count",
        "bigint(NOT good) AS rejected_rows",
        "bigint(col_no > 0) AS cell_count",
        "coalesce(val * val, 0D) AS sum_squares",
    )
    return build_store_writer(
        increments_df, output_dir, lambda txn, df: txn.add({NORMS: df})
    )
