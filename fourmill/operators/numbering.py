"""Assign consecutive global row numbers without moving the table into a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull

from fourmill.operators.skew import Measured, join_lookup, materialize_and_measure


def add_row_numbers(
    df: DataFrame, order_by: str, output_col: str, first: int = 1
) -> Measured:
    """Add ``output_col``, a row number starting at ``first``, ordered by the unique column ``order_by``.

    Each range partition numbers its own rows, and only the per-partition counts go to a single task.
    """
    partitioned = df.orderBy(order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    partitioned = materialize_and_measure(partitioned)
    running_total = F.sum("count").over(
        Window.partitionBy(isnull("_range")).orderBy("_range")
    )
    offsets = (
        partitioned.frame.groupBy("_range")
        .agg(count("*").alias("count"), F.max("_serial").alias("last"))
        .select("_range", (running_total - col("last") + (first - 1)).alias("_shift"))
    )
    numbered = join_lookup(partitioned.frame, offsets, "_range")
    numbered = numbered.select(*df.columns, expr("_serial + _shift").alias(output_col))
    return Measured(numbered, partitioned.rows, partitioned.size_bytes)
