"""Validate input lines before running a job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fourmill.sources.formats import LineFormat
from fourmill.sources.store import Dataset, Store

MALFORMED_LINES = Dataset(
    "malformed",
    "input_name string, file_name string, line_id bigint, line_text string, reason string",
)


def audit_lines(
    inputs: Mapping[str, tuple[DataFrame, LineFormat]], output_dir: str
) -> DataFrame:
    """Count the accepted, skipped and malformed lines of each file, and store the malformed ones.

    ``inputs`` maps a name to a table of ``file_name, line_id, line_text`` and its format.
    """
    validated_df = reduce(
        DataFrame.unionByName,
        (
            line_format.check(lines).withColumn("input_name", lit(name))
            for name, (lines, line_format) in inputs.items()
        ),
    )
    store = Store(validated_df.sparkSession, output_dir)
    with store.change() as change:
        change.replace(MALFORMED_LINES, validated_df.where("reason IS NOT NULL"))
    # Count from the stored malformed lines to avoid repeating the expensive per-line validation.
    group_cols = ("input_name", "file_name")
    return (
        validated_df.selectExpr(*group_cols, "skipped", "bigint(NULL) AS bad_line")
        .union(store.read(MALFORMED_LINES).selectExpr(*group_cols, "NULL", "line_id"))
        .groupBy(*group_cols)
        .agg(
            expr("count_if(NOT skipped) - count(bad_line) AS accepted"),
            expr("count_if(skipped) AS skipped"),
            expr("count(bad_line) AS malformed"),
            expr("min(bad_line) AS first_malformed"),
        )
    )
