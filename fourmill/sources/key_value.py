"""Read and write result files with one tab-separated JSON key and JSON value per line."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from fourmill.sources.lines import Paths, to_path_list


def write_key_value(
    df: DataFrame, path: str, key: Column | str, value: Column | str | None = None
) -> int:
    """Write ``df`` to a new directory and return the line count. ``value`` defaults to null."""
    pairs = df.select(key, lit(None) if value is None else value).toDF("key", "value")
    lines = pairs.select(concat_ws("\t", *map(_to_json, pairs.schema)))
    observation = Observation()
    lines.observe(observation, expr("count(*) AS n")).write.text(path)
    return observation.get["n"]


def append_key_lists(
    chunks: DataFrame, path: str, key_col: str, values_col: str
) -> int:
    """Append one line per key to a directory from materialised chunks numbered by ``chunk_no``.

    The full list is never built in memory: one task streams a key's chunks into its line. Spark
    ends every record with a separator, set here to a space, so each chunk is followed by a space
    and the files have no trailing newline. Returns the number of lines written.
    """
    items = regexp_replace(to_json(values_col), r"\A\[|\]\z", "")
    line_prefix = concat(lit("\n"), _to_json(chunks.schema[key_col]), lit("\t["))
    chunk_prefix = when(col("chunk_no") == 1, line_prefix).otherwise(",")
    closing_brackets = chunks.where("chunk_no = 1").selectExpr(key_col, "NULL", "']'")
    is_first_row = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    (
        chunks.select(key_col, "chunk_no", concat(chunk_prefix, items).alias("piece"))
        .union(closing_brackets)
        .repartition(key_col)
        .sortWithinPartitions(key_col, asc_nulls_last("chunk_no"))
        .selectExpr(f"substr(piece, if({is_first_row}, 2, 1))")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .text(path, lineSep=" ")
    )
    return closing_brackets.count()


def read_key_value(
    spark: SparkSession, paths: Paths, key_type: str, value_type: str
) -> DataFrame:
    """Read result files as ``key, value`` columns of the given Spark SQL types."""
    # JSON escapes tabs inside strings, so the separator is the only literal tab on the line.
    json_object = expr("""concat('{"key":', replace(value, '\\t', ',"value":'), '}')""")
    parsed = from_json(
        json_object, f"key {key_type}, value {value_type}", {"mode": "FAILFAST"}
    )
    return spark.read.text(to_path_list(paths)).select(inline(array(parsed)))


def _to_json(field: StructField) -> Column:
    # to_json does not accept scalars, so wrap each value in an array and strip the brackets.
    json_array = to_json(array(field.name))
    json_value = regexp_replace(json_array, r"\A\[|\]\z", "")
    if isinstance(field.dataType, DoubleType):
        # JSON has no infinity literal. 1e999 is valid JSON and is parsed back as infinity.
        return regexp_replace(json_value, '"(-?)Infinity"', r"$1\1e999")
    return json_value
