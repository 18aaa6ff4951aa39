"""Schemas and readers for the Parquet tables used by the built-in plans."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fourmill.sources.filesystem import FileSystem

_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

SCHEMAS = {
    "movie_lines": _LINES_SCHEMA,
    "link_lines": _LINES_SCHEMA,
    "flower_lines": _LINES_SCHEMA,
    "matrix_lines": _LINES_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "movie_changes": (
        "change_id bigint, movie_id bigint, title string, genres string, removed boolean, "
        "changed_at timestamp, batch_no int"
    ),
    "documents": "doc_id bigint, text string, lang string, source string",
    "stop_words": "word string, lang string",
    "links": "src string, dst string, crawled_at timestamp, batch_no int",
    "flowers": "flower_id bigint, features array<double>, species string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "matrix_rows": "row_id bigint, matrix_name string, vals array<double>",
    "matrix_edits": (
        "edit_id bigint, row_id bigint, col_no int, new_val double, edited_at timestamp, "
        "batch_no int"
    ),
}

_MIN_REPARTITION_BYTES = 512 << 10
_ROW_GROUP_BYTES = 128 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory.

    Set ``spread`` before expensive per-row work. A table with too few row groups to use half the
    cores is then repartitioned by its first column. Tiny and large tables are never shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if spread:
        num_cores = spark.sparkContext.defaultParallelism
        size_bytes = FileSystem(spark, path).size(path)
        if _MIN_REPARTITION_BYTES < size_bytes < num_cores * _ROW_GROUP_BYTES / 2:
            return df.repartition(num_cores, df.columns[0])
    return df


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
