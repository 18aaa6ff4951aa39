"""Convert between text files and DataFrames with one row per line."""

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length

from fourmill.operators.skew import join_lookup
from fourmill.sources.scratch import checkpoint
from fourmill.sources.sorted_files import write_sorted_files

Paths = str | os.PathLike | Sequence[str | os.PathLike]

# Spark percent-encodes file names but leaves plus signs unescaped.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


@dataclass(frozen=True)
class Archive:
    """Text files stored as a Parquet table of ``line_id, file_name, line_text``."""

    path: str

    def restore(self, spark: SparkSession) -> DataFrame:
        """Write one text file per file name to the checkpoint directory and scan the result.

        Spark ignores or decompresses some files based on their names and drops a leading byte-order
        mark (BOM). Names are therefore hex-encoded across three partition directory levels, and a
        leading BOM is escaped.
        """
        partition_cols = {
            col_name: expr(f"'x' || substr(hex(file_name), {1 + 200 * i}, 200)")
            for i, col_name in enumerate("abc")
        }
        escape_expr = r"if(left(line_text, 1) IN ('\uFEFF', '\u001B'), '\u001B', '')"
        reader = spark.read.schema("line_id bigint, file_name string, line_text string")
        lines = reader.parquet(self.path).selectExpr(
            "line_id", "file_name", f"{escape_expr} || line_text AS value"
        )
        text_df = spark.read.text(write_sorted_files(lines, partition_cols))
        # There are no partition columns if no files were written.
        encoded_name_expr = " || ".join(text_df.columns[1:]) or "''"
        return text_df.selectExpr(
            r"if(startswith(value, '\u001B'), substr(value, 2), value) AS value",
            f"string(unhex(replace({encoded_name_expr}, 'x'))) AS file_name",
            "_metadata",
        )


Inputs = Paths | Archive


def to_path_list(paths: Paths) -> list[str]:
    """Normalise one or more files, directories or glob patterns to a list of strings."""
    if isinstance(paths, (str, os.PathLike)):
        paths = [paths]
    return [os.fspath(path) for path in paths]


def scan_text(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Scan text files or an archive as Spark's ``value`` and hidden ``_metadata`` columns."""
    if isinstance(inputs, Archive):
        return inputs.restore(spark)
    return spark.read.text(to_path_list(inputs))


def _get_file_name_expr(text_df: DataFrame) -> str:
    return "file_name" if "file_name" in text_df.columns else _FILE_NAME_EXPR


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read UTF-8 text as one row per line, with ``file_name`` (base name) and ``line_text``."""
    return as_lines(scan_text(spark, paths))


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name, line_text`` from a text scan or one of its micro-batches."""
    return text_df.selectExpr(_get_file_name_expr(text_df), "value AS line_text")


def as_numbered_lines(text_df: DataFrame) -> DataFrame:
    """Return the ``as_lines`` columns plus ``line_no``, the 1-based line number in each file.

    Large files are still read as multiple splits. Each split numbers its own lines, and only the
    per-split line counts are combined to compute offsets. If the scan has its own ``file_name``
    column, files sharing a value are parts of one logical file, ordered by name length, then name.
    """
    file_key = "file_name" if "file_name" in text_df.columns else "_metadata.file_path"
    part_fields = "_metadata.file_name AS part, _metadata.file_block_start AS start"
    lines = checkpoint(
        text_df.selectExpr(
            _get_file_name_expr(text_df),
            "value AS line_text",
            f"struct({file_key} AS whole, {part_fields}) AS split",
            "monotonically_increasing_id() AS serial",
        )
    )
    order_cols = [length("split.part"), "split.part", "split.start"]
    running_count = F.sum("line_count").over(
        Window.partitionBy("split.whole").orderBy(*order_cols)
    )
    split_offsets = (
        lines.groupBy("split")
        .agg(count("*").alias("line_count"), F.max("serial").alias("last_serial"))
        .select("split", (running_count - col("last_serial")).alias("shift"))
    )
    return join_lookup(lines, split_offsets, "split").selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def drop_header_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Drop lines that match a regular expression, regardless of their position in the file."""
    return lines.where(~col("line_text").rlike(pattern))


def fingerprint_inputs(spark: SparkSession, inputs: Inputs) -> str:
    """Compute a digest of file paths, sizes and modification times without reading content."""
    paths = inputs.path if isinstance(inputs, Archive) else inputs
    files = spark.read.format("binaryFile").load(to_path_list(paths))
    digest = files.selectExpr(
        "count(*)", "sum(length)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return "/".join(map(str, digest.first()))
