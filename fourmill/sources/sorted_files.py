"""Write lines to ordered text files without sorting an entire large file in one task."""

import os
import shutil
import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from fourmill.operators.skew import HotKeys
from fourmill.settings import get_max_partitions
from fourmill.shipping import register_module_by_value
from fourmill.sources.filesystem import FileSystem
from fourmill.sources.scratch import new_scratch_path

register_module_by_value(__name__)


def write_sorted_files(
    lines_df: DataFrame, partition_cols: Mapping[str, Column]
) -> str:
    """Write ``value`` in ``line_id`` order per ``file_name`` and return the new root directory.

    The output is partitioned by ``partition_cols``, which are expressions over ``file_name``.
    A small file is sorted by one task. A large file is range-partitioned into sorted parts, which
    are concatenated natively where supported (HDFS), or by a byte-copying task on a mounted file
    system. Object stores support neither, so the parts remain, ordered by name length, then name.
    """
    spark = lines_df.sparkSession
    root = new_scratch_path(spark, "files")
    hot_keys = HotKeys.find(lines_df, "file_name")

    def write_partitions(df: DataFrame, path: str) -> None:
        sorted_df = df.withColumns(partition_cols).sortWithinPartitions(
            *partition_cols, "line_id"
        )
        writer = sorted_df.select(*partition_cols, "value").write.partitionBy(
            *partition_cols
        )
        writer.mode("append").option("maxRecordsPerFile", 0).text(path)

    large_df, small_df = hot_keys.split(lines_df) if hot_keys else (None, lines_df)
    write_partitions(small_df.repartition(get_max_partitions(spark), "file_name"), root)
    if not hot_keys:
        return root
    ranges_df = large_df.repartitionByRange(
        hot_keys.shard_count(), "file_name", "line_id"
    )
    fs = FileSystem(spark, root)
    if fs.is_mounted:
        parts_dir = new_scratch_path(spark, "parts")
        write_partitions(ranges_df, parts_dir)
        concat = partial(
            _concat_parts, fs.mounted_path(parts_dir), fs.mounted_path(root)
        )
        parts_df = _list_parts(spark, parts_dir, len(partition_cols)).repartition(
            hot_keys.shards.rows
        )
        parts_df.mapInArrow(concat, "folder string").write.format("noop").mode(
            "append"
        ).save()
        fs.remove(parts_dir)
    else:
        write_partitions(ranges_df, root)
        if fs.can_concatenate(root):
            parts_df = _list_parts(spark, root, len(partition_cols)).where(
                "size(names) > 1"
            )
            for folder, names in parts_df.toLocalIterator():
                fs.concatenate([f"{root}/{folder}/{name}" for name in names])
    return root


def _list_parts(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """Return ``folder, names`` with each file's parts in order, without reading their contents."""
    df = spark.read.format("binaryFile").load(root)
    paths_df = df.selectExpr(
        "split(path, '/') AS steps", "substring_index(path, '/', -1) AS name"
    )
    folder_col = expr(f"array_join(slice(steps, {-depth - 1}, {depth}), '/') AS folder")
    names_expr = (
        "sort_array(collect_list(struct(length(name) AS length, name))).name AS names"
    )
    return paths_df.groupBy(folder_col).agg(expr(names_expr))


def _concat_parts(
    source: str, target: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's parts and publish the result atomically. Retries are idempotent."""
    for batch in batches:
        for folder, names in zip(
            batch["folder"].to_pylist(), batch["names"].to_pylist()
        ):
            temp_path = Path(target, folder, f".draft-{uuid.uuid4().hex}")
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("xb") as output_file:
                for name in names:
                    with Path(source, folder, name).open("rb") as part_file:
                        shutil.copyfileobj(part_file, output_file)
            os.replace(temp_path, temp_path.with_name("joined.txt"))
        yield batch.select(["folder"])
