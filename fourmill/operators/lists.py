"""Collect sorted lists of values per key, with handling for skewed keys.

A regular key is collected and sorted by a single task. A hot key's values are range-partitioned
into segments and sorted in parallel, and only values in the same chunk are collected together.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    isnotnull,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from fourmill.operators.skew import HotKeys
from fourmill.settings import get_shuffle_partitions
from fourmill.sources.scratch import checkpoint


def sorted_chunks(
    df: DataFrame, key: str, value: str, output_col: str, chunk_size: int
) -> DataFrame:
    """Split each key's ascending values into arrays of ``chunk_size``, numbered by ``chunk_no``.

    Duplicates are kept and nulls are dropped. Only a key's last chunk may be shorter.
    """
    full_lists, hot_chunks = sorted_lists(df, key, value, output_col, chunk_size)
    chunk_starts = expr(
        f"posexplode(sequence(1, size(`{output_col}`), {chunk_size})) AS (_index, _start)"
    )
    regular_chunks = full_lists.select("*", chunk_starts).select(
        key,
        expr("_index + 1 AS chunk_no"),
        F.slice(output_col, col("_start"), chunk_size).alias(output_col),
    )
    return (
        regular_chunks if hot_chunks is None else regular_chunks.unionByName(hot_chunks)
    )


def sorted_lists(
    df: DataFrame, key: str, value: str, output_col: str, chunk_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return full lists for regular keys and ``sorted_chunks`` for hot keys (None if there are none)."""
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be at least 1, not {chunk_size}")
    entries = df.select(key, value).where(isnotnull(key) & isnotnull(value))
    hot_keys = HotKeys.find(entries, key)
    hot_df, regular_df = hot_keys.split(entries) if hot_keys else (None, entries)
    full_lists = regular_df.groupBy(key).agg(_collect_sorted(value).alias(output_col))
    if hot_keys is None:
        return full_lists, None
    return full_lists, (
        _with_positions(hot_df, key, value)
        .groupBy(
            key, "_segment", expr(f"int(_position div {chunk_size}) + 1 AS chunk_no")
        )
        .agg(_collect_sorted(value).alias("_values"))
        .groupBy(key, "chunk_no")
        .agg(
            flatten(_collect_sorted(struct("_segment", "_values"))["_values"]).alias(
                output_col
            )
        )
    )


def sorted_positions(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``key``, ``value`` and the value's 0-based ``position`` in its key's sorted list."""
    entries = df.select(key, value)
    position = (
        row_number().over(Window.partitionBy(key).orderBy(value)).cast("bigint") - 1
    )
    hot_keys = HotKeys.find(entries, key)
    if hot_keys is None:
        return entries.withColumn("position", position)
    hot_df, regular_df = hot_keys.split(entries)
    hot_positions = _with_positions(hot_df, key, value).select(key, value, "_position")
    return regular_df.withColumn("position", position).union(hot_positions)


def _collect_sorted(value: Column | str) -> Column:
    return sort_array(collect_list(value))


def _with_segments(entries: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``_segment``, non-decreasing in each key's value order. Equal values may span segments."""
    return (
        entries.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(entries.sparkSession), key, value, "_origin"
        )
        .select(key, value, spark_partition_id().alias("_segment"))
    )


def _with_positions(entries: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``_position``, each value's 0-based index in its key's sorted list."""
    # Range boundaries are sampled, so checkpoint the segments to keep both reads consistent.
    segments = checkpoint(_with_segments(entries, key, value))
    running_total = F.sum("count").over(Window.partitionBy(key).orderBy("_segment"))
    offsets = (
        segments.groupBy(key, "_segment")
        .count()
        .select(key, "_segment", (running_total - col("count")).alias("_offset"))
    )
    segment_row_number = row_number().over(
        Window.partitionBy(key, "_segment").orderBy(value)
    )
    return segments.join(offsets, [key, "_segment"]).withColumn(
        "_position", col("_offset") + segment_row_number - 1
    )
