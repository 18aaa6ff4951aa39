"""Shared helpers for corpus operators: deduplication by id, batch sizing and bounded sampling."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    isnull,
    max_by,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fourmill.operators.skew import compact, join_lookup
from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

# A word is a run of characters other than ASCII whitespace (space, tab, line and page breaks).
WORD = r"[^\x20\x09-\x0D]+"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20

# NumPy processes each batch in slices small enough to fit in the CPU cache.
_SLICE_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 128


def deduplicate_by_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``doc_id`` and ``columns``, with one row per non-null id.

    Among duplicates, the greatest row by ``columns`` is kept; maps and variants are compared as
    strings. The duplicate check reads only the id column, so full rows are never shuffled when the
    ids are already unique.
    """
    docs = docs.select(col("doc_id").cast("bigint"), *columns).where(
        "doc_id IS NOT NULL"
    )
    if docs.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs
    sort_keys = (
        col(name).cast("string") if "map<" in dtype or "variant" in dtype else col(name)
        for name, (_, dtype) in zip(columns, docs.dtypes[1:])
    )
    max_row = max_by(struct(*columns), struct(*sort_keys)).alias("row")
    return docs.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")


def sample_by_id(df: DataFrame, limit: int, stratum: Column | None = None) -> DataFrame:
    """Sample at most ``limit`` rows per stratum, deterministically by a hash of ``doc_id``.

    Each stratum is prefiltered to about twice the limit before it is ranked in a single task.
    """
    df = df.withColumn("_stratum", isnull("doc_id") if stratum is None else stratum)
    counts = df.groupBy("_stratum").agg(count("*").alias("_rows"))
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    rank = row_number().over(
        Window.partitionBy("_stratum").orderBy(sample_key, "doc_id")
    )
    return (
        join_lookup(df, compact(counts), "_stratum")
        .where(sample_key * col("_rows") < 2 * limit + 50)
        .withColumn("_place", rank)
        .where(col("_place") <= limit)
        .drop("_stratum", "_rows", "_place")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for at most ``limit`` documents labelled 0 or 1."""
    docs = deduplicate_by_id(docs, "text")
    valid_labels = labels.select("doc_id", col("label").cast("double")).where(
        "label IN (0, 1)"
    )
    valid_labels = deduplicate_by_id(valid_labels, "label").join(
        docs, "doc_id", "left_semi"
    )
    return docs.join(broadcast(sample_by_id(valid_labels, limit)), "doc_id")


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    Spark's default suits short rows. The setting must outlive this call because evaluation is lazy.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _MAX_BATCH_BYTES)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split a text column into slices of bounded byte size. An oversized text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice each batch by the byte size of its ``text`` column."""
    return (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice of a DataFrame with a ``text`` column.

    ``func`` must return the output columns.
    """
    limit_batch_bytes(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch), schema=arrow_schema)
            for batch in slice_batches(batches)
        )

    return df.mapInArrow(map_batches, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of a text column."""
    limit_batch_bytes(SparkSession.active())

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices(texts)])

    # Mark as nondeterministic so that filtering on the result does not evaluate the UDF twice.
    return arrow_udf(map_slices, result_type).asNondeterministic()
