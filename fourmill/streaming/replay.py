"""Backfill by replaying a static table through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from fourmill.settings import configured, estimate_partitions
from fourmill.sources.filesystem import FileSystem
from fourmill.sources.store import Store

# Input bytes per state partition: the first applies until all cores are used, the second after.
_BYTES_PER_CORE = 256 << 10
_BYTES_PER_STATE_PARTITION = 8 << 20


def replay(
    df: DataFrame,
    job: Callable[[DataFrame, str], DataStreamWriter],
    output_dir: str,
    pieces: int | str = 3,
) -> Store:
    """Run ``job(stream_df, output_dir)`` over all rows of ``df``, split into micro-batches.

    ``pieces`` is either the number of micro-batches or an integer column whose values define them,
    in ascending order. Each is staged as a multi-file directory for parallel writes and reads.
    Staging happens once per output directory, so calling this again resumes with pending batches.
    """
    spark = df.sparkSession
    root = f"{output_dir}/replay"
    fs = FileSystem(spark, root)
    staging_store = _stage_micro_batches(df, pieces, Store(spark, root))
    (pending_dir,), input_dir = staging_store.folders("waiting"), f"{root}/arrived"
    fs.make_folder(input_dir)
    stream_df = spark.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    # The state partition count is fixed when a stream starts, and Spark never coalesces small ones.
    # More partitions also mean each task reports more to the driver, so prefer a few large ones.
    size_bytes = fs.size(root)
    num_cores = spark.sparkContext.defaultParallelism
    used_cores = min(estimate_partitions(spark, size_bytes, _BYTES_PER_CORE), num_cores)
    num_partitions = max(
        used_cores, estimate_partitions(spark, size_bytes, _BYTES_PER_STATE_PARTITION)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        query = job(stream_df, output_dir).start()
    try:
        query.processAllAvailable()
        for batch_no in sorted(
            int(name.removeprefix("piece=")) for name in fs.names(pending_dir)
        ):
            fs.move(f"{pending_dir}/piece={batch_no}", f"{input_dir}/piece-{batch_no}")
            query.processAllAvailable()
    finally:
        query.stop()
    return Store(spark, output_dir)


def _stage_micro_batches(
    df: DataFrame, pieces: int | str, staging_store: Store
) -> Store:
    if not staging_store.version:
        by_hash = isinstance(pieces, int)
        batch_col = pmod(xxhash64(*df.columns), lit(pieces)) if by_hash else col(pieces)
        with staging_store.change() as txn:
            pending_dir = txn.replace_files("waiting")
            df.withColumn("piece", batch_col).write.partitionBy("piece").parquet(
                pending_dir
            )
    return staging_store
