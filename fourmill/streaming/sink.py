"""Streaming sink that commits each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fourmill.sources.store import Change, Store

# State such as the set of seen links grows with the stream, so store it on disk, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_store_writer(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[Change, DataFrame], None],
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``process_batch(txn, batch_df)`` per micro-batch.

    The batch ID is committed with the batch's writes, so a batch that Spark replays after a
    restart is not written twice. The checkpoint is also stored in the output directory. State is
    kept in RocksDB unless the session configures another state store provider.
    """
    for key, value in _STATE_STORE_DEFAULTS.items():
        if stream_df.sparkSession.conf.get(key, None) is None:
            stream_df.sparkSession.conf.set(key, value)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, output_dir)
        last_batch_id = store.notes.get("last_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint in {output_dir} is older than its output"
            )
        if batch_id == last_batch_id:
            # Stateful operators only commit their state once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.change() as txn:
            process_batch(txn, batch_df)
            txn.notes["last_batch"] = batch_id

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .foreachBatch(commit_batch)
    )
