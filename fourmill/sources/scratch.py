"""Store intermediate data in the shared checkpoint directory so it survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fourmill.settings import configured
from fourmill.sources.filesystem import FileSystem

# Maps each DataFrame returned by ``materialize`` to its backing directory.
_CHECKPOINT_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one, since
    a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="fourmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and truncate its lineage."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, resetting its lineage and size estimate.

    A checkpoint inherits its query's size estimate, and joins multiply estimates. In a loop that
    joins a table with its own aggregate, the estimate would quickly grow to millions of digits.
    The query's shuffle files are cleaned up as soon as the table is written.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _CHECKPOINT_DIRS[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. They must not be read again.

    Other DataFrames are ignored, so only directories created by ``materialize`` are removed.
    """
    for table in tables:
        if path := _CHECKPOINT_DIRS.pop(table, None):
            FileSystem(table.sparkSession, path).remove(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block, then unpersist it and clean up its shuffle files."""
    try:
        yield df.persist()
        jvm_rdd = df.select()._jdf.queryExecution().toRdd()
    finally:
        df.unpersist()
    jvm_rdd.cleanShuffleDependencies(False)


def checkpoint_with_metrics(
    df: DataFrame,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` using ``store`` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return store(df.observe(observation, *metric_cols)), observation.get
