"""Helpers for resolving plan output paths and publishing output tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fourmill.sources.scratch import new_scratch_path
from fourmill.sources.store import Dataset, Store


def output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")


def open_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store at the path resolved by ``output_path``."""
    return Store(spark, output_path(spark, output_dir))


def publish_tables(store: Store, tables: Mapping[Dataset, DataFrame]) -> Store:
    """Atomically overwrite the datasets in ``tables`` and return the store."""
    with store.change() as transaction:
        for dataset in tables:
            transaction.clear(dataset)
        transaction.add(tables)
    return store
