"""Test the output store and its commit log."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from fourmill.sources.store import Dataset, Store
from fourmill.sources.tables import create_local_df
from tests.support import Stop, rows

SCHEMA = "key string, n bigint"
LOG = Dataset("log", SCHEMA)
TOTALS = Dataset(
    "totals", SCHEMA, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
)


def add(store, *records):
    df = create_local_df(store.spark, records, SCHEMA)
    with store.change() as transaction:
        transaction.add({LOG: df, TOTALS: df})


def test_new_store_is_empty(spark, tmp_path):
    assert rows(Store(spark, tmp_path / "new").read(TOTALS)) == []


def test_uncommitted_changes_are_not_visible(spark, tmp_path):
    store = Store(spark, tmp_path)
    add(store, ("a", 1))
    with pytest.raises(Stop), store.change() as transaction:
        transaction.replace(LOG, create_local_df(spark, [("b", 2)], SCHEMA))
        transaction.notes["half"] = "done"
        raise Stop
    for reader in (store, Store(spark, tmp_path)):
        assert (rows(reader.read(LOG)), reader.notes) == ([("a", 1)], {})
    assert len(store.stale_folders()) == 1


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    add(first_writer, ("a", 1))
    with pytest.raises(FileExistsError):
        add(second_writer, ("b", 1))
    assert rows(Store(spark, tmp_path).read(LOG)) == [("a", 1)]


@mock.patch("fourmill.sources.store.PARTS_PER_MERGE", 2)
def test_parts_are_merged_when_threshold_is_reached(spark, tmp_path):
    store = Store(spark, tmp_path)
    for n in range(1, 6):
        add(store, ("a", n), ("ab"[n % 2], 1))
    assert [part["generation"] for part in store.parts["totals"]] == [2, 0]
    assert rows(store.read(TOTALS)) == [("a", 17), ("b", 3)]
    assert rows(
        store.read(TOTALS, keys=create_local_df(spark, [("b",)], "key string"))
    ) == [("b", 3)]
    assert store.read(LOG).count() == 10
    assert Store(spark, tmp_path).version == 5


def test_compaction_respects_min_share_and_writes_plain_parquet(spark, tmp_path):
    store = Store(spark, tmp_path)
    add(store, ("a", 1))
    add(store, ("a", 2))
    store.compact(TOTALS, min_share=5)
    assert len(store.folders("totals")) == 2
    store.compact(TOTALS)
    assert rows(spark.read.parquet(*store.folders("totals"))) == [("a", 3)]
