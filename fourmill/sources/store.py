"""Transactional output directories that stay consistent across job failures and reruns.

Each write goes to its own directory. A versioned JSON commit manifest, written last, lists the
directories that make up each dataset. Readers use the latest manifest, so they never see partial
writes, and committed data is never overwritten or deleted. Assumes a single writer at a time.

    <output>/_commits/00000002.json
    <output>/<dataset>/00000002-<random>/part-*
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fourmill.settings import configured
from fourmill.sources.filesystem import FileSystem

# Tiered compaction: this many parts of one generation are merged into one part of the next, so
# the number of times a row is rewritten grows only logarithmically with the number of writes.
PARTS_PER_MERGE = 8


@dataclass(frozen=True)
class Dataset:
    """A Parquet table in a store.

    If ``fold`` is set, the table is keyed and merged on read: each update writes only its own
    rows, and ``fold`` aggregates rows across updates to one per key. It must be associative.
    """

    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None


class Store:
    """The committed state of an output directory: datasets and free-form metadata (``notes``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)
        self.version = self._newest_version()
        manifest = {"parts": {}, "notes": {}}
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._record_path(self.version))
            )
        self.parts: dict[str, list[dict[str, Any]]] = manifest["parts"]
        self.notes: dict[str, Any] = manifest["notes"]

    def folders(self, name: str) -> list[str]:
        """Return the directories that contain a dataset's committed files."""
        return [f"{self.path}/{part['folder']}" for part in self.parts.get(name, [])]

    def read(self, dataset: Dataset, keys: DataFrame | None = None) -> DataFrame:
        """Read a dataset's committed rows, optionally filtered by a semi join with ``keys``."""
        folders = self.folders(dataset.name)
        df = self.spark.read.schema(dataset.schema).parquet(*folders)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return dataset.fold(df) if dataset.fold and len(folders) > 1 else df

    def stale_folders(self) -> list[str]:
        """List superseded and uncommitted directories a retention job may remove between runs."""
        return [
            folder
            for name in self.parts
            for entry in self._files.names(f"{self.path}/{name}")
            if (folder := f"{self.path}/{name}/{entry}") not in self.folders(name)
        ]

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction and commit its writes atomically, unless the block raises."""
        txn = Change(self)
        yield txn
        manifest = json.dumps({"parts": txn.parts, "notes": txn.notes}, indent=1)
        self._files.create_text(self._record_path(self.version + 1), manifest)
        self.version, self.parts, self.notes = self.version + 1, txn.parts, txn.notes

    def compact(self, dataset: Dataset, min_share: float = 0.1) -> None:
        """Compact to one part if later parts total at least ``min_share`` of the first one's size.

        A keyed dataset is then plain Parquet with one row per key, and is read without a shuffle.
        """
        sizes = [self._files.size(folder) for folder in self.folders(dataset.name)]
        if len(sizes) > 1 and sum(sizes[1:]) >= min_share * sizes[0]:
            with self.change() as txn:
                txn.replace(dataset, self.read(dataset))

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"

    def _newest_version(self) -> int:
        """Binary search for the latest version, as long streams leave too many commits to list."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._record_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


class Change:
    """An open transaction on a store. Its writes are not visible to readers until committed."""

    def __init__(self, store: Store):
        self._store = store
        self.parts = copy.deepcopy(store.parts)
        self.notes = copy.deepcopy(store.notes)

    def clear(self, dataset: Dataset) -> None:
        """Truncate a dataset in the manifest without deleting its files."""
        self.parts[dataset.name] = []

    def replace_files(self, name: str) -> str:
        """Return a new directory path whose files, in any format, will replace dataset ``name``."""
        self.parts[name] = []
        return self._new_part(name, generation=0)

    @contextmanager
    def replace_files_where(
        self, name: str, df: DataFrame, condition: str
    ) -> Iterator[DataFrame]:
        """Replace a dataset with the rows matching ``condition``, written as Parquet in one pass.

        The same pass stages the other rows, which are yielded and readable only within the block.
        """
        spark = self._store.spark
        folder = self.replace_files(name)
        fs = FileSystem(spark, folder)
        temp_dir = f"{folder}-unsorted"
        # Concurrent writers let a task keep both files open and skip sorting by partition column.
        with configured(spark, {"spark.sql.maxConcurrentOutputFileWriters": 3}):
            df.selectExpr("*", f"{condition} AS kept").write.partitionBy(
                "kept"
            ).parquet(temp_dir)
        for partition_value in ("true", "false"):
            fs.make_folder(f"{temp_dir}/kept={partition_value}")
        fs.move(f"{temp_dir}/kept=true", folder)
        yield spark.read.schema(df.schema).parquet(f"{temp_dir}/kept=false")
        fs.remove(temp_dir)

    def replace(self, dataset: Dataset, df: DataFrame) -> None:
        """Replace the contents of a dataset with ``df``."""
        self._write(dataset, df, self.replace_files(dataset.name))

    def add(self, additions: Mapping[Dataset, DataFrame]) -> None:
        """Append rows to unkeyed datasets and merge rows into keyed ones, as concurrent jobs."""
        with ThreadPoolExecutor(len(additions)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self._store.spark)(self._add), *addition
                )
                for addition in additions.items()
            ]
        for future in futures:
            future.result()

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset, including this transaction's uncommitted writes."""
        return self._merged(dataset, self.parts.get(dataset.name, []))

    def _add(self, dataset: Dataset, df: DataFrame) -> None:
        df = dataset.fold(df) if dataset.fold else df
        self._write(dataset, df, self._new_part(dataset.name, generation=0))
        parts = self.parts[dataset.name]
        while len(parts) >= PARTS_PER_MERGE:
            latest_parts = parts[-PARTS_PER_MERGE:]
            generation = latest_parts[-1]["generation"]
            if latest_parts[0]["generation"] != generation:
                break
            del parts[-PARTS_PER_MERGE:]
            merged_df = self._merged(dataset, latest_parts)
            self._write(
                dataset, merged_df, self._new_part(dataset.name, generation + 1)
            )

    def _merged(self, dataset: Dataset, parts: list[dict[str, Any]]) -> DataFrame:
        folders = [f"{self._store.path}/{part['folder']}" for part in parts]
        df = self._store.spark.read.schema(dataset.schema).parquet(*folders)
        return dataset.fold(df) if dataset.fold else df

    def _new_part(self, name: str, generation: int) -> str:
        folder = f"{name}/{self._store.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        self.parts.setdefault(name, []).append(
            {"folder": folder, "generation": generation}
        )
        return f"{self._store.path}/{folder}"

    @staticmethod
    def _write(dataset: Dataset, df: DataFrame, folder: str) -> None:
        df.to(StructType.fromDDL(dataset.schema)).write.parquet(folder)
