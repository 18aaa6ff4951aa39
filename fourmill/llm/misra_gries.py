"""Find heavy-hitter candidates using one Misra-Gries summary per hash partition.

A key is a partition ID followed by 32 bits. Keys are shuffled to their partition as packed binary
values: four bytes for a key seen once in a batch, and eight for any other, regardless of its count.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fourmill.llm.tokens import flag_run_starts, raw_bytes
from fourmill.operators.arrays import group_consecutive_rows
from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

# Multiplier on the number of counters required by the Misra-Gries guarantee. The extra capacity
# keeps the error small enough to filter out most tracked keys that are not actually frequent.
SPARE_CAPACITY = 2

KeyReader = Callable[[pa.RecordBatch], np.ndarray]

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_MIN_MERGE_SIZE = 1 << 16


class MisraGriesSummary:
    """Track up to ``capacity`` 32-bit keys, undercounting each by at most ``error``.

    A merge sums the counters, then subtracts the (capacity + 1)-th largest count from each (Agarwal
    et al.). This reduces the total by at least ``capacity + 1`` times that count, which bounds the
    error. Counts saturate at ``ceiling``, so a counter packs into 64 bits: the key, then its count.
    """

    def __init__(self, capacity: int, ceiling: int):
        self.capacity = capacity
        self.ceiling = ceiling
        self.error = 0
        self.counters = np.empty(0, np.uint64)

    def merge(self, counters: np.ndarray, error: int = 0) -> None:
        """Merge exact counters, or those of another summary, into this summary."""
        merged = np.concatenate([self.counters, counters])
        merged.sort()
        starts = np.flatnonzero(flag_run_starts(merged >> 32))
        counts = np.minimum(
            np.add.reduceat(merged & _LOW_32_MASK, starts), self.ceiling
        )
        num_excess = len(counts) - self.capacity
        decrement = int(np.sort(counts)[num_excess - 1]) if num_excess > 0 else 0
        retained = np.flatnonzero(counts > decrement)
        self.counters = (
            merged[starts[retained]] & ~_LOW_32_MASK | counts[retained] - decrement
        )
        self.error += error + decrement

    def possibly_full(self) -> np.ndarray:
        """Return keys that may reach ``ceiling``, with no false negatives if ``error < ceiling``."""
        return (
            self.counters[(self.counters & _LOW_32_MASK) + self.error >= self.ceiling]
            >> 32
        )


def find_frequent_keys(
    df: DataFrame, read: KeyReader, partitions: int, threshold: int
) -> DataFrame:
    """Return a superset of the keys that ``read`` emits at least ``threshold`` times.

    Each partition first receives its total count (``mass``) from every task. It then allocates a
    summary with more than ``mass / threshold`` counters and merges the packed keys as a stream.
    The output columns are ``part, keys``, with the keys packed as binary.
    """
    schema = "part int, is_cell int, mass bigint, keys binary, counters binary"
    return (
        df.mapInArrow(partial(_scatter, read, partitions, threshold), schema)
        .repartitionById(partitions, "part")
        .sortWithinPartitions("part", "is_cell")
        .mapInArrow(partial(_summarise, threshold), "part int, keys binary")
    )


def keys_by_block(
    df: DataFrame, read: KeyReader, partitions: int, keys: DataFrame
) -> DataFrame:
    """Return ``part, keys, block`` with the packed ``keys`` found in each ``block`` of ``df``."""
    schema = "part int, keys binary, block bigint"
    return (
        df.mapInArrow(partial(_emit_key_lookups, read), schema)
        .unionByName(keys, allowMissingColumns=True)
        .repartitionById(partitions, "part")
        .withColumn("is_question", expr("int(block IS NOT NULL)"))
        .sortWithinPartitions("part", "is_question")
        .mapInArrow(_resolve_key_lookups, schema)
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Unpack ``part, keys`` rows into full 64-bit keys."""
    key_arrays = [np.empty(0, np.uint64)]
    for batch in batches:
        packed = raw_bytes(batch["keys"])
        part_ids = np.repeat(
            batch["part"].to_numpy().astype(np.uint64), packed.lengths // 4
        )
        key_arrays.append(part_ids << 32 | packed.values.view(np.uint32))
    return np.concatenate(key_arrays)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _find_partition_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the partition IDs and boundary offsets for keys sorted in ascending order."""
    starts = np.flatnonzero(flag_run_starts(keys >> 32))
    return (keys[starts] >> 32).astype(np.int32), np.append(starts, len(keys))


def _scatter(
    read: KeyReader, partitions: int, threshold: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        part_ids: np.ndarray, is_cell: int, mass: np.ndarray, *payloads: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            part_ids.astype(np.int32),
            np.full(len(part_ids), is_cell, np.int32),
            mass,
            *payloads,
        ]
        return pa.record_batch(columns, ["part", "is_cell", "mass", "keys", "counters"])

    partition_totals = np.zeros(partitions, np.int64)
    for batch in batches:
        keys, counts = np.unique(read(batch), return_counts=True)
        # Occurrences beyond the threshold do not matter, so cap what a hot key adds to the total.
        counts = np.minimum(counts, threshold)
        part_ids, bounds = _find_partition_bounds(keys)
        batch_totals = np.add.reduceat(counts, bounds[:-1])
        partition_totals[part_ids] += batch_totals
        single_idx = np.flatnonzero(counts == 1)
        repeat_idx = np.flatnonzero(counts > 1)
        singletons = _to_binary_array(
            keys[single_idx].astype(np.uint32), np.searchsorted(single_idx, bounds)
        )
        counters = keys[repeat_idx] << 32 | counts[repeat_idx].astype(np.uint64)
        yield build_batch(
            part_ids,
            1,
            batch_totals,
            singletons,
            _to_binary_array(counters, np.searchsorted(repeat_idx, bounds)),
        )
    part_ids = np.flatnonzero(partition_totals)
    yield build_batch(
        part_ids,
        0,
        partition_totals[part_ids],
        *[pa.nulls(len(part_ids), pa.binary())] * 2
    )


def _summarise(
    threshold: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part_id, part_batches in group_consecutive_rows(batches, "part"):
        groups = group_consecutive_rows(part_batches, "is_cell")
        total_count = sum(
            int(batch["mass"].to_numpy().sum()) for batch in next(groups)[1]
        )
        summary = MisraGriesSummary(
            SPARE_CAPACITY * total_count // threshold + 1, threshold
        )
        for counters in _buffer_counters(
            next(groups)[1], max(2 * summary.capacity, _MIN_MERGE_SIZE)
        ):
            summary.merge(counters)
        keys = summary.possibly_full().astype(np.uint32).tobytes()
        yield pa.record_batch({"part": pa.array([part_id], pa.int32()), "keys": [keys]})


def _buffer_counters(
    batches: Iterable[pa.RecordBatch], min_size: int
) -> Iterator[np.ndarray]:
    """Buffer counters until ``min_size`` or the end of input, to keep the merge cost linear."""
    buffer, num_buffered = [], 0
    for batch in batches:
        singletons = (
            raw_bytes(batch["keys"]).values.view(np.uint32).astype(np.uint64) << 32 | 1
        )
        buffer += [singletons, raw_bytes(batch["counters"]).values.view(np.uint64)]
        num_buffered += len(buffer[-2]) + len(buffer[-1])
        if num_buffered >= min_size:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _emit_key_lookups(
    read: KeyReader, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block_batches in group_consecutive_rows(batches, "block"):
        keys = np.sort(np.concatenate([read(batch) for batch in block_batches]))
        keys = keys[flag_run_starts(keys)]
        part_ids, bounds = _find_partition_bounds(keys)
        packed = _to_binary_array(keys.astype(np.uint32), bounds)
        yield pa.record_batch(
            {
                "part": part_ids,
                "keys": packed,
                "block": np.full(len(part_ids), block_id),
            }
        )


def _resolve_key_lookups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, part_batches in group_consecutive_rows(batches, "part"):
        groups = group_consecutive_rows(part_batches, "is_question")
        key_index = pd.Index(unpack(next(groups)[1]))
        for batch in next(groups)[1]:
            lookup_keys = unpack([batch])
            match_idx = np.flatnonzero(key_index.get_indexer(lookup_keys) >= 0)
            bounds = np.searchsorted(match_idx, raw_bytes(batch["keys"]).offsets // 4)
            packed = _to_binary_array(lookup_keys[match_idx].astype(np.uint32), bounds)
            columns = {"part": batch["part"], "keys": packed, "block": batch["block"]}
            yield pa.record_batch(columns).filter(np.diff(bounds) > 0)
